"""Detect licences by the digest of their canonical form, based on the SPDX matching guidelines.

Texts are canonicalized, hashed, and hash-joined to the catalogue's digests. Matching is exact: changing a single word
prevents a match. Only built-in Spark functions are used, and only digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.llm.expressions import let, text_or_empty
from trackspark.llm.license_texts import (
    FULL_TEXT_DIGESTS,
    LICENSES,
    ALL_RIGHTS_RESERVED,
    iter_license_texts,
)
from trackspark.llm.staging import stage
from trackspark.sources.tables import create_small_table

# Categories in order of precedence, for documents with several licences. Any grant overrides "All rights reserved".
CATEGORIES = ("restricted", "copyleft", "permissive", "public_domain", "proprietary")

# Maps each spelling variant to its canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognised": "recognized",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# Match copyright statements and list numbers at the start of a lowercased line, after any comment markers.
_LINE_START = r"(?md)^[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT = (
    r"(?:copyright:? *(?:\(c\)|[©\d\[<{])|©|\(c\) *\d{4}).*?(?=all rights reserved|$)"
)
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)] "
_WORD_OR_LINE_END = r"[\p{L}\p{N}]+|[&\n]"
_RIGHTS_RESERVED_LINE = "(?m)^allrightsreserved$"

# The remaining patterns apply to canonicalized text. Holder names between these delimiters are ignored when matching.
_HOLDER_DELIMITERS = (
    ("neitherthenameof", "northenamesof"),
    ("softwareisprovidedby", "asisandanyexpress"),
    ("innoeventshall", "beliablefor"),
)
# The Free Software Foundation's postal address varies between copies and is also ignored.
_FSF_ADDRESS = r"(?:51franklinst(?:reet)?fifthfloor|59templeplacesuite330|675massave)(?:boston|cambridge)ma\d++usa"
# Opening and closing phrases of multi-paragraph licences that are often embedded in longer texts.
_EMBEDDED_LICENSE_DELIMITERS = (
    ("redistributionanduse", "ofsuchdamage"),
    ("permissionisherebygranted", "dealingsinthesoftware"),
)
# Phrases that indicate a grant of rights, even if the licence is unknown.
_GRANT_PHRASES = (
    "redistributionanduse",
    "herebygrant",
    "permissionisgranted",
    "permissiontouse",
)

MAX_BROADCAST_DIGESTS = 500_000


def load_builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return common licences and notices as rows of ``license``, ``category``, and either ``text`` or ``digest``."""
    rows = [(*entry, None) for entry in iter_license_texts()]
    rows += [
        (spdx_id, LICENSES[spdx_id][0], None, digest)
        for digest, spdx_id in FULL_TEXT_DIGESTS.items()
    ]
    return create_small_table(
        spark, rows, "license string, category string, text string, digest string"
    )


def canonicalize_lines(text: Column) -> Column:
    """Reduce lines to lowercase alphanumerics, normalize spelling, and strip copyright statements and list numbers."""
    spelling_map = F.create_map(
        *(F.lit(word) for pair in EQUIVALENT_SPELLINGS.items() for word in pair)
    )
    stripped = F.regexp_replace(
        F.lower(text), f"{_LINE_START}(?:{_COPYRIGHT}|{_LIST_NUMBER})", ""
    )
    words = F.regexp_extract_all(stripped, F.lit(_WORD_OR_LINE_END), 0)
    normalized = F.transform(
        words,
        lambda word: F.when(
            word.isin(*EQUIVALENT_SPELLINGS), spelling_map[word]
        ).otherwise(word),
    )
    return F.concat_ws("", normalized)


def _build_between_pattern(start: str, end: str) -> str:
    """Build a linear-time regex for the text between the ``start`` delimiter and the next ``end`` delimiter."""
    return f"(?:(?!{start}|{end}).)*+"


def _hash_lines(lines: Column) -> Column:
    """Return the SHA-256 of canonical lines, ignoring line breaks and holder names, or null if they are empty."""
    holder_patterns = (
        f"(?<={start}){_build_between_pattern(start, end)}(?={end})"
        for start, end in _HOLDER_DELIMITERS
    )
    ignore_pattern = "|".join([*holder_patterns, _FSF_ADDRESS])

    def hash_text(text: Column) -> Column:
        needs_stripping = text.contains("beliable") | text.contains(
            "freesoftwarefoundation"
        )
        stripped = F.when(
            needs_stripping, F.regexp_replace(text, ignore_pattern, "")
        ).otherwise(text)
        return F.when(text != "", F.sha2(stripped, 256))

    return let(F.replace(lines, F.lit("\n")), hash_text)


def _hash_full_text(lines: Column) -> Column:
    """Hash a text, dropping "All rights reserved" lines as part of the copyright statement unless nothing remains."""
    return F.coalesce(
        _hash_lines(F.regexp_replace(lines, _RIGHTS_RESERVED_LINE, "")),
        _hash_lines(lines),
    )


def _build_candidate_digests(lines: Column) -> Column:
    """Return digests of the full text and its paragraphs, lines and embedded licences, each with document metadata."""
    embedded_pattern = F.lit(
        "|".join(
            start + _build_between_pattern(start, end) + end
            for start, end in _EMBEDDED_LICENSE_DELIMITERS
        )
    )

    def extract_metadata(text: Column) -> Column:
        has_grant = F.exists(
            F.lit(list(_GRANT_PHRASES)), lambda phrase: text.contains(phrase)
        )
        spans = F.when(
            has_grant, F.regexp_extract_all(text, embedded_pattern, 0)
        ).otherwise(F.array())
        return F.struct(
            _hash_full_text(lines).alias("text_digest"),
            has_grant.alias("grants"),
            spans.alias("spans"),
        )

    def build_candidates(metadata: Column) -> Column:
        segments = F.array_distinct(
            F.concat(F.split(lines, "\n\n"), F.split(lines, "\n"), metadata["spans"])
        )
        digests = F.array_union(
            F.array(metadata["text_digest"]), F.transform(segments, _hash_lines)
        )
        doc_fields = [metadata[name].alias(name) for name in ("text_digest", "grants")]
        return F.transform(
            digests, lambda digest: F.struct(*doc_fields, digest.alias("digest"))
        )

    return let(let(F.replace(lines, F.lit("\n")), extract_metadata), build_candidates)


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each document's full text, whole paragraphs and whole lines against a catalogue of licence texts.

    ``catalogue`` defaults to :func:`load_builtin_catalogue` and must have the same columns, though ``digest`` is
    optional. It is broadcast if it has at most ``MAX_BROADCAST_DIGESTS`` distinct entries. The result has one row per
    document:

    ===============  ==================================================================================
    ``doc_id``
    ``text_digest``  digest of the canonical text; also useful for grouping texts not in the catalogue
    ``license``      the licence matching the full text, if any; ties are broken by name
    ``licenses``     sorted list of all licences matching the full text or a notice within it
    ``category``     their highest-precedence category in ``CATEGORIES``
    ===============  ==================================================================================

    "All rights reserved" does not set the category of a text that grants rights under an unknown licence.

    A text that is null or has no words has no digest and no licences. Rows with the same id (including null) and the
    same canonical text are deduplicated. Other columns are ignored, and empty input returns no rows.
    """
    catalogue = (
        load_builtin_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    lines = canonicalize_lines(text_or_empty())
    digest = F.coalesce(
        let(lines, _hash_full_text), *{"digest"} & set(catalogue.columns)
    ).alias("digest")
    catalogue_digests = stage(
        catalogue.select(digest, "license", "category").distinct()
    )
    if catalogue_digests.count() <= MAX_BROADCAST_DIGESTS:
        catalogue_digests = F.broadcast(catalogue_digests)

    categories = F.lit(list(CATEGORIES))
    affects_category = ~F.col("grants") | (F.col("license") != ALL_RIGHTS_RESERVED[0])
    precedence = F.when(
        affects_category, F.nullifzero(F.array_position(categories, F.col("category")))
    ).cast("int")
    return (
        docs.select("doc_id", F.inline_outer(let(lines, _build_candidate_digests)))
        .join(catalogue_digests, "digest", "left")
        .groupBy("doc_id", "text_digest")
        .agg(
            F.min(
                F.when(F.col("digest") == F.col("text_digest"), F.col("license"))
            ).alias("license"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.try_element_at(categories, F.min(precedence)).alias("category"),
        )
    )
