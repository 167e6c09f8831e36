"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

The algorithm follows Bouros et al., "Spatio-Textual Similarity Joins" (2012). With shingles ordered rarest first, the
prefixes of two similar sets must share a shingle. Sets with the same size and prefix are grouped, and group pairs that
pass the length and position filters are expanded into candidate set pairs and verified.

Connected components don't need edges between sets that are already connected. The groups in each posting list are
therefore first compared with a single pivot, which connects a cluster of near duplicates in linear time. The join then
pairs only sets in different components, so it finds every edge between components without enumerating pairs within one.

Texts generated from the same template have no rare shingles, so nearly all their prefixes overlap. The bitmap filter
from Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations" (2017), prunes such
pairs inside the join, before they are shuffled or joined with their shingles.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.llm.expressions import DOCUMENT_KEY, document_key
from trackspark.llm.shingles import (
    BITMAP_WORDS,
    BLOCK_BYTES,
    build_ordered_shingle_sets,
    prefix_length,
)
from trackspark.llm.staging import stage, stage_with_cleanup
from trackspark.operators.components import connected_components
from trackspark.operators.joins import join_skewed
from trackspark.operators.rows import keep_first

_PAIR_COLUMNS = ("a", "b", "component_a", "component_b")


@dataclass(frozen=True)
class SimilarityOptions:
    """Matching criteria and partitioning settings for the similarity join.

    Texts are ASCII-lowercased and split on ASCII whitespace. A document's shingle set holds its distinct sequences of
    ``n_words`` consecutive words; a shorter document has a single shingle of all its words. A null or blank text has
    an empty set and matches nothing.

    Attributes:
        n_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity (intersection over union) for a match, inclusive.
        block_bytes: Approximate number of bytes of text that a task shingles at a time.
        tile_size: Number of entries per tile. Posting lists are joined in tiles, each by its own task.
    """

    n_words: int = 5
    threshold: float = 0.8
    block_bytes: int = BLOCK_BYTES
    tile_size: int = 512

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "n_words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def near_duplicate_components(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Return ``doc_id``, the shingle set size ``n_shingles``, and the component's smallest id as ``component_id``. Every
    input row produces an output row, including duplicates. Null ids sort last. Other columns are ignored, and an empty
    input produces no rows.
    """
    return _with_representatives(docs, similarity).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id in each component of :func:`near_duplicate_components`.

    All columns are preserved. If several rows have the same id and text, only one is kept.
    """
    is_duplicate = (F.col("leader.doc_order") != F.col("doc_order")) | (
        F.col("leader.doc_hash") != F.col("doc_hash")
    )
    duplicate_keys = stage_with_cleanup(
        lambda: _with_representatives(docs, similarity)
        .where(is_duplicate)
        .select(*DOCUMENT_KEY)
    )
    unique_docs = keep_first(
        docs.select(F.struct("*").alias("row"), *document_key()), DOCUMENT_KEY, F.lit(0)
    )
    return unique_docs.join(duplicate_keys, DOCUMENT_KEY, "left_anti").select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return every matching pair of distinct shingle sets as ``left_id``, ``right_id`` and ``jaccard``.

    Each set is identified by the smallest id among its documents. The number of pairs is quadratic in the size of a
    near-duplicate cluster, so prefer :func:`near_duplicate_components` if only the clusters are needed.

    Null and blank texts never match, and duplicate rows count as one set. A set's id is null if none of its documents
    has an id, in which case it comes first in the pair. Other columns are ignored, and an empty input produces no rows.
    """
    doc_shingles = build_ordered_shingle_sets(
        docs, similarity.n_words, similarity.fraction, similarity.block_bytes
    )
    sets = _group_shingle_sets(doc_shingles, similarity)
    members = sets.select("set_id", "group_id", F.col("set_id").alias("component"))
    matches = _verify(
        _find_candidate_pairs(
            members, sets, _build_postings(sets, similarity), similarity
        ),
        sets,
        similarity,
    )
    ids = F.sort_array(F.array("doc_id_a", "doc_id_b"))
    return matches.select(ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard")


def _with_representatives(docs: DataFrame, similarity: SimilarityOptions) -> DataFrame:
    """Return each row's key and ``size``, with the key and id of its component's first row as ``leader``."""
    doc_shingles = build_ordered_shingle_sets(
        docs, similarity.n_words, similarity.fraction, similarity.block_bytes
    )
    sets = _group_shingle_sets(doc_shingles, similarity)
    postings = _build_postings(sets, similarity)
    members = sets.select(
        "set_id", "group_id", "digest", "first_row", F.col("set_id").alias("component")
    )
    members = _merge_components(
        members, _verify(_pivot_pairs(sets, postings), sets, similarity)
    )
    members = _merge_components(
        members,
        _verify(
            _find_candidate_pairs(members, sets, postings, similarity), sets, similarity
        ),
    )

    representatives = members.groupBy("component").agg(
        F.min("first_row").alias("leader")
    )
    set_representatives = stage(
        join_skewed(members, representatives, ["component"]).select("digest", "leader"),
        spent=[sets, postings],
    )
    joined = doc_shingles.drop("shared", "bitmap").join(
        set_representatives, "digest", "left"
    )
    return joined.withColumn(
        "leader", F.coalesce("leader", F.struct(*DOCUMENT_KEY, "doc_id"))
    )


def _group_shingle_sets(
    doc_shingles: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Deduplicate the shingle sets that could match and assign each a group based on its size and prefix.

    A set's private (unshared) shingles sort first and match nothing, so only their count matters in a prefix.
    """
    first_row = F.struct(*DOCUMENT_KEY, "doc_id")
    n_private = F.col("size") - F.size("shared")
    prefix = F.slice(
        "shared",
        1,
        (prefix_length(F.col("size"), similarity.fraction) - n_private).cast("int"),
    )
    group_id = F.unhex(
        F.md5(F.concat_ws(" ", "size", n_private, prefix.cast("array<string>")))
    )
    return stage(
        keep_first(
            doc_shingles.where(F.size("shared") > 0), ["digest"], first_row
        ).select(
            F.monotonically_increasing_id().alias("set_id"),
            group_id.alias("group_id"),
            first_row.alias("first_row"),
            n_private.alias("n_private"),
            prefix.alias("prefix"),
            "digest",
            "size",
            "typicality",
            "shared",
            "bitmap",
        )
    )


def _build_postings(sets: DataFrame, similarity: SimilarityOptions) -> DataFrame:
    """Build posting lists with one entry per group and prefix shingle, pruning entries with no possible match.

    The overlap of two sets is limited by the shingles remaining in each from their first shared shingle onward. This
    bounds the other set's size by ``max_partner``, which combines the length and position filters.
    """
    groups = sets.groupBy("group_id", "size", "n_private", "prefix").agg(
        F.max(F.struct("typicality", "set_id")).alias("model"),
        F.count("*").alias("n_sets"),
    )
    numerator, denominator = similarity.fraction.as_integer_ratio()
    entries = stage(
        groups.select("*", F.posexplode("prefix").alias("index", "shingle")).selectExpr(
            "shingle",
            "group_id",
            "model",
            "n_sets",
            "size",
            f"(size - n_private - index) * {numerator + denominator} div {numerator} - size AS max_partner",
        )
    )
    shingle_stats = entries.groupBy("shingle").agg(
        F.sum("n_sets").alias("n_in_list"),
        F.min("size").alias("least_size"),
        F.max("max_partner").alias("most_allowed"),
    )
    entries_with_stats = join_skewed(
        entries, shingle_stats.where("n_in_list > 1"), ["shingle"], "inner"
    )
    postings = entries_with_stats.where(
        "max_partner >= least_size AND size <= most_allowed"
    ).select(*entries.columns)
    return stage(postings, spent=[entries])


def _passes_size_filter(one: str, other: str) -> Column:
    return F.expr(
        f"{one}.size <= {other}.max_partner AND {other}.size <= {one}.max_partner"
    )


def _pivot_pairs(sets: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each set with the pivots of its group's posting lists.

    A list's pivot is the set with the highest ``typicality``, which is likely to be the original document.
    """
    entries = postings.select(
        "shingle", "group_id", F.struct("model", "size", "max_partner").alias("own")
    )
    pivots = entries.groupBy("shingle").agg(F.max("own").alias("pivot"))
    candidates = join_skewed(entries, pivots, ["shingle"], "inner").where(
        _passes_size_filter("own", "pivot")
    )
    group_pivots = candidates.selectExpr(
        "group_id", "pivot.model.set_id AS pivot_id"
    ).distinct()
    pairs = join_skewed(sets, group_pivots, ["group_id"], "inner")
    ordered_ids = F.least("set_id", "pivot_id"), F.greatest("set_id", "pivot_id")
    return (
        pairs.where("set_id != pivot_id")
        .select(*ordered_ids, *ordered_ids)
        .toDF(*_PAIR_COLUMNS)
        .distinct()
    )


def _group_bitmaps(
    members: DataFrame, sets: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Compute a combined ``bitmap`` and a Hamming distance budget (``leeway``) per group and component.

    At threshold ``t``, similar sets differ in at most ``(1 - t) / (1 + t)`` of the sum of their sizes. Each side's
    budget is its share of that bound, minus its private shingles, plus the number of bits that vary among its own sets.
    It is rounded up to avoid false negatives.
    """
    numerator, denominator = similarity.fraction.as_integer_ratio()
    words = [f"bitmap[{index}]" for index in range(BITMAP_WORDS)]
    varying_bits = " + ".join(
        f"bit_count(bit_or({word}) ^ bit_and({word}))" for word in words
    )
    base_budget = f"size - 2 * size * {numerator} div {numerator + denominator}"
    sets_with_component = sets.join(members.select("set_id", "component"), "set_id")
    bitmaps = sets_with_component.groupBy(
        "group_id", "component", "size", "n_private"
    ).agg(
        F.array(*(F.expr(f"bit_or({word})") for word in words)).alias("bitmap"),
        F.expr(f"{varying_bits} AS unsettled"),
    )
    return bitmaps.selectExpr(
        "group_id",
        "component",
        "bitmap",
        f"{base_budget} - n_private + unsettled AS leeway",
    )


def _passes_bitmap_filter(one: str, other: str) -> Column:
    hamming_distance = " + ".join(
        f"bit_count({one}.bitmap[{i}] ^ {other}.bitmap[{i}])"
        for i in range(BITMAP_WORDS)
    )
    return F.expr(f"{hamming_distance} <= {one}.leeway + {other}.leeway")


def _find_candidate_pairs(
    members: DataFrame,
    sets: DataFrame,
    postings: DataFrame,
    similarity: SimilarityOptions,
) -> DataFrame:
    """Return all pairs of sets ``a`` and ``b`` from different components whose groups pass the filters.

    At least one side of each pair is outside the posting list's largest component, so only those entries are probes.
    """
    entry = F.struct("component", "group_id", "size", "max_partner", "leeway", "bitmap")
    entries = stage(
        postings.join(members.select("group_id", "component").distinct(), "group_id")
    )
    shingle_stats = (
        entries.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.ceil((F.sum("count") - F.max("count")) / similarity.tile_size).alias(
                "n_tiles"
            ),
        )
    )
    multi_component_entries = join_skewed(
        entries, shingle_stats.where("n_tiles > 0"), ["shingle"], "inner"
    )
    bitmaps = _group_bitmaps(members, sets, similarity)
    candidates = stage(
        multi_component_entries.join(bitmaps, ["group_id", "component"]),
        spent=[entries],
    )
    probe_tile = F.pmod(F.xxhash64("group_id", "component"), F.col("n_tiles")).alias(
        "tile"
    )
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("tile")
    probes = candidates.where("component != largest").select(
        "shingle", probe_tile, entry.alias("x")
    )
    group_pairs = (
        probes.join(
            candidates.select("shingle", all_tiles, "largest", entry.alias("y")),
            ["shingle", "tile"],
        )
        .where(
            _passes_size_filter("x", "y")
            & F.expr("y.component = largest OR x.component < y.component")
        )
        .where(_passes_bitmap_filter("x", "y"))
        .select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
        .select("x.group_id", "x.component", "y.group_id", "y.component")
        .toDF("group_a", "component_a", "group_b", "component_b")
        .distinct()
    )
    group_members = members.select("group_id", "component", "set_id")
    expanded = group_pairs.join(
        group_members.toDF("group_a", "component_a", "a"), ["group_a", "component_a"]
    )
    return expanded.join(
        group_members.toDF("group_b", "component_b", "b"), ["group_b", "component_b"]
    ).select(*_PAIR_COLUMNS)


def _verify(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Keep pairs that meet the Jaccard threshold. Private shingles count toward set sizes but never intersect."""
    for side in ("a", "b"):
        set_shingles = sets.select("set_id", "first_row.doc_id", "size", "shared")
        pairs = pairs.join(
            set_shingles.toDF(side, f"doc_id_{side}", f"size_{side}", f"shared_{side}"),
            side,
        )
    numerator, denominator = similarity.fraction.as_integer_ratio()
    overlap = F.size(F.array_intersect("shared_a", "shared_b")).cast("long")
    total_size = F.col("size_a") + F.col("size_b")
    matches = pairs.where(overlap * (numerator + denominator) >= total_size * numerator)
    return matches.withColumn("jaccard", overlap / (total_size - overlap))


def _merge_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges``."""
    component_map = connected_components(
        edges.select("component_a", "component_b")
    ).toDF("component", "united")
    merged = members.join(component_map, "component", "left").withColumn(
        "component", F.coalesce("united", "component")
    )
    return stage(merged.drop("united"))
