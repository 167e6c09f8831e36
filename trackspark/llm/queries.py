"""Jobs that run each text operator on the tables in a data directory, with digests for auditing the output."""

from __future__ import annotations

import hashlib
import logging
import os
import secrets
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.llm import (
    bpe,
    chat,
    jaccard,
    licenses,
    packing,
    pseudonyms,
    quality,
    suffix_dedup,
    vector_search,
    warc,
)
from trackspark.llm.batches import iter_bounded_slices, map_batches
from trackspark.llm.codec import Vocabulary
from trackspark.llm.collocations import find_collocations
from trackspark.llm.lexical_search import rank_documents
from trackspark.llm.neighbour_voting import fit_classifier, score_documents
from trackspark.scratch import new_scratch_path
from trackspark.sources.tables import read_table

log = logging.getLogger(__name__)

PSEUDONYM_KEY_SETTING = "spark.trackspark.pseudonymSecret"
PSEUDONYM_KEY_ENV_VAR = "TRACKSPARK_PSEUDONYM_SECRET"
QUALITY_THRESHOLD = 0.3
_CHAT_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymisation key from the Spark session config, falling back to the environment.

    If neither is set, the process generates a random key that is never persisted. Pseudonyms are then consistent within
    the run, but cannot be reversed or matched with those from another run.
    """
    return (
        spark.conf.get(PSEUDONYM_KEY_SETTING, None)
        or os.environ.get(PSEUDONYM_KEY_ENV_VAR)
        or _random_key()
    )


@cache
def _random_key() -> str:
    log.warning(
        "%s is not set, so pseudonyms use a random key and hold for this run only",
        PSEUDONYM_KEY_SETTING,
    )
    return secrets.token_urlsafe(16)


def compute_chat_digests(
    turns: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Format conversations, parse them back from the token ids and loss mask, and hash the turns and the loss text."""
    template = chat.ChatTemplate(Vocabulary.load(turns.sparkSession, tokenizer_path))
    parts = chat.parse_conversations(
        chat.format_conversations(turns, template), template
    )

    def hash_if_single_part(texts: Column | str) -> Column:
        concatenated = F.concat_ws("", texts)
        return F.when(F.col("n_parts") == 1, F.sha2(concatenated, 256)).otherwise(
            concatenated
        )

    turn_texts = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    summaries = {
        "n_turns": F.size("turns"),
        "loss_chars": F.length(F.concat_ws("", "loss_texts")),
        "turns": hash_if_single_part(turn_texts),
        "loss_texts": hash_if_single_part("loss_texts"),
    }
    sorted_parts = (
        parts.withColumns(summaries)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_batches(sorted_parts, _digest_chats, _CHAT_DIGESTS_SCHEMA)


def _digest_chats(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    parts = (
        part
        for batch in iter_bounded_slices(batches, "turns")
        for part in batch.to_pylist()
    )
    digests = (
        _digest_chat(conv_parts)
        for _, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, 4096)):
        yield {name: [row[name] for row in rows] for name in rows[0]}


def _digest_chat(parts: Iterable[dict]) -> dict:
    """Compute the digests and totals for one conversation.

    Single-part conversations are already hashed. SHA-256 is sequential, so multi-part conversations are passed as text
    and hashed incrementally.
    """
    hashers = {"turns": hashlib.sha256(), "loss_texts": hashlib.sha256()}
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        totals = {name: total + part[name] for name, total in totals.items()}
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
    turns_digest, loss_digest = (
        part[name] if part["n_parts"] == 1 else hasher.hexdigest()
        for name, hasher in hashers.items()
    )
    return {
        "conv_id": part["conv_id"],
        "turns_sha256": turns_digest,
        "loss_sha256": loss_digest,
        **totals,
    }


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text, with the count and kinds of PII values replaced."""
    result = pseudonyms.pseudonymise(F.col("text"), get_pseudonym_key(spark)).alias(
        "result"
    )
    pseudonymised = read_table(spark, data_dir, "documents").select("doc_id", result)
    return pseudonymised.select(
        "doc_id",
        "result.text",
        F.size("result.kinds").alias("n_replaced"),
        "result.kinds",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences from full licence texts or licence notices."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then summarise each page's capture using only those files."""
    archive_dir = output_path or new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(timezone.utc)
    )
    captures = warc.resolve_revisits(
        warc.assemble_captures(warc.read_records(spark, archive_dir, payloads=False))
    )

    def extract_page_id(metadata_col: str) -> Column:
        id_fields = F.filter(
            F.flatten(f"{metadata_col}.fields"),
            lambda field: field["name"] == warc.PAGE_ID_FIELD,
        )
        return F.get(id_fields, 0)["value"].cast("long")

    return captures.select(
        extract_page_id("metadata").alias("page_id"),
        *(
            F.coalesce(f"original.response.{name}", f"response.{name}").alias(name)
            for name in warc.PAYLOAD_MEASURES
        ),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
        "response.target_uri",
        F.size("requests").alias("n_requests"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, then hash its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode_documents(
        docs, Vocabulary.load(spark, tokenizer_path), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and filter result. ``base_failed`` flags length or repetition failures."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["length", "repetition"])
    ).alias("base_failed")
    assessed = quality.assess_documents(read_table(spark, data_dir, "documents"))
    return assessed.select(
        "doc_id",
        *count_cols,
        base_failed,
        "kept",
        F.array_join("failed_rules", ",").alias("reasons"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans that duplicate at least 100 bytes of earlier text, and hash the remaining bytes."""
    text_bytes = F.coalesce("document.text", F.lit("")).cast("binary")
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return suffix_dedup.find_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "document.doc_id",
        F.length(text_bytes).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(suffix_dedup.remove_byte_spans(text_bytes, F.col("spans")), 256).alias(
            "kept_sha256"
        ),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with a Jaccard similarity of at least 0.9 on three-word shingles."""
    options = jaccard.SimilarityOptions(n_words=3, threshold=0.9)
    return jaccard.near_duplicate_components(
        read_table(spark, data_dir, "documents"), options
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, Vocabulary.load(spark, tokenizer_path)).drop(
        "ids"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    vectors = vector_search.select_valid_vectors(
        read_table(spark, data_dir, "embeddings")
    )
    return vector_search.search(
        vector_search.build_index(vectors), vectors.where("vec_id % 20 = 0"), k=20
    )


def predicted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and class. 20% of ids are ``held_out``, and their labels are never used."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    classifier = fit_classifier(
        docs, read_table(spark, data_dir, "labels").where(~held_out), "quality"
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_documents(classifier, docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 most strongly associated bigrams and trigrams that occur at least ten times."""
    return find_collocations(read_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by lexical relevance for each benchmark item."""
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        k=50,
    )
