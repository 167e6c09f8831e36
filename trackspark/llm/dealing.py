"""Prepare texts for partitioning by content hash into groups that each fit in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm.expressions import DOCUMENT_KEY, document_key, select_texts
from trackspark.llm.staging import stage
from trackspark.operators.joins import join_skewed
from trackspark.operators.rows import keep_first
from trackspark.session import default_task_count

_ROW_BYTES = 16
# Duplicate rows are salted only if their total size exceeds this fraction of a group.
_SKEW_FRACTION = 1 / 8


def prepare_salted_texts(docs: DataFrame, group_bytes: int) -> tuple[DataFrame, int]:
    """Return each row's ``doc_id``, ``text`` and ``copy``, and the number of groups of about ``group_bytes`` needed.

    Rows with the same id and text hash to the same group, which can cause skew. For skewed keys, the salt column
    ``copy`` numbers the duplicates from 0, so including it in the hash spreads them across groups. It is 0 for all
    other rows. The salt is derived from a count rather than row order, so partitioning is stable across task retries.
    """
    texts = select_texts(docs).withColumn("copy", F.lit(0).cast("long"))
    keyed = texts.select("*", *document_key())
    key_stats = keyed.groupBy(*DOCUMENT_KEY).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.octet_length("text").cast("long") + _ROW_BYTES).alias("n_bytes"),
    )
    is_skewed = (F.col("n_rows") > 1) & (
        F.col("n_bytes") > group_bytes * _SKEW_FRACTION
    )
    total_bytes, n_skewed_keys = key_stats.agg(
        F.sum("n_bytes"), F.count_if(is_skewed)
    ).first()
    if n_skewed_keys:
        skewed_keys = stage(key_stats.where(is_skewed))
        skewed_docs = keep_first(
            join_skewed(keyed, skewed_keys, DOCUMENT_KEY, "inner"),
            DOCUMENT_KEY,
            "n_rows",
        )
        unskewed = keyed.join(skewed_keys, DOCUMENT_KEY, "left_anti")
        texts = unskewed.select(*texts.columns).union(
            _replicate_rows(skewed_docs, group_bytes).select(*texts.columns)
        )
    return texts, (total_bytes or 0) // group_bytes + 1


def _replicate_rows(unique_docs: DataFrame, batch_bytes: int) -> DataFrame:
    """Replicate each row ``n_rows`` times, in batches so that no single task generates all the copies."""
    return (
        unique_docs.withColumn(
            "n_lots", F.least("n_rows", F.ceil(F.col("n_bytes") / batch_bytes))
        )
        .withColumn("lot", F.explode(F.sequence(F.lit(0), F.col("n_lots") - 1)))
        .repartition(default_task_count(unique_docs.sparkSession), "doc_hash", "lot")
        .withColumn("copy", F.explode(F.sequence("lot", F.col("n_rows") - 1, "n_lots")))
    )
