"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DOC_ID = 2**63 - 1
DOCUMENT_KEY = ["doc_order", "doc_hash"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise evaluate it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to prune other columns and avoid name collisions. Null text becomes empty."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty())


def document_key() -> list[Column]:
    """Return the two non-null ``DOCUMENT_KEY`` columns, which identify and order documents.

    Ids may be null or duplicated. Null ids sort last, and rows with the same id and text count as the same document.
    """
    doc_id = F.col("doc_id").cast("long")
    doc_hash = F.xxhash64(doc_id, text_or_empty())
    return [
        F.coalesce(doc_id, F.lit(MAX_DOC_ID)).alias("doc_order"),
        doc_hash.alias("doc_hash"),
    ]
