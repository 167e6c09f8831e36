"""General DataFrame helpers whose built-in Spark equivalents are slow or nondeterministic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the first row per key by ``order_by``; ``dropDuplicates`` would keep an arbitrary one. Null is a valid key.

    Spark also applies the limit before the shuffle, so a heavily duplicated key shuffles one row per input task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions in downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expression into every predicate that
    references it. Generator output is not inlined, so here each expression is evaluated once per row.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        F.inline(F.array(values)),
    )
