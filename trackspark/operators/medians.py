"""Compute exact medians per key without loading all of a hot key's values into one task.

Regular keys use Spark's ``percentile``, which buffers a key's distinct values in memory. For hot keys, the frequency
of each value is counted and a running sum of the frequencies across slices locates the one or two middle values.
For an even count, the median is their midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackspark.operators.groups import SkewAwareGroups
from trackspark.operators.scans import running_sum, total
from trackspark.scratch import stage_table


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Return the median of ``value_col`` per key as ``output_col``, omitting keys with only null values.

    ``weight`` optionally names a column holding each row's frequency.
    """
    frequency = F.col(weight) if weight else F.lit(1)
    groups = SkewAwareGroups.of(df.where(F.isnotnull(value_col)), *keys)
    regular = groups.whole.groupBy(*keys).agg(
        F.percentile(value_col, 0.5, frequency).alias(output_col)
    )
    return (
        regular
        if groups.hot is None
        else regular.union(
            _compute_hot_key_medians(groups, value_col, output_col, frequency)
        )
    )


def with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the per-key median of ``value_col`` to each row as ``output_col``."""
    groups = SkewAwareGroups.of(df, *keys)
    regular = groups.whole.withColumn(
        output_col, F.median(value_col).over(Window.partitionBy(*keys))
    )
    if groups.hot is None:
        return regular
    medians = stage_table(
        _compute_hot_key_medians(
            groups.where(F.isnotnull(value_col)), value_col, output_col, F.lit(1)
        )
    )
    return regular.unionByName(groups.hot.join(medians, list(keys), "left"))


def _compute_hot_key_medians(
    groups: SkewAwareGroups, value_col: str, output_col: str, frequency: Column
) -> DataFrame:
    middle_values = (
        groups.ordered_by(value_col)
        .map(
            lambda df: df.groupBy(*groups.keys, value_col).agg(
                F.sum(frequency).alias("copies")
            )
        )
        .scan(through=running_sum("copies"), n_values=total("copies"))
        .where("n_values BETWEEN 2 * (through - copies) AND 2 * through")
    )
    return middle_values.hot.groupBy(*groups.keys).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col)
    )
