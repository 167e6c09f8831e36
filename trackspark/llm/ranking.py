"""Top-k rows per group, for skewed data where one group may hold most of a table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackspark.session import default_task_count

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_FAN_IN = 4


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank`` column.

    For small ``k``, Spark applies the limit before the shuffle. For larger ``k``, each group is reduced over
    progressively fewer salt buckets, so no task after the first pass ranks more than a few times ``k`` rows per group.
    """

    def take_top_k(candidates: DataFrame, *partition_keys: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        return candidates.withColumn("rank", rank).where(F.col("rank") <= k)

    spark = df.sparkSession
    salt = F.xxhash64(*df.columns)
    if k >= int(spark.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        for level in range(
            math.ceil(math.log(default_task_count(spark), _FAN_IN)), 0, -1
        ):
            df = take_top_k(df, group_col, F.pmod(salt, F.lit(_FAN_IN**level)))
    return take_top_k(df, group_col)
