"""Join large tables on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split the skewed partitions of ``df``.

    AQE does not split partitions when the join shares its shuffle with an adjacent operator, e.g. when ``lookup`` or
    the join result is aggregated by the same keys. Null-safe equality partitions on derived expressions, so no other
    operator can reuse the shuffle. Null join keys still never match.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    non_null_lookup = lookup.dropna(subset=list(keys)).withColumnsRenamed(aliases)
    return df.join(non_null_lookup, condition, how).drop(*aliases.values())
