"""Range-partition a table into balanced slices, deterministically across task retries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

MAX_SLICES = 65_536

_SAMPLES_PER_SLICE = 16
_KEY = "_sort_key"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RangeBoundaries:
    """The lower bounds of the slices on ``sort_key``, stored as the ``levels`` of a binary search tree, root first.

    The boundaries are quantiles of a fixed-size sample, so clusters and gaps in the keys don't unbalance the slices.
    They are embedded in the plan as literals, so a task retried after executor loss puts each row in the same slice.
    """

    sort_key: Column
    levels: Sequence[Column]

    @classmethod
    def of(
        cls, df: DataFrame, sort_cols: Sequence[str], n_rows: int, n_slices: int
    ) -> RangeBoundaries:
        """Compute the boundaries for a table of at most ``n_rows`` rows."""
        sort_key, n_slices = (
            F.col(sort_cols[0]) if len(sort_cols) == 1 else F.struct(*sort_cols)
        ), min(n_slices, MAX_SLICES)
        if n_slices <= 1:
            return cls(sort_key, [])
        keys = df.select(sort_key.alias("key"))
        sample = keys.sample(min(1.0, _SAMPLES_PER_SLICE * n_slices / n_rows), seed=0)
        quantiles = f"filter(keys, (key, i) -> i > 0 AND i % greatest(ceil(size(keys) / {n_slices}), 3) = 0) AS cuts"
        boundaries = sample.agg(
            F.sort_array(F.collect_list("key")).alias("keys")
        ).selectExpr(quantiles)
        strides = [2**bit for bit in reversed(range((n_slices - 1).bit_length()))]
        levels = (
            F.expr(f"filter(cuts, (cut, i) -> (i + 1) % {2 * stride} = {stride})")
            for stride in strides
        )
        levels_json = boundaries.select(
            *(F.to_json(level, _JSON_OPTIONS) for level in levels)
        ).first()
        level_type = ArrayType(keys.schema["key"].dataType)
        return cls(
            sort_key,
            [
                F.from_json(F.lit(level), level_type, _JSON_OPTIONS)
                for level in levels_json
            ],
        )

    def number(self) -> Column:
        """Return a row's slice number, which is non-decreasing in sort order."""
        return (
            F.aggregate(F.array(*self.levels), F.lit(0), self._descend)
            if self.levels
            else F.lit(0)
        )

    def add_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add :meth:`number` using one projection per level. Spark compiles projections but interprets a loop."""
        # This coalesce leaves the tasks unchanged, but gives the search its own codegen method. If fused with the
        # upstream operators, the generated method would be too large for the JVM to compile.
        df = df.coalesce(MAX_SLICES)
        boundaries = replace(self, sort_key=F.col(_KEY))
        df = df.withColumns({_KEY: self.sort_key, output_col: F.lit(0)})
        for level in self.levels:
            df = df.withColumn(
                output_col, boundaries._descend(F.col(output_col), level)
            )
        return df.drop(_KEY)

    def _descend(self, node: Column, level: Column) -> Column:
        return 2 * node + F.when(F.get(level, node) <= self.sort_key, 1).otherwise(0)
