"""A stream that incrementally updates each aircraft's flight legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackspark.operators.legs import (
    MAX_LEG_GAP_S,
    SPELL_FIELDS,
    SPELL_KEY,
    merge_spells_into_legs,
    build_spell_fixes,
    summarise_spells,
)
from trackspark.operators.reports import conform
from trackspark.operators.rows import keep_first
from trackspark.schema import FIX_KEY
from trackspark.scratch import checkpoint, stage_table
from trackspark.sources.batch_table import BY_AIRCRAFT, PartitionLayout
from trackspark.streaming.job import StreamJob

_BY_DAY = PartitionLayout("spell", f"spell * {MAX_LEG_GAP_S} div 86400")


class StreamingLegs(StreamJob):
    """Maintain one row per flight from batches that arrive in any order. A late fix can extend a leg or merge two.

    Only the ten-minute windows (spells) affected by a batch are re-aggregated from their fixes. The legs of the
    affected aircraft are then rebuilt from spell summaries, which are hundreds of times fewer than fixes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.fixes = self._append_table("fixes", _BY_DAY)
        self.spells = self._keyed_table("spells", *SPELL_KEY, layout=BY_AIRCRAFT)
        self.legs = self._keyed_table("legs", "aircraft_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return conform(stream, SPELL_FIELDS)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self.fixes.append(build_spell_fixes(batch_df), batch)
        affected_keys = stage_table(
            self.fixes.read([batch]).select(*SPELL_KEY).distinct()
        )
        fixes = self.fixes.read(near=affected_keys).join(
            affected_keys, list(SPELL_KEY), "left_semi"
        )
        self.spells.replace(
            summarise_spells(keep_first(fixes, FIX_KEY, "seq")), affected_keys, batch
        )

        spells = checkpoint(
            self.spells.read(near=affected_keys).join(
                affected_keys, "aircraft_id", "left_semi"
            )
        )
        self.legs.replace(
            merge_spells_into_legs(spells).drop("leg_index"), affected_keys, batch
        )

    def table(self) -> DataFrame:
        return self.legs.read()
