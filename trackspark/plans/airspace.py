"""Airspace traffic density and aircraft proximity analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.operators.components import connected_components
from trackspark.operators.fixes import resample, to_fixes
from trackspark.operators.joins import join_skewed
from trackspark.operators.medians import compute_exact_medians
from trackspark.operators.proximity import find_encounters
from trackspark.operators.reports import conform
from trackspark.schema import POSITION_FIELDS
from trackspark.scratch import checkpoint, stage_table
from trackspark.sources.tables import read_reports

CELLS_PER_DEGREE = 64
MIN_BUSY_AIRCRAFT = 3

_CELL_KEY = ["cell_lat", "cell_lon"]

# Cell IDs are assigned in row-major order. The row length exceeds the grid width so IDs don't wrap at longitude 180.
_ROW_LENGTH = 400 * CELLS_PER_DEGREE
_FORWARD_NEIGHBOUR_OFFSETS = [1, _ROW_LENGTH - 1, _ROW_LENGTH, _ROW_LENGTH + 1]


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fix count, distinct aircraft count, mean speed and median altitude per 1/64-degree cell."""
    fixes = _gridded_fixes(read_reports(spark, data_dir), ("altitude", "speed"))
    partial_aggs = stage_table(
        fixes.groupBy(*_CELL_KEY, "aircraft_id", "altitude").agg(
            F.count("*").alias("n_fixes"),
            F.sum("speed").alias("speed_sum"),
            F.count("speed").alias("n_speeds"),
        )
    )
    cells = partial_aggs.groupBy(*_CELL_KEY).agg(
        F.sum("n_fixes").alias("n_fixes"),
        F.count_distinct("aircraft_id").alias("n_aircraft"),
        F.try_divide(F.sum("speed_sum"), F.sum("n_speeds")).alias("mean_speed"),
    )
    return cells.join(
        compute_exact_medians(
            partial_aggs, _CELL_KEY, "altitude", "median_altitude", weight="n_fixes"
        ),
        _CELL_KEY,
        "left",
    )


def busy_airspace_regions(
    spark: SparkSession, data_dir: str, min_aircraft: int = MIN_BUSY_AIRCRAFT
) -> DataFrame:
    """Group adjacent busy grid cells into connected regions, such as airfields and corridors."""
    cells = _gridded_fixes(read_reports(spark, data_dir), ()).groupBy(*_CELL_KEY)
    traffic = cells.agg(
        F.count("*").alias("n_fixes"),
        F.count_distinct("aircraft_id").alias("n_aircraft"),
    )
    cell_id = F.col("cell_lat").cast("long") * _ROW_LENGTH + F.col("cell_lon")
    busy_cells = stage_table(
        traffic.where(F.col("n_aircraft") >= min_aircraft).withColumn("node", cell_id)
    )

    neighbours = busy_cells.select(
        F.col("node").alias("origin"),
        F.explode(F.lit(_FORWARD_NEIGHBOUR_OFFSETS)).alias("offset"),
    )
    edges = neighbours.selectExpr("origin + offset AS node", "origin").join(
        busy_cells, "node", "left_semi"
    )
    labelled = busy_cells.join(connected_components(edges), "node", "left")
    members = checkpoint(labelled.withColumn("region", F.nvl("component", "node")))
    regions = members.groupBy("region").agg(
        F.min_by("cell_lat", "node").alias("region_lat"),
        F.min_by("cell_lon", "node").alias("region_lon"),
        F.count("*").alias("region_cells"),
        F.sum("n_fixes").alias("region_fixes"),
    )
    return join_skewed(members.select(*_CELL_KEY, "region"), regions, ["region"]).drop(
        "region"
    )


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all encounters in which two aircraft came within one nautical mile of each other."""
    return find_encounters(resample(read_reports(spark, data_dir)))


def _gridded_fixes(reports: DataFrame, fields: Sequence[str]) -> DataFrame:
    cell_columns = {
        f"cell_{name}": F.floor(F.col(name) * CELLS_PER_DEGREE).cast("int")
        for name in POSITION_FIELDS
    }
    return to_fixes(conform(reports, (*POSITION_FIELDS, *fields))).withColumns(
        cell_columns
    )
