"""Label blocks from the aircraft registry and encode aircraft types as integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.functions.text import normalise_tail
from trackspark.operators.groups import scan_table
from trackspark.operators.scans import position
from trackspark.schema import (
    AIRCRAFT_TYPE,
    BLOCK_KEY,
    LABEL_COLUMNS,
    REGISTRY_COLUMNS,
    UNKNOWN,
    require_columns,
)
from trackspark.sources.tables import create_small_table

MAX_LOCAL_TYPES = 10_000

_COLLISION_SUFFIX = "_db"
_RESERVED_COLUMNS = ("type_code", "median_duration")


def validate_registry(registry: DataFrame | None) -> None:
    """Raise a ``ValueError`` if the registry is missing any of the three columns required for labelling."""
    if registry is not None:
        require_columns(registry.columns, REGISTRY_COLUMNS, "the aircraft registry")


def normalise_registry(registry: DataFrame) -> DataFrame:
    """Validate the registry and normalise its ``registration`` join key."""
    validate_registry(registry)
    return registry.withColumn("registration", normalise_tail(F.col("registration")))


def join_registry(blocks: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join blocks to the registry on normalised tail number, labelling unmatched blocks ``UNKNOWN``.

    A block is repeated for each matching registry row. Other registry columns pass through, suffixed with ``_db`` if
    they collide with a feature name. There is no broadcast hint because the registry grows with the fleet: Spark
    broadcasts it while it is under the session threshold, and above that AQE splits the skewed partitions.
    """
    used_names = {name.lower() for name in (*blocks.columns, *_RESERVED_COLUMNS)}
    renames = {
        name: name + _COLLISION_SUFFIX
        for name in registry.columns
        if name.lower() in used_names
    }
    lookup = normalise_registry(registry).withColumnsRenamed(renames)
    return (
        blocks.withColumn("tail", normalise_tail(F.col("tail")))
        .join(lookup, F.expr("tail = registration"), "left")
        .drop("registration")
        .fillna(UNKNOWN, list(LABEL_COLUMNS))
    )


def with_placeholder_labels(blocks: DataFrame) -> DataFrame:
    """Add ``UNKNOWN`` labels and a constant type code, for runs without a registry."""
    labels = {name: F.lit(UNKNOWN) for name in LABEL_COLUMNS}
    return blocks.withColumns({**labels, "type_code": F.lit(1).cast("long")})


def assign_type_codes(
    types: DataFrame,
    order_col: str,
    first_code: int = 1,
    max_local: int = MAX_LOCAL_TYPES,
) -> DataFrame:
    """Build a lookup table of consecutive ``type_code`` values, ordered by ``order_col``, from one row per type.

    Real fleets have a few dozen types, which are numbered on the driver. Above ``max_local``, numbering is distributed.
    """
    local_types = types.orderBy(order_col).select(AIRCRAFT_TYPE).take(max_local + 1)
    if len(local_types) <= max_local:
        codes = [
            (name, code) for code, (name,) in enumerate(local_types, start=first_code)
        ]
        return create_small_table(
            types.sparkSession, codes, f"{AIRCRAFT_TYPE} string, type_code bigint"
        )
    numbered = scan_table(types, order_col, number=position())
    return numbered.select(
        AIRCRAFT_TYPE, (F.col("number") + first_code).alias("type_code")
    )


def build_type_codes(labelled: DataFrame) -> DataFrame:
    """Assign 1-based type codes in order of first appearance by aircraft, block and registry row.

    Without ``reg_seq`` the registry rows are unordered, so ties within a block are broken by type name.
    """
    tiebreak_col = "reg_seq" if "reg_seq" in labelled.columns else AIRCRAFT_TYPE
    types = labelled.groupBy(AIRCRAFT_TYPE).agg(
        F.min(F.struct(*BLOCK_KEY, tiebreak_col)).alias("first_seen")
    )
    return assign_type_codes(types, "first_seen")


def extend_type_codes(codes: DataFrame, labelled: DataFrame) -> DataFrame:
    """Append codes for the new types in ``labelled`` in alphabetical order, preserving all existing codes."""
    max_code = codes.agg(F.max("type_code")).first()[0] or 0
    new_types = (
        labelled.select(AIRCRAFT_TYPE)
        .distinct()
        .join(codes, AIRCRAFT_TYPE, "left_anti")
    )
    return codes.unionByName(
        assign_type_codes(new_types, AIRCRAFT_TYPE, first_code=max_code + 1)
    )


def with_type_codes(labelled: DataFrame, codes: DataFrame) -> DataFrame:
    """Add a ``type_code`` column by looking up each row's aircraft type."""
    lookup = codes.select(F.col(AIRCRAFT_TYPE).alias("_coded_type"), "type_code")
    return labelled.join(
        lookup, F.col(AIRCRAFT_TYPE) == F.col("_coded_type"), "left"
    ).drop("_coded_type")
