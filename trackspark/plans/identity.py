"""Aircraft identity reports covering transmitted tail numbers and registry match quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.functions.text import normalise_address, normalise_tail, to_address
from trackspark.operators.cleaning import raw_tracks
from trackspark.operators.components import connected_components
from trackspark.operators.joins import join_skewed
from trackspark.operators.labels import validate_registry, normalise_registry
from trackspark.operators.reports import parse_report_fields
from trackspark.operators.rows import with_columns_once
from trackspark.operators.scans import following, previous, running_sum
from trackspark.options import STANDARD, FeatureOptions
from trackspark.plans.features import block_features, extract_features
from trackspark.schema import AIRCRAFT_TYPE, REGISTRY_COLUMNS, UNKNOWN
from trackspark.scratch import checkpoint, stage_table
from trackspark.sources.tables import read_registry, read_reports


def registry_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registry matches for each tail number in the blocks, and check whether their types agree."""
    tails = (
        block_features(spark, data_dir)
        .groupBy(normalise_tail(F.col("tail")).alias("tail"))
        .agg(
            F.count("*").alias("n_blocks"),
            F.count_distinct("aircraft_id").alias("n_aircraft"),
        )
    )
    registry_counts = (
        normalise_registry(read_registry(spark, data_dir))
        .groupBy(F.col("registration").alias("tail"))
        .agg(
            F.count("*").alias("n_matches"),
            F.count_distinct(AIRCRAFT_TYPE).alias("n_types"),
        )
    )
    status = (
        F.when(F.col("n_matches") == 0, "unmatched")
        .when(F.col("n_matches") == 1, "unique")
        .when(F.col("n_types") > 1, "conflicting")
        .otherwise("repeated")
    )
    return (
        tails.join(registry_counts, "tail", "left")
        .fillna(0, ["n_matches", "n_types"])
        .withColumn("status", status)
    )


def audit_labels(
    reports: DataFrame, registry: DataFrame, options: FeatureOptions = STANDARD
) -> DataFrame:
    """Compare the types matched by tail number and by ICAO address for each aircraft in the feature table.

    Tail numbers are entered manually, while the address is fixed in the transponder, so ``differ`` suggests an incorrect
    label and ``address_only`` a recoverable one. Registry rows are used regardless of order, even without a registration.
    """
    validate_registry(registry)
    entries = registry.select(*REGISTRY_COLUMNS)
    by_tail = (
        extract_features(reports, entries, options)
        .groupBy("aircraft_id")
        .agg(F.count("*").alias("n_rows"), _concat_known_types().alias("tail_types"))
        .select(
            "aircraft_id",
            to_address(F.col("aircraft_id")).alias("address"),
            "n_rows",
            "tail_types",
        )
    )
    address_groups = entries.groupBy(
        normalise_address(F.col("icao24")).alias("address")
    )
    by_address = address_groups.agg(_concat_known_types().alias("address_types"))
    tail_types = F.col("tail_types")
    address_types = F.col("address_types")
    status = (
        F.when(tail_types == address_types, "agree")
        .when(tail_types != address_types, "differ")
        .when(tail_types.isNotNull(), "tail_only")
        .when(address_types.isNotNull(), "address_only")
        .otherwise("unlabelled")
    )
    return join_skewed(by_tail, by_address, ["address"]).withColumn("status", status)


def _concat_known_types() -> Column:
    """Aggregate distinct non-placeholder types into a sorted, comma-separated string, or null if there are none."""
    types = F.sort_array(
        F.collect_set(F.when(F.col(AIRCRAFT_TYPE) != UNKNOWN, F.col(AIRCRAFT_TYPE)))
    )
    return F.when(F.size(types) > 0, F.array_join(types, ","))


def address_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check feature labels against transponder addresses to find incorrect labels and recover missing ones."""
    return audit_labels(read_reports(spark, data_dir), read_registry(spark, data_dir))


def tail_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each aircraft's reported tail number was unchanged."""
    runs = (
        raw_tracks(read_reports(spark, data_dir), ("tail",))
        .where("tail IS NOT NULL")
        .map(
            with_columns_once,
            {**parse_report_fields(()), "tail": normalise_tail(F.col("tail"))},
        )
        .where("ts IS NOT NULL AND tail != ''")
        .select("aircraft_id", "ts", "seq", "tail")
        .ordered_by("ts", "seq")
        .sharing_slices()
        .scan(last_tail=previous("tail"), next_ts=following("ts"))
        .with_columns({"changed": F.expr("if(tail != last_tail, 1, 0)")})
        .scan(run_index=running_sum("changed"))
    )
    return runs.aggregate(
        ("aircraft_id", "run_index", "tail"),
        first_seen=F.min("ts"),
        last_seen=F.max("ts"),
        replaced_at=F.when(F.every(F.isnotnull("next_ts")), F.max("next_ts")),
        n_reports=F.count("*"),
    )


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group aircraft IDs transitively linked by shared tail numbers, exposing misspelled IDs and shared callsigns.

    Each ID is linked only to the minimum ID with the same tail number, so a widely shared tail adds one edge per ID.
    """
    id_tail_pairs = (
        read_reports(spark, data_dir)
        .where("aircraft_id IS NOT NULL")
        .select("aircraft_id", "tail")
        .distinct()
    )
    id_tail_pairs = stage_table(
        id_tail_pairs.withColumn("tail", normalise_tail(F.col("tail")))
    )
    min_id_by_tail = (
        id_tail_pairs.where("tail != ''")
        .groupBy("tail")
        .agg(F.min("aircraft_id").alias("owner"))
    )
    edges = stage_table(join_skewed(id_tail_pairs.distinct(), min_id_by_tail, ["tail"]))
    components = connected_components(edges.select("aircraft_id", "owner")).toDF(
        "aircraft_id", "leader"
    )
    tail_counts = edges.groupBy("aircraft_id").agg(
        F.count_if(F.col("owner") == F.col("aircraft_id")).alias("n_owned")
    )
    labelled = tail_counts.join(components, "aircraft_id", "left")
    members = checkpoint(
        labelled.withColumn("group_id", F.nvl("leader", "aircraft_id"))
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("n_ids"), F.sum("n_owned").alias("n_tails")
    )
    return join_skewed(members, groups, ["group_id"]).select(
        "aircraft_id", "group_id", "n_ids", "n_tails"
    )
