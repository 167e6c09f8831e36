"""Tests for the audit that compares labels from tail numbers and from transponder addresses, using synthetic data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.made_up import make_report, make_reports_df
from trackspark import FeatureOptions, extract_features
from trackspark.functions.text import to_address
from trackspark.plans.identity import audit_labels
from trackspark.schema import REGISTRY_COLUMNS
from trackspark.sources.tables import create_small_table

SCHEMA = ", ".join(f"{name} string" for name in REGISTRY_COLUMNS)


def test_to_address_accepts_only_unsigned_24_bit_decimal_integers(spark):
    addresses = {"0": "000000", "0" * 40 + "255": "0000ff", "16777215": "ffffff"}
    addresses |= dict.fromkeys(
        ["16777216", "9" * 40, "", "1.0", "+1", " 1", "1\n", "١", None]
    )
    ids = create_small_table(spark, [(text,) for text in addresses], "id string")
    assert dict(ids.select("id", to_address(F.col("id"))).collect()) == addresses


def test_audit_assigns_each_status(spark):
    tails = {
        "10": "N1",
        "11": "N2",
        "12": "N3",
        "013": "unlisted",
        "14": "N5",
        "10.0": "N3",
    }
    reports = [
        make_report(aircraft_id, second, tail=tail)
        for aircraft_id, tail in tails.items()
        for second in (0, 1)
    ]
    entries = [
        *[("n1", "\t00000A ", "L1P")] * 2,
        ("N1", "00000a", "H1T"),
        ("N2", "00000b", "l2j"),
        (None, "00000b", "L2J"),
        ("N3", "\xa000000c", "L1P"),
        ("other", "c", "L1P"),
        (None, "00000d", "H2T"),
        ("N5", "00000e", None),
        ("N5", "00000e", "UNKNOWN"),
        (None, None, "L4J"),
    ]
    audit = audit_labels(
        make_reports_df(spark, reports),
        create_small_table(spark, entries, SCHEMA),
        FeatureOptions(min_rows=2),
    )
    assert sorted(audit.collect()) == [
        ("013", "00000d", 1, None, "H2T", "address_only"),
        ("10", "00000a", 3, "H1T,L1P", "H1T,L1P", "agree"),
        ("10.0", None, 1, "L1P", None, "tail_only"),
        ("11", "00000b", 1, "l2j", "L2J,l2j", "differ"),
        ("12", "00000c", 1, "L1P", None, "tail_only"),
        ("14", "00000e", 2, None, None, "unlabelled"),
    ]


@pytest.mark.parametrize("job", [extract_features, audit_labels])
@pytest.mark.parametrize("absent", REGISTRY_COLUMNS)
def test_missing_registry_column_raises_before_reports_are_read(spark, job, absent):
    unreadable_df = spark.range(1).selectExpr(
        "id AS seq", "string(raise_error('read')) AS aircraft_id", "'' AS report_time"
    )
    with pytest.raises(ValueError, match=f"registry must have the column.s. {absent}$"):
        job(unreadable_df, create_small_table(spark, [], SCHEMA).drop(absent))
