"""Helpers for comparing Spark results with expected rows from DuckDB or plain Python."""

from __future__ import annotations

from collections.abc import Collection
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TABLES = (
    "position_reports",
    "late_reports",
    "aircraft_registry",
    "registry_updates",
    "job_runs",
)


def run_sql(query: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query on the tables in ``data_dir``. Keyword arguments override tables by name."""
    with duckdb.connect() as connection:
        for name in TABLES:
            table = (
                overrides[name]
                if name in overrides
                else pq.read_table(Path(data_dir, f"{name}.parquet"))
            )
            connection.register(name, table)
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    angles: Collection[str] = (),
) -> None:
    """Assert equal schemas and rows, ignoring row order. Compare doubles with a tolerance and ``angles`` modulo 360."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=double_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name not in double_columns:
            assert actual[name].equals(expected[name]), _describe_first_difference(
                actual, expected, name
            )
            continue
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"{name} is null in other rows"
        actual_values = actual[name].to_numpy()
        expected_values = expected[name].to_numpy()
        if name in angles:
            actual_values = (
                expected_values + (actual_values - expected_values + 180) % 360 - 180
            )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-6, err_msg=name
        )


def _describe_first_difference(actual: pa.Table, expected: pa.Table, name: str) -> str:
    left, right = next(
        pair
        for pair in zip(actual.to_pylist(), expected.to_pylist())
        if pair[0][name] != pair[1][name]
    )
    return f"{name} differs: {left} != {right}"
