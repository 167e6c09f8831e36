"""Column names and schemas shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable

# Placeholder for a missing tail number, METAR, ICAO address or aircraft type.
UNKNOWN = "UNKNOWN"

POSITION_FIELDS = ("lat", "lon")
MOTION_FIELDS = ("speed", "heading", *POSITION_FIELDS)
NUMERIC_FIELDS = ("altitude", *MOTION_FIELDS)
TEXT_FIELDS = ("tail", "metar")
REPORT_FIELDS = (*NUMERIC_FIELDS, *TEXT_FIELDS)
REPORT_COLUMNS = ("aircraft_id", "report_date", "report_time", *REPORT_FIELDS)

# Raw report fields are all strings. ``seq`` is the arrival sequence number: unique, but not necessarily contiguous.
REPORT_SCHEMA = "seq bigint, " + ", ".join(f"{name} string" for name in REPORT_COLUMNS)

BLOCK_KEY = ("aircraft_id", "sample_index")
BLOCK_MEASURES = ("duration", "mean_speed", "mean_changeofheading", "distance")
BLOCK_COLUMNS = (
    "aircraft_id",
    "tail",
    "sample_index",
    "entry_time",
    "exit_time",
    *BLOCK_MEASURES,
)

FIX_KEY = ("aircraft_id", "ts")
LEG_KEY = ("aircraft_id", "leg_index")

AIRCRAFT_TYPE = "icaoaircrafttype"
LABEL_COLUMNS = ("icao24", AIRCRAFT_TYPE)
REGISTRY_COLUMNS = ("registration", *LABEL_COLUMNS)


def require_columns(
    columns: Iterable[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from the dataset."""
    columns = set(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise ValueError(f"{dataset_name} must have the column(s) {', '.join(missing)}")
