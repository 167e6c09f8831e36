"""Test data generators. All aircraft, registrations, weather reports and corrupt values are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trackspark.schema import NUMERIC_FIELDS, REPORT_COLUMNS

NOON = datetime(2024, 3, 5, 12)
METRES_PER_DEGREE = 111_200

_REPORT_ARROW_SCHEMA = pa.schema(
    [("seq", pa.int64()), *((name, pa.string()) for name in REPORT_COLUMNS)]
)
_REGISTRY_DETAIL_COLUMNS = (
    "registration",
    "icao24",
    "icaoaircrafttype",
    "manufacturer",
    "model_name",
    "built",
    "notes",
)

_EDGE_CASE_NUMBERS = [None] * 3 + [
    "",
    " ",
    "nan",
    "inf",
    "12d",
    "0x1p3",
    "1,200",
    "1e999",
    "١٢",
    "\t7.\n",
    "-.5",
    "+1E2",
]
_EDGE_CASE_DATES = [
    None,
    "2024-02-30",
    "20240301",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "1969-12-31",
    "12/31/9999",
]
_EDGE_CASE_TIMES = [
    None,
    "24:00:00",
    "no sync",
    "1:00:00",
    "01:00:00",
    "01:00:00.0",
    "02:30:60",
    "02:30:00.1234567",
]
_EDGE_CASE_TAILS = [
    None,
    None,
    None,
    "",
    "\xa0 ",
    "unknown",
    "straße",
    "\u3000shared\t",
    "CHAIN",
]
_METARS = [
    None,
    "",
    "AUTO 24008KT",
    "VRB04KT 10010KT",
    "X\n350105G120KT\tY",
    "/////KT",
    "24008kt",
    "A24008KT 09007KT",
]


def make_reports_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame of raw reports in the given arrival order. Columns missing from a row are null."""
    return spark.createDataFrame(make_reports_table(rows))


def make_reports_table(rows: Iterable[Mapping]) -> pa.Table:
    raw_rows = (
        {"seq": seq}
        | {
            name: value if name == "seq" or value is None else str(value)
            for name, value in row.items()
        }
        for seq, row in enumerate(rows)
    )
    return pa.Table.from_pylist(list(raw_rows), _REPORT_ARROW_SCHEMA)


def make_report(
    aircraft_id: str | None, offset_s: float, start: datetime = NOON, **fields
) -> dict:
    """Build a report timestamped ``offset_s`` seconds after ``start``."""
    date, time = (start + timedelta(seconds=offset_s)).isoformat().split("T")
    return {
        "aircraft_id": aircraft_id,
        "report_date": date,
        "report_time": time,
        **fields,
    }


def simulate_flight(
    aircraft_id: str,
    seconds: Iterable[float],
    lat: float = 46.0,
    lon: float = 8.0,
    heading: float = 90.0,
    speed: float = 120.0,
    turn_rate: float = 0.0,
    climb_rate: float = 0.0,
    start: datetime = NOON,
    **fields,
) -> Iterator[dict]:
    """Yield noise-free reports for a flight with constant speed, turn rate and climb rate."""
    prev_second = None
    for second in seconds:
        elapsed = second - (second if prev_second is None else prev_second)
        prev_second = second
        course = math.radians(heading + turn_rate * elapsed / 2)
        distance_m = speed * 1852 / 3600 * elapsed
        lat += distance_m * math.cos(course) / METRES_PER_DEGREE
        lon += (
            distance_m
            * math.sin(course)
            / METRES_PER_DEGREE
            / math.cos(math.radians(lat))
        )
        heading = (heading + turn_rate * elapsed) % 360
        motion = {
            "lat": lat,
            "lon": (lon + 180) % 360 - 180,
            "heading": heading,
            "speed": speed,
        }
        yield make_report(
            aircraft_id,
            second,
            start,
            altitude=8000 + climb_rate * second,
            **motion,
            **fields,
        )


def write_tree(root: Path, files: Mapping[str, bytes]) -> str:
    root.mkdir(exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all inputs except the raw files. One aircraft has a third of the reports; ``seq`` is sparse and partly negative."""
    rng = random.Random(seed)
    base_time = datetime(2024, 3, 10, 1, 50)

    def make_track(
        aircraft_id: str | None,
        n_reports: int,
        null_columns: tuple[str, ...] = (),
        **kwargs,
    ) -> list[dict]:
        intervals = rng.choices(
            [1, 1.25, 2, 10, 60, 60.5, 600, 600.5],
            [300, 60, 30, 8, 2, 1, 1, 1],
            k=n_reports,
        )
        kwargs = {
            "start": base_time,
            "speed": 40,
            "turn_rate": rng.choice([0, 2, -4]),
            "tail": f" t{aircraft_id}",
        } | kwargs
        rows = simulate_flight(
            aircraft_id, [sum(intervals[:i]) for i in range(n_reports)], **kwargs
        )
        return [_corrupt_row(row, rng) | dict.fromkeys(null_columns) for row in rows]

    main_rows = [
        *make_track("9", 2600, turn_rate=3),
        *make_track(
            "9", 1900, start=base_time + timedelta(days=1, seconds=1700), tail="shared"
        ),
        *make_track("007", 1150, turn_rate=2),
        *make_track("7", 1100, ("lat", "speed")),
        *make_track("\U0001f6e9", 1100, ("lon", "heading", "tail", "metar")),
        *make_track(
            "～",
            1100,
            lat=-0.001,
            lon=179.99,
            start=datetime(1969, 12, 31, 23, 50),
            turn_rate=2,
        ),
        *make_track(
            "near",
            300,
            lat=0.001,
            lon=-179.995,
            start=datetime(1969, 12, 31, 23, 50),
            turn_rate=2,
        ),
        *make_track("dateless", 1100, ("report_date",)),
        *make_track("almost", 990, turn_rate=-2),
        *make_track("clockless", 30, ("report_time",)),
        *make_track("", 40),
        *make_track(None, 40),
        *(make_report("101 points over", second) for second in range(1001)),
        *[make_report("stuck", 0, lat=90, lon=180, tail="CHAIN")] * 50,
    ]
    late_rows = [
        *rng.sample(main_rows, 200),
        *make_track("almost", 90, start=NOON),
        *make_track("new", 20),
        *make_track("007", 150, start=NOON),
    ]
    for name, rows, seq_column in (
        ("position_reports", main_rows, "seq"),
        ("late_reports", late_rows, "late_seq"),
    ):
        rows = rows + [
            row | {"speed": 1023} for row in rng.sample(rows, len(rows) // 50)
        ]
        arrival_order = sorted(
            range(len(rows)), key=lambda i: i + rng.choice([0, 0, 0, 0, 5, 900])
        )
        sequenced_rows = [
            rows[i] | {"seq": (seq - 500) ** 3} for seq, i in enumerate(arrival_order)
        ]
        table = make_reports_table(rng.sample(sequenced_rows, len(sequenced_rows)))
        source_files = pa.array(
            f"rx{seq % 3}/day/1.csv" for seq in table["seq"].to_pylist()
        )
        table = table.add_column(1, "source_file", source_files).rename_columns(
            {"seq": seq_column}
        )
        pq.write_table(table, output_dir / f"{name}.parquet")

    tails = [
        "T9",
        "t9\xa0",
        "T9",
        "T007",
        "T7",
        "STRASSE",
        " Unknown",
        " ",
        None,
        "SHARED",
        "Tdateless",
        "idle",
    ]
    registry_rows = [
        {"reg_seq": 100 - i} | _make_registry_details(tail, rng)
        for i, tail in enumerate(tails)
    ]
    pq.write_table(
        pa.Table.from_pylist(registry_rows), output_dir / "aircraft_registry.parquet"
    )
    changes = [
        ("t9", False),
        ("T9 ", None),
        ("T7", False),
        ("T7", True),
        (None, True),
        ("t～", False),
        ("no", True),
    ]
    updates = [
        {"update_seq": i}
        | _make_registry_details(tail, rng)
        | {"icaoaircrafttype": f"N{9 - i}", "withdrawn": withdrawn}
        for i, (tail, withdrawn) in enumerate(changes)
    ]
    pq.write_table(
        pa.Table.from_pylist(updates), output_dir / "registry_updates.parquet"
    )
    runs = [_make_job_run(run_id, rng) for run_id in range(400)]
    pq.write_table(
        pa.Table.from_pylist(runs + runs[::7]), output_dir / "job_runs.parquet"
    )


def _corrupt_row(row: dict, rng: random.Random) -> dict:
    row["metar"] = rng.choice(_METARS)
    row["heading"], row["speed"] = round(row["heading"]), row["speed"] + rng.randrange(
        9
    )
    if rng.random() < 0.2:
        year, month, day = row["report_date"].split("-")
        row["report_date"] = f"{month}/{day}/{year}"
    edge_cases = {
        "report_date": _EDGE_CASE_DATES,
        "report_time": _EDGE_CASE_TIMES,
        "tail": _EDGE_CASE_TAILS,
    }
    for name, values in (
        edge_cases | dict.fromkeys(NUMERIC_FIELDS, _EDGE_CASE_NUMBERS)
    ).items():
        if rng.random() < (0.02 if name.startswith("report") else 0.15):
            row[name] = rng.choice(values)
    return row


def _make_registry_details(registration: str | None, rng: random.Random) -> dict:
    values = (
        registration,
        rng.choice([None, "007512", "3e0713"]),
        rng.choice([None, "L1P", "l1p", "H1T", "L2J"]),
        "Flügel, Ltd.",
        rng.choice([None, " M-1 "]),
        "1999",
        rng.choice([None, 'two\r\nlines, "quoted"']),
    )
    return dict(zip(_REGISTRY_DETAIL_COLUMNS, values))


def _make_job_run(run_id: int, rng: random.Random) -> dict:
    durations = [
        None,
        math.nan,
        math.inf,
        0.0,
        -3.0,
        1.0,
        8.0,
        8.0,
        9.0,
        11.0,
        200.0,
        535.0,
        2.5,
    ]
    return {
        "run_id": run_id,
        "comparison_id": rng.choice([None, *range(25)]),
        "started_at": NOON,
        "run_method": rng.choice(
            [None, "cpu", "CPU", "cpu ", "gpu", "Gpu", "cpu_parallel", "CPU_PARALLEL"]
        ),
        "dataset_size": rng.choice([None, "small", "small", "Small", "large", "large"]),
        **{
            name: rng.choice(durations)
            for name in ("total_time", "read_time", "process_time", "post_time")
        },
        **{
            name: rng.choice([None, 0, 70])
            for name in ("processed_aircraft", "extracted_features", "files_processed")
        },
        "error_text": rng.choice([None] * 8 + ["", "out of memory"]),
    }
