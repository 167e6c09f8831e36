"""Reference implementations of the jobs in plain DuckDB SQL, not tuned for scale. Tests compare job output to them.

Each file defines one result. A query can reference the input tables, or other SQL files by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*.sql")}


def build_statement(name: str, **overrides: str) -> str:
    """Build runnable SQL for one file. Each keyword overrides the file of that name wherever it is referenced."""
    return prepend_ctes(f"SELECT * FROM {name}", **overrides)


def prepend_ctes(query: str, **overrides: str) -> str:
    """Prepend the SQL files that ``query`` depends on, directly or transitively, as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _SQL_FILES and name not in ctes:
                body = overrides.get(name) or _SQL_FILES[name].read_text(
                    encoding="utf-8"
                )
                collect_ctes(body)
                ctes[name] = f"{name} AS (\n{body}\n)"

    collect_ctes(query)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query}\n)"


FLIGHT_FEATURES_DATED_DEDUP = build_statement(
    "flight_features", dedup_reports="SELECT * FROM dated_dedup_reports"
)

UPSERT_LATE_FEATURES = build_statement(
    "uncoded_features", reports="SELECT * FROM reports_with_late"
)

UNEXPIRED_FEATURES = build_statement(
    "uncoded_features", reports="SELECT * FROM unexpired_reports"
)

PARAMETER_SWEEP = "\nUNION ALL\n".join(
    "SELECT * FROM ("
    + build_statement(
        "run_summary", settings=f"SELECT {rows} AS min_rows, {size} AS sample_size"
    )
    + ")"
    for rows in (500, 1000)
    for size in (50, 100, 200)
)
