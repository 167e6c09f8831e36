"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

from __future__ import annotations

import statistics
from collections.abc import Iterable, Mapping, Sequence

import numpy as np

from trackspark.functions.csv_text import NULL_MARKERS
from trackspark.schema import REPORT_COLUMNS
from trackspark.sources.report_files import HEADER_NAMES


def parse_csv_records(content: bytes) -> list[tuple[list[str], str | None]]:
    """Parse CSV one character at a time, returning each record's fields and its parse error, if any."""
    text = content.decode("utf-8", "surrogateescape").removeprefix("\ufeff")
    records, fields, line, state = [], [""], "", "field_start"
    for index, character in enumerate(text):
        if state != "quoted" and text[index : index + 2] == "\r\n":
            continue
        if state != "quoted" and character == "\n":
            if line.strip(" \t"):
                records.append((fields, False))
            fields, line, state = [""], "", "field_start"
            continue
        line += character
        if character == '"' and state in ("field_start", "quoted", "after_quote"):
            fields[-1] += '"' if state == "after_quote" else ""
            state = "after_quote" if state == "quoted" else "quoted"
        elif character == "," and state != "quoted":
            fields, state = [*fields, ""], "field_start"
        else:
            fields[-1] += character
            state = "quoted" if state == "quoted" else "plain"
    if line.strip(" \t"):
        records.append((fields, state == "quoted"))

    def detect_error(fields: list[str], has_open_quote: bool) -> str | None:
        if any("\udc80" <= character <= "\udcff" for character in "".join(fields)):
            return "bad_encoding"
        return (
            "open_quote"
            if has_open_quote
            else "too_many_fields" if len(fields) > len(records[0][0]) else None
        )

    return [
        (fields, detect_error(fields, has_open_quote))
        for fields, has_open_quote in records
    ]


def read_delivery(files: Mapping[str, bytes]) -> dict[str, list[tuple]]:
    """Return the expected rows for the ``audit``, strict ``scan``, lenient ``salvage`` and its ``quarantine``."""
    results = {"audit": [], "scan": [], "salvage": [], "quarantine": []}
    for path, content in sorted(files.items()):
        if not path.endswith(".csv") or any(
            segment.startswith(".") for segment in path.split("/")
        ):
            results["audit"].append((path, "ignored", None, None))
            continue
        records = parse_csv_records(content)
        header, header_error = records[0] if records else ([], None)
        errors = {error for _, error in records} - {None}
        file_errors = {
            "bad_encoding": "bad_encoding" in errors,
            "empty": not records,
            "malformed": errors,
        }
        status = next(
            (name for name, found in file_errors.items() if found),
            "ok" if "ID" in header else "no_id",
        )
        missing = ",".join(name for name in HEADER_NAMES.values() if name not in header)
        results["audit"].append(
            (
                path,
                status,
                *((len(records) - 1, missing) if status == "ok" else (None, None)),
            )
        )
        if header_error or "ID" not in header:
            continue
        for record_no, (fields, error) in enumerate(records[1:], start=1):
            values = {
                name: None if text in NULL_MARKERS else text
                for name, text in reversed([*zip(header, fields)])
            }
            row = (
                path,
                record_no,
                *(values.get(HEADER_NAMES[column]) for column in REPORT_COLUMNS),
            )
            results["quarantine" if error else "salvage"].append(
                (path, record_no, error) if error else row
            )
            if status == "ok":
                results["scan"].append(row)
    return results


def douglas_peucker(points: np.ndarray, tolerance: float) -> list[int]:
    """Return the indexes of the points retained by Douglas-Peucker simplification."""
    retained = {0, len(points) - 1}
    stack = [(0, len(points) - 1)]
    while stack:
        first, last = stack.pop()
        distances = {
            n: _distance_to_segment(points[n], points[first], points[last])
            for n in range(first + 1, last)
        }
        farthest = max(distances, key=distances.get, default=None)
        if distances and distances[farthest] > tolerance:
            retained.add(farthest)
            stack += [(first, farthest), (farthest, last)]
    return sorted(retained)


def _distance_to_segment(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> float:
    if (point - start) @ (end - start) <= 0:
        return float(np.linalg.norm(point - start))
    if (point - end) @ (start - end) <= 0:
        return float(np.linalg.norm(point - end))
    return float(
        np.linalg.norm(np.cross(point - start, end - start))
        / np.linalg.norm(end - start)
    )


def iterative_duration_filter(
    durations: Sequence[float],
) -> tuple[list[int | None], float]:
    """Return the filter pass that removes each duration (None if retained) and the median of the retained values."""
    removed_in = [None] * len(durations)
    for pass_no in range(1, len(durations) + 1):
        median = statistics.median(
            value for value, prior in zip(durations, removed_in) if not prior
        )
        removed_in = [
            prior or (pass_no if value > 1.5 * median else None)
            for value, prior in zip(durations, removed_in)
        ]
    return removed_in, median


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups: list[set] = []
    for edge in edges:
        connected = [group for group in groups if group.intersection(edge)]
        groups = [group for group in groups if group not in connected] + [
            set(edge).union(*connected)
        ]
    return {node: min(group) for group in groups for node in group}
