"""Window computations that propagate state across the slices of a large group.

A scan's value for a row is its local result within the row's slice, merged with the contribution of the other slices.
That contribution can be computed from just the first and last row of each slice.
Scans are executed by :class:`trackspark.operators.groups.SkewAwareGroups`.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Columns available to every scan: the zero-based row index within the slice, and the row count of earlier slices.
ROW, ROWS_BEFORE = "_row", "_rows_before"

_OVER_PRECEDING_ROWS = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_OVER_CUMULATIVE_ROWS = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
_OVER_ALL_ROWS = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)


@dataclass(frozen=True)
class Scan:
    """An ordered computation over a group, defined by four SQL expressions.

    Attributes:
        within: The local result over a ``{window}`` of rows. An unsliced group needs only this expression.
        summary: An aggregate that summarizes a slice from its first and last row and their ``{own}`` local results.
        across: The value propagated to a slice, computed from each ``{summary}`` in a ``{window}`` of slices.
        merge: The final result, combining the local result ``{own}`` with the propagated value ``{received}``.
    """

    within: str
    summary: str = "0"
    across: str = "0"
    merge: str = "{received}"


def position() -> Scan:
    """Return a scan for the zero-based row index within the group."""
    return Scan(ROW, merge=f"{ROWS_BEFORE} + {ROW}")


def group_size() -> Scan:
    """Return a scan for the number of rows in the group."""
    return Scan(
        f"count(*) {_OVER_ALL_ROWS}", "max({own})", "sum({summary}) " + _OVER_ALL_ROWS
    )


def total(column: str) -> Scan:
    """Return a scan for the sum over the whole group."""
    return Scan(
        f"sum({column}) {_OVER_ALL_ROWS}",
        "max({own})",
        "sum({summary}) " + _OVER_ALL_ROWS,
    )


def greatest(column: str) -> Scan:
    """Return a scan for the group maximum. For a boolean column, this is whether any row is true."""
    return Scan(
        f"max({column}) {_OVER_ALL_ROWS}",
        "max({own})",
        "max({summary}) " + _OVER_ALL_ROWS,
    )


def first_non_null(column: str) -> Scan:
    """Return a scan for the first non-null value in the group."""
    return Scan(
        f"first({column}) IGNORE NULLS {_OVER_ALL_ROWS}",
        "max({own})",
        "first({summary}) IGNORE NULLS " + _OVER_ALL_ROWS,
    )


def running_sum(column: str) -> Scan:
    """Return a scan for the cumulative sum, including the current row. The column must not contain nulls."""
    return Scan(
        within=f"sum({column}) {_OVER_CUMULATIVE_ROWS}",
        summary=_last_row_value("{own}"),
        across="sum({summary}) " + _OVER_PRECEDING_ROWS,
        merge="{own} + coalesce({received}, 0)",
    )


def preceding_max(column: str) -> Scan:
    """Return a scan for the maximum over all preceding rows."""
    return Scan(
        within=f"max({column}) {_OVER_PRECEDING_ROWS}",
        summary=_last_row_value(f"greatest({column}, {{own}})"),
        across="max({summary}) " + _OVER_PRECEDING_ROWS,
        merge="greatest({own}, {received})",
    )


def previous(column: str) -> Scan:
    """Return a scan for the last non-null value before the current row."""
    summary = _last_row_value(f"coalesce({column}, {{own}})")
    return Scan(
        _previous_non_null(column),
        summary,
        _previous_non_null("{summary}"),
        "coalesce({own}, {received})",
    )


def following(column: str) -> Scan:
    """Return a scan for the first non-null value after the current row."""
    summary = _first_row_value(f"coalesce({column}, {{own}})")
    return Scan(
        _next_non_null(column),
        summary,
        _next_non_null("{summary}"),
        "coalesce({own}, {received})",
    )


def nearest_non_nulls(column: str) -> tuple[Scan, Scan]:
    """Return :func:`previous` and :func:`following` scans where ``column`` is null. Other rows get null to save space."""

    def mask_non_null_rows(value: str) -> str:
        return f"if({column} IS NULL, {value}, NULL)"

    scans = (previous(column), following(column))
    return tuple(
        replace(
            scan,
            within=mask_non_null_rows(scan.within),
            merge=mask_non_null_rows(scan.merge),
        )
        for scan in scans
    )


def local_position() -> Scan:
    """Return a scan for the slice-relative row index, comparable with the indexes from :func:`gap_endpoints`."""
    return Scan(ROW, merge=ROW)


def gap_endpoints(column: str) -> tuple[Scan, Scan]:
    """Return scans for the ``value`` and row index ``at`` of the nearest non-null rows before and after each null."""
    indexed_value = _value_with_position(column, ROW)

    def shift_position(endpoint: str, sign: str) -> str:
        return _value_with_position(
            f"({endpoint}).value", f"({endpoint}).at {sign} {ROWS_BEFORE}"
        )

    return tuple(
        Scan(
            within=f"if({column} IS NULL, {find_nearest(indexed_value)}, NULL)",
            summary=get_boundary_value(f"coalesce({indexed_value}, {{own}})"),
            across=shift_position(find_nearest(shift_position("{summary}", "+")), "-"),
            merge="coalesce({own}, {received})",
        )
        for find_nearest, get_boundary_value in (
            (_previous_non_null, _last_row_value),
            (_next_non_null, _first_row_value),
        )
    )


def _value_with_position(value: str, row_index: str) -> str:
    return (
        f"if({value} IS NULL, NULL, named_struct('at', {row_index}, 'value', {value}))"
    )


def _previous_non_null(value: str) -> str:
    return f"last({value}) IGNORE NULLS {_OVER_PRECEDING_ROWS}"


def _next_non_null(value: str) -> str:
    # A frame that ends at UNBOUNDED FOLLOWING is rescanned for every row; lead() takes linear time.
    return f"lead({value}) IGNORE NULLS OVER ({{window}})"


def _first_row_value(value: str) -> str:
    return f"min_by({value}, {ROW})"


def _last_row_value(value: str) -> str:
    return f"max_by({value}, {ROW})"
