"""Column expressions for report dates and times. All are timezone-naive and independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder date for tracks that have times but no dates.
DEFAULT_DATE = "1970-01-01"

# Default Spark datetime patterns, matching what receivers usually write.
CLOCK_FORMAT = "H:mm:ss[.SSSSSS]"
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")
TIME_FORMATS = (CLOCK_FORMAT,)

# Lenient formats also accept spreadsheet output, e.g. 3/5/2024 2:03:02.861 PM. Unpadded formats parse padded dates too.
TWELVE_HOUR_FORMAT = "h:mm:ss[.SSSSSS] a"
UNPADDED_FORMATS = {"MM/dd/yyyy": "M/d/yyyy", "dd/MM/yyyy": "d/M/yyyy"}
LENIENT_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")
LENIENT_TIME_FORMATS = (CLOCK_FORMAT, TWELVE_HOUR_FORMAT)

_CLOCK_TIME = r"\A(?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
_TWELVE_HOUR_TIME = r"\A(?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d(?:\.\d{1,6})? (?i:[AP]M)\z"
_UNPADDED_DATE = r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"
_DATE_FIELDS = {"yyyy": r"(?!0000)\d{4}", "MM": r"\d\d", "dd": r"\d\d"}
_FIXED_WIDTH_FORMAT = re.compile(
    r"(yyyy|MM|dd)([-/. ]?)(yyyy|MM|dd)([-/. ]?)(yyyy|MM|dd)"
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _to_iso_date_string(text: Column, date_format: str) -> Column:
    """Reformat a date string as ``yyyy-MM-dd``, or return null on a format mismatch. The date may still be invalid.

    Common formats are parsed by position because Spark's parser throws and catches an exception for each mismatch.
    """
    if date_format in UNPADDED_FORMATS.values():
        positions = (
            date_format.split("/").index(field) + 1 for field in ("yyyy", "M", "d")
        )
        year, month, day = (
            F.split_part(text, F.lit("/"), F.lit(position)) for position in positions
        )
        return F.when(
            text.rlike(_UNPADDED_DATE),
            F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")),
        )
    format_match = _FIXED_WIDTH_FORMAT.fullmatch(date_format)
    if not format_match or not set(_DATE_FIELDS) <= set(format_match.groups()):
        return F.try_to_date(text, date_format).cast("string")
    pattern = "".join(
        _DATE_FIELDS.get(part) or re.escape(part) for part in format_match.groups()
    )
    fields = (
        text.substr(date_format.index(field) + 1, len(field)) for field in _DATE_FIELDS
    )
    return F.when(
        text.rlike(rf"\A{pattern}\z"),
        text if date_format == "yyyy-MM-dd" else F.concat_ws("-", *fields),
    )


def parse_date(text: Column, date_formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a string using the first format that yields a valid date, or return null if none does."""
    return F.coalesce(
        *(_to_iso_date_string(text, fmt).try_cast("date") for fmt in date_formats)
    )


def is_valid_date(text: Column) -> Column:
    """Check whether a string is a valid date in one of the default formats."""
    return parse_date(text).isNotNull()


def is_valid_time(text: Column) -> Column:
    """Check whether a string is a valid time of day in the default format. Null input yields null."""
    return text.rlike(_CLOCK_TIME)


def _to_24_hour_time(text: Column) -> Column:
    """Convert an AM/PM time string to 24-hour format, or return null for other input. 12 AM is midnight."""
    hour = (
        F.substring_index(text, ":", 1).try_cast("int") % 12
        + F.upper(text).endswith("PM").cast("int") * 12
    )
    minutes_and_seconds = F.substring_index(F.substring_index(text, " ", 1), ":", -2)
    return F.when(
        text.rlike(_TWELVE_HOUR_TIME), F.concat_ws(":", hour, minutes_and_seconds)
    )


def combine_date_time(
    date: Column, time: Column, time_formats: Sequence[str] = TIME_FORMATS
) -> Column:
    """Combine a date (or ``yyyy-MM-dd`` string) and a time string in one of ``time_formats`` into a timestamp."""

    def normalise_time(fmt: str) -> Column:
        if fmt == CLOCK_FORMAT:
            return F.when(is_valid_time(time), time)
        if fmt == TWELVE_HOUR_FORMAT:
            return _to_24_hour_time(time)
        return F.date_format(F.try_to_timestamp(time, F.lit(fmt)), "HH:mm:ss.SSSSSS")

    return F.concat(
        date.cast("string"), F.lit(" "), F.coalesce(*map(normalise_time, time_formats))
    ).try_cast("timestamp_ntz")


def to_timestamp(
    date: Column,
    time: Column,
    date_formats: Sequence[str] = DATE_FORMATS,
    time_formats: Sequence[str] = TIME_FORMATS,
) -> Column:
    """Parse date and time strings into a timestamp using the first matching format for each; null if invalid."""
    if tuple(date_formats) != DATE_FORMATS:
        return combine_date_time(parse_date(date, date_formats), time, time_formats)
    # The default date formats are mutually exclusive, so a single cast can validate both the date and the time.
    return combine_date_time(
        F.coalesce(*(_to_iso_date_string(date, fmt) for fmt in DATE_FORMATS)),
        time,
        time_formats,
    )


def seconds_interval(seconds: int | Column) -> Column:
    """Convert an integer number of seconds to an interval."""
    return F.expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def epoch_seconds(ts: Column) -> Column:
    """Return the time since the Unix epoch in fractional seconds."""
    return seconds_between(F.expr(_EPOCH), ts)


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed time in microseconds as a long."""
    return ((end - start).cast("decimal(18, 6)") * 1_000_000).cast("long")


def time_bucket_index(ts: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``ts``, counted from the Unix epoch."""
    whole_seconds = F.floor((ts - F.expr(_EPOCH)).cast("decimal(18, 6)")).cast("long")
    return F.floor(whole_seconds / bucket_seconds)


def period_start(bucket_index: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of a bucket indexed by :func:`time_bucket_index`."""
    return F.expr(_EPOCH) + seconds_interval(bucket_index * bucket_seconds)
