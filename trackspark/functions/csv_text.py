r"""Column expressions that parse CSV text into records and fields.

The format is comma-separated UTF-8 with LF or CRLF line endings. A field that starts with a double quote extends to
the closing quote and may contain commas, line breaks and escaped (doubled) quotes; any other quote is a literal
character. Lines containing only spaces and tabs are skipped.

Spark's CSV source is not used because it matches columns by position across files, cannot distinguish records with
too few fields from those with too many, and silently replaces invalid bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CSV field values that are treated as null.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# All quantifiers are possessive, so matching runs in linear time with constant stack depth.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_CONTENT}'
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
_CLOSED_RECORD = rf"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+"
_LINE_WITHOUT_QUOTES = r'[^"\r\n]*+(?=\r?\n)'
_BLANK_LINES = r"(?:[ \t]*+\r?+\n)*+(?![ \t]*+\z)"
_NEXT_RECORD = (
    rf"\G{_BLANK_LINES}({_LINE_WITHOUT_QUOTES}|{_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
)

_SINGLE_BYTE_ENCODING = "ISO-8859-1"


def strip_bom(content: Column) -> Column:
    has_bom = F.startswith(content, F.lit(b"\xef\xbb\xbf"))
    return F.when(has_bom, F.substr(content, F.lit(4))).otherwise(content)


def split_records(content: Column) -> Column:
    """Split binary CSV content into records without line endings. An unclosed quote consumes the remaining content.

    Invalid bytes are preserved so that each record can still be checked with ``is_valid_utf8``.
    """
    text = content.cast("string")
    pattern = F.lit(_NEXT_RECORD)
    bytewise_records = F.transform(
        F.regexp_extract_all(F.decode(content, _SINGLE_BYTE_ENCODING), pattern),
        lambda record: F.encode(record, _SINGLE_BYTE_ENCODING).cast("string"),
    )
    return F.when(F.is_valid_utf8(text), F.regexp_extract_all(text, pattern)).otherwise(
        bytewise_records
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    return F.when(
        record.contains('"'), F.transform(_split_raw_fields(record), _unquote)
    ).otherwise(F.split(record, ","))


def split_nullable_fields(record: Column) -> Column:
    """Like :func:`split_fields`, but unquoted empty fields become null while quoted ones remain empty strings."""
    return F.transform(
        _split_raw_fields(record), lambda field: F.when(field != "", _unquote(field))
    )


def field_value(fields_col: str, index: str | int) -> Column:
    """Return the field at ``index`` in ``fields_col``, or null if it is missing or in ``NULL_MARKERS``."""
    return F.expr(
        f"if(get({fields_col}, {index}) IN {NULL_MARKERS!r}, NULL, get({fields_col}, {index}))"
    )


def field_count(record: Column) -> Column:
    """Count the fields in a record without parsing their values."""
    n_commas = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return F.when(
        record.contains('"'), F.array_size(_split_raw_fields(record))
    ).otherwise(n_commas + 1)


def has_unclosed_quote(record: Column) -> Column:
    return ~record.rlike(rf"\A{_CLOSED_RECORD}\z")


def ends_in_quotes(content: Column, starts_in_quotes: bool) -> Column:
    """Check whether binary content consisting of complete lines ends inside a quoted field."""
    return ~_restore_quote_state(content, starts_in_quotes).rlike(
        rf"\A{_CLOSED_RECORD}(?:\r?\n{_CLOSED_RECORD})*+\z"
    )


def next_record_offset(content: Column) -> Column:
    """Return the byte offset of the next record in content that starts inside quotes, or null if there is none."""
    partial_record = F.regexp_substr(
        _restore_quote_state(content, True), F.lit(rf"\A{_CLOSED_RECORD}\r?\n")
    )
    return F.length(partial_record) - 1


def _restore_quote_state(content: Column, in_quotes: bool) -> Column:
    text = F.decode(content, _SINGLE_BYTE_ENCODING)
    return F.concat(F.lit('"'), text) if in_quotes else text


def _split_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"))


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)
