"""Column expressions that parse numbers and registrations from strings. Invalid input yields null, never an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_OUTER_WHITESPACE = r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
_ASCII_WHITESPACE = " \t\n\v\f\r"
_ADDRESS_BITS = 24


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def to_number(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign and exponent as a double.

    The regex check runs first because a cast alone also accepts ``12d``, ``0x1p3`` and ``nan``.
    """
    number = F.when(text.rlike(_DECIMAL), text).cast("double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def normalise_tail(text: Column) -> Column:
    """Normalise a tail number or registration for matching: trim Unicode whitespace and convert to uppercase."""
    return F.upper(F.regexp_replace(text, _OUTER_WHITESPACE, ""))


def to_address(aircraft_id: Column) -> Column:
    """Convert a decimal aircraft ID to a transponder address (six lowercase hex digits), or null if invalid."""
    address = F.regexp_extract(aircraft_id, r"\A0*(\d{1,8})\z", 1).try_cast("int")
    return F.when(address < 2**_ADDRESS_BITS, F.format_string("%06x", address))


def normalise_address(text: Column) -> Column:
    """Normalise a registry hex address for matching: trim ASCII whitespace and convert to lowercase."""
    return F.lower(F.btrim(text, F.lit(_ASCII_WHITESPACE)))
