"""Column expressions that parse wind data from METAR weather reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A wind group: direction or VRB, speed, optional gust, unit. For example 24008KT or VRB04G17KT.
_WIND_GROUP = r"(?<!\S)(?:\d{3}|VRB)\d{2,3}(?:G\d{2,3})?KT(?!\S)"


def extract_wind_group(metar: Column) -> Column:
    """Return the first wind group, or an empty string if there is none. Only null input yields null."""
    return F.regexp_extract(metar, _WIND_GROUP, 0)


def wind_direction(wind_group: Column) -> Column:
    """Return the direction the wind blows from in degrees, or null if it is variable or the input isn't a wind group."""
    return F.when(
        wind_group.endswith("KT") & ~wind_group.startswith("VRB"),
        wind_group.substr(1, 3).cast("int"),
    )


def wind_speed(wind_group: Column) -> Column:
    """Return the sustained wind speed in knots, or null if the input isn't a wind group."""
    sustained_speed = F.substring_index(
        F.substring_index(F.substr(wind_group, F.lit(4)), "K", 1), "G", 1
    )
    return F.when(wind_group.endswith("KT"), sustained_speed.cast("int"))
