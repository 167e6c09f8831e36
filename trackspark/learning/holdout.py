"""Train/test split by aircraft."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_ID_SUFFIXES = ("7", "8", "9")


def held_out() -> Column:
    """Return whether a row is in the holdout set. Splitting by aircraft prevents leakage from memorising one."""
    return F.substring("aircraft_id", -1, 1).isin(*HOLDOUT_ID_SUFFIXES)
