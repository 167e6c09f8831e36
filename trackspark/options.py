"""Configuration for a feature extraction run."""

from __future__ import annotations

from dataclasses import dataclass

from trackspark.functions.times import DATE_FORMATS, TIME_FORMATS

FILL_METHODS = ("linear", "carry")


@dataclass(frozen=True)
class FeatureOptions:
    """Options for transforming reports into feature rows.

    Attributes:
        min_rows: Tracks with fewer deduplicated reports are excluded.
        sample_size: Points per block.
        outlier_factor: Blocks longer than this multiple of their aircraft's median block duration are dropped.
        dedup_by_date: Include the date in the deduplication key, so equal times on different dates are distinct.
        fill: ``linear`` interpolates over gaps, ``carry`` forward-fills the last known value.
        keep_undated: Keep tracks that have no dates and order them by time of day.
        skip_missing_positions: Skip points without coordinates when computing ``distance`` instead of returning null.
        drop_untimed_blocks: Drop blocks missing an entry or exit time instead of giving them a duration of 0 seconds.
        date_formats: Spark datetime patterns, tried in order. The first that parses to a valid date is used.
        time_formats: Spark datetime patterns for times of day, tried in the same way.
    """

    min_rows: int = 1000
    sample_size: int = 100
    outlier_factor: float = 1.5
    dedup_by_date: bool = False
    fill: str = "linear"
    keep_undated: bool = False
    skip_missing_positions: bool = False
    drop_untimed_blocks: bool = False
    date_formats: tuple[str, ...] = DATE_FORMATS
    time_formats: tuple[str, ...] = TIME_FORMATS

    def __post_init__(self) -> None:
        if self.sample_size < 1:
            raise ValueError(f"sample_size must be at least 1, not {self.sample_size}")
        if not self.outlier_factor >= 1:
            raise ValueError(
                f"outlier_factor must be at least 1, not {self.outlier_factor}"
            )
        if self.fill not in FILL_METHODS:
            raise ValueError(f"fill must be one of {FILL_METHODS}, not {self.fill!r}")
        for name in ("date_formats", "time_formats"):
            if isinstance(formats := getattr(self, name), str) or not formats:
                raise ValueError(
                    f"{name} must be a tuple of at least one pattern, not {formats!r}"
                )


STANDARD = FeatureOptions()
CARRY_FILL = FeatureOptions(
    fill="carry",
    keep_undated=True,
    skip_missing_positions=True,
    drop_untimed_blocks=True,
)
DATED_DEDUP = FeatureOptions(dedup_by_date=True)
