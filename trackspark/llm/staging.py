"""Staging tables for multi-step jobs, with cleanup so that disk usage doesn't accumulate across steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from trackspark.scratch import discard_stage, stage_table, watched_stages

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASH_JOIN_THRESHOLD_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def stage(
    df: DataFrame, spent: Iterable[DataFrame] = (), **options: object
) -> DataFrame:
    """Write ``df`` to shared storage, then delete that write's shuffle files and the staging tables in ``spent``.

    Later steps read from the written table, so losing an executor only reruns tasks of the current step.
    Joins can use a shuffled hash join and skip the sort if AQE finds that no partition of one side exceeds the
    session's advisory partition size.
    """
    conf = df.sparkSession.conf
    defaults = {
        _SHUFFLE_CLEANUP_SETTING: "true",
        _HASH_JOIN_THRESHOLD_SETTING: conf.get(_PARTITION_SIZE_SETTING),
    }
    unset_keys = [key for key in defaults if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, defaults[key])
    try:
        staged_df = stage_table(df, **options)
    finally:
        for key in unset_keys:
            conf.unset(key)
    for obsolete_df in spent:
        discard_stage(obsolete_df)
    return staged_df


def stage_with_cleanup(
    build_fn: Callable[..., DataFrame], *args: object, spent: Iterable[DataFrame] = ()
) -> DataFrame:
    """Stage the result of ``build_fn(*args)``, then delete its intermediate staging tables and those in ``spent``."""
    with watched_stages() as intermediates:
        df = build_fn(*args)
    return stage(df, spent=[*intermediates, *spent])
