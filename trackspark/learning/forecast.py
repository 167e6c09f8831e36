"""Forecast an aircraft's position one minute ahead.

The displacement is modelled as a weighted sum of the last three ten-second steps and a constant-turn-rate arc term.
Weights are shared across all three axes, so the model is independent of location. The fit minimises the sum of
Euclidean errors rather than squared errors, which would be dominated by outlier positions.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.functions.geo import AXES, dot, norm
from trackspark.functions.times import seconds_interval
from trackspark.learning.holdout import held_out
from trackspark.operators.fixes import GRID_SECONDS, MAX_PLAUSIBLE_SPEED_M_S, resample
from trackspark.scratch import checkpoint, new_scratch_path
from trackspark.sources.sinks import write_table
from trackspark.sources.tables import read_reports, create_small_table

HORIZON_STEPS = 6
STEPS = ("step1", "step2", "step3")
TERMS = (*STEPS, "arc")
CONSTANT_VELOCITY_WEIGHTS = (float(HORIZON_STEPS), 0.0, 0.0, 0.0)

# Offset of each position in an example, in grid steps from the current time.
_STEP_OFFSETS = {"ago3": -3, "ago2": -2, "ago1": -1, "ago0": 0, "later": HORIZON_STEPS}
_MAX_STEP_M = MAX_PLAUSIBLE_SPEED_M_S * GRID_SECONDS
_IRLS_ITERATIONS = 6
_ERROR_FLOOR_M = 10.0


def build_forecast_examples(positions: DataFrame) -> DataFrame:
    """Build the ``TERMS`` features and ``move`` target for each resampled position that has all its lags and its lead.

    Each position is exploded to every example that uses it, which avoids a window over the whole track.
    """
    exploded = positions.withColumn(
        "moment", F.explode(F.lit(list(_STEP_OFFSETS.values())))
    )
    coordinates = (
        F.expr(f"max({axis}) FILTER (WHERE moment = {offset}) AS {name}_{axis}")
        for name, offset in _STEP_OFFSETS.items()
        for axis in AXES
    )
    pivoted = (
        exploded.withColumn(
            "grid_time",
            F.col("grid_time") - seconds_interval(F.col("moment") * GRID_SECONDS),
        )
        .groupBy("aircraft_id", "grid_time")
        .agg(F.count("*").alias("n_moments"), *coordinates)
        .where(F.col("n_moments") == len(_STEP_OFFSETS))
    )
    spans = {
        "step1": ("ago1", "ago0"),
        "step2": ("ago2", "ago1"),
        "step3": ("ago3", "ago2"),
        "move": ("ago0", "later"),
    }
    vectors = pivoted.selectExpr(
        "aircraft_id",
        "grid_time",
        *(f"ago0_{axis} AS {axis}" for axis in AXES),
        *(
            f"{end}_{axis} - {start}_{axis} AS {name}_{axis}"
            for name, (start, end) in spans.items()
            for axis in AXES
        ),
    )
    return _with_arc_term(_replace_outlier_steps(vectors))


def fit_forecast(examples: DataFrame) -> list[float]:
    """Fit one weight per term by iteratively reweighted least squares, defaulting to constant velocity without data.

    Each iteration runs one distributed aggregation of a small, fixed-size matrix.
    """
    examples = examples.where(
        norm(_vector_columns("move")) <= HORIZON_STEPS * _MAX_STEP_M
    )
    pairs = itertools.product(TERMS, (*TERMS, "move"))
    products = (
        " + ".join(f"{row}_{axis} * {column}_{axis}" for axis in AXES)
        for row, column in pairs
    )
    sums = [f"zeroifnull(sum(({product}) / error))" for product in products]
    weights = prior = np.array(CONSTANT_VELOCITY_WEIGHTS)
    for _ in range(_IRLS_ITERATIONS):
        error = norm(
            pred - actual
            for pred, actual in zip(
                _predict_displacement(weights), _vector_columns("move")
            )
        )
        weighted = examples.withColumn(
            "error", F.greatest(error, F.lit(_ERROR_FLOOR_M))
        )
        equations = np.reshape(weighted.selectExpr(*sums).first(), (len(TERMS), -1))
        weights = np.linalg.solve(
            equations[:, :-1] + np.eye(len(TERMS)), equations[:, -1] + prior
        )
    return weights.tolist()


def save_weights(spark: SparkSession, weights: Sequence[float], path: str) -> None:
    write_table(
        create_small_table(
            spark, list(zip(TERMS, weights)), "term string, weight double"
        ),
        path,
    )


def load_weights(spark: SparkSession, path: str) -> list[float]:
    weights = dict(spark.read.parquet(path).collect())
    return [weights[term] for term in TERMS]


def apply_forecast(examples: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return the predicted position, actual distance moved and prediction error for each example."""
    predicted = {
        f"predicted_{axis}": F.col(axis) + delta
        for axis, delta in zip(AXES, _predict_displacement(weights))
    }
    error = norm(
        F.col(f"predicted_{axis}") - F.col(axis) - F.col(f"move_{axis}")
        for axis in AXES
    )
    return examples.withColumns(predicted).select(
        "aircraft_id",
        "grid_time",
        held_out().alias("held_out"),
        norm(_vector_columns("move")).alias("moved_m"),
        *predicted,
        error.alias("error_m"),
    )


def position_forecast(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save a model, excluding the holdout aircraft, then return one-minute forecasts for all tracks."""
    examples = checkpoint(
        build_forecast_examples(resample(read_reports(spark, data_dir)))
    )
    model_path = model_path or new_scratch_path(spark, "forecast-model")
    save_weights(spark, fit_forecast(examples.where(~held_out())), model_path)
    return apply_forecast(examples, load_weights(spark, model_path))


def _vector_columns(name: str) -> list[Column]:
    return [F.col(f"{name}_{axis}") for axis in AXES]


def _predict_displacement(weights: Sequence[float]) -> list[Column]:
    return [
        dot((F.col(f"{term}_{axis}") for term in TERMS), map(float, weights))
        for axis in AXES
    ]


def _replace_outlier_steps(examples: DataFrame) -> DataFrame:
    """Replace each implausibly long step with the latest plausible step, or with zero if there is none."""
    flags = {
        f"{step}_flown": norm(_vector_columns(step)) <= _MAX_STEP_M for step in STEPS
    }
    imputed = {}
    for axis in AXES:
        valid_steps = {step: f"if({step}_flown, {step}_{axis}, NULL)" for step in STEPS}
        latest_valid = f"coalesce({', '.join(valid_steps.values())}, 0)"
        imputed |= {
            f"{step}_{axis}": F.expr(f"coalesce({valid_steps[step]}, {latest_valid})")
            for step in STEPS
        }
    return examples.withColumns(flags).withColumns(imputed).drop(*flags)


def _with_arc_term(examples: DataFrame) -> DataFrame:
    """Add the ``arc`` displacement at constant speed and turn rate, using ``next = 2 cos(angle) * last - prev``."""
    last = _vector_columns("step1")
    prev = _vector_columns("step2")
    cosine = F.coalesce(
        F.try_divide(dot(last, prev), norm(last) * norm(prev)), F.lit(1.0)
    )
    examples = examples.withColumn("twice_cosine", 2 * cosine)
    coeffs = [F.lit(1.0), F.col("twice_cosine")]
    while len(coeffs) <= HORIZON_STEPS:
        coeffs.append(coeffs[1] * coeffs[-1] - coeffs[-2])
    examples = examples.withColumns(
        {"of_last": sum(coeffs[1:]), "of_before": sum(coeffs[:-1])}
    )
    arc = {
        f"arc_{axis}": F.expr(f"of_last * step1_{axis} - of_before * step2_{axis}")
        for axis in AXES
    }
    return examples.withColumns(arc).drop("twice_cosine", "of_last", "of_before")
