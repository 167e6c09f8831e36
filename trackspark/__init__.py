"""Build model-ready feature tables from aircraft position reports with PySpark."""

import sys

from pyspark import cloudpickle

from trackspark.options import CARRY_FILL, DATED_DEDUP, STANDARD, FeatureOptions
from trackspark.plans.deliveries import FeatureRun, run_feature_job
from trackspark.plans.features import extract_features, write_features

__all__ = [
    "CARRY_FILL",
    "DATED_DEDUP",
    "STANDARD",
    "FeatureOptions",
    "FeatureRun",
    "extract_features",
    "run_feature_job",
    "write_features",
]

# Serialise the few Python functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
