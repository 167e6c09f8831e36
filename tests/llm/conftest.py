from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trackspark.llm.codec import DEFAULT_TOKENIZER, Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark: SparkSession) -> Vocabulary:
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the same vocabulary with Hugging Face ``tokenizers``, the reference implementation."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture
def scattered(spark: SparkSession, configure) -> Iterator[None]:
    """Force large-table query plans by disabling automatic broadcast joins and AQE partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
