from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tests.made_up import write_edge_case_tables
from trackspark.operators.groups import HOT_ROWS_SETTING
from trackspark.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # DST starts in this zone during the month the reports cover, which exposes any time zone dependence.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # The suite's many short queries run faster without the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables of boundary values and dirty data, and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark settings for one test. Teardown unsets them, so use only for settings left at their default."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(params=["whole", "sliced"])
def either_layout(request: pytest.FixtureRequest, configure) -> None:
    """Run a test twice: with the defaults, and with every group of more than three rows treated as a hot key."""
    if request.param == "sliced":
        configure(HOT_ROWS_SETTING, 3)


@pytest.fixture
def unreliable(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[[DataFrame], DataFrame]:
    """Fail each ``mapInArrow`` task at the end of its first attempt; return a function that adds such a step."""
    dataframe_class = type(spark.range(0))
    map_in_arrow = dataframe_class.mapInArrow

    def flaky_map_in_arrow(df: DataFrame, func: Callable, schema: object) -> DataFrame:
        def fail_first_attempt(batches: Iterator) -> Iterator:
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of a task")

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_class, "mapInArrow", flaky_map_in_arrow)
    return lambda df: df.mapInArrow(iter, df.schema)
