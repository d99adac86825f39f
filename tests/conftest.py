import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from aerocohort.session import build_session
from aerocohort.sources.workspace import new_scratch_folder
from tests.awkward import build_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with a half-hour UTC offset and DST to expose time zone dependencies."""
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(
    spark: SparkSession, data_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a directory containing the sample tables with edge-case rows appended."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), data_dir, **build_edge_case_tables()
    )


@pytest.fixture
def tables(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes rows by table name. Omitted tables are written empty."""
    return partial(write_tables, tmp_path / "data")


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output folder")


@pytest.fixture
def count_scratch(spark: SparkSession) -> Callable[[], int]:
    """Return a function that counts the remaining scratch tables created by this test."""
    root = Path(new_scratch_folder(spark, "scratch").removeprefix("file:")).parent
    preexisting = set(root.glob("scratch-*"))
    return lambda: len(set(root.glob("scratch-*")) - preexisting)


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-table code paths on small inputs: many partitions, no broadcasts, hot keys."""
    monkeypatch.setattr("aerocohort.operators.components.LINKS_PER_TASK", 50)
    monkeypatch.setattr("aerocohort.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("aerocohort.operators.joins.PAIRS_PER_TASK", 200)
    monkeypatch.setattr("aerocohort.operators.ordered.ROWS_PER_WINDOW", 10)
    monkeypatch.setattr("aerocohort.operators.proximity.CUBE_CAPACITY", 8)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
