import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from furrow.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.planted_panel import write_synthetic_panel


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    """Path to the 5-county dataset."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root):
    """Path to the 50-county dataset."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(small, tmp_path_factory):
    """The 50-county dataset with edge-case rows and skewed keys added to every table."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), small)


@pytest.fixture(scope="session")
def planted(tmp_path_factory):
    """A synthetic panel from a known model, with gaps, missing values and a county unseen in training."""
    return write_synthetic_panel(tmp_path_factory.mktemp("planted"))


@pytest.fixture
def out(tmp_path):
    """Path to a temporary output directory for a job."""
    return str(tmp_path / "out")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths on small data: many partitions, salting, no broadcast joins."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    monkeypatch.setattr("furrow.operators.downloads.LINES_PER_PIECE", 3)
    monkeypatch.setattr("furrow.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("furrow.operators.joins.ROWS_PER_TASK", 20)
    monkeypatch.setattr("furrow.operators.partials.FAN_IN", 3)
    yield
    for name in overrides:
        spark.conf.unset(name)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each Parquet write, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, *args, **kwargs):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
