import os
from datetime import datetime

import pytest

from patchrank.session import build_session
from patchrank.sources import landing
from patchrank.sources.warehouse import Warehouse
from tests.support.tables import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.stage.maxConsecutiveAttempts": "50",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # The test tables are too small to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the larger sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def written(spark, monkeypatch):
    """Record every DataFrame written during the test."""
    written_dfs = []
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: written_dfs.append(df) or get_writer(df)),
    )
    return written_dfs


@pytest.fixture
def opened(monkeypatch):
    """Record the timestamps of landing batches in which any file is hashed or scanned."""
    batches = set()

    def spy_on(reader):
        def wrapper(spark, paths, *options):
            batches.update(
                datetime.fromisoformat(path.split("/landing/")[1].split("/")[1])
                for path in paths
            )
            return reader(spark, paths, *options)

        return wrapper

    for name in ("file_digests", "numbered_lines"):
        monkeypatch.setattr(landing, name, spy_on(getattr(landing, name)))
    return batches


@pytest.fixture
def inputs(spark, tmp_path_factory):
    """Return a factory that writes rows, keyed by table name, to a new input directory."""
    return lambda **tables: write_inputs(tmp_path_factory.mktemp("inputs"), **tables)
