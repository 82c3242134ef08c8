import os
from pathlib import Path

import pytest

from orderwire.session import build_session
from orderwire.sources import scratch
from tests.made_up import Tables
from tests.unruly import generate_fuzzed_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "orderwire tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The tests run many short jobs, which the optimising JIT compiler only slows down.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone. This zone has a DST gap on a date in the test data.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def unruly_dir(spark, tmp_path_factory) -> str:
    return generate_fuzzed_tables(seed=1).write(tmp_path_factory.mktemp("unruly"))


@pytest.fixture
def tables(spark) -> Tables:
    return Tables()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config until the end of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the code paths used for large tables."""
    for check_name in "is_large", "fills_cluster":
        monkeypatch.setattr(f"orderwire.operators.scans.{check_name}", lambda df: True)


@pytest.fixture
def scratch_codecs(monkeypatch):
    """Return a function that looks up the codecs of the test's scratch writes containing the given columns."""
    recorded_writes = []
    original_write = scratch._write

    def record_write(df, spark, codec=None):
        recorded_writes.append((set(df.columns), codec))
        return original_write(df, spark, codec)

    monkeypatch.setattr(scratch, "_write", record_write)
    return lambda *columns: {
        codec for names, codec in recorded_writes if names.issuperset(columns)
    }
