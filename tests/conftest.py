import os
from itertools import count
from pathlib import Path

import pytest

from sshsift import scratch_scope
from sshsift.plans.catalog import JOBS
from sshsift.session import session_builder
from tests import awkward_fleet
from tests.builders import (
    EAGER_SPLIT_CONF,
    SMALL_DATA_CONF,
    session_settings,
    values,
    write_tables,
)


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a half-hour offset with DST to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


@pytest.fixture
def splitting(spark):
    with session_settings(spark, EAGER_SPLIT_CONF):
        yield


@pytest.fixture(params=["whole", "split"])
def either_way(request, spark):
    """Run a test twice: with each group in a single task, and with skewed groups split."""
    with session_settings(spark, EAGER_SPLIT_CONF if request.param == "split" else {}):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def run_job(spark, tmp_path):
    """Provide a function that runs a catalog job on given rows and returns sorted column values."""
    run_ids = count()

    def run(job: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        data_dir = write_tables(tmp_path / f"tables-{next(run_ids)}", **tables)
        with session_settings(spark, SMALL_DATA_CONF):
            return values(JOBS[job](spark, data_dir), *columns)

    return run


@pytest.fixture(scope="session")
def awkward_tables(session, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward-fleet")
    awkward_fleet.write(data_dir, seed=1)
    return str(data_dir)
