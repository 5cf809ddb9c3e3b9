"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from itertools import count

import pytest

from tallycart import build_session
from tallycart.sources import store
from tests import shops
from tests.support import large_table_paths, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", spark_conf)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the sample tables with about 16,000 orders."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Path to the sample tables with about 160,000 orders."""
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("worked"), **shops.WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_shop(
        tmp_path_factory.mktemp("messy"), **shops.generate_messy_shop(seed=1)
    )


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("blank"), **shops.IDS_ONLY_SHOP)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with large_table_paths(spark):
        yield


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Inject a failure just before or after the n-th commit, and assert that the block raises."""

    @contextmanager
    def inject_failure(commit_number, after=False):
        original_commit = store.create_whole
        attempts = count(1)

        def failing_commit(*args):
            attempt = next(attempts)
            if attempt != commit_number or after:
                original_commit(*args)
            if attempt == commit_number:
                raise RuntimeError("simulated stop")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(store, "create_whole", failing_commit)
            yield

    return inject_failure
