from __future__ import annotations

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from hourbook.session import build_session, configured
from hourbook.sources.files import Files
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "hourbook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    """Parametrize a test over the sample and edge-case input directories."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and auto-broadcast joins to exercise large-scale plans."""
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, options):
        yield


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that simulates a crash just before or after the n-th commit."""

    @contextmanager
    def inject_failure(number: int, after: bool = False):
        original_create_text = Files.create_text
        call_counter = count(1)

        def create_text_or_fail(*args):
            should_fail = next(call_counter) == number
            if after or not should_fail:
                original_create_text(*args)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(Files, "create_text", create_text_or_fail)
            yield

    return inject_failure
