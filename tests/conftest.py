"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os

import pytest

from starhold.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    out = tmp_path_factory.mktemp("spark-out")
    session = local_session(
        app="starhold-tests",
        extra={"spark.checkpoint.dir": str(out / "checkpoints"), "spark.starhold.outputDir": str(out / "outputs")},
    )
    yield session
    session.stop()
