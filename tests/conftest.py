"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from termweave.session import get_local_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_local_session()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the sample tables at the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Write small tables of edge-case rows and return their directory."""
    return odd_tables.write(
        spark, tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture
def plan(capsys):
    """Return a function that captures a DataFrame's physical plan as a string."""

    def get_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan
