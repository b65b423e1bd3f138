"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import duckdb
import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def corpus_dir():
    """Return the directory of sample tables with enough labelled documents for training."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def database(corpus_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{corpus_dir}/{name}.parquet'"
            )
        yield connection


@pytest.fixture(scope="session")
def odd_rows():
    return corpus.make_edge_case_rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return corpus.make_text_df(spark, odd_rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], corpus.DOCUMENT_SCHEMA)
