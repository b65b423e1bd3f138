"""Tests for what jobs write to their output directory and for idempotent reruns."""

import pytest

from termweave import ResultTable, SearchableTable
from termweave.jobs.book_feed import load_book_feed
from termweave.jobs.hit_reports import facet_hits
from termweave.jobs.migrations import migrate_index_specs
from termweave.jobs.tuning import typo_recovery
from termweave.jobs.typeahead import complete_words
from tests.brute_force import records, text
from tests.brute_force.tables import Tables
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def tables(odd_dir):
    return Tables(odd_dir)


def test_feed_load_is_idempotent_and_quarantines_invalid_lines_once(
    spark, tables, tmp_path
):
    def load_and_collect():
        load_book_feed(spark, tables.folder, str(tmp_path))
        index = SearchableTable(spark, str(tmp_path / "books")).index()
        return index.rows.collect() + index.terms.collect() + index.trigrams.collect()

    assert_same_rows(load_and_collect(), load_and_collect())
    validation_results = [
        (line["line_id"], records.validate_feed_line(line))
        for line in tables.rows("book_feed")
    ]
    rejected_df = (
        ResultTable(spark, str(tmp_path / "rejected_lines"))
        .read()
        .select("line_id", "verdict")
    )
    assert_same_rows(
        rejected_df.collect(),
        [result for result in validation_results if result[1] != "ok"],
    )


def test_migration_writes_output_only_for_valid_index_specs(spark, tables, tmp_path):
    migrate_index_specs(spark, tables.folder, str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["index_0", "index_1"]
