"""Tests that index builds avoid sorting search vectors and the many trigram entries of long texts."""

from itertools import groupby

import pyarrow.parquet as pq

from termweave import IndexSpec, SearchableTable
from termweave.operators import joins
from termweave.operators.index import analyze_in_key_order
from tests.brute_force import text

TITLES = [
    " ".join(f"w{word}" for word in range(n, n + (80 if n % 2 else 3)))
    for n in range(40)
]


def assert_entries_complete_and_short_texts_sorted(trigram_dir):
    entries_by_file = [
        pq.read_table(file).to_pylist() for file in trigram_dir.rglob("*.parquet")
    ]
    stored = [
        (entry["row_key"], entry["trigram"])
        for entries in entries_by_file
        for entry in entries
        if entry["trigram"]
    ]
    assert sorted(stored) == sorted(
        (n, gram) for n, title in enumerate(TITLES) for gram in text.trigrams(title)
    )
    assert sorted(
        key for key, _ in groupby(key for key, _ in stored) if key % 2
    ) == list(range(1, len(TITLES), 2))
    for entries in entries_by_file:
        short_text_trigrams = [
            entry["trigram"] for entry in entries if entry["row_key"] % 2 == 0
        ]
        assert short_text_trigrams == sorted(short_text_trigrams)


def test_make_searchable_sorts_only_short_text_trigrams(spark, tmp_path):
    df = spark.createDataFrame(list(enumerate(TITLES)), "id int, title string")
    SearchableTable(spark, str(tmp_path)).create(df, None).make_searchable(
        IndexSpec("id", {"title": "A"})
    )
    (trigram_dir,) = tmp_path.rglob("trigrams")
    assert_entries_complete_and_short_texts_sorted(trigram_dir)


def test_sort_partition_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    spark.range(0, 500, 1, 1).selectExpr("id", "string(id) AS title").write.parquet(
        str(tmp_path / "rows")
    )
    monkeypatch.setattr(joins, "BYTES_PER_TASK", 50)
    analyzed_df = analyze_in_key_order(
        spark.read.parquet(str(tmp_path / "rows")), IndexSpec("id", {"title": "A"})
    )
    assert analyzed_df.rdd.getNumPartitions() > 64
