"""Tests that the build and read paths for large indexes reduce shuffle volume without changing results."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from termweave import IndexSpec, SearchableTable
from termweave.operators import changes, joins, parcels
from termweave.operators.index import in_key_order
from termweave.sources import segments
from tests.probing import record_calls, sum_shuffle_metric

N_ROWS = 6_000
SPEC = IndexSpec("id", {"title": "A"}, include=("shop",), cluster_by="shop")


def collect_row_counts(df):
    return Counter(map(repr, df.collect()))


def with_partition_id(df):
    return df.selectExpr("*", "spark_partition_id() AS partition")


@pytest.fixture(scope="module")
def rows(spark):
    words_expr = "transform(sequence(1, 40), i -> 'w' || pmod(hash(id, i), 900))"
    return spark.range(0, N_ROWS, 1, 2).selectExpr(
        "id", "id % 50 AS shop", f"array_join({words_expr}, ' ') AS title"
    )


@pytest.fixture(scope="module")
def built(spark, rows, tmp_path_factory):
    """Return a table with over 200,000 entries, its term index DataFrame and the recorded `described_lists` call."""
    with pytest.MonkeyPatch.context() as patch:
        write_calls = record_calls(patch, DataFrameWriter, "saveAsTable")
        dictionary_calls = record_calls(patch, segments, "described_lists")
        table = SearchableTable(spark, str(tmp_path_factory.mktemp("wordy"))).create(
            rows, SPEC
        )
    return table, write_calls[0][0]._df, dictionary_calls[0]


@pytest.fixture(scope="module")
def patched(spark, tmp_path_factory):
    """Create a table of 1,000 'lantern' rows, update 20 to 'candle', then delete the first 10 of those."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(0, 1000, 1, 1).selectExpr(
        "id", "1L AS shop", "'lantern' AS title"
    )
    table = SearchableTable(session, str(tmp_path_factory.mktemp("patched"))).create(
        df, SPEC
    )
    table.merge(
        df.where("id < 20").selectExpr("id", "shop", "'candle' AS title", "1 AS seq"),
        "seq",
    )
    table.merge(df.where("id < 10").selectExpr("*", "2 AS seq"), "seq", "true")
    return table


def test_large_change_set_does_not_shuffle_unchanged_rows(patched, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert sum_shuffle_metric(patched.index().terms, "shuffleRecordsWritten") < 150
    assert sum_shuffle_metric(patched.rows(), "shuffleRecordsWritten") < 150


@pytest.mark.parametrize("n_longs", [1, 2**18], ids=["crowded filter", "sparse filter"])
def test_key_filter_false_positives_do_not_drop_rows(patched, monkeypatch, n_longs):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(changes, "FILTER_LONGS", n_longs)
    entries = patched.index().terms.select("row_key", "term").collect()
    assert sorted(entries) == [
        (key, "candle" if key < 20 else "lantern") for key in range(10, 1000)
    ]


def test_packing_halves_shuffle_bytes_when_bucketing_entries(rows, built):
    table, written_df, _ = built
    stored_df = table.index().postings[0].entries(None)
    unpacked_bytes = sum_shuffle_metric(
        stored_df.repartition(8, "row_key"), "shuffleBytesWritten"
    )
    assert sum_shuffle_metric(written_df, "shuffleBytesWritten") < unpacked_bytes / 2
    expected_df = rows.selectExpr(
        "id AS row_key", "explode(array_distinct(split(title, ' '))) AS term"
    )
    assert collect_row_counts(
        table.index().terms.select("row_key", "term")
    ) == collect_row_counts(expected_df)


def test_packing_halves_shuffle_bytes_when_sorting_large_dictionary(built, monkeypatch):
    *args, packed_df = built[2]
    monkeypatch.setattr(parcels, "MAX_PARTITIONS", 0)
    unpacked_df = segments.described_lists(*args)
    assert (
        sum_shuffle_metric(packed_df, "shuffleBytesWritten")
        < sum_shuffle_metric(unpacked_df, "shuffleBytesWritten") / 2
    )
    assert collect_row_counts(packed_df) == collect_row_counts(unpacked_df)


def test_large_dictionary_files_are_range_partitioned_by_term(built):
    paths = Path(built[0].path).glob("segments/*/dictionary/*.parquet")
    terms_by_file = [pq.read_table(path)["term"].to_pylist() for path in sorted(paths)]
    terms = sum(terms_by_file, [])
    assert terms == sorted(terms) and max(map(len, terms_by_file)) < 2 * len(
        terms
    ) / len(terms_by_file)


@pytest.mark.parametrize(
    "key",
    ["xxhash64(id % 5000)", "concat(elt(int(id % 3) + 1, '', 'ｚ', '𝄞'), id % 999)"],
)
def test_packed_sort_reduces_shuffle_bytes_and_preserves_null_and_duplicate_keys(
    rows, tmp_path, monkeypatch, key
):
    rows.selectExpr(f"if(id % 500 = 0, NULL, {key}) AS key", "*").write.parquet(
        str(tmp_path / "rows")
    )
    stored_df = rows.sparkSession.read.parquet(str(tmp_path / "rows"))
    unpacked_df = in_key_order(stored_df, "key")
    monkeypatch.setattr(parcels, "MIN_PACKED_BYTES", 0)
    packed_df = in_key_order(stored_df, "key")
    assert sum_shuffle_metric(
        packed_df, "shuffleBytesWritten"
    ) < 0.7 * sum_shuffle_metric(unpacked_df, "shuffleBytesWritten")
    assert [row.key for row in packed_df.collect()] == [
        row.key for row in unpacked_df.collect()
    ]
    assert collect_row_counts(packed_df) == collect_row_counts(stored_df)
    partition_sizes = collect_row_counts(
        with_partition_id(packed_df).select("partition")
    ).values()
    assert (
        max(partition_sizes)
        < 2 * N_ROWS / rows.sparkSession.sparkContext.defaultParallelism
    )


def test_partition_by_hash_preserves_rows_and_matches_repartition(spark, monkeypatch):
    monkeypatch.setattr(parcels, "BYTES_PER_STEP", 1)
    edge_cases_df = spark.range(0, 12_000, 1, 1).selectExpr(
        "nullif(id % 97, 5) AS key",
        # X'FF41' is synthetic test data that is deliberately invalid UTF-8.
        "elt(int(id % 4) + 1, NULL, '', 'é𝄞', string(X'FF41')) AS `odd.text`",
        "CASE id % 3 WHEN 0 THEN array(int(id), NULL) WHEN 1 THEN array() END AS numbers",
        "if(id % 2 = 0, double('nan'), -0D) AS measure",
        "CAST(id / 7 AS decimal(8, 2)) AS price",
        "timestamp_micros(id) AS instant",
        "TIMESTAMP_NTZ '1500-01-01 00:00:00.000001' AS local",
        "DATE '1500-01-01' AS day",
        "tinyint(id % 5) AS grade",
        "id % 2 = 0 AS flag",
    )
    assert parcels.can_pack(edge_cases_df, 5) and not parcels.can_pack(
        edge_cases_df.selectExpr("INTERVAL 1 YEAR"), 5
    )
    packed_df, unpacked_df = (
        with_partition_id(partitioned_df).withColumn("bytes", F.hex("`odd.text`"))
        for partitioned_df in (
            parcels.partition_by_hash(edge_cases_df, 5, ["key"]),
            edge_cases_df.repartition(5, "key"),
        )
    )
    assert collect_row_counts(packed_df) == collect_row_counts(unpacked_df)
    assert (
        parcels.partition_by_hash(edge_cases_df.where("key < 0"), 5, ["key"]).collect()
        == []
    )
