"""Tests that requests with the same query text but different filters get only about one page of candidates each."""

from pyspark.sql import functions as F

from termweave import Index, IndexSpec, Paging, search
from termweave.operators import fulltext
from tests.comparing import assert_same_rows
from tests.probing import record_calls


def test_always_accepted_rows_limit_candidates_per_request(spark, monkeypatch):
    accepted_calls = record_calls(monkeypatch, fulltext, "accepted")
    df = spark.range(300).selectExpr("id", "'lantern' AS title", "1 AS shop")
    index = Index.of(df, IndexSpec("id", {"title": "A"}, include=("shop",)))
    request_rows = [
        ("lantern", 1, 0, 3, False),
        ("lantern", 1, 1, 100, False),
        ("lantern", 1, 2, 3, True),
    ]
    requests_df = spark.createDataFrame(
        request_rows,
        "query_text string, shop int, hidden int, take int, counts boolean",
    )
    filter_kwargs = {
        "options": ["hidden"],
        "accept": "id != hidden",
        "always_accepted": "id > 2",
    }
    paging = Paging(F.col("take"), total_count=F.col("counts"))
    hits_df = search(
        index, requests_df, paging=paging, scope=["shop"], **filter_kwargs
    ).hits()
    expected = [
        (hidden_id, key, 299 if exact_total else limit)
        for _, _, hidden_id, limit, exact_total in request_rows
        for key in range(limit + 1)
        if key != hidden_id
    ]
    assert_same_rows(hits_df.select("hidden", "id", "total").collect(), expected)
    assert accepted_calls[0][-1].count() == (2 + 3) + (2 + 100) + 299
