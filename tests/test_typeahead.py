"""The typeahead job prunes candidate rows before the shuffle."""

from termweave.jobs import typeahead
from tests.probing import record_calls


def test_shuffles_only_top_candidates_per_prefix(spark, tmp_path, monkeypatch):
    books_df = spark.range(0, 900, 1, 1).selectExpr(
        "899 - id AS book_id", "if(id = 0, 'lamp lane', 'lamp') AS title"
    )
    books_df.write.parquet(str(tmp_path / "books.parquet"))
    prune_calls = record_calls(monkeypatch, typeahead, "_prefix_leaders")
    suggestions = (
        typeahead.typeahead_table(spark, str(tmp_path))
        .where("prefix = 'la'")
        .orderBy("place")
        .collect()
    )
    assert [(row.book_id, row.n_matches) for row in suggestions] == [
        (key, 900) for key in (899, 0, 1, 2, 3)
    ]
    assert prune_calls[0][-1].count() < 30
