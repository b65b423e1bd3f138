"""Tests for URL rules, canonicalization and exact matching despite Bloom filter false positives. All URLs are made up."""

import pytest

from termweave.llm.queries import URL_RULES, url_verdicts
from termweave.llm.url_filter import UrlRule, filter_urls
from tests.llm.corpus import with_conflicting_columns

LISTED_URLS = [
    "https://shop.example.com/en/a?x=1&y=2",
    "http://example.org/fr/listed",
    "no scheme",
    None,
    None,
]
URL_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("http://other.NET/x?y#z", "other.net", "/x", "net/", "block"),
    ("http://other.net", "other.net", "", None, "allow"),
    ("http://other.net?a=/b", "other.net", "", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    (
        "http://a.b.Example.net/en/x",
        "a.b.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://anexample.net/en/x", "anexample.net", "/en/x", "net/", "block"),
    ("http://example.net/EN/x", "example.net", "/EN/x", "net/", "block"),
    (
        "x://example.com/de/#http://org/fr/",
        "example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    ("http://ÉCOLE.example.com/a\nb", "École.example.com", "/a\nb", None, "allow"),
    ("http://example.org/fr/listed", "example.org", "/fr/listed", "org/fr/", "allow"),
    (
        "http://WWW.shop.example.com:80/en/a/?y=2&utm_id=7&x=1#top",
        "www.shop.example.com:80",
        "/en/a/",
        None,
        "block",
    ),
    ("https://shop.example.com/en/a?x=1", "shop.example.com", "/en/a", None, "allow"),
    (
        "http://example.com/" + "long/" * 50_000,
        "example.com",
        "/" + "long/" * 50_000,
        None,
        "allow",
    ),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string")
    )


def test_edge_case_urls_get_expected_components_and_verdicts(spark):
    expected = [
        *((page_id, *case) for page_id, case in enumerate(URL_CASES)),
        (4, *URL_CASES[4]),
        (None, *URL_CASES[14]),
    ]
    verdicts_df = filter_urls(
        make_pages_df(spark, [row[:2] for row in expected]),
        make_pages_df(spark, enumerate(LISTED_URLS)),
        URL_RULES,
    )
    actual = verdicts_df.select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        ((row[0], *row[2:]) for row in expected), key=repr
    )


@pytest.mark.parametrize("max_filter_bytes", [64, 2**20])
def test_blocklist_is_exact_even_with_saturated_bloom_filter(
    spark, monkeypatch, max_filter_bytes
):
    monkeypatch.setattr("termweave.operators.joins.MAX_UNSPLIT_ROWS", 100)
    pages_df = spark.range(6000).selectExpr(
        "id AS page_id", "concat('http://example.com/', least(id, 3999)) AS url"
    )
    rows = filter_urls(
        pages_df, pages_df.where("page_id % 3 = 0"), max_filter_bytes=max_filter_bytes
    ).collect()
    assert sorted((row.page_id, row.verdict == "block") for row in rows) == [
        (page_id, min(page_id, 3999) % 3 == 0) for page_id in range(6000)
    ]


def test_handles_empty_inputs_and_prefers_block_rule_on_tie(spark):
    empty_df = make_pages_df(spark, [])
    pages_df = make_pages_df(spark, [(1, "http://a.example/b/c")])
    assert filter_urls(empty_df, pages_df).collect() == []
    rules = [UrlRule("allow", "a.example"), UrlRule("block", "example", "/b/")]
    assert filter_urls(pages_df, empty_df, rules).first().verdict == "block"


def test_url_rule_rejects_invalid_action():
    with pytest.raises(ValueError, match="'allow' or 'block'"):
        UrlRule("deny", "example.com")


def test_url_verdicts_applies_rules_and_custom_blocklist(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, row[0]) for n, row in enumerate(URL_CASES)], "page_id bigint, url string"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    blocklist_df = spark.createDataFrame([(url,) for url in LISTED_URLS], "url string")
    actual = sorted(url_verdicts(spark, str(tmp_path), blocklist_df).collect())
    assert [row[1:5] for row in actual] == [row[1:] for row in URL_CASES]
