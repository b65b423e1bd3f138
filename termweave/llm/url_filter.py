"""Allow or block pages using host/path rules and a blocklist of canonical URLs.

The blocklist may be far too large to broadcast, so a blocked Bloom filter (Putze, Sanders and Singler,
2007) is broadcast instead. Most rows pass it without a shuffle. Only possible hits are shuffled to
an exact hash join with the blocklist, which removes the false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import Sql, identifier, string, struct
from termweave.llm.tasks import settle
from termweave.operators.joins import lookup_join

# A Bloom filter block is one cache line: eight 64-bit words. Each URL sets one bit in every word of its block.
WORDS_PER_BLOCK = 8
BYTES_PER_BLOCK = 8 * WORDS_PER_BLOCK

# Tracking query parameters, which do not affect the page content.
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """'allow' or 'block' the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"a rule's verdict is 'allow' or 'block', not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The rule name shown in the output, such as ``example.org/en/``."""
        return self.host + self.path

    def fits(self, host: Sql, path: Sql) -> Sql:
        """Return a SQL predicate that tests whether the rule matches a lowercased host and a path."""
        domain_suffix = string(f".{self.host.lower()}")
        return f"endswith(concat('.', {host}), {domain_suffix}) AND startswith({path}, {string(self.path)})"


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    bits_per_url: int = 16,
    max_filter_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Assign each page the verdict of the longest matching rule or, if none matches, 'block' if it is blocklisted.

    ``blocklist`` holds the URLs to block in its ``url_col`` column; both sides are compared in canonical
    form (see ``with_url_parts``). The broadcast Bloom filter never exceeds ``max_filter_bytes``. A blocklist
    too large for that limit only sends more rows to the exact join; the verdicts do not change.

    Returns the id, ``host``, ``path``, ``rule`` (null if none matches), ``verdict``, ``canonical_url`` and
    ``listed``; other columns are ignored. A URL that is null or lacks ``://`` has an empty host and
    path, is never listed and is allowed. Among rules of equal length, 'block' takes precedence. Very long URLs,
    duplicate rows and null ids get no special treatment, and either input may be empty.
    """
    blocked_urls, metrics = settle(
        with_url_parts(blocklist.select(F.col(identifier(url_col)).alias("url")))
        .select("canonical_url")
        .where("canonical_url IS NOT NULL")
        .distinct()
    )
    n_bytes = min(metrics["n_rows"] * bits_per_url // 8, max_filter_bytes)
    n_blocks = max(n_bytes // BYTES_PER_BLOCK, 1)
    urls = with_url_parts(
        pages.selectExpr(f"{identifier(id_col)} AS id", f"{identifier(url_col)} AS url")
    ).drop("url")
    probed = _probe_bloom_filter(
        urls, settle(build_bloom_blocks(blocked_urls, n_blocks))[0], n_blocks
    )
    bloom_misses = probed.where("NOT possible_hit").withColumn("listed", F.lit(False))
    flagged = bloom_misses.unionByName(
        _verify_against_blocklist(probed.where("possible_hit"), blocked_urls)
    )
    return flagged.withColumn(
        "fitting", F.expr(_longest_matching_rule(rules))
    ).selectExpr(
        f"id AS {identifier(id_col)}",
        "host",
        "path",
        "fitting.rule",
        "coalesce(fitting.verdict, if(listed, 'block', 'allow')) AS verdict",
        "canonical_url",
        "listed",
    )


def with_url_parts(df: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``canonical_url`` columns parsed from the ``url`` column.

    The canonical form drops the scheme, user info, ``www.``, default port, trailing slash, fragment and tracking
    parameters, and sorts the remaining parameters. It is null if the URL has no host.
    """
    host, path, query = (
        f"regexp_extract(coalesce(url, ''), {string(_URL_PARTS_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    canonical_host = (
        f"regexp_replace(host, {string(r'^([^@]*@)?(www\.)?|\.?(:80|:443)?\z')}, '')"
    )
    query_params = f"filter(split({query}, '&'), p -> p != '' AND NOT p RLIKE {string(_TRACKING_PARAM_PATTERN)})"
    canonical_query = f"nullif(array_join(sort_array({query_params}), '&'), '')"
    canonical_url = f"concat_ws('?', concat({canonical_host}, trim(TRAILING '/' FROM path)), {canonical_query})"
    return df.selectExpr(
        "*", f"translate({host}, '{_UPPER}', '{_LOWER}') AS host", f"{path} AS path"
    ).selectExpr("*", f"if(host = '', NULL, {canonical_url}) AS canonical_url")


def build_bloom_blocks(urls: DataFrame, n_blocks: int) -> DataFrame:
    """Build a Bloom filter over ``canonical_url`` with one row per block, omitting blocks with no bits set."""
    word_aggregates = (
        F.expr(f"bit_or({_bloom_bit_mask(word)}) AS word_{word}")
        for word in range(WORDS_PER_BLOCK)
    )
    return _with_bloom_hashes(urls, n_blocks).groupBy("block").agg(*word_aggregates)


def _with_bloom_hashes(urls: DataFrame, n_blocks: int) -> DataFrame:
    hashed = urls.selectExpr("*", "xxhash64(canonical_url) AS bits")
    return hashed.selectExpr("*", f"pmod(xxhash64(bits), {n_blocks}) AS block")


def _bloom_bit_mask(word_index: int) -> Sql:
    return f"shiftleft(1L, int(shiftright(bits, {6 * word_index}) & 63))"


def _probe_bloom_filter(
    urls: DataFrame, bloom_blocks: DataFrame, n_blocks: int
) -> DataFrame:
    all_bits_set = " AND ".join(
        f"(word_{word} & {_bloom_bit_mask(word)}) != 0"
        for word in range(WORDS_PER_BLOCK)
    )
    return (
        _with_bloom_hashes(urls, n_blocks)
        .join(F.broadcast(bloom_blocks), "block", "left")
        .selectExpr(
            *urls.columns,
            f"coalesce(canonical_url IS NOT NULL AND {all_bits_set}, false) AS possible_hit",
        )
    )


def _verify_against_blocklist(
    candidates: DataFrame, blocked_urls: DataFrame
) -> DataFrame:
    """Add the ``listed`` flag, looking up each distinct URL once regardless of how many rows share it."""
    candidates, _ = settle(candidates)
    url_counts = candidates.groupBy("canonical_url").count().hint("shuffle_hash")
    joined, metrics = settle(
        url_counts.join(
            blocked_urls.withColumn("listed", F.lit(True)), "canonical_url", "left"
        ),
        largest_group="coalesce(max(count), 0)",
    )
    listed_flags = joined.selectExpr("canonical_url", "listed IS NOT NULL AS listed")
    return lookup_join(
        candidates, listed_flags, ["canonical_url"], metrics["largest_group"]
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Sql:
    no_rule = "CAST(NULL AS struct<rule: string, verdict: string>)"
    cases = [
        f"WHEN {rule.fits('host', 'path')} THEN {struct({'rule': string(rule.name), 'verdict': string(rule.verdict)})}"
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    return f"CASE {' '.join(cases)} ELSE {no_rule} END" if cases else no_rule
