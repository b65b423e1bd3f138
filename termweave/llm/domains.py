"""A naive Bayes domain classifier for documents, implemented with built-in Spark functions only."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import (
    Sql,
    double,
    force_eager_eval,
    identifier,
    string_literals,
)
from termweave.llm.tasks import settle
from termweave.operators.joins import spread
from termweave.sources.workspace import release

# Maximum number of domains scored per pass; additional domains take additional passes. Together with the
# bucket count, this bounds the broadcast size per pass (8 MB at the defaults). It does not affect results.
DOMAINS_PER_PASS = 64
# Pseudo-count added to each bucket to smooth its likelihood ratios without favouring any domain.
SMOOTHING_WORDS = 50

_EMPTY_WORD_BUCKET = -1


@dataclass(frozen=True)
class DomainModel:
    """A fitted model: the domains, their priors, their shares of the training words, and their word counts.

    ``counts`` holds the non-zero word count ``n`` for each ``bucket`` and ``domain`` index.
    """

    domains: tuple[str, ...]
    priors: tuple[float, ...]
    word_shares: tuple[float, ...]
    n_buckets: int
    counts: DataFrame


def fit_domain_model(
    labelled_df: DataFrame,
    domains: Sequence[str] | None = None,
    *,
    text_col: str = "text",
    domain_col: str = "source",
    n_buckets: int = 2**14,
    max_examples: int = 2_000,
) -> DomainModel:
    """Fit the model by counting hashed words per domain in a labelled table.

    ``domains`` defaults to all distinct labels, with no limit on their number. Rows with a null or unknown
    label are ignored. A domain with more than ``max_examples`` rows is trained on a hash sample of about
    that many full texts. Sampled texts are deduplicated before their words are counted.
    """
    examples_df = labelled_df.selectExpr(
        f"string({identifier(domain_col)}) AS domain", f"{identifier(text_col)} AS text"
    )
    is_known = (
        F.col("domain").isNotNull()
        if domains is None
        else F.expr(f"{_number('domain', domains)} >= 0")
    )
    domain_sizes = dict(examples_df.where(is_known).groupBy("domain").count().collect())
    domain_names = tuple(sorted(domain_sizes if domains is None else set(domains)))
    row_counts = [domain_sizes.get(name, 0) for name in domain_names]

    sample_rates = double_array_literal(
        [max_examples / max(size, 1) for size in row_counts]
    )
    indexed_df = examples_df.selectExpr(
        f"{_number('domain', domain_names)} AS domain", "text"
    ).where("domain >= 0")
    sample_df = indexed_df.where(
        f"pmod(xxhash64(text), {2**32}) < get({sample_rates}, domain) * {2**32}"
    )
    counts_df, metrics = settle(
        sample_df.distinct()
        .selectExpr("domain", f"explode({_words('text')}) AS word")
        .selectExpr("domain", f"{_hash_bucket('word', n_buckets)} AS bucket")
        .where(f"bucket != {_EMPTY_WORD_BUCKET}")
        .groupBy("bucket", "domain")
        .agg(F.expr("count(*) AS n")),
        n_words="sum(n)",
    )
    word_counts = dict(counts_df.groupBy("domain").sum("n").collect())
    word_shares = tuple(
        word_counts.get(d, 0) / (metrics["n_words"] or 1)
        for d in range(len(domain_names))
    )
    n_smoothed = sum(row_counts) + len(domain_names)
    return DomainModel(
        domain_names,
        tuple((size + 1) / n_smoothed for size in row_counts),
        word_shares,
        n_buckets,
        counts_df,
    )


def compute_domain_posteriors(
    docs_df: DataFrame, model: DomainModel, declared_weight: float, evidence_words: int
) -> DataFrame:
    """Return ``n_tokens`` and the domain ``posterior`` per id, given rows of ``id``, ``declared`` and ``text``.

    Texts are tokenized on ASCII whitespace. The prior assigns ``declared_weight`` to the declared domain, if
    the model knows it, and distributes the rest by domain frequency. Words are far from independent, so the
    evidence of a longer text is scaled down to ``evidence_words`` tokens to avoid overconfident posteriors.
    """
    priors = double_array_literal(
        [(1 - declared_weight) * prior for prior in model.priors]
    )
    damping = f"{evidence_words} / greatest(n_tokens, {evidence_words})"
    logit = f"ln(get({priors}, d) + if(declared = d, {double(declared_weight)}, 0D)) + own * {damping}"
    return (
        _compute_evidence(docs_df, model)
        .selectExpr(
            "id", "n_tokens", f"transform(evidence, (own, d) -> {logit}) AS logits"
        )
        .withColumn("top", F.array_max("logits"))
        .withColumn("odds", F.expr("transform(logits, logit -> exp(logit - top))"))
        .withColumn(
            "total", F.expr("aggregate(odds, 0D, (so_far, each) -> so_far + each)")
        )
        .selectExpr(
            "id", "n_tokens", "transform(odds, each -> each / total) AS posterior"
        )
    )


def double_array_literal(values: Sequence[float]) -> Sql:
    """Build a SQL ``array<double>`` literal, for example with one value per domain."""
    return f"CAST(array({', '.join(map(double, values))}) AS array<double>)"


def _compute_evidence(docs_df: DataFrame, model: DomainModel) -> DataFrame:
    """Return the ``declared`` domain index, ``n_tokens`` and the per-domain ``evidence`` for each id.

    The texts are scanned once. When several passes are needed, they read the materialized word buckets.
    """
    words_df = (
        spread(docs_df, "id")
        .selectExpr(
            "id",
            f"{force_eager_eval(_number('declared', model.domains))} AS declared",
            "text",
        )
        .selectExpr("id", "declared", f"explode({_words('text')}) AS word")
        .selectExpr(
            "id", "declared", f"{_hash_bucket('word', model.n_buckets)} AS bucket"
        )
    )
    domain_indices = range(len(model.domains))
    if len(domain_indices) <= DOMAINS_PER_PASS:
        return _sum_evidence_for_domains(domain_indices, words_df, model)
    words_df, partial_dfs = settle(words_df)[0], []
    for start in domain_indices[::DOMAINS_PER_PASS]:
        partial_df = _sum_evidence_for_domains(
            domain_indices[start : start + DOMAINS_PER_PASS], words_df, model
        )
        partial_dfs.append(settle(partial_df.withColumn("first", F.lit(start)))[0])
    evidence_df, _ = settle(
        reduce(DataFrame.union, partial_dfs)
        .groupBy("id", "declared", "n_tokens")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(first, evidence))).evidence) AS evidence"
            )
        )
    )
    release(words_df, *partial_dfs)
    return evidence_df


def _sum_evidence_for_domains(
    numbers: range, words: DataFrame, model: DomainModel
) -> DataFrame:
    """Sum the log-likelihood ratios of each id's words for the domain indices in ``numbers``."""
    count_exprs = [F.expr(f"sum(if(domain = {d}, n, 0)) AS n_{d}") for d in numbers]
    ratios_df = (
        model.counts.groupBy("bucket")
        .agg(F.expr("sum(n) AS n"), *count_exprs)
        .selectExpr(
            "bucket",
            *(
                f"{_log_likelihood_ratio(f'n_{d}', model.word_shares[d])} AS ratio_{d}"
                for d in numbers
            ),
        )
    )
    sums_sql = ", ".join(f"sum(coalesce(ratio_{d}, 0D))" for d in numbers)
    return (
        words.join(F.broadcast(ratios_df), "bucket", "left")
        .groupBy("id")
        .agg(
            F.expr("max(declared) AS declared"),
            F.expr(f"count_if(bucket != {_EMPTY_WORD_BUCKET}) AS n_tokens"),
            F.expr(f"CAST(array({sums_sql}) AS array<double>) AS evidence"),
        )
    )


def _words(text: Sql) -> Sql:
    """Split a text on ASCII whitespace, keeping empty tokens so that even an empty text yields one element."""
    normalized = f"coalesce({text}, '')"
    for char_code in range(0x09, 0x0E):
        normalized = f"replace({normalized}, chr({char_code}), ' ')"
    return f"split({normalized}, ' ')"


def _hash_bucket(word: Sql, n_buckets: int) -> Sql:
    return f"if({word} = '', {_EMPTY_WORD_BUCKET}, pmod(hash({word}), {n_buckets}))"


def _number(name: Sql, domains: Sequence[str]) -> Sql:
    """Build the SQL for a domain's zero-based index, or -1 for a null or unknown name."""
    return f"coalesce(int(array_position(CAST(array({string_literals(domains)}) AS array<string>), {name})), 0) - 1"


def _log_likelihood_ratio(count: Sql, word_share: float) -> Sql:
    """Build the SQL for a bucket's smoothed log-likelihood ratio in one domain versus all domains.

    ``word_share`` is the domain's fraction of all training words.
    """
    if not word_share:
        return "0D"
    return f"ln(({count} / {double(word_share)} + {SMOOTHING_WORDS}) / (n + {SMOOTHING_WORDS}))"
