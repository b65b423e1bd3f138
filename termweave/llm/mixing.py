"""Resample a corpus to target domain weights using soft domain assignments.

A document with n tokens, posterior p and sampling rate r contributes an expected r * n * p[d] tokens to
domain d. The rates are fitted by projected gradient descent on the squared differences between these
totals and the targets, each divided by the domain's available tokens. Under the token-weighted norm,
the loss gradient has a Lipschitz constant of 1, so a step size of 1 never overshoots. Each step makes one
pass over the posteriors and collects one sum per domain to the driver. Only built-in Spark functions are used.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import Sql, double, identifier, string_literals
from termweave.functions.sql import total as array_sum
from termweave.llm.domains import (
    DomainModel,
    compute_domain_posteriors,
    double_array_literal,
)
from termweave.llm.tasks import settle
from termweave.sources.workspace import release

logger = logging.getLogger(__name__)

# Up to this many domains, totals are computed as observed metrics during the write; above it, a groupBy is cheaper.
OBSERVED_DOMAINS = 64


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``rates``, with the target and expected token counts for each domain."""

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    n_steps: int

    def drawn(self, docs: DataFrame) -> DataFrame:
        """Return the resampled corpus: each row of ``docs`` with a non-null id, repeated ``n_copies`` times."""
        join_key = self.rates.columns[0]
        copies = self.rates.selectExpr(
            identifier(join_key), "explode(array_repeat(0, n_copies))"
        ).select(identifier(join_key))
        return docs.join(copies, join_key).select(*map(identifier, docs.columns))


def mix_domains(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float] | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    domain_col: str | None = "source",
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    trust: float = 0.95,
    evidence_words: int = 20,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> Mixture:
    """Fit a sampling rate between 0 and ``max_rate`` for each document and sample its number of copies.

    ``weights`` are the domains' shares of ``total_tokens``. They are normalized to sum to 1, omitted domains
    get zero, and the default is uniform. ``domain_col`` holds each document's declared domain, which is used
    as described in ``compute_domain_posteriors``. Fitting stops once all totals are within a relative
    ``tolerance`` of their targets or have converged; infeasible targets get a least-squares fit.

    ``total_tokens`` defaults to the corpus token count. In that case, a domain with too few tokens to fill
    its share has its target capped at what it can supply at ``max_rate``, a warning is logged, and the
    shortfall is redistributed to the other domains by weight.

    The rates DataFrame has the id, ``n_tokens``, the most likely ``domain``, all ``posteriors``, ``rate`` and
    ``n_copies``: the rate with unbiased stochastic rounding based on a hash of the id and ``seed``.
    Ties between domains are broken by name. A document with a null or unknown domain is classified by its
    full, untruncated text. A null or empty text has no tokens and is classified by its declared domain.
    Rows with the same id, including a null id, are merged into one document containing all their words.
    Other columns are ignored. If there are no domains or no tokens, all rates stay at the smaller of 1 and
    ``max_rate``. Empty input produces an empty result.
    """
    shares = _shares(model.domains, weights)
    if not 0 <= trust < 1 or max_rate <= 0 or tolerance <= 0:
        raise ValueError(
            "trust must be at least 0 and below 1, and max_rate and tolerance positive"
        )
    labeled_docs = docs.selectExpr(
        f"{identifier(id_col)} AS id",
        f"string({identifier(domain_col) if domain_col else 'NULL'}) AS declared",
        f"{identifier(text_col)} AS text",
    )
    posteriors = compute_domain_posteriors(labeled_docs, model, trust, evidence_words)
    state, available_tokens = _update_rates(posteriors, "1D", "1D", len(shares))
    if total_tokens is None:
        targets = _compute_default_targets(available_tokens, shares, max_rate)
    else:
        targets = [share * total_tokens for share in shares]
    state, expected, n_steps = _run_gradient_descent(
        state, available_tokens, targets, max_rate, tolerance
    )

    domain_names = f"CAST(array({string_literals(model.domains)}) AS array<string>)"
    uniform_sample = (
        f"shiftrightunsigned(xxhash64(id, {int(seed)}L), 11) / {double(2**53)}"
    )
    rates = state.selectExpr(
        f"id AS {identifier(id_col)}",
        "n_tokens",
        f"get({domain_names}, int(array_position(posterior, array_max(posterior))) - 1) AS domain",
        f"map_from_arrays({domain_names}, posterior) AS posteriors",
        "rate",
        f"int(floor(rate)) + int({uniform_sample} < rate - floor(rate)) AS n_copies",
    )
    return Mixture(
        rates,
        dict(zip(model.domains, targets)),
        dict(zip(model.domains, expected)),
        n_steps,
    )


def _shares(domains: Sequence[str], weights: Mapping[str, float] | None) -> list[float]:
    if weights is None:
        return [1 / len(domains) for _ in domains]
    if (
        set(weights) - set(domains)
        or min(weights.values(), default=0) < 0
        or not 0 < sum(weights.values()) < math.inf
    ):
        raise ValueError(
            f"weights must be for the domains {list(domains)}, not negative and not all zero"
        )
    return [weights.get(domain, 0) / sum(weights.values()) for domain in domains]


def _compute_default_targets(
    available_tokens: list[float], shares: list[float], max_rate: float
) -> list[float]:
    """Allocate token targets in proportion to shares, capping each domain at what it can supply (water-filling)."""
    by_limit = sorted(
        (max_rate * tokens / share, tokens, share)
        for tokens, share in zip(available_tokens, shares)
        if share
    )
    remaining_shares = list(accumulate(share for *_, share in reversed(by_limit)))
    n_tokens, capped_tokens, level = sum(available_tokens), 0.0, 0.0
    for (limit, tokens, _), remaining_share in zip(
        by_limit, reversed(remaining_shares)
    ):
        level = min(limit, (n_tokens - max_rate * capped_tokens) / remaining_share)
        capped_tokens += tokens
        if level < limit:
            break
    targets = [
        min(level * share, max_rate * tokens)
        for tokens, share in zip(available_tokens, shares)
    ]
    if n_capped := sum(limit < level for limit, *_ in by_limit):
        message = "%d of %d domains cannot fill their share at a rate of %g; aiming at %.0f of %.0f tokens"
        logger.warning(message, n_capped, len(shares), max_rate, sum(targets), n_tokens)
    return targets


def _update_rates(
    state: DataFrame, rate_expr: Sql, prev_rate_expr: Sql, n_domains: int
) -> tuple[DataFrame, list[float]]:
    """Materialize the documents with updated rates and sum the expected tokens for each domain."""
    updated = state.selectExpr(
        "id",
        "n_tokens",
        "posterior",
        f"{rate_expr} AS rate",
        f"{prev_rate_expr} AS last_rate",
    )
    if n_domains <= OBSERVED_DOMAINS:
        sum_exprs = {
            f"tokens_{d}": f"coalesce(sum(rate * n_tokens * posterior[{d}]), 0D)"
            for d in range(n_domains)
        }
        materialized, metrics = settle(updated, **sum_exprs)
        totals = {d: metrics[name] for d, name in enumerate(sum_exprs)}
    else:
        materialized, _ = settle(updated)
        exploded = materialized.selectExpr(
            "rate * n_tokens AS tokens", "posexplode(posterior) AS (domain, share)"
        )
        totals = dict(
            exploded.groupBy("domain").agg(F.expr("sum(tokens * share)")).collect()
        )
    release(state)
    return materialized, [totals.get(d, 0.0) for d in range(n_domains)]


def _run_gradient_descent(
    state: DataFrame,
    available_tokens: list[float],
    targets: list[float],
    max_rate: float,
    tolerance: float,
) -> tuple[DataFrame, list[float], int]:
    """Run projected gradient descent with Nesterov momentum, restarting the momentum whenever the loss increases.

    The totals are linear in the rates, so computing them at the lookahead point needs no extra pass over the data.
    """
    available_tokens = [max(tokens, 1e-12) for tokens in available_tokens]
    margins = [
        tolerance * (target or tokens)
        for target, tokens in zip(targets, available_tokens)
    ]

    def loss(totals: list[float]) -> float:
        return sum(
            (total - target) ** 2 / tokens
            for total, target, tokens in zip(totals, targets, available_tokens)
        )

    def is_close(totals: list[float], others: list[float], scale: float) -> bool:
        return all(
            abs(total - other) <= scale * margin
            for total, other, margin in zip(totals, others, margins)
        )

    totals = prev_totals = available_tokens if sum(available_tokens) >= 1 else targets
    n_steps = steps_since_restart = 0
    while True:
        momentum = max(steps_since_restart - 1, 0) / (steps_since_restart + 2)
        lookahead = [
            total + momentum * (total - prev)
            for total, prev in zip(totals, prev_totals)
        ]
        residuals = [
            (total - target) / tokens
            for total, target, tokens in zip(lookahead, targets, available_tokens)
        ]
        gradient = array_sum(
            f"zip_with(posterior, {double_array_literal(residuals)}, (share, excess) -> share * excess)"
        )
        next_rate = f"rate + {double(momentum)} * (rate - last_rate) - ({gradient})"
        prev_totals = totals
        state, totals = _update_rates(
            state,
            f"least(greatest({next_rate}, 0D), {double(max_rate)})",
            "rate",
            len(available_tokens),
        )
        n_steps = n_steps + 1
        steps_since_restart = (
            steps_since_restart + 1 if loss(totals) <= loss(prev_totals) else 0
        )
        if is_close(totals, targets, 1) or (
            is_close(totals, prev_totals, 0.1) and is_close(totals, lookahead, 0.1)
        ):
            return state, totals, n_steps
