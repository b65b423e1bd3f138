"""Brute-force reference implementation of matching, ranking and search that evaluates every query against every row."""

import math
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations, pairwise
from typing import NamedTuple

from tests.brute_force import text


@dataclass(frozen=True)
class Config:
    text_search_config: str = "simple_unaccent"
    rank_function: str = "frequency"
    query_strategy: str = "adaptive"
    trigram_function: str = "similarity"
    fts_weight: float = 2.0
    trigram_weight: float = 1.0
    trigram_threshold: float = 0.3
    rank_normalization: int = 32
    prefix_fast_path_max_length: int = 6
    prefix_fast_path: bool = True
    rank_weights: tuple = (0.1, 0.2, 0.4, 1.0)

    def weight(self, label):
        return self.rank_weights["DCBA".index(label)]


DEFAULT_CONFIG = Config()


class Doc(NamedTuple):
    key: object
    row: dict
    vector: dict
    text: str


class Hit(NamedTuple):
    key: object
    score: float
    by_text: bool
    text_rank: float
    similarity: float
    row: dict


def build_docs(rows, key_column, weights, analyzer="simple_unaccent", max_length=1000):
    return [
        Doc(
            r[key_column],
            r,
            text.vector(r, weights, analyzer),
            text.search_text(r, weights, max_length),
        )
        for r in rows
    ]


def round_half_up(value, decimals=6):
    return float(
        Decimal(f"{float(value):.15g}").quantize(
            Decimal(10) ** -decimals, ROUND_HALF_UP
        )
    )


def find_clause_starts(clause, vector):
    term_positions = []
    for term_number, term in enumerate(clause.terms, 1):
        is_prefix = clause.ends_in_prefix and term_number == len(clause.terms)
        candidate_terms = (
            [doc_term for doc_term in vector if doc_term.startswith(term)]
            if is_prefix
            else [term]
        )
        term_positions.append(
            {
                position
                for doc_term in candidate_terms
                for position, _ in vector.get(doc_term, ())
            }
        )
    required = [
        (offset, positions)
        for offset, positions in enumerate(term_positions)
        if clause.terms[offset]
    ]
    return sorted(
        p
        for p in term_positions[0]
        if all(p + offset in positions for offset, positions in required)
    )


def count_matching_groups(tsquery, vector):
    return sum(
        all(bool(find_clause_starts(c, vector)) != c.negated for c in group)
        for group in tsquery
    )


def is_text_match(query, vector, analyzer="simple_unaccent"):
    return (
        count_matching_groups(
            text.web_form(query, analyzer) + text.prefix_form(query, analyzer), vector
        )
        > 0
    )


def find_matched_terms(tsquery, vector):
    query_terms = text.get_query_terms(tsquery)
    prefix = text.get_prefix_term(tsquery)
    return [
        term
        for term in vector
        if term in query_terms or (prefix and term.startswith(prefix))
    ]


def term_value(occurrences, config=DEFAULT_CONFIG):
    weights = [config.weight(label) for _, label in occurrences]
    max_weight = max(weights)
    return (
        sum(w / j**2 for j, w in enumerate(weights, 1))
        + max_weight
        - max_weight / (weights.index(max_weight) + 1) ** 2
    ) / 1.64493406685


def frequency_rank(tsquery, vector, config=DEFAULT_CONFIG):
    term_scores = [
        term_value(vector[term], config) for term in find_matched_terms(tsquery, vector)
    ]
    return sum(term_scores) / max(len(text.get_query_terms(tsquery)), 1)


def is_conjunctive(tsquery):
    return (
        len(tsquery) == 1
        and len(text.get_query_terms(tsquery)) > 1
        and not (len(tsquery[0]) == 1 and tsquery[0][0].negated)
    )


def proximity(tsquery, vector, config=DEFAULT_CONFIG):
    """Return the number of matched term pairs within 100 positions of each other and the proximity rank."""
    pair_scores = [
        math.sqrt(
            config.weight(label_a)
            * config.weight(label_b)
            / (1.005 + 0.05 * math.exp(abs(pos_a - pos_b) / 1.5 - 2))
        )
        for term_a, term_b in combinations(find_matched_terms(tsquery, vector), 2)
        for pos_a, label_a in vector[term_a]
        for pos_b, label_b in vector[term_b]
        if 1 <= abs(pos_a - pos_b) <= 100
    ]
    return len(pair_scores), 1.0 - math.prod(1 - score for score in pair_scores)


def cover_density(tsquery, vector, config=DEFAULT_CONFIG):
    """Return the sorted covers (minimal matching position ranges) and the cover density rank."""
    groups = [
        positive_clauses
        for group in tsquery
        if (positive_clauses := [clause for clause in group if not clause.negated])
    ]
    ranges = set()
    for group in groups:
        spans = [
            [(s, s + len(c.terms) - 1) for s in find_clause_starts(c, vector)]
            for c in group
        ]
        for first in {start for clause_spans in spans for start, _ in clause_spans}:
            ends = [
                min((e for s, e in clause_spans if s >= first), default=None)
                for clause_spans in spans
            ]
            if None not in ends:
                ranges.add((first, max(ends)))
    covers = sorted(
        r
        for r in ranges
        if not any(o != r and r[0] <= o[0] and o[1] <= r[1] for o in ranges)
    )
    occurrences = [
        occurrence
        for term in find_matched_terms(groups, vector)
        for occurrence in vector[term]
    ]
    rank = 0.0
    for first, last in covers:
        weights = [
            config.weight(label)
            for position, label in occurrences
            if first <= position <= last
        ]
        noise = (last - first) - (len(weights) - 1)
        rank += (
            len(weights)
            / sum(1 / w for w in weights)
            / (1 + (noise if noise >= 0 else (len(weights) - 1) // 2))
        )
    return covers, rank


def normalize_rank(rank, mask, vector, covers=None):
    if rank == 0:
        return 0.0
    doc_length = sum(map(len, vector.values()))
    if mask & 1:
        rank /= (
            math.log2(doc_length + 1) if covers is None else math.log(doc_length + 1)
        )
    if mask & 2:
        rank /= doc_length
    if mask & 4 and covers and len(covers) > 1:
        rank /= len(covers) / sum(
            1 / (sum(b) / 2 - sum(a) / 2) for a, b in pairwise(covers)
        )
    if mask & 8:
        rank /= len(vector)
    if mask & 16:
        rank /= math.log2(len(vector) + 1)
    return rank / (rank + 1) if mask & 32 else rank


def compute_raw_rank(tsquery, vector, config=DEFAULT_CONFIG, is_prefix_mode=False):
    """Return the covers (None unless ranking by cover density) and the rank before normalization."""
    if config.rank_function == "cover_density":
        return cover_density(tsquery, vector, config)
    if not is_prefix_mode and is_conjunctive(tsquery):
        return None, proximity(tsquery, vector, config)[1]
    return None, frequency_rank(tsquery, vector, config)


def score_document(query, doc, mode, config=DEFAULT_CONFIG):
    """Return whether the document matches in the given search mode, and a Hit that is scored even if it does not."""
    analyzer = config.text_search_config
    is_prefix_mode = mode == "prefix"
    tsquery = (
        text.prefix_form(query, analyzer)
        if is_prefix_mode
        else text.web_form(query, analyzer)
    )
    is_fts_match = (
        count_matching_groups(tsquery, doc.vector) > 0
        if is_prefix_mode
        else is_text_match(query, doc.vector, analyzer)
    )
    rank = 0.0
    if is_fts_match:
        covers, rank = compute_raw_rank(tsquery, doc.vector, config, is_prefix_mode)
        rank = normalize_rank(rank, config.rank_normalization, doc.vector, covers)
    similarity = (
        text.similarity(doc.text, query, config.trigram_function)
        if mode == "hybrid"
        else 0
    )
    is_hit = is_fts_match or (
        similarity > 0 and similarity >= Fraction(str(config.trigram_threshold))
    )
    score = config.fts_weight * rank + config.trigram_weight * float(similarity)
    return is_hit, Hit(
        doc.key,
        score and round_half_up(score),
        is_fts_match,
        rank,
        float(similarity),
        doc.row,
    )


def run_search_pass(query, corpus, mode, config=DEFAULT_CONFIG):
    hits = [
        hit
        for is_hit, hit in (score_document(query, doc, mode, config) for doc in corpus)
        if is_hit
    ]
    return sorted(hits, key=lambda hit: (-hit.score, hit.key))


def run_search(query, corpus, config=DEFAULT_CONFIG, needed=1):
    """Return the search mode used and all its hits. Adaptive search falls back to hybrid below `needed` full-text hits."""
    route = text.route(
        query, config.prefix_fast_path_max_length - 1 if config.prefix_fast_path else 0
    )
    if route == "blank":
        return "none", []
    if route == "short":
        return "prefix", run_search_pass(query, corpus, "prefix", config)
    if config.query_strategy != "hybrid":
        hits = run_search_pass(query, corpus, "fts_only", config)
        if config.query_strategy == "fts_only" or len(hits) >= needed:
            return "fts_only", hits
    return "hybrid", run_search_pass(query, corpus, "hybrid", config)


def window(limit, per_page, page):
    """Return the page offset, its exclusive end index and the minimum full-text hit count that avoids the hybrid fallback."""
    if per_page is None or per_page < 1:
        return 0, limit, 1
    offset = max(0, ((1 if page is None else page) - 1) * per_page)
    return offset, offset + per_page, offset + per_page
