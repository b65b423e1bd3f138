"""Jobs that compute each rank measure for all full-text matches of the saved queries."""

from pyspark.sql import DataFrame, SparkSession

from termweave.functions import ranking
from termweave.functions.sql import Sql, let, round_half_up, string_literals, struct
from termweave.jobs.corpora import (
    PAGE_SIZE,
    PLACE_AS_INT,
    book_queries,
    read_active_books,
)
from termweave.jobs.matching import evaluate_all_book_matches, evaluate_book_matches
from termweave.operators.fulltext import (
    BOTH_FORMS,
    COVERS,
    TERM_LISTS,
    frequency_rank_components,
    array_if_matching,
    raw_cover_rank,
)
from termweave.operators.joins import broadcast_if_few
from termweave.operators.ordering import order_by_score_desc, with_row_numbers
from termweave.operators.proximity import with_proximity
from termweave.sources.workspace import materialize

# Bitmasks for no normalization, each flag individually, and all flags combined.
NORMALIZATION_MASKS = (0, 1, 2, 4, 8, 16, 32, 63)
_RAW_RANK_EXPRS = {
    "frequency": "(frequency + proximity)",
    "cover_density": "cover_rank",
}
_SPREAD_COLUMNS = {"cover_density": "spread"}
_RANK_VARIANTS = [
    (measure, mask) for measure in _RAW_RANK_EXPRS for mask in NORMALIZATION_MASKS
]
_BOUNDING_SHARE = 0.02


def _with_cover_rank(fields: dict[str, Sql]) -> Sql:
    return let(
        {"found_covers": COVERS},
        struct({**fields, "cover_rank": raw_cover_rank("found_covers")}),
    )


def rank_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every match by query term frequency, weighted by the column each term occurs in."""
    result_struct = struct(
        {"frequency_rank": ranking.frequency_rank(TERM_LISTS, "size(terms)")}
    )
    return evaluate_all_book_matches(spark, data_dir, array_if_matching(result_struct))


def rank_term_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the matches of conjunctive (multi-term AND) queries by term proximity."""
    conjunctive_form = f"if(conjunctive, {BOTH_FORMS}, array())"
    matches = evaluate_all_book_matches(
        spark,
        data_dir,
        array_if_matching(struct({"lists": TERM_LISTS})),
        conjunctive_form,
    )
    return with_proximity(matches).selectExpr(
        "* EXCEPT (proximity)", f"{round_half_up('proximity')} AS proximity_rank"
    )


def rank_cover_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every match by cover density: books with many short spans containing all query terms score highest."""
    return evaluate_all_book_matches(
        spark,
        data_dir,
        array_if_matching(_with_cover_rank({"n_covers": "size(found_covers)"})),
    )


def rank_length_normalizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's first page of active books for both rank measures and every length normalization.

    Every match is ranked in 16 variants. The last rank on any full page is a lower bound for the true top-k
    cutoff, so cutoffs computed from a small sample are used to prune matches before sorting.
    """
    normalization_fields = {
        "spread": ranking.cover_spread("found_covers"),
        "length": "length",
        "n_terms": "n_terms",
    }
    results_expr = array_if_matching(
        _with_cover_rank(frequency_rank_components() | normalization_fields)
    )
    queries = book_queries(spark, data_dir)
    matches = materialize(
        with_proximity(
            evaluate_book_matches(
                read_active_books(spark, data_dir), queries, results_expr
            )
        )
    )
    partition_cols = ["query_id", "variant"]
    order_by = order_by_score_desc("scaled_rank", "book_id")
    sample_cutoffs = (
        with_row_numbers(
            _normalize_rank_variants(matches.sample(_BOUNDING_SHARE, seed=0)),
            partition_cols,
            order_by,
            PAGE_SIZE,
        )
        .where(f"place = {PAGE_SIZE}")
        .selectExpr(*partition_cols, "scaled_rank AS last_rank", "book_id AS last_id")
    )
    candidates = (
        _normalize_rank_variants(matches)
        .join(
            broadcast_if_few(sample_cutoffs, len(_RANK_VARIANTS) * queries.count()),
            partition_cols,
            "left",
        )
        .where(
            "last_id IS NULL OR scaled_rank > last_rank OR (scaled_rank = last_rank AND book_id <= last_id)"
        )
    )
    measures, masks = zip(*_RANK_VARIANTS)
    return with_row_numbers(candidates, partition_cols, order_by, PAGE_SIZE).selectExpr(
        "query_id",
        f"array({string_literals(measures)})[variant] AS measure",
        f"array{masks}[variant] AS mask",
        PLACE_AS_INT,
        "book_id",
        "scaled_rank",
    )


def _normalize_rank_variants(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per ``variant`` (an index into ``_RANK_VARIANTS``) with its ``scaled_rank``."""
    rank_exprs = (
        round_half_up(
            ranking.normalize_rank(
                _RAW_RANK_EXPRS[measure],
                mask,
                "length",
                "n_terms",
                _SPREAD_COLUMNS.get(measure),
            ),
            9,
        )
        for measure, mask in _RANK_VARIANTS
    )
    return matches.selectExpr(
        "query_id",
        "book_id",
        f"posexplode(array({', '.join(rank_exprs)})) AS (variant, scaled_rank)",
    )


JOBS = (
    rank_term_frequency,
    rank_term_proximity,
    rank_cover_density,
    rank_length_normalizations,
)
