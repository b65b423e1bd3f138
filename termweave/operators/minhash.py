"""Approximate nearest neighbour search by trigram similarity, using MinHash and LSH banding (Broder, 1997)."""

from math import ceil, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import Sql, double
from termweave.functions.trigrams import set_similarity, passes_size_filter, trigram_set
from termweave.operators.index import trigram_entries
from termweave.operators.joins import salted_join, spread
from termweave.sources.workspace import materialize

# A pair with similarity s collides in at least one band with probability 1 - (1 - s^4)^24: 96% at 0.6, 99.9% at 0.7.
N_BANDS = 24
HASHES_PER_BAND = 4
_N_HASHES = N_BANDS * HASHES_PER_BAND
# Sketches keep two bits per hash (b-bit MinHash; Li and Koenig, 2010), so this many hashes fit in a long.
_HASHES_PER_LONG = 32
_SKETCH_COLUMNS = [f"sketch_{i}" for i in range(_N_HASHES // _HASHES_PER_LONG)]


def find_nearest_texts(
    queries: DataFrame, rows: DataFrame, threshold: float
) -> DataFrame:
    """Find the approximate nearest neighbour in ``rows`` for each distinct ``search_text`` of ``queries``.

    ``rows`` has ``row_key`` and ``search_text``. Returns ``search_text``, ``row_key`` and the exact
    ``similarity``, which is at least ``threshold``. The bands are tuned for thresholds of 0.6 and above.
    """
    query_texts = materialize(
        queries.select("search_text")
        .distinct()
        .withColumn("text_no", F.monotonically_increasing_id())
    )
    row_texts = materialize(
        rows.groupBy("search_text").agg(F.min("row_key").alias("row_key"))
    )
    renames = {name: f"asked_{name}" for name in ("n_trigrams", *_SKETCH_COLUMNS)}
    probes = _explode_lsh_bands(query_texts, "text_no").withColumnsRenamed(renames)
    candidates = (
        salted_join(
            probes, _explode_lsh_bands(row_texts, "row_key"), ["band"], ["text_no"]
        )
        .where(
            f"{passes_size_filter('n_trigrams', 'asked_n_trigrams', threshold)} AND {_sketches_within_tolerance(threshold)}"
        )
        .select("text_no", "row_key")
        .distinct()
    )
    scored = (
        candidates.join(
            row_texts.selectExpr("row_key", "search_text AS row_text"), "row_key"
        )
        .join(query_texts, "text_no")
        .selectExpr(
            "*",
            f"{trigram_set('row_text')} AS row_set",
            f"{trigram_set('search_text')} AS asked_set",
        )
        .selectExpr(
            "search_text",
            "row_key",
            f"{set_similarity('row_set', 'asked_set')} AS similarity",
        )
    )
    return (
        scored.groupBy("search_text")
        .agg(
            F.expr("min(struct(-similarity, row_key)).row_key AS row_key"),
            F.expr("max(similarity) AS similarity"),
        )
        .where(f"similarity >= {double(threshold)}")
    )


def _explode_lsh_bands(texts: DataFrame, key: str) -> DataFrame:
    """Return one row per text and LSH ``band``, with the text's ``n_trigrams`` and sketches."""
    min_hashes = ", ".join(
        f"min(hash(seed ^ {i * 0x3779B1}))" for i in range(_N_HASHES)
    )
    bands = f"""transform(sequence(0, {N_BANDS - 1}),
        band -> xxhash64(band, slice(minima, band * {HASHES_PER_BAND} + 1, {HASHES_PER_BAND})))"""
    sketches = (
        f"""aggregate(slice(minima, {i * _HASHES_PER_LONG + 1}, {_HASHES_PER_LONG}), 0L,
            (bits, minimum) -> shiftleft(bits, 2) | (minimum & 3)) AS {name}"""
        for i, name in enumerate(_SKETCH_COLUMNS)
    )
    signatures = (
        trigram_entries(spread(texts, key))
        .selectExpr(key, "n_trigrams", "hash(trigram) AS seed")
        .groupBy(key, "n_trigrams")
        .agg(F.expr(f"array({min_hashes}) AS minima"))
        .selectExpr(key, "n_trigrams", *sketches, f"{bands} AS bands")
    )
    return materialize(signatures).selectExpr(
        "* EXCEPT (bands)", "explode(bands) AS band"
    )


def _sketches_within_tolerance(threshold: float) -> Sql:
    """Build a predicate that bounds the number of mismatched hashes between two sketches.

    The limit is three standard deviations above the number expected at the similarity threshold.
    """
    mismatch_prob = (1 - threshold) * 3 / 4
    max_mismatches = ceil(
        _N_HASHES * mismatch_prob
        + 3 * sqrt(_N_HASHES * mismatch_prob * (1 - mismatch_prob))
    )
    xor_exprs = (f"({name} ^ asked_{name})" for name in _SKETCH_COLUMNS)
    mismatch_counts = (
        f"bit_count(({bits} | shiftright({bits}, 1)) & {0x5555555555555555}L)"
        for bits in xor_exprs
    )
    return f"{' + '.join(mismatch_counts)} <= {max_mismatches}"
