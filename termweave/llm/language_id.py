"""Compression-based language identification: predict the language whose PPM model gives the shortest code length."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import Sql, double, identifier
from termweave.llm import ppm
from termweave.llm.tasks import (
    Batches,
    flatten_binary_array,
    map_in_arrow,
    settle,
    utf8_bytes,
)
from termweave.operators.joins import broadcast_or_salted_join, spread
from termweave.operators.ordering import order_by, with_row_numbers
from termweave.sources.workspace import release, scratch_scope

UNDETERMINED = "und"
# A text is an outlier for a language if it needs more than this multiple of the baseline bits per byte,
# plus a fixed number of slack bits that allows for the higher variance of short texts.
OUTLIER_FACTOR = 1.75
SLACK_BITS = 64
# Quantile of bits per byte over a language's texts that is used as its baseline.
BASELINE_QUANTILE = 0.9

_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageGroup:
    """An alphabetically ordered subset of languages and their context trees, broadcast to the executors."""

    languages: tuple[str, ...]
    order: int
    trees: Broadcast

    def predict(self, text: Column) -> Column:
        """Predict the language of a text, considering only the languages in this group."""

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array) -> pa.Array:
            data, offsets = flatten_binary_array(texts)
            code_lengths = _compute_code_lengths(
                data, offsets, self.trees.value, self.order
            )
            return _build_predictions(code_lengths, np.diff(offsets), self.languages)

        return predict_language(
            F.when(text.rlike(r"\p{L}"), text.cast("binary")).otherwise(F.lit(b""))
        )


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, split into groups that are each small enough to broadcast."""

    groups: tuple[LanguageGroup, ...]

    @property
    def languages(self) -> tuple[str, ...]:
        """All languages the model was trained on."""
        return tuple(language for group in self.groups for language in group.languages)

    def with_prediction(self, df: DataFrame, text: Sql) -> DataFrame:
        """Add ``found``, a struct of ``lang_pred``, its posterior ``score`` and the full text's ``bits_per_byte``.

        The prior over languages is uniform, and ties are broken alphabetically. A text that is null or
        has no letters is labelled 'und' with score 0, as is every text if the model has no languages.
        Each language group requires one pass over the data.
        """
        bits_saved = (
            f"((found.bits_per_byte - rival.bits_per_byte) * octet_length({text}))"
        )
        best_prediction = F.expr(f"if({bits_saved} > 0, rival, found)")
        normalizer = f"pow(2, least(-{bits_saved}, 0)) / found.score + pow(2, least({bits_saved}, 0)) / rival.score"
        merged_prediction = best_prediction.withField(
            "score", F.expr(f"if(found.score = 0, 0D, 1 / ({normalizer}))")
        )
        first_group, *other_groups = self.groups
        df = df.withColumn("found", first_group.predict(F.expr(text)))
        materialized_dfs = []
        for group in other_groups:
            materialized_dfs.append(settle(df)[0])
            release(*materialized_dfs[:-1])
            candidates_df = materialized_dfs[-1].withColumn(
                "rival", group.predict(F.expr(text))
            )
            df = candidates_df.withColumn("found", merged_prediction).drop("rival")
        return df


def fit_language_model(
    examples_df: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 4,
    max_examples: int = 10_000,
    group_grams: int = 1_000_000,
) -> LanguageModel:
    """Fit the model by counting the bytes that follow each context of up to ``order`` bytes in labelled texts.

    A language with more than ``max_examples`` rows is trained on a hash sample of about that many full
    texts. No contexts are pruned. Each language group holds at most ``group_grams`` n-grams, or a single
    larger tree, which bounds the broadcast size without affecting results. Rows with a null language or
    no text are ignored, and duplicate rows count once.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be 0 to {ppm.MAX_ORDER}")

    def count_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                texts = batch["bytes"].filter(pc.equal(batch["lang"], language))
                for ngrams, counts in ppm.expand_lower_order_counts(
                    *_count_longest_ngrams(texts, order)
                ):
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

    sample_df = _sample_per_language(examples_df, text_col, lang_col, max_examples)
    partial_counts_df = map_in_arrow(
        sample_df.distinct(), count_ngrams, "lang string, gram bigint, n bigint"
    )
    counts_df, _ = settle(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    groups = []
    for languages in _group_languages(
        dict(counts_df.groupBy("lang").count().collect()), group_grams
    ):
        group_counts = counts_df.where(F.col("lang").isin(list(languages))).toArrow()
        language_tables = (
            group_counts.filter(pc.equal(group_counts["lang"], language))
            for language in languages
        )
        trees = [
            ppm.ContextTree(table["gram"].to_numpy(), table["n"].to_numpy())
            for table in language_tables
        ]
        groups.append(
            LanguageGroup(
                languages, order, examples_df.sparkSession.sparkContext.broadcast(trees)
            )
        )
    release(counts_df)
    return LanguageModel(tuple(groups))


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and the prediction fields of ``LanguageModel.with_prediction``.

    Predictions depend only on the text; other columns are ignored. Duplicate rows and rows with a null id
    are retained, long texts are scored in chunks of bounded size, and empty input produces an empty result.
    """
    texts_df = spread(
        docs_df.selectExpr(
            f"{identifier(id_col)} AS id", f"{identifier(text_col)} AS text"
        ),
        "id",
    )
    return model.with_prediction(texts_df, "text").selectExpr(
        f"id AS {identifier(id_col)}", "found.*"
    )


def compute_baseline_code_lengths(
    holdout_df: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, float]:
    """Return the 90th percentile of bits per byte for each language, computed on held-out labelled texts.

    Every text is scored. Duplicates count once, and misclassified texts are excluded. The percentile is
    exact and uses a distributed sort for large languages.
    """
    labelled_df = holdout_df.selectExpr(
        f"string({identifier(lang_col)}) AS lang", f"{utf8_bytes(text_col)} AS bytes"
    )
    with scratch_scope(holdout_df.sparkSession):
        scored_df = model.with_prediction(
            spread(labelled_df.where("lang IS NOT NULL"), "bytes"), "string(bytes)"
        )
        scored_df, metrics = settle(
            scored_df.selectExpr("lang", "unhex(sha2(bytes, 256)) AS digest", "found.*")
        )
        lengths_df = (
            scored_df.where("lang_pred = lang AND bits_per_byte IS NOT NULL")
            .groupBy("lang", "digest")
            .agg(F.expr("min(bits_per_byte) AS bits"))
        )
        target_ranks_df = lengths_df.groupBy("lang").agg(
            F.expr(f"1 + (count(*) - 1) * {double(BASELINE_QUANTILE)} AS wanted")
        )
        ranked_df = with_row_numbers(
            lengths_df,
            ["lang"],
            [order_by("bits"), order_by("digest")],
            None,
            metrics["n_rows"],
        )
        nearest_df = broadcast_or_salted_join(
            ranked_df, target_ranks_df, ["lang"], len(model.languages)
        ).where("abs(place - wanted) < 1")
        return dict(
            nearest_df.groupBy("lang")
            .agg(F.expr("sum(bits * (1 - abs(place - wanted)))"))
            .collect()
        )


def filter_known_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    baselines: Mapping[str, float],
    *,
    text_col: str = "text",
    min_score: float = 0.65,
) -> DataFrame:
    """Keep the rows whose full text is confidently identified as one of the model's languages.

    The posterior only compares known languages, so text in an unknown language can still score highly. The
    text's bits per byte must therefore also be close to its language's entry in ``baselines`` or, if there
    is none, the text must be compressible. Texts that are null or have no letters are dropped; duplicate
    rows and all columns are preserved.
    """
    thresholds = F.lit([OUTLIER_FACTOR * bits for bits in baselines.values()]).cast(
        "array<double>"
    )
    threshold = F.try_element_at(
        F.map_from_arrays(F.lit(list(baselines)).cast("array<string>"), thresholds),
        "found.lang_pred",
    )
    text = f"row.{identifier(text_col)}"
    excess_bits = (
        F.col("found.bits_per_byte") - F.coalesce(threshold, F.lit(8.0))
    ) * F.octet_length(text)
    scored_df = model.with_prediction(docs_df.select(F.struct("*").alias("row")), text)
    return scored_df.where(
        (F.col("found.score") >= min_score) & (excess_bits <= SLACK_BITS)
    ).select("row.*")


def _sample_per_language(
    examples_df: DataFrame, text_col: str, lang_col: str, max_examples: int
) -> DataFrame:
    """Return ``lang`` and ``bytes`` for up to about ``max_examples`` rows per language, sampled by text hash."""
    labelled_df = examples_df.selectExpr(
        f"string({identifier(lang_col)}) AS lang", f"{utf8_bytes(text_col)} AS bytes"
    )
    labelled_df = labelled_df.where("lang IS NOT NULL")
    large_langs_df, metrics = settle(
        labelled_df.groupBy("lang").count().where(f"count > {max_examples}")
    )
    is_sampled = f"count IS NULL OR pmod(xxhash64(bytes), {2**32}) < {max_examples} / count * {2**32}"
    return (
        broadcast_or_salted_join(
            labelled_df, large_langs_df, ["lang"], metrics["n_rows"], "left"
        )
        .where(is_sampled)
        .drop("count")
    )


def _group_languages(
    ngram_counts: Mapping[str, int], group_grams: int
) -> Iterator[tuple[str, ...]]:
    """Split the languages alphabetically into size-bounded groups, always yielding at least one group."""
    group, group_size = [], 0
    for language in sorted(ngram_counts):
        if group and group_size + ngram_counts[language] > group_grams:
            yield tuple(group)
            group, group_size = [], 0
        group.append(language)
        group_size += ngram_counts[language]
    yield tuple(group)


def _count_longest_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    ngrams = np.zeros(0, np.int64)
    counts = np.zeros(0, np.int64)
    for _, chunk in ppm.iter_ngrams(*flatten_binary_array(texts), order):
        chunk_ngrams, chunk_counts = pc.value_counts(chunk).flatten()
        ngrams, inverse_indices = np.unique(
            np.concatenate((ngrams, chunk_ngrams)), return_inverse=True
        )
        counts = np.bincount(
            inverse_indices, np.concatenate((counts, chunk_counts))
        ).astype(np.int64)
    return ngrams, counts


def _compute_code_lengths(
    data: np.ndarray, offsets: np.ndarray, trees: list[ppm.ContextTree], order: int
) -> np.ndarray:
    """Return code lengths in bits, with one row per language and one column per text.

    Each distinct n-gram is looked up only once per chunk.
    """
    code_lengths = np.zeros((len(trees), len(offsets) - 1))
    for start, ngrams in ppm.iter_ngrams(data, offsets, order):
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        ngram_indices = encoded.indices.to_numpy().astype(np.intp)
        chunk_offsets = np.clip(offsets - start, 0, len(ngrams))
        text_indices = np.flatnonzero(np.diff(chunk_offsets))
        for totals, tree in zip(code_lengths, trees):
            totals[text_indices] += np.add.reduceat(
                tree.code_lengths(unique_ngrams)[ngram_indices],
                chunk_offsets[text_indices],
            )
    return code_lengths


def _build_predictions(
    code_lengths: np.ndarray, n_bytes: np.ndarray, languages: tuple[str, ...]
) -> pa.Array:
    is_unknown = (n_bytes == 0) | (not languages)
    code_lengths = code_lengths if languages else np.zeros((1, len(n_bytes)))
    min_lengths = code_lengths.min(axis=0)
    fields = {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(
            np.where(is_unknown, len(languages), code_lengths.argmin(0))
        ),
        "score": pa.array(
            np.where(
                is_unknown, 0.0, 1 / np.exp2(min_lengths - code_lengths).sum(axis=0)
            )
        ),
        "bits_per_byte": pa.array(
            min_lengths / np.maximum(n_bytes, 1), mask=is_unknown
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
