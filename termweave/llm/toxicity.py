"""Score toxicity with k-nearest neighbours by TF-IDF cosine similarity, returning the neighbours as evidence.

Vectors include every word of a text. A few abusive words can make a long text toxic, but plain TF-IDF would
match its neighbours by topic. Indicative terms, which are significantly more frequent in toxic examples, are
therefore upweighted (supervised term weighting; Debole and Sebastiani, 2003). Neighbours cast votes weighted
by cosine similarity, and Platt scaling converts the toxic vote fraction to a probability (Platt, 1999).
Calibration is fitted on out-of-fold votes, with term weights also computed without the held-out fold.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import Sql, identifier
from termweave.llm.block_max import BlockMaxIndex, Entries
from termweave.llm.tasks import Batches, map_in_arrow, settle
from termweave.llm.words import chunk_batches
from termweave.operators.joins import broadcast_if_few, spread
from termweave.sources.workspace import release

N_FOLDS = 5
# An indicative term's frequency in toxic examples must exceed its non-toxic frequency by this factor.
MIN_LIFT = 5
# Multiplier applied to the IDF of indicative terms.
INDICATIVE_TERM_WEIGHT = 6

_WORD_PATTERN = re.compile(r"\w+")
_SHINGLE_WORDS = 5
_TASKS_PER_FOLD = 2
_EVIDENCE_TYPE = pa.struct(
    {"example_id": pa.int64(), "cosine": pa.float64(), "label": pa.int32()}
)


@dataclass(frozen=True)
class _ExampleIndex:
    """Labelled examples available as neighbours, sorted by id.

    Attributes:
        numbers: vocabulary mapping each term to its id. Out-of-vocabulary words share the next unused id.
        counts: term frequencies for each example.
        is_telling: indicative-term mask, with one row per held-out fold and a final row for the full sample.
    """

    ids: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    numbers: dict[str, int]
    counts: Entries
    is_telling: np.ndarray

    @cached_property
    def neighbourhood(self) -> "_Neighbourhood":
        """The k-NN index over all examples, built once per worker as it would be several times larger to broadcast."""
        return _Neighbourhood(self)


class _Neighbourhood:
    """A k-NN index over L2-normalized example vectors, optionally excluding one held-out fold."""

    def __init__(self, examples: _ExampleIndex, held_out_fold: int = N_FOLDS) -> None:
        self._ids = examples.ids
        self._labels = examples.labels
        self._numbers = examples.numbers
        is_train = examples.folds != held_out_fold
        n_terms = len(examples.numbers) + 1
        counts = examples.counts.only(is_train[examples.counts.owners])
        idf = 1 + np.log(
            (is_train.sum() + 1) / (np.bincount(counts.terms, minlength=n_terms) + 1)
        )
        self._term_weights = idf * np.where(
            examples.is_telling[held_out_fold], INDICATIVE_TERM_WEIGHT, 1
        )
        self._index = BlockMaxIndex(self._unit_vectors(counts), n_terms)

    def votes(self, texts: pa.Array, k: int) -> tuple[np.ndarray, pa.Array]:
        """Return each text's cosine-weighted toxic vote fraction (0 without neighbours) and its neighbour list."""
        query_indices, example_indices, cosines = self._index.nearest(
            self._unit_vectors(self._counted(texts)), k
        )
        toxic_weight, total_weight = (
            np.bincount(query_indices, weights, len(texts))
            for weights in (cosines * self._labels[example_indices], cosines)
        )
        neighbours = pa.StructArray.from_arrays(
            [self._ids[example_indices], cosines, self._labels[example_indices]],
            type=_EVIDENCE_TYPE,
        )
        offsets = np.searchsorted(query_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return toxic_weight / np.where(
            total_weight > 0, total_weight, 1
        ), pa.ListArray.from_arrays(offsets, neighbours)

    def _counted(self, texts: pa.Array) -> Entries:
        bags = _to_bags_of_words(texts)
        term_ids = map(
            self._numbers.get, chain.from_iterable(bags), repeat(len(self._numbers))
        )
        counts = chain.from_iterable(bag.values() for bag in bags)
        doc_indices = np.repeat(np.arange(len(bags)), list(map(len, bags)))
        return Entries(
            doc_indices, np.fromiter(term_ids, np.int64), np.fromiter(counts, np.int64)
        )

    def _unit_vectors(self, counts: Entries) -> Entries:
        weights = (1 + np.log(counts.weights)) * self._term_weights[counts.terms]
        return counts._replace(
            weights=weights
            / np.sqrt(np.bincount(counts.owners, weights**2))[counts.owners]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN toxicity model: broadcast examples, indicative terms and Platt scaling coefficients."""

    examples: Broadcast
    telling_terms: frozenset[str]
    k: int
    slope: float
    intercept: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    k: int = 25,
    min_significance: float = 10.83,
    max_examples: int = 30_000,
    max_harmless: int = 4_000,
) -> ToxicityModel:
    """Fit a model on the full text of the documents whose integer id has a label of 0 or 1 in ``labels``.

    Up to ``max_examples`` ids are sampled by hash. The sample is used to fit the calibration curve and to
    select indicative terms, which need a G statistic of at least ``min_significance`` (p < 0.001 by default).
    All toxic examples and up to ``max_harmless`` non-toxic ones are indexed as neighbours, with all of their
    terms. These two limits bound the model size.

    Null ids and other label values are ignored, ids with conflicting labels count as toxic, and null texts
    are treated as empty. Exact duplicates and most near-duplicates are removed within each label; otherwise
    every word of a heavily duplicated text would appear significant. Without toxic examples, every text
    gets the same score.
    """
    if k < 1 or min_significance <= 0:
        raise ValueError("k and min_significance must be positive")
    sample_df, sample_counts = _sample_examples(
        docs, labels, id_col, text_col, label_col, max_examples
    )
    indicative_terms = _find_indicative_terms(
        sample_df, sample_counts, min_significance
    )
    examples = docs.sparkSession.sparkContext.broadcast(
        _build_example_index(sample_df, indicative_terms, max_harmless)
    )
    slope, intercept = _fit_calibration_curve(
        _compute_out_of_fold_votes(sample_df, examples, k)
    )
    release(sample_df)
    return ToxicityModel(
        examples,
        frozenset(term for term in indicative_terms if indicative_terms[term][N_FOLDS]),
        k,
        slope,
        intercept,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, toxicity probability ``score`` and supporting ``evidence``.

    The evidence lists the nearest examples (``example_id``, ``cosine``, ``label``), with ties broken by
    ascending id. Each text is scored as a single vector regardless of length. Texts that are null, empty or
    share no word with any example have no neighbours and get the minimum score. Other columns are ignored.
    Duplicate rows and null ids are scored normally, and empty input produces an empty result.
    """

    def score_batches(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "text"):
            votes, evidence = model.examples.value.neighbourhood.votes(
                chunk["text"], model.k
            )
            scores = _sigmoid(model.slope * votes + model.intercept)
            yield pa.record_batch(
                {"id": chunk["id"], "score": scores, "evidence": evidence}
            )

    texts_df = docs.selectExpr(
        f"{identifier(id_col)} AS id", f"{_sanitize_text(text_col)} AS text"
    )
    schema = f"""id {texts_df.schema["id"].dataType.simpleString()}, score double,
        evidence array<struct<example_id: bigint, cosine: double, label: int>>"""
    return map_in_arrow(
        spread(texts_df, "id"), score_batches, schema
    ).withColumnRenamed("id", id_col)


def _sanitize_text(text_col: str) -> Sql:
    return f"make_valid_utf8(coalesce({identifier(text_col)}, ''))"


def _words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _to_bags_of_words(texts: pa.Array) -> list[Counter[str]]:
    return [Counter(_words(text)) for text in texts.to_pylist()]


def _min_shingle_hash(text: str) -> int:
    """Return the MinHash of a text's word shingles, which near-duplicates usually share."""
    words = _words(text)
    shingles = map(
        " ".join,
        zip(*(words[offset:] for offset in range(min(_SHINGLE_WORDS, len(words))))),
    )
    return (
        min(map(xxhash.xxh64_intdigest, map(str.encode, shingles)), default=0) % 2**63
    )


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    max_examples: int,
) -> tuple[DataFrame, dict[str, int]]:
    """Return a deduplicated sample of texts with ``id``, ``label`` and ``fold``, and row counts per (label, fold)."""
    id_expr = f"bigint({identifier(id_col)}) AS id"
    sampled_labels_df = (
        labels.selectExpr(id_expr, f"try_cast({identifier(label_col)} AS int) AS label")
        .where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"))
        .limit(max_examples)
    )
    texts_df = docs.selectExpr(id_expr, f"{_sanitize_text(text_col)} AS text")
    texts_df = texts_df.join(broadcast_if_few(sampled_labels_df, max_examples), "id")

    def add_minhash(batches: Batches) -> Batches:
        for batch in batches:
            minhashes = [_min_shingle_hash(text.as_py()) for text in batch["text"]]
            yield batch.append_column("family", pa.array(minhashes, pa.int64()))

    deduplicated_df = (
        map_in_arrow(
            texts_df, add_minhash, "id bigint, text string, label int, family bigint"
        )
        .groupBy("family", "label")
        .agg(F.min(F.struct("id", "text")).alias("first"))
    )
    return settle(
        deduplicated_df.selectExpr("first.*", "label", f"family % {N_FOLDS} AS fold"),
        **_label_fold_count_exprs(),
    )


def _label_fold_count_exprs() -> dict[str, Sql]:
    label_fold_pairs = [(label, fold) for label in (0, 1) for fold in range(N_FOLDS)]
    return {
        f"n_{label}_{fold}": f"count_if(label = {label} AND fold = {fold})"
        for label, fold in label_fold_pairs
    }


def _with_term_counts(examples_df: DataFrame) -> DataFrame:
    """Replace each example's text with its distinct ``terms`` and their ``counts``."""

    def count_terms(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "text"):
            bags = _to_bags_of_words(chunk["text"])
            terms = pa.array(list(map(list, bags)), pa.list_(pa.string()))
            counts = pa.array(
                [list(bag.values()) for bag in bags], pa.list_(pa.int32())
            )
            yield chunk.select(["id", "label", "fold"]).append_column(
                "terms", terms
            ).append_column("counts", counts)

    schema = "id bigint, label int, fold bigint, terms array<string>, counts array<int>"
    return map_in_arrow(spread(examples_df, "id"), count_terms, schema)


def _find_indicative_terms(
    sample_df: DataFrame, sample_counts: dict[str, int], min_significance: float
) -> dict[str, list[bool]]:
    """Map terms to flags for whether they are indicative with each fold held out, then on the full sample.

    Terms with no flag set are omitted.
    """
    doc_freq_df = (
        _with_term_counts(sample_df)
        .selectExpr("label", "fold", "explode(terms) AS term")
        .groupBy("term")
        .agg(
            *(
                F.expr(f"{count_expr} AS {name}")
                for name, count_expr in _label_fold_count_exprs().items()
            )
        )
    )
    conditions = []
    for held_out_fold in range(N_FOLDS + 1):
        cols_by_label = [
            [f"n_{label}_{fold}" for fold in range(N_FOLDS) if fold != held_out_fold]
            for label in (0, 1)
        ]
        n_nontoxic, n_toxic = (
            sum(sample_counts[col] for col in cols) for cols in cols_by_label
        )
        nontoxic_freq, toxic_freq = (f"({' + '.join(cols)})" for cols in cols_by_label)
        conditions.append(
            f"{_g_statistic(toxic_freq, nontoxic_freq, n_toxic, n_nontoxic)} >= {min_significance}"
        )
    flags_df = doc_freq_df.selectExpr(
        "term", f"array({', '.join(conditions)}) AS is_telling"
    )
    return dict(flags_df.where("array_contains(is_telling, true)").collect())


def _g_statistic(
    toxic_freq: Sql, nontoxic_freq: Sql, n_toxic: int, n_nontoxic: int
) -> Sql:
    """Build SQL for the log-likelihood ratio of a term's 2x2 contingency table (Dunning, 1993).

    The expression evaluates to 0 unless the term's lift exceeds ``MIN_LIFT``.
    """

    def sum_x_log_x(*counts: Sql | int) -> Sql:
        return f"({' + '.join(f'({count}) * ln(greatest({count}, 1))' for count in counts)})"

    n_total = n_toxic + n_nontoxic
    total_freq = f"({toxic_freq} + {nontoxic_freq})"
    cells = sum_x_log_x(
        toxic_freq,
        nontoxic_freq,
        f"{n_toxic} - {toxic_freq}",
        f"{n_nontoxic} - {nontoxic_freq}",
        n_total,
    )
    marginals = sum_x_log_x(
        total_freq, f"{n_total} - {total_freq}", n_toxic, n_nontoxic
    )
    return f"if({toxic_freq} * {n_nontoxic} > {nontoxic_freq} * {MIN_LIFT * n_toxic}, 2 * ({cells} - {marginals}), 0D)"


def _build_example_index(
    sample_df: DataFrame, indicative_terms: dict[str, list[bool]], max_harmless: int
) -> _ExampleIndex:
    nontoxic_ids_df = (
        sample_df.where("label = 0")
        .select("id")
        .orderBy(F.xxhash64("id"))
        .limit(max_harmless)
    )
    examples_df = sample_df.where("label = 1").union(
        sample_df.join(
            broadcast_if_few(nontoxic_ids_df, max_harmless), "id", "left_semi"
        )
    )
    table = _with_term_counts(examples_df).toArrow().sort_by("id")
    terms = pc.list_flatten(table["terms"]).combine_chunks().dictionary_encode()
    vocabulary = {
        term: term_id for term_id, term in enumerate(terms.dictionary.to_pylist())
    }
    is_indicative = np.zeros((N_FOLDS + 1, len(vocabulary) + 1), bool)
    for term, fold_flags in indicative_terms.items():
        is_indicative[:, vocabulary[term]] = fold_flags
    counts = (
        pc.list_parent_indices(table["terms"]).cast(pa.int32()),
        terms.indices,
        pc.list_flatten(table["counts"]),
    )
    metadata = (table[name].to_numpy() for name in ("id", "label", "fold"))
    return _ExampleIndex(
        *metadata,
        vocabulary,
        Entries(*(array.to_numpy() for array in counts)),
        is_indicative,
    )


def _compute_out_of_fold_votes(
    sample_df: DataFrame, examples: Broadcast, k: int
) -> pa.Table:
    """Return each sampled text's ``label`` and its k-NN ``vote``, computed with its own fold held out."""

    def compute_votes(batches: Batches) -> Batches:
        get_fold_index = lru_cache(1)(partial(_Neighbourhood, examples.value))
        for chunk in chunk_batches(batches, "text"):
            for fold in chunk["fold"].unique().to_pylist():
                fold_rows = chunk.filter(pc.equal(chunk["fold"], fold))
                yield pa.record_batch(
                    {
                        "label": fold_rows["label"],
                        "vote": get_fold_index(fold).votes(fold_rows["text"], k)[0],
                    }
                )

    partition_id = F.expr(
        f"int(fold * {_TASKS_PER_FOLD} + pmod(xxhash64(id), {_TASKS_PER_FOLD}))"
    )
    partitioned_df = sample_df.repartitionById(N_FOLDS * _TASKS_PER_FOLD, partition_id)
    votes = map_in_arrow(
        partitioned_df, compute_votes, "label int, vote double"
    ).toArrow()
    return votes.sort_by([("vote", "ascending"), ("label", "ascending")])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_calibration_curve(votes: pa.Table) -> tuple[float, float]:
    """Fit the maximum-likelihood logistic slope and intercept using Newton's method.

    Two pseudo-observations (target 0.25 at vote 0 and 0.75 at vote 1) keep the coefficients finite when
    the labels are perfectly separable or the input is empty.
    """
    targets = np.concatenate((votes["label"].to_numpy(), [0.25, 0.75]))
    features = np.stack(
        (np.concatenate((votes["vote"].to_numpy(), [0, 1])), np.ones(len(targets))),
        axis=1,
    )
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(features @ coefficients)
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features,
            features.T @ (targets - probs),
        )
        coefficients += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            break
    return max(float(coefficients[0]), 0.0), float(coefficients[1])
