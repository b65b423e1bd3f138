"""Exact BM25 search of a full corpus for many query items at once, using bag-of-words deduplication.

A document's scores depend only on its *bag* (its frequency of each query term) and its length factor m.
Documents with the same bag and m form an equivalence class, which covers duplicates as well as texts that
differ only in terms that appear in no query. Each class is scored once and then expanded to its members in
id order. Apart from the term weight calculation, all arithmetic uses integers, so ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import identifier
from termweave.llm.tasks import (
    Batches,
    build_binary_array,
    concat_ranges,
    flatten_binary_array,
    map_in_arrow,
    lengths_to_offsets,
    settle,
    distribute_library,
    iter_bounded_slices,
    utf8_bytes,
)
from termweave.llm.words import STRIP_PUNCTUATION_TABLE, TokenizedTexts, chunk_batches
from termweave.operators.joins import spread
from termweave.operators.ordering import order_by_score_desc, order_by, with_row_numbers
from termweave.sources.workspace import release

# Documents are grouped by this hash first; collisions are resolved by comparing ``bag`` and ``m``.
CLASS_HASH = "xxhash64(bag, m)"

_BAG_ENTRY_DTYPE = np.dtype([("term", "<i4"), ("tf", "<i4")])
_HITS_SCHEMA = "item bigint, id bigint, score bigint"
_CELLS_PER_CHUNK = 2**19


@dataclass(frozen=True)
class Bm25:
    """Parameters for fixed-point BM25 scoring.

    A term with frequency tf in a document contributes ``w * ((10^9 * tf) div (1000 * tf + k1_tenths * m))``.
    Its IDF weight w is ``floor(1000 * ln((2N + 2) / (2df + 1)))``, and a document of n terms has the length
    factor ``m = 100 - b_percent + (b_percent * n * N) div L``. N is the number of documents with at least one
    term, df is the term's document frequency, and L is the total number of terms in the corpus.
    """

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative and b_percent must be 0 to 100"
            )


@dataclass(frozen=True)
class ItemBlock:
    """An inverted index over a block of query items, with their ``ids`` and ``vocabulary``.

    The posting list of item indices for term t is ``askers[offsets[t] : offsets[t + 1]]``.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    askers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: dict[int, bytes]) -> ItemBlock:
        """Build the inverted index from a mapping of item id to text."""
        tokens = TokenizedTexts.of(
            pa.array(texts.values(), pa.binary()), STRIP_PUNCTUATION_TABLE
        )
        term_ids, postings = np.divmod(
            np.unique(tokens.numbers * len(texts) + tokens.owners), len(texts)
        )
        return cls(
            np.array(list(texts), np.int64),
            tokens.distinct,
            postings,
            lengths_to_offsets(np.bincount(term_ids)),
        )


def rank_documents(
    docs_df: DataFrame,
    items_df: DataFrame,
    *,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = 2**22,
) -> DataFrame:
    """Return the top ``k`` documents with a positive score per item: both integer ids, 1-based ``rank`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased; texts are never
    truncated. A document's score is summed over the item's distinct terms, and ties go to the lower id.

    Items are broadcast in blocks of at most ``block_bytes`` of text, or a single longer item, and each block
    requires one pass over the documents. The block size does not affect results.

    Null and empty texts have no terms, so they never match and are excluded from the corpus statistics.
    Rows with a null id are dropped. ``docs_df`` is not deduplicated, so a duplicate row is counted and
    returned once per occurrence; rows of ``items_df`` that share an id are merged into one item. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    texts_df = spread(_select_texts(docs_df, id_col, text_col), "id")
    blocks = _iter_item_blocks(
        _select_texts(items_df, item_id_col, item_text_col), block_bytes
    )
    empty_df = docs_df.sparkSession.createDataFrame(
        [], f"{_HITS_SCHEMA}, place bigint"
    ).limit(0)
    return reduce(
        DataFrame.unionByName,
        (_ranked(texts_df, block, k, scoring) for block in blocks),
        empty_df,
    ).selectExpr(
        f"item AS {identifier(item_id_col)}",
        "int(place) AS rank",
        f"id AS {identifier(id_col)}",
        "score",
    )


def _select_texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return df.selectExpr(
        f"bigint({identifier(id_col)}) AS id", f"{utf8_bytes(text_col)} AS bytes"
    ).where("id IS NOT NULL")


def _iter_item_blocks(items_df: DataFrame, block_bytes: int) -> Iterator[ItemBlock]:
    """Yield the items with non-empty text, one block at a time."""
    sorted_df = (
        items_df.where("length(bytes) > 0").repartition("id").sortWithinPartitions("id")
    )
    texts, block_size = {}, 0
    for item_id, rows in groupby(sorted_df.toLocalIterator(), lambda row: row.id):
        text = b" ".join(row.bytes for row in rows)
        if texts and block_size + len(text) > block_bytes:
            yield ItemBlock.of(texts)
            texts, block_size = {}, 0
        texts[item_id], block_size = text, block_size + len(text)
    if texts:
        yield ItemBlock.of(texts)


def _ranked(texts: DataFrame, block: ItemBlock, k: int, scoring: Bm25) -> DataFrame:
    """Compute and materialize the top ``k`` documents for each item in a block."""
    spark = texts.sparkSession
    distribute_library(spark)
    block_bc = spark.sparkContext.broadcast(block)
    all_bags_df, corpus_stats = settle(
        _build_term_bags(texts, block_bc),
        n_docs="count_if(n_terms > 0)",
        n_terms="greatest(sum(n_terms), 1)",
    )
    length_factor = f"{100 - scoring.b_percent} + ({scoring.b_percent * corpus_stats['n_docs']}BD * n_terms) div {corpus_stats['n_terms']}L"
    bags_df = all_bags_df.where("length(bag) > 0").selectExpr(
        "id", "bag", f"{length_factor} AS m"
    )
    weights_bc = spark.sparkContext.broadcast(
        _term_weights(bags_df, len(block.vocabulary), corpus_stats["n_docs"])
    )

    def score_classes(batches: Batches) -> Batches:
        top_k = _TopKAccumulator(len(block_bc.value.ids), k)
        for batch in batches:
            for class_slice, scores in _iter_score_matrices(
                batch, block_bc.value, weights_bc.value, scoring
            ):
                top_k.offer(scores, batch["members"][class_slice])
        yield pa.record_batch(
            {
                "item": block_bc.value.ids[top_k.items],
                "id": top_k.ids,
                "score": top_k.scores,
            }
        )

    hits_df = map_in_arrow(
        group_identical_bags(bags_df, k), score_classes, _HITS_SCHEMA
    )
    ranked_df, _ = settle(
        with_row_numbers(hits_df, ["item"], order_by_score_desc("score", "id"), k)
    )
    release(all_bags_df)
    block_bc.destroy()
    weights_bc.destroy()
    return ranked_df


def _build_term_bags(texts: DataFrame, block_bc: Broadcast) -> DataFrame:
    """Return each document's ``id``, ``n_terms`` and ``bag``: sorted (term, tf) pairs for the block's vocabulary."""

    def build_bags(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "bytes"):
            tokens = TokenizedTexts.of(chunk["bytes"], STRIP_PUNCTUATION_TABLE)
            term_ids = (
                pc.index_in(tokens.distinct, block_bc.value.vocabulary)
                .fill_null(-1)
                .to_numpy()[tokens.numbers]
            )
            doc_term_keys, counts = np.unique(
                (tokens.owners << 32 | term_ids)[term_ids >= 0], return_counts=True
            )
            entries = np.empty(len(doc_term_keys), _BAG_ENTRY_DTYPE)
            entries["term"], entries["tf"] = doc_term_keys & 0xFFFFFFFF, counts
            bags = build_binary_array(
                entries.view(np.int64),
                np.searchsorted(doc_term_keys, np.arange(len(chunk) + 1) << 32),
            )
            yield pa.record_batch(
                {"id": chunk["id"], "n_terms": tokens.counts, "bag": bags}
            )

    return map_in_arrow(texts, build_bags, "id bigint, n_terms bigint, bag binary")


def group_identical_bags(bags_df: DataFrame, k: int) -> DataFrame:
    """Return one row per distinct ``bag`` and ``m``, with its ``k`` lowest document ids as ``members``.

    Members of a class always tie on score, so higher ids can never reach the top ``k``. They are pruned
    before the shuffle, so even a class holding a third of the corpus causes no skew.
    """
    group_keys = ["class_hash", "m", "bag"]
    top_members_df = with_row_numbers(
        bags_df.selectExpr("*", f"{CLASS_HASH} AS class_hash"),
        group_keys,
        [order_by("id")],
        k,
    )
    return (
        top_members_df.groupBy(*group_keys)
        .agg(F.expr("sort_array(collect_list(id)) AS members"))
        .drop("class_hash")
    )


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary_array(bags)
    return data.view(_BAG_ENTRY_DTYPE), offsets // _BAG_ENTRY_DTYPE.itemsize


def _term_weights(bags_df: DataFrame, vocab_size: int, n_docs: int) -> np.ndarray:
    """Compute the IDF weight of each term in a block's vocabulary from its corpus-wide document frequency."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                _entries(batch["bag"])[0]["term"], minlength=vocab_size
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "df": counts[counts > 0]}
        )

    idf_expr = F.expr(
        f"floor(1000 * ln({2 * n_docs + 2}D / (2 * sum(df) + 1))) AS weight"
    )
    partial_counts_df = map_in_arrow(
        bags_df.select("bag"), count_doc_frequencies, "term bigint, df bigint"
    )
    idf_table = partial_counts_df.groupBy("term").agg(idf_expr).toArrow()
    weights = np.zeros(vocab_size, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _iter_score_matrices(
    classes: pa.RecordBatch, block: ItemBlock, weights: np.ndarray, scoring: Bm25
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of ``classes`` with their score matrices, which have one row per class and one column per item."""
    entries, offsets = _entries(classes["bag"])
    length_factors = classes["m"].to_numpy()
    n_items = len(block.ids)
    n_postings = np.diff(block.offsets)
    cumulative_cost = lengths_to_offsets(n_postings[entries["term"]])[
        offsets
    ] + n_items * np.arange(len(offsets))
    for class_slice in iter_bounded_slices(cumulative_cost, _CELLS_PER_CHUNK):
        chunk_entries = entries[offsets[class_slice.start] : offsets[class_slice.stop]]
        term_ids = chunk_entries["term"]
        tf = chunk_entries["tf"].astype(np.int64)
        n_classes = class_slice.stop - class_slice.start
        class_indices = np.repeat(
            np.arange(n_classes),
            np.diff(offsets[class_slice.start : class_slice.stop + 1]),
        )
        term_scores = weights[term_ids] * (
            10**9
            * tf
            // (
                1000 * tf
                + scoring.k1_tenths * length_factors[class_slice][class_indices]
            )
        )
        item_indices = block.askers[
            concat_ranges(block.offsets[term_ids], n_postings[term_ids])
        ]
        scores = np.zeros(n_classes * n_items, np.int64)
        np.add.at(
            scores,
            np.repeat(class_indices * n_items, n_postings[term_ids]) + item_indices,
            np.repeat(term_scores, n_postings[term_ids]),
        )
        yield class_slice, scores.reshape(n_classes, n_items)


class _TopKAccumulator:
    """Tracks the top ``k`` documents per item within one task, stored as three parallel arrays."""

    def __init__(self, n_items: int, k: int) -> None:
        self.items = self.ids = self.scores = np.zeros(0, np.int64)
        self._k = k
        self._to_reach = np.ones(n_items, np.int64)

    def offer(self, scores: np.ndarray, members: pa.ListArray) -> None:
        """Merge the members of each class that meets an item's score threshold into that item's top ``k``."""
        class_indices, items = np.nonzero(scores >= self._to_reach)
        candidates = members.take(class_indices)
        n_members = candidates.value_lengths().to_numpy()
        scores = np.append(
            self.scores, np.repeat(scores[class_indices, items], n_members)
        )
        items = np.append(self.items, np.repeat(items, n_members))
        ids = np.append(self.ids, candidates.flatten())
        order = np.lexsort((ids, -scores, items))
        ranks = np.arange(len(order)) - np.searchsorted(items[order], items[order])
        top_indices = order[ranks < self._k]
        kth_indices = order[ranks == self._k - 1]
        self.items, self.ids, self.scores = (
            items[top_indices],
            ids[top_indices],
            scores[top_indices],
        )
        self._to_reach[items[kth_indices]] = scores[kth_indices]
