"""Pack documents into training sequences using best-fit vector bin packing (Panigrahy et al., 2011).

A sequence has three capacities: tokens, documents, and attention cost (the sum of its pieces' squared
lengths, assuming no cross-document attention). Pieces are assigned longest first, each to the open
sequence that satisfies all three limits and has the smallest weighted residual norm afterwards.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import identifier
from termweave.llm.tasks import (
    Batches,
    build_binary_array,
    concat_ranges,
    map_in_arrow,
    lengths_to_offsets,
    settle,
    get_shuffle_partitions,
    utf8_bytes,
    whole_groups,
)
from termweave.llm.tokenizing import TokenizerSpec, split_batch
from termweave.operators.joins import spread


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits, and the weight given to the unused fraction of each.

    ``attention`` is a fraction of the cost of a single piece that fills the sequence. The default weights
    prioritize tokens, which gives the fewest sequences, and use the other two capacities to break near-ties.
    """

    tokens: int = 2048
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-8, 1e-8)

    def __post_init__(self) -> None:
        if (
            self.documents < 1
            or not 0 < self.attention <= 1
            or self.longest_piece < 1
            or min(self.weights) < 0
        ):
            raise ValueError(
                "a sequence must have room for a token, and weights cannot be negative"
            )

    @property
    def limits(self) -> tuple[int, int, int]:
        """The maximum tokens, documents and attention cost per sequence."""
        return self.tokens, self.documents, int(self.attention * self.tokens**2)

    @property
    def longest_piece(self) -> int:
        """The maximum length, in tokens, of a piece that fits in an empty sequence."""
        return min(self.tokens, int(self.limits[2] ** 0.5))


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerSpec,
    capacity: SequenceCapacity = SequenceCapacity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences with ``sequence_id``, token ``ids``, and ordered ``pieces`` for attention masks.

    See ``split_into_pieces`` and ``assign_pieces_to_sequences`` for edge case handling.
    """
    pieces = split_into_pieces(
        docs, tokenizer, capacity.longest_piece, id_col=id_col, text_col=text_col
    )
    metadata_cols = ["offset", identifier(id_col), "piece", "start", "length"]
    return (
        assign_pieces_to_sequences(pieces, capacity, id_col=id_col)
        .groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*metadata_cols, "ids"))).alias("parts")
        )
        .select(
            "sequence_id",
            F.expr(
                "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids"
            ),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer: TokenizerSpec,
    max_tokens: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into pieces of ``max_tokens``, with any remainder in the first piece.

    Returns the id, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32); other columns are ignored. A null or empty text yields one piece containing the
    end token. Duplicate rows and null ids are processed like any other row, and empty input yields no pieces.
    """
    texts = docs.selectExpr(
        f"{identifier(id_col)} AS id", f"{utf8_bytes(text_col)} AS bytes"
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in split_batch(batch, "bytes"):
                yield _build_piece_batch(
                    chunk["id"], *tokenizer.encode(chunk["bytes"]), max_tokens
                )

    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids binary"
    return map_in_arrow(
        spread(texts, "id"), tokenize_and_split, schema
    ).withColumnRenamed("id", id_col)


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_tokens = np.diff(offsets)
    n_pieces = -(-n_tokens // max_tokens)
    doc_idx = np.repeat(np.arange(len(n_tokens)), n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    stop = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_tokens
    length = np.minimum(stop, max_tokens)
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": stop - length,
            "length": length,
            "ids": build_binary_array(token_ids, lengths_to_offsets(length)),
        }
    )


def assign_pieces_to_sequences(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    *,
    id_col: str = "doc_id",
    pool_pieces: int = 8192,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (token position in the sequence, without gaps) to ``split_into_pieces`` rows.

    Pieces are hash-partitioned into pools of about ``pool_pieces``, each of which follows the corpus's length
    distribution and is packed independently. Ties go to the lower id and the earlier sequence, so the result
    does not depend on input partitioning. Other columns are passed through, except for any named ``pool``,
    ``sequence_id`` or ``offset``. Raises ``ValueError`` if a piece is too long for an empty sequence.
    """
    pieces, metrics = settle(
        pieces.drop("pool", "sequence_id", "offset"), longest="coalesce(max(length), 0)"
    )
    if metrics["longest"] > capacity.longest_piece:
        raise ValueError(
            f"pieces may have {capacity.longest_piece} tokens, but one has {metrics['longest']}"
        )
    n_pools = max(-(-metrics["n_rows"] // pool_pieces), 1)
    pools = (
        pieces.withColumn(
            "pool",
            F.pmod(F.xxhash64(identifier(id_col), "piece"), F.lit(n_pools)).cast("int"),
        )
        .repartitionById(min(n_pools, get_shuffle_partitions(pieces)), "pool")
        .sortWithinPartitions("pool", F.desc("length"), identifier(id_col), "piece")
    )

    def pack_pools(batches: Batches) -> Batches:
        for batch in whole_groups(batches, "pool"):
            for pool_id, start, size in zip(
                *np.unique(batch["pool"], return_index=True, return_counts=True)
            ):
                pool = batch.slice(start, size).drop_columns("pool")
                sequence_idx, offset = pack_best_fit(
                    pool["length"].to_numpy(), capacity
                )
                pool = pool.append_column(
                    "sequence_id", pa.array(sequence_idx * n_pools + pool_id)
                )
                yield pool.append_column("offset", pa.array(offset))

    return map_in_arrow(
        pools, pack_pools, f"{pieces.schema.toDDL()}, sequence_id bigint, offset bigint"
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each piece's sequence index and offset within that sequence."""
    limits = np.array(capacity.limits, np.float64)
    weights = np.array(capacity.weights) / limits**2
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    n_open = 0
    for piece_idx, length in enumerate(lengths.tolist()):
        demand = np.array([[length], [1], [length**2]], np.float64)
        candidates = np.flatnonzero((residuals[:, :n_open] >= demand).all(axis=0))
        if len(candidates):
            best_idx = candidates[
                np.argmin(weights @ (residuals[:, candidates] - demand) ** 2)
            ]
        else:
            best_idx, n_open = n_open, n_open + 1
        sequences[piece_idx], offsets[piece_idx] = (
            best_idx,
            capacity.tokens - residuals[0, best_idx],
        )
        residuals[:, best_idx] -= demand[:, 0]
    return sequences, offsets
