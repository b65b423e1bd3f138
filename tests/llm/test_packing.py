"""Tests for cached tokenization and for lossless sequence packing within the capacity limits."""

import random
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from termweave.llm import tokenizing
from termweave.llm.packing import (
    SequenceCapacity,
    pack_best_fit,
    pack_documents,
    assign_pieces_to_sequences,
)
from termweave.llm.queries import packed_pieces, get_packing_tokenizer
from termweave.llm.tokenizing import TokenizerSpec
from tests.llm import brute_force

FRAGMENTS = [
    *" \n\n\t\r.,'!*×÷É",
    "  ",
    "\u00a0",
    "\u0085",
    "\u2003",
    "\u3000",
    "\x1c",
    "a",
    "Z",
    "s",
    "é",
    "e\u0301",
    "\u0301",
    "Σ",
    "İ",
    "7",
    "中",
    "😀",
    "<|endoftext|>",
    "'ll",
]


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("by_words", [True, False])
def test_cached_tokenization_matches_full_text_tokenization(
    file_name, by_words, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 500)
    monkeypatch.setattr(tokenizing, "_BYTES_PER_STEP", 4096)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    ids, offsets = TokenizerSpec(
        TokenizerSpec.named(file_name, 1).path, 1, by_words
    ).encode(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
    ] == brute_force.encode_texts(texts, file_name, 1)


def test_best_fit_enforces_token_document_and_attention_limits():
    assert pack_best_fit(np.array([6, 5, 4, 3]), SequenceCapacity(10))[0].tolist() == [
        0,
        1,
        0,
        1,
    ]
    assert pack_best_fit(np.array([1] * 5), SequenceCapacity(10, documents=2))[
        0
    ].tolist() == [0, 0, 1, 1, 2]
    assert pack_best_fit(np.array([5, 5, 2]), SequenceCapacity(10, attention=0.3))[
        0
    ].tolist() == [0, 1, 0]


def test_weights_determine_best_fit_sequence():
    lengths = np.array([17, 8, 8, 2])
    assert pack_best_fit(lengths, SequenceCapacity(20, documents=3, weights=(1, 0, 0)))[
        0
    ].tolist() == [0, 1, 1, 0]
    assert pack_best_fit(lengths, SequenceCapacity(20, documents=3, weights=(1, 1, 0)))[
        0
    ].tolist() == [0, 1, 1, 1]


@pytest.mark.parametrize(
    "capacity", [SequenceCapacity(), SequenceCapacity(64, documents=3, attention=0.5)]
)
def test_edge_case_documents_round_trip_through_packing(odd_docs, odd_rows, capacity):
    actual = []
    for sequence in pack_documents(
        odd_docs, get_packing_tokenizer(), capacity
    ).collect():
        ids, lengths = np.frombuffer(sequence.ids, "<u4").tolist(), [
            piece.length for piece in sequence.pieces
        ]
        usage = (sum(lengths), len(lengths), sum(length**2 for length in lengths))
        assert len(ids) == usage[0] and all(np.less_equal(usage, capacity.limits))
        actual += [
            (p.doc_id, p.piece, p.start, ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]
    expected, max_length = [], capacity.longest_piece
    for (doc_id, _), ids in zip(
        odd_rows,
        brute_force.encode_texts(
            [text for _, text in odd_rows], "byte_bpe_50k.json", 0
        ),
    ):
        stops = list(range(len(ids), 0, -max_length))[::-1]
        expected += [
            (
                doc_id,
                n,
                max(stop - max_length, 0),
                ids[max(stop - max_length, 0) : stop],
            )
            for n, stop in enumerate(stops)
        ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_pooled_packing_respects_capacity_and_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id * id % 97 AS length", "'x' AS offset"
    )
    single_partition_df, multi_partition_df = (
        assign_pieces_to_sequences(
            pieces_df.repartition(n), SequenceCapacity(100), pool_pieces=200
        )
        for n in (1, 7)
    )
    assert sorted(single_partition_df.collect()) == sorted(multi_partition_df.collect())
    sequence_lengths = (
        single_partition_df.groupBy("sequence_id").sum("length").collect()
    )
    assert max(row[1] for row in sequence_lengths) <= 100
    with pytest.raises(ValueError, match="may have 50 tokens"):
        assign_pieces_to_sequences(pieces_df, SequenceCapacity(50))


def test_query_packs_contiguously_and_near_lower_bound(spark, corpus_dir, database):
    doc_ids, texts = zip(*database.sql("SELECT doc_id, text FROM documents").fetchall())
    token_ids = dict(
        zip(doc_ids, brute_force.encode_texts(texts, "byte_bpe_50k.json", 0))
    )
    pieces = sorted(
        packed_pieces(spark, corpus_dir).collect(),
        key=lambda row: (row.sequence_id, row.offset),
    )
    sequences = [list(rows) for _, rows in groupby(pieces, lambda row: row.sequence_id)]
    for rows in sequences:
        *offsets, total = np.cumsum([0, *(row.length for row in rows)])
        assert [row.offset for row in rows] == offsets and total <= 2048
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
    n_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(row.length for row in pieces) == n_tokens
        and len(sequences) <= 1.005 * n_tokens / 2048 + 1
    )


def test_empty_input_returns_no_sequences(no_docs):
    assert pack_documents(no_docs, get_packing_tokenizer()).collect() == []
