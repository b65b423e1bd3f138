"""Tests for suffix sorting with the column-wise BWT and for exact removal of repeated byte spans."""

import hashlib
import os
import random

import numpy as np
import pytest

from termweave.llm.bwt import END_MARKER, Piece, RoundFiles, sort_suffixes
from termweave.llm.queries import repeat_removal
from termweave.llm.repeated_spans import remove_repeated_spans
from termweave.llm.tasks import lengths_to_offsets
from termweave.llm.windows import iter_anchored_segments
from tests.llm import brute_force
from tests.llm.corpus import generate_text, make_text_df


def assert_matches_brute_force(spark, rows, window, **options):
    output_rows = remove_repeated_spans(
        make_text_df(spark, rows), window=window, **options
    ).collect()
    reference_results = brute_force.without_repeats([text for _, text in rows], window)
    expected = [
        (doc_id, *result) for (doc_id, _), result in zip(rows, reference_results)
    ]
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in output_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("piece_rows", [3, 40, 2**16])
@pytest.mark.parametrize(
    "n_strings, n_symbols, max_shared",
    [(1, 1, 300), (40, 2, 4), (60, 5, 300), (30, 2**20, 9)],
)
def test_suffix_order_bwt_and_lcp_match_brute_force(
    tmp_path, n_strings, n_symbols, max_shared, piece_rows
):
    rng = random.Random(1)
    strings = [
        [rng.randint(1, n_symbols) for _ in range(rng.randint(1, 25))]
        for _ in range(n_strings)
    ]
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    positions = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp = [
        len(os.path.commonprefix([suffixes[a], suffixes[b]]))
        for a, b in zip(positions, positions[1:])
    ]
    preceding_symbols = [
        symbol for string in strings for symbol in (END_MARKER, *string[:-1])
    ]
    symbols = np.concatenate(strings)
    offsets = lengths_to_offsets(list(map(len, strings)))
    actual = Piece(
        *map(
            np.concatenate,
            zip(
                *sort_suffixes(symbols, offsets, max_shared, str(tmp_path), piece_rows)
            ),
        )
    )
    assert actual.positions.tolist() == positions
    assert actual.transform.tolist() == [
        preceding_symbols[position] for position in positions
    ]
    assert actual.shared.tolist() == [0, *(min(length, max_shared) for length in lcp)]
    assert not any(tmp_path.iterdir())


def test_sort_rounds_spill_bounded_pieces_to_at_most_two_files(tmp_path, monkeypatch):
    spill_stats = []
    original_stored = RoundFiles.stored

    def record_spill(piece):
        spill_stats.append(
            (len(piece.shared), sum(path.is_file() for path in tmp_path.rglob("*")))
        )
        return piece

    monkeypatch.setattr(
        RoundFiles,
        "stored",
        lambda files, pieces: map(record_spill, original_stored(files, pieces)),
    )
    symbols = np.random.default_rng(5).integers(1, 4, 30 * 20)
    pieces = sort_suffixes(
        symbols, lengths_to_offsets([20] * 30), 255, str(tmp_path), piece_rows=50
    )
    assert sum(len(piece.shared) for piece in pieces) == len(symbols)
    sizes, n_files = zip(*spill_stats)
    assert (
        sum(sizes) == 30 * sum(range(1, 21)) and max(sizes) <= 50 and max(n_files) == 2
    )


def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor():
    rng = random.Random(2)
    texts = [
        bytes(rng.choices(b"ab", k=length))
        for length in (0, 15, 16, 17, 70_000, 3, 61_020, 16, 5)
    ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(list(map(len, texts)))
    covered, anchors = [], {}
    for batch in iter_anchored_segments(data, offsets, 16, 5):
        for text_index, segment_start, n_windows, anchor_offset, anchor in zip(
            *(column.tolist() for column in batch.values())
        ):
            for start in range(segment_start, segment_start + n_windows):
                covered.append((text_index, start))
                anchor_and_offset = (anchor, segment_start + anchor_offset - start)
                assert (
                    anchors.setdefault(
                        texts[text_index][start : start + 16], anchor_and_offset
                    )
                    == anchor_and_offset
                )
    assert covered == [
        (i, start) for i, text in enumerate(texts) for start in range(len(text) - 15)
    ]


def test_removed_spans_match_brute_force_on_edge_cases(spark, odd_rows):
    rng = random.Random(3)
    shared = generate_text(rng, 80)
    boundary_rows = [
        (900, f"<{shared[:199]}>{shared[200:400]}<"),
        (901, f"[{shared[:199]}]{shared[200:400]}["),
        (901, "twin"),
    ]
    assert_matches_brute_force(spark, [*odd_rows, *boundary_rows], 200)


@pytest.mark.parametrize("window, max_group", [(16, 1024), (29, 2)])
def test_skewed_anchors_and_small_chunks_match_brute_force(spark, window, max_group):
    rng = random.Random(4)
    fragments = ["".join(rng.choices("ab", k=rng.randint(3, 22))) for _ in range(25)]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 12))))
        for doc_id in range(120)
    ]
    assert_matches_brute_force(spark, rows, window, max_group=max_group, chunk_bytes=50)


def test_query_reports_counts_and_digests(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(
            spark.read.parquet(f"{sample_dir}/documents.parquet")
            .select("doc_id", "text")
            .collect()
        )
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, kept_bytes) in zip(
            doc_ids, brute_force.without_repeats(texts, 200)
        )
    ]
    assert (
        any(row[2] for row in expected)
        and sorted(repeat_removal(spark, sample_dir).collect()) == expected
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_spans(no_docs).collect() == []
