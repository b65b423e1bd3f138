"""Exact word shingle sets for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from termweave.llm.tasks import concat_ranges, lengths_to_offsets
from termweave.llm.words import LOWERCASE_TABLE, TokenizedTexts

# Fibonacci hashing multiplier: an odd integer close to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSets:
    """Dictionary-encoded distinct shingles per text. Within a batch, shingles share an id only if they are equal.

    Attributes:
        names: concatenated shingle ids of all sets, sorted ascending within each set.
        offsets: start offset of each set, followed by the end offset of the last set.
        spellings: one row per shingle id with the indices of its words in ``words``; -1 is padding.
    """

    names: np.ndarray
    offsets: np.ndarray
    spellings: np.ndarray
    words: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Lowercase ASCII letters and build ``width``-word shingles; a shorter non-empty text is a single shingle."""
        tokens = TokenizedTexts.of(texts, LOWERCASE_TABLE)
        n_texts = len(tokens.counts)
        padded_word_ids = np.insert(
            tokens.numbers, np.repeat(tokens.offsets[1:], width), -1
        )
        n_shingles = np.maximum(tokens.counts - width + 1, tokens.counts > 0)
        starts = concat_ranges(
            tokens.offsets[:-1] + width * np.arange(n_texts), n_shingles
        )
        shingle_ids = padded_word_ids[starts]
        n_distinct = len(tokens.distinct)
        for word_offset in range(1, width):
            encoded = pa.array(
                shingle_ids * (len(tokens.distinct) + 1)
                + padded_word_ids[starts + word_offset]
            ).dictionary_encode()
            shingle_ids = encoded.indices.to_numpy().astype(np.int64)
            n_distinct = len(encoded.dictionary)
        start_by_id = np.zeros(n_distinct, np.int64)
        start_by_id[shingle_ids] = starts
        packed_keys = np.sort(
            np.repeat(np.arange(n_texts), n_shingles) << 32 | shingle_ids
        )
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
        offsets = np.searchsorted(packed_keys, np.arange(n_texts + 1) << 32)
        return cls(
            packed_keys & 0xFFFFFFFF,
            offsets,
            padded_word_ids[start_by_id[:, None] + np.arange(width)],
            tokens.distinct,
        )

    @property
    def sizes(self) -> np.ndarray:
        """Number of shingles in each set."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit content hash for each entry in ``names``. Unlike ids, hashes are stable across batches."""
        word_hashes = np.array(
            [*map(xxhash.xxh64_intdigest, self.words.to_pylist()), 0], np.uint64
        )
        return hash_rows(word_hashes[self.spellings])[self.names]

    def overlaps(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        """Return the intersection size for each pair of set indices."""
        set_indices = np.stack((left_indices, right_indices), axis=1).ravel()
        shingle_ids = self.names[
            concat_ranges(self.offsets[set_indices], self.sizes[set_indices])
        ]
        packed_keys = np.sort(
            np.repeat(np.arange(len(set_indices)) // 2, self.sizes[set_indices]) << 32
            | shingle_ids
        )
        cumulative_matches = lengths_to_offsets(np.diff(packed_keys, prepend=-1) == 0)
        return np.diff(
            cumulative_matches[
                lengths_to_offsets(self.sizes[left_indices] + self.sizes[right_indices])
            ]
        )


def hash_rows(values: np.ndarray) -> np.ndarray:
    """Combine the values along the last axis into an order-sensitive unsigned 64-bit hash."""
    hashes = np.zeros(values.shape[:-1], np.uint64)
    for column in range(values.shape[-1]):
        hashes = (hashes ^ values[..., column].astype(np.uint64)) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes
