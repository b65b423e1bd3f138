"""Tokenize a batch of texts into dictionary-encoded words without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termweave.llm.tasks import (
    Batches,
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    iter_bounded_slices,
)

# Byte translation tables, applied before a text is split on ASCII whitespace.
IDENTITY_TABLE = bytes(range(256))
LOWERCASE_TABLE = IDENTITY_TABLE.lower()
STRIP_PUNCTUATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in LOWERCASE_TABLE
)

_BYTES_PER_STEP = 2**20


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts, flattened and dictionary-encoded.

    Attributes:
        distinct: the vocabulary of distinct tokens.
        numbers: the index of each token in ``distinct``.
        offsets: the start offset of each text's tokens, followed by the end offset of the last text.
    """

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = IDENTITY_TABLE
    ) -> TokenizedTexts:
        """Tokenize a binary array that has no nulls. The bytes need not be valid UTF-8."""
        data, offsets = flatten_binary_array(texts)
        normalized = build_binary_array(
            np.frombuffer(data.tobytes().translate(translation_table), np.uint8),
            offsets,
        )
        token_lists = pc.ascii_split_whitespace(normalized.view(pa.string()))
        tokens = token_lists.flatten().view(pa.binary())
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        token_ids = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary,
            token_ids,
            lengths_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join each text's tokens selected by ``keep_mask`` with single spaces."""
        list_offsets = pa.array(lengths_to_offsets(keep_mask)[self.offsets], pa.int32())
        return pc.binary_join(
            pa.ListArray.from_arrays(
                list_offsets, self.distinct.take(self.numbers[keep_mask])
            ),
            b" ",
        )


def chunk_batches(batches: Batches, *text_columns: str) -> Batches:
    """Split batches into chunks of about a megabyte of text, or a single larger row, to bound memory usage."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[column]).to_numpy().astype(np.int64)
            for column in text_columns
        )
        for row_slice in iter_bounded_slices(
            lengths_to_offsets(row_sizes), _BYTES_PER_STEP
        ):
            yield batch[row_slice]
