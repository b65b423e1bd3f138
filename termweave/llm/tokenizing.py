"""Tokenize full texts with a ``tokenizers`` file, caching the token ids of each distinct word."""

import os
import re
import struct
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from termweave.llm.tasks import (
    build_binary_array,
    flatten_binary_array,
    iter_bounded_slices,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# A worker clears its cache once it exceeds either limit. The byte limit covers both words and token ids.
MAX_REMEMBERED_WORDS = 1_000_000
MAX_CACHE_BYTES = 64 * 2**20

_BYTES_PER_STEP = 2**22
_PUNCTUATION_BYTES = b'!"#$%&)*,.:;?'
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


@dataclass(frozen=True)
class TokenizerSpec:
    """Tokenizer configuration: a file readable by every executor and the EOS token id that ends each document.

    With ``by_words``, texts are split before whitespace that follows a word, after a single newline, and
    between a letter and punctuation, and the token ids of each segment are cached. This is several times
    faster than encoding the full text and gives identical output for tokenizers that always split at
    those boundaries, such as those using the GPT-2 or CLIP pattern. Disable it for any other tokenizer.
    """

    path: str
    end_id: int
    by_words: bool = True

    @classmethod
    def named(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> "TokenizerSpec":
        """Create a spec for a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), end_id
        )

    def largest_id(self) -> int:
        """Return the maximum possible token id, including the EOS token."""
        return max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, appending EOS to each, and return the flat token ids and per-text offsets."""
        data, text_offsets = flatten_binary_array(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self.by_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = build_binary_array(data, boundaries)
        encoder = _get_encoder(self.path, self.by_words)
        encoded_chunks = [
            encoder.ids_of(words[chunk])
            for chunk in iter_bounded_slices(boundaries, _BYTES_PER_STEP)
        ]
        id_bytes, word_offsets = flatten_binary_array(
            pa.chunked_array(encoded_chunks, pa.large_binary()).combine_chunks()
        )
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.insert(
            id_bytes.view(TOKEN_ID_DTYPE), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))


def split_batch(batch: pa.RecordBatch, text_col: str) -> list[pa.RecordBatch]:
    """Split a batch into chunks by text size to limit memory use during encoding."""
    return [
        batch[chunk]
        for chunk in iter_bounded_slices(
            flatten_binary_array(batch[text_col])[1], _BYTES_PER_STEP
        )
    ]


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets, including the end offset, marking where a new segment may start."""
    padded = np.concatenate((np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)))
    is_boundary = np.zeros(len(data) + 1, bool)

    space_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev3 = padded[space_offsets]
    prev2 = padded[space_offsets + 1]
    prev1 = padded[space_offsets + 2]
    # Non-ASCII whitespace has the UTF-8 lead byte C2 (two-byte sequence) or E1 to E3 (three-byte sequence).
    may_follow_space = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    space_offsets = space_offsets[~may_follow_space]
    is_boundary[space_offsets] = True

    line_starts = space_offsets[data[space_offsets] == ord("\n")] + 1
    is_boundary[
        line_starts[
            _is_ascii_letter(padded[line_starts + 3])
            | (padded[line_starts + 3] == 0xC3)
        ]
    ] = True

    punct_offsets = np.flatnonzero(
        (data > ord(" ")) & (data <= max(_PUNCTUATION_BYTES))
    )
    punct_offsets = punct_offsets[
        np.isin(data[punct_offsets], list(_PUNCTUATION_BYTES))
    ]
    # All two-byte characters with lead byte C3 are letters, except the multiplication and division signs.
    follows_accented = (padded[punct_offsets + 1] == 0xC3) & (
        padded[punct_offsets + 2] & 0xDF != 0x97
    )
    is_boundary[
        punct_offsets[_is_ascii_letter(padded[punct_offsets + 2]) | follows_accented]
    ] = True
    return is_boundary


def _is_ascii_letter(codes: np.ndarray) -> np.ndarray:
    return (codes | 0x20 >= ord("a")) & (codes | 0x20 <= ord("z"))


class _CachingWordEncoder(dict[bytes, bytes]):
    """Bounded cache from text segments to packed token ids that encodes segments on a cache miss."""

    def __init__(self, path: str, by_words: bool) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._n_bytes = 0
        # Normalization and pre-tokenization dominate the cost of encoding a single word. A run of letters
        # needs no splitting, so the fast path maps it through a translation table and calls the model directly.
        letters = [
            letter
            for letter in _LATIN_LETTERS
            if len(self._prepared(f"a{letter}a")) == 1
        ]
        self._spellings = {
            ord(letter): "".join(self._prepared(letter)) for letter in [" ", *letters]
        }
        use_fast_path = by_words and not any(
            token.content.strip().isalpha() for token in self._added_tokens()
        )
        self._is_plain = re.compile(
            f" ?[{''.join(letters)}]+" if use_fast_path else "(?!)"
        ).fullmatch
        self._tokenize = self._tokenizer.model.tokenize

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each segment as packed bytes."""
        if len(self) > MAX_REMEMBERED_WORDS or self._n_bytes > MAX_CACHE_BYTES:
            self.clear()
            self._n_bytes = 0
        dict_array = words.dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        return pa.array(
            list(map(self.__getitem__, distinct_words)), pa.large_binary()
        ).take(dict_array.indices)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._is_plain(text):
            token_ids = [
                token.id for token in self._tokenize(text.translate(self._spellings))
            ]
        else:
            token_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = self[word] = struct.pack(f"<{len(token_ids)}I", *token_ids)
        self._n_bytes += len(word) + len(packed)
        return packed

    def _added_tokens(self) -> Iterable[AddedToken]:
        return self._tokenizer.get_added_tokens_decoder().values()

    def _prepared(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the strings passed to the model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


@lru_cache(maxsize=1)
def _get_encoder(path: str, by_words: bool) -> _CachingWordEncoder:
    return _CachingWordEncoder(path, by_words)
