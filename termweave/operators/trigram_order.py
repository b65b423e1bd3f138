"""A global frequency ordering of trigrams, shared by a table's index entries and every search against it.

Prefix and positional filters are exact under any total order, and prune best under frequency order. The order is
therefore computed once and reused as the table's rows change. Trigrams are hashed into a fixed number of slots,
each with a one-byte frequency grade, so the order has bounded size and can sort a set without a join or a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import Sql, identifier
from termweave.functions.trigrams import padded_words, trigram_set

N_SLOTS = 2**15
# A table's order is computed from a sample of one in this many rows.
ROW_SAMPLING_INTERVAL = 8
# Trigrams are extracted from texts in chunks of about this many bytes.
BYTES_PER_STEP = 1_000_000


@dataclass(frozen=True)
class TrigramOrder:
    """Log-scaled trigram frequencies, stored as one ASCII character per hash slot. Ties are broken by trigram."""

    grades: bytes = field(repr=False)

    @classmethod
    def of_sets(cls, trigram_sets: DataFrame) -> TrigramOrder:
        """Build the order by counting how many ``trigrams`` sets contain each trigram."""
        grams = trigram_sets.selectExpr("explode_outer(trigrams) AS gram").where(
            "gram IS NOT NULL"
        )
        slot_grades = grams.groupBy(F.expr(f"{_hash_slot('gram')} AS slot")).agg(
            F.expr("int(3 * log2(count(*) + 1)) AS grade")
        )
        grade_table = slot_grades.toArrow()
        grades = np.zeros(N_SLOTS, np.uint8)
        grades[grade_table["slot"].to_numpy()] = (
            grade_table["grade"].to_numpy().clip(max=127)
        )
        return cls(grades.tobytes())

    @classmethod
    def of_texts(cls, texts: DataFrame) -> TrigramOrder:
        """Build the order from a table's ``search_text`` values, sampled by a hash of ``row_key``."""
        sample = texts.where(f"pmod(xxhash64(row_key), {ROW_SAMPLING_INTERVAL}) = 0")
        return cls.of_sets(
            sample.selectExpr(f"{trigram_set('search_text')} AS trigrams")
        )

    def tokens(self, trigrams: Sql) -> Sql:
        """Build an expression that prefixes each trigram with its grade and sorts the set rarest first."""
        grade = (
            f"string(substring(X'{self.grades.hex()}', {_hash_slot('gram')} + 1, 1))"
        )
        return f"sort_array(transform({trigrams}, gram -> concat({grade}, gram)))"

    def entries(self, trigram_sets: DataFrame) -> DataFrame:
        """Explode ``trigrams`` into ``trigram``, with set size ``n_trigrams`` and frequency rank ``n_commoner``."""
        tokens = self.tokens("trigrams")
        return (
            trigram_sets.selectExpr(
                "* EXCEPT (trigrams)",
                "size(trigrams) AS n_trigrams",
                f"{tokens} AS _tokens",
            )
            .selectExpr(
                "* EXCEPT (_tokens)", "posexplode_outer(_tokens) AS (_n_rarer, _token)"
            )
            .where("_token IS NOT NULL")
            .selectExpr(
                "*",
                "substring(_token, 2) AS trigram",
                "n_trigrams - _n_rarer - 1 AS n_commoner",
            )
            .drop("_n_rarer", "_token")
        )

    def text_entries(self, texts: DataFrame) -> DataFrame:
        """Explode ``search_text`` into its ``entries``, plus one empty-trigram sentinel even if its set is empty.

        Extraction is vectorized, so each trigram is graded once per chunk of texts and sets are sorted as integers.
        """
        sorted_trigrams = F.arrow_udf(
            _make_trigram_extractor(self.grades), "array<string>"
        )(F.expr(padded_words("search_text")))
        other_columns = [
            identifier(column) for column in texts.columns if column != "search_text"
        ]
        return (
            texts.select(*other_columns, sorted_trigrams.alias("_set"))
            .selectExpr(*other_columns, "size(_set) - 1 AS n_trigrams", "_set")
            .selectExpr(
                *other_columns,
                "n_trigrams",
                "posexplode_outer(_set) AS (_n_rarer, trigram)",
            )
            .selectExpr(
                *other_columns,
                "n_trigrams",
                "trigram",
                "n_trigrams - _n_rarer - 1 AS n_commoner",
            )
        )


def _make_trigram_extractor(grades: bytes) -> Callable[[pa.Array], pa.Array]:
    """Return a self-contained function mapping ``padded_words`` to distinct trigrams, rarest first and empty last."""
    bytes_per_chunk = BYTES_PER_STEP

    def compute_hash_slots(grams: list[str]) -> np.ndarray:
        """Compute ``_hash_slot`` in NumPy: Murmur3 with seed 42 over 4-byte words, then over signed trailing bytes."""
        encoded = np.array([gram.encode() for gram in grams], "S12")
        lengths = np.char.str_len(encoded).astype(np.uint32)
        state = np.full(len(grams), 42, np.uint32)
        words, signed_bytes = (
            encoded.view(dtype).reshape(len(grams), -1).astype(np.uint32)
            for dtype in ("<u4", "i1")
        )
        for offset in range(lengths.max()):
            is_tail = offset >= lengths // 4 * 4
            block = (
                np.where(is_tail, signed_bytes[:, offset], words[:, offset // 4])
                * 0xCC9E2D51
            )
            mixed = state ^ (block << 15 | block >> 17) * 0x1B873593
            should_update = np.where(is_tail, offset < lengths, offset % 4 == 0)
            state = np.where(
                should_update, (mixed << 13 | mixed >> 19) * 5 + 0xE6546B64, state
            )
        state ^= lengths
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            state = (state ^ state >> shift) * factor
        return state % len(grades)

    def build_trigram_sets(texts: list[str]) -> pa.Array:
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        is_space = code_points == ord(" ")
        starts = np.flatnonzero(~is_space[1:-1] | (is_space[:-2] & ~is_space[2:]))
        codes = pa.array(
            (code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:])[starts]
        ).dictionary_encode()
        distinct = codes.dictionary.to_numpy()
        grams = [
            *(distinct[:, None] >> [42, 21, 0] & 0x1FFFFF)
            .astype("<u4")
            .view("<U3")
            .ravel()
            .tolist(),
            "",
        ]
        order = np.append(
            np.lexsort(
                (
                    distinct,
                    np.frombuffer(grades, np.uint8)[compute_hash_slots(grams)[:-1]],
                )
            ),
            len(distinct),
        )
        base_keys = np.arange(len(texts) + 1) << 32
        sort_keys = (
            base_keys[:-1].repeat(list(map(len, texts)))[starts]
            | np.argsort(order)[codes.indices.to_numpy()]
        )
        sort_keys = np.sort(np.concatenate([sort_keys, base_keys[:-1] | len(distinct)]))
        sort_keys = sort_keys[np.diff(sort_keys, prepend=-1) != 0]
        offsets = np.searchsorted(sort_keys, base_keys).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.array(grams).take(order[sort_keys & 0xFFFFFFFF])
        )

    def extract_trigrams(padded_texts: pa.Array) -> pa.Array:
        chunk_ids = (
            np.cumsum(pc.binary_length(padded_texts).to_numpy()) // bytes_per_chunk
        )
        bounds = pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(padded_texts)]
        )
        chunks = [
            build_trigram_sets(padded_texts[start:end].to_pylist())
            for start, end in bounds
        ]
        return pa.chunked_array(chunks, pa.list_(pa.string())).combine_chunks()

    return extract_trigrams


def _hash_slot(trigram: Sql) -> Sql:
    return f"(hash({trigram}) & {N_SLOTS - 1})"
