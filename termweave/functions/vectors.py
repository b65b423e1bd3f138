"""Expressions for the two derived columns of a searchable table: the term vector and the search text.

A vector is a ``map<string, array<int>>`` from each term, in code point order, to its occurrences
in position order. An occurrence packs its position and weight label into one integer,
``position * 4 + label_index``, which keeps index entries small and avoids struct access during ranking.
"""

from collections.abc import Iterable, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from termweave.functions.sql import Sql, identifier, let

# Weight labels in ascending order of importance.
WEIGHT_LABELS = "DCBA"
MAX_POSITION = 16383
MAX_OCCURRENCES = 256
# Approximate number of tokens per chunk when building vectors for a whole table.
TOKENS_PER_STEP = 500_000


def position(occurrence: Sql) -> Sql:
    """Return the 1-based position of an occurrence."""
    return f"shiftright({occurrence}, 2)"


def weight_label_index(occurrence: Sql) -> Sql:
    """Return the index of an occurrence's weight label in ``WEIGHT_LABELS``."""
    return f"({occurrence} & 3)"


def weight_label(occurrence: Sql) -> Sql:
    """Return the weight label of an occurrence."""
    return f"substring('{WEIGHT_LABELS}', {weight_label_index(occurrence)} + 1, 1)"


def positions(occurrences: Sql) -> Sql:
    """Return the positions of a term's occurrences."""
    return f"transform({occurrences}, code -> {position('code')})"


def weight_labels(occurrences: Sql) -> Sql:
    """Return the weight labels of a term's occurrences, concatenated into one string."""
    return f"array_join(transform({occurrences}, code -> {weight_label('code')}), '')"


def has_weight_label(occurrences: Sql, label: str) -> Sql:
    """Check whether any of a term's occurrences has the given weight label."""
    return f"exists({occurrences}, code -> {weight_label_index('code')} = {WEIGHT_LABELS.index(label)})"


def sorted_tokens(column_weights: Mapping[str, str], terms: Sql) -> Sql:
    """Return a row's tokens as ``struct<term, code>`` sorted by term, given its term columns and their weight labels.

    Positions are numbered consecutively across columns, and ``terms`` holds the final term at each position.
    """
    codes, start_offset = [], "0"
    for column, weight in column_weights.items():
        end_offset = f"{start_offset} + size({column})"
        label_index = WEIGHT_LABELS.index(weight)
        column_codes = f"sequence(({start_offset} + 1) * 4 + {label_index}, ({end_offset}) * 4 + {label_index}, 4)"
        codes.append(f"if(size({column}) = 0, array(), {column_codes})")
        start_offset = end_offset
    zipped = f"arrays_zip({terms}, concat({', '.join(codes)}))"
    return f"sort_array(CAST({zipped} AS array<struct<term: string, code: int>>))"


def search_vector(tokens: Sql) -> Sql:
    """Group sorted tokens by term into a vector. No shuffle is needed, regardless of text length."""
    run_length = "coalesce(get(starts, i + 1), size(codes)) - start"
    truncated_run = f"slice(codes, start + 1, least({run_length}, {MAX_OCCURRENCES}))"
    return let(
        {
            "terms": f"{tokens}.term",
            "codes": f"{tokens}.code",
            "starts": "array_remove(transform(terms, (term, i) -> if(term = get(terms, i - 1), -1, i)), -1)",
            "runs": f"transform(starts, (start, i) -> if({run_length} = 1, array(codes[start]), {truncated_run}))",
        },
        f"""map_from_arrays(
            transform(starts, start -> terms[start]),
            if(size(codes) > {MAX_POSITION}, transform(runs, run -> {_clamp_positions("run")}), runs))""",
    )


def build_vectors_batched(column_weights: Mapping[str, str], terms: Sql) -> Column:
    """Compute ``search_vector`` of ``sorted_tokens`` for whole tables, sorting many rows' tokens at once as integers."""
    label_indices = [WEIGHT_LABELS.index(weight) for weight in column_weights.values()]
    tokens_per_chunk = TOKENS_PER_STEP

    def build_chunk(term_lists: pa.Array, sizes: np.ndarray) -> pa.Array:
        encoded_terms = term_lists.flatten().dictionary_encode()
        n_tokens = sizes.sum(axis=1)
        token_indices = np.arange(len(encoded_terms))
        row_indices = np.arange(len(term_lists)).repeat(n_tokens)
        token_positions = (
            token_indices + 1 - (np.cumsum(n_tokens) - n_tokens)[row_indices]
        )
        codes = np.minimum(token_positions, MAX_POSITION) * 4 + np.tile(
            label_indices, len(term_lists)
        ).repeat(sizes.ravel())
        term_ids = encoded_terms.indices.to_numpy()
        sort_keys = (
            row_indices << 32
            | pc.rank(encoded_terms.dictionary).to_numpy().astype(np.int64)[term_ids]
        )
        order = np.argsort(sort_keys, kind="stable")
        is_run_start = np.diff(sort_keys[order], prepend=-1) != 0
        keep_mask = (
            (
                token_indices - np.maximum.accumulate(token_indices * is_run_start)
                < MAX_OCCURRENCES
            )
            & (is_run_start | (np.roll(token_positions[order], 1) < MAX_POSITION))
            & (pc.binary_length(encoded_terms.dictionary).to_numpy() > 0)[
                term_ids[order]
            ]
        )
        order = order[keep_mask]
        run_starts = np.flatnonzero(is_run_start[keep_mask])
        runs = pa.ListArray.from_arrays(
            np.append(run_starts, len(order)).astype(np.int32),
            codes[order].astype(np.int32),
        )
        offsets = np.searchsorted(
            row_indices[order[run_starts]], np.arange(len(term_lists) + 1)
        ).astype(np.int32)
        return pa.MapArray.from_arrays(
            offsets, encoded_terms.dictionary.take(term_ids[order[run_starts]]), runs
        )

    @F.arrow_udf("map<string, array<int>>")
    def build_vectors_udf(term_lists: pa.Array, column_sizes: pa.Array) -> pa.Array:
        sizes = column_sizes.flatten().to_numpy().reshape(-1, len(label_indices))
        chunk_ids = np.cumsum(sizes.sum(axis=1)) // tokens_per_chunk
        bounds = pairwise([0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(term_lists)])
        return pa.concat_arrays(
            [
                build_chunk(term_lists[start:end], sizes[start:end])
                for start, end in bounds
            ]
        )

    return build_vectors_udf(F.expr(terms), F.array(*map(F.size, column_weights)))


def _clamp_positions(occurrences: Sql) -> Sql:
    """Clamp the first occurrence at or beyond ``MAX_POSITION`` to that position and drop any later ones."""
    retained = f"filter({occurrences}, (code, i) -> i = 0 OR {position(f'{occurrences}[i - 1]')} < {MAX_POSITION})"
    return f"transform({retained}, code -> least({position('code')}, {MAX_POSITION}) * 4 + {weight_label_index('code')})"


def vector_length(vector: Sql) -> Sql:
    """Count the occurrences stored in a vector."""
    return f"size(flatten(map_values({vector})))"


def format_vector(vector: Sql) -> Sql:
    """Format a vector as text, such as ``'fox':2A 'red':1A,3C``."""
    formatted_occurrences = f"array_join(transform(entry.value, code -> concat({position('code')}, {weight_label('code')})), ',')"
    return rf"array_join(transform(map_entries({vector}), entry -> concat('\'', entry.key, '\':', {formatted_occurrences})), ' ')"


def search_text(columns: Iterable[str], max_length: int) -> Sql:
    """Concatenate columns with spaces, treating nulls as empty strings, and truncate to ``max_length`` if positive."""
    parts = ", ".join(f"coalesce({identifier(column)}, '')" for column in columns)
    joined = f"concat_ws(' ', {parts})"
    return f"substring({joined}, 1, {max_length})" if max_length > 0 else joined
