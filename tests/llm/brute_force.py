"""Brute-force reference implementations of the corpus operators, independent of the library."""

import hashlib
import math
import operator
import os
import re
from collections import Counter
from itertools import combinations

import xxhash
from tokenizers import Tokenizer


def simhash(text, width=3):
    """Return the unsigned 64-bit SimHash fingerprint of a text."""
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [
            words[start : start + width]
            for start in range(max(len(words) - width + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(fingerprints, max_distance):
    """Map each id in {id: fingerprint} to the smallest id in its connected component by Hamming distance."""
    groups = {key: {key} for key in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        is_close = (
            (fingerprints[left_id] ^ fingerprints[right_id]) % 2**64
        ).bit_count() <= max_distance
        if is_close and groups[left_id] is not groups[right_id]:
            groups[left_id] |= groups[right_id]
            groups.update(dict.fromkeys(groups[right_id], groups[left_id]))
    return {key: min(group) for key, group in groups.items()}


def encode_texts(texts, file_name, eos_id):
    """Encode each text in a single tokenizer call and return its token ids followed by ``eos_id``."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def without_repeats(texts, window):
    """Remove duplicate byte windows and return (original byte length, removed spans, remaining bytes) per text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def ppm_counts(texts, order):
    """Return {context: Counter of next bytes} for all contexts of up to ``order`` bytes."""
    counts = {}
    for data in texts:
        for position, byte in enumerate(data):
            for length in range(min(order, position) + 1):
                counts.setdefault(data[position - length : position], Counter())[
                    byte
                ] += 1
    return counts


def ppm_probability(counts, context, byte):
    """Return the PPM probability of a byte, escaping from the longest context to the shortest with exclusion."""
    probability, excluded = 1.0, set()
    for start in range(len(context) + 1):
        if byte_counts := counts.get(context[start:]):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            if byte in byte_counts:
                return probability * byte_counts[byte] / total
            probability *= len(byte_counts) / total
            excluded |= set(byte_counts)
    return probability / (256 - len(excluded))


def top_k_dot_products(queries, candidates, k):
    """Return each query's top-k (query id, rank, candidate id, score) rows, given two {id: vector} dicts."""
    rows = []
    for query_id, query_vector in queries.items():
        scores = {
            key: sum(a * b for a, b in zip(query_vector, vector))
            for key, vector in candidates.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda key: (-scores[key], key)
        )[:k]
        rows += [
            (query_id, rank, key, scores[key]) for rank, key in enumerate(top_ids, 1)
        ]
    return rows


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def find_periodic_runs(words, min_length):
    """Try every period and return all (start, length, period) runs, plus the words left after collapsing them."""
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        match_mask = bytes(map(operator.eq, words, words[period:]))
        for match in re.finditer(b"\1+", match_mask):
            length = len(match[0]) + period
            if length >= max(min_length, 2 * period):
                min_periods.setdefault((match.start(), length), period)
    runs = sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, [word for i, word in enumerate(words) if i not in dropped_indices]


def build_run_report_row(doc_id, words):
    """Build the periodic run report row for one document."""
    runs, remaining_words = find_periodic_runs(words, 12)
    start, length, period = min(
        runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None)
    )
    serialized_runs = "".join(",".join(map(str, run)) + "\n" for run in runs)
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, " ".join(remaining_words))
    )
    return (
        doc_id,
        len(runs),
        start,
        length,
        period,
        length and 1000 * length // period,
        *digests,
    )


def shingle_set(text, width):
    words = split_words(ascii_lower(text))
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def jaccard_components(rows, width, min_percent):
    """Cluster (id, text) rows by Jaccard similarity and return (id, shingle count, smallest id in the component)."""
    shingle_sets = [
        (key, shingle_set(text, width)) for key, text in rows if key is not None
    ]
    groups = {key: {key} for key, _ in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets, 2
    ):
        n_shared = len(left_shingles & right_shingles)
        n_union = len(left_shingles) + len(right_shingles) - n_shared
        if (
            groups[left_id] is not groups[right_id]
            and 100 * n_shared >= min_percent * n_union > 0
        ):
            groups[left_id] |= groups[right_id]
            groups.update(dict.fromkeys(groups[right_id], groups[left_id]))
    return [(key, len(shingles), min(groups[key])) for key, shingles in shingle_sets]


def bm25_top_k(docs, items, k, k1_tenths, b_percent):
    """Return each item's top-k (item id, rank, doc id, BM25 score) rows, given (id, text) docs and {id: text} items."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text)
        )

    term_freqs = [
        (key, Counter(tokenize(text)))
        for key, text in docs
        if key is not None and tokenize(text)
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    n_terms = sum(tf.total() for _, tf in term_freqs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(term_freqs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    rows = []
    for item_id, text in items.items():
        scores = []
        for key, tf in term_freqs:
            length_norm = (
                100 - b_percent + b_percent * tf.total() * len(term_freqs) // n_terms
            )
            shared_terms = tf.keys() & set(tokenize(text))
            scores.append(
                (
                    -sum(
                        idf[t]
                        * (10**9 * tf[t] // (1000 * tf[t] + k1_tenths * length_norm))
                        for t in shared_terms
                    ),
                    key,
                )
            )
        rows += [
            (item_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(sorted(scores)[:k], 1)
            if neg_score
        ]
    return rows
