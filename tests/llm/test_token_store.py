"""Tests for the minimal perfect hash function and token store round trips."""

import zlib
from itertools import accumulate

import numpy as np
import pytest

from termweave.llm.perfect_hash import PerfectHash
from termweave.llm.queries import stored_token_ids
from termweave.llm.token_store import TokenStore
from termweave.llm.tokenizing import TokenizerSpec
from tests.llm import brute_force
from tests.llm.corpus import make_text_df

TOKENIZER_FILE_NAME = "word_bpe_49k.json"


@pytest.mark.parametrize("n_keys", [0, 1, 2, 1000, 100_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.arange(n_keys, dtype=np.uint64) << 20
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(n_keys))
    assert 8 * len(serialized) <= 3.5 * n_keys + 2048


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([4, 4], np.uint64))


@pytest.mark.parametrize("end_id, id_type", [(1, "<u2"), (70_000, "<u4")])
def test_edge_case_documents_round_trip(spark, odd_rows, tmp_path, end_id, id_type):
    texts = dict(
        sorted({key: text for key, text in odd_rows if key is not None}.items())
    )
    ids_by_doc = dict(
        zip(
            texts, brute_force.encode_texts(texts.values(), TOKENIZER_FILE_NAME, end_id)
        )
    )
    docs_df = make_text_df(spark, [*odd_rows, (odd_rows[0][0], "中 sorts last")])
    store_dir = tmp_path / "token store"
    TokenStore.write(
        docs_df,
        str(store_dir),
        TokenizerSpec.named(TOKENIZER_FILE_NAME, end_id),
        shard_tokens=2000,
        part_keys=2,
    )

    store = TokenStore.open(str(store_dir))
    stored_ids = np.concatenate(
        [np.fromfile(store_dir / name, id_type) for name in store.shards]
    )
    assert len(store.shards) > 8 and stored_ids.tolist() == [
        token_id for ids in ids_by_doc.values() for token_id in ids
    ]
    assert {key: store.get(key).tolist() for key in ids_by_doc} == ids_by_doc
    assert all(
        store.get(key) is None for key in range(-50, 300) if key not in ids_by_doc
    )

    lookup_df = docs_df.select("doc_id").union(spark.range(10_000, 10_500))
    actual = [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist())
        for row in store.read(lookup_df).collect()
    ]
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    assert sorted(actual) == [
        (key, offset, len(ids), ids)
        for (key, ids), offset in zip(ids_by_doc.items(), offsets)
    ]


def test_empty_store_returns_no_rows_and_rejects_overwrite(odd_docs, no_docs, tmp_path):
    tokenizer = TokenizerSpec.named(TOKENIZER_FILE_NAME, 1)
    store = TokenStore.write(no_docs, str(tmp_path), tokenizer)
    assert store.read(odd_docs).collect() == [] and store.get(0) is None
    with pytest.raises(FileExistsError):
        TokenStore.write(odd_docs, str(tmp_path), tokenizer)


def test_stored_token_ids_returns_offsets_and_checksums(spark, sample_dir):
    keys, texts = zip(
        *sorted(
            spark.read.parquet(f"{sample_dir}/documents.parquet")
            .select("doc_id", "text")
            .collect()
        )
    )
    encoded_docs = brute_force.encode_texts(texts, TOKENIZER_FILE_NAME, 1)
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in encoded_docs]
    expected = zip(
        keys,
        accumulate(map(len, encoded_docs), initial=0),
        map(len, encoded_docs),
        checksums,
    )
    assert sorted(stored_token_ids(spark, sample_dir).collect()) == list(expected)
