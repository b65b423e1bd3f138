"""Store token ids in raw binary shards, with a minimal perfect hash index for lookups by document key.

A store is a directory containing:

- ``*.ids``: shards of raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise.
  Read in manifest order, they contain all documents sorted by ascending key.
- ``*.index``: index partitions. A key's fingerprint is its XXH64 hash, which is collision-free for 64-bit
  keys and determines the partition. Each file contains the size of its perfect hash function (64 bits),
  the serialized function, and one (fingerprint, shard, length, offset) record per slot.
- ``store.json``: the manifest, which lists every file and is written last.

Each task attempt writes uniquely named files, and only the manifest commits them to the store, so
failed or retried tasks cannot corrupt it.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.sql import identifier
from termweave.llm.perfect_hash import NO_SLOT, PerfectHash
from termweave.llm.tasks import (
    Batches,
    build_binary_array,
    map_in_arrow,
    lengths_to_offsets,
    settle,
    get_shuffle_partitions,
    iter_bounded_slices,
    utf8_bytes,
)
from termweave.llm.tokenizing import TOKEN_ID_DTYPE, TokenizerSpec, split_batch
from termweave.operators.joins import broadcast_or_salted_join
from termweave.sources.files import FileSystemClient
from termweave.sources.workspace import release

MANIFEST_FILE = "store.json"
INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<u4"), ("n_tokens", "<u4"), ("offset", "<i8")]
)

# Must match the seed used by Spark's ``xxhash64``.
_FINGERPRINT_SEED = 42
_TOKENS_PER_READ = 2**21


@dataclass(frozen=True)
class TokenStore:
    """Handle to a committed token store: its URI, token id dtype, file names and shard sizes."""

    address: str
    id_type: str
    shards: list[str]
    shard_tokens: list[int]
    index_parts: list[str | None]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer: TokenizerSpec,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        shard_tokens: int = 2**28,
        part_keys: int = 2**16,
    ) -> "TokenStore":
        """Tokenize documents keyed by integer id and write them to a directory with no existing store.

        ``path`` must be accessible from all executors through an Arrow file system (a shared mount, HDFS,
        S3 or GCS). Shards roll over after reaching ``shard_tokens``, always at a document boundary, and
        each index partition holds about ``part_keys`` keys.

        Null or empty texts are stored as just the EOS token, and long texts are never truncated. Rows with
        a null id cannot be looked up and are dropped. Duplicate ids keep the text that sorts first.
        Other columns are ignored, and empty input produces an empty store.
        """
        fs = FileSystemClient(docs.sparkSession, path)
        if MANIFEST_FILE in fs.names(path):
            raise FileExistsError(f"{path} already holds a token store")
        address = fs.address(path).rstrip("/")
        id_type = "<u2" if tokenizer.largest_id() < 2**16 else "<u4"
        texts_df = docs.selectExpr(
            f"bigint({identifier(id_col)}) AS key", f"{utf8_bytes(text_col)} AS bytes"
        )
        locations_df = _write_shards(
            texts_df.where("key IS NOT NULL"), address, tokenizer, id_type, shard_tokens
        )
        shard_stats = sorted(
            locations_df.groupBy("file").agg(F.min("key"), F.sum("n_tokens")).collect(),
            key=lambda row: row[1],
        )
        shard_names = [row[0] for row in shard_stats]
        shard_sizes = [row[2] for row in shard_stats]
        store = cls(
            address,
            id_type,
            shard_names,
            shard_sizes,
            _write_index(locations_df, address, shard_names, part_keys),
        )
        release(locations_df)
        manifest = {
            name: value for name, value in asdict(store).items() if name != "address"
        }
        if not fs.publish_text(f"{path}/{MANIFEST_FILE}", json.dumps(manifest)):
            raise FileExistsError(f"another run has written a token store to {path}")
        return store

    @classmethod
    def open(cls, address: str) -> "TokenStore":
        """Open a store by absolute path or URI. Neither this method nor ``get`` requires Spark."""
        with _open_input(address.rstrip("/"), MANIFEST_FILE) as manifest:
            return cls(address.rstrip("/"), **json.loads(manifest.read()))

    def get(self, key: int) -> np.ndarray | None:
        """Return a document's token ids, or None if the key is not found.

        Takes two reads once the index partition's hash function is cached.
        """
        digest = xxhash.xxh64_digest(
            key.to_bytes(8, "little", signed=True), _FINGERPRINT_SEED
        )
        fingerprint = int.from_bytes(digest, "big", signed=True)
        if index_file := self.index_parts[fingerprint % len(self.index_parts)]:
            _, records = _lookup_fingerprints(
                self.address, index_file, np.array([fingerprint])
            )
            if len(records):
                shard_name = self.shards[records["shard"][0]]
                return _read_token_ids(
                    self.address,
                    shard_name,
                    self.id_type,
                    records["offset"],
                    records["n_tokens"],
                )
        return None

    def read(self, keys_df: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
        """Read one row per distinct document id in ``keys_df``, skipping unknown and null ids.

        Returns the id, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``
        (little-endian uint32). Keys are sorted by index partition, and the matching records by shard
        and offset, so that each file is read sequentially by only a few tasks.
        """
        spark = keys_df.sparkSession
        address = self.address
        id_type = self.id_type

        def lookup_locations(batches: Batches) -> Batches:
            for name, batch in _split_batches_by_file(batches):
                matched_indices, records = _lookup_fingerprints(
                    address, name, batch["fingerprint"].to_numpy()
                )
                fields = {
                    field: records[field].astype(np.int64)
                    for field in ("shard", "offset", "n_tokens")
                }
                yield pa.record_batch(
                    {"key": batch["key"].take(matched_indices), **fields}
                )

        def read_documents(batches: Batches) -> Batches:
            for name, batch in _split_batches_by_file(batches):
                offsets = batch["offset"].to_numpy()
                lengths = batch["n_tokens"].to_numpy()
                for chunk in iter_bounded_slices(
                    lengths_to_offsets(lengths), _TOKENS_PER_READ
                ):
                    token_ids = _read_token_ids(
                        address, name, id_type, offsets[chunk], lengths[chunk]
                    )
                    metadata = batch[chunk].select(["key", "start", "n_tokens"])
                    yield metadata.append_column(
                        "ids",
                        build_binary_array(
                            token_ids, lengths_to_offsets(lengths[chunk])
                        ),
                    )

        n_parts = len(self.index_parts)
        shard_starts = lengths_to_offsets(np.array(self.shard_tokens, np.int64))[:-1]
        distinct_keys_df = _assign_index_parts(
            keys_df.selectExpr(f"bigint({identifier(id_col)}) AS key")
            .dropna()
            .distinct(),
            n_parts,
        )
        lookups_df = broadcast_or_salted_join(
            distinct_keys_df,
            _build_file_table(spark, "part", self.index_parts).dropna(),
            ["part"],
            n_parts,
        )
        schema = "key bigint, shard bigint, offset bigint, n_tokens bigint"
        locations_df = map_in_arrow(
            lookups_df.repartition("part").sortWithinPartitions("part"),
            lookup_locations,
            schema,
        )
        sorted_df = (
            broadcast_or_salted_join(
                locations_df,
                _build_file_table(spark, "shard", self.shards, start=shard_starts),
                ["shard"],
                len(self.shards),
            )
            .withColumn("start", F.col("start") + F.col("offset"))
            .repartition(
                get_shuffle_partitions(keys_df),
                "shard",
                F.expr(f"offset DIV {_TOKENS_PER_READ}"),
            )
            .sortWithinPartitions("shard", "offset")
        )
        documents_df = map_in_arrow(
            sorted_df,
            read_documents,
            "key bigint, start bigint, n_tokens bigint, ids binary",
        )
        return documents_df.withColumnRenamed("key", id_col)


def _write_shards(
    texts_df: DataFrame,
    address: str,
    tokenizer: TokenizerSpec,
    id_type: str,
    shard_tokens: int,
) -> DataFrame:
    """Write token ids in key order and return each ``key`` with its ``file``, ``offset`` and ``n_tokens``."""

    def write_partition(batches: Batches) -> Batches:
        n_written = shard_tokens
        with ExitStack() as stack:
            for batch in _deduplicate_sorted_keys(batches):
                token_ids, offsets = tokenizer.encode(batch["bytes"])
                for chunk in iter_bounded_slices(offsets, shard_tokens):
                    if n_written >= shard_tokens:
                        stack.close()
                        name, n_written = f"{uuid.uuid4().hex}.ids", 0
                        shard_file = stack.enter_context(_open_output(address, name))
                    chunk_offsets = offsets[chunk.start : chunk.stop + 1]
                    shard_file.write(
                        token_ids[chunk_offsets[0] : chunk_offsets[-1]]
                        .astype(id_type)
                        .tobytes()
                    )
                    locations = {
                        "offset": chunk_offsets[:-1] - chunk_offsets[0] + n_written,
                        "n_tokens": np.diff(chunk_offsets),
                    }
                    yield pa.record_batch(
                        {
                            "key": batch["key"][chunk],
                            "file": pa.repeat(name, len(chunk_offsets) - 1),
                            **locations,
                        }
                    )
                    n_written += chunk_offsets[-1] - chunk_offsets[0]

    sorted_df = texts_df.repartitionByRange(
        get_shuffle_partitions(texts_df), "key"
    ).sortWithinPartitions("key", "bytes")
    return settle(
        map_in_arrow(
            sorted_df,
            write_partition,
            "key bigint, file string, offset bigint, n_tokens bigint",
        )
    )[0]


def _deduplicate_sorted_keys(batches: Batches) -> Batches:
    last_key = None
    for batch in batches:
        for chunk in split_batch(batch, "bytes"):
            keys = chunk["key"].to_numpy()
            yield chunk.filter(
                np.concatenate(([keys[0] != last_key], keys[1:] != keys[:-1]))
            )
            last_key = keys[-1]


def _write_index(
    locations_df: DataFrame, address: str, shard_names: list[str], part_keys: int
) -> list[str | None]:
    """Write the index partitions and return their file names, with None for empty partitions."""

    def write_partition(table: pa.Table) -> pa.Table:
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        perfect_hash = PerfectHash.build(fingerprints)
        records = np.zeros(len(table), INDEX_RECORD_DTYPE)
        slots = perfect_hash.slots(fingerprints)
        for field in INDEX_RECORD_DTYPE.names:
            records[field][slots] = table[field].to_numpy()
        name = f"{uuid.uuid4().hex}.index"
        header = perfect_hash.to_bytes()
        with _open_output(address, name) as file:
            file.write(len(header).to_bytes(8, "little") + header + records.tobytes())
        return pa.table({"part": table["part"][:1], "file": [name]})

    n_parts = max(-(-locations_df.count() // part_keys), 1)
    with_shard_df = broadcast_or_salted_join(
        locations_df,
        _build_file_table(locations_df.sparkSession, "shard", shard_names),
        ["file"],
        len(shard_names),
    )
    records_df = _assign_index_parts(with_shard_df, n_parts).select(
        "part", *INDEX_RECORD_DTYPE.names
    )
    grouped = records_df.repartitionById(
        min(n_parts, get_shuffle_partitions(locations_df)), "part"
    ).groupBy("part")
    file_by_part = dict(
        grouped.applyInArrow(write_partition, "part int, file string").collect()
    )
    return [file_by_part.get(part) for part in range(n_parts)]


def _build_file_table(
    spark: SparkSession,
    index_col: str,
    file_names: list[str | None],
    **extra_columns: np.ndarray,
) -> DataFrame:
    base_columns = {
        index_col: np.arange(len(file_names)),
        "file": pa.array(file_names, pa.string()),
    }
    return spark.createDataFrame(pa.table(base_columns | extra_columns))


def _assign_index_parts(keys_df: DataFrame, n_parts: int) -> DataFrame:
    return keys_df.selectExpr(
        "*",
        "xxhash64(key) AS fingerprint",
        f"int(pmod(xxhash64(key), {n_parts})) AS part",
    )


def _split_batches_by_file(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        ends = runs.run_ends.to_pylist()
        yield from (
            (name, batch[start:end])
            for name, start, end in zip(runs.values.to_pylist(), [0, *ends], ends)
        )


def _lookup_fingerprints(
    address: str, index_file: str, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the input indices and index records of the fingerprints found in an index partition."""
    perfect_hash, records_start = _load_perfect_hash(address, index_file)
    slots = perfect_hash.slots(fingerprints.view(np.uint64))
    indices = np.flatnonzero(slots != NO_SLOT)
    if not len(indices):
        return indices, np.zeros(0, INDEX_RECORD_DTYPE)
    min_slot = int(slots[indices].min())
    max_slot = int(slots.max())
    with _open_input(address, index_file) as file:
        buffer = file.read_at(
            (max_slot - min_slot + 1) * INDEX_RECORD_DTYPE.itemsize,
            records_start + min_slot * INDEX_RECORD_DTYPE.itemsize,
        )
    records = np.frombuffer(buffer, INDEX_RECORD_DTYPE)[slots[indices] - min_slot]
    is_match = records["fingerprint"] == fingerprints[indices]
    return indices[is_match], records[is_match]


def _read_token_ids(
    address: str, shard_name: str, id_type: str, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read and concatenate token id ranges from a shard, coalescing adjacent ranges into one read."""
    stops = starts + lengths
    itemsize = np.dtype(id_type).itemsize
    has_gap = starts[1:] != stops[:-1]
    ranges = zip(
        starts[np.append(True, has_gap)].tolist(),
        stops[np.append(has_gap, True)].tolist(),
    )
    with _open_input(address, shard_name) as file:
        buffers = [
            file.read_at((stop - start) * itemsize, start * itemsize)
            for start, stop in ranges
        ]
    return np.frombuffer(b"".join(buffers), id_type).astype(TOKEN_ID_DTYPE)


@lru_cache(maxsize=1024)
def _load_perfect_hash(address: str, name: str) -> tuple[PerfectHash, int]:
    with _open_input(address, name) as file:
        n_bytes = int.from_bytes(file.read(8), "little")
        return PerfectHash.from_bytes(file.read(n_bytes)), 8 + n_bytes


def _open_input(address: str, name: str) -> pa.NativeFile:
    fs, directory = FileSystem.from_uri(address)
    return fs.open_input_file(f"{directory}/{name}")


def _open_output(address: str, name: str) -> pa.NativeFile:
    fs, directory = FileSystem.from_uri(address)
    fs.create_dir(directory)
    return fs.open_output_stream(f"{directory}/{name}", compression=None)
