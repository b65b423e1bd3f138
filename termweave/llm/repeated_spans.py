"""Exact substring deduplication (Lee et al., 2022) based on suffix sorting.

A single Burrows-Wheeler transform (BWT) of the corpus would need one full pass per symbol of the longest
text. Texts are therefore split into short overlapping segments such that identical windows have the
same anchor (see ``windows``). Spark partitions the segments by anchor, and each task builds the BWT and
LCP array of its segment collections column by column (see ``bwt``). A segment with a unique anchor
cannot share a window, so it is filtered out before that shuffle.

Identical segments are deduplicated and shuffled once with a copy count. Segments of a hot anchor are
split again with a longer anchor, and finally with the full window, which leaves one segment per anchor.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.sql import identifier
from termweave.llm import windows
from termweave.llm.tasks import (
    Batches,
    flatten_binary_array,
    map_in_arrow,
    settle,
    get_shuffle_partitions,
    iter_bounded_slices,
    utf8_bytes,
    whole_groups,
)
from termweave.operators.joins import broadcast_if_few, lookup_join, spread
from termweave.sources.files import FileSystemClient
from termweave.sources.workspace import release, new_scratch_path

_SEGMENT_COLUMNS = ["first", "n_windows", "lead", "anchor"]
_RUNS_SCHEMA = "starts array<int>, stops array<int>"
_SEGMENTS_PER_BATCH = 2**14


def remove_repeated_spans(
    docs_df: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 200,
    max_group: int = 1024,
    chunk_bytes: int = 2**16,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same text and may overlap, but never cross
    text boundaries, and all matches are computed on the original input. Returns each row's id, ``n_bytes``,
    the maximal removed ``spans`` (``start`` and ``stop``) and the ``kept`` bytes, which may end mid-character.

    Null text is treated as empty, and text shorter than the window is unchanged. Null ids get no special
    handling. Duplicate rows match each other, so their text is removed entirely if it fills a window. Other
    columns are ignored, and empty input produces empty output. ``max_group`` limits the distinct segments
    per anchor in a task, and ``chunk_bytes`` limits how much of a text is segmented at once; neither
    affects the result.
    """
    if not windows.MIN_WINDOW <= window <= windows.MAX_WINDOW:
        raise ValueError(
            f"window must be {windows.MIN_WINDOW} to {windows.MAX_WINDOW} bytes"
        )
    scratch_dir = new_scratch_path(docs_df.sparkSession)
    finder = _RepeatFinder(
        window,
        max_group,
        FileSystemClient(docs_df.sparkSession, scratch_dir).address(scratch_dir),
    )
    # ``variant`` is only needed to distinguish different texts with the same id.
    texts_df = docs_df.selectExpr(
        f"{identifier(id_col)} AS id", f"{utf8_bytes(text_col)} AS bytes"
    )
    texts_df = spread(texts_df, "id").selectExpr(
        "struct(id, xxhash64(bytes) AS variant) AS row", "bytes"
    )
    chunks_df = (
        texts_df.where(f"length(bytes) >= {window}")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(bytes) - {window}, {chunk_bytes})) AS shift",
        )
        .selectExpr(
            "struct(row.id, row.variant, shift) AS owner",
            f"substring(bytes, shift + 1, {chunk_bytes + window - 1}) AS bytes",
            "1L AS copies",
        )
    )
    repeats_df = finder.repeated_starts(
        chunks_df, (window // 3, window * 5 // 6, window)
    )
    chunk_runs_df = repeats_df.selectExpr(
        "struct(owner.id, owner.variant) AS owner", "owner.shift", "starts", "stops"
    )
    doc_runs_df, _ = settle(
        _merge_adjacent_runs(chunk_runs_df).withColumnRenamed("owner", "row")
    )
    release(repeats_df)

    def remove_spans(batches: Batches) -> Batches:
        return (_remove_spans(batch, window) for batch in batches)

    joined_df = texts_df.join(doc_runs_df.hint("shuffle_hash"), "row", "left").select(
        "row.id", "bytes", "starts", "stops"
    )
    schema = f"""id {joined_df.schema["id"].dataType.simpleString()}, n_bytes bigint,
        spans array<struct<start: bigint, stop: bigint>>, kept binary"""
    return map_in_arrow(joined_df, remove_spans, schema).withColumnRenamed("id", id_col)


@dataclass(frozen=True)
class _RepeatFinder:
    """Locates the repeated windows in a set of texts."""

    window: int
    max_group: int
    work_address: str

    def repeated_starts(
        self, texts_df: DataFrame, anchor_lengths: tuple[int, ...]
    ) -> DataFrame:
        """Return runs of repeated-window start positions for texts with columns ``owner``, ``bytes`` and ``copies``."""
        anchor_bytes, *remaining_lengths = anchor_lengths
        occurrences_df = self._shared_segments(texts_df, anchor_bytes)
        segments_df, metrics = settle(
            occurrences_df.groupBy("digest", "anchor", "lead", "bytes").agg(
                F.sum("copies").alias("copies")
            ),
            largest_group="coalesce(max(copies), 0)",
        )
        hot_anchors_df, n_hot_anchors = (
            self._crowded_anchors(segments_df) if remaining_lengths else (None, 0)
        )
        if n_hot_anchors:
            hot_segments_df = segments_df.join(
                hot_anchors_df, "anchor", "left_semi"
            ).selectExpr("digest AS owner", "bytes", "copies")
            hot_runs_df = self.repeated_starts(
                settle(hot_segments_df)[0], tuple(remaining_lengths)
            ).withColumnRenamed("owner", "digest")
            runs_df = self._runs_in_collections(
                segments_df.join(hot_anchors_df, "anchor", "left_anti")
            ).union(hot_runs_df)
        else:
            runs_df = self._runs_in_collections(segments_df)
        positions_df = occurrences_df.selectExpr("digest", "owner", "first AS shift")
        repeats_df, _ = settle(
            _merge_adjacent_runs(
                lookup_join(positions_df, runs_df, ["digest"], metrics["largest_group"])
            )
        )
        release(occurrences_df, segments_df)
        return repeats_df

    def _shared_segments(self, texts_df: DataFrame, anchor_bytes: int) -> DataFrame:
        """Return every segment whose anchor occurs more than once, with its ``bytes`` and ``digest``."""
        owner_field = f"owner {texts_df.schema['owner'].dataType.simpleString()}"
        metadata_schema = f"{owner_field}, first int, n_windows int, lead int, anchor bigint, is_copied boolean"

        def find_anchors(batches: Batches) -> Batches:
            for batch in batches:
                for row_slice in iter_bounded_slices(
                    flatten_binary_array(batch["bytes"])[1], 2**18
                ):
                    yield from _extract_segment_metadata(
                        batch[row_slice], self.window, anchor_bytes
                    )

        def extract_segments(batches: Batches) -> Batches:
            for batch in batches:
                for row_slice in iter_bounded_slices(
                    batch["segments"].offsets.to_numpy(), _SEGMENTS_PER_BATCH
                ):
                    yield _extract_segment_bytes(batch[row_slice], self.window)

        anchors_df, _ = settle(map_in_arrow(texts_df, find_anchors, metadata_schema))
        sorted_df = anchors_df.repartitionByRange(
            "anchor", F.xxhash64("owner", "first")
        ).sortWithinPartitions("anchor")
        shared_df = map_in_arrow(sorted_df, _filter_shared_anchors, metadata_schema)
        candidates_df, _ = settle(
            shared_df.groupBy("owner").agg(
                F.collect_set(F.struct(*_SEGMENT_COLUMNS)).alias("segments")
            )
        )
        release(anchors_df)
        schema = f"{owner_field}, copies bigint, first int, lead int, anchor bigint, bytes binary, digest binary"
        occurrences_df, _ = settle(
            map_in_arrow(
                texts_df.join(candidates_df.hint("shuffle_hash"), "owner"),
                extract_segments,
                schema,
            )
        )
        release(candidates_df)
        return occurrences_df

    def _crowded_anchors(self, segments_df: DataFrame) -> tuple[DataFrame, int]:
        hot_anchors_df, metrics = settle(
            segments_df.groupBy("anchor")
            .count()
            .where(f"count > {self.max_group}")
            .drop("count")
        )
        return broadcast_if_few(hot_anchors_df, metrics["n_rows"]), metrics["n_rows"]

    def _runs_in_collections(self, segments_df: DataFrame) -> DataFrame:
        def find_runs(batches: Batches) -> Batches:
            return (
                _find_repeated_runs(batch, self.window, self.work_address)
                for batch in whole_groups(batches, "anchor")
            )

        partitioned_df = segments_df.repartition(
            get_shuffle_partitions(segments_df), "anchor"
        ).sortWithinPartitions("anchor")
        return settle(
            map_in_arrow(partitioned_df, find_runs, f"digest binary, {_RUNS_SCHEMA}")
        )[0]


def _extract_segment_metadata(
    texts: pa.RecordBatch, window: int, anchor_bytes: int
) -> Batches:
    segment_batches = list(
        map(
            pa.record_batch,
            windows.iter_anchored_segments(
                *flatten_binary_array(texts["bytes"]), window, anchor_bytes
            ),
        )
    )
    if segment_batches:
        segments = pa.concat_batches(segment_batches)
        owners = {"owner": texts["owner"].take(segments["text"])}
        is_copied = {"is_copied": pc.greater(texts["copies"], 1).take(segments["text"])}
        yield pa.record_batch(
            owners | {name: segments[name] for name in _SEGMENT_COLUMNS} | is_copied
        )


def _filter_shared_anchors(batches: Batches) -> Batches:
    """Keep sorted rows that are flagged ``is_copied`` or share an anchor with an adjacent row.

    The first and last rows of a batch are always kept, since they may match a row in another batch.
    """
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        may_match = np.concatenate(([True], anchors[1:] == anchors[:-1], [True]))
        yield batch.filter(pc.or_(batch["is_copied"], may_match[1:] | may_match[:-1]))


def _extract_segment_bytes(texts: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = flatten_binary_array(texts["bytes"])
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(texts["segments"]).to_numpy()
    )
    first, n_windows, lead, anchor = pc.list_flatten(texts["segments"]).flatten()
    starts = offsets[text_indices] + first.to_numpy()
    content = memoryview(data)
    stops = starts + n_windows.to_numpy() + window - 1
    segments = [
        content[start:stop].tobytes()
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return pa.record_batch(
        {
            "owner": texts["owner"].take(text_indices),
            "copies": texts["copies"].take(text_indices),
            "first": first,
            "lead": lead,
            "anchor": anchor,
            "bytes": pa.array(segments, pa.binary()),
            "digest": pa.array(
                [hashlib.sha256(segment).digest() for segment in segments], pa.binary()
            ),
        }
    )


def _find_repeated_runs(
    segments: pa.RecordBatch, window: int, work_address: str
) -> pa.RecordBatch:
    """Return the runs of repeated windows in each segment, omitting segments that have none."""
    data, offsets = flatten_binary_array(segments["bytes"])
    leads = segments["lead"].to_numpy()
    copies = segments["copies"].to_numpy()
    is_repeated = windows.flag_repeated_windows(
        data, offsets, leads, copies, window, work_address
    )
    starts, stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    segment_indices = np.searchsorted(offsets, starts, "right") - 1
    segments_with_runs, first_run_indices = np.unique(
        segment_indices, return_index=True
    )
    list_offsets = np.append(first_run_indices, len(segment_indices)).astype(np.int32)
    run_arrays = [
        pa.ListArray.from_arrays(
            list_offsets, (bounds - offsets[segment_indices]).astype(np.int32)
        )
        for bounds in (starts, stops)
    ]
    return pa.record_batch(
        [segments["digest"].take(segments_with_runs), *run_arrays],
        ["digest", "starts", "stops"],
    )


def _merge_adjacent_runs(runs_df: DataFrame) -> DataFrame:
    """Offset disjoint runs by their row's ``shift``, group them by ``owner``, and merge adjacent runs."""
    return (
        runs_df.selectExpr("owner", "shift", "inline(arrays_zip(starts, stops))")
        .groupBy("owner")
        .agg(
            F.expr("collect_list(starts + shift) AS starts"),
            F.expr("collect_list(stops + shift) AS stops"),
        )
        .selectExpr(
            "owner",
            "sort_array(array_except(starts, stops)) AS starts",
            "sort_array(array_except(stops, starts)) AS stops",
        )
    )


def _remove_spans(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    spans_per_doc, cleaned_texts = [], []
    for text, starts, stops in zip(
        docs["bytes"], docs["starts"].to_pylist(), docs["stops"].to_pylist()
    ):
        spans = []
        for start, stop in zip(starts or (), stops or ()):
            merged_start = spans.pop()[0] if spans and spans[-1][1] >= start else start
            spans.append((merged_start, stop - 1 + window))
        spans_per_doc.append(spans)
        if spans:
            content, bounds = text.as_py(), [
                0,
                *(bound for span in spans for bound in span),
                None,
            ]
            cleaned_texts.append(
                b"".join(
                    content[start:stop]
                    for start, stop in zip(bounds[::2], bounds[1::2])
                )
            )
    kept_bytes = pc.replace_with_mask(
        docs["bytes"],
        docs["starts"].is_valid(),
        pa.array(cleaned_texts, docs["bytes"].type),
    )
    return pa.record_batch(
        {
            "id": docs["id"],
            "n_bytes": pc.binary_length(docs["bytes"]).cast(pa.int64()),
            "spans": pa.array(
                spans_per_doc,
                pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
            ),
            "kept": kept_bytes,
        }
    )
