"""Exact substring deduplication using a bucketed suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix. Its bucket is its minimizer: the smallest hash of any
*anchor*, a shorter substring of the window. Equal windows share a bucket, so each bucket can be sorted independently.
Adjacent windows usually share a bucket too, so they are shuffled together as one *segment* of text.

1. Count segments per bucket using only their metadata. A segment alone in its bucket has no duplicates elsewhere.
2. Extract the remaining segments and deduplicate them, so that identical segments are sorted only once.
3. Split buckets that are still oversized using longer anchors, up to the whole window.
4. Sort each bucket's suffixes (``suffix_sort``). Those that equal no neighbour are unique; the rest are repeated.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    sizes_to_offsets,
    expand_runs,
    flatten_bytes,
    chunk_slices,
    rebatch_by_group,
)
from milepost.llm.spans import apply_span_edits
from milepost.llm.suffix_sort import PrefixHashes, hash_bases, sort_suffixes
from milepost.llm.tables import (
    DOCUMENT_KEYS,
    document_keys,
    find_hot_documents,
    store,
    stored,
    text_bytes,
    join_findings,
)
from milepost.operators.skew import HotKeys, join_lookup, join_many_to_one, salted_join

_SEGMENT_METADATA_SCHEMA = (
    "doc_key long, text_key long, start int, windows int, bucket long, anchors int"
)
_SEGMENTS_SCHEMA = (
    "doc_key long, text_key long, start int, bucket long, bytes binary, copies long"
)

_BYTES_AT_ONCE = 1 << 17
_SEGMENTS_PER_BATCH = 1 << 10


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    bucket_segments: int = 2048,
    column: str = "repeats",
) -> DataFrame:
    """Add ``column``: the maximal byte ranges (``start``, ``end``) covered by repeated substrings.

    A substring of ``min_bytes`` UTF-8 bytes is repeated if it also occurs at any other position, in the same document
    or another. Every occurrence is reported. Null, empty and shorter texts have no ranges; long texts are not
    truncated. Duplicate rows count as repeats of each other. Buckets with more than ``bucket_segments`` distinct
    segments are split. Null ids and all other columns are preserved, and empty input gives empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    keyed = docs.select(*document_keys(), text_bytes().alias("bytes"))
    texts = keyed.filter(F.length("bytes") >= min_bytes)
    hot_keys = find_hot_documents(keyed)
    spans = _spans_by_document(
        texts, hot_keys, min_bytes, bucket_segments
    ).withColumnRenamed("spans", column)
    return join_findings(docs, spans).withColumn(column, F.coalesce(column, F.array()))


def remove_spans(
    text: Column | str, spans: Column | str, whole_characters: bool = True
) -> Column:
    """Return the text's bytes with ``spans`` removed. With ``whole_characters``, also drop partial UTF-8 characters."""

    def strip_spans(data: bytes, byte_spans: list[dict[str, int]]) -> bytes:
        boundaries = [
            0,
            *(offset for span in byte_spans for offset in (span["start"], span["end"])),
            len(data),
        ]
        parts = (
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        if whole_characters:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    return apply_span_edits(text_bytes(text), spans, strip_spans, pa.binary())


@stored
def _spans_by_document(
    texts: DataFrame, hot: HotKeys | None, min_bytes: int, bucket_segments: int
) -> DataFrame:
    candidates = _suspect_segments(texts, min_bytes)
    candidate_texts = salted_join(texts, candidates, DOCUMENT_KEYS, hot_left=hot)
    segments = candidate_texts.mapInArrow(
        partial(_extract_segments, min_bytes), _SEGMENTS_SCHEMA
    )
    buckets = _split_oversized_buckets(
        segments, min_bytes, bucket_segments
    ).repartition("bucket")
    unique_run_edges = buckets.sortWithinPartitions("bucket").mapInArrow(
        partial(_find_unique_windows, min_bytes),
        "doc_key long, text_key long, edge int",
    )
    starts = F.col("segments.start")
    ends = F.transform("segments", lambda segment: segment.start + segment.windows)
    outer_edges = F.concat(F.array_except(starts, ends), F.array_except(ends, starts))
    # Runs of unique windows lie inside the candidate runs, so the symmetric difference of their edges bounds the repeats.
    edges = candidates.select(
        *DOCUMENT_KEYS, F.explode(outer_edges).alias("edge")
    ).unionByName(unique_run_edges)
    edges = (
        edges.repartition(*DOCUMENT_KEYS)
        .groupBy(*DOCUMENT_KEYS, "edge")
        .count()
        .filter("count % 2 = 1")
    )
    overlap = min_bytes - 1
    # Merge runs of windows whose byte ranges are adjacent or overlap into one span.
    borders_gap = f"coalesce(if(i % 2 = 0, edge - get(edges, i - 1), get(edges, i + 1) - edge) > {overlap}, true)"
    span_expr = f"named_struct('start', edges[i], 'end', edges[i + 1] + {overlap})"
    return (
        edges.groupBy(*DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
        .withColumn("edges", F.expr(f"filter(edges, (edge, i) -> {borders_gap})"))
        .selectExpr(
            *DOCUMENT_KEYS,
            f"transform(sequence(0, size(edges) - 2, 2), i -> {span_expr}) AS spans",
        )
    )


@stored
def _suspect_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document's segments whose anchor occurs more than once in the corpus."""
    metadata = store(
        texts.mapInArrow(
            partial(_emit_segment_metadata, min_bytes), _SEGMENT_METADATA_SCHEMA
        ),
        "outlines",
    )
    anchor_counts = metadata.groupBy("bucket").agg(F.sum("anchors").alias("anchors"))
    shared_buckets = store(
        anchor_counts.filter("anchors > 1").select("bucket"), "shared"
    )
    candidates = join_many_to_one(metadata, shared_buckets, ["bucket"])
    return candidates.groupBy(*DOCUMENT_KEYS).agg(
        F.collect_set(F.struct("start", "windows", "bucket")).alias("segments")
    )


def _split_oversized_buckets(
    segments: DataFrame, min_bytes: int, bucket_segments: int
) -> DataFrame:
    finalized = []
    segments = _pool(segments)
    for anchor_bytes in _anchor_lengths(min_bytes)[1:]:
        oversized = store(
            segments.groupBy("bucket").count().filter(F.col("count") > bucket_segments),
            "crowded",
        )
        if oversized.isEmpty():
            break
        flagged = join_lookup(segments, oversized, ["bucket"])
        finalized.append(flagged.filter("count IS NULL").drop("count"))
        split = partial(_split_segments, min_bytes, anchor_bytes)
        segments = _pool(
            flagged.filter("count IS NOT NULL").mapInArrow(split, _SEGMENTS_SCHEMA)
        )
    return reduce(DataFrame.unionByName, finalized, segments)


@stored
def _pool(segments: DataFrame) -> DataFrame:
    """Return one row per distinct segment. Its source location is only valid, and only used, if ``copies`` is 1."""
    location_aggs = (F.min(name).alias(name) for name in [*DOCUMENT_KEYS, "start"])
    return segments.groupBy("bucket", "bytes").agg(
        *location_aggs, F.sum("copies").alias("copies")
    )


def _anchor_lengths(min_bytes: int) -> list[int]:
    return sorted(
        {max(1, round(fraction * min_bytes)) for fraction in (1 / 3, 3 / 4, 15 / 16, 1)}
    )


class _SegmentMetadata(NamedTuple):
    """Segments without their text. Each is located by its source ``row`` and the offset of its first window."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    bucket: np.ndarray
    anchor_recurs: np.ndarray


def _segment_texts(
    texts: pa.Array, min_bytes: int, anchor_bytes: int
) -> Iterator[_SegmentMetadata]:
    """Split texts of at least ``min_bytes`` into segments. Boundaries depend only on the text, not on batching."""
    data, offsets = flatten_bytes(texts)
    window_ends = offsets[1:] - min_bytes + 1
    range_rows, range_numbers = expand_runs(
        -((offsets[:-1] - window_ends) // _BYTES_AT_ONCE)
    )
    range_starts = offsets[range_rows] + range_numbers * _BYTES_AT_ONCE
    range_ends = np.minimum(range_starts + _BYTES_AT_ONCE, window_ends[range_rows])
    for chunk in chunk_slices(
        sizes_to_offsets(range_ends - range_starts + min_bytes), _BYTES_AT_ONCE
    ):
        block_start = range_starts[chunk.start]
        block = data[block_start : range_ends[chunk.stop - 1] + min_bytes - 1]
        anchors = PrefixHashes(block, next(hash_bases())).of_all_windows(anchor_bytes)
        minimizers = _sliding_minimum(anchors, min_bytes - anchor_bytes + 1)
        change_points = (
            block_start + 1 + np.flatnonzero(minimizers[1:] != minimizers[:-1])
        )
        splits = np.unique(
            np.concatenate([change_points, range_starts[chunk], range_ends[chunk]])
        )
        range_idx = np.searchsorted(range_starts, splits[:-1], "right") - 1
        # Skip windows that cross into the next text, and split long runs such as "aaaa".
        run, piece = expand_runs(
            np.where(
                splits[:-1] < range_ends[range_idx], -(np.diff(splits) // -min_bytes), 0
            )
        )
        starts = splits[run] + piece * min_bytes
        rows = range_rows[range_idx[run]]
        windows = np.minimum(splits[run + 1] - starts, min_bytes)
        buckets = minimizers[starts - block_start]
        is_repeated = _is_repeated_in_range(
            anchors, buckets, starts - block_start, windows + min_bytes - anchor_bytes
        )
        yield _SegmentMetadata(
            rows, starts - offsets[rows], windows, buckets.view(np.int64), is_repeated
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _is_repeated_in_range(
    values: np.ndarray, targets: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return whether each target occurs more than once in its corresponding range of ``values``."""
    offsets = sizes_to_offsets(lengths)
    positions = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    matches = np.flatnonzero(values[positions] == np.repeat(targets, lengths))
    return np.diff(np.searchsorted(matches, offsets)) > 1


def _emit_segment_metadata(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for metadata in _segment_texts(
            batch["bytes"], min_bytes, _anchor_lengths(min_bytes)[0]
        ):
            yield pa.record_batch(
                {
                    **{key: batch[key].take(metadata.row) for key in DOCUMENT_KEYS},
                    "start": metadata.start.astype(np.int32),
                    "windows": metadata.windows.astype(np.int32),
                    "bucket": metadata.bucket,
                    "anchors": metadata.anchor_recurs.astype(np.int32) + 1,
                }
            )


def _extract_segments(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch["segments"].value_parent_indices().to_numpy()
        fields = [
            rows,
            *(field.to_numpy() for field in batch["segments"].flatten().flatten()),
        ]
        for offset in range(0, len(rows), 8 * _SEGMENTS_PER_BATCH):
            row, start, windows, bucket = (
                field[offset : offset + 8 * _SEGMENTS_PER_BATCH] for field in fields
            )
            text = _extract_substrings(
                batch["bytes"], row, start, windows + min_bytes - 1
            )
            yield _build_segment_batch(
                batch, row, start, bucket, text, np.ones(len(row), np.int64)
            )


def _split_segments(
    min_bytes: int, anchor_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = batch["start"].to_numpy()
        copies = batch["copies"].to_numpy()
        for row, offset, windows, bucket, _ in _segment_texts(
            batch["bytes"], min_bytes, anchor_bytes
        ):
            text = _extract_substrings(
                batch["bytes"], row, offset, windows + min_bytes - 1
            )
            yield _build_segment_batch(
                batch, row, starts[row] + offset, bucket, text, copies[row]
            )


def _extract_substrings(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    view = memoryview(data)
    absolute_starts = offsets[rows] + starts
    byte_ranges = zip(absolute_starts.tolist(), (absolute_starts + lengths).tolist())
    # Copy to bytes: PyArrow never releases a memoryview it converts, which would leak ``texts`` until the worker exits.
    return pa.array(
        [view[start:end].tobytes() for start, end in byte_ranges], pa.binary()
    )


def _build_segment_batch(
    batch: pa.RecordBatch,
    row: np.ndarray,
    start: np.ndarray,
    bucket: np.ndarray,
    text: pa.Array,
    copies: np.ndarray,
) -> pa.RecordBatch:
    keys = {key: batch[key].take(row) for key in DOCUMENT_KEYS}
    return pa.record_batch(
        {
            **keys,
            "start": start.astype(np.int32),
            "bucket": bucket,
            "bytes": text,
            "copies": copies,
        }
    )


def _find_unique_windows(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of complete buckets and yield the start and end of each run of unique windows."""
    for buckets, bucket_offsets in rebatch_by_group(batches, ["bucket"]):
        for chunk in chunk_slices(bucket_offsets, _SEGMENTS_PER_BATCH):
            rows = buckets[bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]]
            data, segment_offsets = flatten_bytes(rows["bytes"])
            bucket_idx, _ = expand_runs(np.diff(bucket_offsets)[chunk])
            segment_idx, offset = expand_runs(np.diff(segment_offsets) - min_bytes + 1)
            starts = segment_offsets[segment_idx] + offset
            suffixes, equals_previous = sort_suffixes(
                data, starts, bucket_idx[segment_idx], min_bytes
            )
            is_repeated = np.zeros(len(data), bool)
            is_repeated[suffixes[equals_previous | np.roll(equals_previous, -1)]] = True
            is_unique = (
                ~is_repeated[starts] & (rows["copies"].to_numpy() == 1)[segment_idx]
            )
            continues_run = is_unique & np.roll(is_unique, 1) & (offset > 0)
            starts_run = is_unique & ~continues_run
            ends_run = is_unique & ~np.roll(continues_run, -1)
            row_idx = np.concatenate([segment_idx[starts_run], segment_idx[ends_run]])
            edges = rows["start"].to_numpy()[row_idx] + np.concatenate(
                [offset[starts_run], offset[ends_run] + 1]
            )
            keys = {key: rows[key].to_numpy()[row_idx] for key in DOCUMENT_KEYS}
            yield pa.record_batch({**keys, "edge": edges.astype(np.int32)})
