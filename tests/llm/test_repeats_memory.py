"""Python workers are reused across tasks, so segmentation must not retain text in memory. The text is synthetic."""

import gc
import tracemalloc
from functools import partial

import pyarrow as pa
import pytest

from milepost.llm import repeats
from tests.llm.support import generate_text

TEXT = generate_text(1000, "cut up").encode()
ROWS = 20
SEGMENTS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "windows": pa.int32(), "bucket": pa.int64()})
)


def generate_batches(n_batches):
    segments = [(start, 50, start) for start in range(0, len(TEXT) - 250, 50)]
    row = {"doc_key": 1, "text_key": 2, "start": 0, "copies": 1, "bytes": TEXT}
    columns = {name: [value] * ROWS for name, value in row.items()}
    return (
        pa.record_batch(
            {**columns, "segments": pa.array([segments] * ROWS, SEGMENTS_TYPE)}
        )
        for _ in range(n_batches)
    )


def get_allocated_bytes():
    gc.collect()
    return pa.total_allocated_bytes() + tracemalloc.get_traced_memory()[0]


@pytest.mark.parametrize(
    "cut",
    [
        partial(repeats._extract_segments, 200),
        partial(repeats._split_segments, 200, 150),
    ],
    ids=["texts", "segments"],
)
def test_segmenting_many_batches_retains_less_than_one_batch_of_memory(cut):
    segments = pa.Table.from_batches(cut(generate_batches(1))).to_pylist()
    assert all(
        len(segment["bytes"]) >= 200
        and TEXT.startswith(segment["bytes"], segment["start"])
        for segment in segments
    )
    tracemalloc.start()
    try:
        baseline_bytes = get_allocated_bytes()
        assert sum(map(len, cut(generate_batches(30)))) == 30 * len(segments) > 0
        retained_bytes = get_allocated_bytes() - baseline_bytes
    finally:
        tracemalloc.stop()
    assert retained_bytes < ROWS * len(TEXT)
