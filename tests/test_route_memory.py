"""Tests that per-task memory in shortest-path searches stays bounded as edges, boundary nodes and sources grow."""

import tracemalloc

import numpy as np
import pandas as pd

from milepost.operators import graph_blocks, graphs
from tests.support import assert_same_rows, collect_tuples


def test_peak_memory_is_bounded_for_dense_block_with_many_sources():
    tail, head = np.divmod(np.arange(300 * 300), 300)
    edges = pd.DataFrame({"tail": tail, "head": head, "seconds": 1.0})
    sources = pd.DataFrame({"source": range(200), "node": range(200), "seconds": 0.0})
    tracemalloc.start()
    try:
        result = graph_blocks.search_block(("base-ref",), edges, sources)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        len(result) == 200 * 300
        and (result["seconds"] == (result["source"] != result["node"])).all()
    )
    assert peak_bytes < 250e6


def test_splits_sources_into_more_batches_when_block_has_many_boundary_nodes(
    spark, monkeypatch
):
    rows = [("base-ref", node, node + 1, 1.0) for node in range(39)]
    edges_df = spark.createDataFrame(
        rows, "scenario string, tail long, head long, seconds double"
    )
    stops_df = spark.createDataFrame(
        [("base-ref", node) for node in range(40)], "scenario string, node long"
    )
    original_exchange = graphs._exchange_times
    batch_sizes = []

    def spy_exchange(packed_df, messages_df, limit):
        batch_sizes.extend(len(row.source) for row in messages_df.collect())
        return original_exchange(packed_df, messages_df, limit)

    monkeypatch.setattr(graphs, "_exchange_times", spy_exchange)
    monkeypatch.setattr(graphs, "_MOST_TIMES_PER_TASK", 200)
    expected = [
        ("base-ref", a, b, float(b - a))
        for a in range(40)
        for b in range(a, min(a + 11, 40))
    ]
    assert_same_rows(
        collect_tuples(graphs.compute_pairwise_times(edges_df, stops_df, limit=10)),
        expected,
    )
    assert sum(batch_sizes) == 40 and max(batch_sizes) < 15
