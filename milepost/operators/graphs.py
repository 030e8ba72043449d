"""Connected components and shortest paths on networks of any size, one network per scenario.

Road networks are thousands of hops across, so advancing one hop per shuffle is impractically slow. Edges are
instead partitioned by location into blocks of bounded size. Each task solves a whole block, and only results at
block boundaries are shuffled. The results are exact regardless of the partitioning.

Edges have ``scenario``, ``tail`` and ``head`` columns. A block's *ports* are its stops and the nodes it shares
with other blocks.
"""

import itertools
import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from milepost.operators import graph_blocks
from milepost.operators.report import union_by_name
from milepost.operators.skew import (
    detect_hot_keys,
    join_lookup,
    get_rows_per_task,
    get_shuffle_partitions,
)
from milepost.workspace import IterationState, materialize, materialize_result

NODE_KEY = ["node", "scenario"]
BLOCK_KEY = ["scenario", "block"]

# Each search task processes one block and one batch of sources.
_SEARCH_KEY = [*BLOCK_KEY, "batch"]
_TIMES = ["source", "node", "seconds"]
_FEWEST_SOURCES_PER_BATCH = 64
_MOST_SOURCES_PER_BATCH = 512
_MOST_TIMES_PER_TASK = 1_000_000
_LEAST_EDGES_PER_BLOCK = 1000

# Blocks of port-to-port shortcuts have few nodes, so they may be larger by this factor.
_MERGED_BLOCK_SIZE = 3


def _compute_num_blocks(edges: DataFrame, tasks: int = 1) -> int:
    """Return a block count that bounds block size and, given enough edges, is at least ``tasks``."""
    count = edges.count()
    return max(
        1,
        math.ceil(count / get_rows_per_task(edges.sparkSession)),
        min(tasks, count // _LEAST_EDGES_PER_BLOCK),
    )


def _get_area_ordering(
    edges: DataFrame, area_cols: Sequence[str]
) -> tuple[DataFrame, list[Column | str]]:
    """Return the edges and their range partition keys. Only oversized areas are split, as a split cuts many roads."""
    if not (hot_keys := detect_hot_keys(edges, ["scenario", *area_cols])):
        return edges, list(area_cols)
    split_keys = (F.when(F.col("pieces") > 1, F.col(end)) for end in ("tail", "head"))
    return hot_keys.with_pieces(edges, "pieces"), [*area_cols, *split_keys]


def connected_components(edges: DataFrame, area_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``scenario``, ``node`` and ``component``, the smallest node id in its weakly connected component.

    Each block is contracted to one node per local component. Components that share a node form the next, much
    smaller graph, until nothing is left to merge. Edges with equal ``area_cols`` values start in the same block.
    """
    edges = materialize(
        edges.select("scenario", "tail", "head", *area_cols).distinct(), "edges"
    )
    num_blocks = _compute_num_blocks(edges, get_shuffle_partitions(edges.sparkSession))
    edges, range_keys = _get_area_ordering(edges, area_cols)
    levels = []
    for level in itertools.count():
        partitioned = edges.repartitionByRange(
            num_blocks, "scenario", *range_keys
        ).select("scenario", "tail", "head")
        local_labels = partitioned.mapInPandas(
            graph_blocks.label_pieces, "scenario string, node long, label long"
        )
        # A node has at most one label per block.
        labels = materialize(
            local_labels.groupBy(*NODE_KEY).agg(F.collect_set("label").alias("labels")),
            "pieces",
        )
        levels.append(
            labels.select(*NODE_KEY, F.array_min("labels").alias("component"))
        )
        if num_blocks == 1:
            break
        shared_nodes = labels.where("size(labels) > 1")
        component_edges = shared_nodes.selectExpr(
            "scenario", "array_min(labels) AS tail", "explode(labels) AS head"
        )
        edges = materialize(component_edges.where("tail != head").distinct(), "edges")
        # Partitioning edges by a random endpoint merges a good fraction of the nodes, regardless of their ids.
        range_keys = [
            F.expr(f"least(xxhash64({level}, tail), xxhash64({level}, head))"),
            "tail",
            "head",
        ]
        num_blocks = _compute_num_blocks(edges)
    components = levels.pop()
    for finer_level in reversed(levels):
        merged = components.selectExpr(
            "scenario", "node AS component", "component AS merged"
        )
        components = finer_level.join(
            merged, ["component", "scenario"], "left"
        ).selectExpr(*NODE_KEY, "coalesce(merged, component) AS component")
    return components


def compute_pairwise_times(
    edges: DataFrame,
    stops: DataFrame,
    area_cols: Sequence[str] = (),
    limit: float = math.inf,
) -> DataFrame:
    """Return the minimum ``seconds`` from each stop (``source``) to each stop (``node``) reachable within ``limit``.

    Edges are directed, with positive ``seconds``. ``stops`` must be unique on ``scenario`` and ``node``.
    """
    blocks = materialize_result(
        edges.sparkSession,
        "port-ways",
        lambda: _build_overlay_graph(edges, stops, area_cols, limit),
    )
    starts = stops.selectExpr("scenario", "node AS source", "node")
    return _search_shortest_paths(
        blocks,
        _find_boundary_nodes(blocks, stops),
        starts,
        [graph_blocks.AT_STOP],
        limit,
    )


def compute_times_from_nearest(
    edges: DataFrame, origins: DataFrame, area_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum ``seconds`` to each ``node`` reachable from any of its scenario's ``origins``."""
    blocks = partition_edges(edges, area_cols)
    ports = _find_boundary_nodes(blocks, origins)
    starts = origins.selectExpr("scenario", "0L AS source", "node")
    port_times = _search_shortest_paths(
        blocks, ports, starts, [graph_blocks.AT_STOP, graph_blocks.AT_BORDER]
    )
    # Port times are now final, so one more pass computes the times for each block's interior nodes.
    grouped = _cogroup(
        blocks, port_times.join(ports.select(*NODE_KEY, "block"), NODE_KEY), BLOCK_KEY
    )
    times = grouped.applyInPandas(
        graph_blocks.search_block,
        "scenario string, source long, node long, seconds double",
    )
    return (
        union_by_name(port_times, times)
        .groupBy(*NODE_KEY)
        .agg(F.min("seconds").alias("seconds"))
    )


def partition_edges(edges: DataFrame, area_cols: Sequence[str]) -> DataFrame:
    """Assign each edge to a ``block``. No task holds more than one block of edges at a time."""
    num_blocks = _compute_num_blocks(edges, get_shuffle_partitions(edges.sparkSession))
    edges, range_keys = _get_area_ordering(edges, area_cols)
    partitioned = edges.repartitionByRange(num_blocks, "scenario", *range_keys)
    blocks = partitioned.selectExpr(
        "scenario", "spark_partition_id() AS block", "tail", "head", "seconds"
    )
    if num_blocks == 1:
        return materialize(blocks, "blocks")
    return materialize_result(
        edges.sparkSession,
        "blocks",
        lambda: _reassign_isolated_edges(materialize(blocks, "cut-edges")),
    )


def _reassign_isolated_edges(blocks: DataFrame) -> DataFrame:
    """Move each edge that is nearly isolated in its block to the block with the most other edges at both endpoints.

    A wrong or missing area separates an edge from its road, adding two ports and two iterations per path through it.
    """
    endpoints = blocks.selectExpr(
        "scenario", "block", "explode(array(tail, head)) AS node"
    )
    degrees = endpoints.groupBy(*NODE_KEY, "block").count()
    shared_nodes = degrees.withColumn(
        "blocks", F.count("*").over(Window.partitionBy(*NODE_KEY))
    ).where("blocks > 1")
    degree_by_block = F.map_from_entries(F.collect_list(F.struct("block", "count")))
    shared_nodes = materialize(
        shared_nodes.groupBy(*NODE_KEY).agg(degree_by_block.alias("degrees")),
        "shared-nodes",
    )
    with_degrees = blocks
    for end in ("tail", "head"):
        endpoint_degrees = shared_nodes.selectExpr(
            "scenario", f"node AS {end}", f"degrees AS at_{end}"
        )
        with_degrees = join_lookup(with_degrees, endpoint_degrees, [end, "scenario"])
    candidates_sql = """transform(array_intersect(map_keys(at_tail), map_keys(at_head)), choice -> struct(
        at_tail[choice] + at_head[choice] - if(choice = block, 2, 0) AS others, choice = block AS stays, choice))"""
    target_block = F.expr(
        f"if(at_tail[block] + at_head[block] <= 4, array_max({candidates_sql}).choice, block)"
    )
    return with_degrees.withColumn("block", target_block).select(*blocks.columns)


def _build_overlay_graph(
    edges: DataFrame, stops: DataFrame, area_cols: Sequence[str], limit: float
) -> DataFrame:
    """Build an overlay graph with few blocks that preserves stop-to-stop travel times up to ``limit``.

    Each block's interior is searched once here, instead of for every source in every iteration. Consecutive blocks
    are then merged up to the task size limit, as each boundary that a path crosses costs an iteration.
    """

    def build_shortcuts(
        key: tuple, block: pd.DataFrame, ports: pd.DataFrame
    ) -> pd.DataFrame:
        return graph_blocks.build_boundary_shortcuts(limit, key, block, ports)

    blocks = partition_edges(edges, area_cols)
    grouped = _cogroup(blocks, _find_boundary_nodes(blocks, stops), BLOCK_KEY)
    overlay = materialize(
        grouped.applyInPandas(build_shortcuts, graph_blocks.BLOCK_EDGES), "ways"
    )
    offset = F.sum("count").over(
        Window.partitionBy("scenario").orderBy("block")
    ) - F.col("count")
    merged_id = (
        (offset / (_MERGED_BLOCK_SIZE * get_rows_per_task(edges.sparkSession)))
        .cast("int")
        .alias("merged")
    )
    merged = materialize(
        overlay.groupBy(*BLOCK_KEY).count().select(*BLOCK_KEY, merged_id),
        "merged-blocks",
    )
    return join_lookup(overlay, merged, BLOCK_KEY).selectExpr(
        "scenario", "merged AS block", "tail", "head", "seconds"
    )


def _find_boundary_nodes(blocks: DataFrame, stops: DataFrame) -> DataFrame:
    """Return one row per ``block`` and port: a node that is a ``stop`` or belongs to several ``blocks``."""
    endpoints = blocks.selectExpr(
        "scenario", "block", "explode(array(tail, head)) AS node"
    )
    ports = (
        union_by_name(endpoints, stops.select(*NODE_KEY))
        .groupBy(*NODE_KEY)
        .agg(
            F.expr("collect_set(block) AS blocks"),
            F.expr("bool_or(block IS NULL) AS stop"),
        )
        .where("stop OR size(blocks) > 1")
        .selectExpr("*", "explode(blocks) AS block")
    )
    return materialize(ports, "ports")


def _search_shortest_paths(
    blocks: DataFrame,
    ports: DataFrame,
    starts: DataFrame,
    kinds: Sequence[str],
    limit: float = math.inf,
) -> DataFrame:
    """Return the shortest times, up to ``limit``, from each ``source``'s start nodes to ports of the given kinds."""

    def compute_shortest_times() -> DataFrame:
        grouped = _cogroup(blocks, ports, BLOCK_KEY)
        packed = materialize(
            grouped.applyInPandas(graph_blocks.pack_block, graph_blocks.PACKED_BLOCK),
            "through-roads",
        )
        port_times = _exchange_times(
            packed, _build_initial_updates(starts, ports, packed), limit
        )
        times = port_times.where(F.col("kind").isin(*kinds)).select(
            "scenario", F.inline(F.arrays_zip(*_TIMES))
        )
        # Deduplicate shared ports, which have a time in each of their blocks.
        return times.groupBy("scenario", "source", "node").agg(
            F.min("seconds").alias("seconds")
        )

    return materialize_result(blocks.sparkSession, "times", compute_shortest_times)


def _build_initial_updates(
    starts: DataFrame, ports: DataFrame, packed: DataFrame
) -> DataFrame:
    """Build the zero-second updates that seed the search, grouped into batches of sources.

    Each block is shuffled once per batch, so only as many batches are used as memory or parallelism requires.
    """
    num_sources = (
        starts.groupBy("scenario")
        .agg(F.count_distinct("source").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        or 1
    )
    lower, upper = (
        math.ceil(num_sources / size)
        for size in (_MOST_SOURCES_PER_BATCH, _FEWEST_SOURCES_PER_BATCH)
    )
    num_blocks, max_ports = packed.selectExpr(
        "count(*)", "coalesce(max(size(port)), 1)"
    ).first()
    num_batches = min(
        upper,
        max(lower, get_shuffle_partitions(starts.sparkSession) // max(num_blocks, 1)),
    )
    # Bound memory use: a task holds one time per source and port of its block.
    num_batches = max(
        num_batches, math.ceil(num_sources / max(1, _MOST_TIMES_PER_TASK // max_ports))
    )
    return (
        starts.join(ports, NODE_KEY)
        .groupBy(
            *BLOCK_KEY, F.pmod(F.hash("source"), F.lit(num_batches)).alias("batch")
        )
        .agg(F.expr("collect_list(struct(source, node, 0D AS seconds)) AS times"))
        .select(
            *_SEARCH_KEY,
            F.lit(graph_blocks.OFFER).alias("kind"),
            *(f"times.{name}" for name in _TIMES),
        )
    )


def _exchange_times(packed: DataFrame, times: DataFrame, limit: float) -> DataFrame:
    """Exchange updates between neighbouring blocks until convergence, and return the shortest times.

    The state holds each block's best times so far and its pending updates, as a few rows of arrays. Each iteration
    runs only the tasks with pending updates.
    """

    def apply_updates(
        key: tuple, block: pd.DataFrame, port_times: pd.DataFrame
    ) -> pd.DataFrame:
        return graph_blocks.apply_distance_updates(limit, key, block, port_times)

    state = IterationState("port-times")
    while True:
        times = state.advance(times)
        if (updates := times.where(F.col("kind") == graph_blocks.OFFER)).isEmpty():
            return times
        active_keys = updates.select(*_SEARCH_KEY).distinct()
        active, inactive = (
            times.join(active_keys, _SEARCH_KEY, how)
            for how in ("left_semi", "left_anti")
        )
        grouped = _cogroup(packed.join(active_keys, BLOCK_KEY), active, _SEARCH_KEY)
        times = grouped.applyInPandas(
            apply_updates, graph_blocks.PORT_TIMES
        ).unionByName(inactive)


def _cogroup(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> PandasCogroupedOps:
    # Fresh aliases avoid ambiguous columns, and a fixed partition count stops AQE coalescing small but slow groups.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left, right = (
        df.toDF(*df.columns).repartition(num_partitions, *key).groupBy(*key)
        for df in (left, right)
    )
    return left.cogroup(right)
