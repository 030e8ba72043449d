"""Near-duplicate embedding detection with Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni 2004).

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance. Each hash table quantizes a few
Gaussian projections of a vector into a *cell* (LSH bucket), and vectors that collide in any table get an exact
cosine check.

Candidate pairs are never shuffled. Identical vectors are deduplicated before hashing, oversized cells are split
across tasks into tiles (pairs of blocks), and each task returns only link counts and a spanning forest. A pair is
counted only in the first table where it collides. Pairs within a dense cluster of near-duplicates (see ``crowds``)
are excluded from all tables and counted once.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import chunk_slices, mix64, rebatch_by_group
from milepost.llm.components import find_component_roots, with_leaders
from milepost.llm.crowds import CELL_KEYS, count_core_links, find_crowds
from milepost.llm.tables import store, stored, unique_column_name
from milepost.operators.skew import join_many_to_one

_TILE = [*CELL_KEYS, "low_block", "high_block"]
_CELL_WIDTH_IN_DISTANCES = 5
_VECTORS_AT_ONCE = 2048


def link_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    recall: float = 0.9999,
    block_vectors: int = 512,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``min_cosine``.

    Adds ``n_links``, the number of other directly linked rows, and ``component_id``, the minimum id in the connected
    component. Pairs below the threshold are never linked. Pairs at the threshold are found with probability
    ``recall``, and more similar pairs with higher probability.

    Rows with a null label, or whose vector is null, empty, zero or contains a null, infinite or NaN element, are never
    linked, nor are vectors of different dimensions. Duplicate rows link to each other. Null ids are ignored when
    choosing a component id. Other columns pass through regardless of name, and empty input gives empty output.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie strictly between 0 and 1")
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = F.isnotnull("label") & is_finite & F.exists(vector, lambda x: x != 0)
    digest_col = unique_column_name(vectors, "digest")
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), "label", vector)), 16, "0")
        for seed in (1, 2)
    )
    rows = vectors.drop("n_links", "component_id").withColumn(
        digest_col, F.when(is_valid, F.unhex(F.concat(*hashes)))
    )
    blocking_key = F.xxhash64("label", F.size(vector))
    candidates = rows.select(
        F.col(digest_col).alias("digest"),
        blocking_key.alias("space"),
        vector.alias("vector"),
        "vec_id",
    )
    clusters = _groups(
        candidates.filter("digest IS NOT NULL"), min_cosine, recall, block_vectors
    )
    joined = join_many_to_one(
        rows, clusters.withColumnRenamed("digest", digest_col), [digest_col], "left"
    ).drop(digest_col)
    defaults = {"n_links": F.lit(0), "component_id": F.col("vec_id")}
    return joined.withColumns(
        {
            name: F.coalesce(name, default).cast("long")
            for name, default in defaults.items()
        }
    )


@dataclass(frozen=True)
class StableHash:
    """P-stable LSH with ``tables`` hash functions, each binning ``projections`` random projections by ``width``."""

    width: float
    projections: int
    tables: int
    _lines: dict[int, tuple[np.ndarray, np.ndarray]] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def tuned(cls, n_vectors: int, min_cosine: float, recall: float) -> "StableHash":
        """Choose enough projections for about one false positive per vector per table, and enough tables for ``recall``."""
        max_distance = math.sqrt(2 - 2 * min_cosine)
        width = _CELL_WIDTH_IN_DISTANCES * max_distance
        projections = math.ceil(
            math.log(max(n_vectors, 2))
            / -math.log(_collision_probability(width / math.sqrt(2)))
        )
        recall_per_table = _collision_probability(width / max_distance) ** projections
        return cls(
            width,
            projections,
            math.ceil(math.log(1 - recall) / math.log(1 - recall_per_table)),
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each unit vector (row) in each hash table (column)."""
        if unit_vectors.shape[1] not in self._lines:
            rng = np.random.default_rng(unit_vectors.shape[1])
            count = self.tables * self.projections
            self._lines[unit_vectors.shape[1]] = _quantize(
                rng.normal(size=(unit_vectors.shape[1], count))
            ), rng.random(count)
        directions, shifts = self._lines[unit_vectors.shape[1]]
        bins = np.floor(
            _quantize(unit_vectors) @ directions / self.width + shifts
        ).astype(np.int64)
        return bins.reshape(len(unit_vectors), self.tables, -1) @ mix64(
            np.arange(1, self.projections + 1)
        ).view(np.int64)


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide in one projection, given the ``ratio`` of bin width to distance."""
    return (
        math.erf(ratio / math.sqrt(2))
        - math.sqrt(2 / math.pi) * (1 - math.exp(-(ratio**2) / 2)) / ratio
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to 20 fractional bits so that projections are exact and every task assigns a vector to the same cells."""
    return np.round(values * 2**20) / 2**20


@stored
def _groups(
    rows: DataFrame, min_cosine: float, recall: float, block_vectors: int
) -> DataFrame:
    by_vector = rows.groupBy("digest", "space", "vector")
    distinct = by_vector.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("rank")
    )
    distinct = store(
        distinct.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    hashing = StableHash.tuned(distinct.count(), min_cosine, recall)
    cells = _shared_cells(distinct, hashing)
    oversized_cells = cells.filter(F.col("size") > block_vectors)
    crowds = (
        None
        if oversized_cells.isEmpty()
        else find_crowds(distinct, oversized_cells, min_cosine)
    )
    tiles = _tiles(distinct, _with_cliques(cells, crowds), block_vectors)
    edges = tiles.mapInArrow(
        partial(_verify_tiles, hashing, min_cosine), "node long, other long, links long"
    )
    if crowds is not None:
        edges = edges.union(count_core_links(crowds))
    edges = store(
        edges.groupBy("node", "other").agg(F.sum("links").alias("links")), "links"
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    members = with_leaders(
        distinct.drop("space", "vector"), edges.filter("node != other").drop("links")
    )
    return members.join(link_counts, "node", "left").selectExpr(
        "digest", "coalesce(links, 0) + copies - 1 AS n_links", "leader AS component_id"
    )


@stored
def _shared_cells(distinct: DataFrame, hashing: StableHash) -> DataFrame:
    """Return the node-to-cell assignments for cells with more than one node, along with the cell ``size``."""
    assignments = distinct.select("node", "space", "vector").mapInArrow(
        partial(_assign_cells, hashing), "node long, space long, table long, cell long"
    )
    assignments = store(assignments, "cells")
    shared_cells = store(
        assignments.groupBy(*CELL_KEYS)
        .agg(F.count("*").alias("size"))
        .filter("size > 1"),
        "sizes",
    )
    return join_many_to_one(assignments, shared_cells, CELL_KEYS)


def _with_cliques(cells: DataFrame, crowds: DataFrame | None) -> DataFrame:
    """Add a ``clique`` id shared by cell members whose pairs are counted elsewhere, and the cell's ``largest`` clique.

    Within a hash table, a clique is a crowd. Each crowd also gets its own cell in table -1, ahead of all hash tables,
    where the clique is its core.
    """
    if crowds is None:
        return cells.selectExpr(
            "*", "bigint(NULL) AS clique", "struct(0L AS count, clique) AS largest"
        )
    lsh_cells = cells.join(crowds.selectExpr("node", "crowd AS clique"), "node", "left")
    with_sizes = join_many_to_one(
        crowds, crowds.groupBy("crowd").agg(F.count("*").alias("size")), ["crowd"]
    )
    crowd_cells = with_sizes.selectExpr(
        "node",
        "space",
        "-1L AS table",
        "crowd AS cell",
        "size",
        "if(core, crowd, NULL) AS clique",
    )
    all_cells = store(lsh_cells.unionByName(crowd_cells), "cliques")
    clique_sizes = (
        all_cells.filter("clique IS NOT NULL").groupBy(*CELL_KEYS, "clique").count()
    )
    largest = store(
        clique_sizes.groupBy(*CELL_KEYS).agg(
            F.max(F.struct("count", "clique")).alias("largest")
        ),
        "largest",
    )
    return join_many_to_one(all_cells, largest, CELL_KEYS, "left")


def _tiles(distinct: DataFrame, cells: DataFrame, block_vectors: int) -> DataFrame:
    """Replicate each vector to every tile it is compared in, partitioned and sorted by tile.

    A cell's largest clique fills its last blocks, which are compared only with the preceding ``open`` blocks and not
    with each other.
    """
    block_cols = {
        "open": F.expr(f"ceil((size - coalesce(largest.count, 0)) / {block_vectors})"),
        "closed": F.expr(f"ceil(coalesce(largest.count, 0) / {block_vectors})"),
        "settled": F.expr("clique = largest.clique"),
    }
    members = (
        cells.withColumns(block_cols)
        .filter("open > 0")
        .join(distinct.select("node", "vector", "copies"), "node")
    )
    replicated = members.selectExpr(
        *CELL_KEYS,
        "node",
        "vector",
        "copies",
        "coalesce(clique, ~node) AS clique",
        "if(settled, open + pmod(xxhash64(node), closed), pmod(xxhash64(node), open)) AS block",
        "explode(sequence(0, if(settled, open, open + closed) - 1)) AS partner",
    )
    tiles = replicated.withColumns(
        {
            "low_block": F.least("block", "partner"),
            "high_block": F.greatest("block", "partner"),
        }
    )
    return tiles.drop("partner").repartition(*_TILE).sortWithinPartitions(*_TILE)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct vector dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        row_indices = np.flatnonzero(dims == dim)
        matrix = vectors.take(row_indices).flatten().to_numpy().reshape(-1, dim)
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        yield row_indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_cells(
    hashing: StableHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pa.table(batch).to_batches(_VECTORS_AT_ONCE):
            for row_indices, unit_vectors in _group_by_dimension(chunk["vector"]):
                assignments = chunk.drop_columns("vector").take(
                    np.repeat(row_indices, hashing.tables)
                )
                assignments = assignments.append_column(
                    "table", np.tile(np.arange(hashing.tables), len(row_indices))
                )
                yield assignments.append_column(
                    "cell", hashing.cells(unit_vectors).ravel()
                )


def _verify_tiles(
    hashing: StableHash, min_cosine: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs in chunks of tiles, yielding each linked node's local component root and link count."""
    for tiles, offsets in rebatch_by_group(batches, _TILE):
        for chunk in chunk_slices(offsets, _VECTORS_AT_ONCE):
            batch = (
                tiles[offsets[chunk.start] : offsets[chunk.stop]]
                .combine_chunks()
                .to_batches()[0]
            )
            for row_indices, unit_vectors in _group_by_dimension(batch["vector"]):
                members = batch.drop_columns("vector").take(row_indices)
                tile_offsets = np.searchsorted(
                    row_indices,
                    offsets[chunk.start : chunk.stop + 1] - offsets[chunk.start],
                )
                pairs = _find_similar_pairs(
                    members, unit_vectors, np.unique(tile_offsets), min_cosine
                )
                left, right = _filter_first_collisions(
                    pairs, members["table"].to_numpy(), hashing.cells(unit_vectors)
                )
                nodes = members["node"].to_numpy()
                copies = members["copies"].to_numpy()
                linked_nodes, roots = find_component_roots(nodes[left], nodes[right])
                link_counts = np.zeros(len(linked_nodes), np.int64)
                for src, dst in ((left, right), (right, left)):
                    np.add.at(
                        link_counts,
                        np.searchsorted(linked_nodes, nodes)[src],
                        copies[dst],
                    )
                yield pa.record_batch(
                    {"node": linked_nodes, "other": roots, "links": link_counts}
                )


def _find_similar_pairs(
    members: pa.RecordBatch,
    unit_vectors: np.ndarray,
    offsets: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Return the pairs that pass the exact cosine check, excluding pairs in the same clique.

    Diagonal tiles compare vectors within their single block; other tiles compare only across their two blocks.
    """
    cliques, blocks, low, high = (
        members[name].to_numpy()
        for name in ("clique", "block", "low_block", "high_block")
    )
    matches = []
    for start, end in zip(offsets, offsets[1:]):
        is_similar = unit_vectors[start:end] @ unit_vectors[start:end].T >= min_cosine
        matches.append(
            np.array(
                np.nonzero(
                    is_similar & (cliques[start:end, None] != cliques[start:end])
                )
            )
            + start
        )
    left, right = pairs = np.hstack(matches)
    return pairs[
        :, (left < right) & ((blocks[left] != blocks[right]) | (low == high)[left])
    ]


def _filter_first_collisions(
    pairs: np.ndarray, tables: np.ndarray, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate pairs across hash tables by dropping those that collide in an earlier table."""
    left, right = pairs
    for table, cell_ids in enumerate(cells.T.copy()):
        no_earlier_collision = (cell_ids[left] != cell_ids[right]) | (
            tables[left] <= table
        )
        left = left[no_earlier_collision]
        right = right[no_earlier_collision]
    return left, right
