"""Exact top-k maximum inner product search, with candidates bucketed by norm.

Spark sorts the candidates by descending norm and splits them into *runs*. The runs are searched in rounds, each several
times as large as all previous rounds combined. A query's current k-th hit is its *threshold* for the next round: the
query is skipped if even that round's largest norm cannot reach the threshold, and otherwise returns only hits that beat
it. The number of shuffled hits therefore grows logarithmically with the table size.

A task processes one query block and one run at a time, pruning as described in ``norm_buckets``. Both are sized by
row count, so duplicate vectors cause no skew, and neither queries nor candidates are broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.arrays import binary_array, sizes_to_offsets, flatten_bytes
from milepost.llm.norm_buckets import BlockSearch, Vectors
from milepost.llm.ranking import with_ranks
from milepost.llm.tables import stored
from milepost.operators.skew import get_shuffle_partitions
from milepost.workspace import IterationState

_HITS_SCHEMA = "query long, query_id long, vec_id long, score long"
_PACKED_SCHEMA = "vec_id long, length double, part_bytes tinyint, vector binary"
_VECTOR_COLUMNS = ["vec_id", "part_bytes", "vector"]
_WAVE_GROWTH = 8
_LANES_PER_TASK = 4
_INTEGER_ARRAY_TYPES = [
    f"array<{dtype}>" for dtype in ("tinyint", "smallint", "int", "bigint")
]


def quantize(vector: Column | str, scale: float) -> Column:
    """Convert each component x to the long floor(scale * x). Return null if any component is null, infinite or NaN."""
    doubles = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    all_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * float(scale))))


@stored
def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_queries: int = 512,
    run_vectors: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``embedding`` (see ``quantize``); all other columns are ignored.
    Ties are broken by the smaller id, and a query never matches its own id. Rows with a null id, vector or component
    are dropped. Shorter vectors are zero-padded, so an empty vector scores 0. Duplicate rows are treated as separate
    queries and separate candidates. Scores are exact, but saturate at the 64-bit limits. If either input is empty, so
    is the result. ``block_queries`` and ``run_vectors`` bound per-task memory and affect only the execution plan.
    """
    if min(k, block_queries, run_vectors) < 1:
        raise ValueError("k, block_queries and run_vectors must be positive")
    query_vectors = _usable(queries).withColumnRenamed("number", "query")
    runs = _runs(_usable(candidates), run_vectors)
    state = IterationState("hits")
    top_hits = _top_k_hits(
        queries.sparkSession.createDataFrame([], _HITS_SCHEMA).limit(0), k
    )
    first_run = 0
    while (
        max_norm_rows := runs.filter(F.col("run") == first_run)
        .select("longest")
        .collect()
    ):
        end_run = max(1, _WAVE_GROWTH * first_run)
        thresholds = top_hits.filter(F.col("rank") == k).selectExpr(
            "query", "score AS bar_score", "vec_id AS bar_id"
        )
        can_improve = f"bar_score IS NULL OR bar_score <= length * {max_norm_rows[0].longest!r}D * (1 + 1e-6)"
        active_queries = query_vectors.join(thresholds, "query", "left").filter(
            can_improve
        )
        if not (num_blocks := math.ceil(active_queries.count() / block_queries)):
            break
        tiles = _tiles(
            active_queries,
            num_blocks,
            runs.filter(F.col("run").between(first_run, end_run - 1)),
        )
        new_hits = tiles.mapInArrow(partial(_search_tiles, k), _HITS_SCHEMA)
        top_hits = state.advance(
            _top_k_hits(top_hits.drop("rank").unionByName(new_hits), k)
        )
        first_run = end_run
    return top_hits.select("query_id", "rank", "vec_id", "score")


@stored
def _usable(vectors: DataFrame) -> DataFrame:
    """Return the valid rows, each with a unique ``number``, its L2 norm (``length``) and its packed ``vector``."""
    if vectors.select("embedding").dtypes[0][1] not in _INTEGER_ARRAY_TYPES:
        raise ValueError(
            "The embeddings must be arrays of integers; quantize them first"
        )
    packed = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").mapInArrow(
        _pack_vectors, _PACKED_SCHEMA
    )
    return packed.withColumn("number", F.monotonically_increasing_id())


@stored
def _runs(candidates: DataFrame, run_vectors: int) -> DataFrame:
    """Return one row per ``run``, numbered from 0 by descending norm, with ``members`` and max norm (``longest``)."""
    ranked = with_ranks(
        candidates, [F.desc("length"), F.asc("vec_id"), F.asc("number")], "place"
    )
    runs = ranked.groupBy(F.expr(f"(place - 1) DIV {run_vectors} AS run"))
    return runs.agg(
        F.max("length").alias("longest"),
        F.collect_list(F.struct(*_VECTOR_COLUMNS)).alias("members"),
    )


def _tiles(queries: DataFrame, num_blocks: int, runs: DataFrame) -> DataFrame:
    """Pair every block of ``queries`` with the ``members`` of every run.

    Blocks are replicated to each run. A run is replicated to only enough salt values (``lane``) to keep all tasks busy.
    """
    num_tasks, (first, last) = (
        get_shuffle_partitions(runs.sparkSession),
        runs.agg(F.min("run"), F.max("run")).first(),
    )
    num_salts = min(
        num_blocks, math.ceil(_LANES_PER_TASK * num_tasks / (last - first + 1))
    )
    blocks = queries.groupBy(
        F.pmod(F.xxhash64("query"), F.lit(num_blocks)).alias("block")
    )
    blocks = blocks.agg(
        F.collect_list(
            F.struct("query", *_VECTOR_COLUMNS, "bar_score", "bar_id")
        ).alias("queries")
    )
    sides = (
        blocks.selectExpr(
            "queries",
            f"block % {num_salts} AS lane",
            f"explode(sequence({first}L, {last}L)) AS run",
        ),
        runs.withColumn("lane", F.expr(f"explode(sequence(0L, {num_salts - 1}L))")),
    )
    # Tiles are small but compute-intensive, so AQE must not coalesce partitions by size.
    left, right = (side.repartition(num_tasks, "lane", "run") for side in sides)
    return left.join(right.hint("merge"), ["lane", "run"]).select("queries", "members")


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    # Filtering on row_number lets Spark keep only k rows per query in each task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _pack_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch's components into the narrowest integer type that fits, recording its width in ``part_bytes``."""
    for rows in (batch.drop_null() for batch in batches):
        row_idx = np.repeat(np.arange(len(rows)), rows["embedding"].value_lengths())
        rows = rows.filter(
            np.bincount(row_idx, rows["embedding"].flatten().is_null(), len(rows)) == 0
        )
        values = rows["embedding"].flatten().to_numpy()
        sizes = rows["embedding"].value_lengths().to_numpy()
        values = values.astype(
            np.min_scalar_type(
                min(values.min(initial=-1), ~values.max(initial=0))
            ).newbyteorder("<")
        )
        sq_norms = np.bincount(
            np.repeat(np.arange(len(rows)), sizes), values.astype(float) ** 2, len(rows)
        )
        columns = [
            np.sqrt(sq_norms),
            np.full(len(rows), values.itemsize, np.int8),
            binary_array(values, sizes_to_offsets(sizes)),
        ]
        yield pa.record_batch(
            [rows["vec_id"], *columns], ["vec_id", "length", "part_bytes", "vector"]
        )


def _search_tiles(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in zip(batch["queries"], batch["members"]):
            queries, candidates = (
                pa.RecordBatch.from_struct_array(side.values) for side in tile
            )
            max_dim = max(
                _vector_dimensions(side).max(initial=1)
                for side in (queries, candidates)
            )
            thresholds = (
                queries[name].fill_null(0).to_numpy()
                for name in ("bar_score", "bar_id")
            )
            block = BlockSearch(
                _unpack_and_pad(queries, max_dim),
                k,
                np.array(queries["bar_id"].is_valid()),
                *thresholds,
            )
            block.search(_unpack_and_pad(candidates, max_dim))
            query_keys = (
                queries[name].take(block.rows) for name in ("query", "vec_id")
            )
            yield pa.record_batch(
                [*query_keys, block.ids, block.scores],
                ["query", "query_id", "vec_id", "score"],
            )


def _vector_dimensions(rows: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(rows["vector"]).to_numpy() // rows["part_bytes"].to_numpy()


def _unpack_and_pad(rows: pa.RecordBatch, dim: int) -> Vectors:
    components = np.zeros((len(rows), dim), np.int64)
    item_sizes = rows["part_bytes"].to_numpy()
    value_mask = np.arange(dim) < _vector_dimensions(rows)[:, None]
    for size in np.unique(item_sizes):
        size_mask = item_sizes == size
        components[value_mask & size_mask[:, None]] = flatten_bytes(
            rows["vector"].filter(size_mask)
        )[0].view(f"<i{size}")
    return Vectors(rows["vec_id"].to_numpy(), components)
