"""Exchange clustering passes on Spark. They run on materialized adjacent word pairs and never rescan the text.

Each pass aggregates the pairs into *contexts* (per-word counts of neighbouring classes) and uses them to reassign words.

If the class assignments fit within the broadcast threshold, they are broadcast. Each task then reassigns the words in
its blocks locally, and only class bigram deltas are shuffled. Otherwise the assignments stay in a table keyed by block,
and each piece of pairs emits its words' classes to their neighbours. This shuffles more data but keeps the assignments
distributed. Both strategies produce the same classes.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    expand_runs,
    flatten_bytes,
    find_run_offsets,
)
from milepost.llm.exchange import FIRST_OPEN_CLASS, GROUPS, Turn, best_classes
from milepost.llm.tables import store
from milepost.llm.word_pairs import AFTER, ITSELF, WordPairs, unpack_pieces
from milepost.operators.skew import get_broadcast_threshold, join_many_to_one

_Batches = Iterable[pa.RecordBatch]

# Sparse partial context counts for a block. At least one row per block includes its class assignments.
_CONTEXTS_SCHEMA = "block long, cells binary, counts binary, classes binary"
_CLASSES_SCHEMA = "block long, classes binary, moved long"


@dataclass(frozen=True)
class _BlockLayout:
    """Dimensions that tasks need to index the word pairs and class assignments."""

    n_words: int
    n_blocks: int
    n_classes: int

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.n_classes).newbyteorder("<")

    @property
    def word_cells(self) -> int:
        return 2 * (self.n_classes + 1)

    def words(self, block: int) -> np.ndarray:
        return np.arange(block, self.n_words, self.n_blocks)


def init_classes(
    pairs: WordPairs, n_classes: int, given: Mapping[int, int]
) -> "BroadcastClasses | TableClasses":
    """Initialize class assignments from ``given`` (word id to class), defaulting all other words to the last class."""
    spark = pairs.pieces.sparkSession
    shape = _BlockLayout(pairs.n_words, pairs.n_blocks, n_classes)
    # Besides the classes, the driver holds the contexts from each piece of a high-frequency word: 12 bytes per cell.
    if (
        pairs.n_words * shape.dtype.itemsize
        + pairs.n_common_pieces * 12 * shape.word_cells
        <= get_broadcast_threshold(spark)
    ):
        classes = np.full(pairs.n_words, n_classes - 1, shape.dtype)
        classes[list(given)] = list(given.values())
        return BroadcastClasses(pairs, shape, classes)
    blocks_df = spark.range(pairs.n_blocks).mapInArrow(
        partial(_init_blocks, shape, given), _CLASSES_SCHEMA
    )
    return TableClasses(pairs, shape, store(blocks_df, "classes"))


class BroadcastClasses:
    """Class assignments held in an array indexed by word id and broadcast as ``shared``."""

    def __init__(
        self,
        pairs: WordPairs,
        shape: _BlockLayout,
        classes: np.ndarray,
        earlier: Self | None = None,
    ):
        """If ``earlier`` is provided, update its bigram counts incrementally from the pairs of reassigned words."""
        self._pairs = pairs
        self._shape = shape
        self._classes = classes
        self.shared = pairs.pieces.sparkSession.sparkContext.broadcast(classes)
        self._look_up = partial(_look_up_contexts, shape, self.shared)
        self._proposal: tuple[Turn, np.ndarray] | None = None
        if earlier is None:
            self.bigrams = _sum_matrices(
                pairs.pieces,
                _compose(self._look_up, partial(_block_bigrams, shape)),
                shape,
            )
        else:
            compute_deltas = partial(_bigram_deltas, shape, earlier.shared, self.shared)
            pieces_df = pairs.of_words(np.flatnonzero(classes != earlier._classes))
            self.bigrams = earlier.bigrams + _sum_matrices(
                pieces_df, compute_deltas, shape
            )

    def findings(self, turn: Turn) -> DataFrame:
        """Return one row per piece: new classes for a block's regular words, or a frequent word's partial contexts."""
        pieces_df = self._pairs.of(turn)
        reassign = partial(_reassign_words, self._shape, self.bigrams, turn)
        assignments_df = pieces_df.filter("common = 0").mapInArrow(
            _compose(self._look_up, reassign), _CLASSES_SCHEMA
        )
        contexts_df = (
            pieces_df.filter("common = 1")
            .mapInArrow(self._look_up, _CONTEXTS_SCHEMA)
            .drop("classes")
        )
        return assignments_df.unionByName(contexts_df, allowMissingColumns=True)

    def exchanged(self, turn: Turn) -> tuple[Self, int]:
        # A rejected turn is retried in subsets. The classes are unchanged, so the cached proposal is still valid.
        if self._proposal is None or not turn.is_part_of(self._proposal[0]):
            self._proposal = turn, self._propose(turn)
        proposed = self._proposal[1]
        new_classes = self._classes.copy()
        changed_ids = np.flatnonzero(proposed != new_classes)
        if not len(changed_ids := changed_ids[turn.includes(changed_ids)]):
            return self, 0
        new_classes[changed_ids] = proposed[changed_ids]
        return BroadcastClasses(self._pairs, self._shape, new_classes, self), len(
            changed_ids
        )

    def _propose(self, turn: Turn) -> np.ndarray:
        results = self.findings(turn).toArrow()
        proposed = self._classes.copy()
        shape = self._shape
        for row in results.select(["block", "classes"]).drop_null().to_pylist():
            proposed[row["block"] :: shape.n_blocks] = np.frombuffer(
                row["classes"], shape.dtype
            )
        word_ids, contexts = _sum_contexts_by_word(shape, results)
        eligible = turn.includes(word_ids) & (proposed[word_ids] >= FIRST_OPEN_CLASS)
        proposed[word_ids[eligible]] = best_classes(
            contexts[eligible], proposed[word_ids[eligible]], self.bigrams
        )
        return proposed

    def label(self, words_df: DataFrame) -> DataFrame:
        """Add a ``class`` column by looking up the word id in ``number``."""
        broadcast_classes = self.shared

        @F.arrow_udf("int")
        def look_up_class(word_ids: pa.Array) -> pa.Array:
            return pa.array(broadcast_classes.value[word_ids.to_numpy()], pa.int32())

        return words_df.withColumn("class", look_up_class("number"))


class TableClasses:
    """Class assignments held in a materialized table with one row per block."""

    def __init__(self, pairs: WordPairs, shape: _BlockLayout, blocks_df: DataFrame):
        self._pairs = pairs
        self._shape = shape
        self._blocks = blocks_df
        self.bigrams = _sum_matrices(
            self._contexts(Turn()), partial(_block_bigrams, shape), shape
        )

    def _contexts(self, turn: Turn) -> DataFrame:
        pieces_df = self._pairs.pieces.join(self._blocks.drop("moved"), "block")
        active_df = self._blocks.filter(_is_active_block(turn))
        contexts_df = pieces_df.mapInArrow(
            partial(_emit_contexts, self._shape, turn), _CONTEXTS_SCHEMA
        )
        combined_df = contexts_df.unionByName(
            active_df.drop("moved"), allowMissingColumns=True
        )
        return combined_df.repartition("block").sortWithinPartitions("block")

    def exchanged(self, turn: Turn) -> tuple[Self, int]:
        inactive_df = self._blocks.filter(~_is_active_block(turn)).withColumn(
            "moved", F.lit(0)
        )
        assignments_df = self._contexts(turn).mapInArrow(
            partial(_reassign_words, self._shape, self.bigrams, turn), _CLASSES_SCHEMA
        )
        blocks_df = store(assignments_df.union(inactive_df), "classes")
        n_moved = blocks_df.agg(F.sum("moved")).first()[0]
        return (
            TableClasses(self._pairs, self._shape, blocks_df) if n_moved else self
        ), n_moved

    def label(self, words_df: DataFrame) -> DataFrame:
        """Add a ``class`` column by joining on the word id in ``number``."""
        word_classes_df = self._blocks.mapInArrow(
            partial(_list_words, self._shape), "number int, class int"
        )
        return join_many_to_one(words_df, word_classes_df, ["number"])


def _is_active_block(turn: Turn) -> Column:
    return (F.col("block") % GROUPS).isin(turn.groups())


def _compose(first: Callable, second: Callable) -> Callable:
    return lambda batches: second(first(batches))


def _sum_matrices(
    df: DataFrame,
    compute_matrices: Callable[[_Batches], Iterator[np.ndarray]],
    shape: _BlockLayout,
) -> np.ndarray:
    """Sum the flattened matrices that ``compute_matrices`` yields per partition into one class-by-class matrix."""

    def sum_partition(batches: _Batches) -> Iterator[pa.RecordBatch]:
        total = sum(compute_matrices(batches), np.zeros(shape.n_classes**2))
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "count": total[total != 0]}
        )

    cells = (
        df.mapInArrow(sum_partition, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return np.bincount(
        cells[0].to_numpy(), cells[1].to_numpy(), shape.n_classes**2
    ).reshape(shape.n_classes, -1)


def _init_blocks(
    shape: _BlockLayout, given: Mapping[int, int], batches: _Batches
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch["id"].to_pylist()):
        classes = np.array(
            [
                given.get(word_id, shape.n_classes - 1)
                for word_id in shape.words(block).tolist()
            ],
            shape.dtype,
        )
        yield pa.record_batch(
            {"block": [block], "classes": [classes.tobytes()], "moved": [0]}
        )


def _list_words(shape: _BlockLayout, batches: _Batches) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        columns = shape.words(row["block"]), np.frombuffer(row["classes"], shape.dtype)
        yield pa.record_batch(
            [values.astype(np.int32) for values in columns], ["number", "class"]
        )


def _look_up_contexts(
    shape: _BlockLayout, shared: Broadcast, batches: _Batches
) -> Iterator[pa.RecordBatch]:
    # Append an entry for the ITSELF sentinel so that self-pairs are counted in the last column.
    columns = np.append(shared.value, shape.dtype.type(shape.n_classes))
    for piece in unpack_pieces(batches):
        cells = np.repeat(
            np.arange(len(piece.sizes)) * (shape.n_classes + 1), piece.sizes
        )
        cells += columns.take(piece.neighbours)
        counts = np.bincount(cells, piece.counts)
        cells = np.flatnonzero(counts > 0)
        arrays = (
            cells.astype("<i4"),
            counts[cells].astype("<i8"),
            shared.value[piece.block :: shape.n_blocks],
        )
        packed = ([values.tobytes()] for values in arrays)
        yield pa.record_batch(
            [[piece.block], *packed], ["block", "cells", "counts", "classes"]
        )


def _emit_contexts(
    shape: _BlockLayout, turn: Turn, batches: _Batches
) -> Iterator[pa.RecordBatch]:
    """Emit each word's class as context for its neighbours in ``turn``, reversing the direction of each pair."""
    for batch in batches:
        for piece, classes in zip(unpack_pieces([batch]), batch["classes"].to_pylist()):
            (word_idx, side), is_self_pair = (
                np.divmod(expand_runs(piece.sizes)[0], 2),
                piece.neighbours == ITSELF,
            )
            columns = np.where(
                is_self_pair,
                shape.n_classes,
                np.frombuffer(classes, shape.dtype)[word_idx],
            )
            neighbours = np.where(
                is_self_pair, shape.words(piece.block)[word_idx], piece.neighbours
            )
            local_idx, blocks = np.divmod(neighbours, shape.n_blocks)
            cells = (
                blocks << 32
                | (2 * local_idx + 1 - side) * (shape.n_classes + 1) + columns
            )
            is_active = turn.includes(neighbours)
            cells, inverse = np.unique(cells[is_active], return_inverse=True)
            offsets, counts = find_run_offsets(cells >> 32), np.bincount(
                inverse, piece.counts[is_active]
            )
            packed = (
                binary_array(values, offsets)
                for values in (cells.astype("<i4"), counts.astype("<i8"))
            )
            columns = [
                cells[offsets[:-1]] >> 32,
                *packed,
                pa.nulls(len(offsets) - 1, pa.binary()),
            ]
            yield pa.record_batch(columns, ["block", "cells", "counts", "classes"])


def _sum_contexts_by_block(
    shape: _BlockLayout, batches: _Batches
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each block's id, class assignments and context counts, aggregating its rows without buffering them."""
    block = classes = contexts = None
    for batch in batches:
        offsets = find_run_offsets(batch["block"].to_numpy())
        for rows in (batch[start:end] for start, end in zip(offsets, offsets[1:])):
            if rows["block"][0].as_py() != block:
                if block is not None:
                    yield block, classes, contexts
                block = rows["block"][0].as_py()
                contexts = np.zeros((len(shape.words(block)), 2, shape.n_classes + 1))
            cells = flatten_bytes(rows["cells"])[0].view("<i4")
            counts = flatten_bytes(rows["counts"])[0].view("<i8")
            contexts += np.bincount(cells, counts, contexts.size).reshape(
                contexts.shape
            )
            for packed in rows["classes"].drop_null()[:1].to_pylist():
                classes = np.frombuffer(packed, shape.dtype)
    if block is not None:
        yield block, classes, contexts


def _sum_contexts_by_word(
    shape: _BlockLayout, table: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate context rows from any blocks by word. Return the word ids and their summed contexts."""
    (cells, offsets), counts = flatten_bytes(table["cells"]), flatten_bytes(
        table["counts"]
    )[0].view("<i8")
    local_idx, cells = np.divmod(cells.view("<i4"), shape.word_cells)
    blocks = np.repeat(table["block"].to_numpy(), np.diff(offsets) // 4)
    word_ids, inverse = np.unique(
        local_idx * shape.n_blocks + blocks, return_inverse=True
    )
    contexts = np.bincount(
        inverse * shape.word_cells + cells, counts, len(word_ids) * shape.word_cells
    )
    return word_ids, contexts.reshape(len(word_ids), 2, shape.n_classes + 1)


def _reassign_words(
    shape: _BlockLayout, bigrams: np.ndarray, turn: Turn, batches: _Batches
) -> Iterator[pa.RecordBatch]:
    """Assign the best class to each eligible word in ``turn`` that has contexts in ``batches``."""
    for block, classes, contexts in _sum_contexts_by_block(shape, batches):
        eligible = (
            turn.includes(shape.words(block))
            & (classes >= FIRST_OPEN_CLASS)
            & contexts[:, AFTER].any(axis=1)
        )
        new_classes = classes.copy()
        new_classes[eligible] = best_classes(
            contexts[eligible], classes[eligible], bigrams
        )
        yield pa.record_batch(
            {
                "block": [block],
                "classes": [new_classes.tobytes()],
                "moved": [(new_classes != classes).sum()],
            }
        )


def _block_bigrams(shape: _BlockLayout, batches: _Batches) -> Iterator[np.ndarray]:
    for _, classes, contexts in _sum_contexts_by_block(shape, batches):
        successor_counts = np.eye(shape.n_classes)[classes].T @ contexts[:, AFTER]
        yield (successor_counts[:, :-1] + np.diag(successor_counts[:, -1])).ravel()


def _bigram_deltas(
    shape: _BlockLayout, old: Broadcast, new: Broadcast, batches: _Batches
) -> Iterator[np.ndarray]:
    """Yield class bigram deltas for reassigned words. If both words of a pair moved, count it only under the first."""
    has_moved = old.value != new.value
    for piece in unpack_pieces(batches):
        cell_word_ids = np.repeat(shape.words(piece.block), 2)[: len(piece.sizes)]
        cell, offset = expand_runs(piece.sizes * has_moved[cell_word_ids])
        pair_idx = sizes_to_offsets(piece.sizes)[cell] + offset
        word_ids = cell_word_ids[cell]
        is_first = cell & 1 == AFTER
        neighbours = np.where(
            piece.neighbours[pair_idx] == ITSELF, word_ids, piece.neighbours[pair_idx]
        )
        counts = piece.counts[pair_idx] * (is_first | ~has_moved.take(neighbours))
        first = np.where(is_first, word_ids, neighbours)
        second = np.where(is_first, neighbours, word_ids)
        for classes, sign in ((new.value, 1), (old.value, -1)):
            cells = classes.take(first) * np.int64(shape.n_classes) + classes.take(
                second
            )
            yield sign * np.bincount(cells, counts, shape.n_classes**2)
