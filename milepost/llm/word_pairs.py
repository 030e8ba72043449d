"""Bigram counts for a corpus, computed once and stored as per-word adjacency lists.

Words have zero-based ids and are assigned round-robin to *blocks*. A block holds the left and right neighbours of each
of its words with their counts, so each pair is stored under both words. A *piece* is one row of packed arrays: each
block has one for its regular words, while a high-frequency word gets dedicated pieces, sharded by neighbour id. The row
count depends only on the corpus, not on its partitioning.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    find_run_offsets,
    text_chunk_slices,
    rebatch_by_group,
)
from milepost.llm.exchange import GROUPS, Turn
from milepost.llm.tables import CODEC, shuffle_cleanup
from milepost.operators.skew import get_shuffle_partitions
from milepost.workspace import new_checkpoint_path

AFTER, BEFORE = range(2)
ITSELF = -1

_WORDS_PER_BLOCK = 4096
_TOKENS_PER_PIECE = 1 << 19
_PIECES_PER_FILE = 32

# Cap the chunk size so that a cell, neighbour id and count pack into a single 64-bit sort key.
_COUNT_BITS = 19
_PAIRS_AT_ONCE = (1 << _COUNT_BITS) - 1

# Larger corpora spread each chunk over more pieces. Merge this many batches (about 40 MB) before the shuffle.
_DEALS_SENT_TOGETHER = 16

# A word is high-frequency if it would fill this fraction of a piece and ranks within this limit by count.
_COMMON_SHARE, _MOST_COMMON_WORDS = 1 / 8, 1 << 18

# Packed array dtypes for shuffled and stored rows. A stored count of 0 means "read the next value of large_counts".
_SENT = {"cells": "<u2", "neighbours": "<i4", "counts": "<u4"}
_STORED = {"sizes": "<i4", "neighbours": "<i4", "counts": "u1", "large_counts": "<i8"}


@dataclass(frozen=True)
class WordPairs:
    """The stored ``pieces`` for ``n_words`` words. Word w is at index w // n_blocks of block w % n_blocks.

    The table is partitioned by word ``group`` and by the ``common`` flag, which marks high-frequency words. Their
    ids are in ``common_words``, and they occupy ``n_common_pieces`` pieces in total.
    """

    pieces: DataFrame
    n_words: int
    n_blocks: int
    n_common_pieces: int
    common_words: np.ndarray

    def of(self, turn: Turn) -> DataFrame:
        """Return the pieces for the word groups in ``turn``."""
        return self.pieces.where(F.col("group").isin(turn.groups()))

    def of_words(self, numbers: np.ndarray) -> DataFrame:
        """Prune the table to the partitions that contain any of the given word ids."""
        partitions = np.unique(
            2 * (numbers % GROUPS) + np.isin(numbers, self.common_words)
        )
        return self.pieces.where(
            (2 * F.col("group") + F.col("common")).isin(partitions.tolist())
        )


class Piece(NamedTuple):
    """A subset of the pairs in a ``block``, grouped by *cell*: 2 * the word's index in the block + the neighbour side.

    ``sizes`` gives the number of ``neighbours`` and ``counts`` per cell. Self-pairs use the neighbour id ``ITSELF``.
    """

    block: int
    sizes: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray


def count_pairs(
    corpus: DataFrame,
    word_counts: DataFrame,
    n_words: int,
    piece_tokens: int = _TOKENS_PER_PIECE,
) -> WordPairs:
    """Count adjacent word pairs and store them in pieces covering up to about ``piece_tokens`` tokens each.

    Each ``corpus`` row holds a text's word ids in ``numbers`` as little-endian 32-bit integers. The last is the
    end-of-text token, which also precedes the first word. ``word_counts`` gives the ``count`` of each id (``number``).
    """
    spark, heavy_hitters = corpus.sparkSession, word_counts.groupBy("number").agg(
        F.sum("count").alias("count")
    )
    heavy_hitters = heavy_hitters.where(
        F.col("count") > _COMMON_SHARE * piece_tokens
    ).orderBy(F.desc("count"), "number")
    common_ids, counts = (
        column.to_numpy()
        for column in heavy_hitters.limit(_MOST_COMMON_WORDS).toArrow()
    )
    pieces_per_word = -(counts // -piece_tokens)
    regular_tokens = (word_counts.agg(F.sum("count")).first()[0] or 0) - counts.sum()
    target_blocks = min(
        n_words, max(n_words / _WORDS_PER_BLOCK, regular_tokens / piece_tokens)
    )
    n_blocks = GROUPS * math.ceil(target_blocks / GROUPS)
    partition_pairs = partial(_partition_pairs, n_blocks, common_ids, pieces_per_word)
    # Keep each shuffle partition within one group so that each task writes few files.
    n_partitions = GROUPS * math.ceil(get_shuffle_partitions(spark) / GROUPS)
    partition_id = F.expr(
        f"int(if(piece < {n_blocks}, block, block % {GROUPS} + {GROUPS} * piece) % {n_partitions})"
    )
    shuffled = corpus.mapInArrow(
        lambda batches: _merge_piece_rows(partition_pairs(batches)),
        _build_schema(_SENT),
    ).repartitionById(n_partitions, partition_id)
    pieces = shuffled.sortWithinPartitions("piece").mapInArrow(
        _sum_pair_counts, _build_schema(_STORED)
    )
    pieces = pieces.selectExpr(
        "block",
        *_STORED,
        f"block % {GROUPS} AS group",
        f"int(piece >= {n_blocks}) AS common",
    )
    writer = pieces.write.option("maxRecordsPerFile", _PIECES_PER_FILE)
    path = new_checkpoint_path(spark, "word-pairs")
    with shuffle_cleanup(spark):
        writer.parquet(path, partitionBy=["group", "common"], compression=CODEC)
    return WordPairs(
        spark.read.schema(pieces.schema).parquet(path),
        n_words,
        n_blocks,
        int(pieces_per_word.sum()),
        common_ids,
    )


def unpack_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
    """Deserialise each stored row into a ``Piece``."""
    for batch in batches:
        for block, *packed in zip(
            batch["block"].to_pylist(), *(batch[name] for name in _STORED)
        ):
            buffers = (value.as_buffer() for value in packed)
            sizes, neighbours, small_counts, large_counts = map(
                np.frombuffer, buffers, _STORED.values()
            )
            counts = small_counts.astype(float)
            counts[small_counts == 0] = large_counts
            yield Piece(block, sizes, neighbours, counts)


def _adjacent_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield chunks of up to ``_PAIRS_AT_ONCE`` token pairs, each packed as ``previous << 32 | current``."""
    pending = np.zeros(0, "<i8")
    for batch in batches:
        for chunk_slice in text_chunk_slices(batch["numbers"], 4 * _PAIRS_AT_ONCE):
            # The roll wraps around, so every text is preceded by an end-of-text token.
            word_ids = flatten_bytes(batch["numbers"][chunk_slice])[0].view("<i4")
            pending = np.append(
                pending, np.roll(word_ids, 1).astype("<i8") << 32 | word_ids
            )
            *full_chunks, pending = np.split(
                pending, range(_PAIRS_AT_ONCE, len(pending), _PAIRS_AT_ONCE)
            )
            yield from full_chunks
    if len(pending):
        yield pending


def _partition_pairs(
    n_blocks: int,
    common: np.ndarray,
    shares: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate pair counts in each chunk and emit one row per target piece and neighbour side."""
    common_index = pd.Index(common)
    piece_offsets = n_blocks + sizes_to_offsets(shares)
    for chunk in _adjacent_tokens(batches):
        pairs, counts = np.unique(chunk, return_counts=True)
        (second, first), counts = pairs.view("<i4").reshape(
            -1, 2
        ).T.copy(), counts.astype(_SENT["counts"])
        for side, word_ids, neighbours in (
            (AFTER, first, second),
            (BEFORE, second, first),
        ):
            local_indices = word_ids // n_blocks
            ranks = common_index.get_indexer(word_ids)
            blocks, common_rows = word_ids - local_indices * n_blocks, np.flatnonzero(
                ranks >= 0
            )
            piece_ids, ranks = blocks.astype(
                np.min_scalar_type(piece_offsets[-1])
            ), ranks.take(common_rows)
            piece_ids[common_rows] = piece_offsets.take(ranks) + neighbours.take(
                common_rows
            ) % shares.take(ranks)
            order = np.argsort(piece_ids, kind="stable")
            offsets = find_run_offsets(piece_ids.take(order))
            keys = (
                values[order[offsets[:-1]]].astype(np.int64)
                for values in (piece_ids, blocks)
            )
            arrays = (
                (2 * local_indices + side).astype(_SENT["cells"]),
                np.where(first == second, ITSELF, neighbours),
                counts,
            )
            packed = (binary_array(values.take(order), offsets) for values in arrays)
            yield pa.record_batch([*keys, *packed], ["piece", "block", *_SENT])


def _merge_piece_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate rows for the same piece across several batches to reduce per-row shuffle overhead."""
    for batch_group in batched(batches, _DEALS_SENT_TOGETHER):
        table = pa.Table.from_batches(batch_group)
        order = np.argsort(table["piece"].to_numpy(), kind="stable")
        offsets = find_run_offsets(table["piece"].to_numpy()[order])
        keys = (
            table[name].to_numpy()[order[offsets[:-1]]] for name in ("piece", "block")
        )
        arrays = (flatten_bytes(table[name].take(order)) for name in _SENT)
        merged = pa.record_batch(
            [
                *keys,
                *(
                    binary_array(data, byte_offsets[offsets])
                    for data, byte_offsets in arrays
                ),
            ],
            table.schema,
        )
        yield from (
            merged[chunk_slice]
            for chunk_slice in text_chunk_slices(
                merged["neighbours"], 4 * _PAIRS_AT_ONCE
            )
        )


def _sum_pair_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the partial counts of each distinct pair and emit one row per piece."""
    for batch, offsets in rebatch_by_group(batches, ["piece"]):
        for piece_rows in (
            batch[start:end] for start, end in zip(offsets, offsets[1:])
        ):
            cells, neighbours, counts = (
                flatten_bytes(piece_rows[name])[0].view(dtype)
                for name, dtype in _SENT.items()
            )
            entries = np.sort(
                (cells.astype(np.uint64) << 32 | neighbours.view("<u4")) << _COUNT_BITS
                | counts
            )
            last_indices = find_run_offsets(entries >> _COUNT_BITS)[1:] - 1
            pairs = entries.take(last_indices) >> _COUNT_BITS
            cumulative_counts = np.cumsum(entries & _PAIRS_AT_ONCE).view(np.int64)
            totals = np.diff(cumulative_counts.take(last_indices), prepend=0)
            keys = ([piece_rows[name][0].as_py()] for name in ("piece", "block"))
            is_large = totals > 0xFF
            arrays = (
                np.bincount((pairs >> 32).view(np.int64)),
                pairs,
                totals * ~is_large,
                totals[is_large],
            )
            packed = (
                [values.astype(dtype).tobytes()]
                for values, dtype in zip(arrays, _STORED.values())
            )
            yield pa.record_batch([*keys, *packed], ["piece", "block", *_STORED])


def _build_schema(array_columns: Iterable[str]) -> str:
    return ", ".join(
        ["piece long", "block long", *(f"{name} binary" for name in array_columns)]
    )
