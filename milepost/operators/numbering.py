"""Distributed row numbering within groups that are too large for one task.

Each group is split into slices. Rows are numbered within their slice and offset by the cumulative size of the
preceding slices, so no task processes more than one slice or one row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.skew import get_shuffle_partitions
from milepost.workspace import materialize


def number_rows(df: DataFrame, group_cols: Sequence[str], output_col: str) -> DataFrame:
    """Number each group's rows from 1, in no particular order. Duplicate rows get distinct numbers.

    A slice is a group's rows within one input partition. Row IDs are materialized because they are read twice,
    and a recomputed partition might assign them differently.
    """
    indexed = materialize(
        df.sortWithinPartitions(*group_cols).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        ),
        "numbered-rows",
    ).withColumn("_group", F.struct(*group_cols))
    slices = indexed.groupBy("_group", "_slice").agg(
        F.count("*").alias("_rows"), F.min("_position").alias("_first")
    )
    joined = indexed.join(_with_offsets(slices), ["_group", "_slice"])
    return joined.select(
        *df.columns, F.expr("_offset + _position - _first + 1").alias(output_col)
    )


def assign_random_ranks(
    df: DataFrame, group_cols: Sequence[str], key_col: str, seed: int
) -> DataFrame:
    """Add each row's one-based pseudo-random ``rank`` within its group, and the ``group_size``.

    ``key_col`` must be unique within a group. The order depends only on the keys and seed, not on partitioning
    or row order. A slice is a range of key hashes.
    """
    slice_bits = max(1, (get_shuffle_partitions(df.sparkSession) - 1).bit_length())
    hashed = df.withColumns(
        {"_group": F.struct(*group_cols), "_hash": F.xxhash64(F.lit(seed), key_col)}
    )
    sliced = hashed.withColumn("_slice", F.shiftright("_hash", 64 - slice_bits))
    slices = sliced.groupBy("_group", "_slice").agg(F.count("*").alias("_rows"))
    rank_in_slice = F.row_number().over(
        Window.partitionBy("_group", "_slice").orderBy("_hash", key_col)
    )
    return sliced.join(_with_offsets(slices), ["_group", "_slice"]).select(
        *df.columns, (F.col("_offset") + rank_in_slice).alias("rank"), "group_size"
    )


def _with_offsets(slices: DataFrame) -> DataFrame:
    group_window = Window.partitionBy("_group")
    offset = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_rows")
    return slices.withColumns(
        {"_offset": offset, "group_size": F.sum("_rows").over(group_window)}
    )
