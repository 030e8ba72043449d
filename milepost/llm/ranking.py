"""Global row numbering for tables that are too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.tables import store, unique_column_name


def with_ranks(df: DataFrame, order_by: Sequence[Column], rank_col: str) -> DataFrame:
    """Add ``rank_col``, the 1-based row number when sorted by ``order_by``. Tied rows get consecutive numbers.

    Each task sorts one range partition, whose offset comes from the row counts of the preceding partitions. Only those
    offsets are broadcast, one per partition. ``df`` is read twice because Spark samples it for the range boundaries.
    """
    partition_col, position_col, offset_col = (
        unique_column_name(df, name) for name in ("_piece", "_position", "_offset")
    )
    index_exprs = {
        partition_col: F.spark_partition_id(),
        position_col: F.monotonically_increasing_id(),
    }
    ordered = store(df.orderBy(*order_by).withColumns(index_exprs), "ordered")
    stats = ordered.groupBy(partition_col).agg(
        F.count("*").alias("rows"), F.min(position_col).alias("first")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy(partition_col)) - F.col("rows")
    offsets = store(
        stats.select(
            partition_col, (preceding_rows - F.col("first") + 1).alias(offset_col)
        ),
        "offsets",
    )
    ranked = ordered.join(F.broadcast(offsets), partition_col).withColumn(
        rank_col, F.col(position_col) + F.col(offset_col)
    )
    return ranked.drop(partition_col, position_col, offset_col)
