"""Pair each document with the next one in descending id order, using a single shuffle.

Documents are range-partitioned by id. The first document of each range is replicated to the previous range, where it
only supplies the ``lead`` values for that range's last row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.sql import quoted
from milepost.llm.tables import unique_column_name
from milepost.operators.skew import get_shuffle_partitions

_RANGES_PER_PARTITION = 16


def with_next_document(docs: DataFrame, *columns: str) -> DataFrame:
    """Add ``next_NAME`` for each of ``columns``, holding its value in the document with the next lower ``doc_id``.

    Null ids sort last and ties are broken by ``text``. The last document wraps around to the first, so a single
    document is paired with itself. Duplicate rows are preserved. Other columns pass through regardless of name, and
    empty input gives empty output.
    """
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    upper_bounds = _range_upper_bounds(docs.select(sort_key.alias("id")))
    range_col, replica_col = (
        unique_column_name(docs, base_name) for base_name in ("range", "guest")
    )
    replicas = F.when(
        _array_literal(upper_bounds)[F.col(range_col)] == sort_key, F.lit([0, 1])
    ).otherwise(F.lit([0]))
    df = docs.withColumn(
        range_col, _find_range_index(sort_key, upper_bounds)
    ).withColumn(replica_col, F.explode(replicas))
    df = df.withColumn(
        range_col, F.expr(f"pmod({range_col} - {replica_col}, {len(upper_bounds)})")
    )
    range_window = Window.partitionBy(range_col).orderBy(
        replica_col, F.desc_nulls_last("doc_id"), "text"
    )
    paired_df = df.withColumns(
        {f"next_{name}": F.lead(quoted(name)).over(range_window) for name in columns}
    )
    return paired_df.filter(F.col(replica_col) == 0).drop(range_col, replica_col)


def _range_upper_bounds(ids: DataFrame) -> list[int]:
    """Split the ids into a bounded number of roughly equal ranges and return their maximum ids in descending order."""
    n_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(ids.sparkSession)
    splits = ids.approxQuantile(
        "id", [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
    )
    # Quantiles are doubles and lose precision for large ids, so look up the actual maximum id of each range.
    splits = sorted(
        {2**63 - 1, *(min(int(split), 2**63 - 1) for split in splits)}, reverse=True
    )
    max_id_rows = (
        ids.groupBy(_find_range_index(F.col("id"), splits))
        .agg(F.max("id").alias("top"))
        .collect()
    )
    return sorted((row.top for row in max_id_rows), reverse=True) or [0]


def _find_range_index(key: Column, upper_bounds: list[int]) -> Column:
    """Binary search for the last range whose upper bound is at least ``key``."""
    bounds = _array_literal(upper_bounds)
    steps = F.lit([1 << bit for bit in reversed(range(len(upper_bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda i, step: F.when(F.get(bounds, i + step) >= key, i + step).otherwise(i),
    )


def _array_literal(ids: list[int]) -> Column:
    return F.from_json(F.lit(str(ids)), "array<long>")
