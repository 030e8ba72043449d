"""Skew-resistant joins for keys that account for a large share of a table or of the join output.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, and it detects
skew by input size. Most joins here have a side that was just aggregated on the join key, and some are many-to-many,
so they salt their hot keys explicitly.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.sql import quoted
from milepost.session import session_settings

_log = logging.getLogger(__name__)

ROWS_PER_TASK_CONF = "spark.milepost.rowsPerTask"
BROADCAST_BYTES_CONF = "spark.milepost.broadcastBytes"

_SAMPLES_PER_TASK = 50

# Expected sampled rows per table for a key with equal row counts whose product just reaches the hot key threshold.
_SAMPLES_PER_FACTOR = 10

# Above this fraction, sampling saves too little to justify the estimation error.
_MAX_SAMPLE_FRACTION = 0.25

# Use several salt buckets per shuffle partition so that hashing balances the load. This also bounds the hot key table:
# with N buckets per partition, a key outside the top N * partitions has under 1/N of an average task's rows.
_SALT_BUCKETS_PER_PARTITION = 16

# Approximate minimum compressed shuffle size of a row with a distinct numeric value, regardless of its in-memory width.
_SHUFFLED_ROW_BYTES = 16

# By default, Spark coalesces shuffle partitions below this size, regardless of the advisory size.
_MIN_PARTITION_BYTES = 1024 * 1024


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows of one key, or edges of one graph block, per task."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "250000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table to broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(32 * 1024 * 1024)))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame fits within the broadcast threshold. Requires one full scan."""
    size_bytes = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return size_bytes <= get_broadcast_threshold(df.sparkSession)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def size_tasks_for_rows(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily size scans and shuffles of ``row_count`` rows to at most about ``get_rows_per_task`` rows per task.

    Spark sizes tasks by compressed bytes, and repeated labels compress to almost nothing. These are session
    settings, so write or collect results before exiting the context.
    """
    num_partitions = str(
        max(
            get_shuffle_partitions(spark),
            math.ceil(row_count / get_rows_per_task(spark)),
        )
    )
    advisory_bytes = get_rows_per_task(spark) * _SHUFFLED_ROW_BYTES
    conf_overrides = {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(
            min(advisory_bytes, _MIN_PARTITION_BYTES)
        ),
    }
    return session_settings(spark, conf_overrides)


def _get_max_salt_buckets(spark: SparkSession) -> int:
    return _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)


class HotKeys:
    """A lookup table from the hash of each hot value of ``keys`` to its number of salt buckets."""

    def __init__(
        self, spark: SparkSession, keys: Sequence[str], bucket_counts: Mapping[int, int]
    ):
        _log.info("Spreading %d hot values of %s", len(bucket_counts), ", ".join(keys))
        self.keys = list(keys)
        self._table = spark.createDataFrame(
            list(bucket_counts.items()), "_hot_hash long, _hot_pieces int"
        )

    def with_pieces(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the number of salt buckets for each row's key, which is 1 unless the key is hot."""
        hash_col, buckets_col = _generate_unique_column_names(
            [df], *self._table.columns
        )
        lookup = F.broadcast(self._table.toDF(hash_col, buckets_col))
        joined = df.join(lookup, F.xxhash64(*self.keys) == F.col(hash_col), "left")
        return joined.withColumn(output_col, F.coalesce(buckets_col, F.lit(1))).drop(
            hash_col, buckets_col
        )


class SaltingPlan(NamedTuple):
    """The hot keys to salt on each side of a join."""

    left: HotKeys | None
    right: HotKeys | None


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys that exceed the per-task row target, or None if there are none.

    Scans the key columns once and estimates counts from a sample. Sampling only affects how rows are
    distributed across tasks, never the result.
    """
    fraction = min(1.0, _SAMPLES_PER_TASK / get_rows_per_task(df.sparkSession))
    sample_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_sampled"))
    )
    return detect_hot_keys_from_counts(
        sample_counts, keys, F.col("_sampled") / fraction
    )


def detect_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], row_count: Column
) -> HotKeys | None:
    """Detect hot keys from a table with one row per key, where ``row_count`` gives each key's number of rows."""
    spark = counts.sparkSession
    sizes = counts.select(F.xxhash64(*keys), row_count.alias("size"))
    top_keys = (
        sizes.filter(F.col("size") > get_rows_per_task(spark))
        .orderBy(F.desc("size"))
        .take(_get_max_salt_buckets(spark))
    )
    return _hot_keys_or_none(
        spark,
        keys,
        {key: _compute_num_salt_buckets(spark, size) for key, size in top_keys},
    )


def plan_join_salting(
    tables: Sequence[tuple[DataFrame, Sequence[str]]], fan_out: int = 1
) -> list[SaltingPlan]:
    """Plan salting for a chain of many-to-many joins whose output rows each expand into ``fan_out`` rows.

    Each table is paired with its join keys, which must include those of the first table. Hot keys are detected by the
    product of their row counts. Each join salts them into a grid of roughly square cells to minimise replication.
    """
    spark = tables[0][0].sparkSession
    common_keys = tables[0][1]
    key_hashes = [
        df.select(
            F.xxhash64(*common_keys).alias("key"),
            F.lit(side).alias("side"),
            F.xxhash64(*keys).alias("own_key"),
        )
        for side, (df, keys) in enumerate(tables)
    ]
    key_hashes = reduce(DataFrame.union, key_hashes)
    if not _may_exceed_join_size(
        key_hashes, len(tables), get_rows_per_task(spark) / fan_out
    ):
        return [SaltingPlan(None, None)] * (len(tables) - 1)
    size_exprs = (
        F.expr(f"coalesce(max(count) FILTER (WHERE side = {side}), 1)")
        for side in range(len(tables))
    )
    top_keys = (
        key_hashes.groupBy("key", "side", "own_key")
        .count()
        .filter("count > 1")
        .groupBy("key")
        .agg(
            F.array(*size_exprs).alias("sizes"),
            F.collect_list(F.struct("side", "own_key")).alias("repeated"),
        )
        .withColumn(
            "output",
            F.expr(f"aggregate(sizes, {fan_out}D, (product, size) -> product * size)"),
        )
        .filter(F.col("output") > get_rows_per_task(spark))
        .orderBy(F.desc("output"))
        .take(_get_max_salt_buckets(spark))
    )
    plans = []
    for side, (_, keys) in enumerate(tables[1:], 1):
        left_buckets, right_buckets = {}, {}
        for row in top_keys:
            num_cells = _compute_num_salt_buckets(spark, row.output)
            left_count = math.prod(row.sizes[:side])
            right_count = row.sizes[side]
            left_buckets[row.key] = min(
                left_count,
                num_cells,
                math.ceil(math.sqrt(num_cells * left_count / right_count)),
            )
            num_right_buckets = min(
                right_count, math.ceil(num_cells / left_buckets[row.key])
            )
            right_buckets |= {
                entry.own_key: num_right_buckets
                for entry in row.repeated
                if entry.side == side
            }
        plans.append(
            SaltingPlan(
                _hot_keys_or_none(spark, common_keys, left_buckets),
                _hot_keys_or_none(spark, keys, right_buckets),
            )
        )
    return plans


def _may_exceed_join_size(key_hashes: DataFrame, num_sides: int, limit: float) -> bool:
    """Return whether the product of any ``key``'s row counts per ``side`` may exceed the limit, which is uncommon.

    With fewer sides, such a key has more rows, so a smaller sample detects it. Sampled counts are deliberately
    overestimated, so a missed key is only marginally hot, and a false positive costs only an exact count.
    """
    fraction = _SAMPLES_PER_FACTOR / limit ** (1 / num_sides)
    count_exprs = [f"count_if(side = {side})" for side in range(num_sides)]
    if fraction <= _MAX_SAMPLE_FRACTION:
        key_hashes, count_exprs = key_hashes.sample(fraction, seed=0), [
            f"({expr} + 1) * {2 / fraction!r}D" for expr in count_exprs
        ]
    upper_bound = F.expr(" * ".join(f"greatest({expr}, 1D)" for expr in count_exprs))
    top_key = (
        key_hashes.groupBy("key")
        .agg(upper_bound.alias("bound"))
        .orderBy(F.desc("bound"))
        .first()
    )
    return top_key is not None and top_key.bound > limit


def _compute_num_salt_buckets(spark: SparkSession, row_count: float) -> int:
    return min(
        _get_max_salt_buckets(spark),
        math.ceil(_SALT_BUCKETS_PER_PARTITION * row_count / get_rows_per_task(spark)),
    )


def _hot_keys_or_none(
    spark: SparkSession, keys: Sequence[str], bucket_counts: Mapping[int, int]
) -> HotKeys | None:
    hot_bucket_counts = {
        key: count for key, count in bucket_counts.items() if count > 1
    }
    return HotKeys(spark, keys, hot_bucket_counts) if hot_bucket_counts else None


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting either side's hot keys to distribute their rows across tasks.

    Matching rows on the other side are replicated to each salt bucket; other keys join as usual. ``hot_left`` may use a
    subset of the join keys. In a left join, ``hot_right`` must use all of them and list only keys present in ``right``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Cannot spread a {how} join")
    join_keys = list(keys)
    if not (hot_left or hot_right):
        return left.join(right, join_keys, how)
    temp_cols = _generate_unique_column_names(
        [left, right], "_left_salt", "_right_salt", "_copies", "_matched"
    )
    left_salt_col, right_salt_col, copies_col, matched_col = temp_cols
    if hot_left:
        left, right = _add_salt(left, hot_left, left_salt_col), _replicate_hot_rows(
            right, hot_left, left_salt_col, copies_col
        ).drop(copies_col)
        join_keys.append(left_salt_col)
    if hot_right:
        left, right = _replicate_hot_rows(
            left, hot_right, right_salt_col, copies_col
        ), _add_salt(right, hot_right, right_salt_col)
        join_keys.append(right_salt_col)
    # A fixed partition count stops AQE from coalescing partitions that are small only before the join.
    left, right = (
        df.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)
        for df in (left, right)
    )
    joined = left.join(right.withColumn(matched_col, F.lit(True)), join_keys, how)
    if hot_right:
        # A right-side hot key matches in some bucket unless it contains a null, so its unmatched replicas are dropped.
        unmatchable = " OR ".join(
            [f"{copies_col} = 1", *(f"{quoted(key)} IS NULL" for key in keys)]
        )
        joined = joined.filter(
            f"{matched_col} OR {right_salt_col} = 0 AND ({unmatchable})"
        )
    return joined.drop(*temp_cols)


def _generate_unique_column_names(
    tables: Sequence[DataFrame], *candidates: str
) -> list[str]:
    """Return temporary column names that do not collide with any of the tables' columns, ignoring case."""
    existing_names = {name.lower() for df in tables for name in df.columns}
    while not existing_names.isdisjoint(candidates):
        candidates = [f"{candidate}_" for candidate in candidates]
    return list(candidates)


def _add_salt(df: DataFrame, hot_keys: HotKeys, salt_col: str) -> DataFrame:
    """Salt hot key rows round-robin within each partition, which distributes even identical rows from one file.

    Rows are sorted first so that a retried task assigns the same salts regardless of input order.
    """
    sorted_df = hot_keys.with_pieces(df, salt_col).sortWithinPartitions(
        F.when(F.col(salt_col) > 1, _row_hash(df))
    )
    return sorted_df.withColumn(
        salt_col,
        F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), salt_col).cast(
            "int"
        ),
    )


def _row_hash(df: DataFrame) -> Column:
    # Spark cannot hash maps, so cast columns that contain them to strings.
    columns = (
        f"string({quoted(name)})" if "map<" in dtype else quoted(name)
        for name, dtype in df.dtypes
    )
    return F.expr(
        f"xxhash64({', '.join(f'{column}, isnull({column})' for column in columns)})"
    )


def _replicate_hot_rows(
    df: DataFrame, hot_keys: HotKeys, salt_col: str, copies_col: str
) -> DataFrame:
    return hot_keys.with_pieces(df, copies_col).withColumn(
        salt_col, F.expr(f"explode(sequence(0, {copies_col} - 1))")
    )


def join_many_to_one(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a table of any size with few rows per key."""
    return salted_join(
        facts, dimension, keys, how, hot_left=detect_hot_keys(facts, keys)
    )


def join_lookup(facts: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a lookup table, using a broadcast join if its measured size allows and a salted join otherwise."""
    if is_broadcastable(lookup):
        return facts.join(F.broadcast(lookup), list(keys), "left")
    return join_many_to_one(facts, lookup, keys, "left")


def replicate_per_scenario(shared_df: DataFrame, scenario_df: DataFrame) -> DataFrame:
    """Replicate a shared table, such as the map zones, for each scenario in ``scenario_df``.

    The table is hashed into buckets and each scenario is joined to every bucket, so neither side has to fit
    in a single task or a broadcast.
    """
    num_buckets = get_shuffle_partitions(shared_df.sparkSession)
    scenario_buckets = (
        scenario_df.select("scenario")
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {num_buckets - 1})) AS _bucket")
    )
    bucketed_df = shared_df.withColumn(
        "_bucket", F.pmod(F.hash(*shared_df.columns), F.lit(num_buckets))
    )
    return scenario_buckets.join(bucketed_df, "_bucket").drop("_bucket")
