"""Helpers for starting streaming queries that can stop at any point and resume without losing or duplicating rows.

Each query has its own directory for its checkpoint and tables. Restarting a query on that directory resumes it.
All state is in Spark's state store, and the tables are plain Parquet.
"""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from milepost.session import session_settings
from milepost.sources.stores import UpsertTable

STATE_PARTITIONS_KEY = "spark.milepost.statePartitions"

# Late rows must never be dropped, so state never expires and must be able to outgrow the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = threading.Lock()


def get_state_partition_count(
    spark: SparkSession, input_bytes: int = 0, *, key_per_row: bool = False
) -> int:
    """Return the configured number of state partitions, defaulting to one per 128 MB of input (at least 4).

    Set ``key_per_row`` if the state has roughly one key per input row. The default is then one partition per 32 MB,
    because a task holds all of its keys for a micro-batch.
    """
    return int(
        spark.conf.get(STATE_PARTITIONS_KEY, None)
        or max(4, input_bytes >> (25 if key_per_row else 27))
    )


@dataclass(frozen=True)
class StreamTarget:
    """A query's output ``folder`` and trigger interval (``every``). With no interval, it stops once it has caught up.

    ``partitions`` is the state partition count, which is fixed at the first start; see ``get_state_partition_count``.
    """

    folder: str
    every: str | None = None
    partitions: int | None = None

    @property
    def table_path(self) -> str:
        return f"{self.folder}/table"

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        *,
        state_on_disk: bool = False,
    ) -> StreamingQuery:
        """Start or resume the query. State store settings on the session override the RocksDB defaults."""
        conf = {
            "spark.sql.shuffle.partitions": str(
                self.partitions or get_state_partition_count(spark)
            )
        }
        if state_on_disk:
            conf |= {
                key: spark.conf.get(key, None) or value
                for key, value in _ROCKSDB_STATE_CONF.items()
            }
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        # A query snapshots the session config when it starts.
        with _QUERY_START_LOCK, session_settings(spark, conf):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()


@dataclass(frozen=True)
class RunningStream:
    """A handle to a started query, with a ``result`` callable that reads its current output."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        self.query.awaitTermination()
        return self.result()


def start_upsert_stream(
    agg_df: DataFrame,
    keys: Sequence[str],
    target: StreamTarget,
    *,
    state_on_disk: bool = False,
    together: Sequence[str] = (),
    afterwards: Callable[[DataFrame, int], None] | None = None,
) -> RunningStream:
    """Upsert a streaming aggregate into a table. Each micro-batch writes only its updated groups, exactly once.

    ``afterwards`` is called with the table and batch ID after each batch, including replays. When the result is read,
    rows that share the ``together`` keys are co-located in one partition; see ``UpsertTable.read``.
    """
    table = UpsertTable(agg_df.sparkSession, target.table_path, agg_df.schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # This batch is already committed, but it must still be evaluated for Spark to update its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)
        if afterwards:
            afterwards(table.read(), batch_id)

    writer = agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    query = target.start(agg_df.sparkSession, writer, state_on_disk=state_on_disk)
    return RunningStream(query, partial(table.read, together))


def start_append_stream(df: DataFrame, target: StreamTarget) -> RunningStream:
    """Append a stream to a Parquet table exactly once, keeping its state on disk."""
    spark = df.sparkSession
    writer = df.writeStream.format("parquet").option("path", target.table_path)
    query = target.start(spark, writer, state_on_disk=True)
    return RunningStream(
        query, lambda: spark.read.schema(df.schema).parquet(target.table_path)
    )
