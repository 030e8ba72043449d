"""Streaming query that tracks scenario readiness from file deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.settings import DEFAULTS, ReportSettings
from milepost.sources.schemas import required_file_layouts
from milepost.sources.stores import UpsertTable
from milepost.streaming.runner import RunningStream, StreamTarget, start_upsert_stream


def get_readiness_notifications(
    spark: SparkSession, target: StreamTarget
) -> UpsertTable:
    """Return the notifications table: one row per scenario, written in the micro-batch in which it becomes ready."""
    return UpsertTable(
        spark,
        f"{target.folder}/notices",
        "scenario string, batch_id bigint",
        ["scenario"],
    )


def start_readiness_stream(
    deliveries_df: DataFrame, target: StreamTarget, settings: ReportSettings = DEFAULTS
) -> RunningStream:
    """Start a query tracking how many required files each scenario has, and the time from first to last arrival.

    Per-scenario state is a count and one timestamp per required file; file contents are never read.
    """
    required_files = list(required_file_layouts(settings))
    first_arrivals = [
        F.min(F.when(F.col("file_name") == name, F.col("received_at")))
        for name in required_files
    ]
    status_df = (
        deliveries_df.groupBy("scenario")
        .agg(
            F.count("*").alias("deliveries"),
            F.array_compact(F.array(*first_arrivals)).alias("arrivals"),
        )
        .withColumn("ready", F.size("arrivals") == len(required_files))
        .selectExpr(
            "scenario",
            "size(arrivals) AS files_present",
            "deliveries",
            "ready",
            "if(ready, bigint(array_max(arrivals) - array_min(arrivals)), NULL) AS wait_seconds",
        )
    )
    notifications = get_readiness_notifications(deliveries_df.sparkSession, target)

    def write_notifications(current_df: DataFrame, batch_id: int) -> None:
        newly_ready_df = current_df.filter("ready").join(
            notifications.read(), "scenario", "left_anti"
        )
        notifications.upsert(
            newly_ready_df.selectExpr("scenario", f"{batch_id}L AS batch_id"), batch_id
        )

    return start_upsert_stream(
        status_df, ["scenario"], target, afterwards=write_notifications
    )
