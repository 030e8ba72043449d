"""Streaming jobs that replay the stored tables until all available data is processed.

Each job returns its output table. To process a live landing folder instead, pass the result of
``sources.streams.read_table_stream`` to the same ``milepost.streaming`` functions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.hourly import hourly_exprs, sum_over_hours
from milepost.settings import LINK_PERIODS
from milepost.sources.outputs import ModelOutputs
from milepost.sources.storage import StoragePath
from milepost.sources.streams import replay_table
from milepost.streaming import deliveries, links, trips
from milepost.streaming.runner import StreamTarget, get_state_partition_count
from milepost.workspace import new_checkpoint_path


def _build_stream_target(
    spark: SparkSession,
    root: str,
    table: str,
    folder: str | None,
    key_per_row: bool = False,
) -> StreamTarget:
    """Build a query's target, choosing the state partition count from the size of its main source table."""
    source = StoragePath(spark, f"{root}/{table}.parquet")
    num_partitions = get_state_partition_count(
        spark, source.size() if source.exists() else 0, key_per_row=key_per_row
    )
    return StreamTarget(
        folder or new_checkpoint_path(spark, "stream"), partitions=num_partitions
    )


def stream_trip_indicators(
    spark: SparkSession, root: str, *, folder: str | None = None
) -> DataFrame:
    """Incrementally aggregate trip counts, mean distance and mean travel time per origin council."""
    target = _build_stream_target(spark, root, "joined_trips", folder)
    return trips.start_trip_indicators_stream(
        replay_table(spark, root, "joined_trips", target.folder), target
    ).finish()


def stream_departure_windows(
    spark: SparkSession,
    root: str,
    *,
    length: str = "1 hour",
    slide: str = "15 minutes",
    folder: str | None = None,
) -> DataFrame:
    """Aggregate streamed departures per council in sliding windows over the simulated day."""
    target = _build_stream_target(spark, root, "joined_trips", folder)
    trip_stream = replay_table(spark, root, "joined_trips", target.folder)
    return trips.start_departure_windows_stream(
        trip_stream, target, length, slide
    ).finish()


def stream_journey_sessions(
    spark: SparkSession,
    root: str,
    *,
    transfer_seconds: int = 900,
    folder: str | None = None,
) -> DataFrame:
    """Sessionize each traveller's trips into journeys, treating short stops as transfers."""
    target = _build_stream_target(spark, root, "joined_trips", folder, key_per_row=True)
    return trips.start_journeys_stream(
        replay_table(spark, root, "joined_trips", target.folder),
        target,
        transfer_seconds,
    ).finish()


def stream_trip_dedup(
    spark: SparkSession, root: str, *, folder: str | None = None
) -> DataFrame:
    """Deduplicate and store incoming trips, then count stored rows and distinct trip ids per destination zone."""
    target = _build_stream_target(spark, root, "joined_trips", folder, key_per_row=True)
    deduplicated = trips.start_trip_dedup_stream(
        replay_table(spark, root, "joined_trips", target.folder), target
    ).finish()
    counts = [
        F.count("*").alias("stored_rows"),
        F.count_distinct("trip_id").alias("trip_ids"),
    ]
    return deduplicated.groupBy("scenario", "end_sa2").agg(*counts)


def stream_vehicle_km(
    spark: SparkSession, root: str, *, folder: str | None = None
) -> DataFrame:
    """Incrementally aggregate vehicle kilometres per region from streamed hourly volumes and a static network."""
    target = _build_stream_target(spark, root, "link_volumes", folder)
    volumes = replay_table(spark, root, "link_volumes", target.folder, origin=True)
    return links.start_vehicle_km_stream(
        volumes, ModelOutputs(spark, root).links(), target
    ).finish()


def stream_volume_upsert(
    spark: SparkSession, root: str, *, folder: str | None = None
) -> DataFrame:
    """Upsert each link's latest volume profile, and return its AM and daily totals and missing hour count."""
    target = _build_stream_target(spark, root, "link_volumes", folder, key_per_row=True)
    latest_volumes = links.start_latest_volumes_stream(
        replay_table(spark, root, "link_volumes", target.folder), target
    ).finish()
    return latest_volumes.select(
        "scenario",
        "mode",
        "link_id",
        sum_over_hours("h{h}", LINK_PERIODS["AM"]).alias("am_volume"),
        sum_over_hours("h{h}").alias("daily_volume"),
        F.expr(" + ".join(hourly_exprs("int(h{h} IS NULL)"))).alias("missing_hours"),
    )


def stream_passenger_hours(
    spark: SparkSession, root: str, *, folder: str | None = None
) -> DataFrame:
    """Join the passenger load and travel time streams to compute passenger hours per link."""
    target = _build_stream_target(
        spark, root, "link_passengers", folder, key_per_row=True
    )
    tables = ("link_passengers", "link_times")
    passengers, times = (
        replay_table(spark, root, table, target.folder, origin=True) for table in tables
    )
    return links.start_passenger_hours_stream(passengers, times, target).finish()


def stream_scenario_readiness(
    spark: SparkSession, root: str, *, folder: str | None = None
) -> DataFrame:
    """Track file deliveries and flag when each scenario folder has all the files required for reporting."""
    target = _build_stream_target(spark, root, "scenario_files", folder)
    return deliveries.start_readiness_stream(
        replay_table(spark, root, "scenario_files", target.folder), target
    ).finish()
