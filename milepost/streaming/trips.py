"""Streaming queries over trips. Final results do not depend on arrival order or micro-batch boundaries."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.chains import TRAVELLER_KEY, merge_journeys, build_trip_spans
from milepost.operators.trips import MEAN_HOURS, MEAN_KM, get_valid_trips
from milepost.settings import DEFAULTS, ReportSettings
from milepost.streaming.runner import (
    RunningStream,
    StreamTarget,
    start_append_stream,
    start_upsert_stream,
)


def start_trip_indicators_stream(
    trips: DataFrame, target: StreamTarget, settings: ReportSettings = DEFAULTS
) -> RunningStream:
    """Aggregate trip count, mean distance and mean duration by origin council, mode group, period and purpose."""
    keys = [
        "scenario",
        "start_regional_council",
        "mode_group",
        "period",
        "end_activity_type",
    ]
    measures = map(F.expr, ("count(trip_id) AS trips", MEAN_KM, MEAN_HOURS))
    return start_upsert_stream(
        get_valid_trips(trips, settings).groupBy(*keys).agg(*measures), keys, target
    )


def start_departure_windows_stream(
    trips: DataFrame,
    target: StreamTarget,
    window_duration: str,
    slide_duration: str,
    settings: ReportSettings = DEFAULTS,
) -> RunningStream:
    """Aggregate departure count and mean trip duration per council over sliding windows of simulation time.

    A model run emits trips in any order, so there is no watermark. The finite simulation time range bounds the state.
    """
    keys = ["scenario", "start_regional_council"]
    windows = (
        get_valid_trips(trips, settings)
        .groupBy(
            *keys,
            F.window(
                F.timestamp_seconds("dep_seconds"), window_duration, slide_duration
            )
        )
        .agg(
            F.count("*").alias("departures"),
            F.avg("trav_seconds").alias("mean_seconds"),
        )
        .select(
            *keys,
            F.unix_seconds("window.start").alias("window_start"),
            "departures",
            "mean_seconds"
        )
    )
    return start_upsert_stream(windows, [*keys, "window_start"], target)


def start_journeys_stream(
    trips: DataFrame,
    target: StreamTarget,
    transfer_seconds: int,
    settings: ReportSettings = DEFAULTS,
) -> RunningStream:
    """Sessionize each traveller's trips into journeys: consecutive trips with gaps shorter than ``transfer_seconds``.

    A session window needs a watermark, which would drop late trips and hold back each traveller's last journey.
    Instead, the state holds one span per traveller and time slot, which also spreads a shared ID over many
    tasks. Adjoining spans are merged on read.
    """
    spans = build_trip_spans(trips, transfer_seconds, settings)
    stream = start_upsert_stream(
        spans,
        [*TRAVELLER_KEY, "slot"],
        target,
        state_on_disk=True,
        together=TRAVELLER_KEY,
    )
    return RunningStream(
        stream.query, lambda: merge_journeys(stream.result(), transfer_seconds)
    )


def start_trip_dedup_stream(trips: DataFrame, target: StreamTarget) -> RunningStream:
    """Deduplicate trips on all columns except ``received_at``, however late the duplicates arrive.

    The state holds a digest per trip instead of the full row. Duplicates within an Arrow batch are dropped before the
    shuffle, which Spark's streaming deduplication does not do, so a heavily duplicated trip does not overload one
    task. Only the digests leave the JVM for this step.
    """

    @F.pandas_udf("boolean")
    def is_duplicate_in_batch(digests: pd.Series) -> pd.Series:
        return digests.duplicated()

    # Adding zero normalizes -0.0 to 0.0.
    normalized = trips.withColumn(
        "traveled_distance", F.expr("nanvl(traveled_distance, NULL) + 0D")
    )
    payload = F.to_json(
        F.struct(*(name for name in trips.columns if name != "received_at"))
    )
    with_digest = normalized.withColumn("digest", F.unhex(F.sha2(payload, 256)))
    deduplicated = with_digest.where(
        ~is_duplicate_in_batch.asNondeterministic()("digest")
    ).dropDuplicates(["digest"])
    return start_append_stream(deduplicated.drop("digest"), target)
