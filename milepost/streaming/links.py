"""Streaming queries over hourly link profiles. Final results do not depend on arrival order.

A stream cannot be sampled for hot keys in advance, and its state partitioning cannot change once it has started.
The joins therefore salt every link, spreading its rows over a fixed number of buckets (``num_salts``).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.hourly import (
    hourly_exprs,
    zero_if_missing,
    period_columns,
    sum_over_hours,
)
from milepost.functions.sql import is_in_sql
from milepost.operators.links import (
    LINK_KEY,
    RAW_CELL,
    by_period,
    aggregate_link_variants,
)
from milepost.operators.report import explode_boundaries
from milepost.operators.skew import is_broadcastable, get_rows_per_task
from milepost.settings import DEFAULTS, ReportSettings
from milepost.streaming.runner import (
    RunningStream,
    StreamTarget,
    start_append_stream,
    start_upsert_stream,
)
from milepost.workspace import materialize

_PROFILE = ["scenario", "mode", "link_id"]


def start_vehicle_km_stream(
    volumes: DataFrame,
    links: DataFrame,
    target: StreamTarget,
    settings: ReportSettings = DEFAULTS,
    num_salts: int = 8,
) -> RunningStream:
    """Aggregate vehicle kilometres per mode, region and period by joining streaming volumes to a static network.

    State holds the regional totals. The network is broadcast if its measured size allows, or else replicated per salt.
    """
    keys = ["scenario", "mode", "boundary", "region", "period"]
    periods = settings.link_periods
    network = materialize(
        aggregate_link_variants(links, *settings.boundaries).drop("lane_metres"),
        "network",
    )
    period_sums = map(F.expr, period_columns(periods, volume=RAW_CELL))
    salted = volumes.select(
        "scenario",
        "mode",
        F.col("link_id").alias("id"),
        _hash_salt(volumes, num_salts),
        *period_sums,
    )
    if is_broadcastable(network):
        joined = salted.join(F.broadcast(network), LINK_KEY)
    else:
        joined = _partitioned_join(salted, network, num_salts)
    by_region = explode_boundaries(
        by_period(joined, periods, "volume"), settings.boundaries
    ).filter("region IS NOT NULL")
    measures = F.sum(zero_if_missing("volume * metres / 1000")).alias(
        "vehicle_km"
    ), F.sum("link_rows").alias("link_rows")
    return start_upsert_stream(by_region.groupBy(*keys).agg(*measures), keys, target)


def start_latest_volumes_stream(
    volumes: DataFrame, target: StreamTarget
) -> RunningStream:
    """Upsert the latest profile for each link and mode by ``received_at``, taking all hours from the same record.

    Ties are broken by the highest value in the first hour, then the second, and so on.
    """
    profile = F.struct(
        "received_at", *map(F.expr, hourly_exprs("nanvl(h{h}, NULL) AS h{h}"))
    )
    latest = volumes.groupBy("link_id", "scenario", "mode").agg(
        F.max(profile).alias("latest")
    )
    return start_upsert_stream(
        latest.select(*_PROFILE, "latest.*"), _PROFILE, target, state_on_disk=True
    )


def start_passenger_hours_stream(
    passengers: DataFrame,
    times: DataFrame,
    target: StreamTarget,
    settings: ReportSettings = DEFAULTS,
    num_salts: int = 3,
) -> RunningStream:
    """Join the passenger and travel time streams to compute passenger hours per transit link, one column per period.

    Either side may arrive first, with unbounded delay, so the join keeps both in state. Each link is salted over a
    ``num_salts`` by ``num_salts`` grid: a passenger record is replicated across one row and a time record across one
    column, so each pair matches in exactly one cell. ``num_salts`` must not change when the query is resumed.
    """

    def prepare_join_side(
        df: DataFrame, prefix: str, hashed_col: str, exploded_col: str
    ) -> DataFrame:
        hourly_cols = map(F.expr, hourly_exprs(f"h{{h}} AS {prefix}_{{h}}"))
        transit = df.filter(is_in_sql("mode", settings.transit_modes))
        return transit.select(
            *_PROFILE,
            *hourly_cols,
            _hash_salt(df, num_salts).alias(hashed_col),
            _explode_salts(num_salts).alias(exploded_col),
        )

    loads = prepare_join_side(passengers, "riders", "row", "column")
    durations = prepare_join_side(times, "seconds", "column", "row")
    period_sums = (
        (sum_over_hours("riders_{h} * seconds_{h}", hours) / 3600).alias(period.lower())
        for period, hours in settings.link_periods.items()
    )
    return start_append_stream(
        loads.join(durations, [*_PROFILE, "row", "column"]).select(
            *_PROFILE, *period_sums
        ),
        target,
    )


def _partitioned_join(
    stream_df: DataFrame, network: DataFrame, num_salts: int
) -> DataFrame:
    """Run a salted shuffle hash join whose parallelism depends on the network size, not the state partition count.

    Each task holds a bounded part of the network, including during replication. Streaming rows are not buffered.
    """
    num_partitions = max(
        1, math.ceil(network.count() / get_rows_per_task(network.sparkSession))
    )
    join_keys = [*LINK_KEY, "salt"]
    replicated_df = network.repartition(num_partitions, *LINK_KEY).withColumn(
        "salt", _explode_salts(num_salts)
    )
    stream_df, replicated_df = (
        df.repartition(num_partitions * num_salts, *join_keys)
        for df in (stream_df, replicated_df)
    )
    return stream_df.join(replicated_df.hint("shuffle_hash"), join_keys)


def _hash_salt(df: DataFrame, num_salts: int) -> Column:
    """Derive a salt from a hash of the whole row, so that it is deterministic on replay.

    An ``origin`` column from ``read_table_stream`` spreads exact duplicates across salts.
    """
    return F.pmod(F.xxhash64(*df.columns), F.lit(num_salts)).cast("int").alias("salt")


def _explode_salts(num_salts: int) -> Column:
    return F.expr(f"explode(sequence(0, {num_salts - 1}))")
