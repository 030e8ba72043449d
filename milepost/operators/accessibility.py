"""Job accessibility using the two-step floating catchment area (2SFCA) method (Luo and Wang 2003)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.residents import is_employed
from milepost.operators.demographics import count_by_region, build_zone_name_lookup
from milepost.operators.report import union_by_name
from milepost.operators.skew import join_lookup
from milepost.operators.trips import commutes
from milepost.settings import DEFAULTS, ReportSettings
from milepost.workspace import materialize


def count_jobs_and_workers(
    trips: DataFrame,
    persons: DataFrame,
    zones: DataFrame,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Count ``jobs`` (inbound commutes from a known zone) and resident ``workers`` per scenario and ``sa2``."""
    inbound_commutes = commutes(trips, settings).filter("start_sa2 IS NOT NULL")
    worker_counts = count_by_region(
        persons, {"sa2": build_zone_name_lookup(zones)}, ["sa2"], workers=is_employed()
    )
    combined = union_by_name(
        inbound_commutes.selectExpr(
            "scenario", "end_sa2 AS sa2", "1L AS jobs", "0L AS workers"
        ),
        worker_counts.selectExpr("scenario", "region AS sa2", "0L AS jobs", "workers"),
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("jobs", "workers"))
    return combined.filter("sa2 IS NOT NULL").groupBy("scenario", "sa2").agg(*agg_exprs)


def compute_job_accessibility(
    reachable_pairs: DataFrame, zone_activity: DataFrame
) -> DataFrame:
    """Compute ``reachable_jobs`` and ``jobs_per_worker`` per origin, dividing jobs among the workers who can reach them.

    ``reachable_pairs`` has one row per ``scenario``, ``origin`` and reachable ``destination``. ``zone_activity`` is the
    output of ``count_jobs_and_workers``. Zones that no worker can reach contribute 0 to ``jobs_per_worker``.
    """
    zone_activity = materialize(zone_activity, "zone-activity")

    def join_zone_activity(df: DataFrame, zone_column: str) -> DataFrame:
        return join_lookup(
            df,
            zone_activity.withColumnRenamed("sa2", zone_column),
            ["scenario", zone_column],
        ).fillna(0)

    od_pairs = materialize(
        join_zone_activity(
            reachable_pairs.select("scenario", "origin", "destination"), "origin"
        ),
        "reach",
    )
    catchment_demand = od_pairs.groupBy("scenario", "destination").agg(
        F.sum("workers").alias("competitors")
    )
    job_supply = join_zone_activity(catchment_demand, "destination").selectExpr(
        "scenario",
        "destination",
        "jobs AS offered",
        "coalesce(try_divide(jobs, competitors), 0D) AS share",
    )
    return (
        join_lookup(
            od_pairs, materialize(job_supply, "job-offers"), ["scenario", "destination"]
        )
        .groupBy("scenario", F.col("origin").alias("sa2"), "jobs", "workers")
        .agg(
            F.sum("offered").alias("reachable_jobs"),
            F.sum("share").alias("jobs_per_worker"),
        )
    )
