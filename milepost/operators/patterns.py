"""Clustering and anomaly detection for daily link traffic profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.hourly import array_sum_sql, hourly_exprs, hourly_array
from milepost.functions.sql import inline_rows, literal
from milepost.operators.links import (
    NULLABLE_CELL,
    LINK_KEY,
    NON_NEGATIVE_CELL,
    PROFILE_KEY,
    group_by_profile,
    clean_links,
)
from milepost.operators.report import union_by_name
from milepost.operators.skew import join_lookup
from milepost.session import run_concurrently
from milepost.workspace import materialize

_LOAD_CLASS = (
    "int(least(4 * try_divide(slowest_hour_volume, greatest(capacity, 0)), 12))"
)
_TRAFFIC_CLASS = "int(log2(least(daily_volume, 1e9)))"
_ROAD_CLASS = "int(2 * log2(least(try_divide(capacity, lanes), 1e9)))"

# Check name -> (observed value, hour to report, peer group within the mode).
_OUTLIER_CHECKS = {
    "gridlock": ("slowest_seconds / free_seconds", "slowest_hour", _LOAD_CLASS),
    "too_fast": ("3.6 * length / free_seconds", "NULL", _ROAD_CLASS),
    "too_slow": ("1000 * try_divide(free_seconds, length)", "NULL", _ROAD_CLASS),
    "overloaded": ("try_divide(busiest_volume, capacity)", "busiest_hour", "0"),
    "volume_spike": (
        "if(missing_hours = 0, busiest_volume / daily_volume, NULL)",
        "busiest_hour",
        _TRAFFIC_CLASS,
    ),
    "unusual_day": (
        "if(missing_hours = 0, misplaced_share, NULL)",
        "NULL",
        _TRAFFIC_CLASS,
    ),
}

# Checks that need no peer group: name -> (observed value, failure condition).
_MISSING_DATA_CHECKS = {
    "missing_hours": ("double(missing_hours)", "missing_hours > 0"),
    "no_length": ("length", "coalesce(length, 0) <= 0"),
    "no_capacity": ("capacity", "coalesce(capacity, 0) <= 0"),
}

# Floor the spread at 10% so that low-variance peer groups do not inflate outlier scores.
_MIN_SPREAD = 0.1

# Z-score of the 95th percentile of a normal distribution.
_Z_95 = 1.645


def _with_hourly_shares(profiles: DataFrame) -> DataFrame:
    """Keep rows with traffic in their hourly ``volumes``, and add ``daily_volume`` and its hourly ``shares``."""
    return (
        profiles.filter("array_max(volumes) > 0")
        .selectExpr("*", f"{array_sum_sql('volumes')} AS daily_volume")
        .selectExpr(
            "*", "transform(volumes, volume -> volume / daily_volume) AS shares"
        )
    )


def cluster_profiles(
    volumes: DataFrame, num_clusters: int, num_restarts: int = 3
) -> DataFrame:
    """Cluster the links that carry traffic using k-means on their hourly shares of daily volume.

    Keeps the lowest-cost model of several runs, since a single run can waste a cluster on a few outliers.
    ``distance`` is the Euclidean distance to the centroid of the link's cluster.
    """
    profiles = group_by_profile(volumes, LINK_KEY).agg(
        hourly_array(f"sum({NON_NEGATIVE_CELL})").alias("volumes")
    )
    hourly_shares = materialize(
        _with_hourly_shares(profiles).drop("volumes"), "link-shapes"
    )
    if hourly_shares.isEmpty():
        clustered = hourly_shares.withColumn("cluster", F.lit(0))
    else:
        features = hourly_shares.withColumn(
            "features", array_to_vector(F.col("shares"))
        )
        estimators = (
            KMeans(k=num_clusters, predictionCol="cluster", seed=seed)
            for seed in range(num_restarts)
        )
        models = run_concurrently(
            volumes.sparkSession,
            *(partial(estimator.fit, features) for estimator in estimators),
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            features
        )
    # Small enough to broadcast: one row per cluster.
    centroids = F.broadcast(
        clustered.groupBy("cluster").agg(hourly_array("avg(shares[{h}])").alias("mean"))
    )
    distance = F.sqrt(
        F.expr(
            array_sum_sql("zip_with(shares, mean, (own, usual) -> pow(own - usual, 2))")
        )
    )
    return clustered.join(centroids, "cluster").select(
        "scenario",
        F.col("id").alias("link_id"),
        "daily_volume",
        "cluster",
        distance.alias("distance"),
    )


def detect_profile_anomalies(
    links: DataFrame, volumes: DataFrame, times: DataFrame, min_score: float
) -> DataFrame:
    """Flag links that are outliers in their peer group or have missing data, with one row per ``finding``.

    ==============  ===================================================================================
    gridlock        ratio of slowest to fastest travel time, among links with similar load in that hour
    too_fast        free-flow speed in km/h, among links with similar capacity per lane
    too_slow        free-flow seconds per kilometre, with the same peer group as too_fast
    overloaded      peak hourly volume/capacity ratio
    volume_spike    peak hour's share of daily volume, among links with similar daily volume
    unusual_day     share of traffic shifted from the mode's usual hours; same peers as volume_spike
    missing_hours   hours without a volume; has no score, and the profile shape checks are skipped
    no_length       traffic on a link whose length is missing or not positive; has no score
    no_capacity     likewise for capacity
    ==============  ===================================================================================

    ``usual`` is the peer group median across all scenarios, and ``score`` is how far ``observed`` lies above it,
    in standard deviations on a log scale. Both are estimated from percentiles, which are robust to outliers.
    """
    daily_stats = materialize(
        _compute_daily_link_stats(links, volumes, times), "link-days"
    )
    outlier_checks_sql = inline_rows(
        {
            "finding": literal(name),
            "observed": value,
            "hour": f"int({hour})",
            "peers": f"coalesce({peer_group}, -1)",
        }
        for name, (value, hour, peer_group) in _OUTLIER_CHECKS.items()
    )
    observations = daily_stats.selectExpr(*PROFILE_KEY, outlier_checks_sql).filter(
        "observed > 0"
    )
    peer_key = ["mode", "finding", "peers"]
    percentiles = observations.groupBy(*peer_key).agg(
        F.percentile_approx("observed", [0.5, 0.95]).alias("norm")
    )
    outliers = (
        join_lookup(observations, materialize(percentiles, "usual-values"), peer_key)
        .selectExpr(
            "*",
            "norm[0] AS usual",
            f"greatest(ln(norm[1] / norm[0]) / {_Z_95}, {_MIN_SPREAD}) AS spread",
        )
        .withColumn("score", F.expr("ln(observed / usual) / spread"))
        .filter(F.col("score") >= min_score)
    )
    missing_checks = (
        {"finding": literal(name), "observed": value, "wrong": condition}
        for name, (value, condition) in _MISSING_DATA_CHECKS.items()
    )
    return union_by_name(
        outliers,
        daily_stats.selectExpr(*PROFILE_KEY, inline_rows(missing_checks)).filter(
            "wrong"
        ),
    ).selectExpr(
        "scenario",
        "mode",
        "id AS link_id",
        "finding",
        "hour",
        "observed",
        "usual",
        "score",
    )


def _compute_daily_link_stats(
    links: DataFrame, volumes: DataFrame, times: DataFrame
) -> DataFrame:
    """Compute the anomaly check inputs per link and mode with traffic, taking the maximum of duplicate values."""
    mode_totals = volumes.groupBy("mode").agg(
        hourly_array(f"sum({NON_NEGATIVE_CELL})").alias("volumes")
    )
    mode_shares = materialize(
        _with_hourly_shares(mode_totals).selectExpr("mode", "shares AS usual_shares"),
        "usual-days",
    )
    hourly_max = hourly_array(f"max({NON_NEGATIVE_CELL})")
    missing_hours = F.min(
        F.expr(" + ".join(hourly_exprs(f"int({NULLABLE_CELL} IS NULL)")))
    )
    profiles = group_by_profile(volumes).agg(
        hourly_max.alias("volumes"), missing_hours.alias("missing_hours")
    )
    volume_stats = join_lookup(_with_hourly_shares(profiles), mode_shares, ["mode"])
    time_stats = (
        group_by_profile(times)
        .agg(hourly_max.alias("seconds"))
        .selectExpr(
            *PROFILE_KEY,
            "array_min(array_remove(seconds, 0D)) AS free_seconds",
            "array_max(seconds) AS slowest_seconds",
            "int(array_position(seconds, array_max(seconds))) - 1 AS slowest_hour",
        )
    )
    daily_stats = volume_stats.join(time_stats, PROFILE_KEY, "left").selectExpr(
        "* EXCEPT (volumes, shares, usual_shares)",
        "array_max(volumes) AS busiest_volume",
        "int(array_position(volumes, array_max(volumes))) - 1 AS busiest_hour",
        "get(volumes, slowest_hour) AS slowest_hour_volume",
        array_sum_sql(
            "zip_with(shares, usual_shares, (own, usual) -> abs(own - usual))"
        )
        + " / 2 AS misplaced_share",
    )
    attributes = (F.max(name).alias(name) for name in ("length", "capacity", "lanes"))
    return daily_stats.join(
        clean_links(links).groupBy(*LINK_KEY).agg(*attributes), LINK_KEY
    )
