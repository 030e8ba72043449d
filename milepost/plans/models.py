"""Jobs that fit statistical models to the scenario outputs to identify patterns and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import models, patterns
from milepost.settings import BASE, DEFAULTS, FUTURE, ReportSettings
from milepost.sources.outputs import ModelOutputs


def mode_choice_model(
    spark: SparkSession,
    root: str,
    *,
    base: str = BASE,
    future: str = FUTURE,
    settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Train a mode choice model on the base scenario and predict future trip modes, assuming unchanged behaviour."""
    trips = ModelOutputs(spark, root, [base, future], settings).trips()
    return models.predict_mode_choice(trips, base, future, settings)


def trip_time_model(
    spark: SparkSession,
    root: str,
    *,
    base: str = BASE,
    future: str = FUTURE,
    settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Train a trip duration model on the base scenario and predict future durations to identify slowdowns."""
    return models.predict_trip_time(
        ModelOutputs(spark, root, [base, future]).trips(), base, future, settings
    )


def trip_generation_model(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Regress work and education trips per zone on resident counts to identify outlier zones."""
    outputs = ModelOutputs(spark, root)
    return models.fit_trip_generation(
        outputs.trips(), outputs.persons(), outputs.zone_lookup(), settings
    )


def volume_delay_fit(
    spark: SparkSession, root: str, *, mode: str = "pv", least_points: int = 30
) -> DataFrame:
    """Fit travel time against the volume/capacity ratio for each council to check network calibration."""
    outputs = ModelOutputs(spark, root)
    return models.fit_volume_delay(
        outputs.links(), outputs.volumes([mode]), outputs.times([mode]), least_points
    )


def link_profile_clusters(
    spark: SparkSession, root: str, *, mode: str = "pv", num_clusters: int = 4
) -> DataFrame:
    """Cluster links by their daily traffic profile, such as morning-peaked, evening-peaked or flat."""
    return patterns.cluster_profiles(
        ModelOutputs(spark, root).volumes([mode]), num_clusters
    )


def link_profile_anomalies(
    spark: SparkSession, root: str, *, least_score: float = 4.0
) -> DataFrame:
    """Flag links with anomalous hourly volumes or travel times, which may indicate gridlock or coding errors."""
    outputs = ModelOutputs(spark, root)
    return patterns.detect_profile_anomalies(
        outputs.links(), outputs.volumes(), outputs.times(), least_score
    )
