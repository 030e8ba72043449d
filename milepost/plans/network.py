"""Network analysis jobs: link measures, congestion, speeds, occupancy and peak hours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import congestion, traffic
from milepost.settings import DEFAULTS, ReportSettings
from milepost.sources.outputs import ModelOutputs


def link_hourly_measures(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Build the link-hour fact table underlying the network reports: kilometres, hours and volume/capacity ratio."""
    outputs = ModelOutputs(spark, root)
    return traffic.compute_link_hourly_measures(
        outputs.links(),
        outputs.volumes(),
        outputs.times(),
        outputs.passengers(),
        settings.link_periods,
    )


def congested_links(
    spark: SparkSession,
    root: str,
    *,
    mode: str = "pv",
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Return links whose mean volume/capacity ratio in a period exceeds a congestion threshold."""
    outputs = ModelOutputs(spark, root, settings=settings)
    return congestion.congested_links(
        outputs.links(), outputs.volumes([mode]), settings
    )


def congestion_spells(
    spark: SparkSession, root: str, *, mode: str = "pv", threshold: float = 0.8
) -> DataFrame:
    """Find each link's congestion intervals: consecutive hours with a volume/capacity ratio above ``threshold``."""
    outputs = ModelOutputs(spark, root)
    return congestion.find_congestion_intervals(
        outputs.links(), outputs.volumes([mode]), threshold
    )


def top_bottlenecks(
    spark: SparkSession, root: str, *, mode: str = "pv", top: int = 20
) -> DataFrame:
    """Return the ``top`` links in each council, ranked by total daily volume in excess of capacity."""
    outputs = ModelOutputs(spark, root)
    return congestion.top_bottlenecks(outputs.links(), outputs.volumes([mode]), top)


def mixed_traffic_congestion(
    spark: SparkSession,
    root: str,
    *,
    road_modes: Sequence[str] = ("pv", "freight", "bus"),
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Compare congested road length under combined car, freight and bus traffic with car-only traffic."""
    outputs = ModelOutputs(spark, root)
    return congestion.compute_mixed_traffic_congestion(
        outputs.links(), outputs.volumes(), road_modes, settings
    )


def network_speeds_and_delay(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute mean speed and hours of delay relative to free flow, per zone, mode and period."""
    outputs = ModelOutputs(spark, root)
    return traffic.compute_speeds_and_delay(
        outputs.links(), outputs.volumes(), outputs.times(), settings.link_periods
    )


def transit_occupancy(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute mean and peak passengers per vehicle for each transit mode, council and period."""
    outputs = ModelOutputs(spark, root)
    modes = settings.transit_modes
    volumes = outputs.volumes(modes)
    passengers = outputs.passengers(modes)
    return traffic.compute_transit_occupancy(
        outputs.links(), volumes, passengers, settings.link_periods
    )


def regional_peak_hours(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Find the peak hour per zone and mode to validate the configured peak periods."""
    outputs = ModelOutputs(spark, root)
    return traffic.find_peak_hours(
        outputs.links(), outputs.volumes(), settings.link_periods
    )
