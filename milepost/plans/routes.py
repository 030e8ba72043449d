"""Graph and routing jobs on the link network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import accessibility, routes
from milepost.settings import DEFAULTS, ReportSettings
from milepost.sources.outputs import ModelOutputs


def network_islands(spark: SparkSession, root: str) -> DataFrame:
    """Find the connected components of each scenario's network, including the main component."""
    return routes.find_network_components(ModelOutputs(spark, root).links())


def congested_corridors(
    spark: SparkSession,
    root: str,
    *,
    peaks: Sequence[str] = ("AM", "PM"),
    threshold: float = 0.8,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Group adjacent links congested by car traffic into corridors for each peak period."""
    outputs = ModelOutputs(spark, root)
    periods = {peak: settings.link_periods[peak] for peak in peaks}
    return routes.find_congested_corridors(
        outputs.links(), outputs.volumes(["pv"]), periods, threshold
    )


def drive_time_to_centre(spark: SparkSession, root: str, *, hour: int = 8) -> DataFrame:
    """Compute the drive time from every node to the central zone, using the modelled link times for ``hour``."""
    outputs = ModelOutputs(spark, root)
    return routes.compute_drive_time_to_centre(
        outputs.links(), outputs.times(["pv"]), hour
    )


def zone_drive_time_skims(
    spark: SparkSession, root: str, *, hour: int = 8
) -> DataFrame:
    """Compute drive times between all zone pairs, using the modelled link times for ``hour``."""
    outputs = ModelOutputs(spark, root)
    return routes.compute_zone_skims(outputs.links(), outputs.times(["pv"]), hour)


def job_accessibility(
    spark: SparkSession,
    root: str,
    *,
    hour: int = 8,
    within_seconds: int = 1800,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Count the jobs within the drive time limit of each zone, in total and per competing worker.

    Drive times are rounded to the millisecond. The search stops at the limit to avoid computing all zone pairs.
    """
    outputs = ModelOutputs(spark, root, settings=settings)
    skims = routes.compute_zone_skims(
        outputs.links(), outputs.times(["pv"]), hour, limit=within_seconds + 0.001
    )
    activity = accessibility.count_jobs_and_workers(
        outputs.trips(), outputs.persons(), outputs.zone_lookup(), settings
    )
    return accessibility.compute_job_accessibility(
        skims.filter(f"round(seconds, 3) <= {within_seconds}"), activity
    )
