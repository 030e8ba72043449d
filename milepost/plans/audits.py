"""Data quality jobs that audit the inputs and account for records excluded from the reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import audits
from milepost.plans.maps import load_map_layers
from milepost.plans.reports import area_names
from milepost.settings import DEFAULTS, ReportSettings
from milepost.sources.outputs import ModelOutputs
from milepost.sources.schemas import NETWORK_MODES


def link_join_audit(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Audit the network joins for unmatched volumes, links without volumes, missing profiles and duplicate ids."""
    outputs = ModelOutputs(spark, root)
    return audits.audit_link_joins(
        outputs.links(),
        outputs.volumes(),
        outputs.times(),
        outputs.passengers(),
        settings,
    )


def regions_without_data(
    spark: SparkSession, root: str, *, modes: Sequence[str] = NETWORK_MODES
) -> DataFrame:
    """Find regions whose network indicators are zero only because none of their links has volumes for a mode."""
    outputs = ModelOutputs(spark, root)
    return audits.find_regions_without_data(outputs.links(), outputs.volumes(), modes)


def area_code_audit(spark: SparkSession, root: str) -> DataFrame:
    """Find area codes that do not resolve to a name, which drops their persons and households from the report."""
    outputs = ModelOutputs(spark, root)
    return audits.audit_area_codes(
        outputs.persons(), outputs.households(), area_names(outputs)
    )


def region_name_audit(spark: SparkSession, root: str) -> DataFrame:
    """Find region names on links and trips that match no map feature, and suggest corrections."""
    outputs = ModelOutputs(spark, root)
    return audits.audit_region_names(
        outputs.links(), outputs.trips(), load_map_layers(outputs)
    )


def trip_report_coverage(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count the trips included in the trip indicators, and the excluded trips by reason."""
    return audits.compute_trip_report_coverage(
        ModelOutputs(spark, root, settings=settings).trips(), settings
    )


def boundary_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile council and zone totals, reporting the overall total and the amount without a region at each level."""
    outputs = ModelOutputs(spark, root)
    return audits.reconcile_boundary_totals(
        outputs.links(), outputs.volumes(["pv"]), outputs.persons(), area_names(outputs)
    )
