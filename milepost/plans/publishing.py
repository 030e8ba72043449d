"""Jobs that incrementally build and refresh stored reports by scenario."""

import logging
from collections.abc import Sequence
from functools import partial
from itertools import batched, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.report import REPORT_KEY, union_by_name
from milepost.operators.skew import join_lookup
from milepost.operators.trips import trip_report
from milepost.plans.reports import FAMILIES
from milepost.session import run_concurrently
from milepost.settings import DEFAULTS, ReportSettings
from milepost.sources.outputs import ModelOutputs
from milepost.sources.sinks import REPORT_HEADERS
from milepost.sources.stores import ScenarioTable, UpsertTable
from milepost.workspace import materialize, new_checkpoint_path

_log = logging.getLogger(__name__)

_ROW_KEY = ["scenario", *REPORT_KEY]
_UNIT_KEY = ["scenario", "family"]


class TripReportStore:
    """Stores the published trip report, tracking each row's ``previous_value`` and the ``publication`` that wrote it."""

    def __init__(
        self, spark: SparkSession, path: str, settings: ReportSettings = DEFAULTS
    ):
        key_ddl = ", ".join(f"{key} string" for key in _ROW_KEY)
        self.table = ScenarioTable(
            spark,
            path,
            f"{key_ddl}, value double, previous_value double, publication int",
        )
        self.settings = settings

    def publish(self, publication: int, trips: DataFrame, is_new: Column) -> None:
        """Recompute and overwrite each scenario that has a trip matching ``is_new``, using all of its trips.

        Scenarios already written by this or a later publication are skipped, so publishing is idempotent.
        """
        existing_report = self.table.read()
        up_to_date_scenarios = (
            existing_report.filter(F.col("publication") >= publication)
            .select("scenario")
            .distinct()
        )
        changed_scenarios = trips.filter(is_new).select("scenario").distinct()
        stale_scenarios = materialize(
            changed_scenarios.join(
                up_to_date_scenarios, "scenario", "left_anti"
            ).withColumn("due", F.lit(True)),
            "due",
        )
        if stale_scenarios.isEmpty():
            _log.info("Publication %d finds every scenario up to date", publication)
            return
        report = trip_report(
            join_lookup(trips, stale_scenarios, ["scenario"]).filter("due"),
            self.settings,
        )
        # Wrap the join keys in a struct to make the join null-safe.
        previous_values = existing_report.select(
            F.struct(*_ROW_KEY).alias("key"), F.col("value").alias("previous_value")
        )
        updated_report = (
            report.withColumn("key", F.struct(*_ROW_KEY))
            .join(previous_values, "key", "left")
            .drop("key")
        )
        self.table.replace(updated_report.withColumn("publication", F.lit(publication)))


def report_store_upsert(
    spark: SparkSession,
    root: str,
    *,
    cutoff: str = "2024-05-09 12:00:00",
    store_path: str | None = None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Publish the trip report as of ``cutoff``, then overwrite only the scenarios with late-arriving trips."""
    trips = ModelOutputs(spark, root, settings=settings).trips()
    store = TripReportStore(
        spark, store_path or new_checkpoint_path(spark, "report-store"), settings
    )
    is_before_cutoff = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    store.publish(1, trips.filter(is_before_cutoff), is_new=is_before_cutoff)
    store.publish(2, trips, is_new=~is_before_cutoff)
    return store.table.read()


class ScenarioBatch:
    """Resumable batch job that processes each (scenario, indicator family) work unit once.

    A scenario is marked complete in a family's ledger only after its rows are written. Scenarios missing from
    the ledger are reprocessed, overwriting any partial output from an interrupted run.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        folder: str,
        settings: ReportSettings = DEFAULTS,
    ):
        self.spark = spark
        self.root = root
        self.settings = settings
        schema = ", ".join(
            [
                "scenario string",
                *(f"`{name}` string" for name in REPORT_HEADERS.values()),
                "Value double",
            ]
        )
        self.reports = {
            family: ScenarioTable(spark, f"{folder}/{family}/report", schema)
            for family in FAMILIES
        }
        self.ledgers = {
            family: UpsertTable(
                spark, f"{folder}/{family}/ledger", "scenario string", ["scenario"]
            )
            for family in FAMILIES
        }

    def run(
        self,
        families: Sequence[str] = tuple(FAMILIES),
        max_scenarios: int | None = None,
        wave_size: int = 200,
    ) -> int:
        """Process each family's pending scenarios, up to ``max_scenarios``, and return the number of units completed.

        Each Spark job handles up to ``wave_size`` scenarios, so an interruption loses at most one batch per family.
        """
        scenarios = materialize(self._outputs(None).scenario_names(), "scenarios")
        tasks = (
            partial(self._run_family, family, scenarios, max_scenarios, wave_size)
            for family in families
        )
        return sum(run_concurrently(self.spark, *tasks))

    def summary(self) -> DataFrame:
        """Compute control totals from the stored reports for each completed, non-empty work unit."""
        report_rows, completed_units = (
            union_by_name(
                *(
                    table.read().withColumn("family", F.lit(family))
                    for family, table in tables.items()
                )
            )
            for tables in (self.reports, self.ledgers)
        )
        totals = report_rows.groupBy(*_UNIT_KEY).agg(
            F.expr("count(*) AS report_rows"),
            F.expr("count_if(Value IS NULL) AS null_values"),
            F.expr("count(DISTINCT struct(Boundaries, Region)) AS regions"),
            F.expr("coalesce(sum(Value), 0) AS value_sum"),
        )
        return totals.join(completed_units, _UNIT_KEY, "left_semi")

    def _run_family(
        self,
        family: str,
        scenarios: DataFrame,
        max_scenarios: int | None,
        wave_size: int,
    ) -> int:
        pending = scenarios.join(
            self.ledgers[family].read(), "scenario", "left_anti"
        ).orderBy("scenario")
        scenario_names = (row.scenario for row in pending.toLocalIterator())
        completed_count = 0
        for batch in batched(islice(scenario_names, max_scenarios), wave_size):
            report = FAMILIES[family](self._outputs(batch), self.settings)
            self.reports[family].replace(
                report.withColumnsRenamed({**REPORT_HEADERS, "value": "Value"})
            )
            self.ledgers[family].upsert(
                scenarios.filter(F.col("scenario").isin(*batch))
            )
            completed_count += len(batch)
            _log.info(
                "Finished %s for %d scenarios in this run", family, completed_count
            )
        return completed_count

    def _outputs(self, scenarios: Sequence[str] | None) -> ModelOutputs:
        return ModelOutputs(self.spark, self.root, scenarios, self.settings)


def resumable_scenario_batch(
    spark: SparkSession,
    root: str,
    *,
    trial_scenarios: int = 1,
    folder: str | None = None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Write each family's report for all scenarios, resuming from the state in ``folder``, and return control totals.

    A smoke test first runs demographics for up to ``trial_scenarios`` scenarios to verify that inputs are readable
    and outputs are writable. A second run then resumes from the ledgers and processes the remaining work.
    """
    folder = folder or new_checkpoint_path(spark, "scenario-batch")
    ScenarioBatch(spark, root, folder, settings).run(["demographics"], trial_scenarios)
    resumed_batch = ScenarioBatch(spark, root, folder, settings)
    resumed_batch.run()
    return resumed_batch.summary()
