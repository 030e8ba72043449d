"""Ingestion jobs that load delivered files into validated, typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators import deliveries, demographics, trips
from milepost.operators.deliveries import FILE_KEY, RECENCY_COLUMNS
from milepost.plans.reports import area_names
from milepost.session import run_concurrently
from milepost.settings import DEFAULTS, ReportSettings
from milepost.sources.outputs import ModelOutputs
from milepost.sources.schemas import DELIVERIES
from milepost.sources.sinks import write_table
from milepost.sources.stores import UpsertTable
from milepost.workspace import new_checkpoint_path


class FileStore:
    """Stores the latest version of each scenario file and a log of all loaded deliveries."""

    def __init__(self, spark: SparkSession, path: str):
        self.files = UpsertTable(
            spark, f"{path}/files", DELIVERIES.ddl, FILE_KEY, RECENCY_COLUMNS
        )
        self.log = UpsertTable(
            spark,
            f"{path}/log",
            "file_id bigint, scenario string, file_name string",
            ["file_id"],
        )

    def load(self, deliveries_df: DataFrame) -> None:
        """Upsert new deliveries. Loads are idempotent and may overlap or arrive out of order.

        The log is written last, so an interrupted load can be retried safely.
        """
        new_deliveries = deliveries_df.join(self.log.read(), "file_id", "left_anti")
        if not new_deliveries.isEmpty():
            self.files.upsert(new_deliveries.select(*DELIVERIES.types))
            self.log.upsert(new_deliveries.select("file_id", *FILE_KEY))

    def inventory(self) -> DataFrame:
        """List each stored file with its delivery count, size and checksum."""
        delivery_counts = (
            self.log.read().groupBy(*FILE_KEY).agg(F.count("*").alias("deliveries"))
        )
        file_metadata = self.files.read().selectExpr(
            *FILE_KEY,
            "file_id",
            "bigint(octet_length(content)) AS size_bytes",
            "sha2(content, 256) AS sha256",
        )
        return file_metadata.join(delivery_counts, FILE_KEY).select(
            *FILE_KEY, "file_id", "deliveries", "size_bytes", "sha256"
        )


def scenario_folder_sync(
    spark: SparkSession,
    root: str,
    *,
    num_batches: int = 2,
    store_path: str | None = None,
) -> DataFrame:
    """Upsert delivered files into the store, keeping the latest version of each, and return its inventory.

    The backlog is split into ``num_batches`` equal time ranges, so an interruption loses at most one batch of work.
    """
    deliveries_df = ModelOutputs(spark, root).deliveries()
    store = FileStore(spark, store_path or new_checkpoint_path(spark, "file-store"))
    epoch_seconds = F.expr("bigint(received_at - TIMESTAMP_NTZ '1970-01-01 00:00:00')")
    min_ts, max_ts = deliveries_df.agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    ).first()
    if min_ts is not None:
        batch_seconds = (max_ts - min_ts) // num_batches + 1
        for start in range(min_ts, min_ts + num_batches * batch_seconds, batch_seconds):
            store.load(
                deliveries_df.filter(
                    epoch_seconds.between(start, start + batch_seconds - 1)
                )
            )
    return store.inventory()


def _load_latest_files(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.get_latest_files(ModelOutputs(spark, root).deliveries())


def scenario_folder_audit(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Check that every delivered scenario has the files and columns required by the reports."""
    return deliveries.audit_folders(_load_latest_files(spark, root), settings)


def read_network_files(
    spark: SparkSession, root: str, *, table_path: str | None = None
) -> DataFrame:
    """Parse the link tables of all delivered scenarios from raw CSV into one typed table."""
    links_df = deliveries.parse_links(_load_latest_files(spark, root))
    return write_table(links_df, table_path or new_checkpoint_path(spark, "links"))


def read_hourly_files(
    spark: SparkSession, root: str, *, table_path: str | None = None
) -> DataFrame:
    """Parse all delivered volume, time and passenger matrices from raw CSV into one typed, long-format table."""
    hourly_df = deliveries.parse_hourly(_load_latest_files(spark, root))
    return write_table(
        hourly_df, table_path or new_checkpoint_path(spark, "link-hours")
    )


def read_trip_files(
    spark: SparkSession, root: str, *, table_path: str | None = None
) -> DataFrame:
    """Parse the trip logs of all delivered scenarios from raw CSV into one typed table, keeping invalid records."""
    trips_df = deliveries.parse_trips(_load_latest_files(spark, root))
    return write_table(trips_df, table_path or new_checkpoint_path(spark, "trips"))


def read_population_files(
    spark: SparkSession, root: str, *, table_path: str | None = None
) -> DataFrame:
    """Parse the persons and households of all delivered scenarios from raw CSV, with integer area codes."""
    population_df = deliveries.parse_population(_load_latest_files(spark, root))
    return write_table(
        population_df, table_path or new_checkpoint_path(spark, "population")
    )


def calibration_run_totals(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute summary totals for each calibration run directly from its raw files."""
    return deliveries.run_totals(_load_latest_files(spark, root), settings)


def prepare_trips(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return valid trips with derived hours, kilometres, period and mode group columns for analysis."""
    return trips.prepare_trips(
        ModelOutputs(spark, root, settings=settings).trips(), settings
    )


def rejected_trips(
    spark: SparkSession,
    root: str,
    *,
    clean_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Split the trip log into clean and quarantine tables, and return the rejected trips with their reasons."""
    valid_df, invalid_df = trips.split_trips_by_validity(
        ModelOutputs(spark, root).trips()
    )
    _, quarantine_df = run_concurrently(
        spark,
        partial(
            write_table,
            valid_df,
            clean_path or new_checkpoint_path(spark, "clean-trips"),
        ),
        partial(
            write_table,
            invalid_df,
            quarantine_path or new_checkpoint_path(spark, "quarantine"),
        ),
    )
    return quarantine_df.selectExpr(
        "scenario",
        "trip_id",
        "person",
        "dep_time",
        "trav_time",
        "if(abs(traveled_distance) < double('Infinity'), traveled_distance, NULL) AS traveled_distance",
        "reason",
    )


def decode_persons(spark: SparkSession, root: str) -> DataFrame:
    """Assign each resident a sequential ID and look up their council and zone names."""
    outputs = ModelOutputs(spark, root)
    return demographics.decode_persons(outputs.persons(), area_names(outputs))


def household_sample(
    spark: SparkSession,
    root: str,
    *,
    downsample_factor: int = 10,
    seed: int = 0,
    folder: str | None = None,
) -> DataFrame:
    """Draw a weighted sample of whole households, stratified by zone, for quick trial reports.

    The sampled households and all their members are written to ``folder`` using the source table names.
    """
    outputs = ModelOutputs(spark, root)
    households = outputs.households()
    persons = outputs.persons()
    folder = folder or new_checkpoint_path(spark, "household-sample")
    sample_df = write_table(
        demographics.draw_household_sample(
            households, persons, downsample_factor, seed
        ),
        f"{folder}/draw.parquet",
    )
    sampled_tables = {
        "synthetic_households": demographics.get_sampled_households(
            households, sample_df
        ),
        "synthetic_persons": demographics.get_sampled_persons(persons, sample_df),
    }
    run_concurrently(
        spark,
        *(
            partial(write_table, df, f"{folder}/{name}.parquet")
            for name, df in sampled_tables.items()
        ),
    )
    return sample_df
