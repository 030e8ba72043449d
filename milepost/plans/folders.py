"""Jobs that validate and convert a root directory of scenario folders before reporting."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.report import union_by_name
from milepost.session import run_concurrently
from milepost.settings import DEFAULTS, ReportSettings
from milepost.sources.folders import ScenarioFolders
from milepost.sources.outputs import ModelOutputs
from milepost.sources.sinks import write_table
from milepost.sources.storage import StoragePath
from milepost.workspace import new_checkpoint_path


def folder_inventory(
    spark: SparkSession,
    root: str,
    *,
    scenarios: Sequence[str] = (),
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """List the files in all scenario folders with every validation error, whereas a report fails on the first."""
    return ScenarioFolders(StoragePath(spark, root), scenarios or None).inventory(
        settings
    )


def convert_folders(
    spark: SparkSession,
    root: str,
    *,
    scenarios: Sequence[str] = (),
    table_folder: str | None = None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Convert scenario folders to Parquet tables and return the row count per scenario and table.

    With the map files alongside the tables, the output folder can serve as the root for all other jobs, so the
    source files are parsed only once. Every file is validated before any table is written, and a rerun overwrites
    the tables.
    """
    outputs = ModelOutputs(spark, root, scenarios or None, settings)
    readers = {
        "joined_trips": outputs.trips,
        "synthetic_persons": outputs.persons,
        "synthetic_households": outputs.households,
        "link_volumes": outputs.volumes,
        "link_times": outputs.times,
        "link_passengers": outputs.passengers,
    }
    # Read the links first so that the other readers can reuse the folder listing.
    tables = {
        "link_table": outputs.links(),
        **dict(zip(readers, run_concurrently(spark, *readers.values()))),
    }
    output_folder = table_folder or new_checkpoint_path(spark, "tables")
    writers = (
        partial(write_table, df, f"{output_folder}/{name}.parquet", replace=True)
        for name, df in tables.items()
    )
    written_tables = zip(tables, run_concurrently(spark, *writers))
    combined = union_by_name(
        *(
            df.select("scenario", F.lit(name).alias("table_name"))
            for name, df in written_tables
        )
    )
    return combined.groupBy("scenario", "table_name").agg(
        F.count("*").alias("row_count")
    )
