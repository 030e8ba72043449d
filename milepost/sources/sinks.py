"""Report and table writers. Each writes a folder of part files in parallel.

Publishing a report overwrites its previous version. No other data is ever overwritten.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter

from milepost.sources.storage import StoragePath

_log = logging.getLogger(__name__)

# Published column headers for the six report keys.
REPORT_HEADERS = {
    "metric_group": "Group",
    "boundaries": "Boundaries",
    "region": "Region",
    "metric": "Metric",
    "time_period": "Time Period",
    "mode": "Mode",
}

# Dashboards expect this value in place of a null key.
NULL_KEY_PLACEHOLDER = "nan"

# Empty marker files for completed and in-progress writes, respectively.
_MARKER, _CLAIM = "_MILEPOST", "_MILEPOST.{}"

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@contextmanager
def writing(
    rows: DataFrame, path: str, *, replace: bool = False
) -> Iterator[DataFrameWriter]:
    """Yield a writer for a new or empty folder. ``replace`` also allows overwriting this library's earlier output.

    An in-progress marker is first created next to the folder, where an overwrite cannot delete it, and is renamed to
    the completion marker on success. A write interrupted at any point can therefore be detected and redone.
    """
    folder = StoragePath(rows.sparkSession, path)
    in_progress_marker = folder.beside(_CLAIM)
    completion_marker = folder / _MARKER
    names = folder.names()
    is_incomplete = (
        in_progress_marker.exists()
        and folder.is_folder()
        and all(name.startswith("part-") for name in names)
    )
    can_overwrite = is_incomplete or (replace and completion_marker.exists())
    if not can_overwrite and (names or folder.exists() and not folder.is_folder()):
        raise FileExistsError(
            f"{path} already holds data that this job may not replace"
        )
    if not in_progress_marker.exists():
        in_progress_marker.touch()
    yield rows.write.mode("overwrite" if can_overwrite else "append").option(
        "path", path
    )
    in_progress_marker.move_to(completion_marker)
    _log.info("Wrote %s", path)


def is_write_complete(folder: StoragePath) -> bool:
    """Return whether the folder holds a completed write from this module and no overwrite has started."""
    return (folder / _MARKER).exists() and not folder.beside(_CLAIM).exists()


def write_table(rows: DataFrame, path: str, *, replace: bool = False) -> DataFrame:
    """Write a Parquet table and read it back."""
    with writing(rows, path, replace=replace) as writer:
        writer.save(format="parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str, *, replace: bool = False) -> DataFrame:
    """Write CSV with a header, quotes escaped by doubling and whitespace preserved, and read it back.

    Nulls are written as empty fields. Empty strings are written as a pair of quotes, which Spark also reads as null.
    """
    with writing(rows, path, replace=replace) as writer:
        writer.save(format="csv", **CSV_DIALECT)
    return rows.sparkSession.read.csv(
        path, schema=rows.schema, multiLine=True, **CSV_DIALECT
    )


def fill_null_keys(report: DataFrame) -> DataFrame:
    """Replace nulls in the report's key columns with the string ``nan``."""
    return report.fillna(NULL_KEY_PLACEHOLDER, list(REPORT_HEADERS))


def write_report_csv(report: DataFrame, path: str) -> DataFrame:
    """Publish a report as CSV for spreadsheets and read it back with its original column names."""
    return write_csv(
        report.withColumnsRenamed(REPORT_HEADERS), path, replace=True
    ).toDF(*report.columns)


def write_report_parquet(report: DataFrame, path: str) -> DataFrame:
    """Publish a report as Parquet for dashboards and read it back with its original column names."""
    return write_table(
        fill_null_keys(report).withColumnsRenamed(REPORT_HEADERS), path, replace=True
    ).toDF(*report.columns)
