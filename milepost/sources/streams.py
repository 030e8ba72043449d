"""Read model outputs as Parquet file streams with explicit schemas."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.sources import schemas
from milepost.sources.csv_files import InputError
from milepost.sources.schemas import Layout
from milepost.sources.storage import StoragePath

_FILES_PER_BATCH = 1000

_PROFILE_STREAM_LAYOUT = schemas.PROFILE_TABLE.plus(received_at="timestamp_ntz")
STREAM_LAYOUTS = {
    "joined_trips": schemas.trip_layout().plus(
        scenario="string", received_at="timestamp_ntz"
    ),
    "link_volumes": _PROFILE_STREAM_LAYOUT,
    "link_times": _PROFILE_STREAM_LAYOUT,
    "link_passengers": _PROFILE_STREAM_LAYOUT,
    "scenario_files": schemas.DELIVERIES,
}


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = _FILES_PER_BATCH,
    *,
    origin: bool = False,
) -> DataFrame:
    """Stream a table from a folder or its partitions, reading at most ``files_per_batch`` files per micro-batch.

    If ``origin`` is set, add an ``origin`` column with a hash of each row's source file path and row index.
    """
    layout = STREAM_LAYOUTS[table_name]
    reader = spark.readStream.schema(layout.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    extra_cols = (
        [F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("origin")]
        if origin
        else []
    )
    return reader.parquet(folder).select(*layout.types, *extra_cols)


def replay_table(
    spark: SparkSession,
    root: str,
    table_name: str,
    query_folder: str,
    num_batches: int = 3,
    *,
    origin: bool = False,
) -> DataFrame:
    """Replay a stored table in roughly ``num_batches`` or more micro-batches to backfill a streaming query.

    A restart picks up newly added rows. A folder of files is streamed in place. Spark cannot detect changes within
    a file, so a single-file table is copied into ``query_folder`` and streamed from there.
    """
    source = StoragePath(spark, f"{root}/{table_name}.parquet")
    if not source.exists():
        raise InputError(f"Missing table: {source}")
    if not source.is_folder():
        source = _append_missing_rows(
            StoragePath(spark, f"{query_folder}/input/{table_name}"),
            source,
            STREAM_LAYOUTS[table_name],
            num_batches,
        )
    num_files = len(_read_parquet(source, STREAM_LAYOUTS[table_name]).inputFiles())
    return read_table_stream(
        spark,
        str(source),
        table_name,
        min(math.ceil(num_files / num_batches) or 1, _FILES_PER_BATCH),
        origin=origin,
    )


def _append_missing_rows(
    target: StoragePath, source: StoragePath, layout: Layout, num_batches: int
) -> StoragePath:
    """Append the ``source`` rows missing from ``target``, whether new or left over from an interrupted run."""
    pending_df = _read_parquet(source, layout)
    is_resumed = bool(target.names())
    if is_resumed:
        if not _read_parquet(target, layout).exceptAll(pending_df).isEmpty():
            raise InputError(
                f"{source} has lost or changed rows that were already streamed; start in a new folder"
            )
        pending_df = pending_df.exceptAll(_read_parquet(target, layout))
    if (num_rows := pending_df.count()) or not is_resumed:
        writer = pending_df.write.option(
            "maxRecordsPerFile", math.ceil(num_rows / num_batches)
        )
        writer.parquet(str(target / f"load={len(target.names())}"))
    return target


def _read_parquet(path: StoragePath, layout: Layout) -> DataFrame:
    return path.spark.read.schema(layout.ddl).parquet(str(path)).select(*layout.types)
