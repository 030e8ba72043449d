"""Plain Parquet tables updated incrementally, by batch or by scenario. Each supports one writer at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.sources.storage import StoragePath


class UpsertTable:
    """A merge-on-read Parquet table with one current row per key, partitioned by ``batch`` number.

    Each batch writes only its own rows. Reads deduplicate by key, keeping the row with the highest ``precedence``
    column values (nulls rank lowest) and breaking ties by the latest batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = StoragePath(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = keys
        self.precedence = precedence

    def read(self, partition_cols: Sequence[str] = ()) -> DataFrame:
        """Return the current rows. Pass a subset of the keys as ``partition_cols`` to avoid a later shuffle on them."""
        if not self.folder.exists():
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self.spark.read.schema(
            StructType(list(self.schema)).add("batch", "long")
        ).parquet(str(self.folder))
        df = df.repartition(*partition_cols) if partition_cols else df
        return self._winners(df, *self.precedence, "batch").drop("batch")

    def has_batch(self, batch_id: int) -> bool:
        return (self.folder / f"batch={batch_id}").exists()

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write ``df`` as batch ``batch_id`` (the next batch by default), unless that batch already exists.

        Spark commits a partition only once it is complete, so a failed batch leaves no partial data to read. Without
        ``precedence``, each batch must contain at most one row per key.
        """
        if batch_id is None:
            batch_id = 1 + max(
                (int(name.removeprefix("batch=")) for name in self.folder.names()),
                default=-1,
            )
        if not self.has_batch(batch_id):
            df = self._winners(df, *self.precedence) if self.precedence else df
            _overwrite_partitions(
                df.hint("rebalance").withColumn("batch", F.lit(batch_id)),
                str(self.folder),
                "batch",
            )

    def _winners(self, df: DataFrame, *order_cols: str) -> DataFrame:
        # Filtering on row_number lets Spark keep only one row per key in each task before the shuffle.
        rank_window = Window.partitionBy(*self.keys).orderBy(*map(F.desc, order_cols))
        return (
            df.withColumn("_place", F.row_number().over(rank_window))
            .filter("_place = 1")
            .drop("_place")
        )


class ScenarioTable:
    """A plain Parquet table partitioned by scenario, so that each scenario can be overwritten independently."""

    # The partition value is readable, unique and valid on any file system, regardless of the scenario name.
    _PARTITION = "regexp_replace(left(scenario, 40), '[^A-Za-z0-9_-]', '_') || '-' || left(sha2(scenario, 256), 16)"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        if not StoragePath(self.spark, self.path).exists():
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self.spark.read.schema(f"{self.schema}, part string")
            .parquet(self.path)
            .drop("part")
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the scenarios present in ``df``, leaving all others unchanged."""
        _overwrite_partitions(
            df.withColumn("part", F.expr(self._PARTITION)).hint("rebalance", "part"),
            self.path,
            "part",
        )


def _overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=partition_col
    )
