"""Discover and read CSV files in place from any number of scenario folders.

A file may be compressed, as in ``joined_trips.csv.gz``, or be a folder of part files that each have their own header.
"""

from collections.abc import Sequence
from functools import cached_property
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.sql import inline_rows, literal, is_in_sql
from milepost.settings import DEFAULTS, ReportSettings
from milepost.sources import schemas
from milepost.sources.csv_files import CsvFiles, InputError, raise_on_invalid_rows
from milepost.sources.discovery import FileTree
from milepost.sources.schemas import Layout
from milepost.sources.storage import StoragePath
from milepost.workspace import materialize

_FILE_KEY = ["scenario", "file_name"]

# File extensions of the compression formats that Spark reads.
_COMPRESSION_SUFFIX_PATTERN = r"\.(gz|bz2|zst)$"


class ScenarioFolders:
    """Reader for the folders directly under ``root``: the given ``scenarios``, or all that contain a model output file.

    The file listing is materialized once, in the workspace active on first use, even if several threads read tables
    concurrently. Empty files are treated as missing.
    """

    def __init__(self, root: StoragePath, scenarios: Sequence[str] | None = None):
        self.root = root
        self._chosen = None if scenarios is None else list(dict.fromkeys(scenarios))
        self._tree = FileTree(
            root,
            (
                _is_scenario_candidate
                if scenarios is None
                else set(scenarios).__contains__
            ),
        )
        self._listing = Lock()

    @property
    def files(self) -> DataFrame:
        """One row per model output file or part file, with its ``scenario``, ``file_name`` and location."""
        with self._listing:
            return self._files

    @cached_property
    def _files(self) -> DataFrame:
        if nested := [scenario for scenario in self._chosen or () if "/" in scenario]:
            raise InputError(
                f"The scenario folder {nested[0]} must lie directly under the root"
            )
        files_df = _list_csv_files(self._tree, depth=1)
        is_model_file = f"{is_in_sql('file_name', schemas.TABLE_FILES)} OR file_name RLIKE {literal(schemas.PROFILE_FILE_PATTERN)}"
        return materialize(
            files_df.filter(is_model_file).hint("rebalance"), "scenario-files"
        )

    def scenarios(self) -> DataFrame:
        """Return one row per ``scenario``."""
        if self._chosen is None:
            return self.files.select("scenario").distinct()
        return self.root.spark.createDataFrame(
            pa.table({"scenario": pa.array(self._chosen, pa.string())})
        )

    def read(
        self,
        table_name: str,
        file_names: Sequence[str] | str,
        layout: Layout,
        settings: ReportSettings = DEFAULTS,
    ) -> DataFrame:
        """Read a table from CSV, adding ``scenario`` and ``file_name`` columns.

        Every scenario must have all the ``file_names``. A single string is treated as a file name prefix instead.
        """
        if isinstance(file_names, str):
            files_df = self.files.filter(F.col("file_name").startswith(file_names))
            file_stats_df = _aggregate_by_file(files_df)
        else:
            files_df = self.files.filter(is_in_sql("file_name", file_names))
            file_name_col = F.explode(F.lit(list(file_names)).cast("array<string>"))
            file_stats_df = (
                self.scenarios()
                .withColumn("file_name", file_name_col)
                .join(_aggregate_by_file(files_df), _FILE_KEY, "left")
            )
        error_expr = "if(editions IS NULL, 'Missing file', 'More than one compressed or plain edition of') AS fault"
        errors_df = file_stats_df.filter("NOT editions <=> 1").selectExpr(
            *_FILE_KEY, error_expr, f"{literal(str(self.root))} AS root"
        )
        raise_on_invalid_rows(errors_df, "{fault}: {root}/{scenario}/{file_name}")
        if files_df.isEmpty():
            raise InputError(
                f"{self.root} has neither {table_name}.parquet nor a scenario folder with that data"
            )
        return CsvFiles(self._tree, files_df).read(layout, settings).drop("position")

    def inventory(self, settings: ReportSettings = DEFAULTS) -> DataFrame:
        """List each scenario's existing and required files, with any problems that would prevent reading them.

        ``status`` is the first match among ``missing``, ``ambiguous`` (more than one compressed or plain variant),
        ``unclosed_quote``, ``bad_header`` (a part file has ``missing_columns``) and ``ok``.
        """
        layouts = schemas.required_file_layouts(settings)
        required_cols = F.lit(schemas.profile_layout().required)
        for name in schemas.TABLE_FILES:
            required_cols = F.when(
                F.col("file_name") == name, F.lit(layouts[name].required)
            ).otherwise(required_cols)
        parts_df = CsvFiles(self._tree, self.files).described.withColumn(
            "absent", F.array_except(required_cols, "columns")
        )
        file_stats_df = _aggregate_by_file(
            parts_df,
            "count(*) AS parts",
            "sum(size_bytes) AS size_bytes",
            "max(modified) AS modified",
            "size(collect_set(xxhash64(columns))) AS column_orders",
            "array_join(sort_array(array_distinct(flatten(collect_set(absent)))), ', ') AS missing_columns",
            "bool_or(spans_lines) AS spans_lines",
            "bool_or(unclosed) AS unclosed",
        )
        status = (
            F.when(F.isnull("editions"), "missing")
            .when(F.col("editions") > 1, "ambiguous")
            .when(F.col("unclosed"), "unclosed_quote")
            .when(F.col("missing_columns") != "", "bad_header")
            .otherwise("ok")
        )
        expected_df = self.scenarios().selectExpr(
            "scenario", inline_rows({"file_name": literal(name)} for name in layouts)
        )
        detail_cols = file_stats_df.drop(*_FILE_KEY, "editions", "unclosed").columns
        return expected_df.join(file_stats_df, _FILE_KEY, "full").select(
            *_FILE_KEY, status.alias("status"), *detail_cols
        )


def read_shared_csv(
    root: StoragePath,
    file_name: str,
    layout: Layout,
    settings: ReportSettings = DEFAULTS,
    header_expr: str = "heading",
) -> DataFrame:
    """Read a file directly under ``root``, with each record's ``position``. Passes ``header_expr`` to ``CsvFiles``."""
    tree = FileTree(root, lambda name: name == file_name)
    if (files_df := _list_csv_files(tree, depth=0)).isEmpty():
        raise InputError(f"Missing file: {root / file_name}")
    return CsvFiles(tree, files_df, header_expr).read(layout, settings).drop(*_FILE_KEY)


def _is_scenario_candidate(name: str) -> bool:
    return not name.endswith(".parquet")


def _list_csv_files(tree: FileTree, depth: int) -> DataFrame:
    """List the CSV files, or their part files, located ``depth`` folders below the root."""
    files_df = tree.files().filter(
        f"contains(path, '.csv') AND size(names) - {depth} IN (1, 2)"
    )
    return files_df.selectExpr(
        "path",
        "names[0] AS scenario",
        f"get(names, {depth}) AS edition",
        f"regexp_replace(get(names, {depth}), {literal(_COMPRESSION_SUFFIX_PATTERN)}, '') AS file_name",
        f"concat_ws('/', {literal(str(tree.root).rstrip('/'))}, names) AS location",
        "size_bytes",
        "modified",
    )


def _aggregate_by_file(parts_df: DataFrame, *agg_exprs: str) -> DataFrame:
    return parts_df.groupBy(*_FILE_KEY).agg(
        *map(F.expr, ["size(collect_set(edition)) AS editions", *agg_exprs])
    )
