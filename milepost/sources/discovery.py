"""Distributed file discovery on any file system that Spark supports.

Only the root folder is listed on the driver. Spark tasks list its entries recursively, and the result is a DataFrame.
The number of Spark calls therefore does not grow with the number of scenarios, and files are only opened in tasks.
"""

from collections.abc import Callable
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame

from milepost.functions.sql import literal, is_in_sql
from milepost.sources.storage import StoragePath

_FILES_SCHEMA = (
    "path string, names array<string>, size_bytes bigint, modified timestamp"
)
_LINES_SCHEMA = "path string, split bigint, place bigint, line string"

# Scans are pruned by exact path for up to this many files, and by file name beyond that.
_MAX_PATHS = 1000


class FileTree:
    """Recursive file listing of a folder's top-level entries that match ``name_filter``.

    Top-level entries may have any name. Below them, Spark skips empty files and names that start with ``_`` or
    ``.``, since writers use these as marker files.
    """

    def __init__(self, root: StoragePath, name_filter: Callable[[str], bool] = bool):
        self.root = root
        self._wanted = name_filter
        self._scans: dict[str | None, DataFrame] = {}
        self._listing = Lock()

    def files(self) -> DataFrame:
        """List each file's ``path`` URI, ``names`` (path segments below the root), ``size_bytes`` and ``modified``."""
        if not self._entries:
            return self.root.spark.createDataFrame([], _FILES_SCHEMA).limit(0)
        uri_path_sql = "regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?/', '')"
        # A plus sign is literal in a URI, so escape it to stop url_decode from turning it into a space.
        segments_sql = f"split(url_decode(replace({uri_path_sql}, '+', '%2B')), '/')"
        return self._load("binaryFile").selectExpr(
            "_metadata.file_path AS path",
            f"filter({segments_sql}, (name, depth) -> depth >= {self.root.depth()}) AS names",
            "length AS size_bytes",
            "modificationTime AS modified",
        )

    def lines(self, files: DataFrame, separator: str | None = None) -> DataFrame:
        """Read each ``line`` of ``files`` with its ``path``. May include other files with a similar ``file_name``.

        Large files are split across tasks. ``split`` is the start offset of the line's file split, and ``place``
        increases monotonically within a split. Without a ``separator``, lines end at LF, CR or CRLF.
        """
        if not self._entries:
            return self.root.spark.createDataFrame([], _LINES_SCHEMA).limit(0)
        with self._listing:
            if separator not in self._scans:
                self._scans[separator] = self._load(
                    "text", **({"lineSep": separator} if separator else {})
                )
        scan = self._scans[separator].filter(
            _build_path_filter(files, "_metadata.file_path")
        )
        position_exprs = [
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS place",
        ]
        return scan.selectExpr(
            "_metadata.file_path AS path", *position_exprs, "value AS line"
        )

    @cached_property
    def _entries(self) -> list[str]:
        return list(filter(self._wanted, self.root.names(hidden=True)))

    def _load(self, source: str, **options: str) -> DataFrame:
        reader = self.root.spark.read.format(source).options(
            recursiveFileLookup=True, **options
        )
        return self.root.load(reader, self._entries)


def _build_path_filter(files: DataFrame, path_column: str) -> str:
    """Build a predicate on ``path_column`` that matches all ``files``. Spark applies it before opening any file."""
    paths = [row.path for row in files.select("path").take(_MAX_PATHS + 1)]
    if len(paths) <= _MAX_PATHS:
        return is_in_sql(path_column, paths)
    prefixes = (
        files.selectExpr(r"'/' || regexp_extract(file_name, '^[\\w.-]*', 0)")
        .distinct()
        .collect()
    )
    return " OR ".join(
        f"contains({path_column}, {literal(prefix)})" for (prefix,) in prefixes
    )
