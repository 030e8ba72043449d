"""Directory listings, marker files and renames on any file system that Spark supports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# Path lists are passed to and from the JVM as one delimited string to avoid a Py4J call per element.
_PATH_DELIMITER = "\0\0"


class StoragePath:
    """A file or folder, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self.location.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.location

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def names(self, hidden: bool = False) -> list[str]:
        """Return this folder's entry names, sorted. Set ``hidden`` to include those that Spark treats as hidden."""
        if not self.is_folder():
            return []
        paths = self.spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        joined_paths = self.spark._jvm.scala.Predef.genericWrapArray(paths).mkString(
            _PATH_DELIMITER
        )
        names = (
            path.rpartition("/")[2]
            for path in joined_paths.split(_PATH_DELIMITER)
            if path
        )
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def load(self, reader: DataFrameReader, names: Iterable[str]) -> DataFrame:
        """Read the named entries of this folder with globbing disabled. Scales to very large numbers of entries."""
        joined_paths = _PATH_DELIMITER.join(
            f"{self.location.rstrip('/')}/{name}" for name in names
        )
        jvm_paths = self.spark._jvm.java.util.regex.Pattern.compile(
            _PATH_DELIMITER
        ).split(joined_paths)
        return DataFrame(
            reader.option("__globPaths__", False)._jreader.load(jvm_paths), self.spark
        )

    def beside(self, template: str) -> "StoragePath":
        """Return a sibling path, named by formatting ``template`` with this path's name."""
        qualified_path = self._files.makeQualified(self._path)
        return StoragePath(
            self.spark, qualified_path.getParent().toString()
        ) / template.format(qualified_path.getName())

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def depth(self) -> int:
        """Return the number of path components from the file system root."""
        return self._files.makeQualified(self._path).depth()

    def touch(self) -> None:
        """Create an empty file at this path, failing if it already exists."""
        self._files.create(self._path, False).close()

    def move_to(self, target: "StoragePath") -> None:
        """Rename this file to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"Cannot move {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on folders owned by the workspace."""
        self._files.delete(self._path, True)
