"""What the corpus operators share on the Spark side: stored steps, and joining findings back to documents."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.sql import quoted
from milepost.operators.skew import HotKeys, detect_hot_keys, salted_join
from milepost.session import session_settings
from milepost.workspace import materialize, materialize_result

# Together they name a document even where ids are null or repeated. Rows that share both have the same text.
DOCUMENT_KEYS = ["doc_key", "text_key"]

CODEC = "zstd"

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark drop each action's shuffle files as it ends, so that the steps of a job do not add up on disk."""
    return session_settings(spark, _SHUFFLE_CLEANUP_CONF)


def use_small_batches(spark: SparkSession) -> None:
    """Send text to Python 2 MB at a time, unless the session sets a size. Spark's default lets workers grow large."""
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, str(2 << 20))


def store(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared checkpoint folder and read them back, so that no lost executor undoes them."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows, label, CODEC)


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a step, whose first argument is a DataFrame, store its result and remove all else that it stored."""

    @wraps(step)
    def storing(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with shuffle_cleanup(spark := rows.sparkSession):
            return materialize_result(
                spark,
                step.__name__.strip("_"),
                lambda: step(rows, *args, **kwargs),
                CODEC,
            )

    return storing


def sanitize_text(text: Column | str = "text") -> Column:
    """A text that Python can read: empty for null, with U+FFFD for bytes that are not UTF-8."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def text_bytes(text: Column | str = "text") -> Column:
    """The bytes of a text, none for null."""
    return F.coalesce(text, F.lit("")).cast("binary")


def document_keys() -> list[Column]:
    """The ``DOCUMENT_KEYS`` of a row with a ``doc_id`` and a ``text``."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_key"),
        F.xxhash64(F.coalesce("text", F.lit("")), F.isnull("doc_id")).alias("text_key"),
    ]


def unique_column_name(rows: DataFrame, wish: str) -> str:
    """A column name that ``rows`` does not have in any letter case."""
    taken = {name.lower() for name in rows.columns}
    while wish in taken:
        wish += "_"
    return wish


def pack_other_columns(rows: DataFrame, *left_out: str) -> Column:
    """All columns but those named, as one struct ``row`` in which their names can clash with nothing."""
    return F.struct(*map(quoted, rows.drop(*left_out).columns)).alias("row")


def with_keys(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents with their keys, and the names under which the keys clash with no other column."""
    names = {key: unique_column_name(docs, key) for key in DOCUMENT_KEYS}
    return docs.withColumns(dict(zip(names.values(), document_keys()))), names


def find_hot_documents(
    keyed: DataFrame, keys: Sequence[str] = tuple(DOCUMENT_KEYS)
) -> HotKeys | None:
    """The rows that repeat so often, id and text alike, that a join on their ``keys`` has to spread them.

    The ids alone mostly show that there are none, and then no text is read.
    """
    return detect_hot_keys(keyed, keys) if detect_hot_keys(keyed, keys[:1]) else None


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Add the columns of ``findings``, which has at most one row per ``DOCUMENT_KEYS``; null where it has none."""
    keyed, names = with_keys(
        docs.drop(*(name for name in findings.columns if name not in DOCUMENT_KEYS))
    )
    keys = list(names.values())
    return salted_join(
        keyed,
        findings.withColumnsRenamed(names),
        keys,
        "left",
        find_hot_documents(keyed, keys),
    ).drop(*keys)
