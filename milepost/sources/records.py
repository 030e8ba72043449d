"""Parse multiline CSV records from files that are split across tasks.

A task that starts mid-file cannot know whether it starts inside a quoted field. Lines are therefore grouped into
*chunks*, and each chunk's final quote state is computed for both initial states: outside and inside quotes. A prefix
scan over these two bits per chunk resolves each chunk's actual initial state. Chunks are then split into records
locally, and only the fragments of records that cross a chunk boundary are shuffled.

Quoting follows Python's ``csv`` module: a quote opens a quoted field only at the start of the field, so a stray one,
as in ``5" pipe``, is a literal character.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.sql import literal
from milepost.operators.skew import join_lookup
from milepost.workspace import materialize

CHUNK_BYTES = "spark.milepost.csvChunkBytes"

_CHUNK_KEY = ["path", "split", "place"]

_OPEN_QUOTE_PATTERN = r'(?<![^,\r\n])"(?:[^"]++|"")*+'
_ENDS_OUTSIDE_QUOTES_PATTERN = (
    rf'\A(?:[^"]++|{_OPEN_QUOTE_PATTERN}"|(?<=[^,\r\n])")*+\z'
)
_RECORD_PATTERN = rf'(?:[^"\r\n]++|{_OPEN_QUOTE_PATTERN}"?+|")++'


class Records(NamedTuple):
    """Parsed ``rows`` (``path``, ``position``, ``record``) and the ``path`` of each file with an ``unclosed`` quote."""

    rows: DataFrame
    unclosed: DataFrame


def parse_multiline_records(lines_df: DataFrame, files_df: DataFrame) -> Records:
    """Parse the non-empty records of the files in ``files_df``, given ``FileTree.lines`` split on line feeds only.

    Line breaks of any kind are preserved inside quotes. Sorting by ``position`` restores the order within a file.
    If a file ends inside quotes, its last record is dropped rather than reassembled, because it may be huge.
    """
    selected_df = join_lookup(
        _group_lines_into_chunks(lines_df),
        files_df.selectExpr("path", "true AS wanted"),
        ["path"],
    ).filter("wanted")
    # Prepend a quote so that a chunk starting inside quotes can be parsed like any other.
    text_by_state = {
        "from_outside": F.col("text"),
        "from_inside": F.concat(F.lit('"'), "text"),
    }
    transitions_df = selected_df.drop("wanted").withColumns(
        {
            state: ~text.rlike(_ENDS_OUTSIDE_QUOTES_PATTERN)
            for state, text in text_by_state.items()
        }
    )
    chunks_df = materialize(transitions_df, "csv-chunks")
    quote_states_df = materialize(
        _compute_quote_states(chunks_df.drop("text")).filter(
            "starts_inside OR ends_inside"
        ),
        "csv-borders",
    )
    unclosed_df = quote_states_df.filter("ends_inside AND is_last").select("path")
    split_expr = f"regexp_extract_all(if(starts_inside, '\"' || text, text), {literal(_RECORD_PATTERN)}, 0) AS pieces"
    split_chunks_df = (
        join_lookup(chunks_df, quote_states_df, _CHUNK_KEY)
        .fillna(False)
        .selectExpr("*", split_expr)
    )
    complete_expr = "slice(pieces, 1 + int(starts_inside), greatest(size(pieces) - int(starts_inside) - int(ends_inside), 0))"
    complete_df = split_chunks_df.selectExpr(
        *_CHUNK_KEY, f"posexplode_outer({complete_expr}) AS (nth, record)"
    ).filter("record IS NOT NULL")
    records_df = complete_df.select(
        "path", F.struct("split", "place", "nth").alias("position"), "record"
    )
    return Records(
        records_df.unionByName(
            materialize(
                _merge_cross_chunk_records(split_chunks_df), "csv-border-records"
            )
        ),
        unclosed_df,
    )


def _group_lines_into_chunks(lines_df: DataFrame) -> DataFrame:
    """Concatenate a split's consecutive lines, with line feeds, into ``text`` keyed by the first line's ``place``."""
    chunk_bytes = int(lines_df.sparkSession.conf.get(CHUNK_BYTES, str(1 << 19)))

    def build_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            offset_buckets = (
                np.cumsum(pc.binary_length(batch["line"]), dtype=np.int64)
                // chunk_bytes
            )
            keys = np.array(
                [
                    batch["path"].dictionary_encode().indices,
                    batch["split"],
                    offset_buckets,
                ]
            )
            chunk_starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
            chunk_lines = pa.ListArray.from_arrays(
                np.append(chunk_starts, len(batch)), batch["line"].cast(pa.binary())
            )
            yield batch.drop_columns("line").take(chunk_starts).append_column(
                "text", pc.binary_join(chunk_lines, b"")
            )

    terminated_lines_df = lines_df.selectExpr(
        *_CHUNK_KEY, r"binary(line || '\n') AS line"
    )
    chunks_df = terminated_lines_df.mapInArrow(
        build_chunks, "path string, split bigint, place bigint, text binary"
    )
    return chunks_df.withColumn("text", F.col("text").cast("string"))


def _compute_quote_states(chunks_df: DataFrame) -> DataFrame:
    """Use a prefix scan to flag if each chunk ``starts_inside`` or ``ends_inside`` quotes, or ``is_last`` in its file.

    A chunk preserves the quote state, toggles it, or resets it to a fixed value. The state after a chunk is therefore
    the value set by the most recent reset, flipped once for each toggle since.
    """
    file_window = Window.partitionBy("path").orderBy("split", "place")
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_reset = F.last(
        F.expr("if(from_outside = from_inside, from_outside != swapped, NULL)"),
        ignorenulls=True,
    )
    return (
        chunks_df.withColumn(
            "swapped",
            F.expr("count_if(from_outside AND NOT from_inside)").over(running_window)
            % 2
            == 1,
        )
        .withColumn(
            "ends_inside",
            F.coalesce(last_reset.over(running_window), F.lit(False))
            != F.col("swapped"),
        )
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(file_window)
        )
        .select(
            *_CHUNK_KEY,
            "starts_inside",
            "ends_inside",
            F.isnull(F.lead("place").over(file_window)).alias("is_last"),
        )
    )


def _merge_cross_chunk_records(split_chunks_df: DataFrame) -> DataFrame:
    """Reassemble records that start in the last of a chunk's ``pieces`` and continue into subsequent chunks."""
    spans_chunk = "starts_inside AND ends_inside AND size(pieces) = 1"
    fragments_df = split_chunks_df.filter("starts_inside OR ends_inside").selectExpr(
        *_CHUNK_KEY,
        f"""stack(2,
            -1, if(starts_inside, substring(pieces[0], 2), NULL), NOT ({spans_chunk}),
            size(pieces), if(ends_inside AND NOT ({spans_chunk}), element_at(pieces, -1), NULL), false
        ) AS (nth, fragment, closes)""",
    )
    positioned_df = fragments_df.filter("fragment IS NOT NULL").withColumn(
        "position", F.struct("split", "place", "nth")
    )
    file_window = Window.partitionBy("path").orderBy("position")
    numbered_df = positioned_df.withColumn(
        "number", F.expr("count_if(nth >= 0)").over(file_window)
    )
    counted_df = numbered_df.withColumn(
        "closed", F.count_if("closes").over(Window.partitionBy("path"))
    )
    complete_df = counted_df.filter("number <= closed")
    record_col = F.expr(
        "array_join(sort_array(collect_list(struct(position, fragment))).fragment, '') AS record"
    )
    return (
        complete_df.groupBy("path", "number")
        .agg(F.min("position").alias("position"), record_col)
        .drop("number")
    )
