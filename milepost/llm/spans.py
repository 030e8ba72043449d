"""Utilities for text spans reported by scanners: arrays of ``start``, exclusive ``end`` (code points) and ``kind``."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from milepost.llm.tables import sanitize_text

SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}


def scan_text(
    text: Column | str,
    scan_fn: Callable[[str], Iterable[tuple]],
    fields: pa.StructType,
    prefilter: str,
) -> Column:
    """Return an array of ``scan_fn`` results per text. The ``prefilter`` regex must match every text with results."""

    @F.arrow_udf(from_arrow_type(pa.list_(fields)))
    def scan_batch(texts: pa.Array) -> pa.Array:
        mask = pc.match_substring_regex(texts, prefilter).to_pylist()
        return pa.array(
            (
                list(scan_fn(value.as_py())) if hit else []
                for value, hit in zip(texts, mask)
            ),
            pa.list_(fields),
        )

    return scan_batch(sanitize_text(text))


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by their start, then by the order of ``kinds``, then by their end."""

    def with_sort_key(span: Column) -> Column:
        kind_order = F.array_position(F.lit(list(kinds)), span.kind)
        return F.struct(
            span.start.alias("start"),
            kind_order.alias("kind"),
            span.end.alias("end"),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace spans, sorted by start, with their kind, e.g. ``[EMAIL]``. Overlaps are merged; null text stays null."""

    def mask_spans(original: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += [original[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, original[cursor:]])

    return F.when(
        F.isnotnull(text),
        apply_span_edits(sanitize_text(text), spans, mask_spans, pa.string()),
    )


def apply_span_edits[T](
    text: Column,
    spans: Column | str,
    edit_fn: Callable[[T, list[dict]], T],
    dtype: pa.DataType,
) -> Column:
    """Apply ``edit_fn`` to each text and its spans. Texts without spans are unchanged and never leave the JVM."""

    @F.arrow_udf(from_arrow_type(dtype))
    def edit_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        not_null = texts.is_valid()
        results = pa.array(
            map(
                edit_fn,
                texts.filter(not_null).to_pylist(),
                span_lists.filter(not_null).to_pylist(),
            ),
            dtype,
        )
        return pc.replace_with_mask(texts.cast(dtype), not_null, results)

    return F.coalesce(edit_batch(F.when(F.size(spans) > 0, text), spans), text)
