"""Overlap analysis for the filters of a cleaning pipeline: what each filter removes under every possible ordering.

Documents are assigned ids, and each part of the corpus keeps one sorted posting list of failing ids per filter. A
filter removes its own list minus the union of the earlier lists, which depends only on the set of earlier filters.
Tasks therefore merge the lists of one id range for every such set, Spark sums the counts, and only those totals are
expanded to all permutations. A posting list is bounded by its id range, regardless of the size of the part.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.llm import postings
from milepost.llm.tables import pack_other_columns, store, text_bytes, sanitize_text
from milepost.operators.skew import detect_hot_keys_from_counts, salted_join

# Bounds the size of the broadcast permutation table: seven filters produce 35,280 rows per part.
MAX_FILTERS = 7

_REPORT_COLUMNS = [
    "part",
    "filter_order",
    "step",
    "kept",
    "removed",
    "redundant",
    "unique_fails",
]


def with_text_metrics(docs: DataFrame, symbol_pattern: str = "[#$%&*|]") -> DataFrame:
    """Replace ``text`` with the metrics used by common quality filters.

    Adds ``n_words`` and ``n_distinct_words`` (split on ASCII whitespace, case-sensitive), ``n_capitals`` (A to Z),
    ``n_code_points``, ``has_symbol`` (matches ``symbol_pattern``) and ``is_copy`` (a smaller ``doc_id`` has the same
    text). Null texts are treated as empty, and long texts are not truncated. Rows tied on the minimum id are not
    duplicates, and a row with a null id is neither a duplicate nor an original. Other columns pass through regardless
    of name, and empty input gives empty output.
    """
    metrics = {
        "n_words": F.size("words").cast("long"),
        "n_distinct_words": F.size(F.array_distinct("words")).cast("long"),
        "n_capitals": F.regexp_count("text", F.lit("[A-Z]")).cast("long"),
        "n_code_points": F.length("text").cast("long"),
        "has_symbol": F.col("text").rlike(symbol_pattern),
    }
    texts = docs.select(
        pack_other_columns(docs, "text", "is_copy", *metrics),
        "doc_id",
        F.unhex(F.sha2(text_bytes(), 256)).alias("digest"),
        sanitize_text().alias("text"),
    )
    tokenized = texts.withColumn(
        "words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]++"), 0)
    )
    with_metrics = store(
        tokenized.withColumns(metrics).drop("text", "words"), "measures"
    )
    groups = with_metrics.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    groups = store(groups.filter("copies > 1"), "originals")
    joined = salted_join(
        with_metrics,
        groups,
        ["digest"],
        "left",
        detect_hot_keys_from_counts(groups, ["digest"], F.col("copies")),
    )
    return joined.select(
        "row.*", *metrics, F.expr("coalesce(doc_id > original, false) AS is_copy")
    )


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    loss_conditions: Mapping[str, Column] | None = None,
    range_ids: int = 1 << 16,
) -> DataFrame:
    """Return these document counts per ``part``, ``filter_order`` and 1-based ``step``, including zero counts:

    - ``kept`` after the step and ``removed`` by its ``filter``;
    - ``redundant``: fail this filter but were removed earlier;
    - ``unique_fails``: fail only this filter;
    - one column per entry in ``loss_conditions``: removed by this step despite matching the condition;
    - ``shapley``: the filter's removals summed over all orderings. Divide by the number of orderings to get its
      Shapley value.

    ``filters`` maps each filter name to the condition under which it removes a row. ``filter_order`` concatenates the
    names, separated by ``>`` unless all are single characters. Null conditions count as false, a null part becomes the
    empty string, and duplicate rows are counted individually. The input may have any schema, and empty input gives
    empty output. ``range_ids`` limits the length of a posting list and affects only the query plan.
    """
    loss_conditions = loss_conditions or {}
    if not 1 <= len(filters) <= MAX_FILTERS or not 1 <= range_ids < 2**31:
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters, and ranges whose size is a positive int"
        )
    posting_lists = build_posting_lists(
        docs, [*filters.values(), *loss_conditions.values()], part, range_ids
    )
    loss_cols = [f"lost_{i}" for i in range(len(loss_conditions))]
    count_cols = ["kept", "removed", "redundant", *loss_cols]
    schema = ", ".join(
        [
            "part string, earlier long, current long",
            *(f"{name} long" for name in count_cols),
        ]
    )
    partial_counts = posting_lists.mapInArrow(
        partial(_merge_posting_lists, len(filters), range_ids, count_cols), schema
    )
    totals = partial_counts.groupBy("part", "earlier", "current").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    steps = totals.join(
        F.broadcast(_build_filter_permutations(docs.sparkSession, list(filters))),
        ["earlier", "current"],
    )
    # A filter removes the fewest rows when it runs last, and those are exactly the rows that fail no other filter.
    filter_window = Window.partitionBy("part", "current")
    filter_stats = {
        "unique_fails": F.min("removed").over(filter_window),
        "shapley": F.sum("removed").over(filter_window),
    }
    aliased_losses = (
        F.col(column).alias(name) for column, name in zip(loss_cols, loss_conditions)
    )
    return steps.withColumns(filter_stats).select(
        *_REPORT_COLUMNS, *aliased_losses, "shapley", "filter"
    )


def build_posting_lists(
    docs: DataFrame, conditions: Sequence[Column], part: Column, range_ids: int
) -> DataFrame:
    """Return the ``documents`` count and posting ``lists`` (one per condition) for each ``part`` and id ``range``.

    Surrogate ids are generated because the input's own ids may be null, duplicated or sparse, and are materialized
    before the shuffle. Posting lists store them as offsets from the start of the range.
    """
    outcomes = docs.select(
        sanitize_text(part.cast("string")).alias("part"),
        F.array(*conditions).alias("meets"),
        F.monotonically_increasing_id().alias("id"),
    )
    offset = (F.col("id") % range_ids).cast("int")
    posting_lists = (
        F.sort_array(F.collect_list(F.when(F.col("meets")[i], offset)))
        for i in range(len(conditions))
    )
    by_range = store(outcomes, "outcomes").groupBy(
        "part", F.expr(f"id DIV {range_ids} AS range")
    )
    return by_range.agg(
        F.count("*").alias("documents"), F.array(*posting_lists).alias("lists")
    )


def _build_filter_permutations(spark: SparkSession, names: list[str]) -> DataFrame:
    """Build one row per permutation step, with the ``current`` filter index and a bitmask of ``earlier`` filters."""
    separator = "" if all(len(name) == 1 for name in names) else ">"
    steps = [
        {
            "filter_order": separator.join(names[i] for i in order),
            "step": position + 1,
            "filter": names[current],
            "current": current,
            "earlier": sum(1 << i for i in order[:position]),
        }
        for order in permutations(range(len(names)))
        for position, current in enumerate(order)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(steps)).withColumn(
        "step", F.col("step").cast("int")
    )


def _merge_posting_lists(
    n_filters: int, range_ids: int, counts: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``counts`` columns for each part in a batch, for every set of earlier filters and possible next filter."""
    for batch in filter(len, batches):
        parts = batch["part"].dictionary_encode()
        count_ids = partial(_count_by_part, parts, range_ids)
        posting_lists = _concat_posting_lists(batch["lists"], range_ids)
        failure_lists, loss_lists = posting_lists[:n_filters], posting_lists[n_filters:]
        n_docs = np.bincount(parts.indices, batch["documents"]).astype(np.int64)
        results = []
        for earlier_mask in range(2**n_filters - 1):
            already_removed = postings.union(
                [ids for i, ids in enumerate(failure_lists) if earlier_mask >> i & 1]
            )
            for current in (i for i in range(n_filters) if not earlier_mask >> i & 1):
                removed = postings.difference(failure_lists[current], already_removed)
                n_removed = count_ids(removed)
                n_lost = (
                    count_ids(removed[postings.isin_sorted(removed, ids)])
                    for ids in loss_lists
                )
                row = [
                    n_docs - count_ids(already_removed) - n_removed,
                    n_removed,
                    count_ids(failure_lists[current]) - n_removed,
                    *n_lost,
                ]
                results.append(
                    np.broadcast_arrays(
                        np.arange(len(n_docs)), earlier_mask, current, *row
                    )
                )
        part_indices, *columns = np.hstack(results)
        yield pa.record_batch(
            [parts.dictionary.take(part_indices), *columns],
            ["part", "earlier", "current", *counts],
        )


def _concat_posting_lists(posting_lists: pa.Array, range_ids: int) -> list[np.ndarray]:
    """Concatenate a batch into one posting list per condition, offsetting each row's ids into a separate range."""
    n_conditions = len(posting_lists[0])
    flattened = posting_lists.flatten()
    row_indices, condition_indices = np.divmod(
        np.repeat(np.arange(len(flattened)), flattened.value_lengths()), n_conditions
    )
    ids = row_indices * range_ids + flattened.flatten().to_numpy()
    return [ids[condition_indices == i] for i in range(n_conditions)]


def _count_by_part(
    parts: pa.DictionaryArray, range_ids: int, ids: np.ndarray
) -> np.ndarray:
    return np.bincount(
        parts.indices.to_numpy()[ids // range_ids], minlength=len(parts.dictionary)
    )
