"""Select documents similar to a target corpus by importance resampling on hashed n-grams (Xie et al. 2023).

Web text contains many duplicate lines, so texts are split on newlines and each distinct line is hashed once. Its
features are counted once per occurrence, and its weight is joined back to the documents that contain it. N-grams that
span a newline are computed separately from the words at line boundaries and added per document.

Frequent lines are aggregated map-side before the shuffle, and salted when their weights are joined back.
Only one count per bucket is collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    text_chunk_slices,
)
from milepost.llm.hashed_ngrams import NgramHashing
from milepost.llm.ranking import with_ranks
from milepost.llm.tables import (
    DOCUMENT_KEYS,
    document_keys,
    pack_other_columns,
    store,
    stored,
    sanitize_text,
    join_findings,
)
from milepost.operators.skew import detect_hot_keys_from_counts, salted_join

# Weights and scores are fixed-point integers (thousandths of a nat), so sums do not depend on summation order.
UNITS_PER_NAT = 1000

_METRIC_COLUMNS = ["n_words", "n_features", "weight"]
_BYTES_AT_ONCE = 1 << 19


def importance_weights(
    docs: DataFrame, target: DataFrame, hashing: NgramHashing = NgramHashing()
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the text's log-likelihood ratio of ``target`` to ``docs``.

    The weight is the sum of ``bucket_log_ratios`` over all the text's features, including duplicates. Only the ``text``
    column of ``target`` is read, and it may be of any size or empty. Null and empty texts have no features and a weight
    of 0, long texts are not truncated, and duplicate rows are kept and counted individually. All other columns are
    preserved, and empty input gives empty output.
    """
    return join_findings(docs, _weights_by_document(docs, target, hashing))


def bucket_log_ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Compute each bucket's target-to-raw log probability ratio from add-one smoothed feature counts, rounded down."""
    ratios = (
        (target + 1.0)
        * float(raw.sum() + len(raw))
        / ((raw + 1.0) * float(target.sum() + len(target)))
    )
    return np.array([math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios])


def resample(
    weighted_docs: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Sample ``percent`` (rounded down) of the documents with at least ``min_words``, by weight, without replacement.

    Adds ``score``, the ``weight`` plus Gumbel noise that depends only on ``seed`` and ``doc_id``, and ``rank``, the
    1-based position in the sample, which is null for unsampled rows. The highest scores are selected, with ties broken
    by the smaller id. A null id gets the same noise as an empty id and loses ties; duplicate rows get consecutive
    ranks. All other columns are preserved, and empty input gives empty output.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    scored = weighted_docs.select(
        pack_other_columns(weighted_docs, "score", "rank"),
        "doc_id",
        (F.col("weight") + _gumbel_noise(seed)).alias("score"),
        (F.col("n_words") >= min_words).alias("eligible"),
        F.monotonically_increasing_id().alias("number"),
    )
    scored = store(scored, "scores")
    eligible = scored.filter("eligible").select("score", "doc_id", "number")
    ranked = with_ranks(
        eligible, [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("number")], "rank"
    )
    sampled = ranked.filter(F.col("rank") <= percent * eligible.count() // 100).select(
        "number", "rank"
    )
    return scored.join(sampled, "number", "left").select("row.*", "score", "rank")


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-UNITS_PER_NAT * F.ln(-F.ln(uniform)))


@stored
def distinct_lines(docs: DataFrame, hashing: NgramHashing) -> DataFrame:
    """Return ``digest``, ``occurrences``, ``n_words`` and packed ``features`` for each distinct non-empty line."""

    @F.arrow_udf("n_words long, features binary")
    def hash_lines(lines: pa.Array) -> pa.Array:
        chunks = (
            hashing.of_texts(lines[chunk])
            for chunk in text_chunk_slices(lines, _BYTES_AT_ONCE)
        )
        columns = (
            [word_counts, binary_array(buckets, offsets)]
            for buckets, offsets, word_counts in chunks
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(arrays, ["n_words", "features"])
                for arrays in columns
            ]
        )

    lines = docs.select(F.explode_outer(_lines()).alias("line")).filter(
        "line IS NOT NULL"
    )
    counts = lines.groupBy("line").agg(F.count("*").alias("occurrences"))
    hashed = counts.select(
        _digest(F.col("line")).alias("digest"),
        "occurrences",
        hash_lines("line").alias("hashed"),
    )
    return hashed.select("digest", "occurrences", "hashed.*")


@stored
def _outlines(docs: DataFrame, hashing: NgramHashing) -> DataFrame:
    """Return each document's line ``digests`` and the packed ``features`` that span a newline."""

    @F.arrow_udf("binary")
    def hash_across_lines(texts: pa.Array) -> pa.Array:
        chunks = (
            hashing.across_lines(texts[chunk])
            for chunk in text_chunk_slices(texts, _BYTES_AT_ONCE)
        )
        return pa.concat_arrays([binary_array(*chunk) for chunk in chunks])

    digests = F.transform(_lines(), _digest)
    return docs.select(
        *document_keys(),
        digests.alias("digests"),
        hash_across_lines(sanitize_text()).alias("features"),
    )


def _lines() -> Column:
    return F.array_remove(F.split(sanitize_text(), "\n"), "")


def _digest(line: Column) -> Column:
    return F.unhex(F.substring(F.sha2(line, 256), 1, 32))


@stored
def _weights_by_document(
    docs: DataFrame, target: DataFrame, hashing: NgramHashing
) -> DataFrame:
    examples = target.select(F.lit(0).alias("doc_id"), "text")
    target_counts = _bucket_counts(
        distinct_lines(examples, hashing), _outlines(examples, hashing), hashing
    )
    lines = distinct_lines(docs, hashing)
    summaries = _outlines(docs, hashing)
    log_ratios = bucket_log_ratios(
        _bucket_counts(lines, summaries, hashing), target_counts
    )

    @F.arrow_udf("long")
    def sum_log_ratios(features: pa.Array) -> pa.Array:
        buckets, offsets = _unpack_features(features, hashing)
        return pa.array(np.diff(sizes_to_offsets(log_ratios.take(buckets))[offsets]))

    metrics = [
        F.expr(f"length(features) DIV {hashing.dtype.itemsize} AS n_features"),
        sum_log_ratios("features").alias("weight"),
    ]
    doc_lines = summaries.select(*DOCUMENT_KEYS, F.explode("digests").alias("digest"))
    hot_keys = detect_hot_keys_from_counts(lines, ["digest"], F.col("occurrences"))
    per_line = salted_join(
        doc_lines,
        lines.select("digest", "n_words", *metrics),
        ["digest"],
        hot_left=hot_keys,
    )
    cross_line = summaries.select(
        *DOCUMENT_KEYS, F.lit(0).alias("n_words"), *metrics, F.lit(1).alias("copies")
    )
    # Duplicate rows share their keys and inflate the sums, so divide by the number of copies.
    totals = (
        F.expr(f"sum({name}) DIV sum(copies) AS {name}") for name in _METRIC_COLUMNS
    )
    return (
        per_line.unionByName(cross_line, allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEYS)
        .agg(*totals)
    )


def _bucket_counts(
    lines: DataFrame, summaries: DataFrame, hashing: NgramHashing
) -> np.ndarray:
    features = lines.select("features", "occurrences").union(
        summaries.selectExpr("features", "1L")
    )
    partial_counts = features.mapInArrow(
        partial(_count_partition_features, hashing), "bucket long, count long"
    )
    totals = partial_counts.groupBy("bucket").sum("count").toArrow()
    counts = np.zeros(hashing.buckets, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _count_partition_features(
    hashing: NgramHashing, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(hashing.buckets, np.int64)
    for batch in batches:
        buckets, offsets = _unpack_features(batch["features"], hashing)
        np.add.at(
            counts,
            buckets,
            np.repeat(batch["occurrences"].to_numpy(), np.diff(offsets)),
        )
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _unpack_features(
    features: pa.Array, hashing: NgramHashing
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(features)
    return data.view(hashing.dtype), offsets // hashing.dtype.itemsize
