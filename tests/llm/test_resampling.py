"""Weights computed from deduplicated lines match a reference that enumerates every n-gram of every text."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milepost.llm import jobs
from milepost.llm.hashed_ngrams import NgramHashing
from milepost.llm.ranking import with_ranks
from milepost.llm.resampling import distinct_lines, importance_weights, resample
from milepost.session import session_settings
from tests.llm.support import (
    collect_and_check_rows,
    documents,
    edge_case_rows,
    generate_text,
    read_table_rows,
    read_texts_by_id,
)
from tests.support import collect_tuples

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def reference_tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_features(text, num_buckets=10_000, max_n=3):
    words = reference_tokenize(text)
    ngrams = (
        words[i : i + n]
        for i in range(len(words))
        for n in range(1, max_n + 1)
        if i + n <= len(words)
    )
    return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]


def reference_resample(rows, targets, percent):
    """Return a Counter of the expected ``COLUMNS`` tuples for the (doc_id, text) rows."""
    features = [reference_features(text) for _, text in rows]
    raw_counts = Counter(bucket for doc_features in features for bucket in doc_features)
    target_counts = Counter(
        bucket for text in targets for bucket in reference_features(text)
    )
    raw_total = raw_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    results = []
    for (doc_id, _), doc_features in zip(rows, features):
        id_hash = int(
            hashlib.sha256(
                f"42:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(map(log_ratios.get, doc_features))
        noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        results.append([doc_id, len(doc_features), weight, weight + noise, None])
    eligible = [
        result
        for result, (_, text) in zip(results, rows)
        if len(reference_tokenize(text)) >= 20
    ]
    eligible.sort(key=lambda result: (-result[3], result[0] is None, result[0]))
    for rank, result in enumerate(eligible[: percent * len(eligible) // 100], 1):
        result[4] = rank
    return Counter(map(tuple, results))


def assert_matches_reference(spark, rows, targets, percent):
    weighted_df = importance_weights(
        documents(spark, rows), documents(spark, [(None, text) for text in targets])
    )
    sampled_df = resample(weighted_df.withColumn("own_rank", F.col("rank")), percent)
    actual = collect_and_check_rows(
        sampled_df.withColumnsRenamed({"rank": "place", "own_rank": "rank"}), rows
    )
    assert Counter(
        (*map(row.get, COLUMNS[:-1]), row["place"]) for row in actual
    ) == reference_resample(rows, targets, percent)


def test_job_matches_reference(spark, sample_root):
    targets = [row["text"] for row in read_table_rows(sample_root, "benchmark")]
    result_df = jobs.benchmark_like_sample(spark, sample_root)
    assert result_df.dtypes == [(name, "bigint") for name in COLUMNS]
    assert Counter(collect_tuples(result_df)) == reference_resample(
        list(read_texts_by_id(sample_root).items()), targets, 5
    )


_PIECES = st.sampled_from(
    ["\n", "\n", "\r\n", " ", ", ", "_", "a", "Zq", "7", "É", "😀", "w" * 63, "x" * 200]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(_PIECES, max_size=40).map("".join), min_size=1, max_size=4),
    st.integers(1, 4),
)
def test_per_line_and_cross_line_features_add_up_to_full_text_features(texts, max_n):
    hashing = NgramHashing(100_003, max_n)
    buckets, offsets, n_words = hashing.of_texts(pa.array(texts))
    cross_line_buckets, cross_line_offsets = hashing.across_lines(pa.array(texts))
    by_text = zip(
        texts,
        np.split(buckets, offsets[1:]),
        np.split(cross_line_buckets, cross_line_offsets[1:]),
        n_words,
    )
    for text, text_features, cross_line_features, word_count in by_text:
        assert (text_features.tolist(), word_count) == (
            reference_features(text, 100_003, max_n),
            len(reference_tokenize(text)),
        )
        line_features = [
            bucket
            for line in text.split("\n")
            for bucket in reference_features(line, 100_003, max_n)
        ]
        assert sorted([*line_features, *cross_line_features]) == sorted(text_features)


def test_edge_case_rows(spark, small_batches):
    rows = [
        *edge_case_rows(),
        (7, "\n\none\n\n--\ntwo\nthree\n"),
        (8, "y" * 100_000),
        (9, "a\n" * 20),
        (10, "a " * 19),
    ]
    assert_matches_reference(
        spark, rows, [None, "", generate_text(60, "twice"), "one two\nthree"], 70
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_hot_line_is_hashed_once_and_counted_per_occurrence(spark, caplog):
    rows = [
        (
            doc_id,
            f"All rights reserved\n{generate_text(25, doc_id % 70)}\nAll rights reserved",
        )
        for doc_id in range(100)
    ]
    lines_df = distinct_lines(documents(spark, rows), NgramHashing())
    assert Counter(row.occurrences for row in lines_df.collect()) == {
        200: 1,
        2: 30,
        1: 40,
    }
    with caplog.at_level("INFO", "milepost"):
        assert_matches_reference(spark, rows, [generate_text(25, 3)], 10)
    assert "hot values of digest" in caplog.text


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    weighted_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "20 AS n_words", "id % 2 * 1099 AS weight"
    )
    sample_counts = Counter(
        row.weight
        for row in resample(weighted_df, 2).filter("rank IS NOT NULL").collect()
    )
    assert (
        sample_counts.total() == 800
        and 2.5 < sample_counts[1099] / sample_counts[0] < 3.5
    )


def test_score_ties_are_broken_by_ascending_id(spark):
    weighted_df = spark.sql(
        "SELECT explode(array(4, NULL, -1, 3)) AS doc_id, 20 AS n_words, 0L AS weight"
    )
    tied_df = resample(weighted_df).withColumn("weight", -F.col("score"))
    assert {row.doc_id: row.rank for row in resample(tied_df, 75).collect()} == {
        -1: 1,
        3: 2,
        4: 3,
        None: None,
    }


def test_ranks_are_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_ranks(
            spark.range(5000).selectExpr("id * 7919 % 5000 AS _piece"),
            [F.desc("_piece")],
            "rank",
        )
    assert sorted(collect_tuples(ranked_df)) == [
        (value, 5000 - value) for value in range(5000)
    ]


def test_empty_tables(spark):
    assert_matches_reference(spark, [], ["some target"], 5)
    assert_matches_reference(spark, [(1, generate_text(30, 1))], [], 100)
