"""Test that the posting-list audit matches applying the filters in every order."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milepost.llm import jobs, jobs_sql, postings
from milepost.llm.filter_audit import (
    audit_filters,
    build_posting_lists,
    with_text_metrics,
)
from tests.llm.support import (
    collect_and_check_rows,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_matches_sql, collect_tuples

_IDS = st.sets(st.integers(0, 60)) | st.builds(
    range, st.integers(0, 50), st.integers(0, 3000), st.integers(1, 9)
)


@settings(deadline=None, max_examples=200)
@given(st.lists(_IDS, min_size=2, max_size=5))
def test_galloping_merges_match_set_operations(id_sets):
    first, *others = posting_lists = [
        np.array(sorted(ids), np.int64) for ids in id_sets
    ]
    assert (
        postings.search_sorted(first, others[0]).tolist()
        == np.searchsorted(others[0], first).tolist()
    )
    assert postings.union(posting_lists).tolist() == sorted(set().union(*id_sets))
    assert postings.difference(first, *others).tolist() == sorted(
        set(id_sets[0]).difference(*id_sets[1:])
    )


def assert_job_matches_sql(spark, root):
    actual = jobs.filter_interactions(spark, root)
    assert_matches_sql(
        actual, root, jobs_sql.FILTER_INTERACTIONS, ["documents", "labels"]
    )


def test_job_matches_reference_sql(spark, sample_root):
    assert_job_matches_sql(spark, sample_root)


@pytest.mark.usefixtures("tiny_tasks")
def test_job_handles_edge_cases_duplicates_and_threshold_values(spark, tmp_path):
    boundary_texts = [
        "a a",
        "a a a",
        "ABC" + "é" * 97,
        "ABC" + "é" * 96,
        "5 $",
        *(generate_text(n, n) for n in (199, 200)),
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(boundary_texts + [generate_text(250, "copied")] * 30, 100),
    ]
    langs = [[None, "", "en", "fr"][i % 4] for i in range(len(rows))]
    ids, texts = zip(*rows)
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, "lang": langs}),
        tmp_path / "documents.parquet",
    )
    labels = {
        "doc_id": [1, 5, 5, None, 110, 999],
        "quality": [1, 0, 1, 1, None, 1],
        "toxic": [None, 1, 1, 1, 1, 0],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    assert_job_matches_sql(spark, str(tmp_path))


def test_audit_with_small_id_ranges_matches_brute_force(spark, small_batches):
    divisors = {"halves": 2, "thirds": 3, "fourths": 4}
    doc_ids = range(1, 3001)
    docs = spark.range(1, 3001, numPartitions=3).selectExpr(
        "id", "id % 100 = 0 AS part", "1 AS meets"
    )
    failures = {
        name: F.when(F.col("id") % divisor == 0, True)
        for name, divisor in divisors.items()
    }
    expected_steps, shapley = [], Counter()
    for part in (False, True):
        part_ids = {doc_id for doc_id in doc_ids if (doc_id % 100 == 0) == part}
        failing = {
            name: {doc_id for doc_id in part_ids if doc_id % divisor == 0}
            for name, divisor in divisors.items()
        }
        for order in permutations(divisors):
            remaining = part_ids
            for step, name in enumerate(order, 1):
                removed, redundant, remaining = (
                    remaining & failing[name],
                    failing[name] - remaining,
                    remaining - failing[name],
                )
                unique = failing[name].difference(
                    *(failing[other] for other in order if other != name)
                )
                counts = map(
                    len,
                    [
                        remaining,
                        removed,
                        redundant,
                        unique,
                        [doc_id for doc_id in removed if doc_id < 500],
                    ],
                )
                expected_steps.append(
                    (str(part).lower(), ">".join(order), step, *counts, name)
                )
                shapley[str(part).lower(), name] += len(removed)
    actual = audit_filters(
        docs, failures, F.col("part"), {"small.lost": F.col("id") < 500}, range_ids=16
    )
    assert sorted(collect_tuples(actual)) == sorted(
        (*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in expected_steps
    )
    posting_lists = build_posting_lists(docs, [F.lit(True)], F.lit("one part"), 16)
    assert max(len(row.lists[0]) for row in posting_lists.collect()) == 16


def test_text_metrics_for_edge_case_rows(spark):
    rows = edge_case_rows()
    docs = documents(spark, edge_case_rows())
    for row in collect_and_check_rows(
        with_text_metrics(
            docs.withColumns({"original": docs.text, "is_copy": docs.text})
        ),
        rows,
    ):
        text = row["original"] or ""
        words = re.findall(r"[^\x20\x09-\x0d]+", text)
        assert (row["n_words"], row["n_distinct_words"]) == (
            len(words),
            len(set(words)),
        )
        assert (row["n_capitals"], row["n_code_points"]) == (
            len(re.findall("[A-Z]", text)),
            len(text),
        )
        assert row["is_copy"] == (row["doc_id"] == 2)


def test_empty_input_returns_empty_result(spark):
    metrics_df = with_text_metrics(documents(spark, []))
    assert audit_filters(metrics_df, {"A": F.col("is_copy")}, F.lit(None)).isEmpty()
