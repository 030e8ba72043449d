"""The pruned top-k inner product search matches a brute-force search."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import jobs, jobs_sql
from milepost.llm.norm_buckets import BlockSearch, Vectors
from milepost.llm.search import quantize, top_inner_products
from tests.support import assert_matches_sql, collect_tuples


def brute_force_top_k(queries, candidates, k):
    """Return each query's top k as (query_id, rank, vec_id, score), given rows of (id, integer vector)."""
    results = []
    for query_id, query in queries:
        products = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        clamped = (
            (max(-(2**63), min(score, 2**63 - 1)), vec_id)
            for score, vec_id in products
            if vec_id != query_id
        )
        ranked = sorted((-score, vec_id) for score, vec_id in clamped)
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def run_search(queries, candidates, k):
    query_vectors, candidate_vectors = (
        Vectors(*map(np.array, zip(*rows))) for rows in (queries, candidates)
    )
    search = BlockSearch(
        query_vectors,
        k,
        np.zeros(len(queries), bool),
        *np.zeros((2, len(queries)), np.int64),
    )
    search.search(candidate_vectors)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(queries, candidates, k)
    ]
    assert (
        list(zip(query_vectors.ids[search.rows], search.ids, search.scores)) == expected
    )
    return search


def clustered(count, seed, spread=0.4):
    """Generate (id, vector) rows clustered around a few directions, with log-normal norms (sigma = ``spread``)."""
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(12, 8))[rng.integers(12, size=count)] + rng.normal(
        0, 0.1, (count, 8)
    )
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    vectors = (
        np.floor(100 * directions * rng.lognormal(0, spread, (count, 1)))
        .astype(int)
        .tolist()
    )
    return list(zip(rng.permutation(count).tolist(), vectors))


def test_job_matches_reference_sql(spark, sample_root):
    result_df = jobs.best_matching_vectors(spark, sample_root)
    assert_matches_sql(
        result_df, sample_root, jobs_sql.BEST_MATCHING_VECTORS, ["embeddings"]
    )


def test_most_buckets_are_skipped_when_norms_vary():
    rows = clustered(4000, seed=0)
    visits = run_search(rows[:60], rows, k=15).visits
    assert visits["skipped"] > visits.total() / 2


def test_norm_and_coordinate_pruning_both_run_without_losing_matches():
    rows = clustered(4000, seed=0, spread=0)
    visits = run_search(rows[:60], rows, k=15).visits
    assert min(visits["length"], visits["coordinates"]) > 60


@settings(deadline=None, max_examples=150)
@given(
    st.integers(0, 2**32),
    st.integers(1, 4),
    st.sampled_from([1, 3, 50, 2**27, 2**40]),
    st.integers(1, 40),
)
def test_search_is_exact_with_ties_zeros_negative_scores_and_large_components(
    seed, dim, max_value, k
):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-max_value * (seed % 2), max_value + 1, (150, dim)).tolist()
    rows = list(zip(rng.integers(-60, 60, 150).tolist(), vectors))
    run_search([*rows[:8], (0, [-1] * dim), (1, [0] * dim)], rows, k)


def test_small_blocks_match_brute_force_with_many_duplicate_vectors(
    spark, small_batches
):
    rows = clustered(600, seed=1)
    rows = [
        (vec_id, rows[0][1] if vec_id % 3 == 0 else vector) for vec_id, vector in rows
    ]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<int>")
    result_df = top_inner_products(
        df.filter("vec_id % 10 = 0"), df, 7, block_queries=16, run_vectors=5
    )
    assert sorted(collect_tuples(result_df)) == sorted(
        brute_force_top_k([row for row in rows if row[0] % 10 == 0], rows, 7)
    )


def test_edge_case_vectors_and_column_name_collisions(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [1.0, -math.inf]),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [
        (5, []),
        (6, [0.0, -0.0]),
        (7, [-0.001, 0.5]),
        (7, [-0.001, 0.5]),
        (8, [1.0] * 3000),
        (-9, [1e15, 2.0]),
    ]
    df = spark.createDataFrame(
        invalid_rows + valid_rows, "vec_id long, embedding array<double>"
    )
    df = df.withColumn("embedding", quantize("embedding", 64))
    df = df.selectExpr(
        "*",
        *(
            f"'mine' AS {name}"
            for name in ("rank", "score", "length", "query", "vector")
        ),
    )
    quantized = [
        (vec_id, [math.floor(64 * component) for component in vector])
        for vec_id, vector in valid_rows
    ]
    assert Counter(collect_tuples(top_inner_products(df, df, 20))) == Counter(
        brute_force_top_k(quantized, quantized, 20)
    )
    assert top_inner_products(df.limit(0), df, 3).isEmpty()
    assert top_inner_products(df, df.limit(0), 3).isEmpty()


def test_vectors_must_be_integers(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    with pytest.raises(ValueError, match="quantize"):
        top_inner_products(df, df, 1)
