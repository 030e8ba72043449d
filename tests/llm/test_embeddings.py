"""Test that LSH-based embedding clustering matches a brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from milepost.llm import embeddings, jobs
from milepost.llm.embeddings import StableHash, link_similar_vectors
from tests.llm.support import collect_by_id, min_component_ids, read_table_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_components(rows):
    """Return (vec_id, n_links, component_id) for each row by comparing all pairs."""
    unit_vectors = {
        index: np.array(vector) / math.hypot(*vector)
        for index, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    candidates = (
        (i, j) for i, j in combinations(unit_vectors, 2) if rows[i][2] == rows[j][2]
    )
    edges = [
        (i, j)
        for i, j in candidates
        if len(unit_vectors[i]) == len(unit_vectors[j])
        and unit_vectors[i] @ unit_vectors[j] >= 0.98
    ]
    ids = [row[0] for row in rows]
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (ids[index], degrees[index], component_id)
        for index, component_id in enumerate(min_component_ids(ids, edges))
    ]


def assert_matches_brute_force(spark, rows, **options):
    df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "'mine' AS digest", "'mine' AS n_links"
    )
    actual = (
        link_similar_vectors(df, **options)
        .filter("digest = 'mine'")
        .select("vec_id", "n_links", "component_id")
    )
    assert Counter(map(tuple, actual.collect())) == Counter(
        brute_force_components(rows)
    )


def test_job_matches_brute_force(spark, sample_root):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_table_rows(sample_root, "embeddings")
    ]
    actual = collect_by_id(jobs.near_duplicate_embeddings(spark, sample_root), "vec_id")
    expected = {
        vec_id: (n_links, component_id, vec_id == component_id)
        for vec_id, n_links, component_id in brute_force_components(rows)
    }
    assert {vec_id: tuple(row.values()) for vec_id, row in actual.items()} == expected


def test_clusters_chains_and_duplicates_are_counted_exactly_across_tiles(
    spark, small_batches
):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=32) + rng.normal(scale=0.13, size=(150, 32))
    chain = [[math.cos(step / 6), math.sin(step / 6), *[0] * 30] for step in range(15)]
    vectors = np.vstack(
        [cluster, cluster[:20], 1e200 * cluster[:3], chain, rng.normal(size=(100, 32))]
    ).tolist()
    assert_matches_brute_force(
        spark,
        [(1000 - n, vector, int(n % 9 == 0)) for n, vector in enumerate(vectors)],
        block_vectors=16,
    )


def test_shuffle_size_scales_linearly_with_dense_cluster_size(spark, monkeypatch):
    original_tiles = embeddings._tiles
    shuffle_counts = []

    def tiles_spy(*args):
        shuffle_counts.append((tiles := original_tiles(*args)).count())
        return tiles

    monkeypatch.setattr(embeddings, "_tiles", tiles_spy)
    for size in (2000, 8000):
        rng = np.random.default_rng(2)
        # The first 40 vectors lie at the edge of the cluster, where only some pairs meet the similarity threshold.
        noise_scales = np.where(np.arange(size) < 40, 0.2, 0.04)[:, None]
        vectors = rng.normal(size=32) + noise_scales * rng.normal(size=(size, 32))
        df = spark.createDataFrame(
            [(n, vector, 1) for n, vector in enumerate(vectors.tolist())], VECTOR_SCHEMA
        )
        actual = collect_by_id(
            link_similar_vectors(df).select("vec_id", "n_links"), "vec_id"
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        assert [actual[n]["n_links"] for n in range(size)] == [
            (unit_vectors @ unit >= 0.98).sum() - 1 for unit in unit_vectors
        ]
    assert shuffle_counts[1] < 5.5 * shuffle_counts[0]


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0, 0, 0], 1),
        (2, [49.0, 9, 3, 3], 1),
        (3, [1.0, 0, 0, 0], 2),
        (4, [49.0, 9, 3, 3.000001], 2),
    ]
    df = spark.createDataFrame(
        [(n, list(map(float, vector)), label) for n, vector, label in rows],
        VECTOR_SCHEMA,
    )
    assert {row.vec_id: row.n_links for row in link_similar_vectors(df).collect()} == {
        1: 1,
        2: 1,
        3: 0,
        4: 0,
    }


@pytest.mark.usefixtures("tiny_tasks")
def test_skew_join_preserves_input_columns_with_conflicting_names(spark):
    columns = ["_matched", "_copies", "_left_salt", "_hot_hash", "_hot_pieces"]
    df = spark.createDataFrame([(n, [1.0, 2.0], 1) for n in range(40)], VECTOR_SCHEMA)
    actual = link_similar_vectors(
        df.selectExpr("*", *(f"'mine' AS {name}" for name in columns))
    )
    assert Counter(map(tuple, actual.select("n_links", *columns).collect())) == {
        (39, *["mine"] * 5): 40
    }


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)] + [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (None, [2.0, 4.1], 1),
        (31, [1.0, 2.0, 0.0], 1),
    ]
    assert_matches_brute_force(
        spark,
        [*rows, (32, [1.0, 2.0, -0.0], 1), (33, [1.0, 2.0], 2), (None, [-1.0, 2.0], 1)],
    )


@pytest.mark.parametrize("vectors", [10**3, 10**6, 10**10])
def test_recall_at_threshold_holds_for_any_table_size(vectors):
    rng = np.random.default_rng(1)
    base, orthogonal = np.linalg.qr(rng.normal(size=(2000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    lsh = StableHash.tuned(vectors, 0.98, 0.9999)
    similar = 0.98 * base + math.sqrt(1 - 0.98**2) * orthogonal
    assert (lsh.cells(base) == lsh.cells(similar)).any(axis=1).mean() >= 0.998
    assert (lsh.cells(base) == lsh.cells(orthogonal)).mean() <= 3 / vectors + 1e-5


def test_empty_input_returns_empty_result(spark):
    assert link_similar_vectors(spark.createDataFrame([], VECTOR_SCHEMA)).isEmpty()
