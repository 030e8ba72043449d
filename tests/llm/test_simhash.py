"""SimHash groups and connected components match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from milepost.llm import jobs
from milepost.llm.components import EDGE_SCHEMA, connected_components
from milepost.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicates,
)
from milepost.operators.skew import ROWS_PER_TASK_CONF
from milepost.session import session_settings
from tests.llm.support import (
    collect_by_id,
    collect_and_check_rows,
    documents,
    edge_case_rows,
    min_component_ids,
    read_texts_by_id,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def pairs_within_distance(fingerprints, max_distance):
    return [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]


def test_job_matches_brute_force(spark, sample_root):
    texts = read_texts_by_id(sample_root)
    fingerprints = [reference_fingerprint(text) for text in texts.values()]
    components = min_component_ids(list(texts), pairs_within_distance(fingerprints, 4))
    expected = [
        {"fingerprint": f"{value:016x}", "component_id": min_id}
        for value, min_id in zip(fingerprints, components)
    ]
    assert len(set(components)) < len(set(fingerprints))
    assert collect_by_id(jobs.near_duplicate_texts(spark, sample_root)) == dict(
        zip(texts, expected)
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_ball_hashing_components_match_pairwise_hamming_comparison(
    spark, small_batches, distance
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints = sorted(set(fingerprints))
    nodes_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "node long"
    )
    edges = [
        [fingerprints.index(node % 2**64) for node in edge]
        for edge in link_similar_fingerprints(nodes_df, distance).collect()
    ]
    assert min_component_ids(fingerprints, edges) == min_component_ids(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    rows = edge_case_rows()
    docs_df = documents(spark, rows)
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    expected = dict(
        zip(
            rows,
            zip(
                fingerprints,
                min_component_ids(
                    [doc_id for doc_id, _ in rows],
                    pairs_within_distance(fingerprints, 4),
                ),
            ),
        )
    )
    for row in collect_and_check_rows(
        find_near_duplicates(docs_df.withColumn("fingerprint", docs_df.text)), rows
    ):
        assert (row["fingerprint"] % 2**64, row["component_id"]) == expected[
            row["doc_id"], row["text"]
        ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    collect_and_check_rows(
        deduplicated_df,
        [(doc_id, "") for doc_id in (1, 4, 5, 6, 6, None, -(2**62), 2**62 + 1)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_components_are_found_across_many_small_blocks(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(400, n) for n in range(200, 320)]
    edges = chain + star + [(n, n + 1) for n in range(500, 560, 2)]
    with session_settings(spark, {ROWS_PER_TASK_CONF: "60"}):
        labels = dict(
            connected_components(
                spark.createDataFrame(edges, EDGE_SCHEMA).repartition(4)
            ).collect()
        )
    assert (
        all(labels[left] == labels[right] for left, right in edges)
        and len(set(labels.values())) == 32
    )
