"""Test repeated passage detection against brute-force window counts, and the suffix sort against a naive sort."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import islice

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import jobs
from milepost.llm.repeats import find_repeated_spans, remove_spans
from milepost.llm.suffix_sort import hash_bases, sort_suffixes
from tests.llm.support import (
    collect_by_id,
    collect_and_check_rows,
    documents,
    edge_case_rows,
    generate_text,
    read_texts_by_id,
)


def reference_spans(texts, length):
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + length])
        for data in encoded
        for i in range(len(data) - length + 1)
    )
    spans = {}
    for text, data in zip(texts, encoded):
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[hash(data[i : i + length])] > 1:
                repeat_mask[i : i + length] = b"x" * length
        spans[text] = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", repeat_mask)
        ]
    return spans


def assert_matches_reference(spark, rows, length, **options):
    expected = reference_spans([text for _, text in rows], length)
    for row in collect_and_check_rows(
        find_repeated_spans(documents(spark, rows), length, **options), rows
    ):
        assert row["repeats"] == expected[row["text"]]


def assert_sorted(data, depth, bases=None):
    starts = np.arange(len(data) - depth + 1)
    suffixes, is_repeat = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % 2, depth, bases
    )
    keys = [(start % 2, data[start : start + depth]) for start in suffixes]
    assert sorted(suffixes) == list(starts) and keys == sorted(keys)
    assert list(is_repeat) == [
        False,
        *(prev_key == key for prev_key, key in zip(keys, keys[1:])),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"\0\0\0\0\0"]), min_size=20, max_size=150
    ),
    st.integers(1, 20),
)
def test_suffix_sort_matches_naive_sort(parts, depth):
    assert_sorted(b"".join(parts), depth)


def test_suffix_sort_detects_hash_collision_and_retries():
    # With base 1, substrings that are permutations of each other collide.
    data = bytes(random.Random(0).choices(b"ab", k=600))
    with pytest.raises(ArithmeticError):
        assert_sorted(data, 16, iter([1]))
    assert_sorted(data, 16, iter([1, next(hash_bases())]))


def test_suffix_sort_handles_text_that_always_collides_modulo_power_of_two():
    thue_morse = bytes(b"ab"[i.bit_count() % 2] for i in range(8192))
    assert_sorted(thue_morse, 2049, islice(hash_bases(), 3))


def test_job_matches_brute_force_reference(spark, sample_root):
    texts = read_texts_by_id(sample_root)
    spans = reference_spans(list(texts.values()), 200)
    actual = collect_by_id(jobs.repeated_passages(spark, sample_root))
    assert actual.keys() == texts.keys() and any(spans.values())
    for doc_id, text in texts.items():
        remaining = bytearray(text.encode())
        size = len(text.encode())
        for span in reversed(spans[text]):
            del remaining[span["start"] : span["end"]]
        assert tuple(actual[doc_id].values()) == (
            size,
            size - len(remaining),
            len(spans[text]),
            sha256(remaining).hexdigest(),
        )


def test_edge_case_rows_and_boundary_length_passages_match_reference(
    spark, small_batches
):
    at_threshold, below_threshold, above_threshold = (
        "".join(random.Random(size).choices("abcdefgh", k=size))
        for size in (200, 199, 230)
    )
    texts = [
        f"<{at_threshold}>",
        at_threshold,
        f"({below_threshold})",
        f"[{below_threshold}]",
        f"{above_threshold}|{above_threshold}",
        "z" * 200,
        "y" * 201,
        "pq" * 101,
    ]
    texts += [
        "w" * 300_000,
        "!" + edge_case_rows()[-1][1][124_000:126_000],
        f"{at_threshold}{above_threshold}",
    ]
    assert_matches_reference(spark, edge_case_rows() + list(enumerate(texts, 100)), 200)


def test_splitting_skewed_buckets_does_not_change_result(spark, small_batches):
    passage = generate_text(15, "shared")
    rng = random.Random(1)
    texts = [
        f"{generate_text(8, n)} {passage} {generate_text(8, -n)}" for n in range(1, 120)
    ] + [generate_text(30, "copied")] * 50
    texts += ["".join(rng.choices("ab", [9, 1], k=200)) for _ in range(30)]
    assert_matches_reference(spark, list(enumerate(texts)), 32, bucket_segments=3)


def test_partially_matched_multibyte_character_is_removed_entirely(spark):
    repeats_df = find_repeated_spans(
        documents(spark, [(1, "1 shared é"), (2, "2 shared è")]), 8
    )
    remaining_df = repeats_df.orderBy("doc_id").select(
        *(remove_spans("text", "repeats", whole_chars) for whole_chars in (True, False))
    )
    assert [tuple(row) for row in remaining_df.collect()] == [
        (b"1", b"1\xa9"),
        (b"2", b"2\xa8"),
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_repeated_spans(documents(spark, [])).isEmpty()
