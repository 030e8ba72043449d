"""Test that piecewise fingerprints reflect edits, cover the full text and distinguish unrelated texts."""

from base64 import b64encode
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from milepost.llm.piecewise import (
    compare_with,
    compare_with_next,
    edit_distance,
    compute_fingerprint,
    fingerprint_similarity,
    compute_similarity,
    piecewise_hash,
)
from tests.llm.support import (
    collect_and_check_rows,
    documents,
    edge_case_rows,
    generate_text,
)


def near(left, right):
    return compute_similarity(
        compute_fingerprint(left.encode()), compute_fingerprint(right.encode())
    )


def rolling_hash(window):
    value = int.from_bytes(b"\1" + window, "little")
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def reference_signature(data, block_size):
    """Compute a signature byte by byte, ending each chunk at a hash trigger or, if oversized, at the minimum hash."""
    padded = bytes(7) + data
    chunks = []
    start = 0
    end = 0
    while start < len(data):
        end += 1
        if end - start > 3 * block_size:
            end = min(
                range(start + block_size, start + 3 * block_size),
                key=lambda i: rolling_hash(padded[i : i + 7]),
            )
        elif end < len(data) and (
            end - start < block_size // 8
            or rolling_hash(padded[end : end + 7]) >= 2**64 // block_size
        ):
            continue
        chunks.append(data[start:end])
        start = end
    chunk_hashes = (
        xxh64_intdigest(chunk, chunks[: i + 1].count(chunk)) % 64
        for i, chunk in enumerate(chunks)
    )
    return "".join(chr(b64encode(bytes([4 * value]))[0]) for value in chunk_hashes)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "x",
        "é" * 144,
        "é" * 145,
        "ab" * 3000,
        generate_text(40, 1),
        generate_text(3000, 2),
    ],
    ids=len,
)
def test_fingerprint_matches_bytewise_reference(text):
    data = text.encode()
    block_size = next(
        3 << exponent for exponent in range(40) if 96 * 3 << exponent >= len(data)
    )
    assert (
        compute_fingerprint(data)
        == f"{block_size}:{reference_signature(data, block_size)}:{reference_signature(data, 2 * block_size)}"
    )


@pytest.mark.parametrize("count", [0, 1, 400])
def test_compares_each_document_with_next_document_and_other_version(spark, count):
    rows = [
        *edge_case_rows()[::-1],
        *((7 * n + 9, generate_text(30, n // 2)) for n in range(388)),
    ][:count]
    docs = documents(spark, rows).selectExpr(
        "*", "text || ' and more' AS later", "1 AS range", "1 AS guest"
    )
    actual = collect_and_check_rows(
        compare_with(compare_with_next(docs), "later").filter(
            "range = 1 AND guest = 1"
        ),
        rows,
    )
    texts = [
        data.decode()
        for *_, data in sorted(
            (doc_id is None, -(doc_id or 0), (text or "").encode())
            for doc_id, text in rows
        )
    ]
    expected = Counter(
        (text, next_text, near(text, next_text))
        for text, next_text in zip(texts, texts[1:] + texts[:1])
    )
    assert (
        Counter((row["text"], row["next_text"], row["near_next"]) for row in actual)
        == expected
    )
    assert all(
        row["near_later"] == near(row["text"], row["later"] or "") for row in actual
    )


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=90), st.text("abc", max_size=90))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                prev_row[i]
                if left_char == right_char
                else 1 + min(prev_row[i + 1], row[i])
            )
    assert edit_distance(left, right) == row[-1]


@pytest.mark.parametrize("words", [40, 300, 5000, 200_000])
def test_similarity_decreases_with_edit_size(words):
    text = generate_text(words, 1)
    other = generate_text(words, 2)
    half = len(text) // 2
    assert (
        near(text, text) == 1
        and near(text, f"{text[:half]} inserted {text[half:]}") > 0.85
    )
    assert (
        0.3 < near(text, text[:half] + other[:half]) < 0.8
        and 0.3 < near(text, other[:half] + text[half:]) < 0.8
    )
    assert near(text, other) == 0


def test_similarity_requires_block_sizes_within_factor_of_two():
    text = generate_text(1000, 1)
    block_sizes = [
        int(
            compute_fingerprint((text + generate_text(extra_words, 2)).encode()).split(
                ":"
            )[0]
        )
        for extra_words in (0, 1000, 7000)
    ]
    assert block_sizes == [block_sizes[0], 2 * block_sizes[0], 8 * block_sizes[0]]
    assert (
        near(text, text + generate_text(1000, 2)) > 0.5
        and near(text, text + generate_text(7000, 2)) == 0
    )


@pytest.mark.parametrize(
    "unit", ["\0", "ab", generate_text(5, 0), generate_text(200, 0)]
)
def test_fingerprint_length_is_bounded_for_repetitive_text(unit):
    assert len(compute_fingerprint((unit * (2_000_000 // len(unit))).encode())) < 5000


def generate_repetitive_text(n_words, n_repeats, seed):
    """Generate synthetic text in which each word appears ``n_repeats`` times in a row."""
    return "".join(
        f"{word}{seed} " * n_repeats for word in generate_text(n_words, seed).split()
    )


@pytest.mark.parametrize(("words", "repeats"), [(1, 3000), (3, 200), (20, 30)])
def test_repetitive_text_is_similar_to_edited_copy_but_not_to_unrelated_text(
    words, repeats
):
    for seed in range(100):
        text = generate_repetitive_text(words, repeats, seed)
        half = len(text) // 2
        assert near(text, text[:half] + generate_text(half, seed)[:half]) > 0.1
        assert near(text, generate_repetitive_text(words, repeats, seed + 100)) == 0


def test_edge_case_rows_are_fingerprinted(spark):
    docs = documents(spark, edge_case_rows()).withColumn(
        "print", piecewise_hash("text")
    )
    docs = docs.selectExpr("*", "if(doc_id IS NULL, NULL, '3::') AS empty")
    for row in collect_and_check_rows(
        docs.withColumn("near", fingerprint_similarity("print", "empty")),
        edge_case_rows(),
    ):
        assert row["print"] == compute_fingerprint((row["text"] or "").encode())
        assert row["near"] == (
            None if row["doc_id"] is None else float(not row["text"])
        )


def test_empty_input_returns_empty_result(spark):
    assert documents(spark, []).select(piecewise_hash("text")).collect() == []
