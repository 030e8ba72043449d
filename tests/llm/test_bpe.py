"""Test that per-word encoding and join-based decoding match the tokenizers library's output for whole texts."""

from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import bpe, jobs
from milepost.llm.words import encode_words, load_tokenizer
from tests.llm.support import (
    collect_by_id,
    collect_and_check_rows,
    documents,
    edge_case_rows,
    read_texts_by_id,
)

FILE = jobs.BYTE_TOKENIZER
EDGE_CASE_STRINGS = [
    *" \n\t\r\x0b\x1c\x85\xa0᠎  　",
    *"as'.,1é😀中",
    "'ll",
    "  ",
    "<|endoftext|>",
]

tokenizer = cache(lambda: load_tokenizer(FILE))


def reference_token_ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=12).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(texts):
    words, offsets = bpe.split_words(pa.array(texts))
    packed = encode_words(tokenizer(), words.to_pylist()).to_pylist()
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert np.frombuffer(
            b"".join(packed[start:end]), "<u4"
        ).tolist() == reference_token_ids(text)


def test_job_matches_reference_tokenizer(spark, sample_root):
    texts = read_texts_by_id(sample_root)
    actual = collect_by_id(jobs.token_round_trip(spark, sample_root))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array(reference_token_ids(text), "<u4")
        assert tuple(actual[doc_id].values()) == (
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )


@pytest.mark.parametrize("broadcast_words", [0, 50, 1 << 18])
def test_edge_case_rows_round_trip_for_any_broadcast_limit(
    spark, small_batches, broadcast_words
):
    rows = [*edge_case_rows(), (7, "".join(EDGE_CASE_STRINGS) * 3), (8, "q" * 5000)]
    docs = documents(spark, rows)
    encoded = bpe.encode(
        docs.withColumns({"original": docs.text, "ids": docs.doc_id}),
        FILE,
        broadcast_words,
    )
    for row in collect_and_check_rows(
        bpe.decode(encoded.withColumn("id", encoded.ids), FILE), rows
    ):
        assert (row["id"], row["text"]) == (
            reference_token_ids(row["original"]),
            row["original"] or "",
        )
        assert row["packed_ids"] == np.array(row["id"], "<u4").tobytes()


def test_decoding_invalid_and_special_ids_matches_reference_tokenizer(spark):
    id_lists = [
        None,
        [],
        [None, 64],
        [10**6, 65],
        reference_token_ids("a😀b")[:-2],
        list(range(90, 260)),
        [50256],
    ]
    decoded = bpe.decode(
        spark.createDataFrame(list(enumerate(id_lists)), "at int, ids array<int>"), FILE
    )
    expected = [
        tokenizer().decode(
            [n for n in ids or [] if n is not None], skip_special_tokens=False
        )
        for ids in id_lists
    ]
    assert dict(decoded.collect()) == dict(enumerate(expected))


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), jobs.PACKING_TOKENIZER)


def test_empty_input_returns_empty_result(spark):
    assert bpe.decode(bpe.encode(documents(spark, []), FILE), FILE).isEmpty()
