"""Test that packing preserves every token, respects sequence capacity, and selects the best-fitting subset."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import jobs, packing
from milepost.llm.packing import (
    assemble_sequences,
    chunk_documents,
    fill_windows,
    pack_pieces,
    find_best_fit,
)
from milepost.llm.words import load_tokenizer
from tests.llm.support import documents, edge_case_rows, read_texts_by_id


def packed_ids(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def filled_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert [
            piece["offset"] for piece in sequence_pieces
        ] == offsets and total <= capacity
    return sequences


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=10), st.integers(0, 60))
def test_best_fit_matches_brute_force_subset_sum(lengths, capacity):
    selected = find_best_fit(Counter(lengths), sorted(set(lengths)), capacity)
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert Counter(selected) <= Counter(lengths) and sum(selected) == max(
        total for total in subset_sums if total <= capacity
    )


def test_fill_windows_uses_fewer_windows_than_greedy_packing():
    assert [sorted(window) for window in fill_windows([5, 4, 3, 3, 3, 2], 10)] == [
        [2, 3, 5],
        [3, 3, 4],
    ]


def test_token_ids_match_tokenizer_for_uppercase_with_combining_marks(spark):
    tokenizer = load_tokenizer(jobs.PACKING_TOKENIZER)
    rng = random.Random(0)
    parts = [
        *"JHTWYIjaΣİß'.,1  \n\u00a0\u030c\u0331\u0308\u030a\u0307",
        "'S",
        "<|endoftext|>",
        "<|EndOfText|>",
    ]
    texts = [
        "J\u030c",
        *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(5000)),
    ]
    actual = {
        row.doc_id: row
        for row in jobs.checksummed_pieces(
            documents(spark, list(enumerate(texts)))
        ).collect()
    }
    assert packing._supports_word_cache(tokenizer) and actual[0].doc_tokens == 4
    assert [
        text
        for doc_id, text in enumerate(texts)
        if actual[doc_id].ids != packed_ids(tokenizer, text).tobytes()
    ] == []
    tokenizer.add_tokens(["New York"])
    assert not packing._supports_word_cache(tokenizer)


def test_job_packs_every_token_once_with_little_padding(spark, sample_root):
    tokenizer = load_tokenizer(jobs.PACKING_TOKENIZER)
    ids_by_doc = {
        doc_id: packed_ids(tokenizer, text)
        for doc_id, text in read_texts_by_id(sample_root).items()
    }
    pieces = (
        jobs.packed_sequences(spark, sample_root).orderBy("start").toArrow().to_pylist()
    )
    packed_counts = Counter()
    for piece in pieces:
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        len(filled_sequences(pieces, 4096))
        <= math.ceil(packed_counts.total() / 4096) + 1
    )


@pytest.mark.parametrize("file", [jobs.PACKING_TOKENIZER, jobs.BYTE_TOKENIZER])
def test_edge_case_rows_round_trip_through_packing(spark, small_batches, file):
    rows = [*edge_case_rows(), (9, "A.,b É. ΟΔΟΣ <|endoftext|> <|ENDOFTEXT|> IT'S")]
    tokenizer = load_tokenizer(file)
    pieces_df = chunk_documents(documents(spark, rows), file, 2, 96)
    packed_df = pack_pieces(
        pieces_df.withColumns({"shard": pieces_df.start, "offset": pieces_df.start}),
        96,
        shard_pieces=300,
    )
    packed_pieces = packed_df.toArrow().to_pylist()
    tokenized_docs = [(doc_id, packed_ids(tokenizer, text)) for doc_id, text in rows]
    expected = [
        (doc_id, start, ids[start : start + 96].tobytes())
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 96)
    ]
    assert Counter(
        (piece["doc_id"], piece["shard"], piece["ids"]) for piece in packed_pieces
    ) == Counter(expected)
    pieces_by_sequence = filled_sequences(packed_pieces, 96)
    for row in assemble_sequences(packed_df, 96, pad_id=7).collect():
        padding = 0 if row.n_tokens.bit_count() == 1 else 96 - row.n_tokens
        assert (
            row.ids
            == b"".join(
                piece["ids"] for piece in pieces_by_sequence.pop(row.sequence_id)
            )
            + b"\7\0\0\0" * padding
        )
    assert not pieces_by_sequence


def test_oversized_piece_raises_error(spark):
    with pytest.raises(Exception, match="between 1 and 8 tokens"):
        pack_pieces(spark.createDataFrame([(9,)], "length long"), 8)


def test_empty_input_returns_empty_result(spark):
    assert pack_pieces(jobs.checksummed_pieces(documents(spark, [])), 4096).isEmpty()
