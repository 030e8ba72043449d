"""Utilities for splitting batches of text into words and building word frequency tables."""

import codecs
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from milepost.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    sliding_uint64,
    flatten_bytes,
    mix64,
    text_chunk_slices,
)

# Returns a flat array of words and the offsets that delimit each text's words.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

BYTES_PER_CHUNK = 3 << 20

_MAX_FREQUENT_WORD_LENGTH = 64
_CHUNKS_PER_AGGREGATION = 8
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = "".join(
    chr(0x100 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n)
    for n in range(0x100)
)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters."""
    return (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26


def is_punctuation_after_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the commas and full stops that follow an ASCII letter, where tokenizers start a new word."""
    mask = (data == ord(",")) | (data == ord("."))
    mask[1:] &= is_letter(data[:-1])
    return mask


def find_word_ranges(
    word_mask: np.ndarray, split_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of true runs in ``word_mask``, splitting before each of ``split_offsets``."""
    is_continuation = np.zeros(len(word_mask) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[split_offsets] = False
    return (
        np.flatnonzero(word_mask & ~is_continuation[:-1]),
        np.flatnonzero(word_mask & ~is_continuation[1:]) + 1,
    )


def split_on_whitespace(
    texts: pa.Array, detach_stops: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words on ASCII whitespace. Implements ``Splitter``."""
    data, offsets = flatten_bytes(texts)
    word_mask = ~is_space(data)
    split_offsets = (
        np.concatenate([offsets, np.flatnonzero(is_punctuation_after_letter(data))])
        if detach_stops
        else offsets
    )
    starts, ends = find_word_ranges(word_mask, split_offsets)
    return binary_array(
        data[word_mask], sizes_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def count_words(texts: DataFrame, split: Splitter) -> DataFrame:
    """Return the ``count`` of each ``word`` in a one-column DataFrame of texts, pre-aggregating before the shuffle."""
    partial_counts = texts.mapInArrow(
        partial(_count_in_batches, split), "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def get_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent words for broadcasting, excluding words over 64 bytes."""
    short_words = word_counts.where(F.length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    histogram = (
        short_words.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .limit(limit)
        .toArrow()
    )
    top_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) <= limit
    ]
    top_words = (
        short_words.where(F.col("count") >= int(top_counts[-1]))
        if len(top_counts)
        else short_words.limit(0)
    )
    ranked = top_words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    return ranked.filter(
        ~pd.Index(_compute_fast_hashes(ranked["word"])).duplicated()
    ).combine_chunks()


def is_infrequent(frequent_words: pa.Table) -> Column:
    """Return a predicate matching words that are too rare or too long to be in ``frequent_words``."""
    too_rare = (
        F.col("count") < frequent_words["count"][-1].as_py()
        if len(frequent_words)
        else F.lit(True)
    )
    return too_rare | (F.length("word") > _MAX_FREQUENT_WORD_LENGTH)


class WordIndex:
    """Hash index for joining against ``get_frequent_words`` output, built once per task and reused across batches."""

    def __init__(self, words: pa.ChunkedArray):
        self._words = words.combine_chunks()
        self._hashes = pd.Index(_compute_fast_hashes(self._words))

    def places_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's row index, or -1 if absent. Hash matches are verified by comparing bytes."""
        indices = self._hashes.get_indexer(_compute_fast_hashes(words))
        is_match = pc.equal(
            self._words.take(pa.array(indices, mask=indices < 0)), words
        ).fill_null(False)
        return np.where(is_match, indices, -1)


def _compute_fast_hashes(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Hash each word's length and its first and last eight bytes. Hashes must be unique among frequent words."""
    data, offsets = flatten_bytes(words)
    windows = sliding_uint64(data)
    lengths = np.diff(offsets)
    prefix = windows[offsets[:-1]] << (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    suffix = prefix.copy()
    suffix[long_indices] = windows[offsets[long_indices + 1] - 8]
    return prefix + mix64(suffix + lengths.view(np.uint64))


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file with truncation and padding disabled. Bare filenames resolve in ``$TOKENIZER_DIR``."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    tokenizer = Tokenizer.from_file(os.path.join(base_dir, path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_words(tokenizer: Tokenizer, words: Iterable[bytes]) -> pa.Array:
    """Encode each word independently, packing its token ids as little-endian unsigned 32-bit integers."""
    matches_fast_path = _build_fast_path_pattern(tokenizer).fullmatch
    tokenize = tokenizer.model.tokenize
    token_ids = []
    offsets = [0]
    for word in words:
        if matches_fast_path(text := word.decode()):
            token_ids += [token.id for token in tokenize(_to_byte_level(word))]
        else:
            token_ids += tokenizer.encode(text, add_special_tokens=False).ids
        offsets.append(len(token_ids))
    return binary_array(np.array(token_ids, "<u4"), np.array(offsets))


def _to_byte_level(word: bytes) -> str:
    return codecs.charmap_decode(word, "strict", BYTE_TO_UNICODE)[0]


def _build_fast_path_pattern(tokenizer: Tokenizer) -> re.Pattern:
    """Build a regex for words that can skip normalisation and pre-tokenization, making encoding four times as fast."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    for prefix, letters in (
        (" ", _LOWERCASE_LETTERS + _LOWERCASE_LETTERS.upper()),
        ("", _LOWERCASE_LETTERS),
    ):
        pattern = re.compile(f"(?:{prefix})?[{letters}]+")
        is_unchanged = _is_single_pretoken(tokenizer, letters) and _is_single_pretoken(
            tokenizer, prefix + letters
        )
        if is_unchanged and not any(map(pattern.fullmatch, added_tokens)):
            return pattern
    return re.compile("(?!)")


def _is_single_pretoken(tokenizer: Tokenizer, word: str) -> bool:
    normalized = (
        tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
    )
    pretokens = (
        tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        if tokenizer.pre_tokenizer
        else []
    )
    return [pretoken for pretoken, _ in pretokens] == [_to_byte_level(word.encode())]


def _count_in_batches(
    split: Splitter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[0][chunk_slice]
        for batch in batches
        for chunk_slice in text_chunk_slices(batch[0], BYTES_PER_CHUNK)
    )
    for word_arrays in batched(
        (split(texts)[0] for texts in chunks), _CHUNKS_PER_AGGREGATION
    ):
        yield pa.record_batch(
            pa.chunked_array(word_arrays).value_counts().flatten(), ["word", "count"]
        )
