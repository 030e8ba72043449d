"""Document fingerprinting with context-triggered piecewise hashing (Kornblum 2006).

A chunk ends wherever a rolling hash of the last seven bytes falls below a threshold, so chunks are content-defined
and an edit only affects those it touches. Each chunk becomes one character of a signature. A fingerprint,
``size:signature:signature``, has one signature at a block size chosen for the text and one at twice that size, so
texts whose block sizes differ by a factor of two can still be compared.

Repetitive text triggers the rolling hash either constantly or never, so chunks have a minimum and a maximum length
(Eshghi and Tang 2005), and the block size depends only on the text length.
"""

import string
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from milepost.functions.sql import quoted
from milepost.llm.arrays import sliding_uint64, mix64
from milepost.llm.neighbours import with_next_document
from milepost.llm.tables import text_bytes, sanitize_text

_BASE64_ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
)
_WINDOW_BYTES, _SMALLEST_BLOCK = 7, 3
_USUAL_CHUNKS, _COMMON_RUN = 96, 5
# Minimum and maximum chunk length, as multiples of the block size.
_SHORTEST_CHUNK, _LONGEST_CHUNK = 0.125, 3


def piecewise_hash(text: Column | str) -> Column:
    """Return the fingerprint of the full text, regardless of length. Null and empty texts hash to ``3::``.

    The result depends only on the text, so duplicate rows get equal fingerprints and other columns have no effect.
    Empty input gives empty output. No shuffle is required.
    """

    @F.arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (compute_fingerprint(value.as_py()) for value in texts), pa.string()
        )

    return fingerprint_udf(text_bytes(text))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Score two fingerprints: 1 if equal, 0 if unrelated or of incompatible block sizes, null if either is null."""

    @F.arrow_udf("double")
    def similarity_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            (None if None in pair else compute_similarity(*pair) for pair in pairs),
            pa.float64(),
        )

    return similarity_udf(left, right)


def compare_with(docs: DataFrame, other_col: str) -> DataFrame:
    """Compare each row's ``fingerprint`` with that of the text in ``other_col``, such as a later version.

    Adds ``<other_col>_fingerprint`` and the similarity ``near_<other_col>``. Null texts are treated as empty and long
    ones are not truncated. Duplicate rows are preserved, as are other columns regardless of name. Empty input gives
    empty output.
    """
    hashed = docs.withColumn(
        fingerprint_col := f"{other_col}_fingerprint", piecewise_hash(quoted(other_col))
    )
    return hashed.withColumn(
        f"near_{other_col}",
        fingerprint_similarity("fingerprint", quoted(fingerprint_col)),
    )


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Compare each document to the one with the next lower id, as crawls often fetch page versions consecutively.

    Adds ``fingerprint``, ``next_text``, ``next_fingerprint`` and the similarity ``near_next``. Null texts become
    empty. See ``with_next_document`` for how ties, null ids, duplicate rows, other columns and empty input are handled.
    """
    hashed = docs.withColumn("text", sanitize_text()).withColumn(
        "fingerprint", piecewise_hash("text")
    )
    paired = with_next_document(hashed, "text", "fingerprint")
    return paired.withColumn(
        "near_next", fingerprint_similarity("fingerprint", "next_fingerprint")
    )


def compute_fingerprint(data: bytes) -> str:
    """Fingerprint all of ``data``. The signatures, typically 48-96 and 24-48 characters, are never truncated."""
    # Load the window before each position as a 64-bit integer, then shift out the eighth byte.
    windows = sliding_uint64(np.frombuffer(bytes(_WINDOW_BYTES) + data, np.uint8))[
        :-_WINDOW_BYTES
    ]
    hashes = mix64(windows << 8 | 1)
    block_size = _SMALLEST_BLOCK
    while block_size * _USUAL_CHUNKS < len(data):
        block_size *= 2
    return f"{block_size}:{_compute_signature(data, hashes, block_size)}:{_compute_signature(data, hashes, 2 * block_size)}"


def compute_similarity(left: str, right: str) -> float:
    """Return one minus the normalized edit distance of the signatures, at the best-scoring shared block size."""
    if left == right:
        return 1.0
    sigs_a = _parse_fingerprint(left)
    sigs_b = _parse_fingerprint(right)
    return max(
        (
            _signature_similarity(sigs_a[size], sigs_b[size])
            for size in sigs_a.keys() & sigs_b.keys()
        ),
        default=0.0,
    )


def edit_distance(left: str, right: str) -> int:
    """Return the insertion/deletion edit distance, using a bit-parallel algorithm (Hyyrö 2004)."""
    char_masks: dict[str, int] = {}
    for i, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return 2 * unmatched.bit_count() + len(right) - len(left)


def _compute_signature(data: bytes, hashes: np.ndarray, block_size: int) -> str:
    """Hash each chunk to one character. Repeated chunks get a new seed so one collision is not counted many times."""
    chars, occurrences = [], {}
    for start, end in _find_chunk_boundaries(hashes, block_size):
        chunk = data[start:end]
        occurrences[chunk] = occurrence = occurrences.get(chunk, 0) + 1
        chars.append(_BASE64_ALPHABET[xxh64_intdigest(chunk, occurrence) & 63])
    return "".join(chars)


def _find_chunk_boundaries(
    hashes: np.ndarray, block_size: int
) -> Iterator[tuple[int, int]]:
    """Yield chunk spans, each ending at the first trigger within the length limits, or else at the minimum hash."""
    start, length = 0, len(hashes) - 1
    min_length = max(1, int(_SHORTEST_CHUNK * block_size))
    max_length = _LONGEST_CHUNK * block_size
    triggers = [*np.flatnonzero(hashes < 2**64 // block_size).tolist(), length]
    while start < length:
        end = triggers[bisect_left(triggers, min(start + min_length, length))]
        if end > start + max_length:
            end = (
                start
                + block_size
                + int(hashes[start + block_size : start + max_length].argmin())
            )
        yield start, end
        start = end


def _parse_fingerprint(fingerprint: str) -> dict[int, str]:
    block_size, fine, coarse = fingerprint.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _signature_similarity(left: str, right: str) -> float:
    """Return the edit similarity of two signatures, or 0 if they share no n-gram, as any match is then coincidental."""
    ngram_size = min(_COMMON_RUN, 2 + min(len(left), len(right)) // 12)
    if not any(
        left[start : start + ngram_size] in right
        for start in range(len(left) - ngram_size + 1)
    ):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))
