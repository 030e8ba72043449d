"""Hash the word n-grams of a batch of texts without materializing the n-gram strings.

Words are runs of digits, lowercased ASCII letters and non-ASCII characters. An n-gram's hash is the CRC-32 of its
words joined by spaces. CRC-32 is linear: the checksum of ``a + b`` is the checksum of ``a``, shifted by ``len(b)`` zero
bytes, XOR the checksum of ``b``. Each word's bytes therefore only need to be read once.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.arrays import sizes_to_offsets, flatten_bytes
from milepost.llm.words import find_word_ranges

# Words up to this many bytes use lookup tables; the few longer ones fall back to zlib.
_MAX_TABULATED_LENGTH = 64


@dataclass(frozen=True)
class NgramHashing:
    """Feature hashing for n-grams of 1 to ``longest`` words, bucketed by checksum modulo ``buckets``."""

    buckets: int = 10_000
    longest: int = 3

    def __post_init__(self) -> None:
        if not (1 <= self.buckets <= 1 << 22 and self.longest >= 1):
            raise ValueError(
                "There must be 1 to 4,194,304 buckets, and n-grams of at least one word"
            )

    @property
    def dtype(self) -> np.dtype:
        """The smallest little-endian dtype that can hold a bucket id."""
        return np.min_scalar_type(self.buckets - 1).newbyteorder("<")

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened bucket ids of all n-grams, the per-text offsets and the per-text word counts."""
        words = _Words.of(texts)
        return *self._gather(words, words.owners(), None), np.diff(words.bounds)

    def across_lines(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket ids of the n-grams that span a newline, and the per-text offsets.

        Only words near a newline are hashed. When this skips the middle of a line, enough words are kept on each side
        that an n-gram spanning the gap cannot reach another line.
        """
        words = _Words.of(texts)
        line_starts = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        candidates = (
            line_starts[:, None] + np.arange(1 - self.longest, self.longest - 1)
        ).ravel()
        nearby = np.zeros(len(words.starts), bool)
        nearby[candidates[(candidates >= 0) & (candidates < len(nearby))]] = True
        nearby = np.flatnonzero(nearby)
        edge_words = _Words(
            words.data,
            words.starts[nearby],
            words.ends[nearby],
            np.searchsorted(nearby, words.bounds),
        )
        return self._gather(
            edge_words,
            edge_words.owners(),
            np.searchsorted(line_starts, nearby, "right"),
        )

    def _gather(
        self, words: "_Words", text_ids: np.ndarray, line_ids: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bucket ids and per-text offsets for the n-grams contained in a single text.

        If ``line_ids`` is given, include only n-grams that cross a line boundary.
        """
        buckets, mask = (
            np.zeros((len(text_ids), self.longest), dtype)
            for dtype in (self.dtype, bool)
        )
        for k, checksums in zip(range(self.longest), words.ngram_checksums()):
            rows = slice(len(checksums))
            buckets[rows, k] = checksums % np.uint32(self.buckets)
            mask[rows, k] = (text_ids[rows] == text_ids[k:]) & (
                line_ids is None or line_ids[rows] != line_ids[k:]
            )
        indices = np.flatnonzero(mask)
        return buckets.take(indices), np.searchsorted(
            indices, words.bounds * self.longest
        )


@dataclass(frozen=True)
class _Words:
    """Byte ranges of words in ``data``. ``bounds`` holds the per-text offsets into the list of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        is_word_byte = (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data >= 0x80)
        )
        starts, ends = find_word_ranges(is_word_byte, offsets)
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def owners(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )

    def ngram_checksums(self) -> Iterator[np.ndarray]:
        """Yield the checksums of all unigrams, then bigrams, and so on, indexed by each n-gram's first word."""
        if not len(self.starts):
            return
        lengths = self.ends - self.starts
        long_indices = np.flatnonzero(lengths > _MAX_TABULATED_LENGTH)
        lengths[long_indices] = 1
        checksums = self._checksums(lengths)
        space_prefixed = checksums ^ _LEADING_SPACE_CRCS.take(lengths)
        checksums[long_indices] = [
            zlib.crc32(self._spelling(word_idx)) for word_idx in long_indices
        ]
        for n in range(1, len(lengths) + 1):
            yield checksums
            next_checksums = (
                _shift_crc(checksums[:-1], lengths[n:] + 1) ^ space_prefixed[n:]
            )
            for word_idx in long_indices[long_indices >= n]:
                next_checksums[word_idx - n] = zlib.crc32(
                    b" " + self._spelling(word_idx), checksums[word_idx - n]
                )
            checksums = next_checksums

    def _checksums(self, lengths: np.ndarray) -> np.ndarray:
        """Compute the CRC-32 of each word's last ``lengths`` bytes by shifting every byte to the end of the word."""
        offsets = sizes_to_offsets(lengths).astype(np.int32)
        shifts = np.repeat(offsets[1:], lengths) - np.arange(
            offsets[-1], dtype=np.int32
        )
        values = self.data.take(np.repeat(self.ends.astype(np.int32), lengths) - shifts)
        return np.bitwise_xor.reduceat(
            _CRC_SHIFT_TABLES[0].take(shifts << 8 | values), offsets[:-1]
        ) ^ _ZERO_RUN_CRCS.take(lengths)

    def _spelling(self, word_idx: int) -> bytes:
        return self.data[self.starts[word_idx] : self.ends[word_idx]].tobytes()


def _shift_crc(checksums: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    row_offsets = shifts << 8
    crc_bytes = checksums.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return np.bitwise_xor.reduce(
        [
            table.take(row_offsets | byte)
            for table, byte in zip(_CRC_SHIFT_TABLES, crc_bytes)
        ]
    )


def _build_crc_shift_tables() -> np.ndarray:
    """Build the lookup tables for shifting a CRC by zero bytes, indexed by (byte position, shift, byte value)."""
    crc_table = np.array(
        [zlib.crc32(bytes([value])) ^ zlib.crc32(b"\0") for value in range(256)],
        np.uint32,
    )
    tables = [
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    ]
    for _ in range(_MAX_TABULATED_LENGTH + 1):
        tables.append(crc_table[tables[-1] & 0xFF] ^ tables[-1] >> 8)
    return np.stack(tables, axis=1)


_CRC_SHIFT_TABLES = _build_crc_shift_tables()
_ZERO_RUN_CRCS = np.array(
    [zlib.crc32(bytes(length)) for length in range(_MAX_TABULATED_LENGTH + 1)],
    np.uint32,
)
_LEADING_SPACE_CRCS = _shift_crc(
    np.full(len(_ZERO_RUN_CRCS), zlib.crc32(b" ")), np.arange(len(_ZERO_RUN_CRCS))
)
