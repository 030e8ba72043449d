"""Suffix sorting within a single task, using polynomial hashes instead of byte-by-byte comparisons."""

from collections.abc import Iterator
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from milepost.llm.arrays import sliding_uint64, expand_runs, find_run_offsets, mix64

_LEADING_BYTES = 4
_VERIFY_BATCH_SIZE = 1 << 13


class PrefixHashes:
    """Polynomial prefix hashes of ``data`` modulo 2^64, for hashing any substring in constant time."""

    _MODULUS = 2**64

    def __init__(self, data: np.ndarray, odd_base: int):
        self._data = data
        self._inverses = self._powers(pow(odd_base, -1, self._MODULUS), len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            self._times(data, self._powers(odd_base, len(data) + 1)[1:]),
            out=self._sums[1:],
        )

    def of_all_windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` bytes."""
        window_sums = self._sums[length:] - self._sums[:-length]
        return self._times(window_sums, self._inverses[: len(window_sums)])

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        """Binary search the hashes for the longest common extension of each position pair, up to ``limit`` bytes."""
        left_sum = self._sums[left]
        left_scale = self._inverses[left]
        right_sum = self._sums[right]
        right_scale = self._inverses[right]
        match_len = np.zeros(len(left), np.int64)
        for bit in reversed(range(limit.bit_length())):
            probe_len = np.minimum(match_len + (1 << bit), limit)
            left_hash = self._times(self._sums[left + probe_len] - left_sum, left_scale)
            match_len = np.where(
                left_hash
                == self._times(self._sums[right + probe_len] - right_sum, right_scale),
                probe_len,
                match_len,
            )
        return match_len

    def in_order(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether the ``depth`` bytes at ``left`` sort before or equal to those at ``right``."""
        mismatch_offset = self.common_extension(left, right, depth - 1)
        return self._data[left + mismatch_offset] <= self._data[right + mismatch_offset]

    def _times(self, values: np.ndarray, factors: np.ndarray) -> np.ndarray:
        return values * factors

    def _powers(self, base: int, count: int) -> np.ndarray:
        return np.cumprod(np.full(count, base, np.uint64))


class PrimePrefixHashes(PrefixHashes):
    """Prefix hashes modulo a prime. Slower, but some texts (Thue-Morse) collide for every base modulo 2^64."""

    _MODULUS = 2**32 - 5

    def _times(self, values: np.ndarray, factors: np.ndarray) -> np.ndarray:
        return values % np.uint64(self._MODULUS) * factors % np.uint64(self._MODULUS)

    def _powers(self, base: int, count: int) -> np.ndarray:
        powers = np.array([base % self._MODULUS], np.uint64)
        while len(powers) < count:
            powers = np.append(powers, self._times(powers, powers[-1]))
        return powers[:count]


def hash_bases() -> Iterator[int]:
    """Return an infinite, deterministic sequence of pseudorandom odd hash bases."""
    return (int(mix64(np.array([seed]))[0]) | 1 for seed in count(1))


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    bases: Iterator[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by bucket id and their first ``depth`` bytes. Each must be at least ``depth`` bytes long.

    Returns the suffix array and a mask of entries whose sort key equals the previous entry's. A radix pass on the
    leading bytes is followed by a mergesort of the ties. The result is verified against the raw bytes; if a hash
    collision caused a wrong order, the mergesort is retried with the next of the ``bases``, modulo a prime.
    """
    leading_bytes = sliding_uint64(data)[starts].byteswap() >> (
        64 - 8 * min(depth, _LEADING_BYTES)
    )
    radix_keys = buckets.astype(np.uint64) << (8 * _LEADING_BYTES) | leading_bytes
    order = np.argsort(radix_keys)
    suffixes = starts[order]
    group_sizes = np.diff(find_run_offsets(radix_keys[order]))
    group_ids, ranks = expand_runs(group_sizes)
    tied_indices = np.flatnonzero(ranks)
    for retries, base in enumerate(bases or hash_bases()):
        hashes = PrimePrefixHashes(data, base) if retries else PrefixHashes(data, base)
        _merge_ties(suffixes, ranks, group_sizes[group_ids], hashes, depth)
        comparisons = _compare_bytes(
            data, suffixes[tied_indices - 1], suffixes[tied_indices], depth
        )
        if (comparisons <= 0).all():
            is_duplicate = np.zeros(len(suffixes), bool)
            is_duplicate[tied_indices] = comparisons == 0
            return suffixes, is_duplicate
    raise ArithmeticError("Every hash base has led to a collision")


def _merge_ties(
    suffixes: np.ndarray,
    ranks: np.ndarray,
    sizes: np.ndarray,
    hashes: PrefixHashes,
    depth: int,
) -> None:
    """Sort all tie groups in place by bottom-up mergesort, given each entry's rank in its group and the group size."""
    indices, width = np.arange(len(suffixes)), 1
    while (unsorted := sizes > width).any():
        indices = indices[unsorted]
        ranks = ranks[unsorted]
        sizes = sizes[unsorted]
        runs = suffixes[indices]
        in_right_run = (ranks & width) != 0
        right_indices = np.flatnonzero(in_right_run)
        right_suffixes = runs[right_indices]
        offset = ranks[right_indices] & (width - 1)
        # Binary search the left run for each right entry's insertion point. Left entries then fill the gaps in order.
        insert_pos = right_indices - offset - width
        for step in [*(width >> shift for shift in range(1, width.bit_length())), 1]:
            insert_pos += step * hashes.in_order(
                runs[insert_pos + step - 1], right_suffixes, depth
            )
        # Insertion points only decrease after a hash collision; the running max preserves every suffix for the retry.
        from_right = np.zeros(len(indices), bool)
        from_right[np.maximum.accumulate(insert_pos) + offset] = True
        suffixes[indices[from_right]], suffixes[indices[~from_right]] = (
            right_suffixes,
            runs[~in_right_run],
        )
        width *= 2


def _compare_bytes(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Compare ``depth`` bytes at ``left`` to those at ``right``: negative if less, zero if equal, else positive."""
    windows = sliding_window_view(data, depth)
    comparisons = np.zeros(len(left), np.int16)
    for start in range(0, len(left), _VERIFY_BATCH_SIZE):
        batch = slice(start, start + _VERIFY_BATCH_SIZE)
        mismatch_offset = (windows[left[batch]] != windows[right[batch]]).argmax(axis=1)
        comparisons[batch] = (
            data[left[batch] + mismatch_offset].astype(np.int16)
            - data[right[batch] + mismatch_offset]
        )
    return comparisons
