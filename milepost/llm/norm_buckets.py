"""Per-task exact top-k inner product search: a block of queries against a batch of vectors, by descending norm.

The vectors are split into buckets of similar norm. A vector ``p`` can only beat the score threshold ``t`` of a query
``q`` if ``cos(q, p) >= t / (|q| * |p|)``. Using the bucket's maximum norm for ``|p|`` gives the query's
*local threshold* (Teflioudi, Gemulla and Mykytiuk 2015), which determines how the bucket is searched:

- above 1, the bucket is skipped;
- if it is high, few directions qualify, and they are looked up in lists sorted by coordinate;
- if it is low, coordinate pruning is ineffective, so the bucket is scanned until the norms become too small.

Bounds are computed in floating point with a small tolerance. The remaining candidates are verified in exact arithmetic.
"""

from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np

from milepost.llm.arrays import expand_runs, find_run_offsets

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_TOLERANCE = 1e-6

# A bucket ends where norms drop below this fraction of its maximum norm, subject to these bucket size limits.
_LENGTH_SHARE = 0.9
_SMALLEST_BUCKET = 32
_LARGEST_BUCKET = 1024

# The minimum local threshold for coordinate pruning, and how many of a query's largest coordinates it uses.
_COORDINATES_FROM, _FOCUS = 0.9, 4

# Sections per bucket. Queries whose norm cutoff falls in the same section are verified as one batch.
_SECTIONS = 8

# Approximate cost of a standalone dot product relative to one inside a matrix multiplication.
_MATMUL_SPEEDUP = 32

# Candidate pairs as parallel arrays: query indices, vector indices within a bucket, and scores.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class Vectors:
    """Integer vectors, one per row, with their ids."""

    def __init__(self, ids: np.ndarray, components: np.ndarray):
        self.ids, self.components = ids, components
        self.reals = components.astype(float)
        self.lengths = np.linalg.norm(self.reals, axis=1)

    @cached_property
    def directions(self) -> np.ndarray:
        return self.reals / np.maximum(self.lengths, 1)[:, None]

    def buckets(self) -> Iterator["Vectors"]:
        """Yield buckets of vectors with similar norms, in descending norm order."""
        order = np.argsort(-self.lengths, kind="stable")
        neg_norms, start = -self.lengths[order], 0
        while start < len(order):
            num_similar = (
                np.searchsorted(neg_norms, _LENGTH_SHARE * neg_norms[start], "right")
                - start
            )
            indices = order[
                start : start + np.clip(num_similar, _SMALLEST_BUCKET, _LARGEST_BUCKET)
            ]
            yield Vectors(self.ids[indices], self.components[indices])
            start += len(indices)


class BlockSearch:
    """Tracks the running top ``k`` hits for each query in a block.

    ``barred`` flags queries that already have ``k`` hits, from this search or another. They only accept hits that beat
    the k-th: a score above ``bar_scores``, or on a tie an id below ``bar_ids``. ``visits`` counts query-bucket pairs
    by pruning strategy.
    """

    def __init__(
        self,
        queries: Vectors,
        k: int,
        barred: np.ndarray,
        bar_scores: np.ndarray,
        bar_ids: np.ndarray,
    ):
        self.queries, self.k = queries, k
        self.barred = barred.copy()
        self.bar_scores = bar_scores.copy()
        self.bar_ids = bar_ids.copy()
        self.rows, self.ids, self.scores = np.zeros((3, 0), np.int64)
        self.visits = Counter()

    def search(self, vectors: Vectors) -> None:
        """Update the top-k hits from ``vectors``. Each bucket tightens the score thresholds for the next."""
        for bucket in vectors.buckets():
            # A query without a positive score threshold has no minimum norm, so its local threshold is 0.
            min_norms = np.where(
                self.barred, np.maximum(self.bar_scores, 0), 0
            ) / np.maximum(self.queries.lengths, 1)
            min_norms *= 1 - _TOLERANCE
            thresholds = min_norms / max(bucket.lengths[0], 1)
            by_length = np.flatnonzero(thresholds < _COORDINATES_FROM)
            by_coordinates = np.flatnonzero(
                (thresholds >= _COORDINATES_FROM) & (thresholds <= 1)
            )
            self.visits.update(
                length=len(by_length),
                coordinates=len(by_coordinates),
                skipped=int((thresholds > 1).sum()),
            )
            candidates = list(self._prune_by_length(bucket, by_length, min_norms))
            if len(by_coordinates):
                candidates.append(
                    self._prune_by_coordinates(bucket, by_coordinates, min_norms)
                )
            if candidates:
                query_idx, vector_idx, scores = map(np.concatenate, zip(*candidates))
                self._admit(query_idx, bucket.ids[vector_idx], scores)

    def _prune_by_length(
        self, bucket: Vectors, query_idx: np.ndarray, min_norms: np.ndarray
    ) -> Iterator[Pairs]:
        section_size = -(len(bucket.ids) // -_SECTIONS)
        section_counts = -(
            np.searchsorted(-bucket.lengths, -min_norms[query_idx], "right")
            // -section_size
        )
        for count in np.unique(section_counts[section_counts > 0]):
            batch = query_idx[section_counts == count]
            vector_slice = slice(count * section_size)
            scores = self._all_products(bucket, batch, vector_slice)
            min_scores = np.where(self.barred[batch], self.bar_scores[batch], _LOWEST)
            if scores.shape[1] > self.k and not self.barred[batch].all():
                non_self_scores = np.where(
                    self.queries.ids[batch, None] == bucket.ids[vector_slice],
                    _LOWEST,
                    scores,
                )
                min_scores = np.maximum(
                    min_scores, np.partition(non_self_scores, -self.k)[:, -self.k]
                )
            row, vector_idx = np.nonzero(scores >= min_scores[:, None])
            yield batch[row], vector_idx, scores[row, vector_idx]

    def _prune_by_coordinates(
        self, bucket: Vectors, query_idx: np.ndarray, min_norms: np.ndarray
    ) -> Pairs:
        """Prune by per-coordinate bounds, which hold because similar directions make similar angles with any axis."""
        directions = self.queries.directions[query_idx]
        top_axes = np.argsort(-np.abs(directions))[:, :_FOCUS]
        angles = np.arccos(np.clip(np.take_along_axis(directions, top_axes, 1), -1, 1))
        margin = np.arccos(min_norms[query_idx, None] / max(bucket.lengths[0], 1))
        low = np.cos(np.minimum(angles + margin, np.pi)) - _TOLERANCE
        high = np.cos(np.maximum(angles - margin, 0)) + _TOLERANCE
        row, vector_idx = _within_range(
            bucket.directions, top_axes[:, 0], low[:, 0], high[:, 0]
        )
        for i in range(1, top_axes.shape[1]):
            values = bucket.directions[vector_idx, top_axes[row, i]]
            in_bounds = (values >= low[row, i]) & (values <= high[row, i])
            row = row[in_bounds]
            vector_idx = vector_idx[in_bounds]
        if _MATMUL_SPEEDUP * len(row) > len(query_idx) * len(bucket.ids):
            return (
                query_idx[row],
                vector_idx,
                self._all_products(bucket, query_idx, slice(None))[row, vector_idx],
            )
        left, right = self._factors(bucket, query_idx[row], vector_idx)
        return query_idx[row], vector_idx, _as_scores((left * right).sum(axis=1))

    def _all_products(
        self, bucket: Vectors, query_idx: np.ndarray, vector_slice: slice
    ) -> np.ndarray:
        left, right = self._factors(bucket, query_idx, vector_slice)
        return _as_scores(left @ right.T)

    def _factors(
        self, bucket: Vectors, query_idx: np.ndarray, vector_idx: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the operands as doubles if every partial sum stays exact, else as arbitrary-precision integers."""
        if self.queries.lengths[query_idx].max(initial=0) * bucket.lengths[0] < 2**52:
            return self.queries.reals[query_idx], bucket.reals[vector_idx]
        return self.queries.components[query_idx].astype(object), bucket.components[
            vector_idx
        ].astype(object)

    def _admit(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        is_better = (scores > self.bar_scores[rows]) | (
            scores == self.bar_scores[rows]
        ) & (ids < self.bar_ids[rows])
        new_hits = np.array([rows, ids, scores])[
            :, (is_better | ~self.barred[rows]) & (ids != self.queries.ids[rows])
        ]
        rows, ids, scores = hits = np.hstack(
            [[self.rows, self.ids, self.scores], new_hits]
        )
        hits = hits[:, np.lexsort([ids, ~scores, rows])]
        ranks = expand_runs(np.bincount(rows))[1]
        self.rows, self.ids, self.scores = hits[:, ranks < self.k]
        rows, ids, scores = hits[:, ranks == self.k - 1]
        self.barred[rows], self.bar_ids[rows], self.bar_scores[rows] = True, ids, scores


def _within_range(
    directions: np.ndarray, axes: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (range, direction) index pairs where the direction's coordinate on the range's axis is in range."""
    axis_order, matches = np.argsort(axes), []
    for range_idx in np.split(axis_order, find_run_offsets(axes[axis_order])[1:-1]):
        values = directions[:, axes[range_idx[0]]]
        order = np.argsort(values)
        starts, ends = np.searchsorted(values[order], [low[range_idx], high[range_idx]])
        run_idx, offsets = expand_runs(ends - starts)
        matches.append([range_idx[run_idx], order[starts[run_idx] + offsets]])
    return tuple(np.hstack(matches))


def _as_scores(products: np.ndarray) -> np.ndarray:
    return (
        np.clip(products, _LOWEST, _HIGHEST) if products.dtype == object else products
    ).astype(np.int64)
