"""Set operations on posting lists (strictly increasing id arrays) using galloping search (Bentley and Yao 1976).

Each search resumes from the position found for an earlier id, so matching a short list against a long one takes time
logarithmic in the gaps. The searches are vectorized, so many advance in a single array operation.
"""

from collections.abc import Sequence

import numpy as np


def search_sorted(ids: np.ndarray, postings: np.ndarray) -> np.ndarray:
    """Return the left insertion point in ``postings`` for each of ``ids``.

    The first id is located first, then the middle one, then those at the quartiles, and so on. Each search starts
    from the position of the nearest preceding id that has already been located.
    """
    positions = np.zeros(len(ids), np.int64)
    if len(ids) and len(postings):
        positions[:1] = _galloping_search(ids[:1], postings, positions[:1])
        for level in reversed(range((len(ids) - 1).bit_length())):
            indices = np.arange(1 << level, len(ids), 2 << level)
            positions[indices] = _galloping_search(
                ids[indices], postings, positions[indices - (1 << level)]
            )
    return positions


def isin_sorted(ids: np.ndarray, postings: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``ids`` that are present in ``postings``."""
    return (
        postings.take(search_sorted(ids, postings), mode="clip") == ids
        if len(postings)
        else np.zeros(len(ids), bool)
    )


def difference(ids: np.ndarray, *posting_lists: np.ndarray) -> np.ndarray:
    """Return the ids that are in none of the posting lists."""
    for postings in posting_lists:
        ids = ids[~isin_sorted(ids, postings)]
    return ids


def union(posting_lists: Sequence[np.ndarray]) -> np.ndarray:
    """Return the deduplicated k-way merge. An id's index is the sum of its insertion points in the disjoint parts."""
    parts = []
    for ids in sorted(posting_lists, key=len, reverse=True):
        parts.append(difference(ids, *parts))
    merged = np.zeros(sum(map(len, parts)), np.int64)
    for ids in parts:
        merged[
            sum(
                np.arange(len(ids)) if part is ids else search_sorted(ids, part)
                for part in parts
            )
        ] = ids
    return merged


def _galloping_search(
    ids: np.ndarray, postings: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Find insertion points from ``starts`` by doubling the step until it overshoots, then binary searching."""
    positions = starts.copy()
    steps = np.ones(len(ids), np.int64)
    active = np.arange(len(ids))

    def advance(indices: np.ndarray) -> np.ndarray:
        probes = positions[indices] + steps[indices]
        can_advance = (probes <= len(postings)) & (
            postings.take(probes - 1, mode="clip") < ids[indices]
        )
        positions[indices[can_advance]] = probes[can_advance]
        return indices[can_advance]

    while len(active := advance(active)):
        steps[active] *= 2
    active = np.arange(len(ids))
    while len(active := active[steps[active] > 1]):
        steps[active] //= 2
        advance(active)
    return positions
