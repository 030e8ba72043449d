"""Exchange clustering of words into classes (Kneser and Ney 1993), distributed as in Uszkoreit and Brants (2008).

The objective is the corpus likelihood under a class bigram model. Each pass takes half the words and reassigns each
to the class with the largest likelihood gain. Because these words move simultaneously, a pass is accepted only if the
exact likelihood does not decrease; otherwise the subset is split in half and each half is retried. A sweep ends once
every word has been processed, and sweeps repeat until the gain falls below the convergence tolerance.

``word_classes`` runs the passes on Spark.
"""

import logging
from typing import NamedTuple, Protocol, Self

import numpy as np
import pandas as pd

from milepost.llm.arrays import chunk_slices, find_run_offsets

_log = logging.getLogger(__name__)

# One class is reserved for end-of-text and one for words too rare to cluster. Their membership is fixed.
END_CLASS, RARE_CLASS, FIRST_OPEN_CLASS = range(3)

GROUPS = 16

# In nats per token: stop after a sweep that reduces perplexity by less than 0.1%.
_CONVERGENCE_TOLERANCE = 1e-3

_TERMS_PER_BATCH = 1 << 17

# Most context counts are this small. For each value, a single matrix product computes the gains for all words.
_SMALL_COUNTS = (1, 2, 3, 4)


class Turn(NamedTuple):
    """The subset of words updated in one pass: those whose permuted id in this ``sweep`` is ``remainder`` mod ``modulus``.

    Word ids are assigned in random order and bucketed into ``GROUPS`` groups. Each sweep permutes the groups again,
    because neighbouring words that are always updated together would oscillate.
    """

    sweep: int = 0
    modulus: int = 1
    remainder: int = 0

    def halves(self) -> list["Turn"]:
        return [
            Turn(self.sweep, 2 * self.modulus, self.remainder + shift)
            for shift in (self.modulus, 0)
        ]

    def is_part_of(self, other: "Turn") -> bool:
        is_refinement = self.sweep == other.sweep and self.modulus % other.modulus == 0
        return is_refinement and self.remainder % other.modulus == other.remainder

    def includes(self, word_ids: np.ndarray) -> np.ndarray:
        return (
            word_ids - word_ids % GROUPS + self._lots()[word_ids % GROUPS]
        ) % self.modulus == self.remainder

    def groups(self) -> list[int]:
        """Return the groups that contain words in this subset."""
        return np.flatnonzero(
            (self._lots() - self.remainder) % min(self.modulus, GROUPS) == 0
        ).tolist()

    def _lots(self) -> np.ndarray:
        return np.random.default_rng(self.sweep).permutation(GROUPS)


class Classes(Protocol):
    """A word-to-class assignment with its class bigram counts, indexed by preceding (row) and following (column) class."""

    bigrams: np.ndarray

    def exchanged(self, turn: Turn) -> tuple[Self, int]:
        """Return the assignment after moving each word in ``turn`` to its best class, and the number of words moved."""


def cluster_words[C: Classes](classes: C, max_passes: int | None = None) -> C:
    """Run exchange passes until convergence. If ``max_passes`` is reached first, log a warning and stop."""
    n_passes = 0
    n_sweeps = 0
    converged = not classes.bigrams[FIRST_OPEN_CLASS:].any()
    while not converged:
        pending = Turn(n_sweeps).halves()
        prev_log_likelihood = log_likelihood(classes.bigrams)
        n_sweeps = n_sweeps + 1
        while pending:
            if max_passes is not None and n_passes >= max_passes:
                _log.warning(
                    "Clustering stopped at its limit of %d passes, before the classes had settled",
                    max_passes,
                )
                return classes
            turn, n_passes = pending.pop(), n_passes + 1
            proposed, n_moved = classes.exchanged(turn)
            if log_likelihood(proposed.bigrams) >= log_likelihood(classes.bigrams):
                classes = proposed
            elif n_moved > 1:
                pending += turn.halves()
        gain = (
            log_likelihood(classes.bigrams) - prev_log_likelihood
        ) / classes.bigrams.sum()
        _log.info(
            "The sweep that ended with pass %d gained %.5f nats per token",
            n_passes,
            gain,
        )
        converged = gain < _CONVERGENCE_TOLERANCE
    return classes


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return _n_log_n(bigrams).sum() - 2 * _n_log_n(bigrams.sum(axis=1)).sum()


def best_classes(
    contexts: np.ndarray, current_classes: np.ndarray, bigrams: np.ndarray
) -> np.ndarray:
    """Run the exchange step: find each word's maximum-likelihood non-reserved class, holding all other words fixed.

    ``contexts[word, side]`` holds per-class counts of the other words that follow it (side 0) or precede it (side 1).
    The last entry counts how often the word is adjacent to itself.
    """
    stacked_bigrams = np.vstack([bigrams.T, bigrams])
    class_counts = bigrams.sum(axis=1)
    context_counts = contexts[:, :, :-1].reshape(len(contexts), len(stacked_bigrams))
    gains = -2 * _insertion_gain(
        class_counts[None],
        np.zeros(len(context_counts), np.int64),
        contexts[:, 0].sum(axis=1),
        current_classes,
    )
    gains += _context_gain(stacked_bigrams, context_counts, current_classes)
    gains += _intersection_correction(contexts, current_classes, bigrams)
    # Exclude empty classes: any word would gain from moving there alone, but not if all the others move there too.
    gains[:, class_counts == 0] = -np.inf
    return FIRST_OPEN_CLASS + gains[:, FIRST_OPEN_CLASS:].argmax(axis=1)


def _context_gain(
    stacked_bigrams: np.ndarray, context_counts: np.ndarray, current_classes: np.ndarray
) -> np.ndarray:
    """Sum each word's ``_insertion_gain`` over its counts in all rows of ``stacked_bigrams``."""
    baseline = _n_log_n(stacked_bigrams)
    gains = sum(
        (context_counts == count).astype(float)
        @ (_n_log_n(stacked_bigrams + count) - baseline)
        for count in _SMALL_COUNTS
    )
    nonzero_indices = np.flatnonzero(context_counts > 0)
    words = nonzero_indices // len(stacked_bigrams)
    counts = context_counts.take(nonzero_indices)
    rows = nonzero_indices - words * len(stacked_bigrams)
    large_indices = np.flatnonzero(counts > _SMALL_COUNTS[-1])
    offsets = find_run_offsets(words[large_indices])
    for chunk in chunk_slices(offsets, _TERMS_PER_BATCH // stacked_bigrams.shape[1]):
        indices = large_indices[offsets[chunk.start] : offsets[chunk.stop]]
        terms = _insertion_gain(
            stacked_bigrams,
            rows[indices],
            counts[indices],
            current_classes[words[indices]],
        )
        gains[words[large_indices[offsets[chunk]]]] += np.add.reduceat(
            terms, offsets[chunk] - offsets[chunk.start]
        )
    current_indices = rows * stacked_bigrams.shape[1] + current_classes.take(words)
    reinsertion_gains = baseline.take(current_indices) - _n_log_n(
        stacked_bigrams.take(current_indices) - counts
    )
    gains[np.arange(len(context_counts)), current_classes] = np.bincount(
        words, reinsertion_gains, len(context_counts)
    )
    return gains


def _insertion_gain(
    cells: np.ndarray, rows: np.ndarray, counts: np.ndarray, current_classes: np.ndarray
) -> np.ndarray:
    """Return the n log n gain from adding a count to each class in its row, after removing it from its current class."""
    # Most counts are small and repeat, so deduplicating (count, row) pairs avoids most of the logarithms.
    codes, unique_keys = pd.factorize(counts.astype(np.int64) * len(cells) + rows)
    deltas, row = np.divmod(unique_keys, len(cells))
    gains = (_n_log_n(cells[row] + deltas[:, None]) - _n_log_n(cells)[row])[codes]
    current_cells = cells[rows, current_classes]
    gains[np.arange(len(rows)), current_classes] = _n_log_n(current_cells) - _n_log_n(
        current_cells - counts
    )
    return gains


def _intersection_correction(
    contexts: np.ndarray, current_classes: np.ndarray, bigrams: np.ndarray
) -> np.ndarray:
    """Return the gain correction for cells where the rows and columns of a move's source and target classes intersect."""
    (successors, predecessors), self_counts = (
        contexts[:, :, :-1].swapaxes(0, 1),
        contexts[:, 0, -1:],
    )
    source_idx = np.arange(len(current_classes))[:, None], current_classes[:, None]
    gains = (
        _interaction_gain(bigrams.diagonal(), successors, predecessors, self_counts)
        + _interaction_gain(
            bigrams.diagonal()[source_idx[1]],
            -successors[source_idx],
            -predecessors[source_idx],
            -self_counts,
        )
        + _interaction_gain(
            bigrams.T[current_classes], successors[source_idx], -predecessors, 0
        )
        + _interaction_gain(
            bigrams[current_classes], -successors, predecessors[source_idx], 0
        )
    )
    gains[source_idx] = 0
    return gains


def _interaction_gain(
    cells: np.ndarray,
    row_deltas: np.ndarray,
    col_deltas: np.ndarray,
    extra_deltas: np.ndarray | int,
) -> np.ndarray:
    """Return the n log n gain from applying all three deltas together, minus the separate row and column gains."""
    terms = np.broadcast_arrays(cells, row_deltas, col_deltas, extra_deltas)
    gains = np.zeros(terms[0].shape)
    affected = np.divmod(
        np.flatnonzero((row_deltas != 0) & (col_deltas != 0) | (extra_deltas != 0)),
        gains.shape[1],
    )
    cell, row_delta, col_delta, extra_delta = (term[affected] for term in terms)
    additive_estimate = (
        _n_log_n(cell + row_delta) + _n_log_n(cell + col_delta) - _n_log_n(cell)
    )
    gains[affected] = (
        _n_log_n(cell + row_delta + col_delta + extra_delta) - additive_estimate
    )
    return gains


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
