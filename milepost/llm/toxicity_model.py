"""Toxicity classifier built on the ``gru`` network: feature extraction, window pooling and training.

Each word has a whole-word feature plus prefix and suffix character features, which generalize to unseen spellings.
Every feature is hashed to a slot with a learned embedding and a log-count ratio (``evidence``): the smoothed log
odds that a document containing the feature is toxic (Wang and Manning 2012).
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.arrays import (
    sizes_to_offsets,
    sliding_uint64,
    expand_runs,
    flatten_bytes,
    mix64,
    text_chunk_slices,
)
from milepost.llm.gru import (
    PADDING,
    Adam,
    Weights,
    compute_gradients,
    init_weights,
    sigmoid,
    window_logits,
)
from milepost.llm.words import is_letter, find_word_ranges

WINDOW_WORDS, STRIDE_WORDS = 32, 24

# Lengths of the prefix and suffix features, in UTF-8 bytes.
_PREFIXES, _SUFFIXES = (3, 4, 5, 6, 7, 8), (4, 6)
_FEATURES = 1 + len(_PREFIXES) + len(_SUFFIXES)
_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# Maximum word length fully covered by the first, middle and last eight bytes.
_PIECE_BYTES = 24

_SLOT_BITS = 21
_EMBEDDINGS = 1 << 16
_EMBEDDING_SIZE = 4
_UNITS = 8
_FOLDS, _PSEUDO_COUNT = 8, 4.0
_BATCH_PER_LABEL = 8
_LEARNING_RATE = 0.04
_EMBEDDING_RATE = 0.2
_BYTES_AT_ONCE, _WINDOWS_AT_ONCE = 2 << 20, 2048


class ToxicityModel(NamedTuple):
    """A trained classifier with a fixed size of about 9 MB."""

    network: Weights
    embeddings: np.ndarray
    evidence: np.ndarray


def predict(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Return the probability that each text is toxic, pooled over all its overlapping windows."""
    scores = np.zeros(len(texts))
    for chunk in text_chunk_slices(texts, _BYTES_AT_ONCE):
        signatures, text_offsets = _compute_word_signatures(texts[chunk])
        starts, ends, window_offsets = _window_ranges(text_offsets)
        logits = []
        for batch_start in range(0, len(starts), _WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            first_word = starts[batch_start]
            word_ids, slots = _assign_feature_slots(
                signatures[:, first_word : starts[batch][-1] + WINDOW_WORDS]
            )
            windows = np.append(word_ids, PADDING)[
                _window_indices(starts[batch] - first_word, ends[batch] - first_word)
            ]
            inputs = _build_inputs(slots, model.evidence[slots], model.embeddings)
            logits.append(window_logits(model.network, inputs, windows)[0])
        scores[chunk] = sigmoid(
            _pool_windows(np.concatenate(logits).astype(float), window_offsets)[0]
        )
    return scores


def train(
    texts: pa.Array, labels: np.ndarray, toxic_share: float, steps: int, seed: int = 0
) -> ToxicityModel:
    """Fit a model on full labelled texts and calibrate it to the class prior ``toxic_share``.

    Batches are class-balanced. Training uses out-of-fold log-count ratios so that the network learns how reliable
    the ratios are on unseen texts.
    """
    rng = np.random.default_rng(seed)
    network = init_weights(_FEATURES + 2 * _EMBEDDING_SIZE, _UNITS, rng)
    embeddings = np.zeros((_EMBEDDINGS, _EMBEDDING_SIZE), np.float32)
    examples = _build_deduplicated_examples(texts, labels)
    examples_by_label = [
        [example for example in examples if example.label == label] for label in (0, 1)
    ]
    counts = _count_features(examples)
    if all(examples_by_label):
        counts_by_fold = (
            _count_features([example for example in examples if example.fold == fold])
            for fold in range(_FOLDS)
        )
        oof_log_ratios = [
            _feature_log_ratios(counts - fold_counts).astype(np.float16)
            for fold_counts in counts_by_fold
        ]
        optimizer = Adam(network)
        for step in range(steps):
            batch = [
                group[i]
                for group in examples_by_label
                for i in rng.integers(len(group), size=_BATCH_PER_LABEL)
            ]
            weight_grads = _train_step(network, embeddings, oof_log_ratios, batch)
            optimizer.step(
                weight_grads, _LEARNING_RATE * min(1, 2 * (1 - step / steps))
            )
    network["bias"] += np.log(toxic_share / (1 - toxic_share))
    return ToxicityModel(network, embeddings, _feature_log_ratios(counts))


class _Example(NamedTuple):
    words: np.ndarray
    slots: np.ndarray
    label: int
    fold: int


def _build_deduplicated_examples(texts: pa.Array, labels: np.ndarray) -> list[_Example]:
    """Build one example per MinHash and label, so that rare words in near-duplicates do not look predictive."""
    examples = {}
    for i, label in enumerate(labels):
        signatures, _ = _compute_word_signatures(texts[i : i + 1])
        shingles = signatures[0]
        for _ in range(min(4, len(shingles) - 1)):
            shingles = mix64(shingles[:-1]) + shingles[1:]
        minhash = int(shingles.min(initial=2**64 - 1))
        if (minhash, label) not in examples:
            examples[minhash, label] = _Example(
                *_assign_feature_slots(signatures), label, minhash % _FOLDS
            )
    return list(examples.values())


def _count_features(examples: Sequence[_Example]) -> np.ndarray:
    counts = np.zeros((2, 1 << _SLOT_BITS), np.float32)
    for example in examples:
        counts[example.label, example.slots] += 1
    return counts


def _feature_log_ratios(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=1, keepdims=True) + 1
    clean, toxic = counts * (totals.sum() / totals) + _PSEUDO_COUNT
    return np.log(toxic / clean) / 2


def _train_step(
    network: Weights,
    embeddings: np.ndarray,
    oof_log_ratios: Sequence[np.ndarray],
    batch: Sequence[_Example],
) -> Weights:
    """Update the embeddings in place and return the log loss gradients with respect to the network weights."""
    slots = np.vstack([example.slots[example.words] for example in batch])
    log_ratios = np.vstack(
        [
            oof_log_ratios[example.fold][example.slots][example.words]
            for example in batch
        ]
    )
    starts, ends, window_offsets = _window_ranges(
        sizes_to_offsets([len(example.words) for example in batch])
    )
    logits, trace = window_logits(
        network,
        _build_inputs(slots, log_ratios, embeddings),
        _window_indices(starts, ends),
        keep_steps=True,
    )
    pooled_logits, window_weights = _pool_windows(logits, window_offsets)
    errors = (sigmoid(pooled_logits) - [example.label for example in batch]) / len(
        batch
    )
    logit_grads = (window_weights * np.repeat(errors, np.diff(window_offsets))).astype(
        np.float32
    )
    weight_grads, input_grads = compute_gradients(network, trace, logit_grads)
    word_updates, affix_updates = np.hsplit(
        _EMBEDDING_RATE * input_grads[:, _FEATURES:], 2
    )
    for feature, rows in enumerate(slots.T % _EMBEDDINGS):
        for column, update in zip(
            embeddings.T,
            (affix_updates / (_FEATURES - 1) if feature else word_updates).T,
        ):
            np.subtract.at(column, rows, update)
    return weight_grads


def _compute_word_signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each lowercased word's signature (hash, first and last eight bytes) and each text's word offset."""
    data, text_offsets = flatten_bytes(pc.utf8_lower(texts))
    starts, ends = _find_word_boundaries(data, text_offsets)
    byte_windows = sliding_uint64(data)
    lengths = ends - starts
    affix_lengths = np.minimum(lengths, 8)
    prefix = byte_windows[starts] & _LOW_BYTES[affix_lengths]
    suffix = byte_windows[ends - affix_lengths] << (64 - 8 * affix_lengths).astype(
        np.uint64
    )
    middle = (
        byte_windows[starts + (lengths - affix_lengths) // 2]
        & _LOW_BYTES[affix_lengths]
    )
    word_hashes = mix64(mix64(prefix + lengths.astype(np.uint64)) + suffix) + middle
    return np.array([word_hashes, prefix, suffix]), np.searchsorted(
        starts, text_offsets
    )


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets in UTF-8 texts, splitting words over ``_PIECE_BYTES`` into consecutive pieces.

    Each wide character counts as a separate word because Chinese and Japanese have no word delimiters.
    """
    char_starts = np.flatnonzero(data >= 0xC0)
    char_sizes = 2 + (data[char_starts] >= 0xE0) + (data[char_starts] >= 0xF0)
    char_ids, encodings = pd.factorize(
        sliding_uint64(data)[char_starts] & _LOW_BYTES[char_sizes]
    )
    characters = [
        encoding.to_bytes(4, "little").decode()[0] for encoding in encodings.tolist()
    ]
    is_separator = np.array(
        [_is_separator(character) for character in characters], bool
    )[char_ids]
    is_wide = np.array(
        [unicodedata.east_asian_width(character) == "W" for character in characters],
        bool,
    )[char_ids]
    in_word = is_letter(data) | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)
    separator_idx, offset = expand_runs(char_sizes[is_separator])
    in_word[char_starts[is_separator][separator_idx] + offset] = False
    starts, ends = find_word_ranges(
        in_word,
        np.concatenate(
            [
                text_offsets,
                char_starts[is_wide],
                char_starts[is_wide] + char_sizes[is_wide],
            ]
        ),
    )
    word_idx, piece_idx = expand_runs(-((starts - ends) // _PIECE_BYTES))
    starts = starts[word_idx] + piece_idx * _PIECE_BYTES
    return starts, np.minimum(starts + _PIECE_BYTES, ends[word_idx])


def _is_separator(character: str) -> bool:
    return (
        unicodedata.category(character).startswith(("Z", "P", "Cc"))
        or character == "\N{ZERO WIDTH SPACE}"
    )


def _assign_feature_slots(signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign ids to distinct words and hash their features to slots: the whole word first, then its affixes."""
    word_ids, word_hashes = pd.factorize(signatures[0])
    occurrence_idx = np.empty(len(word_hashes), np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    prefix, suffix = signatures[1:, occurrence_idx]
    features = [
        word_hashes,
        *(prefix & _LOW_BYTES[n] for n in _PREFIXES),
        *(suffix >> (64 - 8 * n) for n in _SUFFIXES),
    ]
    multipliers = mix64(np.arange(1, _FEATURES + 1)) | 1
    return word_ids.astype(np.int32), (
        np.column_stack(features) * multipliers >> (64 - _SLOT_BITS)
    ).astype(np.int32)


def _build_inputs(
    slots: np.ndarray, log_ratios: np.ndarray, embeddings: np.ndarray
) -> np.ndarray:
    word_vectors, *affix_vectors = embeddings.take(slots.T % _EMBEDDINGS, axis=0)
    return np.hstack(
        [log_ratios, word_vectors, sum(affix_vectors) / len(affix_vectors)],
        dtype=np.float32,
    )


def _window_ranges(
    text_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's first word index, the end index of its text, and each text's window offset.

    The last window is aligned to the end of its text. An empty text gets one fully padded window.
    """
    last_start = np.maximum(np.diff(text_offsets) - WINDOW_WORDS, 0)
    counts = 1 - last_start // -STRIDE_WORDS
    text_idx, window_idx = expand_runs(counts)
    return (
        text_offsets[text_idx]
        + np.minimum(window_idx * STRIDE_WORDS, last_start[text_idx]),
        text_offsets[text_idx + 1],
        sizes_to_offsets(counts),
    )


def _window_indices(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    indices = starts + np.arange(WINDOW_WORDS)[:, None]
    return np.where(indices < ends, indices, PADDING)


def _pool_windows(
    logits: np.ndarray, window_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Max-pool the window logits of each text so that clean content cannot dilute a toxic passage.

    Also returns softmax weights that distribute each text's gradient over its windows during training. Softmax is
    used because an untrained network cannot yet identify the most toxic window.
    """
    sizes = np.diff(window_offsets)
    max_logits = np.maximum.reduceat(logits, window_offsets[:-1])
    odds = np.exp(logits - np.repeat(max_logits, sizes))
    totals = np.add.reduceat(odds, window_offsets[:-1])
    return max_logits, odds / np.repeat(totals, sizes)
