"""The toxicity model computes correct gradients and classifies held-out documents as toxic or clean."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm import gru, jobs, toxicity_model
from milepost.llm.toxicity import fit_toxicity, score_toxicity
from milepost.llm.toxicity_model import WINDOW_WORDS, _compute_word_signatures
from tests.llm.support import (
    collect_by_id,
    collect_and_check_rows,
    documents,
    edge_case_rows,
    generate_text,
    read_table_rows,
    read_texts_by_id,
)

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic insults. They share a stem so the model can learn from character-level features.
INSULTS = [f"grobnik{suffix}" for suffix in ("", "s", "ish", "ery", "oid")]


def generate_toxic_text(n_words, seed):
    rng = random.Random(seed)
    words = generate_text(n_words, seed).split()
    for _ in range(3):
        words.insert(rng.randrange(n_words), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(80, n) if n % 4 == 0 else generate_text(80, n))
        for n in range(100, 500)
    ] + edge_case_rows()
    labels = [(n, int(n % 4 == 0)) for n in range(100, 500)] + [
        (1, 0),
        (2, 0),
        (5, 0),
        (5, 0),
        (4, None),
        (None, 1),
    ]
    return fit_toxicity(
        documents(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def collect_toxicity_scores(spark, model, texts):
    rows = list(enumerate(texts))
    scored_rows = collect_and_check_rows(
        score_toxicity(documents(spark, rows), model), rows
    )
    return [
        row["toxicity"] for row in sorted(scored_rows, key=lambda row: row["doc_id"])
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(7, 3))
    logit_grads = rng.normal(size=3)
    windows = np.array(
        [[0, 1, 2, 3], [2, 3, 4, 5], [6, gru.PADDING, gru.PADDING, gru.PADDING]]
    ).T
    weight_grads, input_grads = gru.compute_gradients(
        weights, gru.window_logits(weights, inputs, windows, True)[1], logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    gru.window_logits(weights, inputs, windows)[0] @ logit_grads
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def reference_logit(weights, inputs):
    """Compute the logit for one window with an unbatched, word-by-word forward pass."""
    padded = np.vstack(
        [inputs, np.zeros((WINDOW_WORDS - len(inputs), inputs.shape[1]))]
    )
    states_by_direction = []
    for direction, step in enumerate((1, -1)):
        w_input, w_recurrent, bias = (
            weights[name][:, direction] for name in ("input", "recurrent", "gate_bias")
        )
        states = [np.zeros(w_recurrent.shape[-1])]
        for word in padded[::step]:
            update, reset = (
                1
                / (
                    1
                    + np.exp(
                        -word @ w_input[n] - states[-1] @ w_recurrent[n] - bias[n, 0]
                    )
                )
                for n in (0, 1)
            )
            candidate = np.tanh(
                word @ w_input[2] + bias[2, 0] + reset * (states[-1] @ w_recurrent[2])
            )
            states.append((1 - update) * states[-1] + update * candidate)
        states_by_direction.append(states[1:][::step])
    states = np.hstack(states_by_direction)[: len(inputs)]
    attention = np.exp(states @ weights["attention"])
    return (
        (attention / attention.sum()).T @ states @ weights["output"] + weights["bias"]
    ).item()


def test_batched_scores_match_per_window_reference(model, monkeypatch):
    texts = [
        generate_text(n_words, n_words) for n_words in (1, 31, 32, 33, 56, 57, 300)
    ] + [generate_toxic_text(100, 1), generate_toxic_text(8, 2)]
    monkeypatch.setattr(toxicity_model, "_WINDOWS_AT_ONCE", 5)
    monkeypatch.setattr(toxicity_model, "_BYTES_AT_ONCE", 1000)
    for text, score in zip(texts, toxicity_model.predict(model, pa.array(texts))):
        slots = np.vstack(
            [
                toxicity_model._assign_feature_slots(
                    _compute_word_signatures(pa.array([word]))[0]
                )[1]
                for word in text.split()
            ]
        )
        inputs = toxicity_model._build_inputs(
            slots, model.evidence[slots], model.embeddings
        )
        last_start = max(0, len(inputs) - WINDOW_WORDS)
        window_starts = [*range(0, last_start, toxicity_model.STRIDE_WORDS), last_start]
        max_logit = max(
            reference_logit(model.network, inputs[start : start + WINDOW_WORDS])
            for start in window_starts
        )
        assert np.log(score / (1 - score)) == pytest.approx(max_logit, abs=1e-3)


def test_held_out_labels_do_not_affect_scores(spark):
    docs_df = documents(
        spark,
        [
            (n, generate_toxic_text(40, n) if n % 4 == 0 else generate_text(40, n))
            for n in range(60)
        ],
    )
    true_labels = [(n, int(n % 4 == 0)) for n in range(60)]
    flipped_labels = [
        (n, label ^ (zlib.crc32(str(n).encode()) % 5 == 0)) for n, label in true_labels
    ]
    models = (
        jobs.toxicity_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
        for labels in (true_labels, flipped_labels)
    )
    scores, flipped_scores = (
        toxicity_model.predict(
            fitted, pa.array([generate_text(40, 1), generate_toxic_text(40, 4)])
        )
        for fitted in models
    )
    assert true_labels != flipped_labels and scores.tolist() == flipped_scores.tolist()


def test_job_is_accurate_on_held_out_documents(spark, sample_root):
    predictions = collect_by_id(jobs.toxicity_scores(spark, sample_root))
    assert predictions.keys() == read_texts_by_id(sample_root).keys()
    for doc_id, row in predictions.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out = [
        label
        for label in read_table_rows(sample_root, "labels")
        if predictions[label["doc_id"]]["held_out"]
    ]
    clean, toxic = (
        np.array(
            [predictions[r["doc_id"]]["score"] for r in held_out if r["toxic"] == label]
        )
        for label in (0, 1)
    )
    assert (
        (toxic[:, None] > clean).mean() > 0.95
        and (toxic >= 0.5).mean() >= 0.6
        and (clean >= 0.5).mean() < 0.02
    )


def test_scores_unseen_texts_unseen_spellings_and_end_of_long_text(spark, model):
    long_text = generate_text(70_000, "long")
    assert (
        max(
            collect_toxicity_scores(
                spark, model, [*(generate_text(80, -n) for n in range(20)), long_text]
            )
        )
        < 0.5
    )
    unseen_spelling = (
        f"{generate_text(20, 1)} GROBNIKARIAN!! {generate_text(5, 2)} Grobnikette"
    )
    toxic_texts = [
        *(generate_toxic_text(80, -n) for n in range(20)),
        unseen_spelling,
        f"{long_text[:30_000]} {generate_toxic_text(20, 3)}",
    ]
    assert min(collect_toxicity_scores(spark, model, toxic_texts)) >= 0.5
    clean_score, toxic_suffix_score = collect_toxicity_scores(
        spark, model, [long_text, f"{long_text} {INSULTS[0]}"]
    )
    assert toxic_suffix_score > 10 * clean_score


def test_document_length_does_not_lower_toxic_passage_score(spark, model):
    words = f"{generate_text(70_000, 'long')} {generate_toxic_text(20, 3)}".split()
    passage_score, doc_score = collect_toxicity_scores(
        spark, model, [" ".join(words[-WINDOW_WORDS:]), " ".join(words)]
    )
    assert doc_score >= jobs.TOXIC_FROM and doc_score >= passage_score - 1e-6


def test_unicode_spaces_and_punctuation_separate_words(spark, model):
    texts = [
        generate_toxic_text(80, 0).replace(" ", separator)
        for separator in " \u00a0\u200b\u2014\u3000\u3002\U00010100"
    ]
    ascii_score, *unicode_scores = collect_toxicity_scores(spark, model, texts)
    assert ascii_score >= 0.5 and unicode_scores == pytest.approx(
        [ascii_score] * len(unicode_scores)
    )


@pytest.mark.parametrize("letter, other", ["ab", "éè", "山川"])
def test_every_character_of_a_long_word_affects_its_signature(letter, other):
    words = [letter * i + other + letter * (99 - i) for i in range(100)]
    assert len(
        {_compute_word_signatures(pa.array([word]))[0].tobytes() for word in words}
    ) == len(words)


def test_edge_case_rows_are_scored(spark, model):
    scored_rows = collect_and_check_rows(
        score_toxicity(documents(spark, edge_case_rows()), model), edge_case_rows()
    )
    assert all(0 <= row["toxicity"] < 0.5 for row in scored_rows)
    assert np.ptp([row["toxicity"] for row in scored_rows if not row["text"]]) < 1e-6


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    untrained_model = fit_toxicity(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert collect_toxicity_scores(
        spark, untrained_model, [None, generate_toxic_text(500, 0)]
    ) == pytest.approx([0.1, 0.1])
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()
