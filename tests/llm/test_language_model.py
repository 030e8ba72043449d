"""Test that the class model recovers known word classes, is normalized, and matches the reference formulas."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from milepost.llm import exchange, jobs, word_pairs
from milepost.llm.exchange import END_CLASS, RARE_CLASS
from milepost.llm.language_model import fit_and_score, fit_class_model, score_texts
from milepost.llm.word_classes import BroadcastClasses, TableClasses, init_classes
from milepost.llm.word_pairs import count_pairs
from milepost.operators.skew import BROADCAST_BYTES_CONF
from milepost.session import session_settings
from tests.llm.support import (
    collect_by_id,
    collect_and_check_rows,
    documents,
    edge_case_rows,
    read_texts_by_id,
)
from tests.support import assert_same_rows, collect_tuples


def reference_tokenize(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0d]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        "",
    ]


def collect_word_classes(model):
    return {
        row["word"].decode(): row["class"]
        for row in model.vocabulary.toArrow().to_pylist()
    }


def assert_base_columns(row, text, counts):
    tokens = reference_tokenize(text)
    smoothed_total = counts.total() + len(counts) + 1
    assert (row["n_tokens"], row["n_known"]) == (
        len(tokens),
        sum(token in counts for token in tokens),
    )
    assert row["base_score"] == pytest.approx(
        sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
    )


def test_job_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_root
):
    texts = read_texts_by_id(sample_root)
    actual = collect_by_id(jobs.language_scores(spark, sample_root))
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out
        for token in reference_tokenize(texts[doc_id])
    )
    assert actual.keys() == texts.keys() and {
        row["train_tokens"] for row in actual.values()
    } == {counts.total()}
    for doc_id, row in actual.items():
        assert row["held_out"] == (doc_id in held_out)
        assert_base_columns(row, texts[doc_id], counts)
    assert sum(
        actual[doc_id]["score"] > actual[doc_id]["base_score"] for doc_id in held_out
    ) > 0.8 * len(held_out)


def test_exchange_clustering_separates_synthetic_parts_of_speech(spark):
    rng = random.Random(0)
    pos_tags = ["article", "noun", "verb"]
    sentences = [
        " ".join(f"{tag}{rng.randrange(12)}" for tag in pos_tags * 4)
        for _ in range(300)
    ]
    model = fit_class_model(documents(spark, list(enumerate(sentences))), n_classes=8)
    class_tag_pairs = {
        (row["class"], row["word"].rstrip(b"0123456789"))
        for row in model.frequent.to_pylist()
    }
    assert len(class_tag_pairs) == len({class_id for class_id, _ in class_tag_pairs})
    scores = collect_by_id(
        score_texts(
            documents(
                spark, [(1, "article1 noun2 verb3"), (2, "verb3 noun2 article1")]
            ),
            model,
        )
    )
    assert scores[1]["perplexity"] < 12 < 100 < scores[2]["perplexity"]


def test_broadcast_word_limit_does_not_affect_clustering(spark):
    rng = random.Random(0)
    pos_tags = ["article", "noun", "verb" * 20]
    sentences = [
        " ".join(f"{tag}{rng.randrange(12)}" for tag in pos_tags * 4)
        for _ in range(300)
    ]
    docs = documents(spark, list(enumerate(sentences)))
    limited_model, full_model = (
        fit_class_model(docs, n_classes=8, broadcast_words=limit) for limit in (5, 1000)
    )
    assert (
        collect_word_classes(limited_model) == collect_word_classes(full_model)
        and RARE_CLASS not in collect_word_classes(limited_model).values()
    )
    expected = collect_by_id(score_texts(docs, full_model))
    for doc_id, row in collect_by_id(score_texts(docs, limited_model)).items():
        assert (
            row["score"] == pytest.approx(expected[doc_id]["score"])
            and row["perplexity"] < 13
        )


def test_rejected_passes_are_retried_until_convergence(caplog):
    # Words 1 to 16 alternate with words 17 to 32. The fake proposes a bad clustering if over four words move at once.
    text = np.append(np.random.default_rng(0).integers(16, size=(2000, 2)) + [1, 17], 0)
    expected = np.repeat([END_CLASS, 2, 3], [1, 16, 16])
    initial_classes = np.repeat([END_CLASS, 2, 3], [1, 4, 28])

    class FakeWordClasses:
        def __init__(self, classes):
            self.classes = classes
            self.bigrams = count_class_bigrams(text, classes, 5)

        def exchanged(self, turn):
            active_words = 1 + np.flatnonzero(turn.includes(np.arange(1, 33)))
            proposed = self.classes.copy()
            proposed[active_words] = expected[active_words]
            if len(active_words) > 4:
                proposed[1:] = 4
            return FakeWordClasses(proposed), (proposed != self.classes).sum()

    assert (
        exchange.cluster_words(FakeWordClasses(initial_classes), 8).classes != expected
    ).any() and "limit of 8" in caplog.text
    caplog.clear()
    assert (
        exchange.cluster_words(FakeWordClasses(initial_classes)).classes == expected
    ).all() and "limit" not in caplog.text


def count_class_bigrams(text, classes, n_classes):
    flat_indices = np.roll(classes[text], 1) * n_classes + classes[text]
    return np.bincount(flat_indices, minlength=n_classes**2).reshape(
        n_classes, n_classes
    )


def brute_force_best_classes(text, classes, word, n_classes):
    """Return the non-reserved classes for ``word`` that maximize the text's log-likelihood, summed over tokens."""
    scores = {}
    for candidate in set(classes[text]) - {END_CLASS, RARE_CLASS}:
        assignment = np.where(np.arange(len(classes)) == word, candidate, classes)
        token_classes = assignment[text]
        class_counts = np.bincount(assignment[text])
        bigrams = count_class_bigrams(text, assignment, n_classes)
        transitions = (
            bigrams[np.roll(token_classes, 1), token_classes]
            / class_counts[np.roll(token_classes, 1)]
        )
        scores[candidate] = np.log(
            transitions * np.bincount(text)[text] / class_counts[token_classes]
        ).sum()
    return {
        candidate
        for candidate, score in scores.items()
        if score > max(scores.values()) - 1e-7
    }


def make_encoded_corpus(spark, texts, n_partitions):
    corpus = spark.createDataFrame(
        [(text.astype("<i4").tobytes(),) for text in texts], "numbers binary"
    )
    counts = np.bincount(np.concatenate(texts))
    return corpus.repartition(n_partitions), spark.createDataFrame(
        list(enumerate(counts.tolist())), "number int, count long"
    )


@pytest.mark.parametrize(
    ("limit", "holder"), [("100000", BroadcastClasses), ("0", TableClasses)]
)
def test_exchange_pass_matches_brute_force_search(spark, small_batches, limit, holder):
    rng, n_words = np.random.default_rng(0), 60
    # Low word IDs are frequent, and some words repeat consecutively.
    texts = [
        np.append(np.repeat(rng.zipf(1.2, 20) % 59 + 1, rng.zipf(4, 20)), 0)
        for _ in range(40)
    ]
    texts.append(np.arange(n_words)[::-1])
    text = np.concatenate(texts)
    initial_classes = np.array(
        [END_CLASS, RARE_CLASS, *rng.integers(2, 7, n_words - 2)]
    )
    corpus, words = make_encoded_corpus(spark, texts, 3)
    with session_settings(spark, {BROADCAST_BYTES_CONF: limit}):
        pairs = count_pairs(corpus, words, n_words, piece_tokens=120)
        before = init_classes(pairs, 7, dict(enumerate(initial_classes.tolist())))
        after, n_moved = before.exchanged(turn := exchange.Turn(sweep=3).halves()[0])
    actual = np.array(
        [row["class"] for row in after.label(words).orderBy("number").collect()]
    )
    assert pairs.n_common_pieces > (np.bincount(text) > 15).sum()
    assert (
        isinstance(after, holder) and n_moved == (actual != initial_classes).sum() > 10
    )
    for word in range(n_words):
        can_move = word > 1 and turn.includes(word)
        assert actual[word] in (
            brute_force_best_classes(text, initial_classes, word, 7)
            if can_move
            else {initial_classes[word]}
        )
    assert (before.bigrams == count_class_bigrams(text, initial_classes, 7)).all() and (
        after.bigrams == count_class_bigrams(text, actual, 7)
    ).all()


def test_retrying_half_of_rejected_turn_reuses_cached_search_results(
    spark, monkeypatch
):
    texts = [
        np.append(np.random.default_rng(seed).zipf(1.2, 50) % 199 + 1, 0)
        for seed in range(60)
    ]
    pairs = count_pairs(*make_encoded_corpus(spark, texts, 2), 200, piece_tokens=800)
    text = np.concatenate(texts)
    initial_classes = {word: 2 + word % 5 if word > 1 else word for word in range(200)}
    turn = exchange.Turn().halves()[0]
    expected, expected_moves = init_classes(pairs, 7, initial_classes).exchanged(
        turn.halves()[1]
    )
    (before := init_classes(pairs, 7, initial_classes)).exchanged(turn)
    monkeypatch.setattr(
        before, "findings", lambda _: pytest.fail("The pairs were searched again")
    )
    actual, actual_moves = before.exchanged(turn.halves()[1])
    assert (
        actual_moves == expected_moves > 0
        and (actual.shared.value == expected.shared.value).all()
    )
    assert (actual.bigrams == count_class_bigrams(text, actual.shared.value, 7)).all()


def test_task_merges_batches_into_one_row_per_piece(monkeypatch):
    monkeypatch.setattr(word_pairs, "_PAIRS_AT_ONCE", 1023)
    text = np.append(np.random.default_rng(0).integers(1, 300, 8000), 0).astype("<i4")
    input_batches = [pa.record_batch({"numbers": [text.tobytes()]})]
    partitioned_batches = list(
        word_pairs._partition_pairs(16, np.array([7]), np.array([2]), input_batches)
    )
    merged_batches = list(word_pairs._merge_piece_rows(partitioned_batches))
    assert sum(map(len, merged_batches)) == 18 < sum(map(len, partitioned_batches)) / 10
    unmerged_batches = (
        pa.Table.from_batches(partitioned_batches).sort_by("piece").to_batches()
    )
    assert list(word_pairs._sum_pair_counts(merged_batches)) == list(
        word_pairs._sum_pair_counts(unmerged_batches)
    )


def test_pass_row_count_is_independent_of_partition_count(spark):
    texts = [
        np.append(np.random.default_rng(seed).integers(1, 20_000, 500), 0)
        for seed in range(48)
    ]
    text, row_counts = np.concatenate(texts), []
    for n_partitions, limit in ((2, "100000"), (24, "100000"), (3, "0")):
        settings = {
            "spark.sql.shuffle.partitions": str(n_partitions),
            BROADCAST_BYTES_CONF: limit,
        }
        with session_settings(spark, settings):
            pairs = count_pairs(
                *make_encoded_corpus(spark, texts, n_partitions), 20_000
            )
            classes = init_classes(pairs, 4, {word: word % 3 for word in range(20_000)})
            row_counts += (
                [classes.findings(exchange.Turn().halves()[0]).count()]
                if limit != "0"
                else []
            )
        assert (
            classes.bigrams == count_class_bigrams(text, np.arange(20_000) % 3, 4)
        ).all()
    assert row_counts[0] == row_counts[1] == pairs.n_blocks / 2


def test_edge_case_scores_match_formulas_with_partially_broadcast_vocabulary(
    spark, small_batches
):
    train_rows = edge_case_rows()
    rows = [*edge_case_rows(), (9, "never seen KA")]
    counts = Counter(
        token for _, text in train_rows for token in reference_tokenize(text)
    )
    model = fit_class_model(
        documents(spark, train_rows), n_classes=6, passes=2, broadcast_words=100
    )
    classes = collect_word_classes(model)

    def probability(previous, token):
        token_class = classes.get(token, RARE_CLASS)
        return (
            model.transitions[classes.get(previous, RARE_CLASS), token_class]
            * (counts[token] + 1)
            / model.class_masses[token_class]
        )

    assert classes[""] == END_CLASS and len(model.frequent) <= 101 < len(counts)
    assert all(
        (classes[token] == RARE_CLASS) == (count < 5) for token, count in counts.items()
    )
    for previous in ("", "ka", "unknown"):
        assert sum(
            probability(previous, token) for token in [*counts, "unknown"]
        ) == pytest.approx(1)
    docs = documents(spark, rows)
    for row in collect_and_check_rows(
        score_texts(
            docs.withColumns({"original": docs.text, "score": docs.text}), model
        ),
        rows,
    ):
        tokens = reference_tokenize(row["original"])
        assert_base_columns(row, row["original"], counts)
        assert row["score"] == pytest.approx(
            sum(map(math.log10, map(probability, ["", *tokens], tokens)))
        )
        assert row["perplexity"] == pytest.approx(10 ** (-row["score"] / len(tokens)))


@pytest.mark.parametrize("limit", ["100000", "0"])
def test_fit_and_score_matches_separate_calls(spark, limit):
    docs = documents(spark, edge_case_rows())
    train_filter = F.col("doc_id") != 6
    with session_settings(spark, {BROADCAST_BYTES_CONF: limit}):
        model, scored_df = fit_and_score(docs, train_filter, n_classes=6, passes=2)
    expected_model = fit_class_model(docs.filter(train_filter), n_classes=6, passes=2)
    assert collect_word_classes(model) == collect_word_classes(expected_model)
    assert_same_rows(
        collect_tuples(scored_df), collect_tuples(score_texts(docs, expected_model))
    )


def test_model_fit_on_empty_input_has_no_known_tokens(spark):
    model = fit_class_model(documents(spark, []))
    row = score_texts(documents(spark, [(1, "two words")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
    assert score_texts(documents(spark, []), model).isEmpty()
