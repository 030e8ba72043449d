"""Test that each corpus pipeline stage transforms its input as expected and leaves clean documents unchanged."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from milepost.llm import jobs
from milepost.llm.tables import store
from milepost.llm.toxicity_model import train
from milepost.llm.words import load_tokenizer
from tests.llm.support import (
    collect_and_check_rows,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.llm.test_toxicity import generate_toxic_text

PASSAGE = generate_text(60, "shared")
CLEAN = [(n, generate_text(80, n)) for n in range(100, 400) if n % 4]
TOXIC = [(n, generate_toxic_text(80, n)) for n in range(100, 400, 4)]
# The email address is synthetic.
PLANTED = [
    (500, f"one<{PASSAGE}>{generate_text(90, 1)}"),
    (501, f"{generate_text(90, 2)}({PASSAGE})"),
    (502, "Ka jo@mail.example to"),
]
DUPLICATES = [
    (600, CLEAN[0][1]),
    (601, CLEAN[1][1].replace("k", "K")),
    (2**62 + 2, edge_case_rows()[-1][1] + " ka"),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(
        spark, CLEAN + TOXIC + PLANTED + DUPLICATES + edge_case_rows()
    ).withColumn("n_chars", F.length("text"))
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("toxicity", "repeats", "personal_data")}
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labelled_ids = range(100, 340)
    pq.write_table(
        pa.table({"doc_id": labelled_ids, "toxic": [n % 4 == 0 for n in labelled_ids]}),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_rows(spark, root):
    edge_cases = edge_case_rows()
    deduplicated = [edge_cases[0], *edge_cases[3:5], *edge_cases[6:9], *edge_cases[10:]]
    without_repeats = [(doc_id, text.replace(PASSAGE, "")) for doc_id, text in PLANTED]
    redacted = [*without_repeats[:2], (502, "Ka [EMAIL] to")]
    expected = [
        CLEAN + PLANTED + DUPLICATES + edge_cases,
        *(
            CLEAN + injected + deduplicated
            for injected in (PLANTED, without_repeats, redacted)
        ),
    ]
    docs = input_df = jobs.read_table(spark, root, "documents")
    for (_, stage), rows in zip(corpus_pipeline.STAGES, expected):
        docs = store(stage(spark, docs, root), "stage")
        actual = Counter(
            (row["doc_id"], row["text"], row["n_chars"])
            for row in collect_and_check_rows(docs, rows)
        )
        assert actual == Counter(
            (doc_id, text, None if text is None else len(text)) for doc_id, text in rows
        )
        assert docs.dtypes == input_df.dtypes
    tokenizer = load_tokenizer(jobs.PACKING_TOKENIZER)
    expected_token_counts = Counter(
        (doc_id, len(tokenizer.encode(text or "").ids) + 1)
        for doc_id, text in expected[-1]
    )
    pieces_df = (
        corpus_pipeline.run(spark, root)
        .filter("start = 0")
        .select("doc_id", "doc_tokens")
    )
    assert Counter(map(tuple, pieces_df.collect())) == expected_token_counts


def test_score_at_threshold_is_classified_as_toxic(spark, root, monkeypatch):
    untrained_model = train(
        pa.array([], pa.string()), np.zeros(0, int), toxic_share=0.5, steps=0
    )
    monkeypatch.setattr(jobs, "toxicity_model", lambda docs, labels: untrained_model)
    assert jobs.toxicity_scores(spark, root).select(
        "score", "predicted"
    ).distinct().collect() == [(0.5, 1)]
    assert corpus_pipeline.drop_toxic(
        spark, documents(spark, CLEAN[:3]), root
    ).isEmpty()


def test_pack_stage_does_not_compose_uppercase_letter_with_combining_mark(spark, root):
    assert (
        corpus_pipeline.pack(spark, documents(spark, [(1, "J\u030c")]), root)
        .first()
        .doc_tokens
        == 4
    )


def test_resumes_after_failure_and_restarts_when_input_changes(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_append_stage(letter):
        def stage(spark, docs, root):
            started_stages.append(letter)
            suffix = (
                F.raise_error("stopped")
                if started_stages == ["a", "b"]
                else F.lit(letter)
            )
            return docs.withColumn("text", F.concat("text", suffix))

        return letter, stage

    def resume_and_collect():
        return [
            row.text
            for row in corpus_pipeline.resume(
                spark, str(tmp_path), stage_folder=stage_dir
            ).collect()
        ]

    stage_dir = str(tmp_path / "stages")
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_append_stage, "abc")))
    pq.write_table(pa.table({"doc_id": [1], "toxic": [0]}), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"text": ["old "], "_metadata": ["clashing"]}),
        tmp_path / "documents.parquet",
    )
    with pytest.raises(Exception, match="stopped"):
        resume_and_collect()
    assert resume_and_collect() == resume_and_collect() == [
        "old abc"
    ] and started_stages == [*"abbc"]
    pq.write_table(pa.table({"text": ["newer "]}), tmp_path / "documents.parquet")
    assert resume_and_collect() == ["newer abc"] and started_stages == [*"abbcabc"]


def test_every_stage_handles_empty_input(spark, root):
    empty_df = jobs.read_table(spark, root, "documents").limit(0)
    assert all(
        stage(spark, empty_df, root).collect() == []
        for _, stage in corpus_pipeline.STAGES
    )
