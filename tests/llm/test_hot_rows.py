"""Test skew handling when duplicates of one (doc_id, text) row make up a third of a corpus.

The duplicates must be spread across tasks without changing any result.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from milepost.llm import bpe, repeats, simhash
from milepost.llm.jobs import BYTE_TOKENIZER
from milepost.llm.tables import document_keys, find_hot_documents, join_findings
from milepost.llm.words import load_tokenizer
from milepost.operators.skew import ROWS_PER_TASK_CONF
from milepost.session import session_settings
from tests.llm.support import collect_and_check_rows, documents, generate_text
from tests.support import NO_BROADCAST_CONF

DUPLICATED_TEXT = generate_text(80, "copied")
ROWS = [
    *[(0, DUPLICATED_TEXT)] * 300,
    *((doc_id, generate_text(40, doc_id)) for doc_id in range(1, 600)),
    (None, None),
    (600, ""),
]


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with session_settings(spark, {ROWS_PER_TASK_CONF: "50", **NO_BROADCAST_CONF}):
        yield


def test_join_findings_spreads_hot_key_across_partitions(spark):
    docs = documents(spark, ROWS)
    findings = (
        docs.select(*document_keys(), F.length("text").alias("size"))
        .filter("size > 0")
        .distinct()
    )
    actual = collect_and_check_rows(
        join_findings(docs, findings).withColumn("task", F.spark_partition_id()), ROWS
    )
    assert all(row["size"] == (len(row["text"] or "") or None) for row in actual)
    assert (
        max(Counter(row["task"] for row in actual if row["doc_id"] == 0).values()) < 100
    )


def test_distinct_texts_with_same_id_are_not_hot_keys(spark):
    docs = documents(spark, [(None, generate_text(5, seed)) for seed in range(300)])
    assert find_hot_documents(docs.select(*document_keys())) is None


def test_hot_key_detection_skips_text_when_ids_are_unique(spark):
    docs = spark.range(300).selectExpr(
        "id AS doc_id", "string(raise_error('A text was read')) AS text"
    )
    assert find_hot_documents(docs.select(*document_keys())) is None


def test_each_duplicate_is_a_single_repeated_span(spark):
    for row in collect_and_check_rows(
        repeats.find_repeated_spans(documents(spark, ROWS)), ROWS
    ):
        assert row["repeats"] == (
            [{"start": 0, "end": len(DUPLICATED_TEXT.encode())}]
            if row["doc_id"] == 0
            else []
        )


def test_encodes_rare_words_in_every_duplicate(spark):
    tokenizer = load_tokenizer(BYTE_TOKENIZER)
    texts = dict(ROWS)
    for row in collect_and_check_rows(
        bpe.encode(documents(spark, ROWS), BYTE_TOKENIZER, broadcast_words=5), ROWS
    ):
        assert (
            row["ids"]
            == tokenizer.encode(
                texts[row["doc_id"]] or "", add_special_tokens=False
            ).ids
        )


def test_deduplication_keeps_exactly_one_copy(spark):
    docs = documents(spark, ROWS)
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    collect_and_check_rows(deduplicated, set(ROWS) - {(None, None)})
