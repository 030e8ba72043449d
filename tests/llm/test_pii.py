"""Test that seed spans match the reference regexes and that bootstrapping detects PII from context alone.

All addresses and numbers in this module are synthetic.
"""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import jobs
from milepost.llm.identifiers import KINDS, find_candidate_spans, find_seed_spans
from milepost.llm.pii import bootstrap, find_personal_data
from milepost.llm.spans import redact
from tests.llm.support import (
    collect_by_id,
    collect_and_check_rows,
    documents,
    edge_case_rows,
    generate_text,
    read_texts_by_id,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    return (
        sum(
            sum(extract_digits(str(digit * (1 + i % 2))))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_seed_spans(text):
    spans = [
        (*m.span(), kind)
        for kind, (pattern, is_valid) in RULES.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[0])


@settings(deadline=None, database=None, max_examples=2000)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- (é", "b.c", "x@y.z", "25.", "1", "0256", "0000000", "[at]"]
        ),
        max_size=25,
    )
)
def test_seed_spans_match_reference_regexes(parts):
    text = "".join(parts)
    assert sorted(find_seed_spans(text)) == sorted(reference_seed_spans(text))
    assert all(
        0 <= start < end <= len(text) for start, end in find_candidate_spans(text)
    )


@pytest.mark.parametrize(
    "identifier",
    ["(020) 555 0147", "555-0123", "jo [at] example [dot] org", "@some_handle"],
)
def test_free_form_identifier_is_detected_as_candidate(identifier):
    text = f"in 1999 it was {identifier}. Not now"
    assert [text[start:end] for start, end in find_candidate_spans(text)] == [
        identifier
    ]


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "@a.", "+1 ", "[at]"])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    assert (
        len([*find_seed_spans(unit * 300_000), *find_candidate_spans(unit * 300_000)])
        <= 300_000
    )


def test_job_reports_only_seed_spans_for_random_contexts(spark, sample_root):
    texts = read_texts_by_id(sample_root)
    actual = collect_by_id(jobs.personal_data(spark, sample_root))
    assert actual.keys() == texts.keys() and any(
        row["spans"] for row in actual.values()
    )
    for doc_id, text in texts.items():
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in reference_seed_spans(text)
        )
        assert tuple(actual[doc_id].values()) == (
            *map(serialized_spans.count, KINDS),
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


@pytest.mark.parametrize("iterations", [1, 3])
def test_bootstrap_derives_new_patterns_from_learned_instances(spark, iterations):
    seeds = [f"+1 (555) 010-{n:04}" for n in range(150)]
    local_numbers = [f"555-{n:04}" for n in range(40)]
    texts = [
        f"{generate_text(4, number)}. Ring me on {number} {generate_text(3, number)}"
        for number in seeds + local_numbers
    ]
    texts += [
        f"{generate_text(4, number)}; pager: {number}"
        for number in [*local_numbers, "77-88-99"]
    ]
    texts += [f"invoice {n:08} paid" for n in range(50)] + [
        "invoice +1 (555) 010-9999 paid"
    ] * 200
    actual = find_personal_data(
        documents(spark, list(enumerate(texts))), iterations
    ).collect()
    learned = {
        (row.text[s.start : s.end], s.kind)
        for row in actual
        for s in row.personal_data
        if s.learned
    }
    assert learned == {
        (number, "phone") for number in local_numbers + ["77-88-99"] * (iterations > 1)
    }


def test_bootstrap_converges_or_warns_at_iteration_limit(spark, caplog):
    groups = [[f"+1 (555) 010-{n:04}" for n in range(1000)]]
    groups += [
        [f"55{hop}-{n:04}" for n in range(size)]
        for hop, size in enumerate([400, 120, 40, 1])
    ]
    contexts = zip(["ring", "pager", "fax", "telex"], groups, groups[1:])
    texts = [
        f"{word} {number}" for word, known, new in contexts for number in known + new
    ]
    docs = documents(spark, list(enumerate(texts)))
    assert (
        find_personal_data(docs).filter("size(personal_data) = 0").isEmpty()
        and "limit" not in caplog.text
    )
    assert (
        not find_personal_data(docs, 1).filter("size(personal_data) = 0").isEmpty()
        and "limit of 1" in caplog.text
    )


def test_long_learned_identifier_is_detected_and_redacted(spark):
    address = f"{'long.' * 36}name [at] example [dot] org"
    texts = [
        *(f"write to user{n}@example.org today" for n in range(200)),
        f"write to {address} today",
    ]
    pii_df = find_personal_data(documents(spark, list(enumerate(texts))))
    assert len(address) > 200
    assert pii_df.select(redact("text", "personal_data")).distinct().collect() == [
        ("write to [EMAIL] today",)
    ]


def reference_bootstrap(mentions, z=2.58):
    """Return (confidence, kind) for each seed or learned instance, given rows of (instance, kind, patterns)."""
    scores = {instance: (1.0, kind) for instance, kind, _ in mentions if kind}
    while True:
        prev_scores = dict(scores)
        for pattern in {pattern for *_, patterns in mentions for pattern in patterns}:
            instances = {
                instance for instance, _, patterns in mentions if pattern in patterns
            }
            votes = [
                prev_scores[instance]
                for instance in instances
                if instance in prev_scores
            ]
            hits, kind = max(
                (sum(weight for weight, vote_kind in votes if vote_kind == kind), kind)
                for kind in KINDS
            )
            n = len(instances)
            precision = hits / len(instances)
            margin = z * (precision * (1 - precision) / n + z * z / (4 * n * n)) ** 0.5
            lower_bound = (precision + z * z / (2 * n) - margin) / (1 + z * z / n)
            for instance in instances if lower_bound >= 0.3 else ():
                scores[instance] = max(
                    scores.get(instance, (0, "")), (lower_bound, kind)
                )
        if (
            sum(weight for weight, _ in scores.values())
            - sum(weight for weight, _ in prev_scores.values())
            < 0.01
        ):
            return scores


def test_bootstrap_matches_reference_and_breaks_ties_by_kind_name(spark):
    rng = random.Random(0)
    kinds = [KINDS[n % 2] if rng.random() < 0.6 else None for n in range(300)]
    mentions = [
        (n, kind, [f"{n % 2}:{rng.randrange(4)}", f"{n * n % 61}"])
        for n, kind in enumerate(kinds)
    ]
    mentions += [(n, ["email", "phone"][n % 2], ["tied"]) for n in range(300, 400)] + [
        (400, None, ["tied"])
    ]
    mentions_df = spark.createDataFrame(
        mentions, "instance long, kind string, patterns array<string>"
    )
    actual = collect_by_id(bootstrap(mentions_df, None, 0.3), "instance")
    expected = reference_bootstrap(mentions)
    assert actual == {
        n: {"confidence": pytest.approx(weight), "kind": kind}
        for n, (weight, kind) in expected.items()
    }
    assert actual[400]["kind"] == "phone" and len(actual) > 350


def test_edge_case_rows_are_scanned_and_redacted(spark):
    pii_text = "😀 é a@b.co, 10.0.0.1@host.example and 4111 1111 1111 1111"
    rows = [
        *edge_case_rows(),
        (None, pii_text),
        (7, pii_text),
        (7, pii_text),
        (7, f"{generate_text(50_000, 0)} {pii_text}"),
    ]
    pii_df = find_personal_data(documents(spark, rows))
    for row in collect_and_check_rows(
        pii_df.withColumn("masked", redact("text", "personal_data")), rows
    ):
        assert [
            (s["start"], s["end"], s["kind"]) for s in row["personal_data"]
        ] == reference_seed_spans(row["text"] or "")
        assert row["masked"] == (
            row["text"]
            and row["text"].replace(pii_text, "😀 é [EMAIL], [EMAIL] and [CARD]")
        )


def test_empty_input_returns_empty_result(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
