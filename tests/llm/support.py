"""Small synthetic corpora and helpers for testing the corpus operators."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

_SYLLABLES = "ka lo mi nu pe ra si to vu wé zä the an ing".split()

# Column names that the operators use internally and that could collide with a caller's columns.
CONFLICTING_COLUMNS = [
    "doc_key",
    "text_key",
    "node",
    "row",
    "rank",
    "count",
    "word",
    "number",
    "digest",
    "start",
    "bytes",
    "a.b",
]


def generate_text(num_words, seed):
    """Generate text from synthetic words, some frequent and most rare."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows():
    """Return (doc_id, text) rows with nulls, empty, blank and very long texts, duplicate rows and a duplicate ID."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "x"),
        (5, generate_text(60, "twice")),
        (5, generate_text(60, "twice")),
        (6, generate_text(60, "one text")),
        (6, generate_text(60, "another text")),
        (None, generate_text(60, "nameless")),
        (None, None),
        (-(2**62), "Ünï code İ 😀   mixed\x00with\x1cCONTROLS, don't."),
        (2**62 + 1, generate_text(50_000, "long")),
    ]


def documents(spark, rows, num_partitions=3):
    """Build a documents DataFrame, adding each of ``CONFLICTING_COLUMNS`` with its own name as the value."""
    ids, texts = zip(*rows) if rows else ((), ())
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **extra_columns,
        }
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def collect_and_check_rows(result, input_rows):
    """Collect the result as dicts, asserting that all input rows and their ``CONFLICTING_COLUMNS`` are preserved."""
    actual = result.toArrow().to_pylist()
    assert sorted(map(repr, (row["doc_id"] for row in actual))) == sorted(
        repr(doc_id) for doc_id, _ in input_rows
    )
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)
    return actual


def read_table_rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def read_texts_by_id(root):
    return {
        row["doc_id"]: row["text"] or "" for row in read_table_rows(root, "documents")
    }


def collect_by_id(result, key="doc_id"):
    rows = result.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row.pop(key): row for row in rows}


def min_component_ids(ids, edges):
    """Return the smallest non-null ID in each element's connected component. ``edges`` are index pairs into ``ids``."""
    components = [{index} for index in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for index in merged:
                components[index] = merged
    return [
        min(
            (ids[member] for member in component if ids[member] is not None),
            default=None,
        )
        for component in components
    ]
