"""Test the corpus jobs against their reference SQL and through the CLI."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from milepost.llm import jobs, jobs_sql
from milepost.llm.__main__ import main
from milepost.llm.piecewise import compute_fingerprint
from milepost.llm.words import load_tokenizer
from tests.llm.support import generate_text
from tests.support import assert_matches_sql, collect_tuples


@pytest.mark.parametrize(
    "job", [jobs.repeated_passages, jobs.near_duplicate_embeddings]
)
def test_job_matches_reference_sql(spark, sample_root, job):
    reference_sql = getattr(jobs_sql, job.__name__.upper())
    assert_matches_sql(
        job(spark, sample_root), sample_root, reference_sql, ["documents", "embeddings"]
    )


def test_cli_applies_job_options_and_writes_output(spark, tmp_path):
    text, root = generate_text(50, 0), str(tmp_path)
    pq.write_table(
        pa.table({"doc_id": [7], "text": [text]}), tmp_path / "documents.parquet"
    )
    main(["document_fingerprints", root, "--output", f"{root}/prints"])
    assert collect_tuples(pq.read_table(tmp_path / "prints")) == [
        (7, compute_fingerprint(text.encode()))
    ]
    main(
        [
            "packed_sequences",
            root,
            "--tokenizer-file",
            jobs.BYTE_TOKENIZER,
            "--output",
            f"{root}/packed",
        ]
    )
    ids = load_tokenizer(jobs.BYTE_TOKENIZER).encode(text, add_special_tokens=False).ids
    assert pq.read_table(tmp_path / "packed")["doc_tokens"].to_pylist() == [
        len(ids) + 1
    ]
