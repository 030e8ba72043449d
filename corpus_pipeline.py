"""Convert a raw corpus into packed training sequences in five stages, each reading the previous stage's full output.

Every stage except the last preserves its input columns and updates ``n_chars`` when it modifies the text. Rows with
a null id or text are processed like any other row, and an empty input produces an empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.cli import build_parser, main
from milepost.llm import jobs, packing, pii, repeats, simhash
from milepost.llm.spans import redact
from milepost.llm.tables import shuffle_cleanup, stored, unique_column_name
from milepost.llm.toxicity import score_toxicity
from milepost.sources.sinks import is_write_complete, write_table
from milepost.sources.storage import StoragePath
from milepost.workspace import temporary_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``.

    Each text, regardless of length, gets the score of its most toxic window. A score of exactly 0.5 counts as toxic.
    """
    model = jobs.toxicity_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    score_col = unique_column_name(docs, "toxicity")
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < jobs.TOXIC_FROM)
        .drop(score_col)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact and near duplicates. All texts with no words form a single group.

    Texts are never truncated. The row with the smallest id is kept, with ties broken by a hash of the text.
    Identical rows are deduplicated to one.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte passage that still occurs more than once. Documents that end up empty are kept.

    Texts are searched in full. All occurrences are removed, so duplicate rows need no tie-breaking.
    """
    spans_col = unique_column_name(docs, "repeats")
    remaining_text = repeats.remove_spans("text", spans_col).cast("string")
    return _replace_text(
        repeats.find_repeated_spans(docs, column=spans_col), spans_col, remaining_text
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each PII match with a placeholder for its type, such as ``[EMAIL]``.

    Texts and matches have no length limit, and duplicate rows are masked identically. Overlapping matches are merged
    into one placeholder; if they start at the same offset, the type precedence is email, ip, card, phone.
    """
    spans_col = unique_column_name(docs, "personal_data")
    return _replace_text(
        pii.find_personal_data(docs, column=spans_col),
        spans_col,
        redact("text", spans_col),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their ``ids`` and position in a sequence. An empty text yields only its end token.

    A text longer than one sequence is split into several chunks. The order of equal-length chunks is
    nondeterministic, and each duplicate row produces its own chunks.
    """
    packed_df = packing.pack_pieces(jobs.checksummed_pieces(docs), jobs.SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents. Each stage's output is written as Parquet and read by the next."""
    return _after_stages(
        jobs.read_table(spark, sf_dir, "documents"), sf_dir, len(STAGES)
    )


def resume(spark: SparkSession, sf_dir: str, *, stage_folder: str) -> DataFrame:
    """Run all stages and checkpoint each output, so an interrupted run resumes after the last completed stage.

    Checkpoints go in a subdirectory of ``stage_folder`` keyed by the input files' paths, sizes and modification
    times, so changed documents or labels are reprocessed. After changing a stage, use a new ``stage_folder``.
    """
    docs, labels = (
        jobs.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    checkpoint_root = (
        StoragePath(spark, stage_folder)
        / f"{_input_files_digest(docs)}-{_input_files_digest(labels)}"
    )
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_path = checkpoint_root / f"{stage_number}-{name}"
        if not is_write_complete(stage_path):
            with temporary_workspace(spark), shuffle_cleanup(spark):
                write_table(stage(spark, docs, sf_dir), str(stage_path))
        docs = spark.read.parquet(str(stage_path))
    return docs


def _input_files_digest(df: DataFrame) -> str:
    meta = df.metadataColumn("_metadata")
    hashes_df = df.select(
        F.xxhash64(meta.file_path, meta.file_size, meta.file_modification_time).alias(
            "file"
        )
    )
    return (
        hashes_df.distinct()
        .selectExpr("lower(lpad(hex(coalesce(bit_xor(file), 0)), 16, '0'))")
        .first()[0]
    )


@stored
def _after_stages(docs: DataFrame, sf_dir: str, count: int) -> DataFrame:
    """Materialize the first ``count`` stages, deleting each intermediate output once the next one is written."""
    _, stage = STAGES[count - 1]
    return stage(
        docs.sparkSession,
        _after_stages(docs, sf_dir, count - 1) if count > 1 else docs,
        sf_dir,
    )


def _replace_text(docs: DataFrame, spans_col: str, text: Column) -> DataFrame:
    """Replace the document text with ``text`` in rows where ``spans_col`` is non-empty."""
    has_spans = F.size(spans_col) > 0
    docs = docs.withColumn("text", F.when(has_spans, text).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        docs = docs.withColumn(
            "n_chars", F.when(has_spans, F.length("text")).otherwise(F.col("n_chars"))
        )
    return docs.drop(spans_col)


if __name__ == "__main__":
    main(
        parser=build_parser(
            {"run": run, "resume": resume},
            "corpus_pipeline.py",
            __doc__.splitlines()[0],
        )
    )
