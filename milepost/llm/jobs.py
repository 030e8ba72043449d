"""Jobs that run the corpus operators with production parameters. Each job takes ``(spark, root)``.

``root`` is a directory containing ``documents.parquet`` (``doc_id``, ``text``, ``lang``), ``labels.parquet``
(``doc_id``, ``quality``, ``toxic``), ``embeddings.parquet`` (``vec_id``, ``embedding``, ``label``) and
``benchmark.parquet`` (``text``). Jobs process every row. When an operator's output is large, the job returns counts and
digests instead, which are enough to audit a run or compare two runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm import (
    bpe,
    embeddings,
    identifiers,
    language_model,
    packing,
    pii,
    repeats,
    secret_scan,
    simhash,
)
from milepost.llm.filter_audit import audit_filters, with_text_metrics
from milepost.llm.piecewise import compare_with_next, piecewise_hash
from milepost.llm.resampling import importance_weights, resample
from milepost.llm.search import quantize, top_inner_products
from milepost.llm.spans import format_spans
from milepost.llm.tables import text_bytes, use_small_batches
from milepost.llm.toxicity import fit_toxicity, score_toxicity
from milepost.llm.toxicity_model import ToxicityModel
from milepost.operators.skew import join_many_to_one

SEQUENCE_TOKENS, END_OF_DOCUMENT = 4096, 2
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOXIC_FROM = 0.5

# Rejection condition for each audited filter: too short, repetitive, too much uppercase, has symbols, or duplicate.
FILTER_FAILURES = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_code_points",
    "D": "has_symbol",
    "E": "is_copy",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a Parquet table from ``root`` and configure the session to send rows to Python in small batches."""
    use_small_batches(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents").select("doc_id", "text")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Report PII per document: counts and a digest of the fixed-format spans, plus a list of all spans."""
    pii_df = pii.find_personal_data(read_texts(spark, root))
    seed_spans = F.filter("personal_data", lambda span: ~span.learned)
    return _build_span_report(
        pii_df, F.col("personal_data"), seed_spans, identifiers.KINDS
    )


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and the smallest id in its connected component.

    Documents are linked when the Hamming distance between their fingerprints is at most 4.
    """
    components_df = simhash.find_near_duplicates(read_texts(spark, root))
    return components_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def packed_sequences(
    spark: SparkSession, root: str, *, tokenizer_file: str = PACKING_TOKENIZER
) -> DataFrame:
    """Return the position of each document chunk in the packed 4,096-token training sequences."""
    return packing.pack_pieces(
        checksummed_pieces(read_texts(spark, root), tokenizer_file).drop("ids"),
        SEQUENCE_TOKENS,
    )


def checksummed_pieces(
    docs: DataFrame, tokenizer_file: str = PACKING_TOKENIZER
) -> DataFrame:
    """Split documents into chunks for packing, each with its token ``ids`` and their checksum."""
    chunks_df = packing.chunk_documents(
        docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def token_round_trip(
    spark: SparkSession, root: str, *, tokenizer_file: str = BYTE_TOKENIZER
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    encoded = bpe.encode(read_texts(spark, root), tokenizer_file)
    hashed = encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "ids",
    )
    return (
        bpe.decode(hashed, tokenizer_file)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's toxicity probability, its predicted label and whether it is in the 20% holdout set."""
    docs = read_texts(spark, root)
    scored = score_toxicity(
        docs, toxicity_model(docs, read_table(spark, root, "labels")), "score"
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity classifier, excluding the labels of the 20% holdout set."""
    return fit_toxicity(docs, labels.filter(~_in_fold(0, 5)))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the rest."""
    repeats_df = repeats.find_repeated_spans(read_texts(spark, root))
    removed_bytes = F.aggregate(
        "repeats", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return repeats_df.select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(
            repeats.remove_spans("text", "repeats", whole_characters=False), 256
        ).alias("kept_sha256"),
    )


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's log probability and perplexity under a class-based model trained on 6 of 7 folds."""
    docs = read_texts(spark, root).withColumn("held_out", _in_fold(2, 7))
    model, scored = language_model.fit_and_score(docs, training=~F.col("held_out"))
    scored = scored.withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the fixed-format spans, plus a list of all spans."""
    secrets_df = secret_scan.find_secrets(read_texts(spark, root))
    pattern_spans = F.filter(
        "secrets", lambda span: span.kind.isin(*secret_scan.SECRET_PATTERNS)
    )
    return _build_span_report(
        secrets_df, F.col("secrets"), pattern_spans, list(secret_scan.SECRET_PATTERNS)
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Return a piecewise hash of each document's full text. An edit changes only part of the hash."""
    return read_texts(spark, root).select(
        "doc_id", piecewise_hash("text").alias("fingerprint")
    )


def likeness_to_next(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's fingerprint and its similarity to that of the document with the next lower id."""
    return compare_with_next(read_texts(spark, root)).select(
        "doc_id", "fingerprint", "near_next"
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Count each vector's same-label matches (cosine similarity >= 0.98) and flag one vector to keep per component."""
    linked = embeddings.link_similar_vectors(
        read_table(spark, root, "embeddings").select("vec_id", "embedding", "label")
    )
    return linked.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )


def best_matching_vectors(
    spark: SparkSession, root: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top ``k`` other vectors by inner product for each vector whose id is divisible by ``query_every``.

    Components are first quantized by rounding down to multiples of 1/64, so scores are integers that are reproducible
    across engines.
    """
    vectors = read_table(spark, root, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("embedding")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def benchmark_like_sample(
    spark: SparkSession, root: str, *, percent: int = 5, seed: int = 42
) -> DataFrame:
    """Weight each document by its similarity to the benchmark texts, and rank those in the ``percent`` sampled."""
    weighted = importance_weights(
        read_texts(spark, root), read_table(spark, root, "benchmark")
    ).drop("text")
    return resample(weighted, percent, seed=seed).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Count the total, good and toxic documents removed by five cleaning filters, per language and filter order."""
    docs = with_text_metrics(
        read_table(spark, root, "documents").select("doc_id", "lang", "text")
    )
    label_aggs = (
        F.expr("bool_or(quality = 1) AS good"),
        F.expr("bool_or(toxic = 1) AS toxic"),
    )
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(*label_aggs)
    labelled = join_many_to_one(docs, labels, ["doc_id"], "left")
    failures = {name: F.expr(condition) for name, condition in FILTER_FAILURES.items()}
    return audit_filters(
        labelled,
        failures,
        F.col("lang"),
        {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the CRC-32 of the id string, which is portable across engines. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _build_span_report(
    df: DataFrame, spans: Column, base: Column, kinds: Sequence[str]
) -> DataFrame:
    counts = (
        F.expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in kinds
    )
    return df.select("doc_id", spans.alias("spans"), base.alias("base")).select(
        "doc_id",
        *counts,
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
