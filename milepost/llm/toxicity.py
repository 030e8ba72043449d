"""Toxicity scoring with a recurrent network that is trained on a bounded sample and applied to full documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.tables import store, sanitize_text
from milepost.llm.toxicity_model import ToxicityModel, predict, train
from milepost.workspace import temporary_workspace


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 3000,
    bytes_per_label: int = 12 << 20,
    max_text_bytes: int = 256 << 10,
    steps: int = 160,
) -> ToxicityModel:
    """Train the classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Texts are sampled by hash and never truncated. Each label is capped at ``texts_per_label`` texts and
    ``bytes_per_label`` bytes. Texts over ``max_text_bytes``, other label values and null ids are skipped.
    Duplicate texts count once, as toxic if any copy is labelled toxic. Unless both labels are present, training is
    skipped and the model always predicts the smoothed toxic rate, which is 0.1 when there are no labels.
    """
    texts_df = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    valid_labels_df = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .distinct()
    )
    labelled_df = texts_df.select(
        "doc_id", "draw", F.octet_length("text").alias("bytes")
    ).join(valid_labels_df, "doc_id")
    label_by_hash = {}
    with temporary_workspace(docs.sparkSession):
        candidates_df = store(
            labelled_df.groupBy("draw", "bytes").agg(F.max("toxic").alias("toxic")),
            "labelled",
        )
        toxic_share = candidates_df.selectExpr(
            "(count_if(toxic = 1) + 0.1D) / (count(*) + 1)"
        ).first()[0]
        for label in (0, 1):
            eligible_df = candidates_df.filter(
                f"toxic = {label} AND bytes <= {max_text_bytes}"
            )
            sampled_rows = eligible_df.orderBy("draw").limit(texts_per_label).toArrow()
            within_budget = (
                np.cumsum(sampled_rows["bytes"].to_numpy()) <= bytes_per_label
            )
            label_by_hash |= dict.fromkeys(
                sampled_rows["draw"].to_numpy()[within_budget].tolist(), label
            )
    sampled_hashes_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(label_by_hash, pa.int64())})
    )
    sample = (
        texts_df.join(F.broadcast(sampled_hashes_df), "draw", "left_semi")
        .select("draw", "text")
        .distinct()
    )
    sample = sample.toArrow().sort_by("draw")
    sample_labels = np.array(
        [label_by_hash[text_hash] for text_hash in sample["draw"].to_pylist()], np.int64
    )
    return train(sample["text"].combine_chunks(), sample_labels, toxic_share, steps)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "toxicity"
) -> DataFrame:
    """Add ``column`` with the probability that each document is toxic, based only on its text. Requires no shuffle.

    All overlapping windows are scored, regardless of text length. Null and empty texts get the score of an empty
    window. Duplicate rows and all other columns are preserved, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(predict(ToxicityModel(*broadcast_model.value), texts))

    return docs.withColumn(column, toxicity(sanitize_text()))
