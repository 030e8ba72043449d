"""Score texts with a class-based bigram model (Brown et al. 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. Transitions are
smoothed towards the overall class distribution. Emissions use add-one smoothing, with one extra outcome in the
rare-word class for out-of-vocabulary words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import binary_array, flatten_bytes, text_chunk_slices
from milepost.llm.exchange import END_CLASS, FIRST_OPEN_CLASS, RARE_CLASS, cluster_words
from milepost.llm.tables import (
    CODEC,
    pack_other_columns,
    shuffle_cleanup,
    store,
    stored,
    sanitize_text,
)
from milepost.llm.word_classes import BroadcastClasses, TableClasses, init_classes
from milepost.llm.word_pairs import count_pairs
from milepost.llm.words import (
    BYTES_PER_CHUNK,
    WordIndex,
    count_words,
    get_frequent_words,
    split_on_whitespace,
)
from milepost.operators.numbering import assign_random_ranks
from milepost.operators.skew import join_many_to_one
from milepost.workspace import new_checkpoint_path, temporary_workspace

# Reserved word ids: one for end-of-text and one shared by all rare words. Other words get unique ids after these.
_END_NUMBER, _RARE_NUMBER = range(2)

_REPLACED_COLUMNS = ["text", "n_tokens", "n_known", "base_score", "score", "perplexity"]
_FREQUENT_TOKENS_SCHEMA = "n_tokens long, n_known long, log_counts double, codes binary, other_words array<binary>"


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model. The end-of-text token is represented by the empty string.

    ``vocabulary`` holds every ``word`` with its ``count`` and ``class``, and stays distributed. ``frequent`` is a
    size-limited copy of its most frequent words, for broadcasting.
    """

    vocabulary: DataFrame
    frequent: pa.Table
    transitions: np.ndarray
    class_masses: np.ndarray
    tokens: int
    distinct_tokens: int


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 32,
    passes: int | None = None,
    min_count: int = 5,
    broadcast_words: int = 1 << 18,
) -> ClassModel:
    """Count the unigrams and bigrams in ``docs`` and cluster the words with the exchange algorithm until convergence.

    Words seen at least ``min_count`` times are clustered; the rest share the rare-word class but keep their own counts.
    ``broadcast_words`` affects only the query plan, not the result. Null and empty texts count as one end-of-text
    token, and duplicate rows are each counted. Empty input gives an empty vocabulary. ``passes`` limits the number of
    exchange passes and is unbounded by default.
    """
    return _fit(
        docs.select("doc_id", "text"),
        F.lit(True),
        n_classes,
        passes,
        min_count,
        broadcast_words,
    )[0]


def fit_and_score(
    docs: DataFrame,
    training: Column,
    n_classes: int = 32,
    passes: int | None = None,
    min_count: int = 5,
    broadcast_words: int = 1 << 18,
) -> tuple[ClassModel, DataFrame]:
    """Fit a model on the rows matching ``training``, then score all rows.

    Equivalent to ``fit_class_model`` followed by ``score_texts``, but when the classes can be broadcast, both steps
    share a single vocabulary lookup.
    """
    model, classes, encoded_df = _fit(
        docs, training, n_classes, passes, min_count, broadcast_words
    )
    if isinstance(classes, TableClasses):
        return model, score_texts(docs, model)
    classes_bc = classes.shared
    log_factors = _log_factors(model)

    @F.arrow_udf("double")
    def sum_log_factors(word_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(word_ids)
        return _sum_log_factors_by_text(
            log_factors, classes_bc.value.take(data.view("<i4")), offsets // 4
        )

    return model, _compute_scores(encoded_df, sum_log_factors("numbers"), model)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Replace ``text`` with its ``score`` (the log10 probability of all its tokens) and its ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (the log10 probability under an
    add-one unigram model). Null and empty texts count as one end-of-text token, long texts are not truncated, and
    duplicate rows are preserved. Other columns pass through regardless of name, and empty input gives empty output.

    Frequent words use a broadcast lookup; only the remaining words are shuffled to join with their counts and classes.
    """
    log_factors = _log_factors(model)

    @F.arrow_udf("double")
    def sum_log_factors(codes: pa.Array, fetched: pa.Array) -> pa.Array:
        return _sum_log_factors_by_text(
            log_factors, *_merge_codes(codes, fetched, RARE_CLASS)
        )

    tokens_df = _look_up(
        docs,
        model.frequent,
        model.vocabulary,
        "class",
        pack_other_columns(docs, *_REPLACED_COLUMNS),
    )
    return _compute_scores(tokens_df, sum_log_factors("codes", "fetched"), model)


def split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into lowercase words followed by the empty end-of-text token. Implements ``Splitter``."""
    words, offsets = split_on_whitespace(pc.ascii_lower(texts))
    data, word_offsets = flatten_bytes(words)
    token_offsets = np.insert(word_offsets, offsets[1:], word_offsets[offsets[1:]])
    return binary_array(data, token_offsets), offsets + np.arange(len(offsets))


def _fit(
    docs: DataFrame,
    training: Column,
    n_classes: int,
    passes: int | None,
    min_count: int,
    broadcast_words: int,
) -> tuple[ClassModel, BroadcastClasses | TableClasses, DataFrame]:
    """Return the fitted model, the class assignments by word id, and all documents encoded as word ids."""
    if n_classes <= FIRST_OPEN_CLASS:
        raise ValueError("There must be at least 3 classes")
    spark = docs.sparkSession
    words = _numbered_words(docs.filter(training).select(sanitize_text()), min_count)
    max_id, end_count = words.selectExpr(
        "max(number)", f"sum(count) FILTER (WHERE number = {_END_NUMBER})"
    ).first()
    frequent = _end_and_frequent_words(
        words, end_count or 0, _END_NUMBER, broadcast_words
    )
    encoded_df = _numbered_texts(docs, training, frequent, words)
    path = new_checkpoint_path(spark, "vocabulary")
    with temporary_workspace(spark), shuffle_cleanup(spark):
        pairs = count_pairs(
            encoded_df.filter("training").select("numbers"),
            words,
            max(max_id or 0, _RARE_NUMBER) + 1,
        )
        classes = cluster_words(
            init_classes(pairs, n_classes, _seed_classes(words, n_classes)), passes
        )
        vocabulary = classes.label(words).select("word", "count", "class")
        vocabulary.write.parquet(path, compression=CODEC)
    vocabulary = spark.read.schema(vocabulary.schema).parquet(path)
    return (
        _build_smoothed_model(vocabulary, classes.bigrams, broadcast_words),
        classes,
        encoded_df,
    )


def _seed_classes(words: DataFrame, n_classes: int) -> dict[int, int]:
    """Seed one class with each of the most frequent words; all others start in the last class (Martin et al. 1998)."""
    ranked = words.filter(F.col("number") > _RARE_NUMBER).orderBy(
        F.desc("count"), "word"
    )
    top_words = enumerate(ranked.take(n_classes - FIRST_OPEN_CLASS), FIRST_OPEN_CLASS)
    return {
        _END_NUMBER: END_CLASS,
        _RARE_NUMBER: RARE_CLASS,
        **{row["number"]: label for label, row in top_words},
    }


def _build_smoothed_model(
    vocabulary: DataFrame, bigrams: np.ndarray, broadcast_words: int
) -> ClassModel:
    token_counts, class_sizes = np.zeros((2, n_classes := len(bigrams)), np.int64)
    for class_id, count, size in (
        vocabulary.groupBy("class").agg(F.sum("count"), F.count("*")).collect()
    ):
        token_counts[class_id], class_sizes[class_id] = count, size
    masses = (token_counts + class_sizes).astype(float)
    masses[END_CLASS] = token_counts[END_CLASS] + 1
    masses[RARE_CLASS] += 1
    transitions = (bigrams + n_classes * masses / masses.sum()) / (
        bigrams.sum(axis=1, keepdims=True) + n_classes
    )
    frequent = _end_and_frequent_words(
        vocabulary, int(token_counts[END_CLASS]), END_CLASS, broadcast_words
    )
    return ClassModel(
        vocabulary,
        frequent,
        transitions,
        masses,
        int(token_counts.sum()),
        int(class_sizes.sum()),
    )


def _end_and_frequent_words(
    words: DataFrame, end_count: int, end_code: int, limit: int
) -> pa.Table:
    top_words = get_frequent_words(words.filter("length(word) > 0"), limit)
    return pa.concat_tables(
        [pa.table([[b""], [end_count], [end_code]], schema=top_words.schema), top_words]
    )


def _log_factors(model: ClassModel) -> np.ndarray:
    """Return the log10 class factors, indexed by (previous class, current class).

    A token's probability is (count + 1) times its class factor.
    """
    return np.log10(
        np.where(
            model.class_masses > 0,
            model.transitions / np.maximum(model.class_masses, 1),
            1,
        )
    )


def _sum_log_factors_by_text(
    log_factors: np.ndarray, classes: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.array(
        np.add.reduceat(log_factors[np.roll(classes, 1), classes], offsets[:-1])
    )


def _compute_scores(
    tokens_df: DataFrame, log_factor_sum: Column, model: ClassModel
) -> DataFrame:
    unigram_mass = F.lit(model.tokens + model.distinct_tokens + 1)
    return tokens_df.withColumn("total", F.col("log_counts") + log_factor_sum).select(
        "row.*",
        "n_tokens",
        "n_known",
        (F.col("log_counts") - F.col("n_tokens") * F.log10(unigram_mass)).alias(
            "base_score"
        ),
        F.col("total").alias("score"),
        F.pow(10, -F.col("total") / F.col("n_tokens")).alias("perplexity"),
    )


@stored
def _numbered_words(texts: DataFrame, min_count: int) -> DataFrame:
    """Return every ``word`` with its ``count`` and an id (``number``) that is independent of input partitioning."""
    counts_df = store(count_words(texts, split_tokens), "counts")
    counts_df = counts_df.withColumn(
        "clustered", (F.length("word") > 0) & (F.col("count") >= min_count)
    )
    ranked = assign_random_ranks(
        counts_df.filter("clustered"), ["clustered"], "word", 0
    )
    clustered_df = ranked.selectExpr(
        "word", "count", f"int(rank + {_RARE_NUMBER}) AS number"
    )
    reserved_id_expr = f"if(length(word) = 0, {_END_NUMBER}, {_RARE_NUMBER}) AS number"
    return clustered_df.unionByName(
        counts_df.filter("NOT clustered").selectExpr("word", "count", reserved_id_expr)
    )


@stored
def _numbered_texts(
    docs: DataFrame, training: Column, frequent: pa.Table, words: DataFrame
) -> DataFrame:
    """Encode each text as word ids (``numbers``), along with its count aggregates and ``training`` flag."""

    @F.arrow_udf("binary")
    def merge_word_ids(codes: pa.Array, fetched: pa.Array) -> pa.Array:
        return binary_array(*_merge_codes(codes, fetched, _RARE_NUMBER))

    tokens_df = _look_up(
        docs,
        frequent,
        words,
        "number",
        pack_other_columns(docs, *_REPLACED_COLUMNS),
        training.alias("training"),
    )
    agg_cols = ["n_tokens", "n_known", "log_counts"]
    return tokens_df.select(
        "row",
        "training",
        *agg_cols,
        merge_word_ids("codes", "fetched").alias("numbers"),
    )


def _look_up(
    docs: DataFrame,
    frequent: pa.Table,
    words: DataFrame,
    code: str,
    *passthrough_cols: Column,
) -> DataFrame:
    """Look up each text's tokens in ``words``, which has a ``count`` column and an integer column named by ``code``.

    Counts are aggregated into ``n_known`` and ``log_counts``. ``codes`` holds the codes of ``frequent`` words, with a
    -1 placeholder for every other word. ``fetched`` holds the codes of those other words, each with its placeholder
    index in the upper 32 bits.
    """
    frequent_bc = docs.sparkSession.sparkContext.broadcast(frequent.combine_chunks())

    @F.arrow_udf(_FREQUENT_TOKENS_SCHEMA)
    def look_up_frequent_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        look_up = partial(
            _look_up_frequent_words,
            WordIndex(frequent_bc.value["word"]),
            frequent_bc.value,
            code,
        )
        return (
            look_up(texts[chunk])
            for texts in batches
            for chunk in text_chunk_slices(texts, BYTES_PER_CHUNK)
        )

    df = docs.select(
        *passthrough_cols, look_up_frequent_tokens(sanitize_text()).alias("tokens")
    )
    df = store(
        df.select("*", "tokens.*", F.monotonically_increasing_id().alias("id")).drop(
            "tokens"
        ),
        "tokens",
    )
    occurrences = df.select("id", F.posexplode("other_words").alias("gap", "word"))
    packed_entry = F.shiftleft(F.col("gap").cast("long"), 32) + F.col(code)
    entries = join_many_to_one(occurrences, words, ["word"]).select(
        "id", "count", packed_entry.alias("entry")
    )
    # Collect lists only after the shuffle: as the corpus grows, fewer of a text's words share a partition.
    by_doc = entries.repartition("id").groupBy("id")
    by_doc = by_doc.agg(
        F.sum(F.log10(F.col("count") + 1)).alias("more_counts"),
        F.collect_list("entry").alias("fetched"),
    )
    joined = df.join(by_doc, "id", "left").withColumn(
        "fetched", F.coalesce("fetched", F.array())
    )
    return joined.withColumns(
        {
            "n_known": F.expr("n_known + size(fetched)"),
            "log_counts": F.expr("log_counts + coalesce(more_counts, 0)"),
        }
    )


def _look_up_frequent_words(
    index: WordIndex, frequent: pa.Table, code: str, texts: pa.Array
) -> pa.Array:
    """Return each text's token count, the aggregates and codes of its frequent words, and its ``other_words``."""
    tokens, offsets = split_tokens(texts)
    indices = index.places_of(tokens)
    counts = np.append(frequent["count"].to_numpy(), 0)
    unmatched = np.flatnonzero(indices < 0)
    token_stats = {
        "n_known": (counts > 0).astype(np.int64)[indices],
        "log_counts": np.log10(counts + 1)[indices],
    }
    return pa.record_batch(
        {
            "n_tokens": np.diff(offsets),
            **{
                name: np.add.reduceat(values, offsets[:-1])
                for name, values in token_stats.items()
            },
            "codes": binary_array(
                np.append(frequent[code].to_numpy(), -1).astype("<i4")[indices], offsets
            ),
            "other_words": pa.ListArray.from_arrays(
                np.searchsorted(unmatched, offsets), tokens.take(unmatched)
            ),
        }
    ).to_struct_array()


def _merge_codes(
    codes: pa.Array, fetched: pa.Array, default_code: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened codes and per-text offsets, filling placeholders from ``fetched`` or ``default_code``."""
    data, offsets = flatten_bytes(codes)
    merged = data.view("<i4").copy()
    offsets = offsets // 4
    placeholders = np.flatnonzero(merged < 0)
    entries = fetched.flatten().to_numpy()
    placeholder_starts = np.repeat(
        np.searchsorted(placeholders, offsets[:-1]), fetched.value_lengths().to_numpy()
    )
    merged[placeholders] = default_code
    merged[placeholders[placeholder_starts + (entries >> 32)]] = entries & 0xFFFFFFFF
    return merged, offsets
