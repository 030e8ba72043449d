"""Byte-level BPE encoding via a table of distinct words, and decoding via a vocabulary table.

A corpus has far fewer distinct words than word occurrences, so Spark splits the texts, runs BPE once per distinct
word, and joins the token ids back to each occurrence. Frequent words, which would be hot join keys, go into a
bounded broadcast table and are joined map-side. The remaining words, however many, use a shuffle join.
"""

import json
import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType
from tokenizers import Tokenizer

from milepost.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    chunk_slices,
    text_chunk_slices,
)
from milepost.llm.tables import (
    DOCUMENT_KEYS,
    document_keys,
    find_hot_documents,
    pack_other_columns,
    store,
    stored,
    sanitize_text,
)
from milepost.llm.words import (
    BYTE_TO_UNICODE,
    BYTES_PER_CHUNK,
    WordIndex,
    count_words,
    encode_words,
    get_frequent_words,
    is_infrequent,
    is_space,
    is_punctuation_after_letter,
    load_tokenizer,
)
from milepost.operators.skew import detect_hot_keys_from_counts, salted_join

# Non-ASCII code points that are whitespace in current or earlier Unicode versions.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

_IDS_PER_ROW = 16


def encode(
    docs: DataFrame, tokenizer_file: str, broadcast_words: int = 1 << 18
) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and ``packed_ids``, the same ids packed as little-endian uint32.

    The ids match the ``tokenizers`` library with ``add_special_tokens=False``, for texts of any length. Null and
    empty texts produce no ids. Duplicate rows and other columns, regardless of name, are preserved, and empty input
    gives empty output. ``broadcast_words`` affects only the query plan, not the result.
    """
    tokenizer = _load_byte_level_tokenizer(tokenizer_file)
    word_counts = count_words(docs.select(sanitize_text()), split_words)
    word_table = store(
        word_counts.withColumn(
            "ids", _make_word_encoder(docs.sparkSession, tokenizer)("word")
        ),
        "words",
    )
    frequent = docs.sparkSession.sparkContext.broadcast(
        get_frequent_words(word_table, broadcast_words)
    )
    rare_ids = _rare_word_ids(
        docs.select(*document_keys(), sanitize_text().alias("text")),
        word_table,
        frequent,
    )
    texts = docs.select(
        pack_other_columns(docs, "text", "ids", "packed_ids"),
        *document_keys(),
        sanitize_text().alias("text"),
    )
    indexed = texts.mapInArrow(
        partial(_encode_word_indices, frequent),
        texts.drop("text").schema.add("words", "long").add("outline", BinaryType()),
    )
    encoded = salted_join(
        indexed, rare_ids, DOCUMENT_KEYS, "left", find_hot_documents(texts)
    ).mapInArrow(
        partial(_word_indices_to_token_ids, frequent),
        texts.selectExpr("row", "array(int(NULL)) ids", "X'' packed_ids").schema,
    )
    return encoded.select("row.*", "ids", "packed_ids")


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, matching ``tokenizers`` with ``skip_special_tokens=False``.

    Null and unknown ids are skipped, a null or empty list decodes to the empty string, and invalid UTF-8 becomes
    U+FFFD. Other columns pass through, and empty input gives empty output.

    The ids are exploded and joined to the broadcast vocabulary table, which preserves order and avoids a shuffle.
    Each row holds sixteen ids, with one join per id, because per-row overhead far exceeds the cost of a join lookup.
    """
    vocab = store(
        df.sparkSession.createDataFrame(
            build_vocab_table(_load_byte_level_tokenizer(tokenizer_file))
        ),
        "pieces",
    )
    id_fields = ", ".join(f"get(ids, at + {n}) AS id_{n}" for n in range(_IDS_PER_ROW))
    chunks_expr = f"transform(sequence(0, greatest(size(ids) - 1, 0), {_IDS_PER_ROW}), at -> struct(at AS at, {id_fields}))"
    tokens = df.select(
        pack_other_columns(df, "ids", "text"), F.inline_outer(F.expr(chunks_expr))
    )
    for n in range(_IDS_PER_ROW):
        tokens = tokens.join(
            F.broadcast(vocab.toDF(f"id_{n}", f"piece_{n}")), f"id_{n}", "left"
        )
    concat_expr = " || ".join(f"coalesce(piece_{n}, X'')" for n in range(_IDS_PER_ROW))
    # Use an empty array instead of null: Spark takes quadratic time to send consecutive null arrays to Python.
    pieces = tokens.selectExpr(
        "if(at > 0, array(), array(row)) AS opens", f"{concat_expr} AS piece"
    )
    texts = pieces.mapInArrow(
        _concatenate_pieces,
        StructType([tokens.schema["row"]]).add("bytes", BinaryType()),
    )
    return texts.select(
        "row.*", F.make_valid_utf8(F.col("bytes").cast("string")).alias("text")
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, only where the pre-tokenizer regex is guaranteed to split in every Unicode version.

    Splits occur before a run of whitespace, and between a letter and a comma or period.
    """
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.append(is_punctuation_after_letter(data), True)
    space_starts = np.flatnonzero(is_space(data[1:]) & (data[:-1] > ord(" "))) + 1
    last_two_bytes = (
        data[space_starts - 2].astype(np.uint16) << 8 | data[space_starts - 1]
    )
    is_boundary[space_starts] = ~np.isin(
        last_two_bytes,
        [int.from_bytes(chr(code).encode()[-2:]) for code in _UNICODE_SPACES],
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, word_offsets), np.searchsorted(word_offsets, text_offsets)


def build_vocab_table(tokenizer: Tokenizer) -> pa.Table:
    """Build a table mapping each token ``id`` in the vocabulary to its bytes (``piece``)."""
    unicode_to_byte = {char: byte for byte, char in enumerate(BYTE_TO_UNICODE)}
    vocab = tokenizer.get_vocab()
    pieces = [
        (
            bytes(map(unicode_to_byte.get, token))
            if unicode_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in vocab
    ]
    return pa.table(
        {
            "id": pa.array(vocab.values(), pa.int32()),
            "piece": pa.array(pieces, pa.binary()),
        }
    )


def _load_byte_level_tokenizer(path: str) -> Tokenizer:
    tokenizer = load_tokenizer(path)
    config = json.loads(tokenizer.to_str())
    required = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    spans_words = any(
        t["lstrip"] or t["rstrip"] or re.search(r"[\s.,]", t["content"])
        for t in config["added_tokens"]
    )
    if (
        config["normalizer"]
        or spans_words
        or not required.items() <= (config["pre_tokenizer"] or {}).items()
    ):
        raise ValueError(
            f"{path} is not a plain byte-level BPE tokenizer, so its words cannot be encoded one by one"
        )
    return tokenizer


def _make_word_encoder(spark: SparkSession, tokenizer: Tokenizer):
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("binary")
    def word_ids(words: pa.Array) -> pa.Array:
        return encode_words(broadcast_tokenizer.value, words.to_pylist())

    return word_ids


@stored
def _rare_word_ids(
    texts: DataFrame, table: DataFrame, frequent: Broadcast
) -> DataFrame:
    """Collect the token ids of each document's non-broadcast words, ordered by position."""
    positions = texts.mapInArrow(
        partial(_find_rare_word_positions, frequent),
        "doc_key long, text_key long, at int, word binary",
    )
    hot_keys = detect_hot_keys_from_counts(
        table.filter(is_infrequent(frequent.value)), ["word"], F.col("count")
    )
    encoded = store(
        salted_join(positions, table.drop("count"), ["word"], hot_left=hot_keys).drop(
            "word"
        ),
        "placed",
    )
    sorted_by_position = F.sort_array(F.collect_set(F.struct("at", "ids")))
    return encoded.groupBy(*DOCUMENT_KEYS).agg(
        sorted_by_position["ids"].alias("rare_ids")
    )


def _match_frequent(
    frequent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Yield each chunk's rows, words, row offsets and 1-based indices into the frequent words (0 for rare words)."""
    index = WordIndex(frequent.value["word"])
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"], BYTES_PER_CHUNK):
            words, offsets = split_words(batch["text"][chunk])
            yield batch[chunk], words, offsets, index.places_of(words) + 1


def _find_rare_word_positions(
    frequent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, words, offsets, word_indices in _match_frequent(frequent, batches):
        positions = np.flatnonzero(word_indices == 0)
        row_indices = np.searchsorted(offsets, positions, "right") - 1
        keys = {key: rows[key].take(row_indices) for key in DOCUMENT_KEYS}
        yield pa.record_batch(
            {
                **keys,
                "at": (positions - offsets[row_indices]).astype(np.int32),
                "word": words.take(positions),
            }
        )


def _encode_word_indices(
    frequent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace texts with their word indices, compressed by byte plane to halve the shuffle size."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for rows, _, offsets, word_indices in _match_frequent(frequent, batches):
        planes = word_indices.astype("<u4").view(np.uint8).reshape(-1, 4).T
        compressed = pa.array(
            [
                compress(planes[:, start:end].tobytes())
                for start, end in zip(offsets, offsets[1:])
            ]
        )
        yield rows.drop_columns("text").append_column(
            "words", np.diff(offsets)
        ).append_column("outline", compressed)


def _word_indices_to_token_ids(
    frequent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    frequent_ids = frequent.value["ids"].combine_chunks()
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for chunk in chunk_slices(
            sizes_to_offsets(batch["words"].to_numpy()), BYTES_PER_CHUNK // 16
        ):
            rows = batch[chunk]
            planes = [
                np.frombuffer(decompress(blob.as_py()), np.uint8).reshape(4, -1)
                for blob in rows["outline"]
            ]
            word_indices = np.hstack(planes).T.copy().view("<i4").ravel() - 1
            rare_ids = rows["rare_ids"].flatten()
            word_indices[word_indices < 0] = len(frequent_ids) + np.arange(
                len(rare_ids)
            )
            packed, word_offsets = flatten_bytes(
                pa.concat_arrays([frequent_ids, rare_ids]).take(word_indices)
            )
            row_offsets = word_offsets[sizes_to_offsets(rows["words"].to_numpy())]
            ids = pa.ListArray.from_arrays(
                (row_offsets // 4).astype(np.int32), packed.view("<i4")
            )
            yield pa.record_batch(
                {
                    "row": rows["row"],
                    "ids": ids,
                    "packed_ids": binary_array(packed, row_offsets),
                }
            )


def _concatenate_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each row's pieces, which may span batches. The first piece holds the other columns in ``opens``."""
    pending_row, pending_parts = [], []
    for batch in batches:
        data, offsets = flatten_bytes(batch["piece"])
        row_starts = np.flatnonzero(batch["opens"].value_lengths())
        continuation, *new_texts = (
            part.tobytes() for part in np.split(data, offsets[row_starts])
        )
        pending_parts.append(continuation)
        if new_texts:
            rows = pa.concat_arrays([*pending_row, batch["opens"].flatten()])
            texts = [b"".join(pending_parts)] * len(pending_row) + new_texts[:-1]
            yield pa.record_batch(
                {"row": rows[:-1], "bytes": pa.array(texts, pa.binary())}
            )
            pending_row = [rows[-1:]]
            pending_parts = new_texts[-1:]
    if pending_row:
        yield pa.record_batch(
            {"row": pending_row[0], "bytes": [b"".join(pending_parts)]}
        )
