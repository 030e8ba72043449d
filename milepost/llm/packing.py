"""Pack tokenized documents into fixed-length training sequences using minimum bin slack.

A document is split only if it is longer than a sequence. Each sequence starts with the longest remaining chunk
and is filled with the best-fitting multiset of other lengths, found by subset-sum dynamic programming on a
bitset (Gupta and Ho 1999; Fleszar and Hindi 2002).
"""

import json
import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from milepost.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    expand_runs,
    flatten_bytes,
    text_chunk_slices,
    rebatch_by_group,
)
from milepost.llm.tables import store, sanitize_text
from milepost.llm.words import (
    BYTES_PER_CHUNK,
    encode_words,
    is_letter,
    load_tokenizer,
    split_on_whitespace,
)

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

_MAX_CACHE_BYTES = 128 << 20
_BYTES_PER_ENTRY = 120

# Preprocessing config, in tokenizer file format, under which a text can be encoded one lowercased word at a time.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_UNCASED_WORD_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, _COLLAPSE_WHITESPACE, {"type": "Lowercase"}],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the ids into chunks of at most ``capacity`` tokens.

    Each chunk has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and its
    ``ids`` as little-endian unsigned 32-bit integers. Other columns are dropped. A null or empty text yields one chunk
    containing the end id. Duplicate rows are chunked independently, and empty input gives empty output.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    # Python workers reuse their copy of a broadcast across tasks, so the word cache persists with it.
    shared = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, {"ids": {}, "bytes": 0})
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        partial(
            _chunk_batches, shared, _supports_word_cache(tokenizer), end_id, capacity
        ),
        _PIECES_SCHEMA,
    )


def pack_pieces(
    chunks: DataFrame, capacity: int, shard_pieces: int = 4096
) -> DataFrame:
    """Bin-pack chunks by ``length``, assigning each a ``sequence_id`` and an ``offset``, contiguous from 0.

    Chunks are hash-partitioned into shards of about ``shard_pieces`` rows, which are packed in parallel; each shard
    adds about half a sequence of padding. Sequence ids are unique but not consecutive. Equal lengths and duplicate
    rows get no special handling. A length that is null, below 1 or above ``capacity`` fails the job. Other columns
    pass through regardless of name, and empty input gives empty output.
    """
    chunks = chunks.drop("sequence_id", "offset")
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("long"))
    length = length.otherwise(
        F.raise_error(f"A piece must have between 1 and {capacity} tokens")
    )
    indexed = chunks.select(
        F.struct("*").alias("piece"),
        length.alias("length"),
        F.monotonically_increasing_id(),
    )
    indexed = store(indexed.toDF("piece", "length", "number"), "pieces")
    num_shards = max(1, math.ceil(indexed.count() / shard_pieces))
    sharded = indexed.withColumn(
        "shard", F.pmod(F.xxhash64("number"), F.lit(num_shards))
    ).repartition("shard")
    schema = (
        indexed.select("piece").schema.add("sequence_id", "long").add("offset", "long")
    )
    packed = sharded.sortWithinPartitions("shard", "number").mapInArrow(
        partial(_pack_shards, capacity), schema
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, chunk ``lengths`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which already batches well. Columns not
    added by ``chunk_documents`` or ``pack_pieces`` are ignored, and empty input gives empty output.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    tokens = "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids))"
    padded = f"rpad({tokens}, 4 * int(if(bit_count(n_tokens) = 1, n_tokens, {capacity})), X'{_token_id_to_bytes(pad_id).hex()}')"
    return grouped.selectExpr(
        "sequence_id", "n_tokens", "pieces.length AS lengths", f"{padded} AS ids"
    )


def fill_windows(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Bin-pack all lengths into windows of size ``capacity``."""
    counts = Counter(lengths)
    sorted_lengths = sorted(counts)
    while sorted_lengths:
        longest = sorted_lengths[-1]
        counts[longest] -= 1
        best_fit = find_best_fit(counts, sorted_lengths, capacity - longest)
        counts.subtract(best_fit)
        for length in {longest, *best_fit}:
            if not counts[length]:
                del sorted_lengths[bisect_right(sorted_lengths, length) - 1]
        yield [longest, *best_fit]


def find_best_fit(
    counts: Mapping[int, int], sorted_lengths: Sequence[int], max_sum: int
) -> list[int]:
    """Return the multiset of available lengths with the largest sum up to ``max_sum``, preferring longer lengths.

    Bit s of ``reachable`` is set if a subset of the lengths tried so far sums to s. Copies of a length are tried in
    groups of 1, 2, 4 and so on. Backtracking uses the bitset saved before each group to decide whether it is needed.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    history = []
    for i in reversed(range(bisect_right(sorted_lengths, max_sum))):
        length = sorted_lengths[i]
        remaining_copies = min(counts[length], max_sum // length)
        group_size = 1
        while remaining_copies:
            group_size = min(group_size, remaining_copies)
            history.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & mask
            remaining_copies = remaining_copies - group_size
            group_size = 2 * group_size
        if reachable >> max_sum:
            break
    selected = []
    remaining_sum = reachable.bit_length() - 1
    for prev_reachable, length, group_size in reversed(history):
        if not prev_reachable >> remaining_sum & 1:
            selected += [length] * group_size
            remaining_sum -= length * group_size
    return selected


def _pack_shards(
    capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shards, shard_offsets in rebatch_by_group(batches, ["shard"]):
        for start, end in zip(shard_offsets, shard_offsets[1:]):
            rows = shards[start:end]
            lengths, slots_by_length = rows["length"].to_pylist(), defaultdict(list)
            for sequence_id, window in enumerate(
                fill_windows(lengths, capacity), rows["shard"][0].as_py() << 32
            ):
                offset = 0
                for length in window:
                    slots_by_length[length].append((sequence_id, offset))
                    offset += length
            sequence_ids, offsets = zip(
                *(slots_by_length[length].pop() for length in lengths)
            )
            yield from pa.table(
                {"piece": rows["piece"], "sequence_id": sequence_ids, "offset": offsets}
            ).to_batches()


def _token_id_to_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(4, "little")


def _supports_word_cache(tokenizer: Tokenizer) -> bool:
    """Check if words can be cached: the tokenizer must ignore case and whitespace and split off periods and commas."""
    spec = json.loads(tokenizer.to_str())
    token_checks = (
        re.fullmatch(r"[^A-Za-z\s.,][^\s.,]*", token["content"])
        and not (token["normalized"] or token["single_word"])
        for token in spec["added_tokens"]
    )
    return (
        _UNCASED_WORD_CONFIG.items() <= spec.items()
        and all(token_checks)
        and not spec["model"].get("dropout")
    )


def _chunk_batches(
    shared: Broadcast,
    by_word: bool,
    end_id: int,
    capacity: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer, cache = shared.value
    for batch in batches:
        for row_slice in text_chunk_slices(batch["text"], BYTES_PER_CHUNK):
            texts = batch["text"][row_slice]
            if by_word:
                id_bytes, offsets = _encode_with_cache(tokenizer, cache, texts)
            else:
                id_bytes, offsets = flatten_bytes(
                    encode_words(tokenizer, texts.cast(pa.binary()).to_pylist())
                )
            ids = np.insert(id_bytes.view("<u4"), offsets[1:] // 4, end_id)
            token_counts = np.diff(offsets) // 4 + 1
            doc_idx, chunk_idx = expand_runs(-(token_counts // -capacity))
            lengths = np.minimum(token_counts[doc_idx] - chunk_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                    "start": chunk_idx * capacity,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_idx],
                    "ids": binary_array(ids, sizes_to_offsets(lengths)),
                }
            )


def _encode_with_cache(
    tokenizer: Tokenizer, cache: dict, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids as a byte buffer with per-text offsets, running the tokenizer only on uncached words."""
    if cache["bytes"] > _MAX_CACHE_BYTES:
        cache.update(ids={}, bytes=0)
    words, text_offsets = split_on_whitespace(texts, detach_stops=True)
    words = _lowercase_initials(words).dictionary_encode()
    cached_ids = cache["ids"]
    unique_words = words.dictionary.to_numpy(zero_copy_only=False)
    ids = pa.array(list(map(cached_ids.get, unique_words)), pa.binary())
    new_words = unique_words[ids.is_null()]
    new_ids = encode_words(tokenizer, new_words)
    cached_ids.update(zip(new_words, new_ids.to_numpy(zero_copy_only=False)))
    cache["bytes"] += (
        new_ids.nbytes + sum(map(len, new_words)) + _BYTES_PER_ENTRY * len(new_words)
    )
    id_bytes, word_offsets = flatten_bytes(
        pc.replace_with_mask(ids, ids.is_null(), new_ids).take(words.indices)
    )
    return id_bytes, word_offsets[text_offsets]


def _lowercase_initials(words: pa.Array) -> pa.Array:
    """Lowercase a leading ASCII letter followed by ASCII, so capitalized and lowercase words share a cache entry.

    A combining mark might compose with the lowercase letter but not the uppercase one. Lowercasing the remaining
    letters could turn a word into a special token, which is matched case-sensitively.
    """
    data, offsets = flatten_bytes(words)
    data, starts = data.copy(), offsets[:-1]
    data[
        starts[is_letter(data[starts]) & (data.take(starts + 1, mode="clip") < 0x80)]
    ] |= 0x20
    return binary_array(data, offsets)
