"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints differ in at most r bits only if some variant lies within half that distance of both. Each distinct
fingerprint therefore emits all variants in its Hamming ball of half the radius, a shuffle groups equal variants, and
colliding fingerprints are verified and linked. There are no false negatives.

A ball of radius 2 has 2,081 variants, so they are shuffled in groups. The shuffle key is a variant's *shard*, the XOR
fold of its bits, and one row (shard, fingerprint) represents all variants of that fingerprint in that shard.
Every bit flip changes the shard, so large clusters of near-duplicates are also spread across shards.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from milepost.llm.arrays import (
    sizes_to_offsets,
    expand_runs,
    chunk_slices,
    find_run_offsets,
    rebatch_by_group,
)
from milepost.llm.components import EDGE_SCHEMA, find_component_roots, with_leaders
from milepost.llm.tables import (
    DOCUMENT_KEYS,
    document_keys,
    find_hot_documents,
    store,
    stored,
    text_bytes,
    join_findings,
    with_keys,
)
from milepost.operators.skew import join_many_to_one, salted_join

_SHINGLE_SEED = 42
_VARIANTS_PER_SHARD = 1 << 18


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Add the 64-bit ``fingerprint`` and ``component_id``, the smallest id in the document's connected component.

    Documents are linked, directly or transitively, when their fingerprints differ in at most ``max_distance`` bits.
    Null, empty and blank texts have fingerprint 0 and are linked like any other. Duplicate rows are kept and get the
    same results. ``component_id`` is null only if every id in the component is null. Long texts are not truncated.
    All other columns are preserved, and empty input gives empty output.
    """
    clusters = _groups(docs, shingle_words, max_distance)
    return join_findings(
        docs, clusters.select(*DOCUMENT_KEYS, "fingerprint", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per ``find_near_duplicates`` component. The schema is unchanged.

    Ties between different texts are broken by a hash of the text; among duplicate rows, an arbitrary one is kept.
    """
    keyed, key_mapping = with_keys(docs)
    keys = list(key_mapping.values())
    leaders = (
        _groups(docs, shingle_words, max_distance)
        .filter("leads")
        .select(*DOCUMENT_KEYS)
    )
    leader_docs = salted_join(
        keyed,
        leaders.withColumnsRenamed(key_mapping),
        keys,
        hot_left=find_hot_documents(keyed, keys),
    )
    return leader_docs.dropDuplicates(keys).drop(*keys)


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash as a long: the bits set in over half of the XXH64 hashes of the text's word shingles.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with too few words forms a single shingle.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return compute_fingerprints(text_bytes(text))


def link_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link distinct 64-bit ``node`` values into the same components as all pairs within ``max_distance`` bits would."""
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "max_distance must be between 0 and 6; a wider ball has too many variants"
        )
    ball = _HammingBall((max_distance + 1) // 2, fingerprints.count())
    shifted = [
        F.shiftrightunsigned("node", shift) for shift in range(0, 64, ball.shard_bits)
    ]
    base_shard = reduce(lambda left, right: left.bitwiseXOR(right), shifted).bitwiseAND(
        (1 << ball.shard_bits) - 1
    )
    sharded = fingerprints.select(
        "node",
        base_shard.alias("home"),
        F.explode(F.lit(ball.steps.tolist())).alias("step"),
    )
    sharded = (
        sharded.selectExpr("home ^ step AS shard", "node")
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    return sharded.mapInArrow(partial(_link_shards, ball, max_distance), EDGE_SCHEMA)


@stored
def _groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    rank = F.struct(F.isnull("doc_id").alias("nameless"), *document_keys())
    fingerprints = docs.select(
        rank.alias("rank"), simhash("text", shingle_words).alias("node")
    )
    fingerprints = store(fingerprints.distinct(), "fingerprints")
    nodes = store(
        fingerprints.groupBy("node").agg(F.min("rank").alias("rank")), "distinct"
    )
    components = with_leaders(
        nodes, store(link_similar_fingerprints(nodes, max_distance), "links")
    ).drop("rank")
    return join_many_to_one(fingerprints, components, ["node"]).selectExpr(
        *(f"rank.{key}" for key in DOCUMENT_KEYS),
        "node AS fingerprint",
        "if(leader.nameless, NULL, leader.doc_key) AS component_id",
        "rank = leader AS leads",
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(
            xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SHINGLE_SEED)
        ),
        "<u8",
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


class _HammingBall:
    """All masks with at most ``radius`` bits set, grouped by the XOR of a fingerprint's shard and its variant's."""

    def __init__(self, radius: int, num_fingerprints: int):
        flips = (
            bits
            for count in range(radius + 1)
            for bits in combinations(range(64), count)
        )
        masks = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64)
        self.shard_bits = max(
            4, (num_fingerprints * len(masks) // _VARIANTS_PER_SHARD).bit_length()
        )
        self.masks = masks[np.argsort(self.shard_of(masks))]
        self.steps, self.firsts, self.sizes = np.unique(
            self.shard_of(self.masks), True, return_counts=True
        )

    def shard_of(self, values: np.ndarray) -> np.ndarray:
        folded = np.bitwise_xor.reduce(
            [values >> shift for shift in range(0, 64, self.shard_bits)]
        )
        return (folded & ((1 << self.shard_bits) - 1)).astype(np.int64)


def _link_shards(
    ball: _HammingBall, max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, shard_offsets in rebatch_by_group(batches, ["shard"]):
        fingerprints = rows["node"].to_numpy().view(np.uint64)
        mask_groups = np.searchsorted(
            ball.steps, rows["shard"].to_numpy() ^ ball.shard_of(fingerprints)
        )
        edge_chunks = []
        for chunk in chunk_slices(
            sizes_to_offsets(ball.sizes[mask_groups])[shard_offsets],
            _VARIANTS_PER_SHARD,
        ):
            row_slice = slice(shard_offsets[chunk.start], shard_offsets[chunk.stop])
            row_idx, offset = expand_runs(ball.sizes[mask_groups[row_slice]])
            masks = ball.masks[ball.firsts[mask_groups[row_slice]][row_idx] + offset]
            edge_chunks.append(
                _verify_collisions(
                    fingerprints[row_slice][row_idx], masks, max_distance
                )
            )
        if (edges := np.hstack(edge_chunks).view(np.int64)).size:
            yield pa.record_batch(list(find_component_roots(*edges)), ["node", "other"])


def _verify_collisions(
    fingerprints: np.ndarray, masks: np.ndarray, max_distance: int
) -> np.ndarray:
    """Pair fingerprints that share a variant with the one nearest to that variant, which preserves connectivity."""
    variants = fingerprints ^ masks
    ordered = np.sort(variants)
    candidates = np.flatnonzero(
        _bloom_might_contain(variants, ordered[1:][ordered[1:] == ordered[:-1]])
    )
    candidates = candidates[
        np.lexsort((np.bitwise_count(masks[candidates]), variants[candidates]))
    ]
    group_offsets = find_run_offsets(variants[candidates])
    members = fingerprints[candidates]
    nearest = np.repeat(members[group_offsets[:-1]], np.diff(group_offsets))
    is_match = (members != nearest) & (
        np.bitwise_count(members ^ nearest) <= max_distance
    )
    return np.array([members[is_match], nearest[is_match]])


def _bloom_might_contain(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Test ``values`` against a single-hash Bloom filter of ``members``: few false positives, no false negatives."""
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    shift = 44
    bitmap = np.zeros(1 << (64 - shift), bool)
    bitmap[members * multiplier >> shift] = True
    return bitmap[values * multiplier >> shift]
