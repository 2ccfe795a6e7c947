"""Near-duplicate document detection using SimHash fingerprints and pigeonring filtering.

The 64 bits are treated as a ring of m segments. If two fingerprints differ in at most d bits, some
segment starts a chain whose first l segments differ in at most l * d / m bits, for every l (Qin and
Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018). These thresholds
force a few segments of the chain to match exactly. Spark buckets fingerprints by those segments,
and tasks filter on the rest of the chain before computing the full Hamming distance. There are no
false negatives, and the full list of pairs is never materialised.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from trackform.errors import InputError
from trackform.llm.arrays import Packed, text_udf, rebatch_by_key
from trackform.llm.components import connected_components, union_sets
from trackform.llm.documents import (
    DOC_KEY,
    key_columns,
    hash_to_unit_interval,
    deduplicate_by_key,
)
from trackform.llm.staging import join_back, stage
from trackform.operators.skew import salted_join

_BITS = 64
_HASH_SEED = 42
_MAX_KEYS_PER_FINGERPRINT = 256
_EXPECTED_RANDOM_BUCKET_SIZE = 32
_SAMPLES_PER_BLOCK = 32
_MAX_BROADCAST_BUCKETS = 1_000_000


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    digests = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    votes = np.zeros(_BITS, np.int64)
    for chunk in batched(digests, 1 << 14):
        bits = np.unpackbits(np.frombuffer(b"".join(chunk), np.uint8)).reshape(
            -1, _BITS
        )
        votes += 2 * bits.sum(0, np.uint16).astype(np.int64) - len(chunk)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a long: the bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        texts = Packed.of(texts).to_arrow().to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return text_udf(compute_fingerprints, "long")(text)


@dataclass(frozen=True)
class Ring:
    """A pigeonring layout of fingerprint bits into segments, with per-chain distance thresholds."""

    segments: int
    max_distance: int

    @classmethod
    def for_size(cls, n_fingerprints: int, max_distance: int) -> "Ring":
        """Return the ring with the fewest segments that keeps random bucket collisions rare.

        The number of segments does not affect which pairs match.
        """
        segments = max_distance + 2
        while math.comb(segments + 1, max_distance) <= _MAX_KEYS_PER_FINGERPRINT:
            key_bits = _BITS * (segments - max_distance) / segments
            if n_fingerprints <= _EXPECTED_RANDOM_BUCKET_SIZE * 2**key_bits:
                break
            segments += 1
        return cls(segments, max_distance)

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets: Iterable[int]) -> np.uint64:
        """Return the bitmask of the segments at ``offsets`` from segment ``start``."""
        segment_ids = {(start + offset) % self.segments for offset in offsets}
        bits = (
            bit for bit in range(_BITS) if bit * self.segments // _BITS in segment_ids
        )
        return np.uint64(sum(1 << bit for bit in bits))

    def keys(self) -> list[tuple[int, np.uint64]]:
        """Return ``(start, mask)`` for each set of matching segments the chain thresholds allow."""
        lengths = range(1, self.segments + 1)
        return [
            (start, self.mask(start, matching))
            for matching in combinations(
                range(self.segments), self.segments - self.max_distance
            )
            if all(
                n - sum(offset < n for offset in matching) <= self.budget(n)
                for n in lengths
            )
            for start in range(self.segments)
        ]

    def chains(self) -> list[tuple[np.ndarray, int]]:
        """Return ``(masks by start, threshold)`` per chain length from 2 to ``segments - 1``."""
        starts = range(self.segments)
        return [
            (
                np.array([self.mask(start, range(length)) for start in starts]),
                self.budget(length),
            )
            for length in range(2, self.segments)
        ]


def _link_buckets(
    batches: Iterable[pa.RecordBatch], ring: Ring
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each bucket's matching pairs: at most one edge per input row."""
    chains = ring.chains()
    for batch in rebatch_by_key(batches, "bucket"):
        buckets, starts, fingerprints = (column.to_numpy() for column in batch.columns)
        bits = fingerprints.view(np.uint64)
        roots = np.arange(len(batch))
        rows = np.arange(len(batch))
        bucket_ends = np.searchsorted(buckets, buckets, "right")
        for offset in count(1):
            rows = rows[rows + offset < bucket_ends[rows]]
            if not len(rows):
                break
            left = rows[roots[rows] != roots[rows + offset]]
            diff_bits = bits[left] ^ bits[left + offset]
            for masks, threshold in chains:
                is_candidate = (
                    np.bitwise_count(diff_bits & masks[starts[left]]) <= threshold
                )
                left = left[is_candidate]
                diff_bits = diff_bits[is_candidate]
            left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
            union_sets(roots, left, left + offset)
        has_edge = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"a": fingerprints[has_edge], "b": fingerprints[roots[has_edge]]}
        )


def _assign_buckets(fingerprints_df: DataFrame, ring: Ring) -> DataFrame:
    keys_sql = ", ".join(
        f"({start}Y, {mask.view(np.int64)}L)" for start, mask in ring.keys()
    )
    keyed_df = fingerprints_df.selectExpr(
        "fingerprint", f"inline(array({keys_sql})) AS (start, mask)"
    )
    bucket = xxhash64("start", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return keyed_df.select(bucket.alias("bucket"), "start", "fingerprint")


def _split_large_buckets(
    fingerprints_df: DataFrame, ring: Ring, block_size: int
) -> DataFrame:
    """Assign buckets, splitting each large one into blocks with a new bucket per pair of blocks.

    Sampling only determines the number of blocks. Any two members of an original bucket still
    share a bucket afterwards.
    """
    bucketed_df = _assign_buckets(fingerprints_df, ring)
    fraction = min(_SAMPLES_PER_BLOCK / block_size, 1.0)
    sample_df = _assign_buckets(
        fingerprints_df.filter(hash_to_unit_interval(0, "fingerprint") < fraction), ring
    )
    n_blocks = ceil(F.count("*") / fraction / block_size).alias("n_blocks")
    large_buckets_df = stage(
        sample_df.groupBy("bucket").agg(n_blocks).filter("n_blocks > 2"),
        "large-buckets",
    )
    n_large_buckets = large_buckets_df.count()
    if not n_large_buckets:
        return bucketed_df
    if n_large_buckets <= _MAX_BROADCAST_BUCKETS:
        bucketed_df = bucketed_df.join(broadcast(large_buckets_df), "bucket", "left")
    else:
        bucketed_df = salted_join(
            bucketed_df, large_buckets_df, ["bucket"], "left", row_key=["fingerprint"]
        )

    n_blocks = coalesce("n_blocks", lit(2))
    block = pmod(xxhash64("fingerprint"), n_blocks)
    bucketed_df = bucketed_df.withColumn(
        "step", explode(sequence(lit(1), n_blocks - 1))
    )
    other_block = (block + col("step")) % n_blocks
    pair_bucket = xxhash64(
        "bucket", least(block, other_block), greatest(block, other_block)
    )
    return bucketed_df.select(pair_bucket.alias("bucket"), "start", "fingerprint")


def _assign_components(
    docs_df: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its component's smallest key in ``first``."""
    if shingle_words < 1 or not 0 <= max_distance <= _BITS - 2:
        raise InputError(
            f"Shingles need a word, and the distance must be 0 to {_BITS - 2} bits"
        )
    fingerprints_df = docs_df.select(
        *key_columns(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints_df = stage(fingerprints_df, "fingerprints")
    min_key = F.min(struct(col("doc_id").isNull().alias("has_no_id"), *DOC_KEY)).alias(
        "first"
    )
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(min_key), "distinct-fingerprints"
    )

    ring = Ring.for_size(distinct_df.count(), max_distance)
    edges_df = (
        _split_large_buckets(distinct_df, ring, block_size)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(partial(_link_buckets, ring=ring), "a long, b long")
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    members_df = distinct_df.join(components_df, "fingerprint", "left")
    members_df = members_df.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    members_df = stage(members_df, "members")
    min_keys_df = members_df.groupBy("component").agg(F.min("first").alias("first"))
    labelled_df = join_back(
        members_df.drop("first"), min_keys_df, "component", ["fingerprint"]
    )
    return join_back(
        fingerprints_df, labelled_df.drop("component"), "fingerprint", DOC_KEY
    )


def near_duplicate_groups(
    docs_df: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 1024,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs_df``.

    Fingerprints within a Hamming distance of ``max_distance`` are connected, and ``component_id``
    is the smallest id in the connected component. Null and empty texts have fingerprint zero and
    are matched like any other. Duplicate input rows are preserved. Null ids are ignored when
    choosing ``component_id``, so it is null only if all ids in the component are. A task compares
    at most about ``2 * block_size`` fingerprints at once.
    """
    components_df = _assign_components(docs_df, shingle_words, max_distance, block_size)
    return components_df.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group: the smallest id, nulls last.

    Ties are broken by the smallest XXH64 of the text, then by the other columns serialised as JSON,
    so the result is deterministic across retries and partitionings.
    """
    components_df = _assign_components(docs_df, shingle_words, max_distance, block_size)
    return deduplicate_by_key(
        docs_df, components_df.select("first.doc_id", "first.text_hash").distinct()
    )
