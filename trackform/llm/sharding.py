"""Assign rows to shards by consistent hashing with a lookup table.

Uses Maglev hashing (Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer",
2016). Shards own equal shares of the table, and adding or removing a shard reassigns few of the
other shards' rows. The table depends only on the shard names, and rows never leave the JVM.
"""

import hashlib
import json
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from trackform.errors import InputError

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2_000_003


def _slot_permutation(shard: str, n_slots: int) -> Iterator[int]:
    """Return the shard's slot preference order. Any stride visits all slots: the size is prime."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:16])
    stride = int.from_bytes(digest[16:]) % (n_slots - 1) + 1
    return ((offset + i * stride) % n_slots for i in range(n_slots))


def build_lookup_table(
    spark: SparkSession, shards: Iterable[str], n_slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Build the ``(slot, shard)`` lookup table.

    Shards are visited round-robin in name order, each taking the next free slot in its permutation.
    """
    names = sorted(set(shards))
    if not 2 <= n_slots <= MAX_SLOTS or any(
        n_slots % divisor == 0 for divisor in range(2, math.isqrt(n_slots) + 1)
    ):
        raise InputError(f"The number of slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(names) <= n_slots:
        raise InputError(f"There must be from 1 to {n_slots} shards")

    slot_owners = [None] * n_slots
    permutations = enumerate(_slot_permutation(name, n_slots) for name in names)
    for shard_idx, permutation in islice(cycle(permutations), n_slots):
        slot_owners[next(slot for slot in permutation if slot_owners[slot] is None)] = (
            shard_idx
        )

    slots = posexplode(from_json(lit(json.dumps(slot_owners)), "array<int>"))
    shard_name = from_json(lit(json.dumps(names)), "array<string>")[col("owner")]
    lookup_df = spark.range(1, numPartitions=1).select(slots.alias("slot", "owner"))
    return lookup_df.select("slot", shard_name.alias("shard"))


def shard_names(n_shards: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(n_shards)]


def assign_shards(
    df: DataFrame,
    shards: Iterable[str],
    *,
    key: str = "doc_id",
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns using a hash and a broadcast join, without a shuffle.

    The shard depends only on ``key``: rows with equal keys share a shard, as do all rows with a
    null key. Keep ``n_slots`` fixed when the shards change, and at least 100 times the shard count.
    """
    lookup_df = broadcast(build_lookup_table(df.sparkSession, shards, n_slots))
    slot = pmod(xxhash64(col(key).cast("string")), lit(n_slots)).cast("int")
    hashed_df = df.withColumn("slot", slot).drop("shard")
    return hashed_df.join(
        lookup_df, hashed_df["slot"] == lookup_df["slot"], "left"
    ).drop(lookup_df["slot"])


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet directory, partitioned by shard.

    A shard that is too large for one task is split across several.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
