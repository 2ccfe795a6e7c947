"""Data skew handling, so that no single key overloads a task.

Placeholder names such as ``Unnamed``, missing values and merged races can account for a large share
of a table. As in Spark's own range partitioner, sampling only determines the partitioning: every
row is still processed, and results do not depend on the sample.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    from_json,
    get,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

HEAVY_KEY_ROWS_SETTING = "spark.trackform.heavyKeyRows"
BROADCAST_KEYS_SETTING = "spark.trackform.maxBroadcastKeys"
TASK_ROWS_SETTING = "spark.trackform.taskRows"

_DEFAULT_TASK_ROWS = 200_000
_DEFAULT_HEAVY_KEY_ROWS = 50_000
_DEFAULT_BROADCAST_KEYS = 2_000_000
_MAX_SLICES = 32_768
_SLICES_PER_TASK = 4
_SORTS_PER_TASK = 4
_SAMPLES_PER_HEAVY_KEY = 200
_SAMPLES_PER_SLICE = 20
_SKETCH_SHARDS = 256


def _get_heavy_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HEAVY_KEY_ROWS_SETTING, str(_DEFAULT_HEAVY_KEY_ROWS)))


def _get_rows_per_task(spark: SparkSession, sorts: int = 1) -> int:
    """Return the target rows per task, reduced for many ``sorts`` since each copies all of a task's rows."""
    base_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    return math.ceil(base_rows * _SORTS_PER_TASK / max(sorts, _SORTS_PER_TASK))


def _get_max_broadcast_keys(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_KEYS_SETTING, str(_DEFAULT_BROADCAST_KEYS)))


def _get_base_partition_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _compute_slice_size(spark: SparkSession, n_rows: float, max_size: float) -> float:
    """Return a slice size that splits ``n_rows`` into a few slices per task, within size limits."""
    target_size = min(
        n_rows / (_SLICES_PER_TASK * _get_base_partition_count(spark)), max_size
    )
    return max(
        target_size,
        n_rows / _MAX_SLICES,
        _get_heavy_key_threshold(spark) / _SLICES_PER_TASK,
        1,
    )


def _compute_partition_count(spark: SparkSession, n_rows: float, sorts: int = 1) -> int:
    """Return the partition count for ``n_rows``, rounded up to a multiple of the core count and capped."""
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / _get_rows_per_task(spark, sorts) / n_cores)
    return min(
        max(n_waves * n_cores, 1), max(_MAX_SLICES, _get_base_partition_count(spark))
    )


def _fits_one_wave(spark: SparkSession, n_rows: float, sorts: int) -> bool:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    concurrent_tasks = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return n_rows <= _get_rows_per_task(spark, sorts) * concurrent_tasks


def repartition_by_keys(
    rows: DataFrame,
    n_rows: float,
    *keys: Column | str,
    by_range: bool = False,
    sorts: int = 1,
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``n_rows`` to bound partition size.

    By default, Spark sizes partitions by compressed bytes and never exceeds the session's shuffle
    partition count. Each of the downstream ``sorts`` then holds a whole partition uncompressed.
    """
    spark = rows.sparkSession
    repartition = rows.repartitionByRange if by_range else rows.repartition
    if _fits_one_wave(spark, n_rows, sorts):
        return repartition(*keys)
    return repartition(_compute_partition_count(spark, n_rows, sorts), *keys)


def repartition_by_slice(
    rows: DataFrame,
    n_rows: float,
    keys: Sequence[str],
    slice_col: str,
    partition_col: str,
    sorts: int = 1,
) -> DataFrame:
    """Like :func:`repartition_by_keys` on ``keys`` and ``slice_col``, but assign slices round-robin.

    With hash partitioning, slices would collide in one partition, increasingly so as the table grows.
    Windows reuse this shuffle if they also partition by the added ``partition_col``.
    """
    spark = rows.sparkSession
    if _fits_one_wave(spark, n_rows, sorts):
        return rows.repartition(*keys, slice_col).withColumn(partition_col, lit(0))
    n_partitions = _compute_partition_count(spark, n_rows, sorts)
    partition_key = when(col(slice_col) > 0, col(slice_col)).otherwise(F.hash(*keys))
    return rows.withColumn(
        partition_col, pmod(partition_key, n_partitions)
    ).repartitionById(n_partitions, partition_col)


def repartition_by_fraction(
    rows: DataFrame, n_rows: float, fraction: Column, partition_col: str
) -> DataFrame:
    """Like :func:`repartition_by_keys`, but range-partition on a ``fraction`` uniform in [0, 1).

    No sampling is needed. Each row's partition ID is added as ``partition_col``.
    """
    n_partitions = _compute_partition_count(rows.sparkSession, n_rows)
    return rows.withColumn(
        partition_col, (fraction * n_partitions).cast("int")
    ).repartitionById(n_partitions, partition_col)


@dataclass(frozen=True)
class HeavyKeys:
    """Skewed keys with too many rows for a single task, and their estimated row counts.

    ``table_rows`` is the estimated total row count, or 0 if it does not exceed the heavy-key threshold.
    """

    rows: dict[object, float]
    slice_rows: float
    table_rows: float

    def include(self, key: Column) -> Column:
        matches_key = key.isin(*(value for value in self.rows if value is not None))
        return matches_key | key.isNull() if None in self.rows else matches_key


def find_heavy_keys(rows: DataFrame, key: Column, sorts: int = 1) -> HeavyKeys:
    """Find the keys with more rows than an average task, in one pass that reads only ``key``.

    At most ``_MAX_SLICES`` keys are collected. This limit is safe: the slice size grows with the
    row count of the collected keys, so any remaining key fits in a single slice.
    """
    spark = rows.sparkSession
    min_rows = _get_heavy_key_threshold(spark)
    sample_rate = min(1.0, _SAMPLES_PER_HEAVY_KEY / min_rows)
    rollup_counts = (
        rows.select(key.alias("key"))
        .sample(sample_rate, seed=0)
        .rollup("key")
        .agg(
            (count("*") / sample_rate).alias("size"), grouping("key").alias("is_total")
        )
        .filter(col("size") > min_rows)
        .orderBy(desc("is_total"), desc("size"))
        .take(1 + _MAX_SLICES)
    )
    table_rows = rollup_counts[0].size if rollup_counts else 0
    task_rows = min(
        table_rows / _get_base_partition_count(spark), _get_rows_per_task(spark, sorts)
    )
    key_counts = {
        row.key: row.size for row in rollup_counts[1:] if row.size > task_rows
    }
    slice_rows = _compute_slice_size(
        spark, sum(key_counts.values()), _get_rows_per_task(spark) / _SLICES_PER_TASK
    )
    return HeavyKeys(key_counts, slice_rows, table_rows)


def build_sort_key(columns: Sequence[str]) -> Column:
    """Build a struct that sorts by ``columns`` in ascending order, each with nulls last."""
    fields = [field for name in columns for field in (col(name).isNull(), col(name))]
    return struct(*(field.alias(f"p{index}") for index, field in enumerate(fields)))


@dataclass(frozen=True)
class Slices:
    """A range partitioning of ordered groups into contiguous slices of bounded size.

    ``is_split`` is true for the rows of split groups. ``cuts`` holds the slice boundaries: the
    sorted, JSON-encoded values of ``position`` at which a new slice begins.
    """

    is_split: Column
    position: Column
    cuts: Sequence[str]

    def number(self, rows: DataFrame, slice_col: str) -> DataFrame:
        """Add the slice number, which is 0 in unsplit groups and non-decreasing within a split group."""
        _, data_type = rows.select(self.position).dtypes[0]
        sort_key = when(self.is_split, self.position.cast(data_type))
        rows = rows.withColumns({"_at": sort_key, slice_col: lit(0)})
        # Binary search in generated code: each step determines one more bit of the slice number.
        for step in (
            2**bit for bit in reversed(range(len(self.cuts).bit_length() or 1))
        ):
            midpoints = ",".join(self.cuts[step - 1 :: 2 * step])
            midpoint = get(
                from_json(lit(f"[{midpoints}]"), f"array<{data_type}>"), col(slice_col)
            )
            next_bit = when(midpoint <= col("_at"), 1).otherwise(0)
            rows = rows.withColumn(slice_col, 2 * col(slice_col) + next_bit)
        return rows.drop("_at")


def slice_heavy_groups(
    rows: DataFrame,
    key: str | None,
    order_by: Sequence[str],
    heavy: HeavyKeys | None = None,
) -> Slices | None:
    """Slice any heavy groups of ``key`` along ``order_by``, or the whole table if ``key`` is None."""
    if key is None:
        is_split = lit(True)
        sort_key = build_sort_key(order_by)
        spark, n_rows = rows.sparkSession, rows.count()
        rows_per_core = max(n_rows / spark.sparkContext.defaultParallelism, 1)
        slice_rows = min(
            _compute_slice_size(spark, n_rows, _get_rows_per_task(spark)), rows_per_core
        )
    else:
        heavy = heavy or find_heavy_keys(rows, col(key))
        if not heavy.rows:
            return None
        is_split = heavy.include(col(key))
        sort_key = build_sort_key([key, *order_by])
        slice_rows = heavy.slice_rows

    stride = min(_SAMPLES_PER_SLICE, int(slice_rows))
    sample_df = (
        rows.filter(is_split)
        .sample(stride / slice_rows, seed=0)
        .select(sort_key.alias("position"))
        .withColumn("json", to_json("position"))
    )
    boundaries = [
        key_json for _, key_json in sorted(sample_df.collect())[stride::stride]
    ]
    return Slices(is_split, sort_key, boundaries)


def sketch_shard() -> Column:
    """Return a grouping column for merging sketches in two stages.

    Each map task emits one sketch per group, so a million tasks would overload the single reducer
    for that group. Also grouping by this column distributes the merge without adding map-side sketches.
    """
    return spark_partition_id() % _SKETCH_SHARDS


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    row_key: Sequence[str],
    sized: bool = False,
) -> DataFrame:
    """Run ``rows.join(lookup, on, how)`` for an inner or left join, salting heavy keys.

    Rows with a heavy key are salted by a hash of ``row_key``, and the key's few ``lookup`` rows are
    replicated for each salt value. Neither side has to be small. If ``sized`` is true, the partition
    count scales with the size of ``rows``, as in :func:`repartition_by_keys`.
    """
    key_hash = xxhash64(*on)
    heavy = find_heavy_keys(rows, key_hash)
    salt_cols = ["_salt"] if heavy.rows else []
    if salt_cols:
        max_salts = math.ceil(max(heavy.rows.values()) / heavy.slice_rows)
        n_salts = when(heavy.include(key_hash), max_salts).otherwise(1)
        rows = rows.withColumn("_salt", pmod(F.hash(*row_key), n_salts))
        lookup = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    if sized and heavy.table_rows:
        rows, lookup = (
            repartition_by_keys(df, heavy.table_rows, *on, *salt_cols)
            for df in (rows, lookup)
        )
    return rows.join(lookup, [*on, *salt_cols], how).drop(*salt_cols)


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, *, row_key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into matched and unmatched rows by joining on all columns of ``keys_df``.

    ``keys_df`` should be materialized. It is counted first and, if small enough, broadcast to avoid
    shuffling ``rows``.
    """
    if keys_df.count() > _get_max_broadcast_keys(rows.sparkSession):
        join = partial(salted_join, rows, keys_df, row_key=row_key, sized=True)
    else:
        join = partial(rows.join, broadcast(keys_df))
    return join(keys_df.columns, "left_semi"), join(keys_df.columns, "left_anti")


def prune_to_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter out rows whose ``key`` is not in ``keys_df`` before a shuffle, when that is cheap.

    The 8-byte key hashes are broadcast only if their count is within the broadcast limit. Otherwise
    all rows are returned, so callers must not rely on this filter for correctness.
    """
    broadcast_limit = _get_max_broadcast_keys(rows.sparkSession)
    hashes_df = keys_df.select(xxhash64(key).alias("_wanted")).distinct()
    if keys_df.count() > broadcast_limit and hashes_df.count() > broadcast_limit:
        return rows
    return rows.join(broadcast(hashes_df), xxhash64(key) == col("_wanted"), "left_semi")
