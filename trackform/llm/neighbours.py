"""Approximate nearest neighbour (ANN) search by Euclidean distance, over learned partitions.

Input tables have an integer ``vec_id`` and an array ``embedding``. A row is ignored if its id is
null, or if its vector is null, all zeros or has a null or non-finite component. Vectors whose
dimension differs from the most common one in the indexed table are also ignored. Rows are
deduplicated by id, keeping the lexicographically smallest vector.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from trackform.llm.arrays import make_list_array
from trackform.llm.documents import hash_to_unit_interval
from trackform.llm.routing import Router, fit_router
from trackform.llm.staging import stage

MAX_PARTITIONS = 4096
MAX_SAMPLE_VALUES = 1 << 25

_QUERY_BATCH_SIZE = 256
_MIN_PARTITION_SAMPLE, _PARTITION_SAMPLE = 32, 100
_GRAPH_NEIGHBOURS = 10
# Partitions larger than this multiple of the mean size are checked for duplicate vectors.
_PARTITION_SKEW_FACTOR = 3


@dataclass(frozen=True)
class VectorIndex:
    """Valid vectors with their partitions, the router, and the number of probes per query.

    ``recall`` was measured against brute-force search at build time, using ``probes`` partitions.
    """

    rows: DataFrame
    n_dims: int
    sizes: Sequence[int]
    router: Router | None
    probes: int = 1
    recall: float = 1.0


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    valid_rows = vectors.filter(col("vec_id").isNotNull() & is_valid)
    by_id = valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def _route_to_partitions(router: Router | None, n_probes: int) -> Column:
    if router is None:
        return array(lit(0))

    def route(vectors: pa.Array) -> pa.Array:
        top_partitions = router.likeliest(_to_matrix(vectors), n_probes)
        return make_list_array(
            np.arange(len(top_partitions) + 1) * n_probes, top_partitions.ravel()
        )

    return arrow_udf(route, "array<int>")("embedding")


def _nearest_in_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Find each query's top ``k`` rows: shortlist by matrix product, rank by exact distance."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(rows):
        ids = rows["vec_id"].to_numpy()
        vectors = _to_matrix(rows["embedding"])
        sq_norms = (vectors**2).sum(1)
        for batch in queries.to_batches(_QUERY_BATCH_SIZE):
            points = _to_matrix(batch["point"])
            sq_norm_sums = (points**2).sum(1)[:, None] + sq_norms
            approx_sq_dists = sq_norm_sums - 2 * points @ vectors.T
            tolerance = 1e-11 * sq_norm_sums
            # Shortlist k + 1 rows, since the query's own row may be among them.
            kth = min(k, len(ids) - 1)
            is_pruned = (
                approx_sq_dists - tolerance
                > np.partition(approx_sq_dists + tolerance, kth)[:, [kth]]
            )
            for query_id, point, pruned in zip(
                batch["query_id"].to_pylist(), points, is_pruned
            ):
                candidates = np.flatnonzero(~pruned & (ids != query_id))
                distances = np.sqrt(((vectors[candidates] - point) ** 2).sum(1))
                top_k = np.lexsort((ids[candidates], distances))[:k]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[candidates[top_k]],
                        distances[top_k],
                    )
                )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _rerank(
    index: VectorIndex, queries: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Rank the rows in each query's probed partitions. Expects cleaned, materialised ``queries``.

    Partitions and queries are both split into blocks, so a task never holds much more than
    ``block_rows`` of either, and a skewed partition is spread across several tasks.
    """
    rows_per_block = max(min(block_rows, 1.5 * sum(index.sizes) / len(index.sizes)), 1)
    n_blocks = lit([max(math.ceil(size / rows_per_block), 1) for size in index.sizes])
    n_blocks = n_blocks[col("partition")]
    probed = _route_to_partitions(index.router, index.probes).alias("probed")
    routed = stage(queries.select("vec_id", "embedding", probed), "routed-queries")
    routed = routed.select("vec_id", "embedding", explode("probed").alias("partition"))
    query_counts = dict(routed.groupBy("partition").count().collect())
    n_groups = lit(
        [
            math.ceil(query_counts.get(n, 0) / block_rows)
            for n in range(len(index.sizes))
        ]
    )
    n_groups = n_groups[col("partition")]

    def hash_to_bucket(n_buckets: Column) -> Column:
        return pmod(xxhash64("vec_id"), n_buckets).cast("int")

    def explode_buckets(n_buckets: Column) -> Column:
        return explode(when(n_buckets > 0, sequence(lit(0), n_buckets - 1)))

    def search_tile(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
        return _nearest_in_block(tile_queries, tile_rows, k)

    query_side = routed.select(
        "*",
        hash_to_bucket(n_groups).alias("group"),
        explode_buckets(n_blocks).alias("block"),
    )
    query_side = query_side.withColumnsRenamed(
        {"vec_id": "query_id", "embedding": "point"}
    )
    index_side = index.rows.select(
        "*",
        explode_buckets(n_groups).alias("group"),
        hash_to_bucket(n_blocks).alias("block"),
    )
    tile_key = ("partition", "group", "block")
    tiles = query_side.groupBy(*tile_key).cogroup(index_side.groupBy(*tile_key))
    candidates = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _brute_force_search(
    rows: DataFrame, n_rows: int, queries: DataFrame, k: int
) -> DataFrame:
    flat_index = VectorIndex(rows.withColumn("partition", lit(0)), 0, [n_rows], None)
    return _rerank(flat_index, queries, k, block_rows=4096)


def _prune_duplicate_vectors(index: VectorIndex, k: int) -> VectorIndex:
    """Drop duplicate vectors in skewed partitions that cannot appear in any top-``k`` result.

    Ties are broken by the smaller id, so only the first ``k + 1`` copies of a vector can be
    returned; the extra one allows for excluding the query's own row. Spark applies this limit
    map-side, before the shuffle.
    """
    skew_threshold = _PARTITION_SKEW_FACTOR * sum(index.sizes) / len(index.sizes)
    skewed_partitions = [
        partition for partition, size in enumerate(index.sizes) if size > skew_threshold
    ]
    if not skewed_partitions:
        return index
    is_skewed = col("partition").isin(skewed_partitions)
    copy_rank = row_number().over(
        Window.partitionBy("partition", "embedding").orderBy("vec_id")
    )
    retained = (
        index.rows.filter(is_skewed)
        .withColumn("copy", copy_rank)
        .filter(col("copy") <= k + 1)
    )
    retained = stage(retained.drop("copy"), "needed-copies")
    retained_counts = dict(retained.groupBy("partition").count().collect())
    sizes = [
        retained_counts.get(partition, size)
        for partition, size in enumerate(index.sizes)
    ]
    return replace(
        index, rows=index.rows.filter(~is_skewed).unionByName(retained), sizes=sizes
    )


def _sample_distinct_vectors(
    rows: DataFrame, n_rows: int, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct vectors, so a heavily duplicated one counts only once."""
    sample_key = hash_to_unit_interval(seed, "vec_id")
    sampled = rows.filter(sample_key < (1.2 * max_rows + 20) / n_rows).groupBy(
        "embedding"
    )
    sampled = (
        sampled.agg(F.min("vec_id").alias("vec_id"))
        .orderBy(sample_key, "vec_id")
        .limit(max_rows)
    )
    return stage(sampled.select("vec_id", "embedding"), "vector-sample")


def _train_router(sample: DataFrame, n_partitions: int, seed: int) -> Router:
    nodes = sample.toArrow().sort_by("vec_id")
    knn_graph = _brute_force_search(
        sample, len(nodes), sample, _GRAPH_NEIGHBOURS
    ).toArrow()
    knn_graph = knn_graph.sort_by([("query_id", "ascending"), ("rank", "ascending")])
    neighbour_indices = np.searchsorted(nodes["vec_id"], knn_graph["vec_id"])
    neighbour_indices = neighbour_indices.reshape(
        len(nodes), len(knn_graph) // len(nodes)
    )
    n_partitions = max(min(n_partitions, len(nodes) // _MIN_PARTITION_SAMPLE), 1)
    return fit_router(
        _to_matrix(nodes["embedding"]), neighbour_indices, n_partitions, seed
    )


def _calibrate_probes(
    index: VectorIndex, queries: DataFrame, k: int, target_recall: float
) -> VectorIndex:
    """Choose the smallest number of probes that reaches ``target_recall`` on ``queries``."""
    pruned_index = _prune_duplicate_vectors(index, k)
    ground_truth = _brute_force_search(
        pruned_index.rows, sum(pruned_index.sizes), queries, k
    )
    probe_order = _route_to_partitions(index.router, len(index.sizes)).alias("order")
    ground_truth = ground_truth.join(
        queries.select(col("vec_id").alias("query_id"), probe_order), "query_id"
    )
    ground_truth = index.rows.select("vec_id", "partition").join(
        broadcast(ground_truth), "vec_id"
    )
    hits_by_probe = sorted(
        ground_truth.groupBy(array_position("order", col("partition")))
        .count()
        .collect()
    )
    if not hits_by_probe:
        return index
    probes, counts = np.array(hits_by_probe).T
    recalls = np.cumsum(counts) / counts.sum()
    cutoff = np.searchsorted(recalls, min(target_recall, 1))
    return replace(index, probes=int(probes[cutoff]), recall=float(recalls[cutoff]))


def build_index(
    vectors: DataFrame,
    *,
    n_partitions: int | None = None,
    sample_rows: int = 250_000,
    trial_rows: int = 500,
    k: int = 10,
    target_recall: float = 0.97,
    seed: int = 0,
) -> VectorIndex:
    """Learn up to ``n_partitions`` from at most ``sample_rows`` vectors, and index every vector.

    By default the partition count grows with the square root of the row count, up to
    :data:`MAX_PARTITIONS`. The training sample has up to 100 vectors per partition and is capped at
    :data:`MAX_SAMPLE_VALUES` values in total.

    The probe count is then calibrated by brute-force search of up to ``trial_rows`` vectors against
    all rows. The index probes as many partitions as needed to reach ``target_recall`` at ``k``: few
    if the vectors are clustered, and most if they are uniformly distributed. An empty table gives
    an empty index.
    """
    rows = stage(_clean_vectors(vectors), "vectors")
    dim_counts = rows.groupBy(F.size("embedding").alias("n_dims")).count()
    n_dims, n_rows = dim_counts.orderBy(desc("count"), "n_dims").first() or (0, 0)
    if not n_rows:
        return VectorIndex(rows.withColumn("partition", lit(0)), 0, [0], None)
    n_partitions = min(n_partitions or math.isqrt(n_rows) // 2 + 1, MAX_PARTITIONS)
    sample_rows = min(
        sample_rows, _PARTITION_SAMPLE * n_partitions, MAX_SAMPLE_VALUES // n_dims
    )

    rows = rows.filter(F.size("embedding") == n_dims)
    router = _train_router(
        _sample_distinct_vectors(rows, n_rows, sample_rows, seed), n_partitions, seed
    )
    rows = stage(
        rows.withColumn("partition", _route_to_partitions(router, 1)[0]), "vector-index"
    )
    sizes = dict(rows.groupBy("partition").count().collect())
    index = VectorIndex(
        rows, n_dims, [sizes.get(n, 0) for n in range(router.n_partitions)], router
    )
    return _calibrate_probes(
        index,
        _sample_distinct_vectors(rows, n_rows, trial_rows, seed + 1),
        k,
        target_recall,
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int = 10, block_rows: int = 8192
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` in its partitions.

    ``score`` is the exact distance in double precision, and ties are broken by the smaller id. The
    row with the query's own id is excluded. A query whose probed partitions hold fewer than ``k``
    candidates falls back to brute-force search, so it gets fewer than ``k`` results only if the
    index is too small.
    """
    index = _prune_duplicate_vectors(index, k)
    queries = stage(
        _clean_vectors(queries).filter(F.size("embedding") == index.n_dims), "queries"
    )
    results = stage(_rerank(index, queries, k, block_rows), "neighbours")
    complete_ids = results.filter(col("rank") == k).select("query_id")
    incomplete_queries = stage(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti"),
        "short-queries",
    )
    if incomplete_queries.isEmpty():
        return results
    fallback_results = _brute_force_search(
        index.rows, sum(index.sizes), incomplete_queries, k
    )
    return results.join(complete_ids, "query_id", "left_semi").union(fallback_results)


def measure_recall(index: VectorIndex, queries: DataFrame, k: int = 10) -> float:
    """Return the recall@k of :func:`search`, using brute-force search as the ground truth."""
    valid_queries = _clean_vectors(queries).filter(F.size("embedding") == index.n_dims)
    ground_truth = _brute_force_search(
        index.rows, sum(index.sizes), valid_queries, k
    ).select("query_id", "vec_id")
    joined = ground_truth.join(
        search(index, queries, k), ["query_id", "vec_id"], "left"
    )
    recall = joined.agg(try_divide(count("rank"), count("*"))).first()[0]
    return 1.0 if recall is None else recall
