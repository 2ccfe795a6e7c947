import math

import numpy as np
import pytest

from trackform.llm import queries
from trackform.llm.neighbours import build_index, measure_recall, search
from trackform.llm.routing import partition_graph
from trackform.sources.tables import create_small_dataframe


def make_embeddings_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    ).repartition(3)


def brute_force_knn(rows, query_ids, k=10):
    vectors = {vec_id: np.float32(vector).tolist() for vec_id, vector in rows}
    for query_id in query_ids:
        ranked = sorted(
            (math.dist(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        for rank, (distance, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, pytest.approx(distance, rel=1e-12)


def compute_recall(actual, expected):
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    hits = [row for row in actual if (row.query_id, row.vec_id) in scores]
    assert len(actual) == len(scores)
    assert all(row.score == scores[row.query_id, row.vec_id] for row in hits)
    return len(hits) / len(scores)


def test_graph_partitions_are_balanced_and_preserve_communities():
    rng = np.random.default_rng(1)
    sources = np.repeat(np.arange(600), 8)
    edges = np.column_stack(
        [sources, rng.integers(100, size=len(sources)) * 6 + sources % 6]
    )
    partition_ids = partition_graph(600, edges, 6, rng)
    assert np.bincount(partition_ids).tolist() == [100] * 6
    assert (partition_ids[edges[:, 0]] != partition_ids[edges[:, 1]]).mean() < 0.05


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=4000)]
    rows = list(enumerate((points + 0.3 * rng.normal(size=points.shape)).tolist()))
    vectors = make_embeddings_df(spark, rows)
    index = build_index(vectors, n_partitions=32, sample_rows=1500)
    query_vectors = vectors.filter("vec_id % 40 = 0")
    assert sum(index.sizes) == len(rows) and index.probes <= 5

    actual = search(index, query_vectors).collect()
    recall = compute_recall(actual, brute_force_knn(rows, range(0, 4000, 40)))
    assert recall >= 0.9 and measure_recall(index, query_vectors) == pytest.approx(
        recall
    )
    assert sorted(search(index, query_vectors, block_rows=7).collect()) == sorted(
        actual
    )


def test_ties_between_duplicates_are_broken_by_smallest_id(spark):
    rng = np.random.default_rng(3)
    rows = [
        (n, [1e6, 1.0] if n % 3 == 0 else rng.normal(size=2).tolist())
        for n in range(600)
    ]
    vectors = make_embeddings_df(spark, rows)
    actual = search(
        build_index(vectors), vectors.filter("vec_id IN (0, 300)"), block_rows=16
    )
    assert sorted(actual.collect()) == list(brute_force_knn(rows, [0, 300]))


def test_heavily_duplicated_vector_is_fully_indexed_and_searchable_for_any_k(spark):
    rng = np.random.default_rng(4)
    rows = [
        (n, [9.0, 9.0] if n % 2 else rng.normal(size=2).tolist()) for n in range(3000)
    ]
    rows.append((3000, [9.0, 9.01]))
    vectors = make_embeddings_df(spark, rows)
    index = build_index(vectors)
    assert index.rows.count() == len(rows) and max(index.sizes) >= 1500
    actual = search(index, vectors.filter("vec_id IN (1, 51, 2999, 3000)"), k=25)
    assert sorted(actual.collect()) == list(
        brute_force_knn(rows, [1, 51, 2999, 3000], 25)
    )


def test_skips_invalid_rows_and_returns_all_valid_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        (2, [0.0, -1.0]),
        (-3, [3e38, 1e-30]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (2, [5.0, 5.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = make_embeddings_df(spark, rows).selectExpr(
        "*", "7 AS partition", "8 AS score"
    )
    actual = search(build_index(vectors), vectors).collect()
    assert sorted(actual) == list(brute_force_knn(valid_rows, [-3, 0, 1, 2]))


def test_returns_k_neighbours_even_with_small_partitions(spark):
    rows = [(n, [float(n + 1)]) for n in range(400)]
    vectors = make_embeddings_df(spark, rows)
    actual = search(
        build_index(vectors, k=1), vectors.filter("vec_id = 7"), k=300
    ).collect()
    assert sorted(actual) == list(brute_force_knn(rows, [7], 300))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, None)]])
def test_returns_empty_result_when_no_neighbours_exist(spark, rows):
    vectors = make_embeddings_df(spark, rows)
    assert search(build_index(vectors), vectors).collect() == []


def test_recall_on_sample_data(spark, medium_data):
    embeddings = spark.read.parquet(f"{medium_data}/embeddings.parquet")
    rows = embeddings.select("vec_id", "embedding").collect()
    actual = queries.nearest_vectors(spark, medium_data)
    schema_ddl = ", ".join(map(" ".join, actual.dtypes))
    assert schema_ddl == "query_id bigint, rank int, vec_id bigint, score double"
    expected = brute_force_knn(
        rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
    )
    assert compute_recall(actual.collect(), expected) >= 0.9
