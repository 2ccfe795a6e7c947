import duckdb
import pytest

from tests.llm.corpus import sort_rows
from trackform.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP, id="overlap"
        ),
        pytest.param(
            queries.repeated_passages, queries_sql.REPEATED_PASSAGES, id="passages"
        ),
    ],
)
def test_query_matches_reference_sql(spark, medium_data, query, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{medium_data}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        actual = query(spark, medium_data)
        assert actual.columns == expected.columns
        assert sort_rows(actual.collect()) == sort_rows(expected.fetchall())
