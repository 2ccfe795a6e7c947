"""Tests for filter pushdown in clustered table lookups."""

from trackform.sources.clustering import Clustering
from trackform.sources.keyed_table import KeyedTable


def test_lookup_pushes_no_filter_when_no_data_can_be_skipped(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), "id", Clustering("id"))
    df = spark.range(60_000)
    table.replace(df)
    matched_df = table.lookup(df)
    matched_df.explain("formatted")
    assert "PushedFilters" not in capsys.readouterr().out
    assert matched_df.count() == 60_000
