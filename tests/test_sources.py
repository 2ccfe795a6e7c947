"""Tests for CSV round trips, keyed tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from tests.helpers import as_rows
from trackform.errors import InputError
from trackform.sources import storage
from trackform.sources.csv import LINE_BREAKS_SETTING, read_csv, write_csv
from trackform.sources.keyed_table import KeyedTable
from trackform.sources.tables import read_table, create_small_dataframe, write_table

TEXT_STRATEGY = st.none() | st.text(',"\\\r\n\t #\0\ufeff\x85aé') | st.text()
EDGE_CASE_VALUES = ("", '"', '""', "\r", "\r\n", "\0", "a\0", '"\0', "\\", '\\"')


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(TEXT_STRATEGY, st.floats(allow_nan=False), st.dates(), TEXT_STRATEGY),
        min_size=25,
    )
)
@example([(text, 0.0, None, text) for text in EDGE_CASE_VALUES])
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    schema = "a string, x double, day date, b string"
    df = create_small_dataframe(spark, rows, schema).coalesce(1)
    assert as_rows(write_csv(df, str(tmp_path_factory.mktemp("csv") / "t"))) == as_rows(
        df
    )


def test_external_csv_is_cast_by_column_name_and_numbered(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_bytes(
        "est.time,place,dog\r\n29.5,1.0,Zoé\r\n30,NA,#N/A\r\n".encode("latin-1")
    )
    df = read_table(
        spark, str(path), {"place": "int"}, encoding="latin-1", numbered=True
    )
    assert sorted(df.collect()) == [(0, "29.5", 1, "Zoé"), (1, "30", None, None)]
    assert (
        dict(read_csv(spark, str(path), encoding="latin-1").dtypes)["est.time"]
        == "double"
    )
    with pytest.raises(InputError, match="encoding"):
        read_csv(spark, str(path), encoding="no-such-encoding")


def test_row_numbers_follow_file_order_across_input_splits(spark, tmp_path):
    for name, lines in {
        "a": range(50),
        "b": range(50, 3000),
        "c": range(3000, 3400),
    }.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(["line", *map(str, lines)]))
    session = spark.newSession()
    session.conf.set(LINE_BREAKS_SETTING, "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    df = read_table(session, str(tmp_path), {"line": "bigint"}, numbered=True)
    assert sorted(df.collect()) == [(line, line) for line in range(3400)]


def test_upserts_match_dict_updates_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key", max_folders=3)
    expected = {}
    for step in range(6):
        changes = {0: step, step // 2 + 1: None, step + 2: step}
        table.upsert(
            create_small_dataframe(spark, changes.items(), "key int, value int")
        )
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert len(table.obsolete_folders()) == 3
    assert dict(read_table(spark, str(tmp_path), {}, key="key").collect()) == expected


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", max_folders=3)
    table.replace(spark.range(200_000).withColumn("value", xxhash64("id")))
    for step in range(5):
        table.upsert(
            spark.range(step, step + 2).withColumn("value", lit(step).cast("long"))
        )
    assert not any("/00000001." in folder for folder in table.obsolete_folders())
    assert dict(table.read().filter("id < 6").collect()) == {
        n: min(n, 4) for n in range(6)
    }
    assert table.read().count() == 200_000


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_failed_overwrite_preserves_existing_table(spark, tmp_path, file_format):
    df = spark.range(100).toDF("entry_id")
    path = f"{tmp_path}/t.{file_format}"
    write_table(df.withColumn("value", lit("old")), str(tmp_path), "t", file_format)
    failing_expr = when(col("entry_id") < 90, "new").otherwise(
        raise_error(lit("stopped"))
    )
    with pytest.raises(Exception, match="stopped"):
        write_table(
            df.withColumn("value", failing_expr), str(tmp_path), "t", file_format
        )
    assert read_table(spark, path, {}).groupBy("value").count().collect() == [
        ("old", 100)
    ]
    assert not any((tmp_path / "_drafts").glob("*/part-*"))


def test_failed_upsert_preserves_existing_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    table.replace(spark.range(100).withColumn("value", lit("old")))
    failing_expr = when(col("id") < 90, "new").otherwise(raise_error(lit("stopped")))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(spark.range(100).withColumn("value", failing_expr), "second")
    assert table.last_tag() == "replace"
    assert table.read().groupBy("value").count().collect() == [("old", 100)]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_df = storage.stage(spark.range(3), "kept")
    with storage.scratch_scope(spark):
        scoped_file = storage.stage(spark.range(3), "brief").inputFiles()[0]
        assert Path(storage.get_shared_folder(spark)).name in scoped_file
    assert not storage.exists(spark, scoped_file)
    assert unscoped_df.count() == 3


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
