"""Helpers for comparing Spark results with DuckDB and pure-Python reference results."""

import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

type Rows = DataFrame | pa.Table | list[dict]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(conn.sql(sql))


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def as_rows(rows: Rows) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns and rows match, ignoring order, with a 1e-9 tolerance for doubles."""

    def sort_rows(rows: Rows) -> list[dict]:
        def sort_key(row: dict) -> list:
            return [(row[name] is None, row[name]) for name in columns]

        return sorted(rows, key=sort_key)

    actual, expected = as_rows(actual), as_rows(expected)
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=float_columns.__contains__) if actual else []
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: value
            for name, value in expected_row.items()
            if not _values_match(actual_row[name], value)
        }
        assert not mismatches, f"Expected {mismatches} in {actual_row}"


@contextmanager
def task_metrics(spark, folder: Path):
    """Yield a list that is populated on exit with per-task metrics from the Spark event log."""
    folder.mkdir()
    sc, jvm, metrics = spark._jsc.sc(), spark._jvm, []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for path in folder.rglob("events_*"):
        task_events = (
            json.loads(line) for line in path.open() if '"SparkListenerTaskEnd"' in line
        )
        metrics += (event["Task Metrics"] for event in task_events)
