from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, sort_rows
from trackform.errors import InputError
from trackform.llm import queries
from trackform.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)


def test_slots_are_distributed_evenly_across_shards(spark):
    shard_by_slot = dict(build_lookup_table(spark, shard_names(7), 1009).collect())
    assert sorted(shard_by_slot) == list(range(1009))
    assert sorted(Counter(shard_by_slot.values()).values()) == [144] * 6 + [145]
    assert (
        dict(build_lookup_table(spark, shard_names(7)[::-1] * 2, 1009).collect())
        == shard_by_slot
    )


def test_removing_a_shard_reassigns_few_rows_of_other_shards(spark):
    docs = spark.range(20_000).toDF("doc_id")
    names = shard_names(20)
    before, after = (
        dict(assign_shards(docs, active_shards).select("doc_id", "shard").collect())
        for active_shards in (names, names[1:])
    )
    assert all(850 < size < 1150 for size in Counter(before.values()).values())
    reassigned_ids = [
        doc_id
        for doc_id, shard in before.items()
        if shard not in (names[0], after[doc_id])
    ]
    assert len(reassigned_ids) < 0.01 * len(before)


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (3, "other"),
        (None, "a"),
        (None, "b"),
    ]
    docs = make_documents_df(spark, rows, extra=("Shard", "slot", "owner"))
    write_shards(
        assign_shards(docs, ["it's", 'a "b"', "c"], n_slots=13), str(tmp_path / "out")
    )
    actual = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sort_rows((row.doc_id, row.text) for row in actual) == sort_rows(rows)
    assert len({(row.doc_id, row.slot, row.shard) for row in actual}) == len(dict(rows))
    assert {row.shard for row in actual} <= {"it's", 'a "b"', "c"}
    assert {row.owner for row in actual} == {"mine"}


@pytest.mark.parametrize(
    ("n_shards", "n_slots"), [(0, 13), (14, 13), (2, 15), (2, 10**9 + 7)]
)
def test_rejects_invalid_shard_and_slot_counts(spark, n_shards, n_slots):
    with pytest.raises(InputError):
        build_lookup_table(spark, shard_names(n_shards), n_slots)


def test_empty_table(spark):
    assert assign_shards(make_documents_df(spark, []), ["a"]).collect() == []


def test_query_uses_broadcast_join_without_shuffle_or_python(spark, small_data):
    sharded_df = queries.document_shards(spark, small_data)
    assert all(row.shard for row in sharded_df.collect())
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert not any(
        operator in plan for operator in ("hashpartitioning", "Python", "Arrow", "RDD")
    )
