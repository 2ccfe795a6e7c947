"""Contract for all document operators: extra columns pass through, and partitioning has no effect.

A task retried after executor loss may receive its rows in a different order and different batches.
"""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from trackform.llm import (
    decontamination,
    likelihood,
    simhash,
)
from trackform.sources.tables import create_small_dataframe

# Column names that need quoting or collide with internal columns, and non-comparable types.
EXTRA_COLUMNS = {
    "meta.url": "'here'",
    "a b": "array(1, 2)",
    "row": "map('k', 1)",
    "key": "named_struct('text', 'inner')",
    "_SPARE0": "X'00FF'",
}
BENCHMARK_TEXT = random_text(random.Random(0), 30)


def find_overlap(docs, _):
    benchmark = create_small_dataframe(
        docs.sparkSession, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    )
    return decontamination.mark_contamination(docs, benchmark)


def score(docs, vocabulary):
    scored = likelihood.score_with_lattice(docs, vocabulary)
    scored = likelihood.score_with_word_counts(scored, likelihood.count_tokens(docs))
    return scored.withColumns(
        {name: F.round(name, 6) for name in ("score", "base_score")}
    )


def make_tied_rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        BENCHMARK_TEXT,
        *(f"{random_text(rng, 70)}\nSeen by {n} readers" for n in range(12)),
    ]
    rows = [(n, text, "aa", "web") for n, text in enumerate(texts)]
    rows += [(10, texts[10], "aa", "books"), (10, texts[10], None, None)]
    return [
        *rows,
        (11, texts[11].upper(), "bb", "web"),
        (None, texts[12], "bb", None),
        rows[13],
    ]


def table(spark, rows, n_partitions):
    docs = create_small_dataframe(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    extra_columns = (
        expr(sql_expr).alias(name) for name, sql_expr in EXTRA_COLUMNS.items()
    )
    return docs.repartition(n_partitions).select("*", *extra_columns)


@pytest.mark.parametrize("sources", [("web", None, "books"), ("books", "web", None)])
def test_other_columns_break_ties_between_duplicates_with_same_id(spark, sources):
    docs = table(spark, [(1, BENCHMARK_TEXT, "aa", source) for source in sources], 1)
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [row.source for row in deduplicated.collect()] == ["books"]
