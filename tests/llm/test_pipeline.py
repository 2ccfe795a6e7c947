import random

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from trackform.llm.pieces import decode
from trackform.sources.tables import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = random_text(random.Random(0), 30)


def write_tables(spark, data_dir, texts):
    rows = [
        (doc_id, text, lang, None, text and len(text) or 0)
        for doc_id, text, lang in texts
    ]
    create_small_dataframe(spark, rows, SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = create_small_dataframe(
        spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, tmp_path, vocabulary
):
    rng = random.Random(1)
    clean_texts = {
        n: f"{random_text(rng, 150)}\n{random_text(rng, 150)}" for n in range(40)
    }
    footer = "\nAll rights reserved since {}"
    texts = [
        (n, text + footer.format(n) * (n < 20), "aa") for n, text in clean_texts.items()
    ]
    texts += [
        (50, None, "aa"),
        (51, "12 34", "aa"),
        (52, random_text(rng, 200, "あいうえお"), None),
    ]
    texts += [(60 + n, clean_texts[30], "aa") for n in range(12)]
    texts += [
        (80, clean_texts[31].upper(), "aa"),
        (32, clean_texts[32], "aa"),
        (None, clean_texts[33], None),
    ]
    texts += [(90, f"{random_text(rng, 100)} {BENCHMARK_TEXT}", "aa")]

    encoded = corpus_pipeline.run(spark, write_tables(spark, tmp_path, texts))
    decoded = decode(encoded, vocabulary).collect()
    assert len(decoded) == len(clean_texts)
    assert {row.doc_id: row.text for row in decoded} == clean_texts | {
        0: clean_texts[0] + footer.format(0)
    }
    assert all(row.round_trip and row.n_chars == len(row.text) for row in decoded)


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, tmp_path, name, apply
):
    texts = [(n, text, "aa") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "abc", None)
    ] * 2
    data_dir = write_tables(spark, tmp_path, texts)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    colliding_columns = (
        "rejected",
        "dropped_lines",
        "fingerprint",
        "contaminated",
        "piece_ids",
        "_spare0",
    )
    result = apply(
        spark,
        docs.selectExpr("*", *(f"1 AS {column}" for column in colliding_columns)),
        data_dir,
    )
    assert 7 in {row.doc_id for row in result.collect()}
    assert (
        result.dtypes == docs.dtypes or name == corpus_pipeline.PIPELINE_STAGES[-1][0]
    )


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
