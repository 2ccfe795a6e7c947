import random
import zlib

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_document_column,
)
from trackform.errors import InputError
from trackform.llm import queries
from trackform.llm.language import fit_language_model, identify_languages
from trackform.sources.tables import create_small_dataframe

# Synthetic languages and their alphabets. One of them is written in two scripts.
LANGUAGE_ALPHABETS = [
    ("aa", "aeikltmn"),
    ("bb", "oursbdmn"),
    ("cc", "абвгдежз"),
    ("cc", "αβγδεζηθ"),
]


def labelled(spark, rows):
    return create_small_dataframe(
        spark, rows, "doc_id long, text string, lang string"
    ).repartition(3)


def make_labelled_samples(seed, samples_per_script):
    rng = random.Random(seed)
    scripts = LANGUAGE_ALPHABETS * samples_per_script
    return [
        (n, random_text(rng, rng.randint(4, 150), alphabet), lang)
        for n, (lang, alphabet) in enumerate(scripts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "zz"), (1, "123", "zz"), (2, "wxyq wxyq", None)]
    return fit_language_model(
        labelled(spark, make_labelled_samples(1, 80) + invalid_rows),
        sample_per_language=60,
    )


def test_unseen_texts_are_classified_correctly_and_accepted(spark, model):
    predictions = identify_languages(
        labelled(spark, make_labelled_samples(2, 50)), model
    ).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in predictions)


def test_language_has_centroids_for_each_script(spark, model):
    rng = random.Random(3)
    rows = [
        (n, random_text(rng, 2000, alphabet).upper())
        for n, (_, alphabet) in enumerate(LANGUAGE_ALPHABETS)
    ]
    assert set(model.languages) == {"aa", "bb", "cc"}
    single_centroid_model = fit_language_model(
        labelled(spark, make_labelled_samples(1, 80)), centroids_per_language=1
    )

    def compute_multi_script_score_ratio(model):
        predictions = (
            identify_languages(make_documents_df(spark, rows), model)
            .orderBy("doc_id")
            .collect()
        )
        return min(row.score for row in predictions[2:]) / max(
            row.score for row in predictions[:2]
        )

    assert (
        compute_multi_script_score_ratio(model)
        > 0.95
        > 0.8
        > compute_multi_script_score_ratio(single_centroid_model)
    )


def test_long_text_is_not_truncated_during_training(spark):
    rng = random.Random(5)
    docs = labelled(
        spark,
        [
            (
                1,
                f"{random_text(rng, 100_000, 'abcd')} {random_text(rng, 500, 'wxyz')}",
                "aa",
            )
        ],
    )
    assert identify_languages(
        docs, fit_language_model(docs)
    ).first().score == pytest.approx(1)


def test_unknown_languages_are_rejected(spark, model):
    rng = random.Random(4)
    rows = [
        (size, random_text(rng, size, alphabet))
        for size in (10, 100, 900)
        for alphabet in ("wxyqfghj", "あいうえお")
    ]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert all(row.rejected and row.lang_pred in model.languages for row in predictions)


def test_edge_case_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "12 + 3 ½ 😀"), (3, "x")]
    predictions = identify_languages(
        make_documents_df(spark, rows, extra=("Score", "size_class")), model
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(char.isalpha() for char in row.text or "")
        assert (row.lang_pred != "und") == has_letter and 0 <= row.score <= has_letter
        assert (has_letter or row.rejected) and row.size_class == "mine"


def test_long_text_is_not_truncated_during_prediction(spark, model):
    rng = random.Random(7)
    parts = [
        random_text(rng, 30_000, LANGUAGE_ALPHABETS[0][1]),
        random_text(rng, 90_000, LANGUAGE_ALPHABETS[2][1]),
    ]
    rows = [(1, " ".join(parts)), (2, " ".join(parts[::-1]))]
    first, second = (
        identify_languages(make_documents_df(spark, rows), model).drop("text").collect()
    )
    assert first[1:] == second[1:] and first.lang_pred == "cc"


def test_model_is_independent_of_partitioning(spark):
    docs = labelled(spark, make_labelled_samples(5, 20))
    first, second = (
        fit_language_model(docs.repartition(n), sample_per_language=15) for n in (1, 5)
    )
    assert (first.centroids == second.centroids).all()
    assert (first.max_distances == second.max_distances).all()


def test_language_with_only_duplicate_samples(spark):
    docs = labelled(spark, [(1, "one text", "aa")] * 30)
    predictions = identify_languages(
        docs, fit_language_model(docs, sample_per_language=1)
    ).collect()
    assert {
        (row.lang_pred, round(row.score, 5), row.rejected) for row in predictions
    } == {("aa", 1, False)}


def test_empty_training_set(spark):
    model = fit_language_model(labelled(spark, []))
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    assert identify_languages(make_documents_df(spark, [(1, "abc")]), model).first()[
        2:
    ] == ("und", 0, False)


def test_too_many_languages_raises_input_error(spark):
    with pytest.raises(InputError, match="only 2 languages"):
        fit_language_model(
            labelled(spark, make_labelled_samples(6, 1)), centroids_per_language=512
        )


def test_held_out_accuracy_on_sample_data(spark, medium_data):
    labels = read_document_column(medium_data, "lang")
    predictions = queries.document_languages(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and sum(is_correct) > 0.95 * len(is_correct)
    assert sum(row.rejected for row in predictions) < 0.01 * len(predictions)
