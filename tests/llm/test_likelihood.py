import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    enumerate_segmentations,
    read_document_column,
)
from trackform.llm import queries
from trackform.llm.likelihood import (
    fit_piece_log_probs,
    count_tokens,
    score_with_lattice,
    score_with_word_counts,
)

SHORT_TEXTS = [None, "", " \n", "A", "abab\tBA  bé", "ab?É aba", "😀 ab ab"]


def tokenize(text):
    return [word.decode() for word in (text or "").encode().lower().split()] + [None]


def enumerate_piece_sequences(text, pieces, vocabulary):
    normalized = "".join(f" {word}" for word in tokenize(text)[:-1])
    return [
        [*piece_ids, vocabulary.end_id]
        for piece_ids in enumerate_segmentations(
            normalized, pieces, vocabulary.byte_ids
        )
    ]


def expected_add_one_scores(text, counts):
    token_counts = [counts[token] for token in tokenize(text)]
    total = counts.total()
    score = sum(math.log10((n + 1) / (total + len(counts) + 1)) for n in token_counts)
    return (
        len(token_counts),
        sum(n > 0 for n in token_counts),
        total,
        pytest.approx(score),
    )


def test_scores_sum_over_all_segmentations(spark, toy_vocabulary, toy_pieces):
    docs = make_documents_df(
        spark, [*enumerate(SHORT_TEXTS), (None, "A")], extra=("score",)
    )
    for row in score_with_lattice(docs, toy_vocabulary).collect():
        segmentations = enumerate_piece_sequences(row.text, toy_pieces, toy_vocabulary)
        total_prob = sum(
            np.exp(toy_vocabulary.log_probs[piece_ids].sum())
            for piece_ids in segmentations
        )
        assert row.score == pytest.approx(math.log10(total_prob))


def test_fit_uses_expected_piece_counts_over_all_segmentations(
    spark, toy_vocabulary, toy_pieces
):
    expected_counts = 3 * np.exp(toy_vocabulary.log_probs)
    for text in SHORT_TEXTS:
        segmentations = enumerate_piece_sequences(text, toy_pieces, toy_vocabulary)
        weights = np.exp(
            [toy_vocabulary.log_probs[piece_ids].sum() for piece_ids in segmentations]
        )
        for piece_ids, weight in zip(segmentations, weights / weights.sum()):
            np.add.at(expected_counts, piece_ids, weight)
    counts = count_tokens(make_documents_df(spark, enumerate(SHORT_TEXTS)))
    fitted_log_probs = fit_piece_log_probs(
        toy_vocabulary, counts, iterations=1, prior_pieces=3
    )
    assert np.exp(fitted_log_probs) == pytest.approx(
        expected_counts / expected_counts.sum()
    )


def test_long_texts_do_not_underflow(spark, vocabulary):
    scored = score_with_lattice(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), vocabulary
    ).collect()
    assert all(-math.inf < row.score < 0 for row in scored)


@pytest.mark.parametrize("max_common", [1, 40, 1_000_000])
def test_word_scores_match_python_reference(spark, max_common):
    rng = random.Random(1)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS[:-1], *(random_text(rng, 60, "abC") for _ in range(40))]
        )
    )
    rows += [rows[9], (None, "no id"), (9, "same id")]
    counts = Counter(token for _, text in rows[::2] for token in tokenize(text))
    docs = make_documents_df(spark, rows, extra=("n", "token", "row")).selectExpr(
        "*", "text AS copy"
    )
    scored = score_with_word_counts(
        docs, count_tokens(make_documents_df(spark, rows[::2])), max_common=max_common
    )
    actual = scored.select(
        "copy", "n_tokens", "n_known", "train_tokens", "base_score"
    ).collect()
    assert Counter(row.copy for row in actual) == Counter(text for _, text in rows)
    assert all(row[1:] == expected_add_one_scores(row.copy, counts) for row in actual)


def test_empty_tables(spark, toy_vocabulary):
    empty_df = make_documents_df(spark, [])
    counts = count_tokens(empty_df)
    assert fit_piece_log_probs(toy_vocabulary, counts) == pytest.approx(
        toy_vocabulary.log_probs
    )
    assert (
        score_with_word_counts(
            score_with_lattice(empty_df, toy_vocabulary), counts
        ).collect()
        == []
    )
    assert tuple(
        score_with_word_counts(make_documents_df(spark, [(1, "a b")]), counts).first()
    ) == (1, 3, 0, 0, 0.0)


def test_query_on_sample_data(spark, small_data):
    texts = read_document_column(small_data)
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if not held_out[doc_id]
        for token in tokenize(text)
    )
    actual = queries.text_likelihoods(spark, small_data).collect()
    assert {row.doc_id: row.held_out for row in actual} == held_out
    assert all(
        row[2:6] == expected_add_one_scores(texts[row.doc_id], counts) for row in actual
    )
    held_out_rows = [row for row in actual if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.85 * sum(
        row.vocabulary_score for row in held_out_rows
    )
