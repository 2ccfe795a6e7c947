import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    random_text,
    words,
)
from trackform.llm.relative_lz import ReferenceIndex
from trackform.llm.substrings import drop_repeated_passages


def sliding_windows(sequence, size):
    return [tuple(sequence[i : i + size]) for i in range(len(sequence) - size + 1)]


def assert_dedup_matches_brute_force(spark, rows, window, **options):
    first_doc_id = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in sliding_windows((text or "").encode().split(), window):
            first_doc_id.setdefault(ngram, doc_id)
    docs = make_documents_df(
        spark, rows, extra=("spans", "start", "anchor")
    ).selectExpr("*", "text AS copy")
    actual = drop_repeated_passages(docs, window=window, **options).collect()
    assert sort_rows((row.doc_id, row.copy) for row in actual) == sort_rows(rows)
    for row in actual:
        original_words = (row.copy or "").encode().split()
        ngrams = enumerate(
            sliding_windows(original_words, window) if row.doc_id is not None else ()
        )
        removed_indices = {
            i + n
            for i, ngram in ngrams
            if first_doc_id[ngram] < row.doc_id
            for n in range(window)
        }
        assert (row.text or "").encode().split() == [
            word for n, word in enumerate(original_words) if n not in removed_indices
        ]
        assert [n for span in row.spans for n in range(*span)] == sorted(
            removed_indices
        )
        assert (row.n_words, row.n_removed, row.anchor) == (
            len(original_words),
            len(removed_indices),
            "mine",
        )
        assert removed_indices or row.text == row.copy
    assert any(0 < row.n_removed < row.n_words for row in actual)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=14), max_size=4),
    st.text("abc", max_size=30),
    st.integers(1, 6),
)
def test_repeats_cover_exactly_the_indexed_windows(indexed_texts, passage, size):
    reference = ReferenceIndex()
    for text in indexed_texts:
        reference.add(text)
    ngrams = enumerate(map("".join, sliding_windows(passage, size)))
    expected = {
        i + n
        for i, ngram in ngrams
        if any(ngram in text for text in indexed_texts)
        for n in range(size)
    }
    assert {
        n for span in reference.repeats(passage, size) for n in range(*span)
    } == expected


def test_finds_repeated_window_spanning_two_short_factors():
    reference = ReferenceIndex()
    for text in ("xab", "abcd"):
        reference.add(text)
    assert list(reference.factors("xabcd")) == [(0, 3), (3, 5)]
    assert list(reference.repeats("xabcd", 4)) == [(1, 5)]


@pytest.mark.parametrize(("window", "block_passages"), [(9, 256), (9, 2), (1, 256)])
def test_deduplicates_texts_with_few_distinct_words(spark, window, block_passages):
    rng = random.Random(1)

    def make_text():
        parts = (
            rng.choice("aAé") + rng.choice([" ", "\n", " \t"])
            for _ in range(rng.randint(0, 90))
        )
        return "".join(parts) + random_text(rng, 1)

    rows = [(rng.randrange(-50, 50), make_text()) for _ in range(80)]
    rows += [rows[0], (None, rows[1][1]), (2**62, rows[2][1])]
    assert_dedup_matches_brute_force(spark, rows, window, block_passages=block_passages)


def test_deduplicates_shared_passages_exact_copies_and_edge_cases(spark):
    rng = random.Random(2)
    passage = words(rng, 120)
    spans = [
        (start, start + rng.choice([49, 50, 51, 80]))
        for start in rng.choices(range(40), k=60)
    ]
    texts = [
        " ".join([*words(rng, 60), *passage[start:end], *words(rng, 60)])
        for start, end in spans
    ]
    rows = list(enumerate(texts + texts[:5] + EDGE_CASE_TEXTS * 2))
    assert_dedup_matches_brute_force(spark, rows, 50, block_passages=8)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b\tc\ny\n"), (3, "y a b c\n")]
    deduped_df = drop_repeated_passages(
        make_documents_df(spark, rows), window=3
    ).select("doc_id", "text")
    assert dict(deduped_df.collect()) == {1: "a b c", 2: " x\n\ny\n", 3: "y "}


def test_empty_table(spark):
    assert drop_repeated_passages(make_documents_df(spark, [])).collect() == []
