import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, sort_rows, random_text
from trackform.llm.decontamination import (
    OverlapSettings,
    drop_contaminated,
    longest_matches,
    mark_contamination,
)
from trackform.llm.suffix_array import build_suffix_array
from trackform.sources.tables import create_small_dataframe


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text, items, window):
    doc_words, matches = split(text), set()
    for item_id, item_words in ((item_id, split(item)) for item_id, item in items):
        for start, item_start in np.ndindex(len(doc_words), len(item_words)):
            n = 0
            while item_start + n < len(item_words) and doc_words[start + n :][:1] == [
                item_words[item_start + n]
            ]:
                n += 1
            extends_left = (
                start
                and item_start
                and doc_words[start - 1] == item_words[item_start - 1]
            )
            if n >= min(window, len(item_words)) and not extends_left:
                matches.add(
                    (start, n, None if item_id is None else str(item_id), item_start)
                )
    n_hit = len({start + n for start, length, _, _ in matches for n in range(length)})
    return len(doc_words), matches, n_hit, n_hit > 0 and 20 * n_hit >= len(doc_words)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, *[1] * 12, *[2] * 4, 70_000]), max_size=120),
    st.integers(1, 60),
)
def test_suffixes_are_sorted(token_ids, depth):
    token_ids = [*token_ids, 0]
    suffix_array = build_suffix_array(np.array(token_ids), depth).tolist()
    suffixes = [
        token_ids[start : token_ids.index(0, start)][:depth] for start in suffix_array
    ]
    assert (
        suffixes == sorted(suffixes)
        and sorted(suffix_array) == np.flatnonzero(token_ids).tolist()
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 120}])
def test_overlap_matches_brute_force(spark, sizes):
    rng = random.Random(1)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "B", "b", "é"]) + rng.choice(" ,_\n")
            for _ in range(n_words)
        )

    items = [(n, make_text(rng.randint(3, 14))) for n in range(10)]
    items += [
        items[0],
        (20, None),
        (21, "?!"),
        (None, "X"),
        (22, "and again " * 4),
        (1, "two spaces"),
    ]
    rows = [(n, make_text(rng.randint(0, 120))) for n in range(40)]
    rows += [
        *enumerate([*EDGE_CASE_TEXTS[:-1], "again and " * 40], 50),
        rows[1],
        (None, items[2][1]),
    ]
    docs = make_documents_df(spark, rows, extra=("matches", "item_id", "_spare0"))
    marked = mark_contamination(
        docs, make_benchmark_df(spark, items), OverlapSettings(window=5, **sizes)
    )
    actual = marked.collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    for row in actual:
        overlap_stats = (row.n_words, set(row.matches), row.n_hit, row.contaminated)
        assert overlap_stats == brute_force_overlap(row.text, items, 5)
        assert (
            len(row.matches) == len(set(row.matches))
            and row.item_id == row._spare0 == "mine"
        )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rng = random.Random(2)
    item_words = random_text(rng, 30).split()
    word_counts = {1: (13, 247), 2: (13, 248), 3: (12, 0), 4: (25, 3)}
    rows = [
        (n, " ".join([random_text(rng, n_filler), *item_words[2 : 2 + n_hit]]))
        for n, (n_hit, n_filler) in word_counts.items()
    ]
    docs = make_documents_df(spark, rows, extra=("n_hit",))
    benchmark = make_benchmark_df(spark, [(7, " ".join(item_words))])
    decontaminated = drop_contaminated(docs, benchmark).select("doc_id", "n_hit")
    assert sort_rows(decontaminated.collect()) == [(2, "mine"), (3, "mine")]
    assert longest_matches(mark_contamination(docs, benchmark)).collect() == [
        ("7", 4, 3, 2, 25, 3)
    ]


def test_empty_tables(spark):
    docs = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_TEXTS
    )
    assert (
        mark_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
