import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, sort_rows, random_text
from trackform.llm import queries
from trackform.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    find_recurring_templates,
)


def enumerate_templates(line, tree):
    """Yield every template that matches the line, as a tuple of tokens."""
    tokens = re.findall(r"\S+", line, re.ASCII)
    masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
    tokens = masked if any(char.isalpha() for char in "".join(masked)) else tokens
    prefix = tokens[: tree.leading_tokens]
    rest = tokens[tree.leading_tokens :]
    bounds = [len(rest) * zone // tree.zones for zone in range(tree.zones + 1)]
    for wildcard_zones in tree.choices() if tokens else ():
        wildcard_positions = {
            pos
            for zone in wildcard_zones
            for pos in range(bounds[zone], bounds[zone + 1])
        }
        suffix = [
            None if pos in wildcard_positions else token
            for pos, token in enumerate(rest)
        ]
        n_fixed_suffix, n_fixed = (
            sum(t not in (None, "<*>") for t in x) for x in (suffix, prefix + suffix)
        )
        if not wildcard_zones or (
            n_fixed_suffix
            and n_fixed >= tree.similarity * (n_fixed + len(wildcard_positions))
        ):
            yield (*prefix, *suffix)


def brute_force_drop_template_lines(rows, tree, keep_first=False):
    docs_by_template = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            for template in enumerate_templates(line, tree):
                docs_by_template[template].add(tuple(row))

    def should_drop(doc_id, line):
        recurring_doc_sets = [
            docs_by_template[t]
            for t in enumerate_templates(line, tree)
            if len(docs_by_template[t]) >= tree.min_documents
        ]
        first_ids = [
            min({other_id for other_id, _ in docs} - {None}, default=None)
            for docs in recurring_doc_sets
        ]
        return any(first_id != doc_id or not keep_first for first_id in first_ids)

    for doc_id, text in rows:
        lines = dict(enumerate((text or "").split("\n")))
        dropped = [n for n, line in lines.items() if should_drop(doc_id, line)]
        yield doc_id, text and "\n".join(
            lines[n] for n in lines if n not in dropped
        ), dropped


@pytest.mark.parametrize(
    ("tree", "keep_first"),
    [
        (TemplateTree(min_documents=4), False),
        (TemplateTree(min_documents=3), True),
        (
            TemplateTree(1, zones=3, variable_zones=1, similarity=0.5, min_documents=5),
            False,
        ),
    ],
)
def test_dropped_lines_match_brute_force(spark, tree, keep_first):
    rng = random.Random(1)

    def make_line():
        return " ".join(
            rng.choices(
                ["a", "b", "é", "7", "x9"], [9, 5, 1, 1, 1], k=rng.randint(0, 16)
            )
        )

    rows = [
        (n, "\n".join(make_line() for _ in range(rng.randint(1, 12))))
        for n in range(120)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 200),
        rows[5],
        (None, rows[6][1]),
        (7, rows[8][1] + "\r\n"),
    ]
    docs = make_documents_df(spark, rows, extra=("line", "template", "dropped_lines"))
    actual = drop_template_lines(docs, tree, keep_first=keep_first)
    expected = sort_rows(brute_force_drop_template_lines(rows, tree, keep_first))
    assert (
        sort_rows(actual.select("doc_id", "text", "dropped_lines").collect())
        == expected
    )
    assert 100 < sum(len(dropped) for _, _, dropped in expected) < 700


def test_variable_fields_become_wildcards(spark):
    rng = random.Random(2)
    bodies = {n: f"{random_text(rng, 12)}\n\n{n} {n + 1} {n + 2}" for n in range(12)}
    page_template = "Page {0} of 12\n{1}\nPosted by {2} in {3} at 9:{0} with thanks"
    rows = [
        (n, page_template.format(n, body, random_text(rng, 1), random_text(rng, 1)))
        for n, body in bodies.items()
    ]
    docs = make_documents_df(spark, rows)
    assert dict(drop_template_lines(docs).select("doc_id", "text").collect()) == bodies
    assert dict(find_recurring_templates(docs).collect()) == {
        "Page <*> of <*>": 12,
        "Posted by <*> in <*> at <*> with thanks": 12,
    }


def test_repeats_within_one_document_are_ignored(spark):
    rows = [(1, "the same line\n" * 50)] * 20
    assert {
        row.text
        for row in drop_template_lines(make_documents_df(spark, rows)).collect()
    } == {rows[0][1]}


def test_document_with_many_lines(spark):
    rows = [(1, "footer\nown line\n" * 100_000), (2, "footer")]
    actual = drop_template_lines(
        make_documents_df(spark, rows), TemplateTree(min_documents=2)
    )
    assert dict(actual.select("doc_id", "text").collect()) == {
        1: "own line\n" * 100_000,
        2: "",
    }


def test_empty_table(spark):
    assert drop_template_lines(make_documents_df(spark, [])).collect() == []


def test_query_on_sample_data(spark, medium_data):
    rows = (
        spark.read.parquet(f"{medium_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.without_template_lines(spark, medium_data).collect()
    assert sort_rows(row[:3] for row in actual) == sort_rows(
        brute_force_drop_template_lines(rows, TemplateTree())
    )
    assert 0 < sum(row.n_dropped > 0 for row in actual) < len(rows) / 2
