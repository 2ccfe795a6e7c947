"""Helpers for building small test corpora. All of their text is synthetic."""

import random

from tests.helpers import read_rows
from trackform.sources.tables import create_small_dataframe

# Null, empty, blank, unusual and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "  Two  Spaces  no-break em ",
    "\x00nul \x1f ÉCOLE İstanbul ǅ ﬁ 😀 ▁marked▁ 漢字かな é",
    "z" * 3000,
    "again and " * 4000,
]


def make_documents_df(spark, rows, extra=()):
    """Build a 3-partition ``(doc_id, text)`` DataFrame with a literal column per ``extra`` name."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra))


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(words(rng, n_words, alphabet))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def enumerate_segmentations(
    text: str, pieces: dict[str, int], byte_ids
) -> list[tuple[int, ...]]:
    """List all segmentations of ``text`` into ``pieces``. Unknown characters fall back to bytes."""
    if not text:
        return [()]
    prefixes = [
        (n, (pieces[text[:n]],)) for n in range(1, len(text) + 1) if text[:n] in pieces
    ]
    if text[0] not in pieces:
        prefixes.append((1, tuple(int(byte_ids[byte]) for byte in text[0].encode())))
    return [
        ids + rest
        for n, ids in prefixes
        for rest in enumerate_segmentations(text[n:], pieces, byte_ids)
    ]


def read_document_column(data_dir: str, column: str = "text") -> dict:
    """Read one column of the documents table into a dict keyed by ``doc_id``."""
    return {row["doc_id"]: row[column] for row in read_rows(data_dir, "documents")}
