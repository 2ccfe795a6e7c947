"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard, and searches it for
every suffix of every benchmark item. The benchmark is shipped to the executors in size-bounded
blocks, so the search does not shuffle the documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from trackform.errors import InputError
from trackform.llm.arrays import (
    ALPHANUMERIC_MASK,
    Packed,
    TokenizedTexts,
    make_list_array,
    make_struct_array,
    text_udf,
)
from trackform.llm.documents import (
    DOC_KEY,
    key_columns,
    unused_column_name,
    left_join_on_doc_key,
    with_struct_fields,
)
from trackform.llm.staging import stage
from trackform.llm.suffix_array import find_maximal_matches, build_suffix_array

_MATCHES_SCHEMA = (
    "array<struct<start: long, length: long, item_id: string, item_start: long>>"
)


@dataclass(frozen=True)
class OverlapSettings:
    """Benchmark overlap thresholds and per-task size limits.

    A match needs at least ``window`` words, or all words of a shorter item. A document is
    contaminated if matches cover at least ``1 / one_word_in`` of its words. ``shard_bytes`` and
    ``block_bytes`` limit the document and benchmark text that a task holds at once, and do not
    affect the results.
    """

    window: int = 13
    one_word_in: int = 20
    shard_bytes: int = 1 << 22
    block_bytes: int = 1 << 23


def _add_sentinels(
    words: TokenizedTexts, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word IDs with a zero sentinel after each text, and the adjusted text offsets."""
    return np.insert(word_ids, words.offsets[1:], 0), words.offsets + np.arange(
        len(words.offsets)
    )


class _BenchmarkBlock:
    """A block of benchmark items, dictionary-encoded as word IDs."""

    def __init__(self, items: pa.Table, window: int):
        words = (
            Packed.of(items["text"].combine_chunks()).lower().words(ALPHANUMERIC_MASK)
        )
        encoded = words.values.dictionary_encode()
        self.item_ids = items["item_id"].combine_chunks()
        self.dictionary = encoded.dictionary
        self.words, self.starts = _add_sentinels(words, encoded.indices.to_numpy() + 1)
        self.least = np.repeat(
            np.minimum(words.counts, window).astype(np.int32), words.counts + 1
        )
        self.longest = words.counts.max(initial=0)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count and benchmark matches of each text in one shard."""
        words = Packed.of(texts).lower().words(ALPHANUMERIC_MASK)
        # Out-of-vocabulary words map to the sentinel, so they end a match like the end of a text.
        word_ids = (
            pc.index_in(words.values, self.dictionary).fill_null(-1).to_numpy() + 1
        )
        shard, doc_starts = _add_sentinels(words, word_ids)
        suffix_array = build_suffix_array(shard, self.longest + 1)
        raw_matches = [
            np.zeros((0, 3), np.int64),
            *find_maximal_matches(shard, suffix_array, self.words, self.least),
        ]
        raw_matches = np.concatenate(raw_matches)
        shard_pos, block_pos, lengths = raw_matches[np.argsort(raw_matches[:, 0])].T
        item_indices = np.searchsorted(self.starts, block_pos, "right") - 1
        matches = make_struct_array(
            start=shard_pos
            - doc_starts[np.searchsorted(doc_starts, shard_pos, "right") - 1],
            length=lengths,
            item_id=self.item_ids.take(item_indices),
            item_start=block_pos - self.starts[item_indices],
        )
        return make_struct_array(
            n_words=words.counts,
            matches=make_list_array(np.searchsorted(shard_pos, doc_starts), matches),
        )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items into blocks of at most ``block_bytes`` plus one item."""
    items = benchmark.select(col("item_id").cast("string").alias("item_id"), "text")
    items = items.filter(col("text").isNotNull()).distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    n_blocks = (items.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes + 1
    while n_blocks > 1:
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        if block_sizes.filter(col("size") > block_bytes).isEmpty():
            return [items.filter(block_id == i) for i in range(n_blocks)]
        n_blocks += n_blocks // 4 + 1
    return [items]


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def add_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        newly_covered = end - greatest(acc["end"], match["start"])
        return struct((acc["n"] + newly_covered).alias("n"), end.alias("end"))

    return aggregate(matches, expr("struct(0L AS n, 0L AS end)"), add_match)["n"]


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings, output_col: str
) -> DataFrame:
    """Append the results of :func:`mark_contamination` as a single struct column."""
    if settings.window < 1:
        raise InputError("A window needs at least one word")

    def search_block(items: DataFrame) -> Column:
        block = _BenchmarkBlock(items.toArrow(), settings.window)
        return text_udf(
            block.search,
            f"n_words long, matches {_MATCHES_SCHEMA}",
            settings.shard_bytes,
        )("text")

    first_block, *other_blocks = _split_benchmark(benchmark, settings.block_bytes)
    docs = docs.withColumn(output_col, search_block(first_block))
    n_words = col(output_col)["n_words"]
    matches = col(output_col)["matches"]
    extra_matches_col = unused_column_name(docs)
    if other_blocks:
        extra_matches = (
            docs.select(*key_columns(), explode(search_block(items).matches))
            for items in other_blocks
        )
        extra_matches = reduce(
            DataFrame.union, (stage(df, "matches") for df in extra_matches)
        )
        docs = left_join_on_doc_key(
            docs,
            extra_matches.groupBy(*DOC_KEY).agg(
                collect_set("col").alias(extra_matches_col)
            ),
        )
        matches = coalesce(concat(matches, extra_matches_col), matches)

    matches = sort_array(matches)
    n_hit = _count_covered_words(matches)
    overlap = struct(
        n_words.alias("n_words"),
        matches.alias("matches"),
        n_hit.alias("n_hit"),
        ((n_hit > 0) & (settings.one_word_in * n_hit >= n_words)).alias("contaminated"),
    )
    return docs.withColumn(output_col, overlap).drop(extra_matches_col)


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Append ``n_words``, ``matches``, ``n_hit`` (words covered by a match) and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text`` columns. ``matches`` lists every maximal exact match
    with its word offset and length in the document, its item ID, and its word offset in the item.
    Null and empty texts, on either side, have no words and never match. Duplicate documents are
    preserved, duplicate items count once, and an item without an ID is reported with a null ID.
    """
    overlap_col = unused_column_name(docs)
    return with_struct_fields(
        _with_overlap(docs, benchmark, settings, overlap_col), col(overlap_col)
    ).drop(overlap_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Filter out the rows that :func:`mark_contamination` flags, leaving all columns unchanged."""
    overlap_col = unused_column_name(docs)
    return (
        _with_overlap(docs, benchmark, settings, overlap_col)
        .filter(~col(overlap_col).contaminated)
        .drop(overlap_col)
    )


def longest_matches(marked_docs: DataFrame) -> DataFrame:
    """Return the longest match of each benchmark item found by :func:`mark_contamination`.

    Ties are broken by ``doc_id``, then position. ``n_matches`` counts all of the item's matches.
    """
    matches = marked_docs.select("doc_id", inline("matches"))
    longest_match = F.min(
        struct(-col("length"), "doc_id", "start", "item_start", "length")
    )
    items = matches.groupBy("item_id").agg(
        longest_match.alias("best"), count("*").alias("n_matches")
    )
    location_cols = ("best.doc_id", "best.start", "best.item_start", "best.length")
    return items.select("item_id", *location_cols, "n_matches")
