"""Deduplicate passages that occur in an earlier document, using relative Lempel-Ziv parsing.

Parsing every document against the whole corpus would be quadratic, so the corpus is partitioned by
content into reference blocks. The anchor (minimizer) of a window of words is the smallest hash of
its n-grams, and consecutive windows with the same anchor form a passage. Identical windows have
identical anchors, so a passage can only match within its anchor's block, and each document is
factorised against every block that could contain one of its windows. Hashes are used only for
partitioning; factorisation compares the actual words.

Identical passages are parsed once. A block that is still too large, because a common phrase occurs
in many contexts, is re-indexed with longer anchors, and finally with whole windows.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from trackform.errors import InputError
from trackform.llm.arrays import (
    Packed,
    TokenizedTexts,
    mark_run_starts,
    make_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    splitmix64,
    make_struct_array,
    iter_text_chunks,
    text_udf,
    rebatch_by_key,
)
from trackform.llm.documents import (
    DOC_KEY,
    key_columns,
    left_join_on_doc_key,
    with_struct_fields,
)
from trackform.llm.relative_lz import ReferenceIndex
from trackform.llm.staging import join_back, stage

_ROLLING_HASH_BASE = 0xD1342543DE82EF95
_SPANS_SCHEMA = "doc_id long, text_hash long, start long, end long"
_REMOVAL_RESULT_SCHEMA = "text binary, spans array<struct<start: long, end: long>>, n_words long, n_removed long"


def _compute_anchor_hashes(
    words: TokenizedTexts, window: int, anchor_words: int
) -> np.ndarray:
    """Return the minimum hash of the ``anchor_words``-word n-grams in each sliding window."""
    encoded = words.values.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    powers, inverse_powers = (
        np.cumprod(np.full(len(encoded), base, np.uint64))
        for base in (_ROLLING_HASH_BASE, pow(_ROLLING_HASH_BASE, -1, 1 << 64))
    )
    prefix_sums = np.cumulative_sum(
        word_hashes[encoded.indices.to_numpy()] * powers, include_initial=True
    )
    ngram_sums = prefix_sums[anchor_words:] - prefix_sums[:-anchor_words]
    min_hashes = splitmix64(ngram_sums * inverse_powers[: len(ngram_sums)])
    width = 1
    while step := min(width, window - anchor_words + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes.view(np.int64)


def _make_span_batch(
    batch: pa.RecordBatch, row_indices: Sequence[int], **columns
) -> pa.RecordBatch:
    keys = batch.select(DOC_KEY).take(pa.array(row_indices, pa.int64()))
    return pa.record_batch(dict(zip(DOC_KEY, keys.columns)) | columns)


def _locate_passages(
    batches: Iterable[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = Packed.of(chunk["text"]).words()
        n_windows = np.maximum(words.counts - window + 1, 0)
        if not n_windows.any():
            continue
        positions = concat_ranges(words.offsets[:-1], n_windows)
        doc_idx = offsets_to_parent_indices(lengths_to_offsets(n_windows))
        anchors = _compute_anchor_hashes(words, window, anchor_words)[positions]
        run_starts = np.maximum.accumulate(
            positions * (mark_run_starts(anchors) | mark_run_starts(doc_idx))
        )
        # Periodic text keeps the same anchor indefinitely, so cap the passage length.
        first_idx = np.flatnonzero(
            (positions - run_starts) % (window - anchor_words + 1) == 0
        )
        starts = positions[first_idx] - words.offsets[doc_idx[first_idx]]
        ends = starts + np.diff(first_idx, append=len(positions)) + window - 1
        yield _make_span_batch(
            chunk, doc_idx[first_idx], start=starts, end=ends, anchor=anchors[first_idx]
        )


def _extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        doc_idx = offsets_to_parent_indices(
            lengths_to_offsets(chunk["places"].value_lengths().to_numpy())
        )
        starts, ends, anchors = chunk["places"].flatten().flatten()
        words = [
            text.split() for text in Packed.of(chunk["text"]).to_arrow().to_pylist()
        ]
        locations = zip(doc_idx.tolist(), starts.to_pylist(), ends.to_pylist())
        texts = pa.array(
            [b" ".join(words[i][start:end]) for i, start, end in locations]
        )
        yield _make_span_batch(
            chunk, doc_idx, start=starts, end=ends, anchor=anchors, text=texts
        )


def _factorize_blocks(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Factorise each passage against the passages of earlier documents in the same block."""
    for batch in rebatch_by_key(batches, "anchor"):
        columns = (batch[name].to_pylist() for name in ("anchor", "doc_id", "text"))
        matches = []
        for _, block in groupby(zip(*columns, range(len(batch))), itemgetter(0)):
            reference, pending_passages = ReferenceIndex(), {}
            for _, rows in groupby(block, itemgetter(1)):
                for words in pending_passages.values():
                    reference.add(words)
                pending_passages = {row: text.split() for _, _, text, row in rows}
                for row, words in pending_passages.items():
                    matches += [
                        (row, *span) for span in reference.repeats(words, window)
                    ]
        rows, starts, ends = np.array(matches, np.int64).reshape(-1, 3).T
        yield _make_span_batch(batch, rows, start=starts, end=ends)


def _find_shared_passages(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return the passages, with their text, whose anchor occurs in more than one document."""
    locate = partial(_locate_passages, window=window, anchor_words=anchor_words)
    locations_df = stage(
        texts.mapInArrow(locate, f"{_SPANS_SCHEMA}, anchor long"), "anchors"
    )
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    shared_anchors_df = (
        locations_df.groupBy("anchor")
        .agg(is_shared)
        .filter("is_shared")
        .select("anchor")
    )
    candidates_df = join_back(
        locations_df, shared_anchors_df, "anchor", [*DOC_KEY, "start"]
    )
    location = struct("start", "end", "anchor")
    candidates_df = candidates_df.groupBy(*DOC_KEY).agg(
        collect_set(location).alias("places")
    )
    candidate_docs_df = texts.join(
        stage(candidates_df, "shared-anchors"), list(DOC_KEY)
    )
    passages_df = candidate_docs_df.mapInArrow(
        _extract_passages, f"{_SPANS_SCHEMA}, anchor long, text binary"
    )
    hash_columns = {
        "digest": unhex(sha2("text", 256)),
        "passage_hash": xxhash64("text"),
    }
    return stage(passages_df.withColumns(hash_columns), "passages")


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_sizes: Sequence[int], block_passages: int
) -> DataFrame:
    """Return possibly overlapping spans covering the windows also found under a smaller id."""
    anchor_words, *remaining_sizes = anchor_sizes
    passages_df = _find_shared_passages(texts, window, anchor_words)
    # Treat each distinct passage as a short text belonging to the first document that contains it.
    distinct_df = passages_df.groupBy("digest", "anchor", "text").agg(
        F.min("doc_id").alias("doc_id")
    )
    distinct_df = stage(
        distinct_df.withColumn("text_hash", xxhash64("text")), "distinct-passages"
    )
    block_sizes_df = distinct_df.groupBy("anchor").count().filter(col("count") > 1)
    blocks_df = stage(
        join_back(distinct_df, block_sizes_df, "anchor", DOC_KEY), "blocks"
    )

    needs_reindex = (col("count") > block_passages) & lit(bool(remaining_sizes))
    factors_df = (
        blocks_df.filter(~needs_reindex)
        .select(*DOC_KEY, "anchor", "text")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id")
        .mapInArrow(partial(_factorize_blocks, window=window), _SPANS_SCHEMA)
    )
    oversized_df = blocks_df.filter(needs_reindex).select(*DOC_KEY, "text")
    if not oversized_df.isEmpty():
        reindexed_df = _find_repeated_spans(
            oversized_df, window, remaining_sizes, block_passages
        )
        factors_df = factors_df.union(stage(reindexed_df, "crowded-factors"))

    factors_df = factors_df.toDF("doc_id", "passage_hash", "first", "stop")
    start, end = (col("start") + col(name) for name in ("first", "stop"))
    factor_spans_df = passages_df.join(factors_df, ["doc_id", "passage_hash"])
    factor_spans_df = factor_spans_df.select(
        *DOC_KEY, start.alias("start"), end.alias("end")
    )
    # A later duplicate matches the first occurrence in full, so it parses as a single factor.
    first_ids_df = distinct_df.select("digest", col("doc_id").alias("first_id"))
    occurrences_df = join_back(passages_df, first_ids_df, "digest", [*DOC_KEY, "start"])
    duplicate_spans_df = occurrences_df.filter(col("doc_id") > col("first_id")).select(
        *DOC_KEY, "start", "end"
    )
    return factor_spans_df.union(duplicate_spans_df)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    packed = Packed.of(texts)
    words = packed.words()
    base_offsets = np.repeat(
        words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(bounds.to_numpy() + base_offsets, minlength=len(words.starts) + 1)
        for bounds in spans.flatten().flatten()
    )
    removed_idx = np.flatnonzero(np.cumsum(start_counts - end_counts))
    doc_idx = np.searchsorted(words.offsets, removed_idx, "right") - 1
    run_starts = np.flatnonzero(
        mark_run_starts(removed_idx - np.arange(len(removed_idx)) + doc_idx)
    )
    doc_idx = doc_idx[run_starts]
    starts = removed_idx[run_starts]
    ends = starts + np.diff(run_starts, append=len(removed_idx))

    # Also remove each span's trailing whitespace, up to the next word or the end of the text.
    data, offsets = packed.data, packed.offsets
    byte_ends = np.minimum(
        np.append(words.starts, len(data))[ends], offsets[doc_idx + 1]
    )
    removed_bytes = concat_ranges(
        words.starts[starts], byte_ends - words.starts[starts]
    )
    cleaned = Packed(
        np.delete(data, removed_bytes),
        offsets - np.searchsorted(removed_bytes, offsets),
    )
    merged_spans = make_struct_array(
        start=starts - words.offsets[doc_idx], end=ends - words.offsets[doc_idx]
    )
    return make_struct_array(
        text=cleaned.to_arrow().cast(pa.binary()),
        spans=make_list_array(np.searchsorted(starts, words.offsets), merged_spans),
        n_words=words.counts,
        n_removed=np.diff(np.searchsorted(removed_idx, words.offsets)),
    )


def drop_repeated_passages(
    docs_df: DataFrame, *, window: int = 50, block_passages: int = 256
) -> DataFrame:
    """Remove from ``text`` every ``window``-word sequence found in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Matches are computed on
    the original input, and the remaining text keeps its formatting. Adds ``spans`` (the zero-based
    start and exclusive end word of each removed span), ``n_words`` and ``n_removed``.
    ``block_passages`` limits how many passages a task indexes at once and does not affect the
    result.

    Null text stays null and has zero words. Rows with the same id are not deduplicated against each
    other, and all are returned. Rows with a null id cannot be ordered, so their text is unchanged.
    """
    if window < 1:
        raise InputError("A window needs at least one word")
    anchor_sizes = sorted({max(window * thirds // 3, 1) for thirds in (1, 2, 3)})
    texts_df = docs_df.select(*key_columns(), "text").filter(col("doc_id").isNotNull())
    spans_df = _find_repeated_spans(texts_df, window, anchor_sizes, block_passages)
    spans_df = spans_df.groupBy(*DOC_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )

    result = text_udf(_remove_spans, _REMOVAL_RESULT_SCHEMA)("text", "spans")
    result = result.withField(
        "text", when(col("text").isNotNull(), result["text"].cast("string"))
    )
    return with_struct_fields(
        left_join_on_doc_key(docs_df, stage(spans_df, "repeated-spans")), result
    )
