"""Language-model scoring: subword lattice likelihood and a word-level unigram baseline.

Both models lowercase A to Z, split the text on ASCII whitespace and append one end token. Null text
is treated as empty, so it consists of the end token only.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    when,
)

from trackform.llm.arrays import (
    Packed,
    make_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    make_struct_array,
    iter_text_chunks,
    text_udf,
)
from trackform.llm.documents import unused_column_name, with_struct_fields
from trackform.llm.lattice import LATTICE_CHUNK_BYTES, Lattice
from trackform.llm.staging import stage
from trackform.llm.vocabulary import Vocabulary
from trackform.operators.skew import salted_join

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""

_WORD_CHUNK_BYTES = 1 << 22
_MAX_COMMON_WORD_BYTES = 48


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _WORD_CHUNK_BYTES):
        words, counts = (
            Packed.of(chunk["text"]).lower().words().values.value_counts().flatten()
        )
        tokens = pa.concat_arrays(
            [words.cast(pa.binary()), pa.array([END_TOKEN], pa.binary())]
        )
        yield pa.record_batch({"token": tokens, "n": np.append(counts, len(chunk))})


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return materialised ``(token, n)`` counts for ``docs``. Duplicate rows are all counted."""
    partial_counts = docs.select("text").mapInArrow(
        _count_tokens, "token binary, n long"
    )
    by_token = partial_counts.groupBy(col("token").cast("string").alias("token"))
    return stage(by_token.agg(F.sum("n").alias("n")), "token-counts")


def _expected_piece_counts(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    piece_counts = np.zeros(len(vocabulary.log_probs))
    for chunk in iter_text_chunks(batches):
        words = Packed.of(chunk["text"])
        counts = chunk["n"].to_numpy()
        piece_counts += Lattice(words.indented(), vocabulary).expected_counts(
            vocabulary.log_probs, counts
        )
        piece_counts[vocabulary.end_id] += counts[np.diff(words.offsets) == 0].sum()
    used_ids = np.flatnonzero(piece_counts)
    yield pa.record_batch({"piece": used_ids, "uses": piece_counts[used_ids]})


def fit_piece_log_probs(
    vocabulary: Vocabulary,
    counts: DataFrame,
    *,
    iterations: int = 2,
    prior_pieces: float = 10_000,
) -> np.ndarray:
    """Fit the vocabulary's piece log probabilities to the output of :func:`count_tokens`.

    Runs expectation maximisation (EM), initialised from the vocabulary's scores. Those scores also
    act as a prior with a total weight of ``prior_pieces`` pseudo-counts. No pieces are added or
    removed. If ``counts`` is empty, the scores are returned unchanged.
    """
    prior = prior_pieces * np.exp(vocabulary.log_probs)
    words = counts.select(col("token").alias("text"), "n")
    for _ in range(iterations):
        e_step = partial(_expected_piece_counts, vocabulary=vocabulary)
        partial_counts = words.mapInArrow(e_step, "piece long, uses double")
        totals = (
            partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        piece_counts = prior.copy()
        piece_counts[totals["piece"].to_numpy()] += totals["uses"].to_numpy()
        vocabulary = replace(
            vocabulary, log_probs=np.log(piece_counts / piece_counts.sum())
        )
    return vocabulary.log_probs


def score_with_lattice(
    docs: DataFrame,
    vocabulary: Vocabulary,
    models: Mapping[str, np.ndarray] | None = None,
) -> DataFrame:
    """Append the log10 probability of each text, marginalised over all segmentations.

    ``models`` maps each output column name to its piece log probabilities. The default is a single
    ``score`` column that uses the vocabulary's scores. Every word is prefixed with a space before
    segmentation. Scores are always finite, depend only on the text and require no shuffle.
    """
    models = dict(models or {"score": vocabulary.log_probs})

    def score_batch(texts: pa.Array) -> pa.Array:
        words = Packed.of(texts).lower().words()
        prefixed = Packed.of(words.values).indented()
        lattice = Lattice(
            Packed(prefixed.data, prefixed.offsets[words.offsets]), vocabulary
        )
        end_log_probs = [
            [log_probs[vocabulary.end_id]] for log_probs in models.values()
        ]
        scores = (lattice.log_likelihoods(*models.values()) + end_log_probs) / math.log(
            10
        )
        return make_struct_array(**dict(zip(models, scores)))

    schema = ", ".join(f"`{name}` double" for name in models)
    return with_struct_fields(
        docs, text_udf(score_batch, schema, LATTICE_CHUNK_BYTES)("text")
    )


def _sum_common_words(
    texts: pa.Array, common: pa.Array, log_counts: np.ndarray
) -> pa.Array:
    words = Packed.of(texts).lower().words()
    word_ids = pc.index_in(words.values, common).fill_null(-1).to_numpy()
    is_rare = word_ids < 0
    text_indices = offsets_to_parent_indices(words.offsets)[~is_rare]
    rare_words = words.values.filter(is_rare).cast(pa.binary())
    return make_struct_array(
        n_words=words.counts,
        log_counts=np.bincount(
            text_indices, log_counts[word_ids[~is_rare]], len(texts)
        ).astype(float),
        rare=make_list_array(lengths_to_offsets(is_rare)[words.offsets], rare_words),
    )


def score_with_word_counts(
    docs: DataFrame, counts: DataFrame, *, max_common: int = 1_000_000
) -> DataFrame:
    """Score each text with an add-one smoothed unigram model of the :func:`count_tokens` output.

    Replaces ``text`` with ``n_tokens``, ``n_known`` (tokens present in ``counts``),
    ``train_tokens`` (the total training token count) and ``base_score`` (a log10 probability, or 0
    if ``counts`` is empty).

    Short words with a relative frequency above ``1 / max_common`` are looked up map-side, so the
    lookup table has at most ``max_common`` entries. All other words are joined to ``counts``, and
    none of them is frequent enough to skew the join.
    """
    is_end = col("token") == END_TOKEN
    totals = counts.agg(F.sum("n"), count("*"), F.sum(when(is_end, col("n")))).first()
    n_tokens, n_distinct, n_end_tokens = (total or 0 for total in totals)
    is_short = octet_length("token") <= _MAX_COMMON_WORD_BYTES
    common = counts.filter(is_short & (col("n") > n_tokens / max_common)).toArrow()
    sum_common = partial(
        _sum_common_words,
        common=common["token"].combine_chunks().cast(pa.large_binary()),
        log_counts=np.log10(common["n"].to_numpy() + 1),
    )

    stats_col = unused_column_name(docs)
    schema = "n_words long, log_counts double, rare array<binary>"
    df = docs.withColumn(
        stats_col, text_udf(sum_common, schema, _WORD_CHUNK_BYTES)("text")
    )
    row_id_col = unused_column_name(df)
    # Materialise immediately: generated ids are non-deterministic and may change on recomputation.
    df = stage(
        df.drop("text").withColumn(row_id_col, monotonically_increasing_id()),
        "word-sums",
    )
    rare_stats_col = unused_column_name(df)

    rare_words = df.select(
        col(row_id_col).alias("row"), explode(f"{stats_col}.rare").alias("token")
    )
    rare_words = rare_words.withColumn("token", col("token").cast("string"))
    sums = struct(count("*").alias("n"), F.sum(log10(col("n") + 1)).alias("log_counts"))
    known_rare = salted_join(rare_words, counts, ["token"], "inner", row_key=["row"])
    known_rare = known_rare.groupBy(col("row").alias(row_id_col)).agg(
        sums.alias(rare_stats_col)
    )

    n_words = col(f"{stats_col}.n_words")
    n_known_words = (
        n_words - size(f"{stats_col}.rare") + coalesce(f"{rare_stats_col}.n", lit(0))
    )
    log_counts = col(f"{stats_col}.log_counts") + coalesce(
        f"{rare_stats_col}.log_counts", lit(0.0)
    )
    log_total = math.log10(n_tokens + n_distinct + 1)
    metrics = {
        "n_tokens": n_words + 1,
        "n_known": n_known_words + int(n_end_tokens > 0),
        "train_tokens": lit(n_tokens).cast("long"),
        "base_score": log_counts
        + math.log10(n_end_tokens + 1)
        - (n_words + 1) * log_total,
    }
    return (
        df.join(known_rare, row_id_col, "left")
        .withColumns(metrics)
        .drop(stats_col, row_id_col, rare_stats_col)
    )
