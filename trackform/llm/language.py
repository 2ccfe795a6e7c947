"""Nearest-centroid language identification, with several centroids per language.

Each text is represented as a normalised TF-IDF vector of the hashed character 1- to 3-grams of its
words. Spherical k-means fits a few centroids per language to cover multiple scripts or registers.
A text is rejected if it is much further from its nearest centroid than the training average.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, map_from_arrays

from trackform.errors import InputError
from trackform.llm.arrays import (
    make_list_array,
    offsets_to_parent_indices,
    decode_strings,
    make_struct_array,
    iter_text_chunks,
    text_udf,
)
from trackform.llm.documents import hash_to_unit_interval, with_struct_fields

UNDETERMINED = "und"
MAX_CENTROIDS = 1024

_FEATURE_BITS = 15
_N_FEATURES = 1 << _FEATURE_BITS
_N_SIZE_CLASSES = 2 * _FEATURE_BITS + 1
_CHUNK_BYTES = 1 << 17
_VECTOR_SCHEMA = "features array<short>, weights array<float>"
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean, size_class long"


def _count_ngram_keys(
    chars: str, row_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams around each letter of ``chars[1:-1]``, keyed by ``row_key | feature``."""
    code_points = np.frombuffer(chars.encode("utf-32-le"), np.uint32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    lowercase_table = np.zeros(unique_code_points[-1] + 1, np.uint32)
    lowercase_table[unique_code_points] = [
        ord(char.lower()[0]) * char.isalpha() for char in map(chr, unique_code_points)
    ]
    letters = lowercase_table[code_points]
    positions = np.flatnonzero(letters[1:-1]) + 1

    keys = np.empty((3, len(positions)), np.uint32)
    hashes = np.zeros(len(positions), np.uint32)
    row_keys = row_keys[positions]
    for order, shift in enumerate((0, -1, 1)):
        hashes = ((hashes ^ hashes >> 15) + letters[positions + shift]) * np.uint32(
            0x9E3779B1
        )
        keys[order] = row_keys | hashes >> (32 - _FEATURE_BITS)
    return np.unique(keys, return_counts=True)


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text n-gram counts in CSR format: row offsets, feature indices and counts."""
    padded = [f" {text} " for text in decode_strings(texts)]
    row_keys = np.arange(len(padded) + 1, dtype=np.uint32) << _FEATURE_BITS
    chars = "".join(padded)
    char_row_keys = np.repeat(row_keys[:-1], list(map(len, padded)))
    # Count long texts one chunk at a time.
    chunks = (
        slice(start, start + _CHUNK_BYTES + 2)
        for start in range(0, len(chars), _CHUNK_BYTES)
    )
    (keys, counts), *remaining = (
        _count_ngram_keys(chars[chunk], char_row_keys[chunk]) for chunk in chunks
    )
    for chunk_keys, chunk_counts in remaining:
        keys, inverse = np.unique(np.append(keys, chunk_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, chunk_counts))
    return (
        np.searchsorted(keys, row_keys),
        (keys & (_N_FEATURES - 1)).astype(np.intp),
        counts,
    )


def _tfidf_unit_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets, features, counts = _count_ngrams(texts)
    weights = (1 + np.log(counts)) * idf[features]
    row_indices = offsets_to_parent_indices(offsets)
    return (
        offsets,
        features,
        weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
    )


@dataclass(frozen=True)
class LanguageModel:
    """A centroid matrix (one column per centroid) with each one's language and rejection thresholds.

    Short texts are further from every centroid than long ones, so ``max_distances`` has a threshold
    per size class: twice the base-2 logarithm of a text's distinct n-gram count.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    max_distances: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        offsets, features, weights = _tfidf_unit_vectors(texts, self.idf)
        size_classes = (2 * np.log2(np.diff(offsets) + 1)).astype(np.int64)
        rejected = size_classes == 0
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            spans = (slice(*span) for span in pairwise(offsets))
            similarities = np.array(
                [weights[span] @ self.centroids[features[span]] for span in spans]
            )
            nearest = similarities.argmax(1)
            scores = similarities.max(1).clip(0, 1).round(9)
            labels[~rejected] = np.array(self.languages, object)[nearest[~rejected]]
            rejected |= 1 - scores > self.max_distances[nearest, size_classes]
        labels = pa.array(labels, pa.string())
        return make_struct_array(
            lang_pred=labels, score=scores, rejected=rejected, size_class=size_classes
        )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_N_FEATURES, np.int64)
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        counts += np.bincount(_count_ngrams(chunk["text"])[1], minlength=_N_FEATURES)
    seen_features = np.flatnonzero(counts)
    yield pa.record_batch({"feature": seen_features, "n": counts[seen_features]})


def _inverse_document_frequencies(labelled_docs: DataFrame, n_docs: int) -> np.ndarray:
    partition_counts = labelled_docs.select("text").mapInArrow(
        _count_document_frequencies, "feature long, n long"
    )
    totals = partition_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_N_FEATURES)
    counts[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return 1 + np.log((1 + n_docs) / (1 + counts))


def _spherical_kmeans(vectors: np.ndarray, n_clusters: int, seed: int) -> np.ndarray:
    """Fit up to ``n_clusters`` unit centroids to unit vectors, with k-means++ initialisation."""
    rng = np.random.default_rng(seed)
    centroids = vectors[[rng.integers(len(vectors))]]
    for _ in range(n_clusters - 1):
        distances = (1 - (vectors @ centroids.T).max(1)).astype(float).clip(1e-12)
        centroids = np.vstack(
            [
                centroids,
                vectors[rng.choice(len(distances), p=distances / distances.sum())],
            ]
        )
    for _ in range(20):
        nearest = (vectors @ centroids.T).argmax(1)
        centroids = (np.unique(nearest)[:, None] == nearest).astype(
            vectors.dtype
        ) @ vectors
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids


def _sparse_vectors(texts: pa.Array, idf: np.ndarray) -> pa.Array:
    offsets, features, weights = _tfidf_unit_vectors(texts, idf)
    return make_struct_array(
        features=make_list_array(offsets, features.astype(np.int16)),
        weights=make_list_array(offsets, weights.astype(np.float32)),
    )


def _cluster_languages(sample: DataFrame, n_clusters: int, seed: int) -> pa.Table:
    def fit_centroids(group: pa.Table) -> pa.Table:
        group = group.sort_by("ticket")
        active_features = np.unique(pc.list_flatten(group["features"]))
        vectors = np.zeros((len(group), len(active_features)), np.float32)
        for vector, features, weights in zip(
            vectors, group["features"], group["weights"]
        ):
            vector[np.searchsorted(active_features, features.values)] = (
                weights.values.to_numpy()
            )
        means = _spherical_kmeans(vectors, n_clusters, seed)
        centroids = np.zeros((len(means), _N_FEATURES), np.float32)
        centroids[:, active_features] = means
        indices = np.arange(len(means) + 1)
        centroids = make_list_array(indices * _N_FEATURES, centroids.ravel())
        return pa.table(
            {"lang": group["lang"][: len(means)], "n": indices[1:], "mean": centroids}
        )

    centroids_df = sample.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, n long, mean array<float>"
    )
    return centroids_df.toArrow().sort_by([("lang", "ascending"), ("n", "ascending")])


def _fit_rejection_thresholds(
    labelled_docs: DataFrame, model: LanguageModel, tolerance: float
) -> np.ndarray:
    predictions = with_struct_fields(
        labelled_docs, text_udf(model.predict, _PREDICTION_SCHEMA, _CHUNK_BYTES)("text")
    )
    mean_scores = (
        predictions.groupBy("lang_pred", "size_class")
        .agg(F.round(avg("score"), 4))
        .collect()
    )
    thresholds = np.ones_like(model.max_distances)
    for i, language in enumerate(model.languages):
        observed = sorted(
            (size_class, score)
            for lang, size_class, score in mean_scores
            if lang == language
        )
        expected_scores = np.interp(
            np.arange(_N_SIZE_CLASSES), *zip((0, 0.0), *observed)
        )
        thresholds[i] = 1 - (1 - tolerance) * expected_scores
    return thresholds


def fit_language_model(
    docs: DataFrame,
    *,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    tolerance: float = 0.5,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the rows of ``docs`` that have a ``lang`` and at least one letter in ``text``.

    Centroids are fitted on at most ``sample_per_language`` full texts per language. Document
    frequencies and mean distances are computed over all training rows. The rejection threshold for
    each language and size class is ``mean_distance + tolerance * (1 - mean_distance)``, where 1 is
    the maximum possible distance.
    """
    labelled_docs = docs.select(
        "doc_id", "text", col("lang").cast("string").alias("lang")
    )
    labelled_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    hashed_docs = labelled_docs.withColumn(
        "ticket", hash_to_unit_interval(seed, "doc_id", "text")
    )
    max_languages = MAX_CENTROIDS // centroids_per_language
    lang_stats = (
        hashed_docs.groupBy("lang")
        .agg(count("*"), F.min("ticket"))
        .take(max_languages + 1)
    )
    if len(lang_stats) > max_languages:
        raise InputError(
            f"{centroids_per_language} centroids each allow only {max_languages} languages"
        )
    idf = _inverse_document_frequencies(
        labelled_docs, sum(n_docs for _, n_docs, _ in lang_stats)
    )
    if not lang_stats:
        return LanguageModel(
            idf, np.zeros((_N_FEATURES, 0)), (), np.ones((0, _N_SIZE_CLASSES))
        )

    fractions = {
        lang: max(sample_per_language / n_docs, min_hash)
        for lang, n_docs, min_hash in lang_stats
    }
    fraction = map_from_arrays(lit(list(fractions)), lit(list(fractions.values())))[
        col("lang")
    ]
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("ticket"))
    # Vectorise before shuffling each language's sample to one task, since vector size is bounded.
    vector = text_udf(partial(_sparse_vectors, idf=idf), _VECTOR_SCHEMA, _CHUNK_BYTES)(
        "text"
    )
    sample = with_struct_fields(
        hashed_docs.filter(col("ticket") <= fraction), vector
    ).drop("doc_id", "text")
    sample = sample.withColumn("place", row_number).filter(
        col("place") <= sample_per_language
    )
    clusters = _cluster_languages(sample, centroids_per_language, seed)

    centroids = (
        clusters["mean"].combine_chunks().flatten().to_numpy().reshape(-1, _N_FEATURES)
    )
    languages = tuple(clusters["lang"].to_pylist())
    initial_thresholds = np.ones((len(clusters), _N_SIZE_CLASSES))
    model = LanguageModel(
        idf, np.ascontiguousarray(centroids.T), languages, initial_thresholds
    )
    return replace(
        model, max_distances=_fit_rejection_thresholds(labelled_docs, model, tolerance)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Append ``lang_pred``, its cosine similarity ``score`` (0 to 1), and ``rejected``.

    Predictions depend only on ``text``. A rejected text is still labelled with its nearest
    language, and ties are broken by language name. A text that is null or has no letters is
    labelled ``und``, scores 0 and is rejected. A model with no languages labels every text ``und``
    and rejects only those without letters.
    """
    prediction = text_udf(model.predict, _PREDICTION_SCHEMA, _CHUNK_BYTES)("text")
    return with_struct_fields(docs, prediction.dropFields("size_class"))
