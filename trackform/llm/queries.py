"""Queries that run each operator on the full tables in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
)

from trackform.llm import likelihood, neighbours, pieces, sharding
from trackform.llm.decontamination import mark_contamination
from trackform.llm.language import fit_language_model, identify_languages
from trackform.llm.line_templates import drop_template_lines
from trackform.llm.simhash import near_duplicate_groups
from trackform.llm.substrings import drop_repeated_passages
from trackform.llm.vocabulary import load_vocabulary
from trackform.sources.tables import table_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _load_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load document ids and texts, repartitioning if there are fewer partitions than cores."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", *extra_columns)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def _is_held_out(n_buckets: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_buckets).eqNullSafe(2)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(
        _load_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_file: str = PIECE_MODEL_FILE
) -> DataFrame:
    """Sample a segmentation of each document and check that it decodes to the original text."""
    return pieces.encode(
        _load_documents(spark, data_dir), load_vocabulary(model_file)
    ).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _load_documents(spark, data_dir, "lang").withColumn(
        "held_out", _is_held_out(4)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).drop("text", "lang")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    marked = mark_contamination(
        _load_documents(spark, data_dir), _table(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(array_distinct(array_compact("matches.item_id")))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def without_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match a recurring template from each document, and count them."""
    cleaned = drop_template_lines(_load_documents(spark, data_dir))
    return cleaned.withColumn("n_dropped", size("dropped_lines").cast("long"))


def text_likelihoods(
    spark: SparkSession, data_dir: str, model_file: str = PIECE_MODEL_FILE
) -> DataFrame:
    """Compute each document's log10 probability, holding out a seventh of them from training.

    ``vocabulary_score`` weights the subword lattice with the vocabulary's original scores, and
    ``score`` with those scores fitted to the corpus. ``base_score`` comes from a word-level unigram
    model with add-one smoothing.
    """
    docs = _load_documents(spark, data_dir).withColumn("held_out", _is_held_out(7))
    vocabulary = load_vocabulary(model_file)
    counts = likelihood.count_tokens(docs.filter(~col("held_out")))
    fitted_log_probs = likelihood.fit_piece_log_probs(vocabulary, counts)
    models = {"score": fitted_log_probs, "vocabulary_score": vocabulary.log_probs}
    scored = likelihood.score_with_word_counts(
        likelihood.score_with_lattice(docs, vocabulary, models), counts
    )
    metric_columns = ("n_tokens", "n_known", "train_tokens", "base_score", *models)
    return scored.select("doc_id", "held_out", *metric_columns)


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 256
) -> DataFrame:
    """Assign each document to a lookup table slot and to the shard that owns that slot."""
    docs = _table(spark, data_dir, "documents")
    return sharding.assign_shards(docs, sharding.shard_names(n_shards))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from an earlier document, and hash the rest."""
    deduplicated = drop_repeated_passages(_load_documents(spark, data_dir), window=50)
    words = regexp_extract_all(coalesce("text", lit("")), lit(r"\S+"), 0)
    digest = sha2(array_join(words, " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each id divisible by 100."""
    vectors = _table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors, k=10)
    return neighbours.search(index, vectors.filter(col("vec_id") % 100 == 0), k=10)
