"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last return the documents table schema; extra
input columns are ignored. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from trackform.llm.decontamination import drop_contaminated
from trackform.llm.language import fit_language_model, identify_languages
from trackform.llm.line_templates import drop_template_lines
from trackform.llm.pieces import encode
from trackform.llm.queries import PIECE_MODEL_FILE
from trackform.llm.simhash import drop_near_duplicates
from trackform.llm.staging import stage
from trackform.llm.vocabulary import load_vocabulary
from trackform.sources.tables import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts in unknown languages.

    Texts with no letters, including null and empty texts, are also dropped. Unlabelled documents
    are classified by their text, like any other.
    """
    identified = identify_languages(docs, fit_language_model(docs))
    return identified.filter(~col("rejected")).select(*COLUMNS)


def remove_template_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop recurring lines from all but the first document that has them and update ``n_chars``.

    Exempting the first document preserves one copy of a heavily duplicated text. A document is
    dropped only if all its non-blank lines are removed. Documents with no removed lines, such as
    those with null text, pass through unchanged.
    """
    cleaned = drop_template_lines(docs.select(*COLUMNS), keep_first=True)
    is_unchanged = size("dropped_lines") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered = cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered.withColumn("n_chars", n_chars).select(*COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) from each near-duplicate cluster.

    Identical rows count as duplicates, and so do all texts that contain no words.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=4, max_distance=4)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null texts are kept."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return drop_contaminated(docs.select(*COLUMNS), benchmark)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled subword pieces and verify the round trip. Nulls stay null."""
    return encode(docs.select(*COLUMNS), load_vocabulary(PIECE_MODEL_FILE)).drop("text")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_template_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, transform in PIPELINE_STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
