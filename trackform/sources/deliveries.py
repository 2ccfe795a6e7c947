"""Parse raw CSV files delivered by tracks. Each file has its own header and may be malformed.

Spark's CSV reader assumes one header for all files and cannot number records or detect truncated
files. Instead, each file is loaded as one row and split into records with column expressions, in a
single narrow stage with no shuffle or Python UDFs.
"""

import codecs
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    decode,
    encode,
    get,
    is_valid_utf8,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    startswith,
    substr,
    substring_index,
    transform,
    when,
)

from trackform import schemas
from trackform.operators.ordering import add_row_number
from trackform.sources import storage
from trackform.sources.csv import QUOTED_TEXT_PATTERN, to_spark_charset, null_if_missing

FIELDS_BY_KIND = {"results": schemas.RESULT_FIELDS, "card": schemas.CARD_FIELDS}
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# A quote opens a quoted field only if it is the field's first character.
_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'


def is_delivery_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a Parquet delivery table rather than a folder of raw files."""
    storage.require_path(spark, path)
    return path.rstrip("/").endswith(".parquet") or any(
        storage.find(spark, path, "*.parquet")
    )


def relative_path(spark: SparkSession, folder: str) -> Column:
    """Return the ``path`` column relative to ``folder``, so it is stable if the folder moves."""
    prefix = lit(storage.qualify_path(spark, folder) + "/")
    subpath = substr("path", length(prefix) + 1)
    return when(col("path").startswith(prefix), subpath).otherwise(col("path"))


def as_deliveries(
    binary_files_df: DataFrame, file_id: Column, kind: Column
) -> DataFrame:
    """Convert rows from Spark's ``binaryFile`` source to the delivery schema."""
    return binary_files_df.select(
        file_id.alias("file_id"),
        kind.alias("kind"),
        substring_index("path", "/", -1).alias("file_name"),
        col("content").alias("file_bytes"),
    )


def read_deliveries(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read files of one ``kind`` from a delivery table or a folder containing only that kind.

    Files in a folder are assigned a ``file_id`` starting at 1, in path order.
    """
    if is_delivery_table(spark, path):
        return spark.read.parquet(path).filter(col("kind") == kind)
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    file_ids_df = storage.stage(
        add_row_number(files_df.select("path"), ["path"], "file_id"), "file-ids"
    )
    return as_deliveries(files_df.join(file_ids_df, "path"), col("file_id"), lit(kind))


def _sanitize_utf16(content: Column, *, little_endian: bool) -> Column:
    """Replace unpaired surrogates and any trailing odd byte in UTF-16 content with U+FFFD."""
    unit_template, replacement = (
        (".[{}]", "\xfd\xff") if little_endian else ("[{}].", "\xff\xfd")
    )
    non_surrogate, high, low = map(
        unit_template.format, (r"^\xD8-\xDF", r"\xD8-\xDB", r"\xDC-\xDF")
    )
    # Latin-1 maps each byte to one character. Anchoring each match to the end of the previous one
    # keeps code units aligned.
    invalid_pattern = rf"(?s)\G((?:{non_surrogate}|{high}{low})*+)..?"
    sanitized = regexp_replace(
        decode(content, "ISO-8859-1"), invalid_pattern, f"$1{replacement}"
    )
    return encode(sanitized, "ISO-8859-1")


def _decode(content: Column, encoding: str) -> tuple[Column, Column]:
    """Decode file content, replacing invalid bytes with U+FFFD.

    Returns the text and a flag indicating whether any bytes may have been replaced.
    """
    as_utf8 = content.cast("string")
    if to_spark_charset(encoding) == "UTF-8":
        return make_valid_utf8(as_utf8), ~is_valid_utf8(as_utf8)
    if to_spark_charset(encoding) == "US-ASCII":
        as_latin_1 = decode(content, "ISO-8859-1")
        return regexp_replace(as_latin_1, r"\P{ASCII}", "\ufffd"), lit(True)
    if to_spark_charset(encoding).startswith("UTF-16"):
        sanitized = _sanitize_utf16(
            content, little_endian=to_spark_charset(encoding) == "UTF-16LE"
        )
        if to_spark_charset(encoding) == "UTF-16":
            is_little_endian = startswith(content, lit(codecs.BOM_UTF16_LE))
            sanitized_le = _sanitize_utf16(content, little_endian=True)
            sanitized = when(is_little_endian, sanitized_le).otherwise(sanitized)
        return decode(sanitized, to_spark_charset(encoding)), sanitized != content
    return decode(content, to_spark_charset(encoding)), lit(False)


def _parse_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Most records have no quotes and use a simple split."""

    def unquote(field: Column) -> Column:
        stripped = regexp_replace(field, rf'\A"({QUOTED_TEXT_PATTERN})"', "$1")
        unescaped = replace(stripped, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    split_fields = split(record, ",")
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split_fields
    )


def split_records(
    files_df: DataFrame,
    kind: str,
    encoding: str = "latin-1",
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Split files into one row per data record.

    Each row has ``file_id``, ``file_name``, ``record_no`` and the fields for ``kind``. Fields are
    matched by header name (``column_mapping`` maps canonical names to source headers), remain
    untrimmed strings and are null when absent or equal to a missing-value token.

    Malformed records have ``reason`` and ``raw_record`` set; see :func:`get_valid_records` and
    :func:`get_quarantined_records`. Undecodable bytes invalidate their record, or every record in
    the file if they occur in the header.
    """
    field_names = FIELDS_BY_KIND[kind]
    header_names = {"race_date": "date", **(column_mapping or {})}
    text, is_sanitized = _decode(col("file_bytes"), encoding)
    all_lines = regexp_extract_all(ltrim(text, lit("\ufeff")), lit(_RECORD_PATTERN), 0)
    lines = col("lines")
    fields = col("fields")
    record = col("record")

    records_df = (
        files_df.withColumns({"is_patched": is_sanitized, "lines": all_lines})
        .withColumn("header", _parse_fields(get(lines, 0)))
        .withColumns(
            {
                "width": size("header"),
                "is_header_garbled": get(lines, 0).contains("\ufffd"),
                "slots": array(
                    *(
                        array_position("header", header_names.get(name, name)) - 1
                        for name in field_names
                    )
                ).cast("array<int>"),
            }
        )
        .select(
            "file_id",
            "file_name",
            "is_patched",
            "is_header_garbled",
            "width",
            "slots",
            # The outer variant stops Spark from adding a filter that would parse every file twice.
            posexplode_outer(lines).alias("record_no", "record"),
        )
        .filter(col("record_no") > 0)
        .withColumn("fields", _parse_fields(record))
    )
    has_unclosed_quote = record.contains('"') & record.rlike(_UNCLOSED_QUOTE_PATTERN)
    has_extra_fields = size(fields) > col("width")
    has_invalid_bytes = col("is_patched") & (
        col("is_header_garbled") | record.contains("\ufffd")
    )
    reason = when(has_unclosed_quote, "unclosed_quote").when(
        has_extra_fields, "surplus_fields"
    )
    reason = reason.when(has_invalid_bytes, "undecodable_bytes")
    return records_df.select(
        "file_id",
        "file_name",
        col("record_no").cast("bigint"),
        *(
            null_if_missing(get(fields, col("slots")[index])).alias(name)
            for index, name in enumerate(field_names)
        ),
        reason.alias("reason"),
        when(reason.isNotNull(), record).alias("raw_record"),
    )


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the valid records, keyed by ``file_id`` and ``record_no``."""
    return records_df.filter(col("reason").isNull()).drop(
        "file_name", "reason", "raw_record"
    )


def get_quarantined_records(records_df: DataFrame) -> DataFrame:
    """Return the malformed records with their source location and quarantine reason."""
    return records_df.filter(col("reason").isNotNull()).select(
        "file_id", "file_name", "record_no", "reason", "raw_record"
    )
