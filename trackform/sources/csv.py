"""Lossless reading and writing of CSV tables with a header row."""

import codecs
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    struct,
    substring,
    when,
)

from trackform.errors import InputError
from trackform.schemas import column
from trackform.sources import storage

# Values treated as null in delivered files. Matches pandas' default NA values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Maps Python codec names to the charsets that Spark supports.
_CHARSETS = {
    "ascii": "US-ASCII",
    "iso8859-1": "ISO-8859-1",
    "utf-8": "UTF-8",
    "utf-16": "UTF-16",
    "utf-16-be": "UTF-16BE",
    "utf-16-le": "UTF-16LE",
}

# Multiline parsing makes files unsplittable. Disable it for huge files with no multiline fields.
LINE_BREAKS_SETTING = "spark.trackform.csvLineBreaks"
# Uncompressed CSV is several times larger, so tables that may exceed this row count are gzipped.
PLAIN_ROWS_SETTING = "spark.trackform.plainCsvRows"

_DEFAULT_PLAIN_ROWS = 1_000_000
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Matches the contents of a quoted field. Possessive quantifiers keep matching time linear.
QUOTED_TEXT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
# Text may follow a closing quote only if the field opened on the same line. Otherwise that quote
# actually opens a field in a later record, and the records in between were merged into this one.
_COMPLETE_FIELD_PATTERN = rf'(?>"{QUOTED_TEXT_PATTERN}"(?=,|\z)|"[^"\n]*+(?:""[^"\n]*+)*+"[^,\n]*+|(?!")[^,\n]*+)'

_WRITER_MARKER_FILE = "_TRACKFORM"
WRITER_OPTIONS = {
    "header": True,
    "escape": '"',
    # Left unset, this defaults to NUL, and the reader drops that character from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Spark reads an unquoted empty field as null regardless of nullValue. A sentinel that never occurs
# in data (it uses Unicode noncharacters) keeps a quoted empty string distinct from null.
_READER_OPTIONS = {**WRITER_OPTIONS, "multiLine": True, "nullValue": "\ufdd0null\ufdd0"}


def to_spark_charset(encoding: str) -> str:
    """Return the Spark charset name for an encoding name or alias, such as ``latin-1``."""
    try:
        return _CHARSETS[codecs.lookup(encoding).name]
    except LookupError:
        supported = ", ".join(_CHARSETS.values())
        raise InputError(
            f"Unsupported encoding {encoding!r}; use one of {supported}"
        ) from None


def null_if_missing(field: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    return when(~field.isin(*tokens), field) if tokens else field


def cast_to_type(value: Column, data_type: str) -> Column:
    """Cast ``value`` to ``data_type``, also accepting integers formatted like ``3.0``."""
    if data_type in ("int", "bigint"):
        return coalesce(value.try_cast(data_type), value.cast("double").cast(data_type))
    return value.cast(data_type)


def validate_csv_records(
    spark: SparkSession, path: str, num_columns: int, encoding: str
) -> None:
    """Fail, naming the file, on an unclosed quote, more than ``width`` fields or undecodable bytes.

    Spark's reader would merge, shift or garble such records without a word. One more scan has it
    hand over the text of every record, by asking for a schema that no record fits.
    """
    records_df = spark.read.options(**_READER_OPTIONS).csv(
        path,
        "never boolean, _corrupt_record string",
        encoding=to_spark_charset(encoding),
        header=False,
        columnNameOfCorruptRecord="_corrupt_record",
        multiLine=spark.conf.get(LINE_BREAKS_SETTING, "true"),
    )
    text = coalesce("_corrupt_record", col("never").cast("string"))
    text = btrim(text, lit("\ufeff\r\n"))
    reason = when(
        ~text.rlike(
            rf"\A{_COMPLETE_FIELD_PATTERN}(?:,{_COMPLETE_FIELD_PATTERN}){{0,{max(num_columns - 1, 0)}}}+\z"
        ),
        when(
            text.rlike(rf"\A(?:{_COMPLETE_FIELD_PATTERN},){{{num_columns}}}"),
            "surplus fields",
        ).otherwise("an unclosed quote"),
    )
    encoding_error = f"bytes that are not {encoding}"
    if to_spark_charset(encoding) == "UTF-8":
        invalid_lines_df = spark.read.text(path).where(~is_valid_utf8("value"))
        _raise_if_malformed(
            invalid_lines_df, make_valid_utf8("value"), lit(encoding_error)
        )
    else:
        reason = reason.when(text.contains("\ufffd"), encoding_error)
    _raise_if_malformed(records_df.where(reason.isNotNull()), text, reason)


def _raise_if_malformed(malformed_df: DataFrame, text: Column, reason: Column) -> None:
    error_details = struct("_metadata.file_path", reason, substring(text, 1, 100))
    count, first_error = malformed_df.agg(F.count("*"), F.min(error_details)).first()
    if count:
        raise InputError(
            "{} has a record with {}: {!r}. ".format(*first_error)
            + f"Broken records: {count}. The ingest job loads files and sets such records aside."
        )


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    *,
    encoding: str = "utf-8",
    missing: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read a CSV file, or a folder of files that share the same header.

    Columns in ``column_types`` are cast to the given type and the rest remain strings. Without
    ``column_types``, Spark infers the schema, which costs a second scan. Strings equal to a
    ``missing`` token become null.
    """
    df = spark.read.options(**_READER_OPTIONS).csv(
        path,
        encoding=to_spark_charset(encoding),
        inferSchema=column_types is None,
        enforceSchema=False,
        multiLine=spark.conf.get(LINE_BREAKS_SETTING, "true"),
    )
    return df.withColumns(
        {
            name: cast_to_type(
                null_if_missing(column(name), missing),
                (column_types or {}).get(name, "string"),
            )
            for name, data_type in df.dtypes
            if data_type == "string"
        }
    )


def write_csv(df: DataFrame, path: str, *, n_rows: int = 0) -> DataFrame:
    """Write a folder of UTF-8 CSV files, replacing any existing one, and return the written table.

    The files are gzipped if ``n_rows``, the estimated row count, exceeds the configured threshold.
    """
    spark = df.sparkSession
    skip_compression = n_rows <= int(
        spark.conf.get(PLAIN_ROWS_SETTING, str(_DEFAULT_PLAIN_ROWS))
    )
    with storage.replacing(spark, path) as staging_path:
        df.write.options(**WRITER_OPTIONS, **({} if skip_compression else _GZIP)).csv(
            staging_path
        )
        storage.write_text(spark, f"{staging_path}/{_WRITER_MARKER_FILE}", "")
    return spark.read.options(**_READER_OPTIONS).csv(
        storage.escape_glob(path), schema=df.schema
    )


def is_trackform_csv(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`write_csv` wrote ``path``. If so, it is UTF-8 and ``NA`` is literal."""
    return storage.exists(spark, f"{path}/{_WRITER_MARKER_FILE}")
