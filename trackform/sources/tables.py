"""Read and write tables by path, regardless of storage format."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackform import schemas
from trackform.errors import InputError, require_columns
from trackform.operators.ordering import add_row_number
from trackform.session import run_concurrently
from trackform.sources import storage
from trackform.sources.csv import (
    cast_to_type,
    is_trackform_csv,
    read_csv,
    validate_csv_records,
    write_csv,
)
from trackform.sources.keyed_table import KeyedTable

FORMATS = ("csv", "parquet")


def is_csv(spark: SparkSession, path: str) -> bool:
    has_csv_extension = path.rstrip("/").lower().endswith(".csv")
    return has_csv_extension or any(storage.find(spark, path, "*.{csv,csv.gz}"))


def _scan(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    encoding: str = "utf-8",
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    storage.require_path(spark, path)
    is_csv_source = is_csv(spark, path)
    if is_csv_source and is_trackform_csv(spark, path):
        df = read_csv(spark, path, column_types, missing=())
    elif is_csv_source:
        df = read_csv(spark, path, column_types, encoding=encoding)
        validate_csv_records(spark, path, len(df.columns), encoding)
    elif keyed_table := KeyedTable.open(spark, path):
        df = keyed_table.read()
    else:
        df = spark.read.parquet(path)

    df = _rename_columns(df, renames or {})
    return df.withColumns(
        {
            name: cast_to_type(col(name), column_types[name])
            for name, actual_type in df.dtypes
            if column_types.get(name, actual_type) != actual_type
        }
    )


def _materialize_if_csv(rows: DataFrame, path: str) -> DataFrame:
    """Stage CSV input as Parquet, so repeated reads of a few columns do not reparse it in full."""
    return storage.stage(rows, "input") if is_csv(rows.sparkSession, path) else rows


def read_table(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    *,
    key: str = "entry_id",
    encoding: str = "utf-8",
    renames: Mapping[str, str] | None = None,
    numbered: bool = False,
    with_file: bool = False,
) -> DataFrame:
    """Read a Parquet, CSV or keyed table, casting the columns listed in ``column_types``.

    ``renames`` maps source column names to canonical names, and ``with_file`` adds each row's
    ``file_name``. A table without ``key`` is rejected unless ``numbered`` is set, in which case
    keys are generated in file order. Generated keys only order rows within this table and are not
    valid join keys for other tables.

    ``encoding`` applies to external CSV, which must have no malformed records. CSV written by
    trackform is detected and read back losslessly.
    """
    df = _scan(spark, path, column_types, encoding, renames)
    if with_file and schemas.FILE_NAME_COLUMN not in df.columns:
        df = df.withColumn(schemas.FILE_NAME_COLUMN, input_file_name())
    if key in df.columns or not numbered:
        require_columns(df, [key], path)
        return _materialize_if_csv(df, path)
    if set(schemas.RECORD_KEY) <= set(df.columns):
        # Rows ingested from delivered files already store their source position in the record key.
        return storage.stage(
            add_row_number(_materialize_if_csv(df, path), schemas.RECORD_KEY, key),
            "input",
        )
    return _add_row_ids(df, key)


def read_aligned(
    spark: SparkSession,
    tables: Sequence[tuple[str, Mapping[str, str]]],
    key: str = "entry_id",
) -> list[DataFrame]:
    """Read ``(path, column_types)`` tables that describe the same rows, with ``key`` as join key.

    Either all tables have the key, or none does and rows are matched by position. In that case one
    missing record would misalign all later ones, so tables with different row counts are rejected.
    """
    paths = [path for path, _ in tables]
    dfs = run_concurrently(
        spark, lambda table: _scan(spark, *table), tables, len(tables)
    )
    paths_without_key = [
        path for path, df in zip(paths, dfs, strict=True) if key not in df.columns
    ]
    if not paths_without_key:
        return list(map(_materialize_if_csv, dfs, paths))
    if len(paths_without_key) < len(paths):
        raise InputError(
            f"{paths_without_key[0]} has no {key}, so it cannot be paired with tables that do"
        )
    numbered_dfs = run_concurrently(
        spark, lambda rows: _add_row_ids(rows, key), dfs, len(dfs)
    )
    row_counts = {
        path: df.count() for path, df in zip(paths, numbered_dfs, strict=True)
    }
    if len(set(row_counts.values())) > 1:
        raise InputError(
            f"Tables without {key} pair by position, but differ in length: {row_counts}"
        )
    return numbered_dfs


def _add_row_ids(rows: DataFrame, key: str) -> DataFrame:
    """Add zero-based row IDs ordered by file name and position, independent of input splits."""
    # Materialize immediately, because generated IDs may differ between evaluations.
    input_split = struct(
        input_file_name().alias("file"), input_file_block_start().alias("start")
    )
    position_columns = {"_split": input_split, "_id": monotonically_increasing_id()}
    staged_df = storage.stage(rows.withColumns(position_columns), "input")
    # This unpartitioned window has only one row per split. IDs within a split are consecutive.
    preceding_row_count = F.sum("_rows").over(Window.orderBy("_split")) - col("_rows")
    offsets_df = (
        staged_df.groupBy("_split")
        .agg(count("*").alias("_rows"), F.min("_id").alias("_first"))
        .select("_split", (preceding_row_count - col("_first")).alias("_shift"))
    )
    row_id = (col("_id") + col("_shift")).alias(key)
    joined_df = staged_df.join(storage.stage(offsets_df, "splits"), "_split")
    return joined_df.select(row_id, *map(schemas.column, rows.columns))


def _rename_columns(rows: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    applicable_renames = {
        old: new for old, new in renames.items() if old in rows.columns
    }
    overwritten_columns = set(applicable_renames.values()) - set(applicable_renames)
    retained_columns = [
        name for name in rows.columns if name not in overwritten_columns
    ]
    return rows.drop(*overwritten_columns).toDF(
        *(applicable_renames.get(name, name) for name in retained_columns)
    )


def read_results(
    spark: SparkSession,
    path: str,
    encoding: str = "latin-1",
    column_mapping: Mapping[str, str] | None = None,
    **options: bool,
) -> DataFrame:
    """Read raw results or a processed history, passing ``options`` to :func:`read_table`.

    ``column_mapping`` maps canonical field names to source column names.
    """
    renames = {
        source: target
        for target, source in {"race_date": "date", **(column_mapping or {})}.items()
    }
    df = read_table(
        spark, path, schemas.HISTORY, encoding=encoding, renames=renames, **options
    )
    require_columns(df, [schemas.DOG_COLUMN], "the results")
    return df


def read_cards(
    spark: SparkSession,
    path: str,
    encoding: str = "latin-1",
    *,
    with_file: bool = False,
) -> DataFrame:
    """Read the declared runners of upcoming races as strings, generating ``card_id`` if absent."""
    options = {
        "encoding": encoding,
        "renames": {"date": "race_date"},
        "with_file": with_file,
    }
    df = read_table(
        spark, path, schemas.CARDS_SCHEMA, key="card_id", numbered=True, **options
    )
    require_columns(df, schemas.CARD_FIELDS, "the cards")
    return df


def ensure_parallelism(df: DataFrame, key: str = "entry_id") -> DataFrame:
    """Repartition a table with few partitions across all cores before expensive per-row work.

    A table that already has enough partitions, as any large one does, is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism / 2
        else df
    )


def locate_table(spark: SparkSession, folder: str, *names: str) -> str:
    """Return the path of the single table in ``folder`` matching ``names``, in either format."""
    candidates = [f"{folder}/{name}.{suffix}" for name in names for suffix in FORMATS]
    matches = [path for path in candidates if storage.exists(spark, path)]
    if len(matches) != 1:
        raise InputError(
            f"Expected one table named {names[0]} in {folder}, found {len(matches)}"
        )
    return matches[0]


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    return f"{folder}/{name}.{file_format}"


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    file_format: str = "parquet",
    *,
    n_rows: int = 0,
) -> DataFrame:
    """Write ``<folder>/<name>.<format>`` and return the written table.

    Any existing table with that name is replaced and archived under ``_replaced``.
    For ``n_rows`` see :func:`write_csv`.
    """
    if file_format not in FORMATS:
        raise InputError(
            f"Unknown format {file_format!r}; use one of {', '.join(FORMATS)}"
        )
    path = table_path(folder, name, file_format)
    if file_format == "csv":
        return write_csv(rows, path, n_rows=n_rows)
    return storage.write_parquet(rows, path)


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> list[DataFrame]:
    """Write several tables concurrently with :func:`write_table`."""
    spark = next(iter(tables.values())).sparkSession

    def write(name: str) -> DataFrame:
        return write_table(tables[name], folder, name, file_format)

    return run_concurrently(spark, write, tables, len(tables))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or metrics via Arrow, so scans need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
