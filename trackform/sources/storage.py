"""Helpers for small files, directory listings and intermediate tables on any Hadoop file system.

Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import os
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from trackform.errors import InputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SCRATCH_DIR_ENV_VAR = "TRACKFORM_SCRATCH_DIR"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``InputError`` if nothing matches ``path``, which may be a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise InputError(f"There is nothing at {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Return the paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, as reported by Spark's file sources."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when files at ``path`` are added, removed or rewritten."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{path}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _move(spark: SparkSession, path: str, new_path: str) -> None:
    (fs, source), (_, destination) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    if not (fs.mkdirs(destination.getParent()) and fs.rename(source, destination)):
        raise OSError(f"Could not move {path} to {new_path}")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused path to write to, whose contents end up at ``path`` if the block succeeds.

    An existing table stays readable until the new one is complete, and is then moved to a sibling
    ``_replaced`` folder. Spark's overwrite mode would delete it first, regardless of who owns it.
    Readers of the parent folder skip names that start with an underscore.
    """
    if not exists(spark, path):
        yield path
        return
    parent, _, name = qualify_path(spark, path).rpartition("/")
    backup_name = f"{datetime.now(UTC):%Y%m%d_%H%M%S_%f}_{name}"
    staging_path = f"{parent}/_drafts/{uuid.uuid4().hex}"
    try:
        yield staging_path
    except BaseException:
        fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
        fs.delete(hadoop_path, True)
        raise
    _move(spark, path, f"{parent}/_replaced/{backup_name}")
    _move(spark, staging_path, f"{parent}/{name}")


def write_parquet(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to ``path``, replacing any existing table, and return the written table."""
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.options(**(options or {})).parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured except in local mode, which falls back to ``$TRACKFORM_SCRATCH_DIR`` and
    then to a folder in the session's warehouse directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise InputError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        folder = (
            os.environ.get(SCRATCH_DIR_ENV_VAR) or f"{warehouse_dir}/trackform-scratch"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder, deleted when its :func:`scratch_scope` or the JVM exits."""
    path = f"{get_shared_folder(spark)}/trackform-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    scratch_folders = _scoped_folders.get()
    if scratch_folders is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scratch_folders.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block, so long-running streams do not leak them."""
    scratch_folders: list[str] = []
    token = _scoped_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scratch_folders:
            fs, hadoop_path = _get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to a scratch Parquet table and return that table.

    Unlike a cache, it survives executor loss. Unlike an RDD checkpoint, it supports column pruning
    in downstream reads.
    """
    return write_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Return a reliable checkpoint of ``rows``, preserving its partitioning and ordering."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
