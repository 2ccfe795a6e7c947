"""A versioned Parquet table with atomic upserts.

Each write goes to a new numbered folder and becomes visible once its commit marker exists, so a
failed job leaves the previous version intact. An upsert writes only the changed rows, which are
merged with older versions on read. Only one writer at a time is supported, and old folders are
never deleted.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from trackform.errors import InputError
from trackform.sources import storage
from trackform.sources.clustering import DAY, HASH, Clustering

_KEY_FILE = "_KEY"
_COMMIT_MARKER = "_COMMITTED"
_VERSION = "_version"


class _Version(NamedTuple):
    """A version folder containing the merged result of writes ``since`` through ``number``."""

    number: int
    since: int
    tag: str
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A table stored at ``path``, with one row per ``key``.

    Compaction keeps it to at most ``max_folders`` live folders, which bounds read cost. Setting
    ``clustering`` enables :meth:`lookup`.
    """

    spark: SparkSession
    path: str
    key: str
    clustering: Clustering | None = None
    max_folders: int = 16
    ignored_tag: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable | None":
        """Open the keyed table at ``path`` for reading, or return ``None`` if there is none."""
        if not storage.exists(spark, f"{path}/{_KEY_FILE}"):
            return None
        return cls(spark, path, storage.read_text(spark, f"{path}/{_KEY_FILE}"))

    def exists(self) -> bool:
        return self.last_tag() is not None

    def last_tag(self) -> str | None:
        """Return the tag of the latest committed write."""
        live_versions = self._live_versions()
        return live_versions[-1].tag if live_versions else None

    def before(self, tag: str) -> Self:
        """Return a view of the table that excludes the latest write if it has this ``tag``."""
        return replace(self, ignored_tag=tag)

    def read(self) -> DataFrame:
        """Read the current snapshot, dropping internal columns (those prefixed with ``_``).

        Later writes do not affect the returned DataFrame.
        """
        df = self._overlay(self._live_versions(), lit(True))
        return df.drop(*(name for name in df.columns if name.startswith("_")))

    def last_upsert(self) -> DataFrame | None:
        """Return the latest upsert's rows, or ``None`` after a full write or a compaction."""
        *older, latest = self._live_versions()
        if not older or latest.since < latest.number:
            return None
        return self.spark.read.schema(self.read().schema).parquet(
            storage.escape_glob(latest.path)
        )

    def lookup(self, *key_dfs: DataFrame) -> DataFrame:
        """Return all columns of the rows matching :meth:`Clustering.near` for any of ``key_dfs``.

        The clustering column values for a given key must never change.
        """
        return self._overlay(
            self._live_versions(), reduce(or_, map(self.clustering.near, key_dfs))
        )

    def replace(self, rows: DataFrame, tag: str = "replace") -> None:
        """Overwrite the table with ``rows``."""
        live_versions = self._live_versions()
        self._commit(rows, live_versions[-1].number + 1 if live_versions else 1, 1, tag)

    def upsert(self, rows: DataFrame, tag: str = "upsert") -> None:
        """Insert ``rows``, which must be unique by key, replacing stored rows with the same key."""
        live_versions = self._live_versions()
        start_version = version_number = (
            live_versions[-1].number + 1 if live_versions else 1
        )
        if len(live_versions) >= self.max_folders:
            versions_to_compact = self._worth_merging(live_versions)
            existing_df = self._overlay(versions_to_compact, lit(True))
            rows = rows.unionByName(
                existing_df.join(rows.select(self.key), self.key, "left_anti")
            )
            start_version = versions_to_compact[0].since
        self._commit(rows, version_number, start_version, tag)

    def obsolete_folders(self) -> list[str]:
        """Return the folders that no new reader needs, for a retention policy to delete."""
        live_versions = self._live_versions()
        latest_number = live_versions[-1].number if live_versions else 0
        return [
            v.path
            for v in self._folders()
            if v.number < latest_number and v not in live_versions
        ]

    def _worth_merging(self, live_versions: Sequence[_Version]) -> Sequence[_Version]:
        """Select the newest versions to compact, stopping before one much larger than their total.

        This limits write amplification: a few changes never trigger a large rewrite.
        """
        total_size = 0
        for index in reversed(range(len(live_versions))):
            version_size = storage.size(self.spark, live_versions[index].path)
            if version_size > max(2 * total_size, 1 << 20) and total_size:
                return live_versions[index + 1 :]
            total_size += version_size
        return live_versions

    def _overlay(self, versions: Sequence[_Version], condition: Column) -> DataFrame:
        if not versions:
            raise InputError(f"No complete table at {self.path}")
        base_path, *delta_paths = (
            storage.escape_glob(version.path) for version in versions
        )
        df = self.spark.read.parquet(base_path).filter(condition)
        if delta_paths:
            changes_df = (
                self.spark.read.schema(df.schema)
                .parquet(*delta_paths)
                .filter(condition)
            )
            df = df.join(changes_df.select(self.key), self.key, "left_anti").select(
                df.columns
            )
            if len(delta_paths) > 1:
                version_rank = row_number().over(
                    Window.partitionBy(self.key).orderBy(desc(_VERSION))
                )
                changes_df = (
                    changes_df.withColumn("_age", version_rank)
                    .filter("_age = 1")
                    .drop("_age")
                )
            df = df.union(changes_df)
        return df.drop(_VERSION, HASH, DAY)

    def _commit(
        self, rows: DataFrame, version_number: int, start_version: int, tag: str
    ) -> None:
        if version_number == 1:
            storage.write_text(self.spark, f"{self.path}/{_KEY_FILE}", self.key)
        rows = rows.withColumn(_VERSION, lit(version_number))
        options = {}
        if self.clustering:
            rows = self.clustering.arrange(rows, self.key, is_first=version_number == 1)
            options = self.clustering.write_options(self.spark)
        folder = f"{self.path}/{version_number:08d}.{start_version:08d}.{tag}"
        storage.write_parquet(rows, folder, options)
        storage.write_text(self.spark, f"{folder}/{_COMMIT_MARKER}", "")

    def _folders(self) -> list[_Version]:
        """List all versions, including uncommitted ones, newest first."""
        versions = []
        for folder in storage.find(self.spark, self.path, "[0-9]*"):
            version_number, start_version, tag = folder.rpartition("/")[2].split(".", 2)
            versions.append(
                _Version(int(version_number), int(start_version), tag, folder)
            )
        return sorted(versions, reverse=True)

    def _live_versions(self) -> list[_Version]:
        """List the committed versions that make up the current snapshot, oldest first."""
        live_versions: list[_Version] = []
        for version in self._folders():
            is_needed = (
                version.number < live_versions[0].since
                if live_versions
                else version.tag != self.ignored_tag
            )
            if is_needed and storage.exists(
                self.spark, f"{version.path}/{_COMMIT_MARKER}"
            ):
                live_versions.insert(0, version)
        return live_versions
