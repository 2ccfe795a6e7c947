"""Shared streaming utilities: file sources, triggers and exactly-once micro-batch processing.

Spark replays the last micro-batch after a restart. Writes here are idempotent because each is tied
to its stream and batch ID: a replay overwrites the same partition or skips an upsert that is
already committed, so no row is counted twice.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from trackform.errors import InputError
from trackform.schemas import to_ddl
from trackform.sources import storage
from trackform.sources.keyed_table import KeyedTable
from trackform.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger and rate limit settings for a streaming query.

    Without ``interval``, the query processes all available data and stops. With one, such as
    ``1 minute``, it keeps polling at that interval. ``files_per_batch`` limits micro-batch size.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark ignores files over a week older than the newest, but deliveries can
        # arrive later than that.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader


def read_stream(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    trigger_settings: TriggerSettings,
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream with an explicit schema."""
    storage.require_path(spark, path)
    if storage.is_file(spark, path):
        # The file source requires a directory or glob, so convert a single file path to a glob.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{storage.escape_glob(file_name)}}}"
    return trigger_settings.reader(spark).schema(to_ddl(schema)).parquet(path)


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream."""

    rows: DataFrame
    number: int
    stream_id: str | None

    @property
    def tag(self) -> str:
        return f"{self.stream_id}_{self.number}"

    def staged(self) -> DataFrame:
        """Materialize the rows as a staging table, for steps that read a few columns at a time."""
        return storage.stage(self.rows, "batch")

    def append(self, df: DataFrame, table_path: str) -> DataFrame:
        """Write ``df`` to this batch's partition of a Parquet table and return that partition."""
        return storage.write_parquet(df, f"{table_path}/batch={self.number}")


def _read_stream_id(spark: SparkSession, checkpoint_path: str) -> str | None:
    """Return the streaming query ID from the checkpoint metadata, or None if there is none."""
    metadata_path = f"{checkpoint_path}/metadata"
    return (
        json.loads(storage.read_text(spark, metadata_path))["id"]
        if storage.exists(spark, metadata_path)
        else None
    )


def _validate_checkpoint(table: KeyedTable, checkpoint_path: str) -> None:
    """Raise ``InputError`` unless the checkpoint resumes from the table's last committed batch.

    Spark would skip or reprocess rows if the checkpoint were missing, from another query, or
    behind or ahead of the table.
    """
    spark, last_tag = table.spark, table.last_tag()
    if last_tag is None:
        is_consistent = not any(storage.find(spark, checkpoint_path, "commits/[0-9]*"))
    else:
        stream_id, _, batch_id = last_tag.rpartition("_")
        is_consistent = (
            stream_id == _read_stream_id(spark, checkpoint_path)
            and storage.exists(spark, f"{checkpoint_path}/offsets/{batch_id}")
            and not storage.exists(
                spark, f"{checkpoint_path}/commits/{int(batch_id) + 1}"
            )
        )
    if not is_consistent:
        raise InputError(
            f"The checkpoint {checkpoint_path} does not belong to the table beside it. "
            "Restore both from the same moment, or start again with a new output folder."
        )


def run_upsert_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    compute_updates: Callable[[MicroBatch], DataFrame],
    trigger_settings: TriggerSettings,
    output_mode: str = "append",
) -> DataFrame:
    """Upsert ``compute_updates(batch)`` into ``table`` for each micro-batch; return the final table.

    The upsert is the last write in each batch. The checkpoint is stored next to the table, so
    restarting the job with the same output resumes where it stopped.
    """
    checkpoint_path = f"{table.path}.progress"
    _validate_checkpoint(table, checkpoint_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(
            batch_df, batch_id, _read_stream_id(table.spark, checkpoint_path)
        )
        if table.last_tag() != batch.tag:
            with storage.scratch_scope(table.spark):
                table.upsert(compute_updates(batch), batch.tag)
        elif output_mode == "update":
            # Spark commits a stateful batch only if its rows were consumed.
            batch_df.write.save(format="noop", mode="append")

    trigger_kwargs = (
        {"processingTime": trigger_settings.interval}
        if trigger_settings.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger_kwargs)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        empty_df = create_small_dataframe(table.spark, [], stream_df.schema.toDDL())
        return compute_updates(MicroBatch(empty_df, 0, None))
    return table.read()
