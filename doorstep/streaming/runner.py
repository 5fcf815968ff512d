"""Helpers for reading file streams and running streaming queries.

No job sets a watermark. Feed rows can arrive weeks late and must still be counted, so state never
expires. It is stored in RocksDB or in the output table itself, never on the executor heap.
Checkpoints are stored with the output, so rerunning a job with the same `output_dir` resumes it.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from doorstep.errors import SetupError
from doorstep.schemas import FEED_SCHEMA, Entity
from doorstep.sources import files
from doorstep.sources.feeds import FEED, input_path

# State store defaults, used unless set on the session: RocksDB with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and partitioning options for a streaming job.

    `files_per_batch` limits the size of a micro-batch. If `poll_every` is set, e.g. to '1 minute',
    the job runs until stopped; otherwise it processes the available files and returns.
    `folder_period` ('day', 'week' or 'month') is the granularity of the partitions that an update
    rewrites.

    Tables with one row per order or session are also bucketed: ranges of `ids_per_range`
    consecutive ids are assigned round-robin to `parts_per_period` buckets, so a late row rewrites
    only one bucket. Keep the range size close to the batch size, so that a batch of new orders
    touches few buckets.
    """

    files_per_batch: int = 1_000
    poll_every: str | None = None
    folder_period: str = "day"
    parts_per_period: int = 16
    ids_per_range: int = 512

    def __post_init__(self) -> None:
        if self.folder_period not in ("day", "week", "month"):
            raise SetupError(
                f"folder_period is 'day', 'week' or 'month', not {self.folder_period}"
            )
        if min(self.parts_per_period, self.ids_per_range) < 1:
            raise SetupError("parts_per_period and ids_per_range must be 1 or more")


DEFAULT_OPTIONS = StreamOptions()


def _read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    options: StreamOptions,
) -> DataFrame:
    if not files.exists(spark, input_path(data_dir, name)):
        raise SetupError(
            f"There is no {input_path(data_dir, name)} for files to arrive in"
        )
    # Use a glob pattern so that the source can be either a single file or a directory.
    escaped_dir = files.literal(data_dir)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", options.files_per_batch
    )
    # By default Spark ignores files a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    return reader.parquet(files.join(escaped_dir, f"{{{name}.parquet}}")).select(
        schema.names
    )


def read_feed_stream(
    spark: SparkSession, data_dir: str, options: StreamOptions
) -> DataFrame:
    return _read_stream(spark, data_dir, FEED, FEED_SCHEMA, options)


def read_entity_stream(
    spark: SparkSession, data_dir: str, entity: Entity, options: StreamOptions
) -> DataFrame:
    return _read_stream(spark, data_dir, entity.table_name, entity.schema, options)


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    options: StreamOptions,
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if options.poll_every:
        writer = writer.trigger(processingTime=options.poll_every)
    else:
        writer = writer.trigger(availableNow=True)
    # A query copies the session config on start, so the caller's config can be restored afterwards.
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_SETTINGS[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_streams(
    spark: SparkSession, writers: Mapping[str, DataStreamWriter], options: StreamOptions
) -> None:
    """Run `writers`, keyed by checkpoint location, until all queries terminate or one fails."""
    queries = []
    try:
        for checkpoint, writer in writers.items():
            queries.append(_start(spark, writer, checkpoint, options))
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def append_to_folders(
    streams: Mapping[str, DataFrame], output_dir: str, options: StreamOptions
) -> dict[str, DataFrame]:
    """Append each stream exactly once to its `<name>.parquet` directory and return the outputs."""
    spark = next(iter(streams.values())).sparkSession
    paths = {name: input_path(output_dir, name) for name in streams}
    writers = {}
    for name, path in paths.items():
        writer = streams[name].writeStream.format("parquet").option("path", path)
        writers[files.join(path, "_checkpoint")] = writer
    run_streams(spark, writers, options)
    return {
        name: spark.read.schema(streams[name].schema).parquet(paths[name])
        for name in streams
    }
