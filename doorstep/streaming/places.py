"""Late materialization for wide rows: stream row positions, then fetch only the selected rows.

A position is a Parquet file path and a row index. Stateful operators shuffle rows by key, which
destroys locality and hurts compression of both shuffle data and output. Rows fetched by position
are shuffled only once and stay next to adjacent rows, with which they share most of their values.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep.errors import RowCountError
from doorstep.sources import files
from doorstep.sources.scratch import temporary_copy
from doorstep.streaming.runner import StreamOptions, run_streams


def place() -> list[Column]:
    """Return the file path and row index columns for rows read directly from Parquet."""
    return [
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    ]


def append_rows_by_position(
    positions: DataFrame, schema: StructType, path: str, options: StreamOptions
) -> DataFrame:
    """Append the rows at a stream of distinct positions to `path` exactly once; return all its rows.

    Each batch is committed as the directory `batch=<batch_id>` after its row count is validated.
    """
    spark = positions.sparkSession

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        target_path = files.join(path, f"batch={batch_id}")
        bitmaps = batch.groupBy("_file", _bitmap_bucket()).agg(
            F.bit_or(_row_bitmask()).alias("_wanted")
        )
        # Replayed batches must also be evaluated, because that rebuilds the streaming state.
        with temporary_copy(bitmaps, spark) as materialized_df:
            if not files.exists(spark, target_path):
                _write_marked_rows(
                    materialized_df,
                    schema,
                    files.join(path, f"_{uuid.uuid4().hex}"),
                    target_path,
                )

    writer = positions.writeStream.foreachBatch(append_batch)
    run_streams(spark, {files.join(path, "_checkpoint"): writer}, options)
    return spark.read.schema(schema).parquet(files.literal(path)).select(schema.names)


def _bitmap_bucket() -> Column:
    """Return the 64-row bucket of a row index. One bitmap per bucket marks the selected rows."""
    return F.shiftright("_row", 6).alias("_run")


def _row_bitmask() -> Column:
    return F.expr("shiftleft(1L, int(_row % 64))")


def _write_marked_rows(
    bitmaps: DataFrame, schema: StructType, temp_path: str, target_path: str
) -> None:
    spark = bitmaps.sparkSession
    counts_by_file = dict(
        bitmaps.groupBy("_file").agg(F.sum(F.bit_count("_wanted"))).collect()
    )
    if not counts_by_file:
        return
    source_df = spark.read.schema(schema).parquet(
        *(files.literal(unquote(uri)) for uri in counts_by_file)
    )
    (
        source_df.select(*schema.names, *place())
        .select("*", _bitmap_bucket())
        .join(bitmaps.hint("shuffle_hash"), ["_file", "_run"])
        .where(F.col("_wanted").bitwiseAND(_row_bitmask()) != 0)
        .select(schema.names)
        .write.parquet(temp_path)
    )
    expected_count = sum(counts_by_file.values())
    read_count = spark.read.parquet(files.literal(temp_path)).count()
    if read_count != expected_count:
        raise RowCountError(
            f"{target_path}: chose {expected_count} rows but read back {read_count}"
        )
    filesystem, temp_hadoop_path = files.resolve_hadoop_path(spark, temp_path)
    if not filesystem.rename(
        temp_hadoop_path, files.resolve_hadoop_path(spark, target_path)[1]
    ):
        raise FileExistsError(f"{target_path} was written by another job")
