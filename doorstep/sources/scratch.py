"""Shared scratch directory for intermediate results and output with no configured location."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from doorstep.errors import SetupError
from doorstep.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scratch_dir_lock = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _scratch_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if not is_local_mode(spark):
            raise SetupError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="doorstep-")).as_uri())
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return files.join(get_scratch_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write `rows` to the scratch directory and read them back. Files are deleted when Spark exits.

    This truncates the lineage and tolerates executor loss. Unlike a cache, the copy is columnar
    and has a known size, so Spark broadcasts it if it is small and shuffles it otherwise.
    `options` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "step")
    materialized_df = _write_and_read_back(rows, scratch_path, spark, options)
    filesystem, path = files.resolve_hadoop_path(spark, scratch_path)
    filesystem.deleteOnExit(path)
    return materialized_df


@contextmanager
def temporary_copy(
    rows: DataFrame, spark: SparkSession, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but read the copy with `spark` and delete it when the context exits."""
    scratch_path = new_scratch_path(spark, "batch")
    try:
        yield _write_and_read_back(rows, scratch_path, spark, options)
    finally:
        filesystem, path = files.resolve_hadoop_path(spark, scratch_path)
        filesystem.delete(path, True)


def _write_and_read_back(
    rows: DataFrame, path: str, spark: SparkSession, options: Mapping[str, str] | None
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
