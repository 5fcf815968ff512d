"""Partition sizing that scales the task count with the input to keep tasks small.

Spark sizes tasks by compressed bytes: up to 128 MB per file split and 64 MB per shuffle partition,
with the task count capped by the session's shuffle partitions. An order line compresses to about
ten bytes but takes hundreds in sort buffers and hash tables, so tasks of that size need gigabytes
of memory.
"""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators.combine import union_all

ROWS_PER_TASK = 250_000
TASK_BYTES = 8 << 20

SHUFFLE_TASKS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
BYTE_LIMITS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.files.maxPartitionBytes",
    # Downstream readers can split a Parquet file only at row group boundaries.
    "parquet.block.size",
)

_sizing_lock = threading.Lock()
_active_contexts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def estimate_task_count(*tables: DataFrame) -> int:
    """Estimate the number of tasks needed. Runs a count, so `tables` should be cheap to read."""
    return math.ceil(union_all(df.select() for df in tables).count() / ROWS_PER_TASK)


@contextmanager
def sized_tasks(*tables: DataFrame) -> Iterator[None]:
    """Run the enclosed actions in small tasks, scaling the task count with the size of `tables`.

    Unlike `repartition`, this preserves map-side partial aggregation, and adaptive query execution
    still splits skewed partitions and coalesces small ones. Contexts can be nested or overlap
    across threads; the original session settings are restored when the last one exits.
    """
    spark = tables[0].sparkSession
    tasks = estimate_task_count(*tables)
    with _preserve_settings(spark):
        if tasks > 1:
            with _sizing_lock:
                _reduce_task_size(spark, tasks)
        yield


def _reduce_task_size(spark: SparkSession, tasks: int) -> None:
    """Raise the shuffle partition count and lower the size limits, keeping stricter settings."""
    current = spark.conf.get(SHUFFLE_TASKS, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    spark.conf.set(SHUFFLE_TASKS, max(tasks, int(current)))
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name in BYTE_LIMITS:
        limit = spark.conf.get(name, None)
        if limit is None or parse_bytes(limit) > TASK_BYTES:
            spark.conf.set(name, TASK_BYTES)


@contextmanager
def _preserve_settings(spark: SparkSession) -> Iterator[None]:
    with _sizing_lock:
        if not _active_contexts[spark]:
            names = (SHUFFLE_TASKS, *BYTE_LIMITS)
            _original_settings[spark] = {
                name: spark.conf.get(name, None) for name in names
            }
        _active_contexts[spark] += 1
    try:
        yield
    finally:
        with _sizing_lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                for name, value in _original_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)
