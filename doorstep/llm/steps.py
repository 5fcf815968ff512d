"""Materialize intermediate tables for multi-pass operators.

Each step is written to shared storage, so losing an executor recomputes at most the current step.
These tables are as large as the corpus, so their disk space is freed as early as possible.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from doorstep.sources.scratch import materialize, temporary_copy

SaveFn = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single row can be megabytes. Readers and writers buffer a whole row group, so keep it small.
WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def save_result(rows: DataFrame) -> DataFrame:
    """Write `rows` to a table that is retained until Spark exits, and read it back."""
    with freeing_shuffle_files(rows.sparkSession):
        return materialize(rows, WRITER_OPTIONS)


@contextmanager
def working_tables() -> Iterator[SaveFn]:
    """Yield a function like `save_result` whose tables are deleted when the context exits."""
    with ExitStack() as stack:

        def save(rows: DataFrame) -> DataFrame:
            with freeing_shuffle_files(rows.sparkSession):
                return stack.enter_context(
                    temporary_copy(rows, rows.sparkSession, WRITER_OPTIONS)
                )

        yield save


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup; otherwise the files remain until the next GC."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
