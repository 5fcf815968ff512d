"""A time-partitioned table that a stream updates incrementally."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.errors import SetupError
from doorstep.functions.times import period_start
from doorstep.sources import files
from doorstep.sources.scratch import temporary_copy
from doorstep.sources.tables import Table, resolve_output_dir
from doorstep.streaming.runner import StreamOptions, run_streams

Transform = Callable[[DataFrame], DataFrame]

# Grace period for readers, in batches, before files superseded by the stream may be deleted.
RETAINED_VERSIONS = 3


class LiveTable:
    """A table partitioned by the time period of `time_col` and initialised from `initial`.

    If `split_by` names an id column, each period is subpartitioned by ranges of that id.
    A batch rewrites only the affected partitions, so its cost does not grow with the history. The
    stream's checkpoint is stored in the table directory, since neither is valid without the other.
    """

    def __init__(
        self,
        initial: DataFrame,
        output_dir: str | None,
        name: str,
        time_col: str,
        options: StreamOptions,
        split_by: str | None = None,
    ):
        self._spark = initial.sparkSession
        self._dated_by = time_col
        self._options = options
        self._partition = f"{options.folder_period}_start"
        self._layout = {self._partition: period_start(options.folder_period, time_col)}
        if split_by and options.parts_per_period > 1:
            range_size = options.ids_per_range
            num_buckets = options.parts_per_period
            bucket = F.pmod(
                F.expr(f"`{split_by}` DIV {range_size}"), F.lit(num_buckets)
            )
            # The column name encodes the bucketing, so a run with other settings cannot misplace rows.
            self._layout[f"part_of_{num_buckets}_by_{range_size}"] = F.zeroifnull(
                bucket
            )
        base_dir = resolve_output_dir(self._spark, output_dir)
        self._table = Table(self._spark, base_dir, name, list(self._layout))
        version = self._table.current()
        if version is None:
            self._table.replace(self._placed(initial))
        elif version.partition_by != list(self._layout):
            raise SetupError(
                f"{self._table.path} was started with another folder period or other parts:"
                f" {version.partition_by}"
            )

    def rows(self) -> DataFrame:
        return self._table.read().drop(*self._layout)

    def rows_between(self, earliest: Column, latest: Column) -> DataFrame:
        """Return the rows in the inclusive time range, pruning partitions outside it."""
        bounds = [
            period_start(self._options.folder_period, ts) for ts in (earliest, latest)
        ]
        pruned_df = self._table.read().where(F.col(self._partition).between(*bounds))
        return pruned_df.where(F.col(self._dated_by).between(earliest, latest)).drop(
            *self._layout
        )

    def follow(
        self,
        stream: DataFrame,
        output_mode: str,
        merge_batch: Callable[[DataFrame, str], None],
        reduce: Transform = lambda batch: batch,
    ) -> DataFrame:
        """Run the stream, call `merge_batch(reduce(batch), source)` per batch, and return the table.

        `merge_batch` must finish by committing to this table with that `source`. Spark replays
        uncommitted batches; a replay is skipped if the table already records it as its source.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            source = f"batch {batch_id}"
            # Materializing runs the stateful operators exactly once, which even skipped batches need.
            with temporary_copy(reduce(batch), self._spark) as df:
                if not self._table.is_built_from(source) and not df.isEmpty():
                    merge_batch(df, source)

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        checkpoint = files.join(self._table.path, "checkpoint")
        run_streams(self._spark, {checkpoint: writer}, self._options)
        return self.rows()

    def append(self, df: DataFrame, source: str) -> None:
        if not self._table.is_built_from(source):
            self._table.append(self._placed(df), source)

    def rewrite(
        self, affected_df: DataFrame, transform: Transform, source: str
    ) -> None:
        """Rewrite the partitions that `affected_df` maps to by applying `transform` to their rows.

        The transformed rows must stay within those partitions.
        """
        partition_key = F.concat_ws("/", *self._layout)
        affected_keys = [
            key
            for (key,) in self._placed(affected_df)
            .select(partition_key)
            .distinct()
            .collect()
        ]
        existing_df = self._table.read().where(partition_key.isin(affected_keys))
        updated_df = self._placed(transform(existing_df.drop(*self._layout)))
        self._table.replace_partitions(
            updated_df, [key.split("/") for key in affected_keys], source
        )
        self._table.remove_own_superseded_writes(RETAINED_VERSIONS)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self._layout)
