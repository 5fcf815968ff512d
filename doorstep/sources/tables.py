"""Versioned Parquet tables with atomic commits.

A plain overwrite deletes the old files before the new ones exist, and cannot read the table it
is replacing. Instead, each write goes to its own directory, has its row count validated, and is
only then committed in a small version file::

    orders_daily/data/write=3f9a.../order_date=2025-02-01/part-....parquet
    orders_daily/versions/00000002.json

Readers use the latest version. A job that fails midway leaves an uncommitted directory and an
unchanged table. Data from earlier runs is never deleted here: `unused_folders` lists what can be
removed. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep.errors import RowCountError, SchemaError
from doorstep.functions.times import load_time
from doorstep.schemas import LOADED_AT
from doorstep.sources import files
from doorstep.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Prefix of the session config key that maps a view name to its table path.
VIEW_SETTING = "spark.doorstep.view."


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a table snapshot. `source` identifies its input, so a rerun can skip the write."""

    number: int
    schema: dict
    partition_by: list[str]
    folders: list[str]
    source: str | None


class WriteResult(NamedTuple):
    """The rows of a single write, read back from storage, and their count."""

    rows: DataFrame
    row_count: int


class Table:
    """The versioned table `name` under `base_dir`. Only writers need to specify its partitioning.

    Set `small_partitions` if each partition fits in one task, to write one file per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        partition_by: Sequence[str] = (),
        small_partitions: bool = False,
    ):
        self.spark = spark
        self.name = name
        self.path = files.join(base_dir, name)
        self.partition_by = list(partition_by)
        self._small_partitions = small_partitions
        self._data = files.join(self.path, "data")
        self._versions = files.join(self.path, "versions")
        # Maps each directory written by this instance to the last version known to reference it.
        self._own_writes: dict[str, int] = {}

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Table:
        base_dir, name = posixpath.split(str(path).rstrip("/"))
        return cls(spark, base_dir or ".", name)

    def current(self) -> TableVersion | None:
        filenames = [
            n
            for n in files.list_names(self.spark, self._versions)
            if n.endswith(".json")
        ]
        if not filenames:
            return None
        version_json = files.read_text(
            self.spark, files.join(self._versions, max(filenames))
        )
        return TableVersion(**json.loads(version_json))

    def exists(self) -> bool:
        return self.current() is not None

    def is_built_from(self, source: str | None) -> bool:
        version = self.current()
        return source is not None and version is not None and version.source == source

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the DataFrame."""
        version = self._required_version()
        return self._read_folders(version.folders, StructType.fromJson(version.schema))

    def partitions(self) -> list[list[str]]:
        """Return the partition values of the current version as strings."""
        data_dirs = self._required_version().folders
        return [
            [segment.split("=")[1] for segment in path.split("/")[1:]]
            for path in data_dirs
        ]

    def offer_as_view(self) -> None:
        """Register a temp view named after the table, refreshed on each commit in this session."""
        self.read().createOrReplaceTempView(f"`{self.name}`")
        self.spark.conf.set(VIEW_SETTING + self.name, self.path)

    def unused_folders(self) -> list[str]:
        """List directories the current version does not reference. Do not call during a write."""
        version = self._required_version()
        write_dirs = {path.split("/")[0] for path in version.folders}
        candidates = set(files.list_names(self.spark, self._data)) - write_dirs
        for write_dir in write_dirs:
            candidates.update(self._leaf_folders(write_dir, len(version.partition_by)))
        return [
            files.join(self._data, path)
            for path in sorted(candidates - set(version.folders))
        ]

    def remove_own_superseded_writes(self, kept_versions: int) -> None:
        """Delete this instance's writes that none of the last `kept_versions` versions reference."""
        oldest_retained = self._required_version().number - kept_versions + 1
        for write_dir in [
            d for d, version in self._own_writes.items() if version < oldest_retained
        ]:
            filesystem, path = files.resolve_hadoop_path(
                self.spark, files.join(self._data, write_dir)
            )
            filesystem.delete(path, True)
            del self._own_writes[write_dir]

    def replace(self, rows: DataFrame, source: str | None = None) -> WriteResult:
        """Overwrite the table with `rows`, unless its current version was built from `source`."""
        if self.is_built_from(source):
            current_df = self.read()
            return WriteResult(current_df, current_df.count())
        return self._publish(rows, self.current(), kept=[], source=source)

    def append(self, rows: DataFrame, source: str | None = None) -> WriteResult:
        return self.replace_partitions(rows, partitions=(), source=source)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[Sequence],
        source: str | None = None,
    ) -> WriteResult:
        """Overwrite the given partitions with `rows`, leaving all other files unchanged.

        Each partition is a sequence of date or numeric values, one per partition column.
        """
        version = self.current()
        if version is None:
            return self.replace(rows, source)
        if version.partition_by != self.partition_by:
            raise SchemaError(f"{self.path} is partitioned by {version.partition_by}")
        suffix_template = "".join(f"/{name}={{}}" for name in self.partition_by)
        replaced_suffixes = tuple(
            suffix_template.format(*values) for values in partitions
        )
        retained_dirs = [
            path for path in version.folders if not path.endswith(replaced_suffixes)
        ]
        conformed_df = rows.select(
            [
                F.col(f.name).cast(f.dataType)
                for f in StructType.fromJson(version.schema)
            ]
        )
        return self._publish(conformed_df, version, retained_dirs, source)

    def _required_version(self) -> TableVersion:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return version

    def _publish(
        self,
        rows: DataFrame,
        previous: TableVersion | None,
        kept: list[str],
        source: str | None,
    ) -> WriteResult:
        write_dir = f"write={uuid.uuid4().hex}"
        written_count = self._write(rows, files.join(self._data, write_dir))
        new_dirs = self._leaf_folders(write_dir, len(self.partition_by))
        written_df = self._read_folders(new_dirs, rows.schema)
        read_count = written_df.count()
        if read_count != written_count:
            raise RowCountError(
                f"{self.path}: wrote {written_count} rows but read back {read_count}"
            )

        number = previous.number + 1 if previous else 1
        version = TableVersion(
            number, rows.schema.jsonValue(), self.partition_by, kept + new_dirs, source
        )
        version_path = files.join(self._versions, f"{number:08d}.json")
        files.create_text(self.spark, version_path, json.dumps(asdict(version)))
        referenced_writes = {
            path.split("/")[0] for path in kept
        } & self._own_writes.keys()
        self._own_writes |= dict.fromkeys([write_dir, *referenced_writes], number)
        log.info(
            "Published %s, version %d, with %d rows written",
            self.path,
            number,
            read_count,
        )
        if self.spark.conf.get(VIEW_SETTING + self.name, None) == self.path:
            self.offer_as_view()
        return WriteResult(written_df, read_count)

    def _write(self, rows: DataFrame, path: str) -> int:
        if self._small_partitions:
            # Opening files dominates the cost, and AQE would coalesce the write into one task.
            num_tasks = self.spark.sparkContext.defaultParallelism
            rows = rows.repartition(num_tasks, *self.partition_by)
        elif self.partition_by:
            # Rebalance to write few files per partition while letting AQE split large partitions.
            rows = rows.hint("rebalance", *self.partition_by)
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        observed_df.write.partitionBy(*self.partition_by).parquet(path)
        return observation.get["rows"]

    def _leaf_folders(self, parent_dir: str, depth: int) -> list[str]:
        if depth == 0:
            return [parent_dir]
        names = files.list_names(self.spark, files.join(self._data, parent_dir))
        partition_dirs = [
            files.join(parent_dir, name) for name in sorted(names) if "=" in name
        ]
        return [
            leaf
            for child in partition_dirs
            for leaf in self._leaf_folders(child, depth - 1)
        ]

    def _read_folders(self, data_dirs: Sequence[str], schema: StructType) -> DataFrame:
        if not data_dirs:
            return empty_dataframe(self.spark, schema)
        read_schema = StructType(list(schema.fields)).add("write", "string")
        reader = self.spark.read.schema(read_schema).option("basePath", self._data)
        return reader.parquet(*(files.join(self._data, d) for d in data_dirs)).select(
            schema.names
        )


def list_published_tables(spark: SparkSession, base_dir: str) -> list[Table]:
    tables = [
        Table(spark, base_dir, name)
        for name in sorted(files.list_names(spark, base_dir))
    ]
    return [table for table in tables if table.exists()]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new path in the shared scratch directory."""
    return str(output_dir) if output_dir else new_scratch_path(spark, "output")


def save(
    rows: DataFrame,
    output_dir: str | None,
    name: str,
    partition_by: Sequence[str] = (),
    source: str | None = None,
    small_partitions: bool = False,
) -> DataFrame:
    """Overwrite table `name` with `rows` plus a load timestamp; return them read back without it."""
    spark = rows.sparkSession
    table = Table(
        spark,
        resolve_output_dir(spark, output_dir),
        name,
        partition_by,
        small_partitions,
    )
    return table.replace(rows.withColumn(LOADED_AT, load_time()), source).rows.drop(
        LOADED_AT
    )
