"""Read and write the seven normalised tables.

Orders, order lines and delivery history are partitioned by order creation date, so that a merge,
refresh or purge reads and rewrites only the affected partitions. Partitions are monthly, or daily
if `spark.doorstep.folderPeriod` is set to "day" when the warehouse is first written.

Orphan rows, which had no matching order at write time, go to an extra partition that is always read.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.errors import SetupError
from doorstep.functions.times import is_date_in, period_start
from doorstep.schemas import Entity
from doorstep.sources.feeds import input_path, read_with_schema
from doorstep.sources.tables import (
    Table,
    WriteResult,
    empty_dataframe,
    resolve_output_dir,
)

PERIOD_SETTING = "spark.doorstep.folderPeriod"
PERIOD_COLUMNS = {"day": "day_start", "month": "month_start"}
DATE_PARTITIONED_ENTITIES = (
    schemas.ORDERS,
    schemas.ORDER_ITEMS,
    schemas.DELIVERY_HISTORY,
)
ORPHAN_PARTITION_DATE = date.max


class Warehouse:
    """The normalised tables in `data_dir`, stored as plain Parquet or published by an earlier job.

    If `data_dir` is None, all seven tables are empty.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None):
        self.spark = spark
        self.data_dir = data_dir
        self._inputs: dict[Entity, DataFrame] = {}

    def read(self, entity: Entity) -> DataFrame:
        return self._stored(entity).drop(*PERIOD_COLUMNS.values())

    def read_days(self, entity: Entity, days: Collection[date]) -> DataFrame:
        """Read the partitions covering orders created on `days`. May include other rows."""
        return self._pruned(
            entity,
            lambda start, period: is_date_in(start, _period_starts(period, days)),
        )

    def read_since(self, entity: Entity, day: date) -> DataFrame:
        """Read the partitions covering orders created on or after `day`. May include other rows."""
        return self._pruned(
            entity, lambda start, period: start >= _period_starts(period, [day])[0]
        )

    @property
    def users(self) -> DataFrame:
        return self.read(schemas.USERS)

    @property
    def stores(self) -> DataFrame:
        return self.read(schemas.STORES)

    @property
    def items(self) -> DataFrame:
        return self.read(schemas.ITEMS)

    @property
    def drivers(self) -> DataFrame:
        return self.read(schemas.DRIVERS)

    @property
    def orders(self) -> DataFrame:
        return self.read(schemas.ORDERS)

    @property
    def lines(self) -> DataFrame:
        return self.read(schemas.ORDER_ITEMS)

    @property
    def history(self) -> DataFrame:
        return self.read(schemas.DELIVERY_HISTORY)

    def _stored(self, entity: Entity) -> DataFrame:
        if self.data_dir is None:
            return empty_dataframe(self.spark, entity.schema)
        table = Table(self.spark, self.data_dir, entity.table_name)
        if table.exists():
            return table.read()
        if entity not in self._inputs:
            path = input_path(self.data_dir, entity.table_name)
            self._inputs[entity] = read_with_schema(self.spark, path, entity.schema)
        return self._inputs[entity]

    def _pruned(
        self, entity: Entity, predicate: Callable[[Column, str], Column]
    ) -> DataFrame:
        df = self._stored(entity)
        for period, name in PERIOD_COLUMNS.items():
            if name in df.columns:
                return df.where(
                    predicate(F.col(name), period)
                    | (F.col(name) == ORPHAN_PARTITION_DATE)
                ).drop(name)
        return df


class WritableWarehouse(Warehouse):
    """A copy-on-write warehouse initialised from `data_dir`, which is never modified.

    Tables are written to `output_dir`, and each is read from there after its first write.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None, output_dir: str | None
    ):
        super().__init__(spark, data_dir)
        self.output_dir = resolve_output_dir(spark, output_dir)
        partition_cols = self._layout(schemas.ORDERS)
        existing_periods = [
            period
            for period, name in PERIOD_COLUMNS.items()
            if [name] == partition_cols
        ]
        self._period = (
            existing_periods[0]
            if existing_periods
            else spark.conf.get(PERIOD_SETTING, "month")
        )
        if self._period not in PERIOD_COLUMNS:
            raise SetupError(
                f"{PERIOD_SETTING} is 'day' or 'month', not {self._period}"
            )
        self._partition = PERIOD_COLUMNS[self._period]

    def table(self, entity: Entity) -> Table:
        partition_cols = (
            [self._partition] if entity in DATE_PARTITIONED_ENTITIES else []
        )
        return Table(self.spark, self.output_dir, entity.table_name, partition_cols)

    def has_periods(self, entity: Entity) -> bool:
        return self._layout(entity) == [self._partition]

    def rewrite(
        self,
        entity: Entity,
        transform: Callable[[DataFrame], DataFrame],
        days: Collection[date] | None = None,
        source: str | None = None,
        drop_earlier: bool = False,
    ) -> WriteResult:
        """Rewrite the stored rows with `transform` and return the full updated table.

        If `days` is given, only the partitions for those order dates and the orphan partition are
        rewritten. With `drop_earlier`, earlier partitions are dropped without being read. An
        unpartitioned table is rewritten in full, and partitioned by date where applicable.
        """
        table = self.table(entity)
        if not table.is_built_from(source):
            if days is None or not self.has_periods(entity):
                df = self._in_periods(entity, transform(self.read(entity)))
                return self._as_declared(table.replace(df, source))
            df = self._in_periods(entity, transform(self.read_days(entity, days)), days)
            partitions = [
                [str(start)]
                for start in (
                    *_period_starts(self._period, days),
                    ORPHAN_PARTITION_DATE,
                )
            ]
            earlier_partitions = [
                values for values in table.partitions() if values < partitions[0]
            ]
            table.replace_partitions(
                df,
                partitions + earlier_partitions if drop_earlier else partitions,
                source,
            )
        df = self.read(entity)
        return WriteResult(df, df.count())

    def append(self, entity: Entity, df: DataFrame) -> WriteResult:
        """Append to an existing output table using its partitioning; return only the new rows."""
        if self.has_periods(entity):
            return self._as_declared(
                self.table(entity).append(self._in_periods(entity, df))
            )
        return Table(self.spark, self.output_dir, entity.table_name).append(df)

    def _stored(self, entity: Entity) -> DataFrame:
        table = self.table(entity)
        return table.read() if table.exists() else super()._stored(entity)

    def _layout(self, entity: Entity) -> list[str] | None:
        version = Table(self.spark, self.output_dir, entity.table_name).current()
        return version and version.partition_by

    def _in_periods(
        self, entity: Entity, df: DataFrame, days: Collection[date] | None = None
    ) -> DataFrame:
        period_col = period_start(self._period, "created_at").alias(self._partition)
        if entity not in DATE_PARTITIONED_ENTITIES:
            return df
        if entity is schemas.ORDERS:
            return df.select("*", period_col)
        orders = self.orders if days is None else self.read_days(schemas.ORDERS, days)
        joined_df = df.join(orders.select("order_id", period_col), "order_id", "left")
        partition_col = F.coalesce(self._partition, F.lit(ORPHAN_PARTITION_DATE)).alias(
            self._partition
        )
        return joined_df.select(*entity.schema.names, partition_col)

    def _as_declared(self, result: WriteResult) -> WriteResult:
        return WriteResult(result.rows.drop(self._partition), result.row_count)


def _period_starts(period: str, days: Collection[date]) -> list[date]:
    return sorted({day if period == "day" else day.replace(day=1) for day in days})
