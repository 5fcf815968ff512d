"""Read and overwrite relational database tables over JDBC."""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
from collections.abc import Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from doorstep.errors import RowCountError, SetupError
from doorstep.sources.scratch import is_local_mode

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.doorstep.jdbc."


@dataclass(frozen=True)
class Database:
    """A JDBC connection. `options`, such as user and password, are passed to Spark's JDBC source.

    `connections` limits the number of tasks that access the database concurrently.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000
    load_attempts: int = 3

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a query down to the database and return the result."""
        return self._reader(spark).option("query", sql).load()

    def count(self, spark: SparkSession, table: str) -> int:
        return self.query(
            spark, f'SELECT COUNT(*) AS "row_count" FROM {table}'
        ).first()[0]

    def read(self, spark: SparkSession, table: str, split_by: str) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on the ID column `split_by`."""
        bounds_sql = f'SELECT MIN("{split_by}") AS "low", MAX("{split_by}") AS "high" FROM {table}'
        lower_bound, upper_bound = self.query(spark, bounds_sql).first()
        reader = self._reader(spark).option("dbtable", table)
        if lower_bound is None:
            return reader.load()
        return reader.options(
            partitionColumn=split_by,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
        ).load()

    def replace(self, df: DataFrame, table: str) -> int:
        """Truncate and reload the table, preserving its types, keys and views; create it if absent.

        Each task commits independently, so one that fails just after its commit inserts duplicate
        rows when Spark retries it. A row count check after the write detects this, and the load is
        retried. `df` is evaluated more than once and should be cheap to read.
        """
        expected = df.count()
        writer = (
            df.write.format("jdbc")
            .mode("overwrite")
            .options(
                truncate=True, batchsize=self.batch_rows, numPartitions=self.connections
            )
            .options(url=self.url, dbtable=table, **self.options)
        )
        for _ in range(self.load_attempts):
            writer.save()
            actual = self.count(df.sparkSession, table)
            if actual == expected:
                return actual
            log.warning("%s holds %d rows instead of %d", table, actual, expected)
        raise RowCountError(f"{table}: wrote {expected} rows but read back {actual}")

    def append(self, df: DataFrame, table: str) -> None:
        (
            df.write.format("jdbc")
            .mode("append")
            .options(batchsize=self.batch_rows, numPartitions=self.connections)
            .options(url=self.url, dbtable=table, **self.options)
            .save()
        )

    def column_type(self, spark_type: str, max_length: int | None = None) -> str:
        """Map a Spark type to its PostgreSQL or Derby SQL type."""
        is_derby = self.url.startswith("jdbc:derby:")
        if max_length:
            # Derby measures length in UTF-16 code units, and one character can take two.
            return f"VARCHAR({max_length * (2 if is_derby else 1)})"
        text_type = "CLOB" if is_derby else "TEXT"
        type_map = {
            "string": text_type,
            "timestamp_ntz": "TIMESTAMP",
            "double": "DOUBLE PRECISION",
        }
        return type_map.get(spark_type, spark_type)

    def create(
        self, spark: SparkSession, schema: str, name: str, clauses: Sequence[str]
    ) -> None:
        """Create the schema and table if absent. `clauses` define the columns and constraints."""
        with self._connection(spark) as connection:
            catalog = connection.getMetaData()
            fold_case = str.upper if catalog.storesUpperCaseIdentifiers() else str.lower
            statement = connection.createStatement()
            if not catalog.getSchemas(None, fold_case(schema)).next():
                statement.execute(f"CREATE SCHEMA {schema}")
            if not catalog.getTables(
                None, fold_case(schema), fold_case(name), None
            ).next():
                statement.execute(
                    f"CREATE TABLE {schema}.{name} ({', '.join(clauses)})"
                )

    def execute(self, spark: SparkSession, statements: Sequence[str]) -> None:
        """Execute the statements in a single transaction."""
        with self._connection(spark) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    @contextmanager
    def _connection(self, spark: SparkSession):
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return (
            spark.read.format("jdbc")
            .options(preferTimestampNTZ=True, fetchsize=self.batch_rows)
            .options(url=self.url, **self.options)
        )


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured in the session, or None if no URL is set.

    `spark.doorstep.jdbc.url` sets the JDBC URL and `spark.doorstep.jdbc.connections` the connection
    limit. Every other setting with that prefix, such as `user`, is passed as a JDBC option.
    """
    options = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    if "url" not in options:
        return None
    url = options.pop("url")
    connections = int(options.pop("connections", Database.connections))
    return Database(url, options, connections)


def get_session_database(spark: SparkSession) -> Database:
    return get_configured_database(spark) or create_embedded_database(spark)


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an empty in-process Derby database for trying out jobs in local mode.

    It opens no port, so executors in other processes cannot connect to it. It is deleted on exit.
    """
    if not is_local_mode(spark):
        raise SetupError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="doorstep-database-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent("derby.stream.error.file", f"{temp_dir}/derby.log")
    return Database(f"jdbc:derby:{temp_dir}/data;create=true", connections=2)
