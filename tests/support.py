"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType
from pyspark.sql.pandas.types import to_arrow_schema

from doorstep import schemas
from doorstep.definitions import load_sql_definition
from doorstep.sources import files
from doorstep.sources.tables import Table

INPUT_SCHEMAS = {
    "deliveries_raw": schemas.FEED_SCHEMA,
    "deliveries_drop": schemas.EXPORT_SCHEMA,
    "deliveries_text": schemas.TEXT_FEED_SCHEMA,
    **{entity.table_name: entity.schema for entity in schemas.ENTITIES},
}

# Surrogate key values are arbitrary, so they are only checked to be unique and non-null.
SURROGATE_KEYS = {"order_item_id", "delivery_id"}

# Disable auto-broadcast joins and partition coalescing to mimic large datasets, and use a session
# time zone that observes daylight saving time.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/New_York",
}


class SimulatedFailure(Exception):
    """Raised to simulate a job failing partway through."""


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def write_file(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows as Parquet. Missing columns are null; timestamps and decimals may be strings."""
    schema = INPUT_SCHEMAS[table_name]

    def cast_value(name: str, value):
        data_type = schema[name].dataType
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(value)
        return (
            at(value) if isinstance(value, str) and data_type == schemas.TIME else value
        )

    records = [
        {name: cast_value(name, value) for name, value in row.items()} for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `data_dir`; unspecified tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        write_file(
            data_dir / f"{table_name}.parquet" / "first.parquet",
            table_name,
            tables.pop(table_name, []),
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def order(
    order_id: int, created_at: str | datetime = "2025-01-10 12:00", **values
) -> dict:
    """Build an order row with defaults for all required fields."""
    defaults = {"user_id": 1, "store_id": 1, "address_text": "Москва, ул. Новая, д. 1"}
    return {"order_id": order_id, "created_at": created_at, **defaults, **values}


def line(order_id: int, item_id: int, **values) -> dict:
    defaults = {
        "order_item_id": order_id * 10_000 + item_id,
        "item_quantity": 1,
        "item_price": "10",
    }
    return {"order_id": order_id, "item_id": item_id, **defaults, **values}


def feed_row(order_id: int, item_id: int = 1, **values) -> dict:
    """Build a feed row that passes all validation rules. The phone numbers are synthetic."""
    defaults = {
        "user_phone": "+70000000001",
        "payment_type": "Сразу",
        "item_title": f"Товар {item_id}",
        "item_quantity": 1,
        "item_price": "10",
        "driver_id": 1,
        "driver_phone": "+70000000002",
        "store_address": "Казань, ул. Складская, д. 2",
    }
    return order(order_id, item_id=item_id) | defaults | values


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a multi-partition DataFrame from tuples and a DDL schema string."""
    schema = DataType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).repartition(3)


def read_published(
    spark: SparkSession, output_dir: Path | str, table_name: str
) -> DataFrame:
    return Table(spark, str(output_dir), table_name).read()


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table_name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table_name)
    return connection.sql(sql)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first. Floats may differ slightly, so they are compared last."""

    def sort_key(row):
        exact_key = [
            (0,) if v is None else (1,) if isinstance(v, float) else (2, v) for v in row
        ]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(values_match, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def assert_matches_definition(df: DataFrame, name: str, data_dir: str) -> None:
    expected = run_sql(data_dir, load_sql_definition(name))
    assert df.columns == expected.columns
    actual = collect_sorted(df)
    column_offset = 1 if df.columns[0] in SURROGATE_KEYS else 0
    if column_offset:
        assert len({row[0] for row in actual} - {None}) == len(actual)
    assert_same_rows(
        (r[column_offset:] for r in actual),
        (r[column_offset:] for r in expected.fetchall()),
    )


def new_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same SparkContext with its own settings and temporary views."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@contextmanager
def stopping_before_publishing(table_name: str):
    """Simulate a failure between writing the table's data files and committing its new version."""
    create_text = files.create_text

    def create_text_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if f"/{table_name}/versions/" in path:
            raise SimulatedFailure(table_name)
        create_text(spark, path, text)

    with patch.object(files, "create_text", create_text_or_fail):
        yield


@contextmanager
def started_ahead(request, work: Callable):
    """Run `work(**params)` in a thread pool for each selected test that uses the calling fixture.

    Small jobs spend most of their time in query planning, so running them concurrently is much
    faster. Yields a function that returns the result for a test's parameters.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    cases = dict.fromkeys(
        frozenset(item.callspec.params.items()) for item in test_items
    )
    futures = {case: pool.submit(work, **dict(case)) for case in cases}
    try:
        yield lambda **params: futures[frozenset(params.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)
