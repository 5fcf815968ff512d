"""Readers for the three input feed formats, each with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from doorstep.errors import SchemaError
from doorstep.schemas import EXPORT_SCHEMA, FEED_SCHEMA, TEXT_FEED_SCHEMA
from doorstep.sources import files
from doorstep.sources.tables import Table

FEED = "deliveries_raw"
EXPORTED_FEED = "deliveries_drop"
TEXT_FEED = "deliveries_text"


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return files.join(data_dir, f"{name}.parquet")


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with `schema`, failing on a missing column instead of reading it as null."""
    actual_columns = {name.lower() for name in spark.read.parquet(path).columns}
    missing_columns = [name for name in schema.names if name not in actual_columns]
    if missing_columns:
        raise SchemaError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return spark.read.schema(schema).parquet(path).select(schema.names)


def read_feed(
    spark: SparkSession, data_dir: str, feed_path: str | None = None
) -> DataFrame:
    """Read the feed from `feed_path` (Parquet or a table such as staging), else from `data_dir`."""
    if feed_path and Table.at(spark, feed_path).exists():
        return Table.at(spark, feed_path).read().select(FEED_SCHEMA.names)
    return read_with_schema(spark, feed_path or input_path(data_dir, FEED), FEED_SCHEMA)


def read_exported_feed(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    return read_with_schema(
        spark, path or input_path(data_dir, EXPORTED_FEED), EXPORT_SCHEMA
    )


def read_text_feed(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    return read_with_schema(
        spark, path or input_path(data_dir, TEXT_FEED), TEXT_FEED_SCHEMA
    )
