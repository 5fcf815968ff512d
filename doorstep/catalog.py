"""The tables, marts and monthly views of a folder under their names, for analysts' own SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from doorstep.marts.views import (
    orders_monthly,
    product_sales_monthly,
    top_products_monthly,
)
from doorstep.sources import files
from doorstep.sources.tables import list_published_tables

MONTHLY_VIEWS = (orders_monthly, product_sales_monthly, top_products_monthly)


def register_tables(
    spark: SparkSession,
    data_dir: str,
    wanted: Callable[[str], bool] = lambda name: True,
) -> None:
    """Offer each `wanted` published table and `<name>.parquet` as a temporary view."""
    for entry in files.list_names(spark, data_dir):
        name = entry.removesuffix(".parquet")
        if name != entry and wanted(name):
            spark.read.parquet(files.join(data_dir, entry)).createOrReplaceTempView(
                f"`{name}`"
            )
    for table in list_published_tables(spark, data_dir):
        if wanted(table.name):
            table.offer_as_view()


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL over the folder's tables and the monthly views.

    Opening a table lists its files and a view may have to build its mart, so only those whose
    names occur in the statement are offered.
    """

    def is_named(name: str) -> bool:
        return name.lower() in statement.lower()

    register_tables(spark, data_dir, is_named)
    for view in MONTHLY_VIEWS:
        if is_named(view.__name__):
            view(spark, data_dir)
    return spark.sql(statement)
