"""Tests for published tables, input files, shared scratch storage and JDBC databases."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from doorstep import jobs
from doorstep.errors import RowCountError, SchemaError, SetupError
from doorstep.sources import files, scratch
from doorstep.sources.database import (
    Database,
    create_embedded_database,
    get_session_database,
)
from doorstep.sources.feeds import read_feed
from doorstep.sources.tables import Table
from doorstep.sources.warehouse import Warehouse
from tests.support import (
    SimulatedFailure,
    make_dataframe,
    order,
    collect_sorted,
    new_session_with_settings,
    stopping_before_publishing,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 1, day) for day in (6, 7, 8))


def test_table_can_be_replaced_by_query_on_itself(spark, out):
    table = Table(spark, out, "numbers")
    original_df = table.replace(spark.range(3)).rows
    assert (
        table.replace(table.read().select((F.col("id") * 10).alias("id"))).row_count
        == 3
    )
    assert collect_sorted(table.read()) == [(0,), (10,), (20,)]
    assert collect_sorted(original_df) == [(0,), (1,), (2,)]


def test_failed_write_preserves_existing_rows(spark, out):
    table = Table(spark, out, "numbers")
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).where(1 / (F.col("id") - 99) != 0))
    with stopping_before_publishing("numbers"), pytest.raises(SimulatedFailure):
        table.replace(spark.range(5))
    assert collect_sorted(table.read()) == [(0,)]


def test_row_count_mismatch_prevents_publishing(spark, out):
    table = Table(spark, out, "numbers")
    original_write = Table._write
    with patch.object(Table, "_write", lambda *args: original_write(*args) + 1):
        with pytest.raises(RowCountError):
            table.replace(spark.range(3))
    assert not table.exists()


@pytest.mark.parametrize("small_partitions", [False, True])
def test_replace_partitions_preserves_files_of_other_partitions(
    spark, out, small_partitions
):
    table = Table(spark, out, "days", ["day"], small_partitions)
    table.replace(
        make_dataframe(
            spark, [(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)], "day date, n long"
        )
    )
    files_before = set(table.read().inputFiles())

    tuesday_df = make_dataframe(spark, [(TUESDAY, 20)], "day date, n int")
    with pytest.raises(SchemaError):
        Table(spark, out, "days").append(tuesday_df)
    table.replace_partitions(tuesday_df, [[TUESDAY], [WEDNESDAY]])
    assert collect_sorted(Table(spark, out, "days").read()) == [
        (MONDAY, 1),
        (TUESDAY, 20),
    ]
    (retained_file,) = files_before & set(table.read().inputFiles())
    assert f"day={MONDAY}" in retained_file
    assert [Path(p).name for p in table.unused_folders()] == [
        f"day={TUESDAY}",
        f"day={WEDNESDAY}",
    ]


def test_unused_folders_lists_folders_not_in_current_version(spark, out):
    table = Table(spark, out, "numbers")
    stale_files = table.replace(spark.range(1)).rows.inputFiles()
    table.replace(spark.range(2))
    table.append(spark.range(3))
    (unused_folder,) = table.unused_folders()
    assert all(unused_folder in path for path in stale_files)
    assert table.read().count() == 5


def test_writer_removes_only_its_own_superseded_writes(spark, out):
    previous_run_file = (
        Table(spark, out, "numbers").replace(spark.range(1)).rows.inputFiles()[0]
    )
    table = Table(spark, out, "numbers")
    for size in range(1, 5):
        table.replace(spark.range(size))
        table.remove_own_superseded_writes(kept_versions=2)
    table.append(spark.range(1))
    table.remove_own_superseded_writes(kept_versions=1)
    (unused_folder,) = table.unused_folders()
    assert unused_folder in previous_run_file and table.read().count() == 5


def test_version_file_cannot_be_overwritten(spark, out):
    files.create_text(spark, f"{out}/1.json", "первый")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{out}/1.json", "второй")
    assert files.read_text(spark, f"{out}/1.json") == "первый"


def test_read_feed_raises_on_missing_path_or_column(spark, awkward_data, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_feed(spark, str(tmp_path))
    incomplete_df = read_feed(spark, awkward_data).drop("paid_at")
    incomplete_df.write.parquet(str(tmp_path / "deliveries_raw.parquet"))
    with pytest.raises(SchemaError, match="paid_at"):
        read_feed(spark, str(tmp_path))


def test_missing_warehouse_column_raises_instead_of_reading_nulls(
    spark, awkward_data, tmp_path
):
    incomplete_df = Warehouse(spark, awkward_data).orders.drop("paid_at")
    incomplete_df.write.parquet(str(tmp_path / "norm_orders.parquet"))
    with pytest.raises(SchemaError, match="paid_at"):
        jobs.order_funnel(spark, str(tmp_path))


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )
    with scratch.temporary_copy(spark.range(3), spark) as temp_df:
        path = Path(temp_df.inputFiles()[0].removeprefix("file:"))
        assert path.exists() and path.is_relative_to(checkpoint_dir)
    assert not path.exists()


def test_embedded_database_is_rejected_on_cluster(spark):
    with patch.object(spark.sparkContext, "master", "yarn"), pytest.raises(SetupError):
        get_session_database(spark)


def test_database_is_configured_from_session_settings(spark):
    # The URL and password are dummy test values.
    jdbc_options = {
        "url": "jdbc:postgresql://db.invalid/shop",
        "password": "made-up",
        "connections": "3",
    }
    settings = {
        f"spark.doorstep.jdbc.{name}": value for name, value in jdbc_options.items()
    }
    database = get_session_database(new_session_with_settings(spark, settings))
    assert database == Database(
        jdbc_options["url"], {"password": "made-up"}, connections=3
    )
    assert "made-up" not in repr(database)


def test_database_replace_preserves_column_types(spark):
    database = create_embedded_database(spark)
    database.replace(
        spark.sql("SELECT 1 AS id, CAST(1 AS DECIMAL(15, 2)) AS amount"), "mart"
    )
    database.replace(
        spark.sql("SELECT 2 AS id, CAST(2.5 AS DECIMAL(2, 1)) AS amount"), "mart"
    )
    stored_df = database.read(spark, "mart", split_by="id")
    assert dict(stored_df.dtypes)["amount"] == "decimal(15,2)"
    assert collect_sorted(stored_df) == [(2, 2.5)]


def test_database_load_retries_when_rows_are_duplicated(spark):
    database = create_embedded_database(spark)
    with patch.object(Database, "count", side_effect=[6, 3]):
        assert database.replace(spark.range(3), "numbers") == 3
    with patch.object(Database, "count", return_value=6), pytest.raises(RowCountError):
        database.replace(spark.range(3), "numbers")
