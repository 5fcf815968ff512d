"""Tests for the nightly batch and mart refreshes across multiple runs."""

import pytest

from doorstep import jobs
from doorstep.errors import DataQualityError
from doorstep.sources.tables import Table, list_published_tables
from doorstep.sources.warehouse import Warehouse
from tests.support import (
    feed_row,
    order,
    write_inputs,
)


def get_table_versions(spark, output_dir: str) -> dict[str, int]:
    return {
        table.name: table.current().number
        for table in list_published_tables(spark, output_dir)
    }


def test_nightly_run_fails_on_duplicate_primary_keys(spark, tmp_path, out):
    duplicate_users = [{"user_id": 7, "user_phone": ""}] * 2
    data_dir = write_inputs(
        tmp_path, deliveries_raw=[feed_row(1)], norm_users=duplicate_users
    )
    Table(spark, out, "norm_users").replace(Warehouse(spark, data_dir).users)
    with pytest.raises(DataQualityError, match="norm_users.*primary_key"):
        jobs.nightly_full_run(spark, data_dir, out)
