"""Tests that data quality checks detect violations, write reports and fail in strict mode."""

import pytest

from doorstep import jobs
from doorstep.errors import DataQualityError
from doorstep.sources.feeds import read_feed
from tests.support import (
    feed_row,
    sort_rows,
    order,
    read_published,
    collect_sorted,
    write_inputs,
)


def test_strict_feed_rules_fail_after_writing_the_report(spark, tmp_path, out):
    valid_dir = write_inputs(tmp_path / "sound", deliveries_raw=[feed_row(1)])
    assert (
        collect_sorted(jobs.check_feed_rules(spark, valid_dir, strict=True), "passed")
        == [(True,)] * 22
    )

    invalid_dir = write_inputs(
        tmp_path / "broken", deliveries_raw=[feed_row(1, item_quantity=0)]
    )
    with pytest.raises(DataQualityError, match="item_quantity"):
        jobs.check_feed_rules(spark, invalid_dir, out, strict=True)
    assert (
        read_published(spark, out, "feed_rule_report").where("NOT passed").count() == 1
    )


def test_quarantine_routes_each_row_once_without_splitting_orders(
    spark, awkward_data, out
):
    jobs.quarantine_bad_orders(spark, awkward_data, out)
    valid_rows = collect_sorted(read_published(spark, out, "screened_feed"))
    quarantined_rows = collect_sorted(
        read_published(spark, out, "screened_feed_quarantine")
    )
    assert all(row[-1] for row in quarantined_rows)
    feed_rows = collect_sorted(read_feed(spark, awkward_data))
    assert sort_rows(valid_rows + [row[:-1] for row in quarantined_rows]) == feed_rows
    assert not {row[0] for row in valid_rows} & {row[0] for row in quarantined_rows}
