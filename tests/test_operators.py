"""Tests comparing the generic operators with plain Python implementations on skewed data."""

from collections import Counter
from datetime import timedelta
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from doorstep.functions.rows import digest
from doorstep.operators.combine import (
    FORCE_SKEW_JOIN_SETTING,
    broadcast_if_small,
    join_skewed,
)
from doorstep.operators.intervals import fill_missing_dates, merge_intervals
from doorstep.operators.keys import with_surrogate_key
from doorstep.operators.merge import replace_groups, upsert
from doorstep.operators.ordered import (
    with_running_totals,
    collapse_runs,
    with_previous_row,
)
from doorstep.operators.winners import max_row_per_key, min_row_per_key
from tests.support import (
    at,
    make_dataframe,
    sort_rows,
    collect_sorted,
    new_session_with_settings,
)

ROW_SCHEMA = "key string, position long, value long"


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[tuple]]:
    """Return sorted rows per key, including a null key and a single-row group."""
    rng = Random(7)
    sizes = {"hot": 300, None: 40, "small": 5, "lone": 1}
    return {
        key: [
            (key, position, rng.choice([-2, 3, 3, 3, 3, 8]))
            for position in sorted(rng.sample(range(-500, 500), size))
        ]
        for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def table(cluster, groups):
    return make_dataframe(
        cluster, [row for rows in groups.values() for row in rows], ROW_SCHEMA
    )


@pytest.mark.parametrize("slice_width", [None, 1, 70])
def test_running_totals(table, groups, slice_width):
    slice_by = slice_width and F.floor(F.col("position") / slice_width)
    result_df = with_running_totals(
        table, ["key"], ["position"], {"sum": F.col("value")}, slice_by
    )
    expected = []
    for rows in groups.values():
        sums = list(accumulate(value for *_, value in rows))
        expected += [
            (*row, running_total, sums[-1]) for row, running_total in zip(rows, sums)
        ]
    assert collect_sorted(result_df) == sort_rows(expected)


def test_with_previous_row(table, groups):
    result_df = with_previous_row(table, ["key"], ["position"], ["position"])
    expected = [
        (*row, previous_row and previous_row[1])
        for rows in groups.values()
        for previous_row, row in zip([None, *rows], rows)
    ]
    flattened_df = result_df.withColumn("previous", F.col("previous.position"))
    assert collect_sorted(flattened_df) == sort_rows(expected)


@pytest.mark.parametrize("slice_width", [1, 9, 5000])
def test_collapse_runs_merges_across_slice_boundaries(table, groups, slice_width):
    result_df = collapse_runs(
        table, ["key"], "position", "value", F.floor(F.col("position") / slice_width)
    )
    expected = []
    for rows in groups.values():
        starts = [next(run) for _, run in groupby(rows, key=lambda row: row[2])]
        for run_number, (start, next_start) in enumerate(
            zip(starts, [*starts[1:], None]), 1
        ):
            expected.append((*start, run_number, next_start and next_start[1]))
    assert collect_sorted(
        result_df.withColumn("next_run", F.col("next_run.position"))
    ) == sort_rows(expected)


@pytest.mark.parametrize("gap", [timedelta(0), timedelta(minutes=30)])
def test_merge_intervals(cluster, gap):
    rng = Random(3)
    starts = [
        at("2025-03-08") + timedelta(minutes=10 * rng.randrange(600)) for _ in range(90)
    ]
    intervals = [
        (s, s + timedelta(minutes=rng.choice([0, 10, 10, 20, 200]))) for s in starts
    ]
    expected = []
    for start, end in sorted(intervals):
        if expected and start <= expected[-1][2] + gap:
            _, merged_start, merged_end, count = expected.pop()
            expected.append((1, merged_start, max(merged_end, end), count + 1))
        else:
            expected.append((1, start, end, 1))

    schema = "key long, start timestamp_ntz, end timestamp_ntz, n long"
    df = make_dataframe(cluster, [(1, *interval, 1) for interval in intervals], schema)
    assert (
        collect_sorted(merge_intervals(df, ["key"], "start", "end", gap, ["n"]))
        == expected
    )


def test_fill_missing_dates_zero_fills_through_end_date(cluster):
    def day(offset: int):
        return at("2024-12-30").date() + timedelta(days=offset)

    daily_df = make_dataframe(
        cluster,
        [(1, day(0), 5), (1, day(3), 7), (2, day(4), 1)],
        "k int, d date, n int",
    )
    assert collect_sorted(
        fill_missing_dates(daily_df, ["k"], "d", until=F.lit(day(4)))
    ) == [
        *((1, day(offset), count) for offset, count in enumerate([5, 0, 0, 7, 0])),
        (2, day(4), 1),
    ]


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark, cluster):
    def collect_keyed_rows(session, num_partitions):
        df = session.range(0, 20_000, numPartitions=num_partitions)
        return collect_sorted(with_surrogate_key(df, "key", ["id"], above=500))

    actual = collect_keyed_rows(spark, 1)
    assert actual == collect_keyed_rows(cluster, 7)
    assert len({key for key, _ in actual}) == 20_000
    assert actual[0][0] > 500


def test_min_and_max_row_per_key_rank_nulls_last(cluster):
    df = make_dataframe(
        cluster,
        [("a", None, 9), ("a", 1, None), ("a", 1, 5), ("a", 2, None)],
        ROW_SCHEMA,
    )
    assert collect_sorted(max_row_per_key(df, ["key"], ["position", "value"])) == [
        ("a", 2, None)
    ]
    assert collect_sorted(min_row_per_key(df, ["key"], ["position", "value"])) == [
        ("a", 1, 5)
    ]


def test_upsert_overwrites_only_specified_columns_even_with_null(cluster):
    target_df = make_dataframe(cluster, [("kept", 1, 1), ("known", 2, 2)], ROW_SCHEMA)
    source_df = make_dataframe(cluster, [("known", 8, None), ("new", 9, 9)], ROW_SCHEMA)
    merged_df = upsert(target_df, source_df, "key", updated=["value"])
    assert collect_sorted(merged_df) == [
        ("kept", 1, 1),
        ("known", 2, None),
        ("new", 9, 9),
    ]


def test_replace_groups_replaces_all_target_rows_for_matched_keys(cluster):
    target_df = make_dataframe(
        cluster, [("kept", 1, 1), ("known", 2, 2), ("known", 3, 3)], ROW_SCHEMA
    )
    source_df = make_dataframe(cluster, [("known", 8, 8)], ROW_SCHEMA)
    assert collect_sorted(replace_groups(target_df, source_df, "key")) == [
        ("kept", 1, 1),
        ("known", 8, 8),
    ]


@pytest.fixture
def hot_rows(spark):
    """Return a DataFrame where a third of the rows share a key, with lowered AQE skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    session = new_session_with_settings(spark, settings)
    session.conf.unset(FORCE_SKEW_JOIN_SETTING)
    df = session.range(0, 60_000, numPartitions=6)
    return df.withColumn("key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")))


def test_join_skewed_splits_hot_key_when_followed_by_group_by(hot_rows, capsys):
    joined_df = join_skewed(hot_rows, hot_rows.select(F.col("id").alias("key")), "key")
    # Skew is measured in compressed bytes, so the id column must be shuffled too.
    counts_df = joined_df.groupBy("key").agg(F.count("*").alias("count"), F.max("id"))
    assert Counter(row["count"] for row in counts_df.collect()) == {
        20_000: 1,
        1: 40_000,
    }
    counts_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_join_skewed_respects_explicitly_disabled_force_setting(hot_rows):
    hot_rows.sparkSession.conf.set(FORCE_SKEW_JOIN_SETTING, "false")
    join_skewed(hot_rows, hot_rows.groupBy("key").count(), "key")
    assert hot_rows.sparkSession.conf.get(FORCE_SKEW_JOIN_SETTING) == "false"


def test_join_skewed_splits_hot_key_when_joined_to_own_aggregate(hot_rows, capsys):
    joined_df = join_skewed(hot_rows, hot_rows.groupBy("key").count(), "key")
    assert Counter(row["count"] for row in joined_df.collect()) == {
        20_000: 20_000,
        1: 40_000,
    }
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("size, join", [(5, "BroadcastHashJoin"), (6, "SortMergeJoin")])
def test_broadcast_if_small_respects_row_limit(spark, capsys, size, join):
    spark.range(2).join(
        broadcast_if_small(spark.range(size), most_broadcast_rows=5), "id"
    ).explain()
    plan = capsys.readouterr().out
    assert join in plan and "BuildLeft" not in plan


@pytest.mark.parametrize(
    "length, join", [(5, "BroadcastHashJoin"), (6, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_text_byte_limit(spark, capsys, length, join):
    text_df = spark.range(2).withColumn("text", F.lit("я" * length))
    spark.range(2).join(broadcast_if_small(text_df, most_text_bytes=20), "id").explain()
    assert join in capsys.readouterr().out


def test_digest_distinguishes_nulls_empty_strings_and_shifted_values(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("ab", "c"),
        ("a", "bc"),
    ]
    digests = collect_sorted(
        make_dataframe(spark, rows * 2, "x string, y string").select(digest(["x", "y"]))
    )
    assert len(set(digests)) == len(rows)
