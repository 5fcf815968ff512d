"""Streaming results match batch results regardless of arrival order or interruptions."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from doorstep import jobs
from doorstep.errors import SetupError
from doorstep.sources.tables import Table
from doorstep.streaming.runner import STATE_SETTINGS, StreamOptions
from tests.awkward_data import EdgeCaseGenerator
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_matches_definition,
    at,
    feed_row,
    order,
    collect_sorted,
    new_session_with_settings,
    started_ahead,
    stopping_before_publishing,
    write_file,
    write_inputs,
)

STREAMED_TABLES = {
    "stream_feed_to_staging": ["deliveries_raw"],
    "stream_dedup_feed": ["deliveries_raw"],
    "stream_upsert_orders": ["deliveries_raw"],
    "stream_orders_daily": ["deliveries_raw"],
    "stream_service_error_alerts": ["deliveries_raw"],
    "stream_category_sales": ["norm_order_items"],
    "stream_customer_sessions": ["norm_orders"],
    "stream_dispatch_delays": ["norm_orders", "norm_delivery_history"],
}


def write_stream_input(
    data_dir: str, table: str, file_stem: str, rows: list[dict]
) -> Path:
    path = Path(data_dir) / f"{table}.parquet" / f"{file_stem}.parquet"
    write_file(path, table, rows)
    return path


def simulate_crash_before_commit(out: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after writing the output."""
    commit_dirs = list(out.rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commit_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted_run(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_with_restart(job: str) -> None:
        tables = EdgeCaseGenerator(2).tables()
        stream_inputs = {name: tables.pop(name) for name in STREAMED_TABLES[job]}
        for rows in stream_inputs.values():
            Random(0).shuffle(rows)
        data_dir = write_inputs(root / job, **tables)
        out = root / job / "out"
        session = new_session_with_settings(spark, CLUSTER_LIKE_SETTINGS)

        def ingest_chunks(*chunk_ids: int, files_per_batch: int):
            for name, rows in stream_inputs.items():
                for chunk_id in chunk_ids:
                    write_stream_input(
                        data_dir, name, f"third{chunk_id}", rows[chunk_id::3]
                    )
            return getattr(jobs, job)(
                session, data_dir, str(out), StreamOptions(files_per_batch)
            )

        assert_matches_definition(ingest_chunks(0, files_per_batch=2), job, data_dir)
        simulate_crash_before_commit(out)
        assert_matches_definition(ingest_chunks(1, 2, files_per_batch=1), job, data_dir)

    with started_ahead(request, run_with_restart) as get_result:
        yield get_result


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_batch_after_out_of_order_input_restart_and_replay(
    interrupted_run, job
):
    interrupted_run(job=job)


def test_late_order_merges_sessions_across_month_boundary(cluster, tmp_path, out):
    orders = [order(1, "2025-01-31 23:15"), order(2, "2025-02-01 00:15")]
    data_dir = write_inputs(tmp_path, norm_orders=orders)
    assert jobs.stream_customer_sessions(cluster, data_dir, out).count() == 2
    write_stream_input(
        data_dir,
        "norm_orders",
        "late",
        [order(3, "2025-01-31 23:45", delivery_cost="5")],
    )
    sessions = collect_sorted(jobs.stream_customer_sessions(cluster, data_dir, out))
    assert sessions == [(1, at("2025-01-31 23:15"), at("2025-02-01 00:15"), 3, 5)]


def test_polling_stream_ingests_files_until_stopped(spark, tmp_path, out):
    data_dir = write_inputs(tmp_path, deliveries_raw=[feed_row(1)])
    session = new_session_with_settings(spark, CLUSTER_LIKE_SETTINGS)
    mart = Table(spark, out, "live_orders_daily")

    def wait_for_order_count(expected: int) -> None:
        deadline = time.monotonic() + 120
        while not (
            mart.exists()
            and collect_sorted(mart.read(), "orders_created") == [(expected,)]
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.5)

    with ThreadPoolExecutor() as pool:
        polling_options = StreamOptions(poll_every="1 second")
        future = pool.submit(
            jobs.stream_orders_daily, session, data_dir, out, polling_options
        )
        try:
            wait_for_order_count(1)
            # Spark ignores hidden files, so writing then renaming prevents a partial read.
            hidden_path = write_stream_input(
                data_dir, "deliveries_raw", ".next", [feed_row(1), feed_row(2)]
            )
            hidden_path.rename(hidden_path.with_name("next.parquet"))
            wait_for_order_count(2)
        finally:
            for query in session.streams.active:
                query.stop()
    assert collect_sorted(future.result(), "orders_created") == [(2,)]


def test_failed_batch_is_replayed_and_rewrites_only_affected_partition(
    cluster, tmp_path, out
):
    feed = [feed_row(1, created_at="2025-03-01"), feed_row(2, created_at="2025-03-02")]
    data_dir = write_inputs(tmp_path, deliveries_raw=feed)
    daily_options = StreamOptions(folder_period="day")
    files_before = set(
        jobs.stream_orders_daily(cluster, data_dir, out, daily_options).inputFiles()
    )

    late_path = write_stream_input(
        data_dir,
        "deliveries_raw",
        "late",
        [feed[0], feed_row(3, created_at="2025-03-01")],
    )
    one_year_ago = late_path.stat().st_mtime - 365 * 86_400
    os.utime(late_path, (one_year_ago, one_year_ago))
    with stopping_before_publishing("live_orders_daily"), pytest.raises(
        StreamingQueryException
    ):
        jobs.stream_orders_daily(cluster, data_dir, out, daily_options)

    mart_df = jobs.stream_orders_daily(cluster, data_dir, out, daily_options)
    assert_matches_definition(mart_df, "stream_orders_daily", data_dir)
    (unchanged_file,) = files_before & set(mart_df.inputFiles())
    assert "=2025-03-02" in unchanged_file
    assert not any(cluster.conf.get(name, None) for name in STATE_SETTINGS)

    with pytest.raises(SetupError, match="folder period"):
        jobs.stream_orders_daily(
            cluster, data_dir, out, StreamOptions(folder_period="week")
        )


@pytest.mark.parametrize(
    "job",
    ["stream_upsert_orders", "stream_customer_sessions", "stream_dispatch_delays"],
)
def test_late_row_rewrites_only_affected_id_range(cluster, tmp_path, out, job):
    orders = [order(n, user_id=n) for n in range(1, 5001)]
    data_dir = write_inputs(tmp_path, norm_orders=orders)
    run_job = getattr(jobs, job)
    files_before = set(run_job(cluster, data_dir, out).inputFiles())

    table = STREAMED_TABLES[job][0]
    write_stream_input(
        data_dir,
        table,
        "late",
        [(order if table == "norm_orders" else feed_row)(0, user_id=0)],
    )
    result_df = run_job(cluster, data_dir, out)
    assert result_df.count() == 5001
    assert (
        cluster.read.parquet(*set(result_df.inputFiles()) - files_before).count() == 512
    )

    with pytest.raises(SetupError, match="other parts"):
        run_job(cluster, data_dir, out, StreamOptions(ids_per_range=100))


def test_streams_handle_min_and_max_timestamps(spark, tmp_path):
    min_ts = at("0001-01-01")
    max_ts = at("9999-12-31 23:59:59")
    orphan = {"delivery_id": 1, "order_id": 9, "driver_id": 1, "assigned_at": min_ts}
    orders = [order(1, min_ts), order(2, max_ts)]
    data_dir = write_inputs(
        tmp_path, norm_orders=orders, norm_delivery_history=[orphan]
    )
    sessions_df = jobs.stream_customer_sessions(spark, data_dir)
    assert collect_sorted(sessions_df, "first_order_at") == [(min_ts,), (max_ts,)]
    assert (
        collect_sorted(jobs.stream_dispatch_delays(spark, data_dir), "is_delayed")
        == [(True,)] * 2
    )
