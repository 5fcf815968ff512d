"""Feed deduplication selects rows by file position, then fetches them from the source files."""

from unittest.mock import patch

from doorstep import jobs
from doorstep.streaming import runner
from doorstep.streaming.feed import DISTINCT_FEED, deduplicate_stream
from tests.support import feed_row, collect_sorted, write_file, write_inputs


def test_dedup_stages_do_not_shuffle_text_columns(cluster, tmp_path, out, capsys):
    data_dir = write_inputs(
        tmp_path, deliveries_raw=[feed_row(1), feed_row(1), feed_row(2)]
    )
    original_start, queries = runner._start, []

    def start_and_capture(*args):
        queries.append(original_start(*args))
        return queries[-1]

    with patch.object(runner, "_start", start_and_capture):
        assert collect_sorted(
            jobs.stream_dedup_feed(cluster, data_dir, out), "order_id"
        ) == [(1,), (2,)]
    queries[0].explain()
    plan_after_first_shuffle = capsys.readouterr().out.rpartition("Exchange")[0]
    assert plan_after_first_shuffle.count("StreamingDeduplicate") == 2
    assert "address_text" not in plan_after_first_shuffle


def test_fetches_rows_from_paths_with_special_characters(cluster, tmp_path, out):
    data_dir = tmp_path / "лента [1] 5%"
    for name, ids in {"a b+c": range(200), "{a}%20*": range(130, 300)}.items():
        path = data_dir / "deliveries_raw.parquet" / f"{name}.parquet"
        write_file(path, "deliveries_raw", map(feed_row, [*ids, 7, 7]))
    deduped_df = jobs.stream_dedup_feed(cluster, str(data_dir), out)
    assert collect_sorted(deduped_df, "order_id") == [(n,) for n in range(300)]


def test_resumes_from_existing_file_sink_output(cluster, tmp_path, out):
    data_dir = write_inputs(tmp_path, deliveries_raw=[feed_row(1)])
    deduped_stream = deduplicate_stream(
        runner.read_feed_stream(cluster, data_dir, runner.DEFAULT_OPTIONS)
    )
    runner.append_to_folders(
        {DISTINCT_FEED: deduped_stream}, out, runner.DEFAULT_OPTIONS
    )
    late_file = tmp_path / "deliveries_raw.parquet" / "late.parquet"
    write_file(late_file, "deliveries_raw", [feed_row(1), feed_row(2)])
    assert collect_sorted(
        jobs.stream_dedup_feed(cluster, data_dir, out), "order_id"
    ) == [(1,), (2,)]
