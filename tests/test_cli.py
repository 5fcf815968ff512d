"""CLI tests, run in-process against the shared test Spark session."""

import pytest

from doorstep import jobs
from doorstep.cli import main
from doorstep.sources.database import create_embedded_database
from tests.support import feed_row, order, read_published, collect_sorted, write_inputs

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("cli"),
        norm_orders=[order(1, "2025-01-10"), order(2, "2025-03-10")],
        deliveries_raw=[feed_row(3, item_quantity=0)],
    )


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    lines = [text.split(maxsplit=1) for text in capsys.readouterr().out.splitlines()]
    assert [name for name, _summary in lines] == jobs.__all__


def test_run_passes_parameters_and_tables_command_lists_output(data, out, capsys):
    for as_of in ("2025-01-01", "2025-03-15"):
        assert (
            main(
                ["run", "orders_daily_30d", data, "--output-dir", out, "--as-of", as_of]
            )
            == 0
        )
    assert capsys.readouterr().out.count("2025-01-10") == 1

    main(["tables", out])
    assert capsys.readouterr().out.split() == [
        "orders_daily_30d",
        "version",
        "2",
        "1",
        "rows",
    ]
    main(["tables", out, "--unused"])
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_run_passes_stream_options(data, tmp_path):
    options = ["--output-dir", str(tmp_path), "--folder-period", "day"]
    assert main(["run", "stream_customer_sessions", data, *options]) == 0
    assert list(tmp_path.rglob("day_start=2025-03-10"))


def test_stream_output_can_be_used_as_merge_source(spark, data, out):
    assert main(["run", "stream_dedup_feed", data, "--output-dir", out]) == 0
    options = ["--output-dir", out, "--feed-path", f"{out}/distinct_feed.parquet"]
    assert main(["run", "nightly_full_run", out, *options]) == 0
    assert collect_sorted(read_published(spark, out, "norm_orders"), "order_id") == [
        (3,)
    ]


def test_run_writes_result_to_configured_database(spark, data):
    database = create_embedded_database(spark)
    conf_key = "spark.doorstep.jdbc.url"
    options = ["--conf", f"{conf_key}={database.url}", "--to-database", "funnel"]
    try:
        assert main(["run", "order_funnel", data, *options]) == 0
    finally:
        spark.conf.unset(conf_key)
    assert database.count(spark, "funnel") == 2


def test_sql_can_query_input_tables_and_monthly_views(spark, data, out):
    statement = """
        SELECT sum(total_orders) + (SELECT count(*) FROM deliveries_raw) AS n FROM orders_monthly
    """
    assert main(["sql", data, statement, "--save-as", out]) == 0
    assert collect_sorted(spark.read.parquet(out)) == [(3,)]


@pytest.mark.parametrize(
    "command, explanation",
    [
        ("run check_feed_rules {data} --strict", "item_quantity"),
        ("run sample_feed_orders {data} --share 2", "between 0 and 1"),
        ("run order_funnel {nowhere}", "norm_orders.parquet"),
        ("run stream_orders_daily {nowhere}", "deliveries_raw.parquet"),
        ("run stream_orders_daily {data} --folder-period hour", "not hour"),
        ("run order_funnel {data} --to-database funnel", "jdbc.url"),
        ("sql {data} SELEC", "Syntax error"),
    ],
)
def test_failure_prints_error_and_returns_exit_code_one(
    data, out, capsys, command, explanation
):
    assert main([arg.format(data=data, nowhere=out) for arg in command.split()]) == 1
    assert explanation in capsys.readouterr().err
