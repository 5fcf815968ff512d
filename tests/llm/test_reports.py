"""Reports match their SQL definitions, where one exists, and all reports handle empty tables."""

import pytest

from doorstep.definitions import load_sql_definition
from doorstep.llm import reports
from doorstep.llm.corpus import read_table
from tests.llm.support import run_sql
from tests.support import assert_same_rows, collect_sorted, started_ahead

SQL_DEFINED_REPORTS = [
    "repeated_passages",
    "nearest_vectors",
    "backoff_scores",
    "shingle_components",
]
OTHER_REPORTS = ["secret_spans", "archived_pages", "packed_pieces"]
MODEL_BASED_REPORTS = ["benchmark_leaks", "quality_selection", "page_texts"]


@pytest.fixture(scope="module")
def result_of(request, spark, medium_data, tmp_path_factory):
    data_dirs = {
        "sample": medium_data,
        "empty": str(tmp_path_factory.mktemp("empty_corpus")),
    }
    for table in ("documents", "embeddings", "pages", "labels", "benchmark"):
        empty_df = read_table(spark, medium_data, table).limit(0)
        empty_df.write.parquet(f"{data_dirs['empty']}/{table}.parquet")

    def run_report(report: str, tables: str):
        result = getattr(reports, report)(spark.newSession(), data_dirs[tables])
        return result.columns, collect_sorted(result)

    with started_ahead(request, run_report) as get_result:
        yield get_result


@pytest.mark.parametrize("tables", ["sample"])
@pytest.mark.parametrize("report", SQL_DEFINED_REPORTS)
def test_report_matches_sql_definition(result_of, medium_data, report, tables):
    columns, rows = result_of(report=report, tables=tables)
    expected = run_sql(medium_data, load_sql_definition(report))
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "report", SQL_DEFINED_REPORTS + OTHER_REPORTS + MODEL_BASED_REPORTS
)
def test_empty_tables_produce_empty_report(result_of, report, tables):
    columns, rows = result_of(report=report, tables=tables)
    assert columns and rows == []
