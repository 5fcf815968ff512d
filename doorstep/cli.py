"""Command-line interface for listing jobs, running them and querying their output."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from doorstep import jobs
from doorstep.catalog import run_sql
from doorstep.errors import JobError, SetupError
from doorstep.session import create_session
from doorstep.sources.database import SETTINGS_PREFIX, get_configured_database
from doorstep.sources.scratch import materialize
from doorstep.sources.tables import list_published_tables
from doorstep.streaming.runner import StreamOptions

Job = Callable[..., DataFrame]

MAX_COLUMN_WIDTH = 40


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return 0 on success, or 1 if the input is invalid or a check fails."""
    given = _build_parser().parse_args(argv)
    if given.command == "list":
        for name in jobs.__all__:
            print(f"{name:<30} {_get_job_summary(getattr(jobs, name))}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("doorstep").setLevel(logging.INFO)
    spark = create_session(given.master, dict(given.conf))
    try:
        if getattr(given, "to_database", None) and not get_configured_database(spark):
            raise SetupError(f"--to-database needs the setting {SETTINGS_PREFIX}url")
        given.action(spark, given)
    except (JobError, AnalysisException) as error:
        print(f"doorstep: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 1
    return 0


def _run_job(spark: SparkSession, given: argparse.Namespace) -> None:
    job = getattr(jobs, given.job)
    kwargs = {name: getattr(given, name) for name in _get_job_parameters(job)}
    if "options" in inspect.signature(job).parameters:
        fields = dataclasses.fields(StreamOptions)
        kwargs["options"] = StreamOptions(
            **{f.name: kwargs.pop(f.name) for f in fields}
        )
    _output_result(job(spark, given.data_dir, **kwargs), given)


def _run_statement(spark: SparkSession, given: argparse.Namespace) -> None:
    _output_result(run_sql(spark, given.data_dir, given.statement), given)


def _list_tables(spark: SparkSession, given: argparse.Namespace) -> None:
    for table in list_published_tables(spark, given.data_dir):
        if given.unused:
            for folder in table.unused_folders():
                print(folder)
        else:
            print(
                f"{table.name:<38}version {table.current().number:<6}{table.read().count()} rows"
            )


def _output_result(result: DataFrame, given: argparse.Namespace) -> None:
    if given.save_as:
        result.write.parquet(given.save_as)
    elif given.to_database:
        get_configured_database(result.sparkSession).replace(
            materialize(result), given.to_database
        )
    else:
        result.show(given.show, truncate=MAX_COLUMN_WIDTH)


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _get_job_parameters(job: Job) -> dict[str, object]:
    """Return the job's parameter defaults, excluding `database`, which is set via Spark config."""
    defaults = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if isinstance(parameter.default, StreamOptions):
            defaults |= dataclasses.asdict(parameter.default)
        elif parameter.default is not parameter.empty and name != "database":
            defaults[name] = parameter.default
    return defaults


def _add_parameters(
    parser: argparse.ArgumentParser, defaults: Mapping[str, object]
) -> None:
    for name, default in defaults.items():
        flag = "--" + name.replace("_", "-")
        if default is None:
            parser.add_argument(flag)
        elif default is False:
            parser.add_argument(flag, action="store_true")
        else:
            convert = date.fromisoformat if isinstance(default, date) else type(default)
            parser.add_argument(
                flag, type=convert, default=default, help=f"default: {default}"
            )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "data_dir", help="the folder that holds the input tables"
    )
    session_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    session_parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, NAME=VALUE",
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    output_group = output_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="print this many rows"
    )
    output_group.add_argument(
        "--save-as", metavar="PATH", help="write the result to a new folder"
    )
    output_group.add_argument(
        "--to-database", metavar="TABLE", help="replace a database table with it"
    )

    parser = argparse.ArgumentParser(prog="doorstep", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.set_defaults(action=_run_job)
    job_subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        job_parser = job_subparsers.add_parser(
            name, parents=[output_parser], description=inspect.getdoc(job)
        )
        _add_parameters(job_parser, _get_job_parameters(job))

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query a folder's tables and views"
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(action=_run_statement)

    tables_parser = subparsers.add_parser(
        "tables", parents=[session_parser], help="list the published tables"
    )
    tables_parser.add_argument(
        "--unused", action="store_true", help="list the folders no table reads"
    )
    tables_parser.set_defaults(action=_list_tables)
    return parser
