"""Jobs that overwrite the staging table from a feed file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorstep.errors import RowCountError
from doorstep.session import run_concurrently
from doorstep.sources.feeds import read_exported_feed, read_text_feed
from doorstep.sources.tables import Table, resolve_output_dir
from doorstep.staging.conversion import Split, convert_text, convert_typed

STAGING = "staging"


def write_split(
    feed: DataFrame,
    split: Split,
    output_dir: str | None,
    name: str,
    source: str | None = None,
) -> Split:
    """Overwrite the tables `name` and `name_quarantine`, and return both read back from storage.

    Raises `RowCountError` unless their row counts add up to that of `feed`. A table already built
    from `source` is not rewritten.
    """
    spark = feed.sparkSession
    base_dir = resolve_output_dir(spark, output_dir)
    accepted, rejected, expected_count = run_concurrently(
        spark,
        [
            lambda: Table(spark, base_dir, name).replace(split.accepted, source),
            lambda: Table(spark, base_dir, f"{name}_quarantine").replace(
                split.rejected, source
            ),
            feed.count,
        ],
    )
    if accepted.row_count + rejected.row_count != expected_count:
        raise RowCountError(
            f"{name}: {accepted.row_count} accepted and {rejected.row_count} rejected rows "
            f"do not add up to the {expected_count} rows read"
        )
    return Split(accepted.rows, rejected.rows)


def load_feed_to_staging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_path: str | None = None,
) -> DataFrame:
    """Load a loosely typed feed export into staging and quarantine invalid rows.

    NaN and empty strings become null and amounts are rounded to cents. Rows with an infinite or
    out-of-range number, a fractional id or quantity, or an overlong string are quarantined.
    """
    feed = read_exported_feed(spark, data_dir, feed_path)
    return write_split(feed, convert_typed(feed), output_dir, STAGING).accepted


def load_text_to_staging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_path: str | None = None,
) -> DataFrame:
    """Bulk-load the tab-separated feed into staging and quarantine malformed lines.

    Parsing is strict: headers, truncated lines, decimal commas and invalid dates are rejected with
    their line number instead of being coerced.
    """
    lines = read_text_feed(spark, data_dir, feed_path)
    return write_split(lines, convert_text(lines), output_dir, STAGING).accepted
