"""Union and join helpers for cases that Spark's defaults do not handle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BROADCAST_ROWS = 500_000
MAX_BROADCAST_TEXT_BYTES = 32 << 20
FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys`, treating nulls as equal, as `groupBy` does."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_skewed(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `left`, which may be skewed on `key`, to `right`, which has few rows per key.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join,
    and Spark skips the shuffle for a side that was just grouped by the join key. Wrapping that key
    in an expression forces the shuffle. By default Spark also skips the optimization when the next
    step reuses the join's partitioning, so this enables `FORCE_SKEW_JOIN_SETTING` unless the
    session has already set it.
    """
    conf = left.sparkSession.conf
    if conf.get(FORCE_SKEW_JOIN_SETTING, None) is None:
        conf.set(FORCE_SKEW_JOIN_SETTING, "true")
    return left.join(right.withColumn(key, F.greatest(key, key)), key, how)


def broadcast_if_small(
    df: DataFrame,
    most_broadcast_rows: int = MOST_BROADCAST_ROWS,
    most_text_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Measure `df` and hint a broadcast join if it is small, or a sort-merge join otherwise.

    Intended for joins with an exploded side. Spark estimates that side from its size before the
    explode and might broadcast it. The merge hint keeps either side from being broadcast.
    """
    text = F.concat_ws("", *(name for name, dtype in df.dtypes if dtype == "string"))
    n_rows, n_bytes = df.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length(text)))
    ).first()
    is_small = n_rows <= most_broadcast_rows and n_bytes <= most_text_bytes
    return df.hint("broadcast" if is_small else "merge")


def build_id_range_filter(df: DataFrame, key: str) -> Column:
    """Scan `df` for its minimum and maximum `key` and return an inclusive range predicate.

    Applying it to `df`, or to the other side of a join with `df`, does not change the result. But
    ids tend to increase over time, so when `df` holds recent rows, a scan of a long history skips
    most files. A filter on a TIMESTAMP_NTZ column skips none, even though query plans list it as
    pushed down.
    """
    min_id, max_id = df.agg(F.min(key), F.max(key)).first()
    return F.col(key).between(min_id, max_id)
