"""Feed profiling: column statistics and heavy-hitter detection.

Each takes a single scan, in which every task builds fixed-size sketches. A large feed produces too
many sketches to merge in one task, so they are first merged within buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from doorstep.schemas import TEXT, TIME
from doorstep.sources.feeds import read_feed

MERGE_BUCKETS = 1_000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

KEY_COLUMNS = ("store_id", "item_id", "user_id", "driver_id")
# Heavy hitters are IDs in more than 1% of rows. Tracking this many keys bounds the count error at
# 0.03% of rows, so a threshold slightly below 1% avoids false negatives.
MAX_TRACKED_KEYS = 10_000
HEAVY_HITTER_THRESHOLD = 0.009


def _aggregate_by_bucket(df: DataFrame, summaries: list[Column]) -> DataFrame:
    """Return one row per bucket and summary, where each summary is a struct of aggregates."""
    buckets = df.withColumn("lane", F.spark_partition_id() % MERGE_BUCKETS).groupBy(
        "lane"
    )
    return buckets.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def _column_summary(ordinal: int, field: StructField) -> Column:
    value, null = F.col(field.name), F.lit(None)
    is_numeric = isinstance(field.dataType, NumericType)
    is_timestamp = field.dataType == TIME
    is_string = field.dataType == TEXT
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(ordinal).alias("column_no"),
        F.count("*").alias("row_count"),
        (F.count("*") - F.count(value)).alias("null_count"),
        F.hll_sketch_agg(f"hash_{ordinal}", SKETCH_BITS).alias("sketch"),
        (F.min(value) if is_numeric else null)
        .cast("decimal(22,2)")
        .alias("min_number"),
        (F.max(value) if is_numeric else null)
        .cast("decimal(22,2)")
        .alias("max_number"),
        (F.min(value) if is_timestamp else null).cast(TIME).alias("min_time"),
        (F.max(value) if is_timestamp else null).cast(TIME).alias("max_time"),
        (F.max(f"length_{ordinal}") if is_string else null)
        .cast("int")
        .alias("max_length"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: null count, min/max, max length and approximate distinct count."""
    # Sketch aggregations run in interpreted mode, so precompute their inputs where codegen applies.
    fields = dict(enumerate(df.schema, start=1))
    inputs = {}
    for ordinal, field in fields.items():
        inputs[f"hash_{ordinal}"] = F.when(
            F.isnotnull(field.name), F.xxhash64(field.name)
        )
        if field.dataType == TEXT:
            inputs[f"length_{ordinal}"] = F.length(field.name)
    bucket_stats = _aggregate_by_bucket(
        df.withColumns(inputs), [_column_summary(*pair) for pair in fields.items()]
    )

    # An empty table produces no buckets, but its columns must still appear in the profile.
    names = df.sparkSession.range(1).select(F.posexplode(F.lit(df.columns)))
    all_columns = names.select(F.col("pos") + 1, "col").toDF("column_no", "column_name")
    return (
        bucket_stats.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name", "column_no")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("row_count", "null_count")
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
            F.min("min_number").alias("min_number"),
            F.max("max_number").alias("max_number"),
            F.min("min_time").alias("min_time"),
            F.max("max_time").alias("max_time"),
            F.max("max_length").alias("max_length"),
        )
    )


def find_heavy_hitters(feed: DataFrame) -> DataFrame:
    """Find IDs in roughly 1% or more of a key column's rows, using frequent-items sketches."""
    max_tracked = F.lit(MAX_TRACKED_KEYS)
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.call_function("approx_top_k_accumulate", F.col(name), max_tracked).alias(
                "sketch"
            ),
            F.count(name).alias("rows"),
        )
        for name in KEY_COLUMNS
    ]
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked)
    # Size k to fit every ID that could reach the threshold, plus null, which the sketch also counts.
    top_k = F.call_function(
        "approx_top_k_estimate", merged, F.lit(int(1 / HEAVY_HITTER_THRESHOLD) + 2)
    )
    return (
        _aggregate_by_bucket(feed.select(*KEY_COLUMNS), summaries)
        .groupBy("column_name")
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select(
            "column_name",
            F.inline("top").alias("key_id", "rows_estimate"),
            "total_rows",
        )
        .where(F.col("key_id").isNotNull())
        .where(F.col("rows_estimate") >= HEAVY_HITTER_THRESHOLD * F.col("total_rows"))
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feed column: null counts, ranges, string lengths and estimated cardinality.

    Review this before loading a feed from a new source. Only `distinct_estimate` is approximate.
    """
    return profile_columns(read_feed(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed's most frequent store, item, user and driver IDs using approximate counts.

    These keys cause join skew. The result includes every ID in at least 1% of a column's non-null
    rows, and none below 0.8%.
    """
    return find_heavy_hitters(read_feed(spark, data_dir))
