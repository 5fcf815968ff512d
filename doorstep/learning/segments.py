"""Customer segmentation by order frequency, recency and basket size."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.marts.facts import with_order_date, last_order_date
from doorstep.sources.scratch import materialize
from doorstep.sources.tables import resolve_output_dir, save
from doorstep.sources.warehouse import Warehouse

BEHAVIOR_FEATURES = ("order_count", "recency_days", "mean_lines")


def compute_customer_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return (
        with_order_date(orders)
        .join(lines.groupBy("order_id").count(), "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("order_count"),
            F.max("order_date").alias("last_date"),
            F.avg(F.zeroifnull(F.col("count"))).alias("mean_lines"),
        )
        .withColumn("recency_days", F.datediff(last_order_date(orders), "last_date"))
        .select("user_id", *BEHAVIOR_FEATURES)
    )


def _standardize_features(features_df: DataFrame) -> Column:
    """Log-transform each feature and scale to mean 0 and variance 1; constant features become 0."""
    log_cols = [F.log1p(name) for name in BEHAVIOR_FEATURES]
    stats = features_df.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    scaled = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]
    return F.array(*scaled)


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster customers with k-means and write segment centroids and sizes to `segment_centres`.

    The features are order count, days since the last order and mean lines per order, so that
    marketing can target regular, new and lapsed customers separately.
    """
    warehouse = Warehouse(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    features_df = materialize(
        compute_customer_features(warehouse.orders, warehouse.lines)
    )
    scaled_features = _standardize_features(features_df)
    if features_df.isEmpty():
        assignments = features_df.withColumn("segment_no", F.lit(0))
    else:
        vectors_df = features_df.withColumn(
            "features", array_to_vector(scaled_features)
        )
        # The default solver fails when there are fewer distinct points than segments.
        k_means = KMeans(
            k=segments,
            predictionCol="segment_no",
            solver="row",
            seed=0,
            maxIter=100,
            tol=0.003,
        )
        assignments = k_means.fit(vectors_df).transform(vectors_df).drop("features")

    assignments = save(assignments, output_path, "customer_segments")
    centroids = assignments.groupBy("segment_no").agg(
        F.count("*").alias("customers"),
        F.array(
            *(F.avg(scaled_features[i]) for i in range(len(BEHAVIOR_FEATURES)))
        ).alias("centre"),
        *(F.avg(name).alias(f"average_{name}") for name in BEHAVIOR_FEATURES),
    )
    save(centroids, output_path, "segment_centres")
    return assignments
