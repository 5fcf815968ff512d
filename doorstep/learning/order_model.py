"""A model that predicts an order's outcome from features available at checkout.

Customer, store and address cardinality is too high for one-hot encoding. Instead, each is target
encoded: replaced by the mean label of its training orders, joined in from a lookup table. A small
linear model combines these encodings with the basket features.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.errors import DataQualityError
from doorstep.functions import money
from doorstep.session import run_concurrently
from doorstep.sources import files
from doorstep.sources.scratch import materialize

DEFAULT_TRAINING_CUTOFF = date(2025, 2, 1)

# Target-encoded features and their smoothing weights, in orders. Each encoding is shrunk toward
# the global mean to avoid overfitting rare values, such as a customer with only two orders.
FEATURE_PRIOR_ORDERS = {
    "user_id": 15,
    "address_text": 10,
    "store_id": 20,
    "hour": 20,
    "payment_type": 20,
}


def add_checkout_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add hour and basket size features to orders, ignoring post-checkout changes to lines."""
    baskets = lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.sum(money.gross_line_value()).alias("list_value"),
    )
    numeric_cols = ("order_discount", "delivery_cost", "line_count", "list_value")
    return (
        orders.join(baskets, "order_id", "left")
        .withColumn("hour", F.hour("created_at"))
        .withColumns({feature: F.xxhash64(feature) for feature in FEATURE_PRIOR_ORDERS})
        .withColumns(
            {
                name: F.greatest(F.col(name).cast("double"), F.lit(0.0))
                for name in numeric_cols
            }
        )
    )


@dataclass(frozen=True)
class OrderModel:
    """A regression model and its target encodings.

    `effects` has one table per feature, with each value's training order count and sum of
    mean-centered labels. Separate tables let Spark broadcast the small ones and shuffle the others.
    """

    effects: Mapping[str, DataFrame]
    regression: Model

    @classmethod
    def fit(cls, train_df: DataFrame, estimator: Estimator, path: str) -> OrderModel:
        """Fit the `label` of rows from `add_checkout_features` and save the model to `path`."""
        spark = train_df.sparkSession
        label_mean = train_df.agg(F.avg("label")).first()[0]
        if label_mean is None:
            raise DataQualityError(
                "There are no orders to learn from before the cut-off date"
            )
        train_df = train_df.withColumn("own_excess", F.col("label") - label_mean)

        def save_target_encoding(feature: str) -> None:
            stats = train_df.groupBy(feature).agg(F.count("*"), F.sum("own_excess"))
            stats.toDF("value", "orders", "excess").write.parquet(
                files.join(path, feature)
            )

        run_concurrently(
            spark,
            [
                partial(save_target_encoding, feature)
                for feature in FEATURE_PRIOR_ORDERS
            ],
        )
        encodings = _read_target_encodings(spark, path)
        features_df = _with_features(train_df, encodings, leave_own_out=True)
        features_df = materialize(features_df.select("label", "x"))
        regression = estimator.fit(
            features_df.withColumn("features", array_to_vector("x"))
        )
        regression.save(files.join(path, "regression"))
        # Reload the model: the fitted one references the session, which cannot be serialized to
        # executors once it has observed a write. The saved one has no such reference.
        return cls.load(spark, path, type(regression))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, regression_type: type[Model]
    ) -> OrderModel:
        return cls(
            _read_target_encodings(spark, path),
            regression_type.load(files.join(path, "regression")),
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        features_df = _with_features(orders, self.effects, leave_own_out=False)
        return self.regression.transform(
            features_df.withColumn("features", array_to_vector("x"))
        )


def _read_target_encodings(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    reader = spark.read.schema("value bigint, orders bigint, excess double")
    return {
        feature: reader.parquet(files.join(path, feature))
        for feature in FEATURE_PRIOR_ORDERS
    }


def _with_features(
    orders: DataFrame, encodings: Mapping[str, DataFrame], leave_own_out: bool
) -> DataFrame:
    """Add the feature array `x`. Training must set `leave_own_out` to avoid target leakage."""
    own_residual, own_count = (F.col("own_excess"), 1) if leave_own_out else (0, 0)
    features = [
        F.col("order_discount"),
        F.sqrt("delivery_cost"),
        F.log1p("delivery_cost"),
        F.log1p("line_count"),
        F.log1p("list_value"),
    ]
    for feature, prior_orders in FEATURE_PRIOR_ORDERS.items():
        count_col = f"{feature}_orders"
        residual_col = f"{feature}_excess"
        orders = orders.join(
            encodings[feature].toDF(feature, count_col, residual_col), feature, "left"
        )
        smoothed_count = money.zero_if_null(count_col) - own_count + prior_orders
        features.append(
            (money.zero_if_null(residual_col) - own_residual) / smoothed_count
        )
    return orders.withColumn("x", F.array(*features))
