"""Cancellation risk and delivery time predictions for new orders."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.times import instant, seconds_between
from doorstep.learning.order_model import (
    DEFAULT_TRAINING_CUTOFF,
    OrderModel,
    add_checkout_features,
)
from doorstep.learning.reports import new_model_path, save_metrics
from doorstep.sources.scratch import materialize
from doorstep.sources.tables import resolve_output_dir, save
from doorstep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """A prediction target: its `label` and the expression deriving `estimate` from model output.

    `first_guess` is the cold-start estimate, used when there is no training data (e.g. a new city).
    """

    name: str
    label: Column
    estimator: Estimator
    estimate: Column
    first_guess: float

    def predict(
        self, warehouse: Warehouse, trained_until: date, output_dir: str
    ) -> tuple[DataFrame, str | None]:
        """Return orders from `trained_until` on with an `estimate`, and the model path, if any."""
        features = add_checkout_features(warehouse.orders, warehouse.lines)
        orders = materialize(features.withColumn("label", self.label))
        before_cutoff = _created_before(trained_until)
        train_df = orders.where(before_cutoff & F.isnotnull("label"))
        holdout_df = orders.where(~before_cutoff)
        if train_df.isEmpty():
            log.warning("No order before %s to learn %s from", trained_until, self.name)
            return holdout_df.withColumn("estimate", F.lit(self.first_guess)), None
        model_path = new_model_path(output_dir, self.name)
        model = OrderModel.fit(train_df, self.estimator, model_path)
        return (
            model.predict(holdout_df).withColumn("estimate", self.estimate),
            model_path,
        )


def _created_before(cutoff: date) -> Column:
    return F.col("created_at") < instant(cutoff)


def predict_cancellation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_until: date = DEFAULT_TRAINING_CUTOFF,
) -> DataFrame:
    """Train a cancellation model on orders before `trained_until` and score the rest.

    High-risk orders can be confirmed with the customer before picking. Scores use only features
    available at checkout and are returned alongside the actual outcome.
    """
    output_path = resolve_output_dir(spark, output_dir)
    was_canceled = F.col("canceled_at").isNotNull()
    target = Outcome(
        "cancellation",
        label=was_canceled.cast("double"),
        estimator=LogisticRegression(regParam=0.003, tol=1e-5),
        estimate=1 - vector_to_array("probability")[0],
        first_guess=0.1,
    )
    holdout_df, model_path = target.predict(
        Warehouse(spark, data_dir), trained_until, output_path
    )
    predictions = holdout_df.select(
        "order_id",
        was_canceled.alias("was_canceled"),
        F.col("estimate").alias("cancel_probability"),
    )
    predictions = save(predictions, output_path, f"{target.name}_predictions")

    eval_df = predictions.withColumn("label", F.col("was_canceled").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability").evaluate(
        eval_df
    )
    metrics = eval_df.agg(
        F.count("*").alias("held_out_orders"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        F.avg("cancel_probability").alias("mean_probability"),
        F.avg("label").alias("canceled_share"),
    )
    save_metrics(metrics, output_path, target.name, model_path)
    return predictions


def predict_delivery_minutes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_until: date = DEFAULT_TRAINING_CUTOFF,
) -> DataFrame:
    """Train a delivery time model on orders before `trained_until` and score the rest.

    The label is log-transformed, which keeps predictions positive and stops outliers, such as an
    order closed a day late, from inflating a store's predictions.
    """
    warehouse = Warehouse(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    seconds = seconds_between("created_at", "delivered_at").cast("double")
    minutes = F.when(seconds >= 0, seconds / 60)
    target = Outcome(
        "delivery_time",
        label=F.when(minutes < 1, 0.0).otherwise(F.log(minutes)),
        estimator=LinearRegression(regParam=1e-4),
        estimate=F.exp("prediction"),
        first_guess=60.0,
    )
    holdout_df, model_path = target.predict(warehouse, trained_until, output_path)
    predictions = holdout_df.select(
        "order_id",
        minutes.alias("actual_minutes"),
        F.col("estimate").alias("predicted_minutes"),
    )
    predictions = save(predictions, output_path, f"{target.name}_predictions")

    train_orders = warehouse.orders.where(_created_before(trained_until))
    train_median = F.lit(train_orders.agg(F.percentile_approx(minutes, 0.5)).first()[0])
    actual = F.col("actual_minutes")
    metrics = predictions.agg(
        F.count(actual).alias("held_out_orders"),
        F.avg(F.abs(actual - F.col("predicted_minutes"))).alias("mean_absolute_error"),
        F.avg(F.abs(actual - train_median)).alias("training_median_error"),
    )
    save_metrics(metrics, output_path, target.name, model_path)
    return predictions
