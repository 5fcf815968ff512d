"""Daily order forecasts per store: the store's level times chain-wide weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.learning.reports import save_metrics
from doorstep.marts.facts import with_order_date
from doorstep.marts.light import DEFAULT_AS_OF
from doorstep.operators.intervals import fill_missing_dates
from doorstep.sources.scratch import materialize
from doorstep.sources.tables import resolve_output_dir, save
from doorstep.sources.warehouse import Warehouse

HALF_LIFE_DAYS = 21
# Smoothing prior: a weekday's factor stays close to 1 until its order count far exceeds this.
WEEKDAY_PRIOR_ORDERS = 10
BASELINE_DAYS = 28


def forecast_orders(daily_counts: DataFrame, as_of: date, days: int) -> DataFrame:
    """Forecast `days` days starting at `as_of`, from earlier `orders` per store and `order_date`.

    Small stores have too few orders to estimate weekly seasonality, so it is pooled across stores.
    A store's level is the exponentially weighted mean of its deseasonalized counts.
    `yardstick_orders` is the baseline a useful forecast must beat: the mean of the last four weeks.
    """
    history_end = F.lit(as_of - timedelta(days=1))
    past_counts = daily_counts.where(F.col("order_date") <= history_end)
    history = fill_missing_dates(
        past_counts, ["store_id"], "order_date", until=history_end
    ).withColumns(
        {
            "weekday": F.weekday("order_date"),
            "age": F.datediff(F.lit(as_of), "order_date"),
        }
    )
    store_means = history.groupBy("store_id").agg(F.avg("orders").alias("expected"))
    factor = (F.sum("orders") + WEEKDAY_PRIOR_ORDERS) / (
        F.sum("expected") + WEEKDAY_PRIOR_ORDERS
    )
    seasonality = (
        history.join(store_means, "store_id")
        .groupBy("weekday")
        .agg(factor.alias("factor"))
    )

    weight = F.pow(0.5, F.col("age") / HALF_LIFE_DAYS)
    recent_orders = F.when(F.col("age") <= BASELINE_DAYS, F.col("orders")).otherwise(0)
    levels = (
        history.join(seasonality, "weekday")
        .groupBy("store_id")
        .agg(
            (F.sum(weight * F.col("orders")) / F.sum(weight * F.col("factor"))).alias(
                "level"
            ),
            (F.sum(recent_orders) / BASELINE_DAYS).alias("yardstick_orders"),
        )
    )
    horizon = F.sequence(F.lit(as_of), F.lit(as_of + timedelta(days=days - 1)))
    return (
        levels.withColumn("forecast_date", F.explode(horizon))
        .join(seasonality, F.weekday("forecast_date") == F.col("weekday"), "left")
        .select(
            "store_id",
            "forecast_date",
            (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias(
                "predicted_orders"
            ),
            "yardstick_orders",
        )
    )


def forecast_store_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    days: int = 14,
) -> DataFrame:
    """Forecast each store's daily orders starting at `as_of`, alongside the actual counts."""
    output_path = resolve_output_dir(spark, output_dir)
    orders = with_order_date(Warehouse(spark, data_dir).orders)
    daily_counts = materialize(
        orders.groupBy("store_id", "order_date").agg(F.count("*").alias("orders"))
    )
    join_keys = ["store_id", "forecast_date"]
    forecast = forecast_orders(daily_counts, as_of, days).join(
        daily_counts.toDF(*join_keys, "actual_orders"), join_keys, "left"
    )
    forecast = save(
        forecast.fillna({"actual_orders": 0}), output_path, "order_forecast"
    )

    actual = F.col("actual_orders")
    metrics = forecast.agg(
        F.sum(actual).alias("held_out_orders"),
        F.avg(F.abs(actual - F.col("predicted_orders"))).alias("mean_absolute_error"),
        F.avg(F.abs(actual - F.col("yardstick_orders"))).alias("yardstick_error"),
    )
    save_metrics(metrics, output_path, "order_forecast")
    return forecast.select(*join_keys, "actual_orders", "predicted_orders")
