"""Detect customers and drivers with abnormally high rates of potential abuse signals.

For each signal, a person's rate is tested against the baseline for their role with a one-sided
binomial likelihood ratio. Unlike a raw rate, this does not favour tiny samples; unlike a raw count,
it does not penalize high order volume. A high score warrants review but does not prove abuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions import money, status
from doorstep.functions.rows import flag
from doorstep.marts.facts import filter_original_lines
from doorstep.operators.combine import join_skewed
from doorstep.operators.ordered import with_running_totals
from doorstep.sources.scratch import materialize
from doorstep.sources.tables import save
from doorstep.sources.warehouse import Warehouse

SIGNALS = ("late_cancellations", "deep_discounts", "handovers")
# Minimum combined line and order discount, as a percentage of gross value, to flag an order.
DEEP_DISCOUNT_PERCENT = 30


def surprise_score(events: Column, trials: Column, baseline_rate: Column) -> Column:
    """Return the one-sided binomial log-likelihood ratio; the p-value is at most exp(-score)."""

    def log_ratio_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0.0)

    log_ratio = log_ratio_term(events, trials * baseline_rate) + log_ratio_term(
        trials - events, trials * (1 - baseline_rate)
    )
    return F.when(events > trials * baseline_rate, log_ratio).otherwise(0.0)


def _compute_order_signals(
    orders: DataFrame, lines: DataFrame, order_drivers: DataFrame
) -> DataFrame:
    basket_totals = (
        filter_original_lines(lines)
        .groupBy("order_id")
        .agg(
            F.sum(money.gross_line_value()).alias("listed"),
            F.sum(money.line_value()).alias("total"),
        )
    )
    net_value = money.net_value(money.zero_if_null("total"))
    is_late_cancellation = status.canceled_after_delivery()
    is_deep_discount = (F.col("listed") > 0) & (
        net_value * 100 <= F.col("listed") * (100 - DEEP_DISCOUNT_PERCENT)
    )
    return (
        orders.join(basket_totals, "order_id", "left")
        .join(order_drivers.groupBy("order_id").count(), "order_id", "left")
        .select(
            "order_id",
            "user_id",
            flag(is_late_cancellation).alias("late_cancellations"),
            flag(is_deep_discount).alias("deep_discounts"),
            flag(F.col("count") > 1).alias("handovers"),
            F.when(is_late_cancellation, net_value).otherwise(0).alias("value_at_risk"),
        )
    )


def compute_abuse_scores(
    orders: DataFrame, lines: DataFrame, history: DataFrame
) -> DataFrame:
    """Return one ranked row per customer and per driver, with the score and supporting metrics."""
    order_drivers = history.select("order_id", "driver_id").distinct()
    signals = materialize(_compute_order_signals(orders, lines, order_drivers))

    def aggregate_by_person(df: DataFrame, role: str, id_col: str) -> DataFrame:
        return df.groupBy(
            F.lit(role).alias("role"), F.col(id_col).alias("person_id")
        ).agg(
            F.count("*").alias("order_count"),
            *(F.sum(name).alias(name) for name in SIGNALS),
            money.round_money(F.sum("value_at_risk"), digits=20).alias("value_at_risk"),
        )

    customer_stats = aggregate_by_person(signals, "customer", "user_id")
    driver_stats = aggregate_by_person(
        signals.join(order_drivers, "order_id"), "driver", "driver_id"
    )
    person_stats = materialize(customer_stats.unionByName(driver_stats))
    baseline_rates = person_stats.groupBy("role").agg(
        *(
            (F.sum(name) / F.sum("order_count")).alias(f"usual_{name}")
            for name in SIGNALS
        )
    )
    trials = F.col("order_count")
    signal_scores = {
        name: surprise_score(F.col(name), trials, F.col(f"usual_{name}"))
        for name in SIGNALS
    }
    strongest_signal = F.greatest(
        *(
            F.struct(signal_scores[name].alias("surprise"), F.lit(name).alias("signal"))
            for name in SIGNALS
        )
    )
    scored = join_skewed(person_stats, baseline_rates, "role").select(
        *person_stats.columns,
        sum(signal_scores.values()).alias("score"),
        strongest_signal.alias("strongest"),
    )
    ranked = with_running_totals(
        scored, ["role"], [F.desc("score"), "person_id"], {"people": F.lit(1)}
    )
    # Correct for multiple testing so that fewer than one false positive is expected per role.
    threshold = F.log(F.col("people_in_all") * len(SIGNALS))
    return ranked.select(
        *person_stats.columns,
        "score",
        F.col("people_so_far").alias("review_rank"),
        F.when(F.col("score") > 0, F.col("strongest.signal")).alias("main_signal"),
        (F.col("strongest.surprise") > threshold).alias("beyond_chance"),
    )


def score_cancellation_abuse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank customers and drivers by abnormal late cancellations, discounts and handovers.

    The ranking prioritizes cases for fraud review. `main_signal` is the highest-scoring signal, and
    `beyond_chance` indicates whether its score exceeds the multiple-testing threshold.
    """
    warehouse = Warehouse(spark, data_dir)
    scores = compute_abuse_scores(warehouse.orders, warehouse.lines, warehouse.history)
    return save(scores, output_dir, "abuse_scores")
