"""Customer analytics: distinct counts, cohort retention and RFM scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.functions import money
from doorstep.functions.rows import flag, stack_rows, integer_divide
from doorstep.functions.times import explode_periods, period_start
from doorstep.marts.facts import with_order_date, last_order_date, with_order_totals
from doorstep.operators.intervals import fill_missing_dates
from doorstep.operators.ordered import with_running_totals
from doorstep.sources.scratch import materialize
from doorstep.sources.tables import save
from doorstep.sources.warehouse import Warehouse

# 2^14 registers give a sketch size of about 8 kB and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
RFM_SCORE_BUCKETS = 5


def count_rolling_customers(orders: DataFrame, days: int) -> DataFrame:
    """Return rolling customer counts for every date from each store's first order to its last.

    To avoid replicating each order across `days` windows, each customer order date emits +1 when
    a status (active, repeat or new) starts and -1 when it expires. Cumulative sums of these deltas
    per store give the counts, including on dates with no orders.
    """
    count_columns = ("active_customers", "repeat_customers", "new_customers")
    order_date = F.col("order_date")
    customer_window = Window.partitionBy("store_id", "user_id").orderBy(order_date)
    visits = (
        with_order_date(orders)
        .groupBy("store_id", "user_id", order_date)
        .count()
        .withColumns(
            {
                "previous": F.lag(order_date).over(customer_window),
                "next": F.lead(order_date).over(customer_window),
            }
        )
    )
    # Each visit determines the customer's status until their next visit. Repeat status lasts
    # while their second most recent order is inside the window.
    repeat_expiry = F.date_add(
        F.when(F.col("count") > 1, order_date).otherwise(F.col("previous")), days
    )
    is_repeat = flag(repeat_expiry > order_date)
    is_new = flag(F.col("previous").isNull())

    def build_delta(
        report_date: Column, *amounts: Column | int, is_visit: bool = False
    ) -> dict[str, Column]:
        deltas = {name: F.lit(amount) for name, amount in zip(count_columns, amounts)}
        return {"report_date": report_date, "is_visit": F.lit(is_visit), **deltas}

    deltas = stack_rows(
        [
            build_delta(order_date, 1, is_repeat, is_new, is_visit=True),
            build_delta(F.least("next", F.date_add(order_date, days)), -1, 0, 0),
            build_delta(
                F.greatest(order_date, F.least("next", repeat_expiry)), 0, -is_repeat, 0
            ),
            build_delta(F.date_add(order_date, days), 0, 0, -is_new),
        ]
    )
    store_window = Window.partitionBy("store_id")
    daily_deltas = (
        visits.select("store_id", deltas)
        .groupBy("store_id", "report_date")
        .agg(
            F.bool_or("is_visit").alias("is_visit"),
            *(F.sum(c).alias(c) for c in count_columns),
        )
        .withColumn(
            "last_date",
            F.max(F.when(F.col("is_visit"), F.col("report_date"))).over(store_window),
        )
        .where(F.col("report_date") <= F.col("last_date"))
        .drop("is_visit", "last_date")
    )
    return fill_missing_dates(daily_deltas, ["store_id"], "report_date").withColumns(
        {
            name: F.sum(name).over(store_window.orderBy("report_date"))
            for name in count_columns
        }
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute retention per cohort and week up to the last order, including inactive weeks."""
    activity = (
        orders.groupBy("user_id", period_start("week", "created_at").alias("week"))
        .count()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", "week")
        .agg(
            F.count("*").alias("active_customers"), F.sum("count").alias("order_count")
        )
    )
    cohort_weeks = fill_missing_dates(
        activity, ["cohort_week"], "week", until=last_order_date(orders), step=7
    )
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort_week").orderBy("week")
    )
    return cohort_weeks.select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        "order_count",
        money.safe_divide("active_customers", cohort_size).alias("retention"),
    )


def compute_rfm_scores(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute RFM scores for each customer with a paid order.

    Each score is a quintile based on the fraction of customers with a strictly worse value, so ties
    get the same score. Scores are computed once per distinct value and joined back.
    """
    paid_orders = orders.where(F.col("paid_at").isNotNull())
    customers = materialize(
        with_order_totals(with_order_date(paid_orders), lines)
        .groupBy("user_id")
        .agg(
            F.max("order_date").alias("last_date"),
            F.count("*").alias("frequency"),
            money.round_money(F.sum(money.revenue(F.col("total"))), digits=20).alias(
                "revenue"
            ),
        )
        .withColumn(
            "recency_days", F.datediff(last_order_date(paid_orders), "last_date")
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("frequency"),
        "revenue_score": F.col("revenue"),
    }
    unpivoted_metrics = stack_rows(
        {"measure": F.lit(name), "merit": metric} for name, metric in metrics.items()
    )
    histogram = customers.select(unpivoted_metrics).groupBy("measure", "merit").count()
    ranked = with_running_totals(
        histogram, ["measure"], ["merit"], {"users": F.col("count")}
    )
    lower_ranked_count = F.col("users_so_far") - F.col("count")
    score = (
        1
        + integer_divide(RFM_SCORE_BUCKETS * lower_ranked_count, F.col("users_in_all"))
    ).cast("int")

    for name, metric in metrics.items():
        scores = ranked.where(F.col("measure") == name).select(
            "merit", score.alias(name)
        )
        customers = customers.join(scores, metric == F.col("merit")).drop("merit")
    return customers.select("user_id", "recency_days", "frequency", "revenue", *metrics)


def build_daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customers per store and day."""
    return (
        with_order_date(orders)
        .groupBy("store_id", "order_date")
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches by week, month and all time, per store and overall (null store)."""
    period_keys = ["period_kind", "period_start"]
    return (
        sketches.select("*", explode_periods(["week", "month", "all"], "order_date"))
        .groupingSets(
            [[*period_keys, "store_id"], period_keys], *period_keys, "store_id"
        )
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customers_estimate"
            ),
        )
    )


def rolling_30d_customers(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Return exact active, repeat and new customer counts per store over a daily rolling window.

    These cannot be derived from daily distinct counts, which are not additive. A customer is active
    with at least one order in the trailing `days` days, repeat with at least two, and new if their
    first order at the store falls in that window.
    """
    return count_rolling_customers(Warehouse(spark, data_dir).orders, days)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into cohorts by first order week and return each cohort's weekly retention.

    Shows whether growth comes from retained customers. Weeks start on Monday, week 0 is the week of
    the first order, and all orders count regardless of status.
    """
    return compute_cohort_retention(Warehouse(spark, data_dir).orders)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every paying customer from 1 to 5 on recency, frequency and revenue.

    Scores are relative to all other paying customers, and 5 is best. They support campaign
    targeting: a high revenue score with a low recency score marks a valuable customer at risk of
    churn.
    """
    warehouse = Warehouse(spark, data_dir)
    return compute_rfm_scores(warehouse.orders, warehouse.lines)


def approx_unique_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily customer sketches and merge them to estimate distinct customers per period.

    Unlike distinct counts, sketches are mergeable, so later queries need not rescan the orders.
    Returns weekly, monthly and all-time rows per store and across all stores (null `store_id`).
    """
    sketches = build_daily_customer_sketches(Warehouse(spark, data_dir).orders)
    return estimate_customers(save(sketches, output_dir, "daily_customer_sketches"))
