"""Job registry. Each job takes `(spark, data_dir)` and returns a DataFrame."""

from doorstep.analytics.addresses import standardize_addresses
from doorstep.analytics.assortment import (
    category_monthly_share,
    item_abc_classes,
    item_price_changes,
    product_extremes_by_period,
)
from doorstep.analytics.baskets import basket_item_pairs, frequent_baskets
from doorstep.analytics.couriers import driver_daily_workload, driver_handovers
from doorstep.analytics.customers import (
    approx_unique_customers,
    customer_cohort_retention,
    customer_rfm_scores,
    rolling_30d_customers,
)
from doorstep.analytics.duplicates import double_submitted_orders, linked_accounts
from doorstep.analytics.fulfilment import (
    cancellation_breakdown,
    delivery_time_percentiles,
    order_funnel,
    store_peak_deliveries,
)
from doorstep.analytics.sales import (
    approx_order_value_quantiles,
    orders_rollup,
    store_revenue_trend,
)
from doorstep.analytics.substitutes import (
    item_substitutes,
    nearest_selling_substitute,
    substitute_importance,
    substitution_groups,
)
from doorstep.learning.abuse import score_cancellation_abuse
from doorstep.learning.categories import fill_item_categories
from doorstep.learning.forecast import forecast_store_orders
from doorstep.learning.outcomes import predict_cancellation, predict_delivery_minutes
from doorstep.learning.recommendations import recommend_items
from doorstep.learning.segments import customer_segments
from doorstep.marts.facts import order_financials
from doorstep.marts.light import (
    orders_daily_30d,
    orders_daily_lite,
    product_sales_daily_30d,
    product_sales_daily_lite,
)
from doorstep.marts.reports import daily_top_products_report, latest_orders_report
from doorstep.marts.views import (
    orders_monthly,
    product_sales_monthly,
    top_products_monthly,
)
from doorstep.plans.backlog import catch_up_feeds
from doorstep.plans.nightly import nightly_full_run
from doorstep.plans.refresh import refresh_orders_daily, refresh_product_sales_daily
from doorstep.quality.audits import audit_line_inflation, revenue_restatements
from doorstep.quality.feed import (
    check_attribute_conflicts,
    check_duplicate_keys,
    check_feed_rules,
    quarantine_bad_orders,
)
from doorstep.quality.marts import reconcile_mart_turnover, validate_marts
from doorstep.quality.orders import (
    check_city_rules,
    check_daily_volume,
    check_order_timeline,
)
from doorstep.quality.profile import approx_heavy_keys, feed_profile
from doorstep.staging.loads import load_feed_to_staging, load_text_to_staging
from doorstep.staging.samples import sample_feed_orders, trial_load
from doorstep.streaming.feed import (
    stream_dedup_feed,
    stream_feed_to_staging,
    stream_upsert_orders,
)
from doorstep.streaming.orders import stream_customer_sessions, stream_dispatch_delays
from doorstep.streaming.totals import (
    stream_category_sales,
    stream_orders_daily,
    stream_service_error_alerts,
)
from doorstep.warehouse.changes import feed_warehouse_diff, user_phone_history
from doorstep.warehouse.distinct import normalize_distinct
from doorstep.warehouse.export import export_wide_feed
from doorstep.warehouse.insert_only import insert_new_order_items, normalize_insert_only
from doorstep.warehouse.retention import erase_inactive_customers, purge_orders_cascade
from doorstep.warehouse.upsert import (
    normalize_incremental,
    normalize_upsert,
    rebuild_delivery_history,
    rebuild_order_items,
    upsert_dimensions,
    upsert_orders,
)

__all__ = [
    # End-to-end batch pipelines and staging
    "nightly_full_run",
    "catch_up_feeds",
    "load_feed_to_staging",
    "load_text_to_staging",
    "trial_load",
    "sample_feed_orders",
    # Normalized tables and marts
    "normalize_upsert",
    "normalize_incremental",
    "normalize_insert_only",
    "normalize_distinct",
    "upsert_dimensions",
    "upsert_orders",
    "rebuild_order_items",
    "rebuild_delivery_history",
    "insert_new_order_items",
    "purge_orders_cascade",
    "erase_inactive_customers",
    "export_wide_feed",
    "user_phone_history",
    "feed_warehouse_diff",
    "orders_daily_lite",
    "orders_daily_30d",
    "product_sales_daily_lite",
    "product_sales_daily_30d",
    "order_financials",
    "refresh_orders_daily",
    "refresh_product_sales_daily",
    "orders_monthly",
    "product_sales_monthly",
    "top_products_monthly",
    "daily_top_products_report",
    "latest_orders_report",
    # Data quality checks
    "validate_marts",
    "reconcile_mart_turnover",
    "revenue_restatements",
    "audit_line_inflation",
    "check_feed_rules",
    "check_attribute_conflicts",
    "check_duplicate_keys",
    "quarantine_bad_orders",
    "check_order_timeline",
    "check_city_rules",
    "check_daily_volume",
    "feed_profile",
    "approx_heavy_keys",
    # Analytics
    "standardize_addresses",
    "product_extremes_by_period",
    "category_monthly_share",
    "item_abc_classes",
    "item_price_changes",
    "basket_item_pairs",
    "frequent_baskets",
    "driver_daily_workload",
    "driver_handovers",
    "rolling_30d_customers",
    "customer_cohort_retention",
    "customer_rfm_scores",
    "approx_unique_customers",
    "double_submitted_orders",
    "linked_accounts",
    "order_funnel",
    "cancellation_breakdown",
    "delivery_time_percentiles",
    "store_peak_deliveries",
    "orders_rollup",
    "store_revenue_trend",
    "approx_order_value_quantiles",
    "item_substitutes",
    "substitution_groups",
    "nearest_selling_substitute",
    "substitute_importance",
    # Models
    "score_cancellation_abuse",
    "fill_item_categories",
    "forecast_store_orders",
    "predict_cancellation",
    "predict_delivery_minutes",
    "recommend_items",
    "customer_segments",
    # Streaming
    "stream_feed_to_staging",
    "stream_dedup_feed",
    "stream_upsert_orders",
    "stream_customer_sessions",
    "stream_dispatch_delays",
    "stream_orders_daily",
    "stream_category_sales",
    "stream_service_error_alerts",
]
