"""Column expressions for order and order line status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two payment types in the data model: prepaid, and paid to the courier on delivery.
PREPAID = "Сразу"
PAY_ON_DELIVERY = "постоплата курьеру"
PAYMENT_TYPES = (PREPAID, PAY_ON_DELIVERY)

# Cancellation reasons attributed to the service: app error and payment problems.
SERVICE_ERROR_REASONS = ("Ошибка приложения", "Проблемы с оплатой")


def canonical_payment_type() -> Column:
    """Map values containing `PREPAID` (any case) to it, and others or null to `PAY_ON_DELIVERY`."""
    is_prepaid = F.col("payment_type").rlike(f"(?iu){PREPAID}")
    return F.when(is_prepaid, PREPAID).otherwise(PAY_ON_DELIVERY)


def is_service_error(reason_col: str = "order_cancellation_reason") -> Column:
    return F.coalesce(F.col(reason_col).isin(*SERVICE_ERROR_REASONS), F.lit(False))


def canceled_after_delivery() -> Column:
    return F.col("canceled_at") > F.col("delivered_at")


def assignment_start() -> Column:
    """Return the start time of the driver assignment on a feed row."""
    return F.coalesce("delivery_started_at", "created_at")


def order_end() -> Column:
    """Return the delivery time, falling back to the cancellation time; null for open orders."""
    return F.coalesce("delivered_at", "canceled_at")


def is_original_line() -> Column:
    """Return true for a line the customer ordered and false for a replacement line."""
    return F.col("item_replaced_id").isNull()
