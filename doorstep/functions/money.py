"""Exact decimal arithmetic for monetary amounts.

Amounts stay unrounded until they are reported. Spark silently reduces the scale when a product
needs a precision above 38, so sums are cast to a lower precision before multiplication.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The share of revenue that the main marts count as profit.
PROFIT_MARGIN = Decimal("0.3")


def zero_if_null(col_name: str) -> Column:
    return F.zeroifnull(F.col(col_name))


def discount_factor(percent: str) -> Column:
    """Return the price multiplier for a percentage discount, treating null as no discount."""
    factor = (1 - F.col(percent) * F.lit(Decimal("0.01"))).cast("decimal(6,4)")
    return F.coalesce(factor, F.lit(Decimal(1)))


def gross_line_value() -> Column:
    """Return the line value before any discount."""
    return F.col("item_price") * F.col("item_quantity")


def line_value(quantity_col: str = "item_quantity") -> Column:
    """Return the item price times `quantity_col`, after the line-level discount."""
    return F.col("item_price") * F.col(quantity_col) * discount_factor("item_discount")


def net_value(total: Column) -> Column:
    """Apply the order-level discount to a sum of line values."""
    return total.cast("decimal(26,6)") * discount_factor("order_discount")


def amount_if_paid(amount: Column) -> Column:
    return F.when(F.col("paid_at").isNotNull(), amount).otherwise(0)


def revenue(total: Column) -> Column:
    """Return the discounted order total plus delivery cost, or 0 if the order is unpaid."""
    return amount_if_paid(net_value(total) + zero_if_null("delivery_cost"))


def profit(unrounded_revenue: Column) -> Column:
    return unrounded_revenue.cast("decimal(34,10)") * F.lit(PROFIT_MARGIN)


def round_money(amount: Column, digits: int = 15) -> Column:
    """Round to two decimal places, with ties away from zero (HALF_UP)."""
    return amount.cast(f"decimal({digits},2)")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    dividend, divisor = (
        F.col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
