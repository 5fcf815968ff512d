"""Expressions that marts use to derive an order's city from the store or customer address."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cities to match in store addresses, in priority order, and the fallback label.
STORE_CITIES = ("Москва", "Санкт-Петербург", "Казань")
UNKNOWN_CITY = "Неизвестно"


def store_city(address_col: str = "store_address") -> Column:
    """Return the first of `STORE_CITIES` in the address (case-sensitive), or `UNKNOWN_CITY`."""
    matches = [F.when(F.col(address_col).contains(city), city) for city in STORE_CITIES]
    return F.coalesce(*matches, F.lit(UNKNOWN_CITY))


def customer_city(address_col: str = "address_text") -> Column:
    """Return the trimmed text before the first comma in the address."""
    return F.trim(F.substring_index(address_col, ",", 1))
