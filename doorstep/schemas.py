"""The data model: column types, keys and constraints of the feed and the normalised tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
PRICE = DecimalType(10, 2)
PERCENT = DecimalType(5, 2)

LOADED_AT = "loaded_at"

# The denormalised feed: one row per order line and driver.
FEED_TYPES = {
    "order_id": LONG,
    "user_id": LONG,
    "user_phone": TEXT,
    "address_text": TEXT,
    "created_at": TIME,
    "paid_at": TIME,
    "delivery_started_at": TIME,
    "delivered_at": TIME,
    "canceled_at": TIME,
    "payment_type": TEXT,
    "item_id": LONG,
    "item_title": TEXT,
    "item_category": TEXT,
    "item_quantity": INT,
    "item_price": PRICE,
    "item_canceled_quantity": INT,
    "item_replaced_id": LONG,
    "order_discount": PERCENT,
    "item_discount": PERCENT,
    "order_cancellation_reason": TEXT,
    "driver_id": LONG,
    "driver_phone": TEXT,
    "delivery_cost": PRICE,
    "store_id": LONG,
    "store_address": TEXT,
}
FEED_COLUMNS = tuple(FEED_TYPES)

# A DataFrame export widens integers and converts every nullable numeric column to floating point.
EXPORT_TYPES = {
    **FEED_TYPES,
    "item_quantity": LONG,
    "item_price": DoubleType(),
    "item_canceled_quantity": DoubleType(),
    "item_replaced_id": DoubleType(),
    "order_discount": DoubleType(),
    "item_discount": DoubleType(),
    "driver_id": DoubleType(),
    "delivery_cost": DoubleType(),
}

# Maximum string lengths accepted by staging, in code points. Unlisted columns have no limit.
TEXT_LIMITS = {
    "user_phone": 50,
    "payment_type": 50,
    "item_title": 255,
    "item_category": 100,
    "order_cancellation_reason": 255,
    "driver_phone": 50,
}

# Columns that can be updated after an order is stored.
STATUS_TIMES = ("paid_at", "delivery_started_at", "delivered_at", "canceled_at")
ORDER_VALUE_COLUMNS = (
    "user_id",
    "store_id",
    "address_text",
    "created_at",
    *STATUS_TIMES,
    "payment_type",
    "order_discount",
    "order_cancellation_reason",
    "delivery_cost",
)
LINE_VALUE_COLUMNS = (
    "item_quantity",
    "item_price",
    "item_discount",
    "item_canceled_quantity",
    "item_replaced_id",
)
QUANTITY_COLUMNS = ("item_quantity", "item_canceled_quantity")
ASSIGNMENT_VALUE_COLUMNS = ("assigned_at", "removed_at", "is_final_driver")

_STORED_TYPES = {
    **FEED_TYPES,
    "order_item_id": LONG,
    "delivery_id": LONG,
    "assigned_at": TIME,
    "removed_at": TIME,
    "is_final_driver": BooleanType(),
    LOADED_AT: TIME,
}


def _build_schema(types: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


FEED_SCHEMA = _build_schema(FEED_TYPES)
EXPORT_SCHEMA = _build_schema(EXPORT_TYPES)
TEXT_FEED_SCHEMA = _build_schema({"line_no": LONG, "raw_line": TEXT})


@dataclass(frozen=True, eq=False)
class Entity:
    """A normalised table. Its first column is the primary key.

    File storage enforces no constraints, so `doorstep.quality` validates the ones declared here:
    `required` columns are non-null, `unique` columns form a composite unique key, `parents` maps
    each foreign key to the table it references, and `text_limits` sets maximum string lengths in
    code points.
    """

    name: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    unique: tuple[str, ...] = ()
    parents: Mapping[str, Entity] = field(default_factory=dict)
    text_limits: Mapping[str, int] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def values(self) -> tuple[str, ...]:
        return self.columns[1:]

    @property
    def table_name(self) -> str:
        return f"norm_{self.name}"

    @property
    def schema(self) -> StructType:
        return _build_schema(
            {name: _STORED_TYPES[name] for name in (*self.columns, LOADED_AT)}
        )


USERS = Entity(
    "users",
    columns=("user_id", "user_phone"),
    required=("user_id", "user_phone"),
    text_limits={"user_phone": 50},
)
STORES = Entity(
    "stores",
    columns=("store_id", "store_address"),
    required=("store_id", "store_address"),
)
ITEMS = Entity(
    "items",
    columns=("item_id", "item_title", "item_category"),
    required=("item_id", "item_title"),
    text_limits={"item_category": 255},
)
DRIVERS = Entity(
    "drivers",
    columns=("driver_id", "driver_phone"),
    required=("driver_id", "driver_phone"),
    text_limits={"driver_phone": 50},
)
ORDERS = Entity(
    "orders",
    columns=("order_id", *ORDER_VALUE_COLUMNS),
    required=("order_id", "user_id", "store_id", "address_text", "created_at"),
    parents={"user_id": USERS, "store_id": STORES},
    text_limits={"payment_type": 50},
)
ORDER_ITEMS = Entity(
    "order_items",
    columns=("order_item_id", "order_id", "item_id", *LINE_VALUE_COLUMNS),
    required=("order_item_id", "order_id", "item_id", "item_quantity", "item_price"),
    unique=("order_id", "item_id"),
    parents={"order_id": ORDERS, "item_id": ITEMS, "item_replaced_id": ITEMS},
)
DELIVERY_HISTORY = Entity(
    "delivery_history",
    columns=("delivery_id", "order_id", "driver_id", *ASSIGNMENT_VALUE_COLUMNS),
    required=("delivery_id", "order_id", "driver_id", "assigned_at"),
    parents={"order_id": ORDERS, "driver_id": DRIVERS},
)

DIMENSIONS = (USERS, STORES, ITEMS, DRIVERS)
ENTITIES = (*DIMENSIONS, ORDERS, ORDER_ITEMS, DELIVERY_HISTORY)
