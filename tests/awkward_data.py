"""Small input tables with a high density of edge cases.

All values are synthetic, including the phone numbers and the corrupted text lines. They are
sampled from small pools, so ties, duplicates, nulls and boundary values are common. Keys are
skewed: one store, user, item and driver each account for about a third of the rows.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from random import Random

from doorstep.schemas import EXPORT_TYPES, FEED_COLUMNS, FEED_TYPES

# Year end, cut-off dates, and an hour that daylight saving skips in New York.
TIMESTAMPS = [
    datetime(2024, 11, 30, 23, 30),
    datetime(2024, 12, 29, 23, 50),
    datetime(2024, 12, 31, 23, 30),
    datetime(2025, 1, 5, 12),
    datetime(2025, 1, 15, 23, 30),
    datetime(2025, 1, 28, 23, 30),
    datetime(2025, 1, 31, 23, 30),
    datetime(2025, 3, 9, 1, 50),
]
TICK = timedelta(microseconds=1)
TIME_GAPS = [timedelta(minutes=m) for m in (0, 0, 10, 10, 30, 30, 60, 95, 1440)] + [
    TICK,
    timedelta(minutes=10) + TICK,
    timedelta(minutes=30) + TICK,
]
PHONES = [
    "+7 900 000-00-01",
    "89000000001",
    "9000000002",
    "+79000000003",
    "0000000000",
    "12",
    "",
]
ADDRESSES = [
    "Москва, ул. А, д. 1",
    " Москва , ул. Б",
    "москва",
    ", ул. В",
    "",
    '\tКазань,"\\\n🙂',
]
STORE_ADDRESSES = ["Казань — Москва", "МОСКВА", "ТЦ, Санкт-Петербург", "Казань", ""]
PAYMENTS = ["Сразу", "СРАЗУ", "оплата сразу", "постоплата курьеру", "картой", "", None]
REASONS = [
    "Ошибка приложения",
    "Проблемы с оплатой",
    "ошибка приложения",
    "",
    None,
    None,
    None,
]
CATEGORIES = ["Рыба", "рыба", "", None, "～", "🙂" * 100]
PRICES = ["0.01", "0.05", "0.00", "-3.35", "99.99", "99.99", "1234567.89"]
DISCOUNTS = [None, "0", "50", "33.33", "100", "-5", "120.5"]
QUANTITIES = [1, 1, 1, 2, 2, 3, 0, -1]
FLOATS = [
    math.nan,
    math.inf,
    1.005,
    -2.675,
    0.5,
    999.995,
    999.994,
    1e8,
    2.0**31,
    2.0**63,
    -0.0,
]
CORRUPTED_FIELDS = [
    "12.0",
    "12.5",
    "1,5",
    " 7",
    "+7",
    "7.",
    "7\n",
    "-0",
    "1e3",
    "٣",
    "1.005",
    "999.995",
    "999.994" + "9" * 40,
    "0" * 50 + "7",
    "2147483648",
    "-9223372036854775808",
    "9223372036854775808",
    "2025-02-30 10:00:00",
    "2025-02-28 24:00:00",
    "2025-02-28 10:00:60",
    "1582-10-10 00:00:00",
    "2025-02-28T10:00:00",
    "2025-03-09 02:30:00.5",
    "2025-02-28 10:00:00.1234567",
    "a\tb",
]


class EdgeCaseGenerator(Random):
    def tables(self) -> dict[str, list[dict]]:
        orders = [self._order(order_id) for order_id in range(1, 301)]
        lines = [self._line(self._id(320, hot=0.1)) for _ in range(520)]
        # Resubmitted orders: the same customer, store and basket, a little later.
        for order in orders[:60]:
            id_override = {"order_id": order["order_id"] + 1000}
            orders.append(
                order
                | id_override
                | {"created_at": order["created_at"] + self.choice(TIME_GAPS)}
            )
            lines += [
                line | id_override
                for line in lines
                if line["order_id"] == order["order_id"]
            ]
        history = [
            self._assignment(orders[self._id(300, hot=0.1) - 1]) for _ in range(500)
        ]
        feed = [self._feed_row() for _ in range(500)]
        feed += self.choices(feed, k=100)
        raw_lines = ["\t".join(FEED_COLUMNS), "", *map(self._text, feed)]
        raw_lines += [
            "\t".join(field if name == target_column else "" for name in FEED_COLUMNS)
            for field in CORRUPTED_FIELDS
            for target_column in FEED_COLUMNS
        ]
        return {
            "deliveries_raw": feed,
            "deliveries_drop": [self._exported(row) for row in feed],
            "deliveries_text": [
                {"line_no": 2 * i, "raw_line": text} for i, text in enumerate(raw_lines)
            ],
            "norm_users": [
                {"user_id": i, "user_phone": self.choice(PHONES)} for i in range(1, 25)
            ],
            "norm_stores": [
                {"store_id": i, "store_address": address}
                for i, address in enumerate(STORE_ADDRESSES, 1)
            ],
            "norm_items": [
                {"item_id": i, "item_title": f"Товар {i % 5}"}
                | {"item_category": self.choice(CATEGORIES)}
                for i in range(1, 36)
            ],
            "norm_drivers": [
                {"driver_id": i, "driver_phone": PHONES[i]} for i in range(1, 5)
            ],
            "norm_orders": orders,
            "norm_order_items": [
                row | {"order_item_id": i} for i, row in enumerate(lines)
            ],
            "norm_delivery_history": [
                row | {"delivery_id": -i} for i, row in enumerate(history)
            ],
        }

    def _id(self, max_id: int, hot: float = 1 / 3) -> int:
        return 1 if self.random() < hot else self.randint(2, max_id)

    def _around(self, timestamp: datetime) -> datetime | None:
        return self.choice(
            [
                None,
                None,
                None,
                timestamp - TICK,
                *(timestamp + gap for gap in TIME_GAPS),
            ]
        )

    def _order(self, order_id: int) -> dict:
        created_at = self.choice(TIMESTAMPS) + self.choice(TIME_GAPS)
        return {
            "order_id": order_id,
            "user_id": self._id(30),
            "store_id": self._id(6),
            "address_text": self.choice(ADDRESSES),
            "created_at": created_at,
            "paid_at": self._around(created_at),
            "delivery_started_at": self._around(created_at),
            "delivered_at": self._around(created_at),
            "canceled_at": self.choice([None, self._around(created_at)]),
            "payment_type": self.choice(PAYMENTS),
            "order_discount": self.choice(DISCOUNTS),
            "order_cancellation_reason": self.choice(REASONS),
            "delivery_cost": self.choice([None, "0", "99.50"]),
        }

    def _line(self, order_id: int) -> dict:
        return {
            "order_id": order_id,
            "item_id": self._id(45),
            "item_quantity": self.choice(QUANTITIES),
            "item_price": self.choice(PRICES),
            "item_discount": self.choice(DISCOUNTS),
            "item_canceled_quantity": self.choice([None, None, 0, 1, 5, -1]),
            "item_replaced_id": self.choice([None, None, None, self._id(60)]),
        }

    def _assignment(self, order: dict) -> dict:
        assigned_at = self._around(order["created_at"]) or self.choice(TIMESTAMPS)
        return {
            "order_id": order["order_id"] + self.choice([0] * 20 + [5000]),
            "driver_id": self._id(6),
            "assigned_at": assigned_at,
            "removed_at": self._around(assigned_at),
            "is_final_driver": self.choice([True, False, None]),
        }

    def _feed_row(self) -> dict:
        order_id = self.randint(220, 400)
        row = self._order(order_id) | self._line(order_id)
        row |= {
            "user_phone": self.choice(PHONES[:2] if row["user_id"] % 3 else PHONES[2:]),
            "item_title": self.choice(
                ["Хлеб", "хлеб", " ", "я" * 255] * 5 + ["я" * 256]
            ),
            "item_category": self.choice(CATEGORIES),
            "driver_id": self._id(6),
            "driver_phone": self.choice(PHONES * 5 + ["7" * 51]),
            "store_address": self.choice(STORE_ADDRESSES),
        }
        return {
            name: None if self.random() < 0.04 else value for name, value in row.items()
        }

    def _exported(self, row: dict) -> dict:
        widened_columns = [
            name for name in FEED_COLUMNS if EXPORT_TYPES[name] != FEED_TYPES[name]
        ]
        widened_columns.remove("item_quantity")
        row = row | {
            name: None if row[name] is None else float(row[name])
            for name in widened_columns
        }
        if self.random() < 0.03:
            row["item_quantity"] = 2**31
        return row | {self.choice(widened_columns): self.choice(FLOATS)}

    def _text(self, row: dict) -> str:
        fields = [
            "" if row[name] is None else str(row[name]).strip("\t")
            for name in FEED_COLUMNS
        ]
        fields[self.randrange(len(fields))] = self.choice(CORRUPTED_FIELDS)
        return "\t".join(fields)
