"""Test data quality and analytics jobs on small inputs against hand-calculated results.

The inputs cover each job's edge cases: ties, nulls, exact thresholds, half cents and year ends.
All phone numbers are synthetic.
"""

from datetime import datetime
from typing import NamedTuple

import pytest

from doorstep import jobs
from tests.support import (
    feed_row,
    line,
    order,
    collect_sorted,
    started_ahead,
    write_inputs,
)

NOON, ONE, TWO = (f"2025-01-10 {hour}:00" for hour in (12, 13, 14))
HALF_CENTS = {"item_price": "0.05", "item_discount": "50"}
PAYMENT_FAILURE = {"order_cancellation_reason": "Проблемы с оплатой"}


class Example(NamedTuple):
    """A job test case. `answer` holds a header line, then the expected rows matching `where`."""

    tables: dict[str, list[dict]]
    answer: str
    where: str = "true"


def history(*assignments: tuple) -> list[dict]:
    columns = ("order_id", "driver_id", "assigned_at", "removed_at", "is_final_driver")
    return [dict(zip(columns, row), delivery_id=n) for n, row in enumerate(assignments)]


def items(categories: dict[int, str | None]) -> list[dict]:
    return [
        {"item_id": i, "item_title": "", "item_category": c}
        for i, c in categories.items()
    ]


def basket_lines(*baskets: tuple[int, ...]) -> list[dict]:
    return [
        line(n, item_id) for n, basket in enumerate(baskets, 1) for item_id in basket
    ]


def replacement_lines(*pairs: tuple[int, int]) -> list[dict]:
    return [
        line(n, new, item_replaced_id=old) for n, (old, new) in enumerate(pairs, 100)
    ]


def orders_at(*timestamps: str) -> list[dict]:
    return [order(n, timestamp) for n, timestamp in enumerate(timestamps, 1)]


def paid_order(order_id: int, day: str, delivery_cost: str | None, **overrides) -> dict:
    return order(order_id, day, paid_at=day, delivery_cost=delivery_cost, **overrides)


EXAMPLES = {
    "feed_warehouse_diff": Example(
        {
            "norm_orders": [
                order(1, paid_at=NOON, payment_type="Сразу", order_discount="0"),
                order(2, payment_type="Сразу", order_discount="0", delivery_cost="0"),
                order(3),
            ],
            "deliveries_raw": [
                feed_row(1, paid_at=NOON, user_id=9),
                feed_row(1, delivered_at=ONE, store_id=2, payment_type=None),
                feed_row(2, payment_type="картой СРАЗУ"),
                feed_row(2, created_at=TWO, user_id=None),
                feed_row(4),
            ],
        },
        """order_id, column_name, change_kind, applied
        1, store_id, changed, False
        1, paid_at, cleared, True
        1, delivered_at, filled, True
        1, payment_type, changed, False
        1, delivery_cost, filled, False""",
    ),
    "normalize_distinct": Example(
        {
            "deliveries_raw": [
                feed_row(1),
                feed_row(1),
                feed_row(2, driver_id=None, user_phone=""),
            ]
        },
        """table_name, row_count, null_key_rows, distinct_keys, repeated_keys
        users, 2, 0, 1, 1
        stores, 1, 0, 1, 0
        items, 1, 0, 1, 0
        drivers, 2, 1, 1, 0
        orders, 2, 0, 2, 0
        order_items, 3, 0, 2, 1""",
    ),
    "user_phone_history": Example(
        {
            "deliveries_raw": [
                feed_row(1, created_at=f"2025-01-0{day}", user_phone=phone)
                for day, phone in [
                    (1, "a"),
                    (1, "b"),
                    (2, "b"),
                    (3, "a"),
                    (4, ""),
                    (5, "b"),
                ]
            ]
        },
        """version_no, user_phone, valid_from, valid_to, is_current
        1, b, 2025-01-01 00:00, 2025-01-03 00:00, False
        2, a, 2025-01-03 00:00, 2025-01-05 00:00, False
        3, b, 2025-01-05 00:00, None, True""",
    ),
    "check_attribute_conflicts": Example(
        {
            "deliveries_raw": [
                feed_row(1, item_category=c) for c in ("b", "b", "B", "B", "", None)
            ]
        },
        """attribute_name, value_count, row_count, commonest_value, commonest_rows
        item_category, 3, 5, B, 2""",
    ),
    "check_duplicate_keys": Example(
        {
            "deliveries_raw": [
                feed_row(1),
                feed_row(1),
                feed_row(2),
                feed_row(2, 2, paid_at=ONE),
            ],
            "norm_delivery_history": history(
                (1, 1, NOON), (1, 1, NOON, ONE), (1, 2, NOON)
            ),
        },
        """check_name, order_id, other_id, row_count, variants
        feed_line, 1, 1, 2, 1
        feed_order, 2, None, 2, 2
        stored_assignment, 1, 1, 2, 2""",
    ),
    "check_order_timeline": Example(
        {
            "norm_orders": [
                order(
                    1,
                    delivery_started_at=ONE,
                    delivered_at=ONE,
                    canceled_at=ONE,
                    **PAYMENT_FAILURE,
                ),
                order(2, paid_at="2025-01-09", delivered_at=ONE, canceled_at=NOON),
                order(
                    3,
                    delivery_started_at=TWO,
                    delivered_at=ONE,
                    order_cancellation_reason="",
                ),
            ],
            "norm_delivery_history": history(
                *(
                    (o, driver, NOON, None, True)
                    for o, driver in [(1, 1), (1, 1), (3, 1), (3, 2)]
                )
            ),
        },
        """order_id, rule_name
        2, before_creation
        2, delivered_without_start
        2, delivered_after_cancel
        2, reason_mismatch
        2, no_final_driver
        3, delivered_before_start
        3, reason_mismatch
        3, several_final_drivers""",
    ),
    "check_city_rules": Example(
        {
            "norm_stores": [
                {"store_id": 1, "store_address": "Казань, трасса Москва — Уфа"}
            ],
            "norm_orders": [
                order(1, address_text=" Москва , ул. Новая"),
                order(2, address_text="москва"),
                order(3, address_text=", ул. Новая", store_id=9),
            ],
        },
        """store_city, address_city, order_count, store_count, order_share, cities_agree
        Москва, Москва, 1, 1, 0.5, True
        Москва, москва, 1, 1, 0.5, False
        None, , 1, 1, 1, False""",
    ),
    "check_daily_volume": Example(
        {
            "norm_orders": [
                *orders_at(
                    *(f"2025-01-{d:02}" for d in (1, 8, 8, 15, 15, 22, 22, 22, 22, 29))
                ),
                order(99, "2025-01-30", store_id=2),
            ]
        },
        """store_id, order_date, order_count, usual_count, verdict
        1, 2025-01-28, 0, None, unknown
        1, 2025-01-29, 1, 2, low
        1, 2025-01-30, 0, 0, unknown
        2, 2025-01-30, 1, None, unknown""",
        where="order_date >= '2025-01-28'",
    ),
    "product_extremes_by_period": Example(
        {
            "norm_orders": orders_at("2024-12-31", "2025-01-01"),
            "norm_order_items": [
                *basket_lines((1, 2), (2,)),
                line(2, 3, item_replaced_id=1),
            ],
        },
        """period_kind, period_start, items_sold, top_item_id, top_units, worst_item_id
        day, 2024-12-31, 2, 1, 1, 2
        day, 2025-01-01, 1, 2, 1, 2
        week, 2024-12-30, 2, 2, 2, 1
        month, 2024-12-01, 2, 1, 1, 2
        month, 2025-01-01, 1, 2, 1, 2""",
    ),
    "category_monthly_share": Example(
        {
            "norm_items": items({1: "a", 2: None}),
            "norm_orders": orders_at("2024-12-31", "2025-01-01", "2025-03-01"),
            "norm_order_items": [
                *(line(1, 1), line(1, 2, item_price="30"), line(1, 9)),
                *(line(2, 2, item_price="45"), line(3, 2, **HALF_CENTS)),
            ],
        },
        """month_start, item_category, turnover, turnover_share, previous_turnover, growth
        2024-12-01, a, 10.00, 0.25, None, None
        2024-12-01, None, 30.00, 0.75, None, None
        2025-01-01, None, 45.00, 1, 30.00, 0.5
        2025-03-01, None, 0.03, 1, None, None""",
    ),
    "item_abc_classes": Example(
        {
            "norm_order_items": [
                line(1, i, item_price=p) for i, p in enumerate([0, 80, 10, 5, 5])
            ]
        },
        """item_id, turnover_rank, running_share, abc_class
        1, 1, 0.8, A
        2, 2, 0.9, B
        3, 3, 0.95, B
        4, 4, 1, C""",
    ),
    "item_price_changes": Example(
        {
            "norm_orders": orders_at(
                *(f"2025-01-0{day}" for day in (1, 1, 3, 3, 3, 4, 9))
            ),
            "norm_order_items": [
                line(n, 1, item_price=price)
                for n, price in enumerate([5, 0, 8, 8, 3, 8, 6], 1)
            ],
        },
        """change_date, previous_date, old_price, new_price, change_ratio
        2025-01-03, 2025-01-01, 0.00, 8.00, None
        2025-01-09, 2025-01-04, 8.00, 6.00, -0.25""",
    ),
    "basket_item_pairs": Example(
        {
            "norm_order_items": [
                *basket_lines((1, 2, 3), (1, 2, 3), (1, 2), (1,), (4,), (4,)),
                *(line(n, 3, item_replaced_id=4) for n in (3, 7)),
            ]
        },
        """item_a, item_b, pair_orders, confidence_a_to_b, confidence_b_to_a, lift
        1, 2, 3, 0.75, 1, 1.5""",
    ),
    "frequent_baskets": Example(
        {"norm_order_items": basket_lines(*[(1, 2, 3)] * 5, (1, 2), *[(4, 5)] * 4)},
        """item_ids, set_size, order_count, support
        [1, 2], 2, 6, 0.6
        [1, 3], 2, 5, 0.5
        [2, 3], 2, 5, 0.5
        [1, 2, 3], 3, 5, 0.5""",
    ),
    "driver_daily_workload": Example(
        {
            "norm_delivery_history": history(
                *[(1, 1, NOON, ONE, True)] * 2,
                (2, 1, ONE, TWO),
                (3, 1, "2025-01-10 23:30", "2025-01-11 00:30"),
                (4, 2, TWO, ONE),
            )
        },
        """driver_id, orders_assigned, orders_finished, stretch_count, busy_seconds
        1, 3, 1, 2, 10800
        2, 1, 0, 0, 0""",
    ),
    "driver_handovers": Example(
        {
            "norm_orders": [order(1)],
            "norm_delivery_history": history(
                (1, 2, NOON),
                (1, 1, NOON),
                (1, 2, ONE),
                (1, 1, TWO),
                (9, 1, NOON),
                (9, 2, ONE),
            ),
        },
        """handover_no, from_driver_id, to_driver_id, handed_at, held_seconds, order_delivered
        1, 1, 2, 2025-01-10 12:00, 0, False
        2, 2, 1, 2025-01-10 14:00, 7200, False""",
    ),
    "rolling_30d_customers": Example(
        {"norm_orders": orders_at("2025-01-01", "2025-01-01", "2025-02-01")},
        """report_date, active_customers, repeat_customers, new_customers
        2025-01-30, 1, 1, 1
        2025-01-31, 0, 0, 0
        2025-02-01, 1, 0, 0""",
        where="report_date >= '2025-01-30'",
    ),
    "customer_cohort_retention": Example(
        {
            "norm_orders": [
                *orders_at("2024-12-30", "2025-01-05 23:59", "2025-01-13"),
                order(4, "2025-01-01", user_id=2),
            ]
        },
        """cohort_week, week_no, cohort_size, active_customers, order_count, retention
        2024-12-30, 0, 2, 2, 3, 1
        2024-12-30, 1, 2, 0, 0, 0
        2024-12-30, 2, 2, 1, 1, 0.5""",
    ),
    "customer_rfm_scores": Example(
        {
            "norm_orders": [
                *(paid_order(1, "2025-01-01", "5"), paid_order(2, "2025-01-10", "5")),
                paid_order(3, "2025-01-10", "10", user_id=2),
                paid_order(4, "2025-01-08", None, user_id=3, order_discount="50"),
                order(5, "2025-01-20", user_id=4),
            ],
            "norm_order_items": [line(4, 1, item_price="0.05")],
        },
        """user_id, recency_days, revenue, recency_score, frequency_score, revenue_score
        1, 0, 10.00, 2, 4, 2
        2, 0, 10.00, 2, 1, 2
        3, 2, 0.03, 1, 1, 1""",
    ),
    "double_submitted_orders": Example(
        {
            "norm_orders": orders_at(
                NOON,
                NOON,
                "2025-01-10 12:10",
                "2025-01-10 12:20:00.000001",
                NOON,
                NOON,
                NOON,
            ),
            "norm_order_items": [
                *basket_lines(*[(1,)] * 4),
                line(5, 1, item_quantity=2),
            ],
        },
        """order_id, previous_order_id, gap_seconds, line_count
        2, 1, 0, 1
        3, 2, 600, 1""",
    ),
    "linked_accounts": Example(
        {
            "norm_users": [
                {"user_id": n, "user_phone": phone}
                for n, phone in enumerate(
                    [
                        "+7 (900) 000-00-01",
                        "89000000001",
                        "9000000002",
                        "0" * 10,
                        "0" * 10,
                    ],
                    1,
                )
            ],
            "deliveries_raw": [feed_row(1, user_id=2, user_phone="+79000000002")],
        },
        """user_id, group_id, group_size, number_count
        1, 1, 3, 1
        2, 1, 3, 2
        3, 1, 3, 1
        4, 4, 1, 0
        5, 5, 1, 0""",
    ),
    "cancellation_breakdown": Example(
        {
            "norm_orders": [
                order(1, canceled_at=NOON),
                order(
                    2,
                    delivery_started_at=ONE,
                    delivered_at=ONE,
                    canceled_at=ONE,
                    **PAYMENT_FAILURE,
                ),
                order(3, delivered_at=ONE, canceled_at=TWO, **PAYMENT_FAILURE),
                order(4, **PAYMENT_FAILURE),
            ],
            "norm_order_items": [line(n, 1, **HALF_CENTS) for n in (2, 3, 4)],
        },
        """reason, is_service_error, before_dispatch, on_the_way, after_delivery, lost_turnover
        None, False, 1, 0, 0, 0.00
        Проблемы с оплатой, True, 0, 1, 1, 0.05""",
    ),
    "delivery_time_percentiles": Example(
        {
            "norm_orders": [
                order(n, delivered_at=timestamp)
                for n, timestamp in enumerate(
                    [NOON, ONE, TWO, "2025-01-10 11:59", None]
                )
            ]
        },
        """delivered_orders, p50_minutes, p90_minutes, p99_minutes, within_hour_share
        3, 60, 108, 118.8, 0.666667""",
    ),
    "store_peak_deliveries": Example(
        {
            "norm_orders": [
                order(
                    1,
                    delivery_started_at="2025-01-10 22:00",
                    delivered_at="2025-01-10 23:00",
                ),
                order(
                    2,
                    delivery_started_at="2025-01-10 23:00",
                    canceled_at="2025-01-11 01:00",
                ),
                order(
                    3,
                    delivery_started_at="2025-01-10 23:30",
                    delivered_at="2025-01-11 00:00",
                ),
            ]
        },
        """report_date, delivery_count, peak_deliveries, peak_at
        2025-01-10, 3, 2, 2025-01-10 23:30
        2025-01-11, 1, 1, 2025-01-11 00:00""",
    ),
    "orders_rollup": Example(
        {
            "norm_stores": [{"store_id": 1, "store_address": "Казань"}],
            "norm_orders": [
                paid_order(1, "2024-12-30", "5"),
                order(2, "2024-12-31", store_id=9, delivery_cost="7"),
                paid_order(3, "2025-01-01", "9"),
            ],
        },
        """place_kind, city, store_id, total_orders, unique_customers, revenue
        store, Казань, 1, 1, 1, 5.00
        store, Неизвестно, 9, 1, 1, 0.00
        city, Казань, None, 1, 1, 5.00
        city, Неизвестно, None, 1, 1, 0.00
        all, None, None, 2, 1, 5.00""",
        where="period_kind = 'year' AND period_start = '2024-01-01'",
    ),
    "store_revenue_trend": Example(
        {
            "norm_orders": [
                paid_order(1, "2024-12-25", "70"),
                paid_order(2, "2024-12-31", "7"),
                paid_order(3, "2025-01-01", "14"),
            ]
        },
        """order_date, revenue, mean_7d, month_to_date, week_change
        2024-12-25, 70.00, 70, 70.00, None
        2024-12-26, 0.00, 35, 70.00, None
        2024-12-31, 7.00, 11, 77.00, None
        2025-01-01, 14.00, 3, 14.00, -56.00""",
        where="order_date NOT BETWEEN '2024-12-27' AND '2024-12-30'",
    ),
    "item_substitutes": Example(
        {
            "norm_items": items({1: "a", 2: "A", 3: None, 5: "a"}),
            "norm_order_items": [
                *replacement_lines((1, 1), (1, 2), (1, 3), (1, 4), (1, 5)),
                line(1, 5, item_replaced_id=1, item_canceled_quantity=1),
            ],
        },
        """substitute_id, substitute_rank, line_count, canceled_lines, line_share, same_category
        5, 1, 2, 1, 0.4, True
        2, 2, 1, 0, 0.2, False
        3, 3, 1, 0, 0.2, None""",
    ),
    "substitution_groups": Example(
        {"norm_order_items": replacement_lines((2, 1), (1, 2), (3, 2), (7, 7), (9, 8))},
        """item_id, group_id, group_size, neighbour_count
        1, 1, 3, 1
        2, 1, 3, 2
        3, 1, 3, 1
        8, 8, 2, 1
        9, 8, 2, 1""",
    ),
    "nearest_selling_substitute": Example(
        {
            "norm_orders": orders_at("2025-01-03 23:59", "2025-01-04", NOON),
            "norm_order_items": [
                *basket_lines((2,), (3,), (4,)),
                *replacement_lines((1, 2), (2, 4), (2, 3), (3, 4), (5, 6), (6, 5)),
            ],
        },
        """item_id, substitute_id, hops
        1, 3, 2
        2, 3, 1
        5, None, None
        6, None, None""",
    ),
}


def as_text(value) -> str:
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M}"
    return f"{value:g}" if isinstance(value, float) else str(value)


@pytest.fixture(scope="module")
def answer_of(request, cluster, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_example(job: str) -> list[str]:
        tables, expected_text, predicate = EXAMPLES[job]
        result_df = getattr(jobs, job)(
            cluster, write_inputs(root / job, **tables)
        ).where(predicate)
        columns = expected_text.splitlines()[0].split(", ")
        return [
            ", ".join(map(as_text, row)) for row in collect_sorted(result_df, *columns)
        ]

    with started_ahead(request, run_example) as get_result:
        yield get_result


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_matches_hand_calculated_result(answer_of, job):
    _, *expected = map(str.strip, EXAMPLES[job].answer.splitlines())
    assert sorted(answer_of(job=job)) == sorted(expected)
