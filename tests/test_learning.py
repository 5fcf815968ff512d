"""Tests for the ML models on held-out data and on inputs with no training data."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import mean, median

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from doorstep import jobs
from doorstep.learning.categories import CategoryModel, tokenize_titles
from doorstep.learning.order_model import OrderModel, add_checkout_features
from doorstep.learning.recommendations import PRIOR_ITEMS
from doorstep.sources.warehouse import Warehouse
from tests.awkward_data import EdgeCaseGenerator
from tests.support import (
    make_dataframe,
    line,
    order,
    read_published,
    collect_sorted,
    run_sql,
    write_inputs,
)

CUT_OFF = datetime(2025, 2, 1)


def area_under_roc(labels: list[bool], scores: list[float]) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    positive = scores[labels]
    negative = np.sort(scores[~labels])
    doubled_ranks = negative.searchsorted(positive, "left") + negative.searchsorted(
        positive, "right"
    )
    return doubled_ranks.mean() / 2 / len(negative)


@pytest.mark.parametrize(
    "tables, least_area", [("medium_data", 0.58), ("large_data", 0.62)]
)
def test_cancellation_model_meets_min_auc_and_is_calibrated(
    request, spark, out, tables, least_area
):
    data_dir = request.getfixturevalue(tables)
    order_ids, labels, probabilities = zip(
        *collect_sorted(jobs.predict_cancellation(spark, data_dir, out))
    )
    holdout = run_sql(
        data_dir, f"FROM norm_orders WHERE created_at >= '{CUT_OFF}' ORDER BY order_id"
    )
    assert (
        list(zip(order_ids, labels))
        == holdout.select("order_id, canceled_at IS NOT NULL").fetchall()
    )
    auc = area_under_roc(labels, probabilities)
    assert auc >= least_area
    assert mean(probabilities) == pytest.approx(mean(labels), abs=0.04)
    metrics = read_published(spark, out, "cancellation_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)

    saved_model = OrderModel.load(spark, metrics.model_path, LogisticRegressionModel)
    warehouse = Warehouse(spark, data_dir)
    features_df = add_checkout_features(
        warehouse.orders.where(f"order_id = {order_ids[0]}"), warehouse.lines
    )
    assert saved_model.predict(features_df).first().probability[1] == pytest.approx(
        probabilities[0]
    )


def test_delivery_time_predictions_beat_median_baseline(spark, medium_data):
    train_minutes = run_sql(
        medium_data,
        f"""SELECT epoch(delivered_at - created_at) / 60 FROM norm_orders
        WHERE created_at < '{CUT_OFF}' AND delivered_at >= created_at""",
    )
    baseline = median(row[0] for row in train_minutes.fetchall())
    predictions = collect_sorted(jobs.predict_delivery_minutes(spark, medium_data))
    labelled = [
        (actual, predicted)
        for _, actual, predicted in predictions
        if actual is not None
    ]
    assert len(labelled) >= 500
    mae = mean(abs(actual - predicted) for actual, predicted in labelled)
    assert mae <= 0.8 * mean(abs(actual - baseline) for actual, _ in labelled)


@pytest.mark.parametrize(
    "job, highest",
    [("predict_cancellation", 1), ("predict_delivery_minutes", math.inf)],
)
def test_predictions_cover_edge_case_orders_without_target_leakage(
    spark, awkward_data, tmp_path, job, highest
):
    tables = EdgeCaseGenerator(1).tables()
    holdout_ids = {
        row["order_id"] for row in tables["norm_orders"] if row["created_at"] >= CUT_OFF
    }
    post_checkout_columns = [
        "paid_at",
        "delivery_started_at",
        "delivered_at",
        "canceled_at",
    ]
    post_checkout_columns += [
        "order_cancellation_reason",
        "item_canceled_quantity",
        "item_replaced_id",
    ]
    for row in tables["norm_orders"] + tables["norm_order_items"]:
        if row["order_id"] in holdout_ids:
            row.update(dict.fromkeys(row.keys() & post_checkout_columns))

    def get_predictions(data_dir: str) -> dict[int, float]:
        return {
            row[0]: row[2]
            for row in collect_sorted(getattr(jobs, job)(spark, data_dir))
        }

    predictions = get_predictions(awkward_data)
    assert predictions.keys() == holdout_ids
    assert all(0 < value < highest for value in predictions.values())
    assert get_predictions(write_inputs(tmp_path, **tables)) == pytest.approx(
        predictions
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        ("predict_cancellation", (1, False, 0.1)),
        ("predict_delivery_minutes", (1, None, 60)),
    ],
)
def test_predictions_fall_back_to_default_without_training_data(
    spark, tmp_path, empty_data, job, expected
):
    data_dir = write_inputs(tmp_path, norm_orders=[order(1, CUT_OFF)])
    assert collect_sorted(getattr(jobs, job)(spark, data_dir)) == [expected]
    assert getattr(jobs, job)(spark, empty_data).isEmpty()


def test_cancellation_risk_is_zero_without_positive_training_labels(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, norm_orders=[order(1), order(2), order(3, CUT_OFF)]
    )
    assert collect_sorted(jobs.predict_cancellation(spark, data_dir)) == [
        (3, False, 0.0)
    ]


@pytest.mark.parametrize(
    "tables, most_error", [("medium_data", 1.1), ("large_data", 0.9)]
)
def test_forecast_mae_relative_to_four_week_mean_baseline(
    request, spark, out, tables, most_error
):
    data_dir = request.getfixturevalue(tables)
    as_of = date(2025, 2, 15)
    counts = Counter(
        run_sql(
            data_dir, "SELECT store_id, created_at::DATE FROM norm_orders"
        ).fetchall()
    )
    stores = sorted({store for store, day in counts if day < as_of})
    baseline = {
        s: mean(counts[s, as_of - timedelta(n)] for n in range(1, 29)) for s in stores
    }
    store_days = [(store, as_of + timedelta(n)) for store in stores for n in range(14)]

    forecast = collect_sorted(jobs.forecast_store_orders(spark, data_dir, out))
    assert [row[:3] for row in forecast] == [(*key, counts[key]) for key in store_days]
    mae = mean(abs(actual - predicted) for *_, actual, predicted in forecast)
    baseline_mae = mean(abs(counts[key] - baseline[key[0]]) for key in store_days)
    assert mae <= most_error * baseline_mae
    metrics = read_published(spark, out, "order_forecast_quality").first()
    assert metrics[1:3] == pytest.approx((mae, baseline_mae))


def test_forecast_trains_only_on_orders_before_as_of_date(spark, tmp_path):
    history = [order(n, datetime(2025, 1, 1) + timedelta(n)) for n in range(14)]
    spike = [order(100 + n, "2025-01-15", store_id=1 + n % 2) for n in range(50)]
    data_dir = write_inputs(tmp_path, norm_orders=history + spike)
    forecast = collect_sorted(
        jobs.forecast_store_orders(spark, data_dir, as_of=date(2025, 1, 15), days=1)
    )
    assert forecast == [(1, date(2025, 1, 15), 25, pytest.approx(1))]


def split_purchases(data_dir: str) -> tuple[dict[int, set[int]], set[tuple[int, int]]]:
    """Split purchases at the cut-off into training items per user and holdout (user, item) pairs."""
    rows = run_sql(
        data_dir,
        """SELECT user_id, item_id, created_at
        FROM norm_order_items JOIN norm_orders USING (order_id) JOIN norm_items USING (item_id)
        WHERE item_replaced_id IS NULL""",
    ).fetchall()
    items_by_user = defaultdict(set)
    for user, item, created_at in rows:
        if created_at < CUT_OFF:
            items_by_user[user].add(item)
    return items_by_user, {
        (user, item) for user, item, created_at in rows if created_at >= CUT_OFF
    }


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_recommends_top_scoring_unpurchased_items(spark, data_dirs, tables, out):
    data_dir = data_dirs[tables]
    items_by_user, holdout_pairs = split_purchases(data_dir)
    category = dict(
        run_sql(data_dir, "SELECT item_id, item_category FROM norm_items").fetchall()
    )
    buyer_counts = Counter(item for items in items_by_user.values() for item in items)
    category_sales = Counter(category[item] for item in buyer_counts.elements())
    total_sales = buyer_counts.total()
    recommendations = defaultdict(list)
    for user, *recommendation in collect_sorted(
        jobs.recommend_items(spark, data_dir, out)
    ):
        recommendations[user].append(recommendation)
    assert recommendations.keys() <= items_by_user.keys()

    hits = best_seller_hits = 0
    for user, items in items_by_user.items():
        user_purchases = Counter(category[item] for item in items)
        affinity = {
            c: (user_purchases[c] + PRIOR_ITEMS * n / total_sales) / n
            for c, n in category_sales.items()
        }
        scores = {
            item: buyer_counts[item]
            * affinity[category[item]]
            / (len(items) + PRIOR_ITEMS)
            for item in buyer_counts.keys() - items
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        ranks, recommended, actual_scores = (
            zip(*recommendations[user]) if recommendations[user] else ((), (), ())
        )
        assert ranks == tuple(range(1, len(set(recommended)) + 1))
        assert (
            list(actual_scores)
            == pytest.approx(top_scores)
            == [scores[item] for item in recommended]
        )
        best_sellers = sorted(scores, key=lambda item: (-buyer_counts[item], item))[:10]
        hits += sum((user, item) in holdout_pairs for item in recommended)
        best_seller_hits += sum((user, item) in holdout_pairs for item in best_sellers)

    assert read_published(spark, out, "recommendations_quality").first()[:2] == (
        hits,
        best_seller_hits,
    )
    assert hits > best_seller_hits or tables != "sample"


def test_recommendations_beat_best_seller_baseline_on_large_data(
    spark, large_data, out
):
    jobs.recommend_items(spark, large_data, out)
    metrics = read_published(spark, out, "recommendations_quality").first()
    assert metrics.hits > metrics.best_seller_hits


@pytest.mark.parametrize("tables", ["medium_data", "large_data"])
def test_segments_have_low_within_cluster_variance(request, spark, out, tables):
    data_dir = request.getfixturevalue(tables)
    expected_features = run_sql(
        data_dir,
        """SELECT user_id, count(*), max(max(created_at::DATE)) OVER () - max(created_at::DATE),
            avg((SELECT count(*) FROM norm_order_items WHERE order_id = norm_orders.order_id))
        FROM norm_orders GROUP BY user_id ORDER BY user_id""",
    )
    actual = np.array(collect_sorted(jobs.customer_segments(spark, data_dir, out)))
    assert np.allclose(actual[:, :4], expected_features.fetchall(), rtol=0)

    log_features = np.log1p(actual[:, 1:4])
    segments = actual[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == n].mean(axis=0) for n in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= (points**2).sum() / 2
    published = collect_sorted(
        read_published(spark, out, "segment_centres"),
        "segment_no",
        "customers",
        "centre",
    )
    assert [row[1] for row in published] == list(np.bincount(segments))
    assert np.allclose([row[2] for row in published], centroids)


@pytest.mark.parametrize("customers", [0, 1, 7])
def test_identical_customers_share_a_segment(spark, tmp_path, customers):
    data_dir = write_inputs(
        tmp_path, norm_orders=[order(n, user_id=n) for n in range(customers)]
    )
    actual = collect_sorted(jobs.customer_segments(spark, data_dir))
    assert actual == [(n, 1, 0, 0.0, 0) for n in range(customers)]


@pytest.mark.parametrize(
    "tables, least_right", [("medium_data", 0.7), ("large_data", 0.9)]
)
def test_category_model_meets_min_holdout_accuracy(
    request, spark, out, tables, least_right
):
    predictions = collect_sorted(
        jobs.fill_item_categories(spark, request.getfixturevalue(tables), out)
    )
    accuracy = mean(
        label == predicted
        for _, role, label, predicted in predictions
        if role == "held_out"
    )
    assert accuracy >= least_right
    assert read_published(
        spark, out, "item_category_quality"
    ).first().accuracy == pytest.approx(accuracy)


def test_category_model_is_fitted_on_training_titles_only(spark, tmp_path, out):
    items = [
        (1, "Хлеб ржаной", "Выпечка"),
        (2, "Хлеб белый", "Выпечка"),
        (3, "Кефир", "Молочное"),
        (5, "  КЕФИР ", "Только в проверке"),
        (6, "кефир", ""),
        (10, "?!", None),
    ]
    rows = [
        dict(zip(["item_id", "item_title", "item_category"], item)) for item in items
    ]
    result_df = jobs.fill_item_categories(
        spark, write_inputs(tmp_path, norm_items=rows), out
    )
    assert collect_sorted(result_df, "item_id", "item_role", "predicted_category")[
        2:
    ] == [
        (3, "train", "Молочное"),
        (5, "held_out", "Молочное"),
        (6, "unlabelled", "Молочное"),
        (10, "unlabelled", "Выпечка"),
    ]
    model_path = read_published(spark, out, "item_category_quality").first().model_path
    saved_model = CategoryModel.load(spark, model_path)
    new_item_df = tokenize_titles(
        make_dataframe(spark, [("хлеб",)], "item_title string")
    )
    assert collect_sorted(saved_model.transform(new_item_df), "predicted_category") == [
        ("Выпечка",)
    ]


def test_predicted_category_is_null_without_labelled_items(spark, tmp_path):
    data_dir = write_inputs(tmp_path, norm_items=[{"item_id": 1, "item_title": "Хлеб"}])
    assert collect_sorted(jobs.fill_item_categories(spark, data_dir)) == [
        (1, "unlabelled", None, None)
    ]


def test_flags_injected_abusers_but_not_high_volume_or_one_off_customers(
    cluster, tmp_path
):
    refunded = {"delivered_at": "2025-01-10 13:00", "canceled_at": "2025-01-10 14:00"}
    high_volume_user = 1
    one_off_user = 2
    refund_abuser = 3
    discount_abuser = 4
    order_specs = (
        [(high_volume_user, refunded)] * 9
        + [(high_volume_user, {})] * 300
        + [(one_off_user, refunded)]
    )
    order_specs += [(refund_abuser, refunded)] * 8 + [
        (discount_abuser, {"order_discount": "30"})
    ] * 4
    order_specs += [(user, {}) for user in range(10, 200)]
    orders = [
        order(n, user_id=user, **overrides)
        for n, (user, overrides) in enumerate(order_specs)
    ]
    assignments = [(n, n % 10) for n in range(len(orders))] + [
        (n, 99) for n in range(20, 40)
    ]
    data_dir = write_inputs(
        tmp_path,
        norm_orders=orders,
        norm_order_items=[line(n, 1) for n in range(400)],
        norm_delivery_history=[
            {"order_id": n, "driver_id": driver} for n, driver in assignments * 2
        ],
    )
    scores_df = jobs.score_cancellation_abuse(cluster, data_dir)
    columns = ["role", "review_rank", "person_id", "main_signal", "value_at_risk"]
    assert collect_sorted(scores_df.where("beyond_chance"), *columns) == [
        ("customer", 1, refund_abuser, "late_cancellations", 80),
        ("customer", 2, discount_abuser, "deep_discounts", 0),
        ("driver", 1, 99, "handovers", 0),
    ]


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_every_customer_gets_a_finite_abuse_score_and_a_rank(spark, data_dirs, tables):
    scores_df = jobs.score_cancellation_abuse(spark, data_dirs[tables]).where(
        "role = 'customer'"
    )
    ranked = collect_sorted(scores_df, "review_rank", "person_id", "score")
    users = run_sql(
        data_dirs[tables], "SELECT DISTINCT user_id FROM norm_orders"
    ).fetchall()
    assert sorted(row[1:2] for row in ranked) == sorted(users)
    assert [row[0] for row in ranked] == list(range(1, len(users) + 1))
    assert all(math.inf > a[2] >= b[2] >= 0 for a, b in zip(ranked, ranked[1:]))


def test_category_model_handles_many_classes_and_single_occurrence_tokens(
    spark, tmp_path
):
    names = [
        str(n).translate(str.maketrans("0123456789", "абвгдежзик"))
        for n in range(10_001)
    ]
    items = [
        {"item_id": 5 * n + 1, "item_title": name, "item_category": name}
        for n, name in enumerate(names)
    ]
    result_df = jobs.fill_item_categories(
        spark, write_inputs(tmp_path, norm_items=items)
    )
    assert result_df.where("predicted_category = item_category").count() == len(names)
