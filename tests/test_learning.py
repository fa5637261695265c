"""Tests for model accuracy on held-out orders and valid output on edge-case and empty sources."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from chronomart import settings
from chronomart.learning import queries
from chronomart.learning.outcomes import compute_outcome_probabilities
from chronomart.learning.predictions import (
    build_order_examples,
    predict_cancellation,
    predict_delivery,
)
from chronomart.marts.orders import build_status_spells
from chronomart.model import ORDER
from chronomart.operators.frames import from_records
from chronomart.running import run_concurrently
from chronomart.sources.reader import Extracts
from chronomart.vault.views import ReplayedVault
from tests.support import (
    assert_same_rows,
    day,
    make_extracts,
    order,
    run_sql,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def examples(spark, data_dir):
    return build_order_examples(
        Extracts.read(spark, str(data_dir / "sf0.1")), settings.TRAINING_CUTOFF
    )


def area_under_roc(scores, labels):
    positives = int(labels.sum())
    concordant_pairs = (
        scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    )
    return concordant_pairs / (positives * (len(labels) - positives))


def test_labels_and_splits_match_reference_sql(spark, odd_dir):
    statement = """
        SELECT order_id, if(arg_min(created_at, extracted_at) < '2024-03-01', 'train', 'test') AS split,
               CASE arg_max(status, extracted_at) WHEN 'cancelled' THEN 1 WHEN 'delivered' THEN 0 END AS label,
               (epoch_us(arg_min(updated_at, extracted_at) FILTER (status = 'delivered'))
                   - epoch_us(arg_min(created_at, extracted_at))) / 3.6e9 AS actual_hours
        FROM src_orders GROUP BY order_id
    """
    expected = run_sql(odd_dir, statement)
    actual = build_order_examples(
        Extracts.read(spark, odd_dir), settings.TRAINING_CUTOFF
    )
    assert_same_rows(
        to_sorted_tuples(actual, *expected.column_names), to_sorted_tuples(expected)
    )


def test_cancellation_model_outperforms_amount_baseline(examples, tmp_path):
    prediction = predict_cancellation(examples, str(tmp_path / "model"))
    scored_df = prediction.scores.join(
        examples.selectExpr("order_id", "double(total_amount) AS amount"), "order_id"
    )
    test_pdf = scored_df.where("split = 'test' AND label IS NOT NULL").toPandas()
    assert prediction.test_metric == pytest.approx(
        area_under_roc(test_pdf.risk, test_pdf.label), abs=0.002
    )
    assert (
        prediction.test_metric > area_under_roc(test_pdf.amount, test_pdf.label) + 0.03
    )


def test_delivery_model_outperforms_training_mean_baseline(examples, tmp_path):
    prediction = predict_delivery(examples, str(tmp_path / "model"))
    delivered_pdf = prediction.scores.dropna().toPandas()
    train_pdf = delivered_pdf[delivered_pdf.split == "train"]
    test_pdf = delivered_pdf[delivered_pdf.split == "test"]
    assert prediction.test_metric == pytest.approx(
        (test_pdf.actual_hours - test_pdf.predicted_hours).abs().mean()
    )
    assert (
        prediction.test_metric
        < 0.8 * (test_pdf.actual_hours - train_pdf.actual_hours.mean()).abs().mean()
    )


@pytest.mark.parametrize("shop", ["odd", "one label", "nothing to learn from"])
def test_every_order_gets_a_finite_score(spark, odd_dir, tmp_path, shop):
    minimal_orders = [
        order(1, day(2), status="delivered"),
        order(2, day(2), created_at=day(2)),
    ]
    extracts = (
        Extracts.read(spark, odd_dir)
        if shop == "odd"
        else make_extracts(spark, orders=minimal_orders)
    )
    examples = build_order_examples(
        extracts,
        datetime.min if shop == "nothing to learn from" else settings.TRAINING_CUTOFF,
    )
    scores = run_concurrently(
        spark,
        {
            "risk": lambda: predict_cancellation(examples, str(tmp_path / "risk"))
            .scores.toPandas()
            .risk,
            "hours": lambda: predict_delivery(examples, str(tmp_path / "hours"))
            .scores.toPandas()
            .predicted_hours,
        },
    )
    assert len(scores["risk"]) == len(scores["hours"]) == examples.count()
    assert scores["risk"].between(0, 1).all()
    assert np.isfinite(scores["hours"]).all()


def test_segments_converge_and_inertia_does_not_exceed_revenue_quartiles(
    spark, data_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    segments_df = queries.segment_customers(spark, str(data_dir / "sf0.01"), model_dir)
    pdf = segments_df.orderBy("revenue", "customer_id").toPandas()
    features = np.c_[
        pdf.recency_days,
        np.log1p(pdf.order_count),
        np.log1p(pdf.revenue.astype(float).clip(lower=0)),
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(4)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    segments = pdf.segment.to_numpy()
    quartiles = np.arange(len(pdf)) * 4 // len(pdf)
    indices = np.arange(len(pdf))
    assert set(segments) == {0, 1, 2, 3}
    assert (squared_distances(segments).argmin(axis=1) == segments).mean() >= 0.99
    assert (
        squared_distances(segments)[indices, segments].sum()
        <= squared_distances(quartiles)[indices, quartiles].sum()
    )
    scaler, kmeans = PipelineModel.load(model_dir).stages
    assert (len(scaler.std), len(kmeans.clusterCenters())) == (3, 4)


def test_rfm_features_use_deduplicated_latest_extract(spark, odd_dir):
    statement = """
        SELECT customer_id, DATE '2024-04-08' - max(order_date), count(*), sum(total_amount)
        FROM (SELECT DISTINCT * FROM src_orders QUALIFY extracted_at = max(extracted_at) OVER ())
        WHERE status <> 'cancelled' GROUP BY ALL
    """
    assert to_sorted_tuples(
        queries.segment_customers(spark, odd_dir).drop("segment")
    ) == to_sorted_tuples(run_sql(odd_dir, statement))


@pytest.mark.parametrize("shop", ["sample", "odd"])
def test_recommendations_are_complete_and_exclude_purchased_products(
    spark, data_dir, odd_dir, shop
):
    source_dir = str(data_dir / "sf0.1") if shop == "sample" else odd_dir
    statement = """
        SELECT DISTINCT customer_id, product_id, created_at < '2024-03-01' FROM src_orders
        QUALIFY extracted_at = min(extracted_at) OVER (PARTITION BY order_id)
    """
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recommendations = defaultdict(list)
    for customer_id, product_id, is_training in to_sorted_tuples(
        run_sql(source_dir, statement)
    ):
        (train_items if is_training else test_items)[customer_id].add(product_id)
    buyer_counts = Counter(
        product_id for products in train_items.values() for product_id in products
    )
    for customer_id, *entry in to_sorted_tuples(
        queries.recommend_products(spark, source_dir)
    ):
        recommendations[customer_id].append(entry)

    assert set(recommendations) == {
        customer_id
        for customer_id in train_items
        if len(train_items[customer_id]) < len(buyer_counts)
    }
    by_popularity = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    hits = 0
    baseline_hits = 0
    for customer_id, entries in recommendations.items():
        ranks, products, scores = zip(*entries)
        candidates = [
            product_id
            for product_id in by_popularity
            if product_id not in train_items[customer_id]
        ]
        assert ranks == tuple(range(1, len(candidates[:10]) + 1))
        assert len(set(products).intersection(candidates)) == len(products)
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )
        hits += len(test_items[customer_id].intersection(products))
        baseline_hits += len(test_items[customer_id].intersection(candidates[:10]))
    if shop == "sample":
        assert hits > 1.1 * baseline_hits


def chances_from(spark, transitions):
    spells = [
        {"from_status": start, "to_status": end}
        for (start, end), count in transitions.items()
        for _ in range(count)
    ]
    return to_sorted_tuples(
        compute_outcome_probabilities(
            from_records(spark, spells, "from_status string, to_status string")
        )
    )


def test_outcome_probabilities_handle_cycles_sinks_and_closed_classes(spark):
    transitions = {
        ("pending", "shipped"): 3,
        ("pending", "cancelled"): 1,
        ("shipped", "pending"): 1,
        ("shipped", "delivered"): 799,
        ("shipped", "lost"): 200,
        ("delivered", "pending"): 2,
        ("trapped", "stuck"): 1,
        ("stuck", "trapped"): 1,
        ("cancelled", None): 1,
        ("lost", None): 1,
    }
    expected_visits = 1 / (1 - 0.75 * 0.001)
    expected = [
        ("cancelled", 0, 0.0, 1.0),
        ("delivered", 2, 1.0, 0.0),
        ("lost", 0, 0.0, 0.0),
        ("pending", 4, 0.75 * 0.799 * expected_visits, 0.25 * expected_visits),
        ("shipped", 1000, 0.799 * expected_visits, 0.001 * 0.25 * expected_visits),
        ("stuck", 1, 0.0, 0.0),
        ("trapped", 1, 0.0, 0.0),
    ]
    assert_same_rows(chances_from(spark, transitions), expected)


def test_cycle_with_low_exit_probability_reaches_absorbing_state(spark):
    transitions = {
        ("pending", "on_hold"): 999,
        ("pending", "delivered"): 1,
        ("on_hold", "pending"): 999,
    }
    assert_same_rows(
        chances_from(spark, transitions),
        [("on_hold", 999, 1.0, 0.0), ("pending", 1000, 1.0, 0.0)],
    )


def test_outcome_probabilities_scale_to_thousands_of_statuses(spark):
    rare_statuses = [f"rare {i:04}" for i in range(3000)]
    transitions = {
        transition: 1
        for status in rare_statuses
        for transition in [("pending", status), (status, "pending")]
    }
    transitions |= {
        (status, "delivered" if status < rare_statuses[750] else "cancelled"): 1
        for status in rare_statuses
    }
    actual = chances_from(spark, transitions)
    assert_same_rows(
        actual[:2], [("pending", 3000, 0.25, 0.75), ("rare 0000", 2, 0.625, 0.375)]
    )
    assert len(actual) == 3001


def test_outcome_probabilities_match_transition_matrix_power(spark, odd_dir):
    actual = to_sorted_tuples(queries.order_outcome_probabilities(spark, odd_dir))
    statuses = [status for status, *_ in actual]
    counts = np.zeros((len(statuses), len(statuses)))
    for start, end in to_sorted_tuples(
        build_status_spells(ReplayedVault.read(spark, odd_dir, ORDER)),
        "from_status",
        "to_status",
    ):
        if end is not None and start not in ("delivered", "cancelled"):
            counts[statuses.index(start), statuses.index(end)] += 1
    counts += np.diag(counts.sum(axis=1) == 0)
    limiting_matrix = np.linalg.matrix_power(
        counts / counts.sum(axis=1, keepdims=True), 4096
    )
    expected = limiting_matrix[
        :, [statuses.index("delivered"), statuses.index("cancelled")]
    ]
    assert np.array([row[2:] for row in actual]) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("query", "score"),
    [
        (queries.predict_order_cancellation, "risk"),
        (queries.predict_delivery_hours, "predicted_hours"),
    ],
)
def test_prediction_query_scores_each_order_once(spark, odd_dir, query, score):
    scored_rows = to_sorted_tuples(query(spark, odd_dir), "order_id", score)
    assert [row[:1] for row in scored_rows] == to_sorted_tuples(
        run_sql(odd_dir, "SELECT DISTINCT order_id FROM src_orders")
    )
    assert np.isfinite([row[1] for row in scored_rows]).all()


@pytest.mark.parametrize(
    "query",
    [
        queries.order_outcome_probabilities,
        queries.predict_order_cancellation,
        queries.predict_delivery_hours,
        queries.segment_customers,
        queries.recommend_products,
    ],
)
def test_empty_sources_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
