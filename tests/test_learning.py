"""Test that the models beat simple baselines on held-out orders and handle edge-case rows."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from salesnest import SalesTables
from salesnest.learning import prices, queries, recommendations, segments, shipments
from salesnest.learning.queries import CUTOFF
from tests.datasets import table
from tests.support import connect_duckdb, collect_rows

ORDER_LINES_JOIN = """
    order_details JOIN customer_orders USING (order_number) JOIN products USING (product_code)
"""
BEFORE_ALL_ORDERS = date(1000, 1, 1)


@pytest.fixture(scope="module")
def folder(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def odd(spark, odd_folder):
    return SalesTables.in_folder(spark, odd_folder)


def test_price_model_beats_global_markup_baseline(spark, folder):
    count, baseline_error = connect_duckdb(folder).sql(f"""
        WITH sales AS (
            FROM {ORDER_LINES_JOIN} WHERE quantity_ordered > 0 AND price_each > 0 AND buy_price > 0
        )
        SELECT count(*), avg(abs(price_each - buy_price * (
            SELECT sum(price_each) / sum(buy_price) FROM sales WHERE order_date < '{CUTOFF}'
        )))
        FROM sales WHERE order_date >= '{CUTOFF}'
    """).fetchall()[0]
    rows = collect_rows(
        queries.learn_sale_price(spark, folder), "price_each", "predicted_price"
    )
    assert len(rows) == count
    assert (
        np.mean([abs(float(price) - predicted) for price, predicted in rows])
        < 0.6 * baseline_error
    )


def test_post_cutoff_prices_do_not_leak_into_predictions(odd):
    def predict_prices(tables):
        predictions_df = prices.predict_later_prices(tables, CUTOFF)
        return sorted(
            price for (price,) in collect_rows(predictions_df, "predicted_price")
        )

    price = when(col("order_number").isin(4, 5, 7, 8), 99).otherwise(col("price_each"))
    repriced_df = odd.order_details.withColumn("price_each", price)
    expected = predict_prices(odd)
    assert len(expected) == 6 and all(map(math.isfinite, expected))
    assert predict_prices(odd.replacing(order_details=repriced_df)) == pytest.approx(
        expected
    )


def test_predicted_price_defaults_to_cost_without_training_data(shop):
    predictions_df = prices.predict_later_prices(shop, BEFORE_ALL_ORDERS)
    assert dict(collect_rows(predictions_df, "product_code", "predicted_price")) == {
        "P1": 10,
        "P2": 20,
        "P3": 5,
    }


def test_late_shipment_model_meets_auc_threshold(spark, folder):
    predictions = pd.DataFrame(
        collect_rows(queries.learn_late_shipment(spark, folder))
    ).dropna()
    is_late = predictions[1].astype(bool)
    ranks = predictions[2].rank()
    num_late = is_late.sum()
    num_on_time = (~is_late).sum()
    auc = (ranks[is_late].sum() - num_late * (num_late + 1) / 2) / (
        num_late * num_on_time
    )
    assert auc >= 0.8


def test_post_cutoff_labels_do_not_leak_into_probabilities(odd):
    def predict_probabilities(tables):
        predictions_df = shipments.predict_late_shipments(tables, CUTOFF)
        return dict(collect_rows(predictions_df, "order_number", "late_probability"))

    masked_date = when(col("order_date") < CUTOFF, col("shipped_date"))
    unlabelled_df = odd.customer_orders.withColumn("shipped_date", masked_date)
    expected = predict_probabilities(odd)
    assert expected.keys() == {4, 5, 7, 8} and all(
        0 <= p <= 1 for p in expected.values()
    )
    assert predict_probabilities(
        odd.replacing(customer_orders=unlabelled_df)
    ) == pytest.approx(expected)


def test_late_probability_defaults_to_half_without_training_data(odd):
    predictions_df = shipments.predict_late_shipments(odd, BEFORE_ALL_ORDERS)
    assert set(collect_rows(predictions_df, "late_probability")) == {(0.5,)}


def test_segments_are_compact_and_converged(spark, folder):
    spending = (
        connect_duckdb(folder)
        .sql(f"""
        SELECT customer_number, product_line, sum(quantity_ordered * price_each) AS spent
        FROM {ORDER_LINES_JOIN} JOIN customers USING (customer_number)
        WHERE quantity_ordered * price_each > 0 AND product_line IS NOT NULL GROUP BY ALL
    """)
        .df()
        .pivot(index="customer_number", columns="product_line", values="spent")
        .fillna(0)
    )
    profiles = spending.div(spending.sum(axis=1), axis=0)
    rows = collect_rows(
        queries.learn_customer_segments(spark, folder), "customer_number", "segment"
    )
    labels = pd.Series(dict(rows)).sort_index()
    assert list(labels.index) == list(profiles.index) and set(labels) == set(range(6))
    centroids = profiles.groupby(labels).mean().to_numpy()
    squared_distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.9
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.6 * total_sum_of_squares
    )


def test_customers_with_equal_spending_proportions_share_segment(spark, shop):
    rows = [
        (1, "P1", 1, "0.10"),
        (1, "P3", 2, "0.10"),
        (3, "P1", 7, 3),
        (3, "P3", 14, 3),
    ]
    lines_df = table(spark, "order_details", [*rows, (4, "P2", 1, 1)])
    segments_df = segments.segment_customers(shop.replacing(order_details=lines_df))
    labels = dict(collect_rows(segments_df, "customer_number", "segment"))
    assert labels[100] == labels[101] != labels[103]


def test_each_product_line_has_unique_feature_index(spark):
    spending_df = spark.range(600).selectExpr(
        "id AS customer_number", "string(id) AS product_line", "1.00 AS purchased"
    )
    profiles = (
        segments.build_spending_profiles(spending_df).select("features").collect()
    )
    assert sorted(vector.indices[0] for (vector,) in profiles) == list(range(600))


def load_purchase_split(folder: str) -> tuple[dict, set, dict]:
    """Return pre-cutoff products by customer, held-out purchases and each product's line."""
    rows = connect_duckdb(folder).sql(f"""
        SELECT DISTINCT customer_number, product_code, product_line, order_date < '{CUTOFF}'
        FROM {ORDER_LINES_JOIN} JOIN customers USING (customer_number) WHERE order_date IS NOT NULL
    """).fetchall()
    history = defaultdict(set)
    for customer, product, _, is_history in rows:
        if is_history:
            history[customer].add(product)
    return (
        history,
        {row[:2] for row in rows if not row[3]},
        {row[1]: row[2] for row in rows},
    )


def test_recommendations_beat_popularity_baseline(spark, folder):
    history, holdout, _ = load_purchase_split(folder)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, products in history.items()
        for product in [product for product in popular if product not in products][:5]
    }
    recommendations_df = queries.learn_product_recommendations(spark, folder)
    recommended = set(
        collect_rows(recommendations_df, "customer_number", "product_code")
    )
    assert len(recommended) == len(baseline)
    assert len(recommended & holdout) > 1.3 * len(baseline & holdout)


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_recommendations_match_brute_force_scoring(
    spark, sample_data, odd_folder, tables
):
    folder = odd_folder if tables == "odd" else str(sample_data / "sf0.001")
    history, _, line_by_product = load_purchase_split(folder)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    line_counts = Counter(
        line_by_product[product] for product in buyer_counts.elements()
    )
    recommended = defaultdict(list)
    recommendations_df = queries.learn_product_recommendations(spark, folder)
    for customer, *recommendation in sorted(collect_rows(recommendations_df)):
        recommended[customer].append(recommendation)
    prior = recommendations.PRIOR_PURCHASES
    for customer, products in history.items():
        purchase_counts = Counter(line_by_product[product] for product in products)
        affinity = {
            line: (purchase_counts[line] + prior * count / buyer_counts.total())
            / (len(products) + prior)
            for line, count in line_counts.items()
        }
        scores = {
            product: affinity[line_by_product[product]]
            * count
            / line_counts[line_by_product[product]]
            for product, count in buyer_counts.items()
            if product not in products
        }
        top_scores = sorted(scores.values(), reverse=True)[:5]
        assert [rank for rank, _, _ in recommended[customer]] == list(
            range(1, len(top_scores) + 1)
        )
        assert [score for _, _, score in recommended[customer]] == pytest.approx(
            top_scores
        )
        assert [
            scores[product] for _, product, _ in recommended[customer]
        ] == pytest.approx(top_scores)
