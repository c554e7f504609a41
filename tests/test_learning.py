"""Validate models against reference implementations or by their accuracy on held-out data."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from starloom.learning import cancellations, categories, queries, recommendations
from starloom.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS
from starloom.reports.sql import CUSTOMER_MEASURES
from starloom.sources.snapshot import read_table, read_tables
from tests import awkward
from tests.support import (
    assert_rows_equal,
    create_df,
    to_records,
    rows,
    run_sql,
    read_records,
    write_snapshot,
)


def test_every_holdout_order_gets_a_cancellation_probability(spark, snapshot):
    scored = rows(queries.cancellation_risk(spark, snapshot))
    holdout_sql = (
        "FROM fact_orders JOIN dim_date USING (date_sk) WHERE full_date >= '2025-04-01'"
    )
    assert_rows_equal(
        [row[:2] for row in scored],
        run_sql(snapshot, f"SELECT order_sk, status {holdout_sql}"),
    )
    assert all(0 <= probability <= 1 for *_, probability in scored)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cancelled_orders_score_higher(spark, data_dir, scale):
    scored = queries.cancellation_risk(spark, str(data_dir / scale))
    closed = pd.DataFrame(to_records(scored)).query(
        "status in ('completed', 'cancelled')"
    )
    ranks = closed.cancel_probability.rank()[closed.status == "cancelled"]
    auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(closed) - len(ranks))
    assert auc > 0.7
    assert cancellations.area_under_roc(scored) == pytest.approx(auc, abs=0.001)


def test_holdout_labels_do_not_leak_into_training(spark, snapshots, tmp_path):
    tables = awkward.generate_edge_case_tables(seed=1)
    tables["fact_orders"] = [
        (*fact[:-1], "cancelled") if fact[4] >= 20250401 else fact
        for fact in tables["fact_orders"]
    ]
    folders = snapshots["awkward"], write_snapshot(tmp_path, **tables)
    assert_rows_equal(
        *(queries.cancellation_risk(spark, folder).drop("status") for folder in folders)
    )


def test_forecast_matches_least_squares_fit(spark, snapshot):
    daily_sales = run_sql(
        snapshot,
        """SELECT category, full_date, coalesce(sum(total_amount), 0)
           FROM fact_orders JOIN dim_date USING (date_sk) JOIN dim_product USING (product_sk)
           WHERE category IS NOT NULL GROUP BY ALL""",
    )
    revenue = {(category, day): amount for category, day, amount in rows(daily_sales)}
    start_date = min((day for _, day in revenue), default=date.min)
    num_days = max(((day - start_date).days + 1 for _, day in revenue), default=0)
    design_matrix = np.array([[n, *np.eye(7)[n % 7]] for n in range(num_days + 28)])
    expected = {}
    for category in {category for category, _ in revenue}:
        series = [
            revenue.get((category, start_date + timedelta(n)), 0)
            for n in range(num_days)
        ]
        fitted = design_matrix @ np.linalg.lstsq(design_matrix[:num_days], series)[0]
        for offset in range(num_days, num_days + 28):
            expected[category, start_date + timedelta(offset)] = fitted[offset]
    actual = {
        row[:2]: row[2] for row in rows(queries.revenue_forecast(spark, snapshot))
    }
    assert actual == pytest.approx(expected, rel=1e-8, abs=1e-6)


@pytest.mark.parametrize(("history", "forecasts"), [(13, 0), (14, 28)])
def test_forecast_requires_two_weeks_of_history(spark, tmp_path, history, forecasts):
    folder = write_snapshot(
        tmp_path,
        dim_date=[{"date_sk": n, "full_date": date(2025, 1, n)} for n in (1, history)],
        dim_product=[{"product_sk": 1, "category": "Home"}],
        fact_orders=[
            {"product_sk": 1, "date_sk": n, "total_amount": 5.0} for n in (1, history)
        ],
    )
    assert queries.revenue_forecast(spark, folder).count() == forecasts


def test_every_customer_gets_a_segment(spark, snapshot):
    actual = rows(queries.customer_segments(spark, snapshot))
    measures = run_sql(
        snapshot, f"SELECT * EXCLUDE (first_order_date) FROM ({CUSTOMER_MEASURES})"
    )
    assert_rows_equal([row[:-1] for row in actual], measures)
    assert {row[-1] for row in actual} <= set(range(5))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_dir, scale):
    actual = np.array(
        [row[1:] for row in rows(queries.customer_segments(spark, data_dir / scale))]
    )
    points, segments = np.log1p(actual[:, :3].clip(0)), actual[:, 3].astype(int)
    points = (points - points.mean(0)) / points.std(0)
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == segments).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= 0.31 * (points**2).sum()


def test_every_product_gets_a_known_category(spark, snapshot):
    actual = rows(queries.product_category_fill(spark, snapshot))
    products = read_records(snapshot, "dim_product")
    assert_rows_equal(
        [row[:2] for row in actual],
        [(row["product_sk"], row["category"]) for row in products],
    )
    assert {row[2] for row in actual} <= {
        row["category"] for row in products if row["category"]
    }


def test_category_predictions_are_accurate_without_label_leakage(spark, snapshots):
    products = read_table(spark, snapshots["usual"], DIM_PRODUCT)
    actual = rows(categories.predict_categories(products))
    assert (
        np.mean([label == prediction for _, label, prediction in actual if label]) > 0.7
    )

    key, _, prediction = actual[0]
    relabelled = products.withColumn(
        "category", expr(f"if(product_sk = {key}, 'Odd', category)")
    )
    assert rows(categories.predict_categories(relabelled))[0] == (
        key,
        "Odd",
        prediction,
    )


def test_single_label_is_used_only_to_predict_other_products(spark):
    products = [(0, "P0", "lamp", "Home", None), (1, "P0", "lamp", None, None)]
    products += [(n, f"P{n}", None, None, None) for n in range(2, 40)]
    actual = rows(
        categories.predict_categories(create_df(spark, DIM_PRODUCT, products))
    )
    assert [prediction for *_, prediction in actual] == [None, None] + ["Home"] * 38


def test_recommendations_match_brute_force_ranking(spark, snapshot):
    tables = read_tables(spark, snapshot, FACT_ORDERS, DIM_CUSTOMER, DIM_PRODUCT)
    purchases = rows(recommendations.get_distinct_purchases(*tables))
    category_by_product = dict(rows(recommendations.build_catalogue(tables[2])))
    buyer_counts = Counter(product_id for _, product_id in purchases)
    smoothed_counts = {
        entry: buyer_counts[entry[0]] + recommendations.PRIOR_BUYERS
        for entry in category_by_product.items()
    }
    category_totals = Counter()
    for (_, category), n in smoothed_counts.items():
        category_totals[category] += n
    purchases_by_customer = {
        version["customer_id"]: {} for version in read_records(snapshot, "dim_customer")
    }
    for customer, product in purchases:
        purchases_by_customer[customer][product] = category_by_product[product]

    expected = []
    prior_weight = recommendations.CATEGORY_PRIOR_WEIGHT
    total = category_totals.total()
    for customer, products in purchases_by_customer.items():
        affinity = Counter(products.values())
        weights = {
            product: affinity[category] * (n / category_totals[category])
            + prior_weight * (n / total)
            for (product, category), n in smoothed_counts.items()
            if product not in products
        }
        top_products = sorted(
            weights, key=lambda product: (-weights[product], product)
        )[:5]
        for rank, product in enumerate(top_products, 1):
            probability = weights[product] / (len(products) + prior_weight)
            expected.append((customer, rank, product, probability))
    assert_rows_equal(queries.product_recommendations(spark, snapshot), expected)


def test_recommendations_are_unchanged_when_top_candidates_are_exhausted(
    spark, snapshots
):
    tables = read_tables(
        spark, snapshots["usual"], FACT_ORDERS, DIM_CUSTOMER, DIM_PRODUCT
    )
    purchases = recommendations.get_distinct_purchases(*tables)
    products = recommendations.build_catalogue(tables[2])
    actual = recommendations.recommend(purchases, purchases, products, front_places=5)
    assert_rows_equal(actual, recommendations.recommend(purchases, purchases, products))


def test_unsold_products_pad_top_five_recommendations(spark):
    products = create_df(
        spark, DIM_PRODUCT, [(n, f"P{n}", None, "ab"[n % 2], None) for n in range(10)]
    )
    purchases = create_df(
        spark, "customer_id string, product_id string", [("buyer", "P1")]
    )
    customers = create_df(spark, "customer_id string", [("buyer",), ("newcomer",)])
    actual = rows(
        recommendations.recommend(
            purchases, customers, recommendations.build_catalogue(products)
        )
    )
    assert [row[2] for row in actual] == "P3 P5 P7 P9 P0 P1 P0 P2 P3 P4".split()


def test_recommendations_outperform_popularity_baseline_on_holdout(spark, data_dir):
    folder = data_dir / "sf0.1"
    facts, *dimensions = read_tables(
        spark, folder, FACT_ORDERS, DIM_CUSTOMER, DIM_PRODUCT
    )
    train_df = recommendations.get_distinct_purchases(
        facts.where("date_sk < 20250401"), *dimensions
    )
    train_pairs = {row[:2] for row in rows(train_df)}
    holdout_pairs = {
        row[:2]
        for row in rows(recommendations.get_distinct_purchases(facts, *dimensions))
    } - train_pairs

    best_sellers = [
        product
        for product, _ in Counter(
            product_id for _, product_id in train_pairs
        ).most_common(300)
    ]
    baseline_pairs = {
        pair
        for customer in {customer for customer, _ in train_pairs}
        for pair in [
            (customer, product_id)
            for product_id in best_sellers
            if (customer, product_id) not in train_pairs
        ][:5]
    }
    recommended_df = recommendations.recommend(
        train_df, train_df, recommendations.build_catalogue(dimensions[1])
    )
    recommended_pairs = set(rows(recommended_df.select("customer_id", "product_id")))
    assert len(recommended_pairs & holdout_pairs) > len(baseline_pairs & holdout_pairs)
