"""Test reports and integrity checks against hand-computed results on a small star schema."""

from datetime import date

import pytest

from starloom.quality import queries as quality
from starloom.reports import queries as reports
from tests.support import assert_rows_equal, write_snapshot

JAN_30 = date(2025, 1, 30)
FEB_1 = date(2025, 2, 1)
APR_2 = date(2025, 4, 2)
JANUARY = date(2025, 1, 1)
APRIL = date(2025, 4, 1)
STAR_SCHEMA_TABLES = {
    # Asha changes city after January. Bala's history has a gap in March and no current version.
    "dim_customer": [
        (1, "a", "Asha", None, "Pune", JANUARY, date(2025, 1, 31), False),
        (2, "a", "Asha", None, "Goa", FEB_1, None, True),
        (3, "b", "Bala", None, "Goa", FEB_1, date(2025, 2, 28), False),
        (4, "b", "Bala", None, "Goa", APRIL, None, None),
    ],
    "dim_product": [
        (1, "lamp", "Lamp", "Home", 100.0),
        (2, "rug", "Rug", "Home", 50.0),
        (3, "pen", "Pen", None, 10.0),
    ],
    "dim_location": [
        (n, city, None, "INDIA") for n, city in enumerate(["Agra", "Pune", "Goa"])
    ],
    "dim_date": [
        (20250130, JAN_30, "Thu", "Jan", 1, 2025),
        (20250201, FEB_1, "Sat", "Feb", 1, 2025),
        (20250402, APR_2, "Wed", "Apr", 2, 2025),
    ],
    # The last fact has a duplicate order ID, and none of its foreign keys matches a dimension row.
    "fact_orders": [
        (1, "o1", 1, 1, 20250130, 1, 1, 100.0, "completed"),
        (2, "o2", 2, 2, 20250130, 2, 2, 100.0, "pending"),
        (3, "o3", 3, 1, 20250201, 2, 7, 700.0, "completed"),
        (4, "o4", 3, 2, 20250201, 2, None, None, None),
        (5, "o5", 2, 2, 20250402, 2, 1, 50.0, "cancelled"),
        (6, "o6", 2, 3, 20250402, 2, 4, 40.0, "completed"),
        (7, "o6", 9, 9, 20250909, 9, 1, 10.0, "completed"),
    ],
}
EXPECTED = {
    reports.category_revenue: [("Home", 5, 950.0, 1), (None, 1, 40.0, 2)],
    reports.monthly_category_growth: [
        ("Home", JANUARY, 200.0, None, None),
        ("Home", FEB_1, 700.0, 3.5, None),
        ("Home", APRIL, 50.0, None, None),
        (None, APRIL, 40.0, None, None),
    ],
    reports.city_scorecard: [
        ("Agra", 0, 0, 0, 0, 0.0, 0, None),
        ("Goa", 2, 1, 1, 1, 890.0, 2, "Home"),
        ("Pune", 1, 0, 0, 0, 100.0, 1, "Home"),
    ],
    reports.top_products_per_category: [
        ("Home", 1, 1, "lamp", "Lamp", 8, 800.0),
        ("Home", 2, 2, "rug", "Rug", 3, 150.0),
        (None, 1, 3, "pen", "Pen", 4, 40.0),
    ],
    reports.product_abc_classes: [
        (1, 800.0, 1, 0.8, "A"),
        (2, 150.0, 2, 0.95, "B"),
        (3, 40.0, 3, 0.99, "C"),
        (9, 10.0, 4, 1.0, "C"),
    ],
    reports.product_pair_affinity: [("lamp", "rug", 2, 2, 3, 1.0)],
    reports.customer_value: [
        ("a", JAN_30, 90, 4, 290.0, 3, 3, 1),
        ("b", FEB_1, 150, 2, 700.0, 1, 1, 3),
    ],
    reports.cohort_retention: [
        (JANUARY, 0, 1, 1, 1.0, 200.0),
        (JANUARY, 3, 1, 1, 1.0, 90.0),
        (FEB_1, 0, 1, 1, 1.0, 700.0),
    ],
    reports.customers_as_of: [
        (date(2025, 3, 31), "a", 2, "Asha", None, "Goa"),
        (date(2025, 6, 30), "a", 2, "Asha", None, "Goa"),
        (date(2025, 6, 30), "b", 4, "Bala", None, "Goa"),
    ],
    reports.customer_city_moves: [("Pune", "Goa", 1, 1, FEB_1)],
    reports.fact_point_in_time: [
        (1, 1, 1, "Pune", "same"),
        (2, 2, 1, "Pune", "rebound"),
        (3, 3, 3, "Goa", "same"),
        (4, 3, 3, "Goa", "same"),
        (5, 2, 2, "Goa", "same"),
        (6, 2, 2, "Goa", "same"),
        (7, 9, None, None, "unresolved"),
    ],
    quality.scd2_integrity: [
        ("b", "no_current", 2),
        ("b", "null_flag", 1),
        ("b", "gap", 1),
    ],
    quality.fact_integrity: [
        (6, "o6", False, False, False, False, False, True),
        (7, "o6", True, True, True, True, False, True),
    ],
}


@pytest.fixture(scope="module")
def star(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("star"), **STAR_SCHEMA_TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, star, query):
    assert_rows_equal(query(spark, star), EXPECTED[query])


def test_daily_trend_fills_missing_dates_and_uses_rolling_seven_day_window(spark, star):
    trend_df = reports.daily_revenue_trend(spark, star)
    expected = [
        (date(2025, 1, 31), "January", 0, 0.0, 200.0, 200.0),
        (date(2025, 2, 5), "February", 0, 0.0, 900.0, 900.0),
        (date(2025, 2, 6), "February", 0, 0.0, 700.0, 900.0),
        (APR_2, "April", 2, 90.0, 90.0, 990.0),
    ]
    assert trend_df.count() == 63
    assert_rows_equal(
        trend_df.filter(trend_df.full_date.isin([row[0] for row in expected])), expected
    )


def test_cube_distinguishes_null_category_from_subtotal(spark, star):
    assert_rows_equal(
        reports.revenue_cube(spark, star).filter("level IN (3, 5, 7)"),
        [
            (3, "2025-Q1", None, None, 4, 3, 900.0),
            (3, "2025-Q2", None, None, 2, 1, 90.0),
            (5, None, "Home", None, 5, 3, 950.0),
            (5, None, None, None, 1, 1, 40.0),
            (7, None, None, None, 6, 3, 990.0),
        ],
    )


def test_price_is_outlier_only_beyond_factor_of_three_from_median(spark, tmp_path):
    sales = [
        {"order_sk": order_sk, "product_sk": 1, "quantity": 2, "total_amount": amount}
        for order_sk, amount in enumerate([-60.0, 20.0, 60.0, 62.0, 180.0, 600.0])
    ]
    outliers_df = quality.amount_outliers(
        spark, write_snapshot(tmp_path, fact_orders=sales)
    )
    assert_rows_equal(outliers_df, [(0, 1, -30.0, 30.0), (5, 1, 300.0, 30.0)])
