"""Report entry points, each of which reads from a snapshot or warehouse folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from starloom.model import (
    DELIVERY_DATE,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_ORDERS,
    ORDERS,
    STAR_TABLES,
)
from starloom.reports import customers, estimates, history, products, revenue, star
from starloom.sources.snapshot import read_table, read_tables, create_scratch_warehouse

QUARTER_ENDS = (
    date(2024, 3, 31),
    date(2024, 6, 30),
    date(2024, 9, 30),
    date(2024, 12, 31),
    date(2025, 3, 31),
    date(2025, 6, 30),
)


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the facts with the attributes of all four dimensions as one wide table."""
    warehouse = create_scratch_warehouse(spark, folder, *STAR_TABLES)
    star.publish_wide_orders(warehouse)
    return warehouse.read(star.WIDE_ORDERS)


def status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Report order count and revenue per status, ranked by descending order count."""
    return revenue.rank_statuses(read_table(spark, folder, FACT_ORDERS))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all product categories by revenue."""
    return revenue.rank_categories(
        *read_tables(spark, folder, FACT_ORDERS, DIM_PRODUCT)
    )


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, customers and revenue by quarter, category and city, with all subtotals."""
    tables = read_tables(
        spark, folder, FACT_ORDERS, DIM_DATE, DIM_PRODUCT, DIM_LOCATION
    )
    return revenue.build_revenue_cube(*tables)


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled daily series of orders and revenue with seven-day and running totals."""
    return revenue.build_daily_series(
        *read_tables(spark, folder, FACT_ORDERS, DIM_DATE)
    )


def daily_revenue_alerts(
    spark: SparkSession, folder: str, as_of: date = DELIVERY_DATE - timedelta(days=1)
) -> DataFrame:
    """Flag days whose revenue is far above or below the baseline for their weekday."""
    return revenue.detect_revenue_anomalies(
        read_table(spark, folder, FACT_ORDERS), as_of
    )


def monthly_category_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue ratios per category."""
    return revenue.compute_category_growth(
        *read_tables(spark, folder, FACT_ORDERS, DIM_DATE, DIM_PRODUCT)
    )


def city_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Report order counts by status, revenue, customer count and top category per city."""
    tables = read_tables(
        spark, folder, FACT_ORDERS, DIM_LOCATION, DIM_CUSTOMER, DIM_PRODUCT
    )
    return revenue.score_cities(*tables)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """List the ten products with the highest revenue in each category."""
    return products.rank_best_sellers(
        *read_tables(spark, folder, FACT_ORDERS, DIM_PRODUCT)
    )


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign ABC classes to products by their cumulative share of revenue."""
    return products.assign_abc_classes(read_table(spark, folder, FACT_ORDERS))


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs frequently ordered by the same customer on the same day."""
    tables = read_tables(spark, folder, FACT_ORDERS, DIM_CUSTOMER, DIM_PRODUCT)
    return products.compute_pair_affinity(*tables)


def customer_value(
    spark: SparkSession, folder: str, today: date = DELIVERY_DATE
) -> DataFrame:
    """Score every customer by recency, frequency and monetary value (RFM)."""
    tables = read_tables(spark, folder, FACT_ORDERS, DIM_CUSTOMER, DIM_DATE)
    return customers.score_customers(
        customers.compute_customer_measures(*tables, today)
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly customer retention, with cohorts defined by first-order month."""
    return customers.compute_cohort_retention(
        *read_tables(spark, folder, FACT_ORDERS, DIM_CUSTOMER, DIM_DATE)
    )


def customers_as_of(
    spark: SparkSession, folder: str, days: Sequence[date] = QUARTER_ENDS
) -> DataFrame:
    """Reconstruct the customer list as of each given date."""
    return history.get_versions_as_of(read_table(spark, folder, DIM_CUSTOMER), days)


def customer_city_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers' moves between cities."""
    return history.count_city_moves(read_table(spark, folder, DIM_CUSTOMER))


def fact_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Join each fact to the customer version that was valid on its order date."""
    return history.resolve_point_in_time_versions(
        *read_tables(spark, folder, FACT_ORDERS, DIM_CUSTOMER, DIM_DATE)
    )


def approx_unique_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customer and product counts for any period from stored daily sketches."""
    table = create_scratch_warehouse(spark, folder).table(estimates.DAILY_SKETCHES)
    table.replace(
        estimates.build_daily_sketches(
            *read_tables(spark, folder, FACT_ORDERS, DIM_DATE)
        )
    )
    return estimates.estimate_distinct_counts(table.read())


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per category."""
    return estimates.estimate_amount_quantiles(
        *read_tables(spark, folder, FACT_ORDERS, DIM_PRODUCT)
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent customer and product keys (heavy hitters) in the orders feed."""
    orders = read_table(spark, folder, ORDERS.feed)
    return estimates.find_heavy_hitters(orders, ["customer_id", "product_id"])
