"""Queries that train and apply each model on a snapshot or warehouse folder."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.learning import (
    cancellations,
    categories,
    forecast,
    recommendations,
    segments,
)
from starloom.model import (
    DELIVERY_DATE,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ORDERS,
)
from starloom.reports.customers import compute_customer_measures
from starloom.reports.totals import join_dim_date
from starloom.sources.files import Location
from starloom.sources.scratch import ScratchDir, materialize
from starloom.sources.snapshot import read_table, read_tables

log = logging.getLogger(__name__)

SCORING_START_DATE = date(2025, 4, 1)


def cancellation_risk(
    spark: SparkSession,
    folder: str,
    scoring_start_date: date = SCORING_START_DATE,
    model_folder: str | None = None,
) -> DataFrame:
    """Train on closed orders before a cutoff date and score cancellation risk from that date on.

    The model and its holdout metrics are saved to ``model_folder``, or to a scratch directory.
    """
    output_dir = Location(spark, model_folder) if model_folder else ScratchDir(spark)
    facts, dim_date, dim_product = read_tables(
        spark, folder, FACT_ORDERS, DIM_DATE, DIM_PRODUCT
    )
    orders = join_dim_date(facts, dim_date).join(dim_product, "product_sk", "left")
    is_holdout = col("full_date") >= scoring_start_date
    model_path = (output_dir / "model").path
    cancellations.train_model(orders.filter(~is_holdout), model_path)
    scored_df = cancellations.score(orders.filter(is_holdout), model_path)
    scored_df = materialize(
        scored_df.select("order_sk", "status", "cancel_probability")
    )

    metrics = {"area_under_roc": cancellations.area_under_roc(scored_df)}
    output_dir.publish_json("quality.json", metrics)
    log.info("cancellation model on orders from %s: %s", scoring_start_date, metrics)
    return scored_df


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each category's daily revenue for the next four weeks."""
    tables = read_tables(spark, folder, FACT_ORDERS, DIM_DATE, DIM_PRODUCT)
    return forecast.forecast_revenue(*tables)


def customer_segments(
    spark: SparkSession,
    folder: str,
    as_of_date: date = DELIVERY_DATE,
    model_folder: str | None = None,
) -> DataFrame:
    """Cluster customers into five segments by recency, order count and spend (RFM).

    The scaler parameters and centroids are saved to ``model_folder``, or to a scratch directory.
    """
    model_folder = model_folder or ScratchDir(spark).path
    tables = read_tables(spark, folder, FACT_ORDERS, DIM_CUSTOMER, DIM_DATE)
    customers = materialize(compute_customer_measures(*tables, as_of_date))
    segments.learn(customers, model_folder)
    return segments.assign_segments(customers.drop("first_order_date"), model_folder)


def product_category_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Predict categories from product names to impute missing labels and flag suspect ones."""
    return categories.predict_categories(read_table(spark, folder, DIM_PRODUCT))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the five unpurchased products each customer is most likely to order."""
    facts, customers, products = read_tables(
        spark, folder, FACT_ORDERS, DIM_CUSTOMER, DIM_PRODUCT
    )
    purchases = recommendations.get_distinct_purchases(facts, customers, products)
    return recommendations.recommend(
        purchases, customers, recommendations.build_catalogue(products)
    )
