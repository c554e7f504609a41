"""Previews of the changes a delivery would make, computed before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from starloom.functions.calendar import date_key
from starloom.functions.money import to_rupees
from starloom.functions.text import is_non_empty
from starloom.operators.dedup import summarize_key_conflicts, greatest_per_key
from starloom.operators.joins import semi_join, skew_safe_join, union_by_name
from starloom.plans.gold import deduplicate_products
from starloom.reports.totals import roll_up, aggregate_totals

# Boundaries between order amount buckets, in rupees.
AMOUNT_BUCKET_BOUNDS = (0, 100, 1_000, 10_000, 50_000)


def preview_customer_changes(
    customers: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Classify each incoming or current customer's change, including those the SCD2 load ignores."""
    has_id = is_non_empty("customer_id")
    incoming = summarize_key_conflicts(
        customers.filter(has_id), "customer_id", ["name", "email", "city"]
    )
    current = (
        dim_customer.filter(has_id & col("is_current"))
        .groupBy("customer_id")
        .agg(
            F.max(struct("customer_sk", "customer_name", "email", "city")).alias("old")
        )
    )
    return incoming.join(current, "customer_id", "full").selectExpr(
        "customer_id",
        "old.customer_sk AS current_sk",
        "coalesce(row_count, 0) AS feed_rows",
        """CASE WHEN row_count IS NULL THEN 'absent'
                WHEN conflicting THEN 'conflicting'
                WHEN old IS NULL THEN 'new'
                WHEN email <> old.email OR city <> old.city THEN 'changed'
                WHEN NOT (email <=> old.email AND city <=> old.city) THEN 'null_change'
                WHEN NOT name <=> old.customer_name THEN 'name_only'
                ELSE 'unchanged' END AS kind""",
    )


def preview_product_changes(products: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Preview what merging staged products would overwrite. The dimension keeps no history.

    Returns one row per incoming or existing product id. If an id has several dimension rows, the
    one with the highest surrogate key is compared.
    """
    attribute_columns = ["product_name", "category", "price"]
    existing = greatest_per_key(dim_product, ["product_id"], ["product_sk"])
    old = existing.select("product_id", struct(*attribute_columns).alias("old"))
    new = deduplicate_products(products).select(
        "product_id", struct(*attribute_columns).alias("new")
    )
    flags = zip(("is_renamed", "is_refiled", "is_repriced"), attribute_columns)
    return new.join(old, "product_id", "full").selectExpr(
        "product_id",
        """CASE WHEN old IS NULL THEN 'new'
                WHEN new IS NULL THEN 'absent'
                WHEN new <> old THEN 'changed'
                ELSE 'unchanged' END AS kind""",
        *(
            f"(new <> old) IS TRUE AND NOT new.{column} <=> old.{column} AS {flag}"
            for flag, column in flags
        ),
        "try_divide(new.price, old.price) AS price_ratio",
    )


def preview_order_changes(orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Classify each typed order's id as ``new``, ``changed`` or ``unchanged`` against the facts.

    An id may have several rows on either side, so the rows are compared as sets. The sets are equal
    if no row appears on only one side, which is checked with counts to avoid collecting them.
    """
    incoming = orders.filter(is_non_empty("order_id")).withColumns(
        {"date_sk": date_key("order_date"), "total_amount": col("amount")}
    )
    compare_columns = ["order_id", "status", "date_sk", "quantity", "total_amount"]
    combined = incoming.selectExpr(
        *compare_columns, "1 AS feed_rows", "0 AS fact_rows"
    ).union(
        semi_join(facts, incoming, "order_id").selectExpr(*compare_columns, "0", "1")
    )
    counts = [F.sum(column).alias(column) for column in ("feed_rows", "fact_rows")]
    has_unmatched = expr("bool_or(feed_rows = 0 OR fact_rows = 0)")
    return (
        combined.groupBy(*compare_columns)
        .agg(*counts)
        .groupBy("order_id", "status")
        .agg(*counts, has_unmatched.alias("differs"))
        .groupBy("order_id")
        .agg(
            *counts,
            bool_or("differs").alias("differs"),
            has_unmatched.alias("status_differs"),
        )
        .selectExpr(
            "order_id",
            "feed_rows",
            "fact_rows",
            """CASE WHEN fact_rows = 0 THEN 'new'
                    WHEN differs THEN 'changed'
                    ELSE 'unchanged' END AS kind""",
            "if(fact_rows = 0, NULL, status_differs) AS status_changed",
        )
    )


def measure_distribution_drift(orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare the status, quantity and amount bucket distributions of typed orders and facts.

    A large ``shift`` indicates problems that row-level checks miss, such as amounts sent in paise
    or a delivery that omits all cancelled orders.
    """
    amount = col("amount")
    amount_bucket = coalesce(
        *(when(amount < bound, f"under {bound}") for bound in AMOUNT_BUCKET_BOUNDS),
        when(amount.isNotNull(), f"from {AMOUNT_BUCKET_BOUNDS[-1]}"),
    )
    sides = {
        "delivered": orders,
        "loaded": facts.withColumnRenamed("total_amount", "amount"),
    }
    counts = [F.sum(f"{side}_rows").alias(f"{side}_rows") for side in sides]
    shares = {
        f"{side}_share": try_divide(f"{side}_rows", df.agg(count("*")).scalar())
        for side, df in sides.items()
    }
    return (
        union_by_name(
            df.withColumn(f"{side}_rows", lit(1)) for side, df in sides.items()
        )
        .groupBy(
            "status",
            expr("string(quantity) AS quantity"),
            amount_bucket.alias("amount"),
        )
        .agg(*counts)
        .unpivot([f"{side}_rows" for side in sides], None, "measure", "value")
        .groupBy("measure", "value")
        .agg(*counts)
        .fillna(0)
        .withColumns(shares)
        .withColumn("shift", col("delivered_share") - col("loaded_share"))
    )


def preview_category_changes(
    products: DataFrame, dim_product: DataFrame, facts: DataFrame
) -> DataFrame:
    """Total the historical orders and revenue that merging staged products would recategorize."""
    incoming = deduplicate_products(products).selectExpr(
        "product_id", "category AS new_category"
    )
    recategorized = (
        skew_safe_join(dim_product, incoming, "product_id")
        .withColumnRenamed("category", "old_category")
        .filter("NOT old_category <=> new_category")
    )
    product_sales = recategorized.join(
        aggregate_totals(facts, "product_sk"), "product_sk", "left"
    )
    return roll_up(
        product_sales, "old_category", "new_category", product_count=count("*")
    ).select(
        "old_category",
        "new_category",
        "product_count",
        expr("coalesce(orders, 0) AS order_count"),
        to_rupees("paise").alias("revenue"),
    )
