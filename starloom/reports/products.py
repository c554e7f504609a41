"""Product reports: best sellers, ABC classification and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number, when

from starloom.functions.money import to_rupees
from starloom.operators.baskets import frequent_pairs
from starloom.operators.ranking import with_global_row_number
from starloom.reports.totals import aggregate_totals

# A product is in class A or B if higher-ranked products total less than this percentage of revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def rank_best_sellers(
    facts: DataFrame, dim_product: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue per category, breaking ties by the lowest key."""
    units = expr("coalesce(sum(quantity), 0)")
    product_sales = aggregate_totals(facts, "product_sk", units=units).join(
        dim_product, "product_sk"
    )
    # Spark applies the limit in each task before the shuffle, so a large category causes no skew.
    rank_window = Window.partitionBy("category").orderBy(desc("revenue"), "product_sk")
    return (
        product_sales.withColumn("revenue", to_rupees("paise"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "category",
            "position",
            "product_sk",
            "product_id",
            "product_name",
            "units",
            "revenue",
        )
    )


def assign_abc_classes(facts: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    product_revenue = aggregate_totals(facts, "product_sk").selectExpr(
        "product_sk", "round(paise) AS paise"
    )
    ranked = with_global_row_number(
        product_revenue.filter("paise > 0"), [desc("paise"), "product_sk"], "paise"
    )
    scaled_prior_total = (col("running_total") - col("paise")) * 100
    total = col("grand_total")
    return ranked.select(
        "product_sk",
        to_rupees("paise").alias("revenue"),
        "position",
        (col("running_total").cast("double") / total).alias("cumulative_share"),
        when(scaled_prior_total < total * CLASS_A_PERCENT, "A")
        .when(scaled_prior_total < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def compute_pair_affinity(
    facts: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    min_baskets: int = 2,
    support_denominator: int = 10_000,
) -> DataFrame:
    """Find frequent product pairs and their lift. A basket is one customer's orders on one day."""
    purchases = (
        facts.join(dim_product, "product_sk")
        .join(dim_customer, "customer_sk")
        .selectExpr("customer_id AS buyer", "date_sk AS day", "product_id AS item")
    )
    pairs = frequent_pairs(purchases, min_baskets, support_denominator)
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})
