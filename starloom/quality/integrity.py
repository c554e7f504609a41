"""Integrity checks on the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, isnull

from starloom.functions.text import is_non_empty
from starloom.operators.history import END, START, with_previous_version
from starloom.operators.joins import skew_safe_join
from starloom.operators.sequences import exact_quantiles

# Maps each SCD2 rule to an aggregate that counts a customer's versions violating it.
HISTORY_RULES = {
    "many_current": "if(count_if(is_current) > 1, count_if(is_current), 0)",
    "no_current": "if(count_if(is_current) = 0, count(*), 0)",
    "null_flag": "count_if(is_current IS NULL)",
    "flag_conflict": f"count_if(is_current = ({END} IS NOT NULL))",
    "ends_before_start": "count_if(reversed)",
    "overlap": f"count_if(follows AND coalesce(previous.{END} >= {START}, true))",
    "gap": f"count_if(follows AND datediff({START}, previous.{END}) > 1)",
}


def find_history_violations(dim_customer: DataFrame) -> DataFrame:
    """Return the SCD2 rules each customer violates, with the number of violating versions.

    A version that ends before it starts has an empty date range, so it neither overlaps another
    version nor fills a gap.
    """
    versions = dim_customer.withColumn("reversed", expr(f"({END} < {START}) IS TRUE"))
    versions = with_previous_version(
        versions, ["customer_id", "reversed"], "customer_sk", [END]
    )
    return (
        versions.withColumn("follows", expr("previous IS NOT NULL AND NOT reversed"))
        .groupBy("customer_id")
        .agg(
            *(
                expr(count_expr).alias(rule)
                for rule, count_expr in HISTORY_RULES.items()
            )
        )
        .unpivot("customer_id", list(HISTORY_RULES), "rule", "row_count")
        .filter("row_count > 0")
    )


def find_fact_violations(
    facts: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
    dim_location: DataFrame,
) -> DataFrame:
    """Find facts with a dangling foreign key or a missing or duplicate order id.

    The result has one boolean column per type of violation.
    """
    dimensions = {
        "customer": dim_customer,
        "product": dim_product,
        "date": dim_date,
        "location": dim_location,
    }
    duplicate_ids = (
        facts.filter(is_non_empty("order_id"))
        .groupBy("order_id")
        .count()
        .filter("count > 1")
    )
    joined = skew_safe_join(facts, duplicate_ids, "order_id", "left")
    violation_flags = {}
    for name, dimension in dimensions.items():
        keys = dimension.selectExpr(f"{name}_sk", f"true AS has_{name}")
        joined = joined.join(keys, f"{name}_sk", "left")
        violation_flags[f"missing_{name}"] = isnull(f"has_{name}")
    violation_flags["missing_order_id"] = ~is_non_empty("order_id")
    violation_flags["repeated_order_id"] = isnotnull("count")
    flagged = joined.withColumns(violation_flags).select(
        "order_sk", "order_id", *violation_flags
    )
    return flagged.filter(" OR ".join(violation_flags))


def find_price_outliers(
    facts: DataFrame, factor: float = 3, min_facts: int = 5
) -> DataFrame:
    """Find facts with a unit price over ``factor`` times above or below the product's exact median."""
    unit_prices = facts.filter(
        "total_amount IS NOT NULL AND quantity > 0 AND product_sk IS NOT NULL"
    )
    unit_prices = unit_prices.selectExpr(
        "order_sk", "product_sk", "total_amount / quantity AS unit_price"
    )
    medians = (
        exact_quantiles(unit_prices, "product_sk", "unit_price", parts=2)
        .filter(f"total >= {min_facts} AND unit_price > 0")
        .selectExpr("product_sk", "unit_price AS median_price")
    )
    return (
        skew_safe_join(unit_prices, medians, "product_sk")
        .filter(
            f"unit_price > median_price * {factor} OR unit_price < median_price / {factor}"
        )
        .select("order_sk", "product_sk", "unit_price", "median_price")
    )
