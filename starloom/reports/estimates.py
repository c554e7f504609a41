"""Approximate aggregates computed with bounded-memory sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    spark_partition_id,
)

from starloom.model import TableSpec
from starloom.reports.totals import join_dim_date

DAILY_SKETCHES = TableSpec(
    "gold",
    "daily_sketches",
    {
        "full_date": "date",
        "orders": "bigint",
        "customers": "binary",
        "products": "binary",
    },
)
# 2**14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# The count error is at most 3.5 / TRACKED_KEYS of all rows, which is under 0.2%. A threshold
# halfway between 0.5% and 1% therefore reports every key above 1% and none below 0.5%.
TRACKED_KEYS = 2_048
HEAVY_HITTER_THRESHOLD = 0.0075
SKETCH_MERGE_PARALLELISM = 64


def build_daily_sketches(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute each day's order count and mergeable HLL sketches of its customers and products."""
    sketches = facts.groupBy("date_sk").agg(
        count("*").alias("orders"),
        hll_sketch_agg("customer_sk", HLL_LOG_REGISTERS).alias("customers"),
        hll_sketch_agg("product_sk", HLL_LOG_REGISTERS).alias("products"),
    )
    return join_dim_date(sketches, dim_date)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customer versions and products per month, per year and overall."""
    periods = expr(
        "array(left(string(full_date), 7), left(string(full_date), 4), 'all')"
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("unique_customers"),
            hll_sketch_estimate(hll_union_agg("products")).alias("unique_products"),
        )
    )


def estimate_amount_quantiles(facts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order amounts for each category."""
    quantiles = percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        facts.dropna(subset="total_amount")
        .join(dim_product, "product_sk")
        .groupBy("category")
        .agg(count("*").alias("order_count"), quantiles.alias("at"))
        .selectExpr(
            "category", "order_count", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def find_heavy_hitters(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that make up at least 1% of a string column, in one pass with fixed memory."""
    # Merge sketches in two stages so that no single task receives one from every scan task.
    partial_sketches = (
        df.unpivot([], list(columns), "column_name", "value")
        .withColumn("merger", spark_partition_id() % SKETCH_MERGE_PARALLELISM)
        .groupBy("column_name", "merger")
        .agg(
            expr(f"approx_top_k_accumulate(value, {TRACKED_KEYS}) AS sketch"),
            expr("count(*) AS rows"),
        )
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_KEYS}) AS sketch"),
        expr("sum(rows) AS total_rows"),
    )
    return (
        merged_sketches.selectExpr(
            "*", f"inline(approx_top_k_estimate(sketch, {TRACKED_KEYS}))"
        )
        .filter(f"item IS NOT NULL AND count >= {HEAVY_HITTER_THRESHOLD} * total_rows")
        .selectExpr(
            "column_name", "item AS key_value", "count AS estimated_rows", "total_rows"
        )
    )
