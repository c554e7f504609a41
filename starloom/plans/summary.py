"""The run summary: one stored row of KPIs per run date."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    format_number,
    format_string,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from starloom.functions.money import to_paise, to_rupees
from starloom.model import DIM_PRODUCT, FACT_ORDERS, RUN_SUMMARY
from starloom.operators.joins import union_by_name
from starloom.reports.totals import roll_up
from starloom.sources.warehouse import Warehouse, WriteResult

# Summary formatting: the template for a status with its order count and revenue, the separator
# between statuses, the label for the null group, and the fallback when there is no top category.
STATUS_FORMAT = "%s: %s orders (INR %s)"
STATUS_SEPARATOR = " | "
NULL_LABEL = "None"
NO_CATEGORY = "N/A"

# Maps each run date to the predicate that selects its facts.
Scopes = Mapping[date, Column]


def compute_kpis(facts: DataFrame, dim_product: DataFrame, scopes: Scopes) -> DataFrame:
    """Compute one KPI row per run date across all statuses, including dates with no facts.

    ``unique_customers`` counts customer versions, not people. Additional run dates do not add
    scans of the fact table.
    """
    statuses = _totals_per_date(facts, "status", scopes).withColumn(
        "status", _ranking_key(col("orders"), "status", _format_status().alias("text"))
    )
    product_lookup = dim_product.selectExpr(
        "product_sk", "category", "true AS is_known"
    )
    products = _totals_per_date(facts, "product_sk", scopes).join(
        product_lookup, "product_sk", "left"
    )
    categories = roll_up(
        products, "run_date", "is_known", "category", sold=count("product_sk")
    )
    sort_key = when(
        col("is_known"), _ranking_key(to_rupees("paise"), "category", col("paise"))
    )
    categories = categories.select("run_date", "sold", sort_key.alias("category"))
    run_dates = facts.sparkSession.tvf.explode(lit(list(scopes))).toDF("run_date")

    # Union the partial aggregates so that one final aggregation builds the rows without a join.
    partials = union_by_name(
        [statuses, categories, _customers_per_date(facts, scopes), run_dates]
    )
    top = F.min("category")
    status_breakdown = array_join(
        sort_array(collect_list("status"))["text"], STATUS_SEPARATOR
    )
    return partials.groupBy("run_date").agg(
        expr("coalesce(sum(orders), 0) AS total_orders"),
        to_rupees(F.sum("paise")).alias("total_revenue"),
        expr("count(customer_sk) AS unique_customers"),
        expr("coalesce(sum(sold), 0) AS unique_products"),
        when(top.isNull(), NO_CATEGORY)
        .otherwise(_label(top["category"]))
        .alias("top_category"),
        to_rupees(top["paise"]).alias("top_category_rev"),
        status_breakdown.alias("status_breakdown"),
    )


def store_summary(warehouse: Warehouse, run_date: date) -> WriteResult:
    """Compute KPIs over all stored facts and upsert the run date's row."""
    tables = warehouse.read(FACT_ORDERS), warehouse.read(DIM_PRODUCT)
    return store_figures(
        warehouse, compute_kpis(*tables, {run_date: lit(True)}), [run_date]
    )


def store_figures(
    warehouse: Warehouse, kpis: DataFrame, run_dates: Iterable[date]
) -> WriteResult:
    """Replace the rows for ``run_dates`` with ``kpis``, leaving all other dates untouched."""
    return warehouse.table(RUN_SUMMARY).replace(
        kpis, [day.isoformat() for day in run_dates]
    )


def read_summary(warehouse: Warehouse, *run_dates: date) -> DataFrame:
    """Read the stored row for each run date, e.g. for alerting. Missing runs return no row."""
    return warehouse.table(RUN_SUMMARY).read([day.isoformat() for day in run_dates])


def _totals_per_date(facts: DataFrame, key: str, scopes: Scopes) -> DataFrame:
    """Aggregate ``orders`` and ``paise`` per key and ``run_date``, shuffling one row per key."""
    per_date = [
        struct(
            lit(day).alias("run_date"),
            count_if(in_scope).alias("orders"),
            F.sum(when(in_scope, col("paise"))).alias("paise"),
        )
        for day, in_scope in scopes.items()
    ]
    return (
        facts.withColumn("paise", to_paise("total_amount"))
        .groupBy(key)
        .agg(array(*per_date).alias("dates"))
        .select(key, inline("dates"))
        .filter("orders > 0")
    )


def _customers_per_date(facts: DataFrame, scopes: Scopes) -> DataFrame:
    """Return the distinct non-null ``customer_sk`` values in the facts of each ``run_date``."""
    dates = array(
        *(when(bool_or(in_scope), lit(day)) for day, in_scope in scopes.items())
    )
    customer_dates = facts.groupBy("customer_sk").agg(dates.alias("dates"))
    return customer_dates.select(
        "customer_sk", explode("dates").alias("run_date")
    ).dropna()


def _ranking_key(measure: Column, name: str, payload: Column) -> Column:
    """Build a struct that sorts by measure descending, then by name with nulls last."""
    return struct(
        (-measure).alias("rank"), isnull(name).alias("is_null"), name, payload
    )


def _label(name: Column) -> Column:
    return coalesce(name, lit(NULL_LABEL))


def _format_status() -> Column:
    return format_string(
        STATUS_FORMAT,
        _label(col("status")),
        format_number("orders", 0),
        format_number(to_rupees("paise"), 2),
    )
