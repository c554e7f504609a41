"""Load reconciliation: row counts per layer, dropped rows and join fan-out."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
)

from starloom.functions.money import to_paise, to_rupees
from starloom.functions.text import is_non_empty
from starloom.model import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDERS,
    ORDERS,
    PRODUCTS,
    TRACKED_COLUMNS,
    Dataset,
    TableSpec,
)
from starloom.operators.history import scd2_merge
from starloom.operators.joins import skew_safe_join, union_by_name
from starloom.plans.gold import to_customer_versions
from starloom.reports.totals import aggregate_totals
from starloom.sources.warehouse import Warehouse

REJECTED_ORDERS = TableSpec(
    "quarantine",
    "rejected_orders",
    {**ORDERS.fields, "reason": "string", "deletes_old_fact": "boolean"},
)
TARGET_TABLES = {CUSTOMERS: DIM_CUSTOMER, PRODUCTS: DIM_PRODUCT, ORDERS: FACT_ORDERS}

# Row weights for each reconciliation stage. A distinct order is delivered ``copies`` times and
# produces ``facts`` fact rows; existing facts are flagged ``stored`` and possibly ``deleted``.
STAGE_WEIGHTS = {
    "delivered": "copies",
    "duplicate": "greatest(copies - 1, 0)",
    "rejected": "int(copies > 0 AND facts = 0)",
    "multiplied": "greatest(facts - 1, 0)",
    "inserted": "facts",
    "before": "stored",
    "deleted": "deleted",
    "after": "stored - deleted + facts",
}


def count_table_rows(warehouse: Warehouse, specs: Iterable[TableSpec]) -> DataFrame:
    """Return the current ``row_count`` of each table."""
    return union_by_name(
        warehouse.read(spec).selectExpr(
            f"'{spec.layer}' AS layer",
            f"'{spec.name}' AS table_name",
            "count(*) AS row_count",
        )
        for spec in specs
    )


def check_layer_counts(
    warehouse: Warehouse, feeds: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Compare each layer's row counts with the source feeds after an initial load.

    Only current versions are counted in the customer dimension.
    """
    checks = []
    for dataset, feed in feeds.items():
        expected = feed.agg(count("*")).scalar()
        for spec in (dataset.raw, dataset.staging, TARGET_TABLES[dataset]):
            table = warehouse.read(spec)
            if spec is DIM_CUSTOMER:
                table = table.filter("is_current")
            actual = table.selectExpr(
                f"'{spec.name}' AS check_name", "count(*) AS actual_rows"
            )
            checks.append(actual.withColumn("expected_rows", expected))
    return union_by_name(checks).selectExpr(
        "check_name",
        "expected_rows",
        "actual_rows",
        "actual_rows - expected_rows AS difference",
        "actual_rows = expected_rows AS is_equal",
    )


def find_rejected_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    dim_product: DataFrame,
    facts: DataFrame,
) -> DataFrame:
    """Return the distinct typed orders that produce no fact, one row per rejection reason.

    ``deletes_old_fact`` flags the most severe case: the load deletes the order's existing facts,
    and the rejected row does not replace them.
    """
    city_counts = customers.groupBy("customer_id").agg(count("city").alias("cities"))
    joined = skew_safe_join(orders, city_counts, "customer_id", "left")
    joined = skew_safe_join(
        joined, _count_merged_product_rows(products, dim_product), "product_id", "left"
    )
    reasons = expr("""array(if(order_date IS NULL, 'no_date', NULL),
                 if(cities IS NULL, 'unknown_customer', NULL),
                 if(cities = 0, 'no_city', NULL),
                 if(product_rows IS NULL, 'unknown_product', NULL))""")
    rejected = joined.select(*ORDERS.fields, explode(reasons).alias("reason"))
    rejected = rejected.dropna(subset="reason").distinct()
    loaded_ids = facts.select("order_id").distinct().withColumn("is_loaded", lit(True))
    return skew_safe_join(rejected, loaded_ids, "order_id", "left").select(
        *ORDERS.fields, "reason", isnotnull("is_loaded").alias("deletes_old_fact")
    )


def reconcile(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    facts: DataFrame,
    load_date: date,
) -> DataFrame:
    """Reconcile row counts and amounts between typed ``orders``, including duplicates, and facts.

    Expects the tables in their pre-load state. Each order's fact count is the product of its join
    match counts. No facts are built, so the result is an independent check on the load.
    """
    merged = scd2_merge(
        dim_customer,
        to_customer_versions(customers),
        "customer_id",
        TRACKED_COLUMNS,
        load_date,
    )
    current_versions = merged.filter("is_current").select("customer_id", "is_current")
    customer_counts = (
        union_by_name([current_versions, customers.select("customer_id", "city")])
        .groupBy("customer_id")
        .agg(expr("count(is_current) * count(city) AS customer_rows"))
    )
    distinct_orders = orders.groupBy(*ORDERS.fields).agg(count("*").alias("copies"))
    joined = skew_safe_join(distinct_orders, customer_counts, "customer_id", "left")
    joined = skew_safe_join(
        joined, _count_merged_product_rows(products, dim_product), "product_id", "left"
    )
    incoming = joined.select(
        lit(1).alias("orders"),
        to_paise("amount").alias("paise"),
        "copies",
        expr("if(order_date IS NULL, 0, customer_rows * product_rows) AS facts"),
    )

    stages = [
        struct(
            lit(stage).alias("stage"),
            expr(f"coalesce(sum(({weight}) * orders), 0) AS row_count"),
            to_rupees(expr(f"sum(({weight}) * paise)")).alias("amount"),
        )
        for stage, weight in STAGE_WEIGHTS.items()
    ]
    rows = union_by_name([incoming, _aggregate_existing_facts(facts, orders)]).fillna(0)
    return rows.agg(array(*stages).alias("stages")).select(inline("stages"))


def _aggregate_existing_facts(facts: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate existing facts by order id, flagging those ``deleted`` by loading ``orders``."""
    existing = facts.select("order_id", "order_sk", "total_amount")
    deleted_ids = orders.select("order_id").dropna().withColumn("deleted", lit(1))
    return aggregate_totals(
        union_by_name([existing, deleted_ids]),
        "order_id",
        orders=count("order_sk"),
        deleted=F.max("deleted"),
    ).withColumn("stored", lit(1))


def _count_merged_product_rows(
    products: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Count the dimension rows per product id after the staged products are merged."""
    staged_ids = products.filter(is_non_empty("product_id")).select("product_id")
    return (
        union_by_name([dim_product.select("product_id", "product_sk"), staged_ids])
        .groupBy("product_id")
        .agg(expr("greatest(count(product_sk), 1) AS product_rows"))
    )
