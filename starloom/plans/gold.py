"""Gold layer: merge staged rows into the four dimensions, then replace the staged orders' facts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, max_by, sequence

from starloom.functions.calendar import calendar_columns, date_key
from starloom.functions.text import is_non_empty
from starloom.model import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_ORDERS,
    ORDERS,
    PRODUCTS,
    TRACKED_COLUMNS,
    TableSpec,
)
from starloom.operators.dedup import summarize_key_conflicts, greatest_per_key
from starloom.operators.history import scd2_merge, scd2_merge_null_safe
from starloom.operators.joins import skew_safe_join, union_by_name
from starloom.operators.merge import as_inserts, find_new_rows, scd1_merge
from starloom.session import run_concurrently
from starloom.sources.warehouse import Warehouse, WriteResult

DIMENSIONS = (DIM_PRODUCT, DIM_CUSTOMER, DIM_LOCATION, DIM_DATE)
QUARANTINED_CUSTOMERS = TableSpec(
    "quarantine", "set_aside_customers", {**CUSTOMERS.feed.columns, "reason": "string"}
)


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Return one row per product id. Deliveries are unordered, so keep the highest-priced row."""
    products_with_id = products.filter(is_non_empty("product_id"))
    return greatest_per_key(
        products_with_id, ["product_id"], ["price", "category", "product_name"]
    )


def to_customer_versions(customers: DataFrame, *extra_columns: str) -> DataFrame:
    """Map customer records to the dimension's column names."""
    return customers.selectExpr(
        "customer_id", "name AS customer_name", "email", "city", *extra_columns
    )


def load_products(warehouse: Warehouse, products: DataFrame) -> WriteResult:
    """Upsert products into the dimension without keeping history (SCD Type 1)."""
    table = warehouse.table(DIM_PRODUCT)
    return table.replace(
        scd1_merge(table.read(), deduplicate_products(products), "product_id")
    )


def load_customers(
    warehouse: Warehouse,
    customers: DataFrame,
    load_date: date,
    tracked: Sequence[str] = TRACKED_COLUMNS,
) -> WriteResult:
    """Atomically expire versions whose tracked columns changed and insert new ones (SCD Type 2)."""
    table = warehouse.table(DIM_CUSTOMER)
    return table.replace(
        scd2_merge(
            table.read(),
            to_customer_versions(customers),
            "customer_id",
            tracked,
            load_date,
        )
    )


def load_customers_null_safe(
    warehouse: Warehouse,
    customers: DataFrame,
    load_date: date,
    tracked: Sequence[str] = TRACKED_COLUMNS,
) -> WriteResult:
    """Run an idempotent SCD Type 2 load that also detects changes to and from null.

    Rows without an id, and all rows for an id with conflicting values, are quarantined instead.
    """
    has_id = is_non_empty("customer_id")
    customers_with_id = customers.filter(has_id)
    key_summary = summarize_key_conflicts(
        customers_with_id, "customer_id", ["name", "email", "city"]
    )

    def quarantine_invalid() -> WriteResult:
        conflicting = skew_safe_join(
            customers_with_id,
            key_summary.filter("conflicting"),
            "customer_id",
            "left_semi",
        )
        rejected_by_reason = {
            "missing_id": customers.filter(~has_id),
            "conflicting": conflicting,
        }
        return warehouse.table(QUARANTINED_CUSTOMERS).replace(
            union_by_name(
                df.withColumn("reason", lit(reason))
                for reason, df in rejected_by_reason.items()
            )
        )

    def merge_valid() -> WriteResult:
        table = warehouse.table(DIM_CUSTOMER)
        valid_customers = to_customer_versions(key_summary.filter("NOT conflicting"))
        merged = scd2_merge_null_safe(
            table.read(),
            valid_customers,
            "customer_id",
            tracked,
            "customer_sk",
            load_date,
        )
        return table.replace(merged)

    return run_concurrently(
        warehouse.spark, {"set_aside": quarantine_invalid, "merge": merge_valid}
    )["merge"]


def load_locations(warehouse: Warehouse, customers: DataFrame) -> WriteResult:
    """Append cities not yet in the location dimension."""
    table = warehouse.table(DIM_LOCATION)
    cities = customers.select("city").dropna().distinct()
    return table.append(find_new_rows(table.read(), cities, "city"))


def load_dates(
    warehouse: Warehouse, orders: DataFrame, full_month_name: bool = False
) -> WriteResult:
    """Append calendar rows for order dates not yet in the date dimension."""
    table = warehouse.table(DIM_DATE)
    order_dates = orders.select("order_date").dropna().distinct()
    calendar = order_dates.select(*calendar_columns("order_date", full_month_name))
    return table.append(find_new_rows(table.read(), calendar, "date_sk"))


def load_dimensions(
    warehouse: Warehouse, load_date: date, dimensions: Iterable[TableSpec] = DIMENSIONS
) -> dict[str, WriteResult]:
    """Update the dimensions from the staging tables. The loads are independent of each other."""
    read_table = warehouse.read
    loaders = {
        DIM_PRODUCT: lambda: load_products(warehouse, read_table(PRODUCTS.staging)),
        DIM_CUSTOMER: lambda: load_customers(
            warehouse, read_table(CUSTOMERS.staging), load_date
        ),
        DIM_LOCATION: lambda: load_locations(warehouse, read_table(CUSTOMERS.staging)),
        DIM_DATE: lambda: load_dates(warehouse, read_table(ORDERS.staging)),
    }
    return run_concurrently(
        warehouse.spark, {spec.name: loaders[spec] for spec in dimensions}
    )


def to_facts(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Build fact rows from orders that already have customer, product and location keys."""
    return orders.filter("order_date IS NOT NULL").select(
        "order_id",
        "customer_sk",
        "product_sk",
        date_key("order_date").alias("date_sk"),
        "location_sk",
        "quantity",
        col("amount").alias("total_amount"),
        "status",
        *extra_columns,
    )


def highest_product_keys(dim_product: DataFrame) -> DataFrame:
    """Return the highest ``product_sk`` for each product id."""
    return dim_product.groupBy("product_id").agg(
        F.max("product_sk").alias("product_sk")
    )


def resolve_orders(
    orders: DataFrame,
    customers: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_location: DataFrame,
) -> DataFrame:
    """Build fact rows by looking up surrogate keys for staged orders, dropping unmatched orders.

    Each order joins to its customer's current version, and to the city in the staged ``customers``.
    Duplicate join keys produce one fact row per combination of matches.
    """
    # Collapse duplicate customer rows to a count, so only those matching an order fan out.
    dated_orders = orders.filter("order_date IS NOT NULL")
    customer_locations = customers.groupBy("customer_id", "city").agg(
        count("*").alias("copies")
    )
    customer_locations = customer_locations.join(
        dim_location.select("city", "location_sk"), "city"
    )
    current_versions = dim_customer.filter("is_current").select(
        "customer_id", "customer_sk"
    )
    customer_keys = current_versions.join(customer_locations, "customer_id")
    resolved = skew_safe_join(dated_orders, customer_keys, "customer_id").join(
        dim_product.select("product_id", "product_sk"), "product_id"
    )
    return to_facts(resolved.withColumn("copy", explode(sequence(lit(1), "copies"))))


def get_latest_customer_keys(versions: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Return each customer's highest ``customer_sk``, if that version has a ``location_sk``."""
    return (
        versions.join(dim_location.select("city", "location_sk"), "city", "left")
        .groupBy("customer_id")
        .agg(
            F.max("customer_sk").alias("customer_sk"),
            max_by("location_sk", "customer_sk").alias("location_sk"),
        )
        .dropna(subset="location_sk")
    )


def resolve_messages(
    orders: DataFrame, customer_keys: DataFrame, product_keys: DataFrame
) -> DataFrame:
    """Build at most one fact row per order, for orders that arrive without a customer feed."""
    return to_facts(
        skew_safe_join(
            skew_safe_join(orders, customer_keys, "customer_id"),
            product_keys,
            "product_id",
        )
    )


def replace_facts(
    warehouse: Warehouse, orders: DataFrame, facts: DataFrame
) -> WriteResult:
    """Atomically delete existing facts whose order id is in ``orders`` and insert ``facts``."""
    return warehouse.table(FACT_ORDERS).replace_keys(orders, as_inserts(facts))


def load_facts(warehouse: Warehouse) -> WriteResult:
    """Replace the staged orders in the fact table. The dimensions must be loaded first."""
    orders, *lookup_tables = map(
        warehouse.read,
        (ORDERS.staging, CUSTOMERS.staging, DIM_CUSTOMER, DIM_PRODUCT, DIM_LOCATION),
    )
    return replace_facts(warehouse, orders, resolve_orders(orders, *lookup_tables))
