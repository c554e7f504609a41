"""Entry points that run each data quality check on a snapshot folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.model import (
    CSV_FILES,
    CUSTOMERS,
    DELIVERY_DATE,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_ORDERS,
    JSON_RECORDS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
)
from starloom.plans.bronze import filter_json_objects
from starloom.plans.daily import run_from_feeds
from starloom.plans.silver import to_staging_rows, cast_fields
from starloom.quality import (
    deliveries,
    identities,
    integrity,
    loads,
    order_log,
    previews,
    rules,
)
from starloom.sources.snapshot import (
    read_feeds,
    read_table,
    read_tables,
    create_scratch_warehouse,
)


def delivery_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Find deliveries that are missing one of the three files or contain duplicate files."""
    return deliveries.check_completeness(read_table(spark, folder, CSV_FILES))


def source_key_uniqueness(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Find missing and duplicate natural keys before they cause join fan-out."""
    return deliveries.find_key_violations(read_feeds(spark, folder), strict)


def silver_cast_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows that would fail strict casting and count their unparseable values."""
    quarantine = create_scratch_warehouse(spark, folder).table(
        deliveries.UNPARSEABLE_ROWS
    )
    quarantine.replace(deliveries.find_unparseable_rows(read_feeds(spark, folder)))
    return deliveries.count_unparseable_values(quarantine.read())


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every feed column for missing values, cardinality, maximum length and skew."""
    return deliveries.profile_columns(read_feeds(spark, folder))


def order_rule_violations(
    spark: SparkSession, folder: str, as_of_date: date = DELIVERY_DATE
) -> DataFrame:
    """Validate incoming orders against the rules for quantity, status, date range and amount."""
    feeds = read_tables(spark, folder, ORDERS.feed, PRODUCTS.feed)
    return rules.find_order_violations(*feeds, as_of_date)


def customer_rule_violations(
    spark: SparkSession, folder: str, as_of_date: date = DELIVERY_DATE
) -> DataFrame:
    """Check incoming customers for invalid ids, names, emails, cities and signup dates."""
    return rules.find_customer_violations(
        read_table(spark, folder, CUSTOMERS.feed), as_of_date
    )


def product_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Check incoming products for malformed ids, blank names or categories, and invalid prices."""
    return rules.find_product_violations(read_table(spark, folder, PRODUCTS.feed))


def bronze_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the keys and value types in raw records, and when each was first seen."""
    records = read_table(spark, folder, JSON_RECORDS)
    return deliveries.detect_schema_drift(filter_json_objects(records))


def customer_change_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Preview how a delivery differs from the current customers."""
    return previews.preview_customer_changes(
        *read_tables(spark, folder, CUSTOMERS.feed, DIM_CUSTOMER)
    )


def product_change_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Preview which products a delivery adds, omits, renames, recategorizes or reprices."""
    products, dim_product = read_tables(spark, folder, PRODUCTS.feed, DIM_PRODUCT)
    return previews.preview_product_changes(
        to_staging_rows(products, PRODUCTS), dim_product
    )


def order_change_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Classify incoming orders as new, changed or unchanged."""
    orders, facts = read_tables(spark, folder, ORDERS.feed, FACT_ORDERS)
    return previews.preview_order_changes(cast_fields(orders, ORDERS), facts)


def order_mix_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the status, quantity and amount distributions of incoming orders and loaded facts."""
    orders, facts = read_tables(spark, folder, ORDERS.feed, FACT_ORDERS)
    return previews.measure_distribution_drift(cast_fields(orders, ORDERS), facts)


def category_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much historical revenue moves between categories when products are merged."""
    products, *tables = read_tables(
        spark, folder, PRODUCTS.feed, DIM_PRODUCT, FACT_ORDERS
    )
    return previews.preview_category_changes(
        to_staging_rows(products, PRODUCTS), *tables
    )


def fact_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the orders that the fact load drops, with each rejection reason."""
    feeds = read_feeds(spark, folder)
    rejected = loads.find_rejected_orders(
        cast_fields(feeds[ORDERS], ORDERS),
        to_staging_rows(feeds[CUSTOMERS], CUSTOMERS),
        to_staging_rows(feeds[PRODUCTS], PRODUCTS),
        *read_tables(spark, folder, DIM_PRODUCT, FACT_ORDERS),
    )
    quarantine = create_scratch_warehouse(spark, folder).table(loads.REJECTED_ORDERS)
    quarantine.replace(rejected)
    return quarantine.read()


def layer_count_check(
    spark: SparkSession, folder: str, run_date: date = DELIVERY_DATE
) -> DataFrame:
    """Run an initial load and compare each layer's row count with its source feed's."""
    warehouse = create_scratch_warehouse(spark, folder)
    run_from_feeds(warehouse, read_feeds(spark, folder), run_date, stop_after="facts")
    return loads.check_layer_counts(warehouse, read_feeds(spark, folder))


def revenue_reconciliation(
    spark: SparkSession, folder: str, load_date: date = DELIVERY_DATE
) -> DataFrame:
    """Reconcile row counts and revenue between the order feed and the loaded facts."""
    feeds = read_feeds(spark, folder)
    return loads.reconcile(
        cast_fields(feeds[ORDERS], ORDERS),
        to_staging_rows(feeds[CUSTOMERS], CUSTOMERS),
        to_staging_rows(feeds[PRODUCTS], PRODUCTS),
        *read_tables(spark, folder, DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS),
        load_date,
    )


def scd2_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check SCD2 customer history for invalid current flags, reversed dates, gaps and overlaps."""
    return integrity.find_history_violations(read_table(spark, folder, DIM_CUSTOMER))


def fact_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Find facts that have orphaned foreign keys or violate the one-row-per-order grain."""
    specs = (FACT_ORDERS, DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, DIM_LOCATION)
    return integrity.find_fact_violations(*read_tables(spark, folder, *specs))


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find facts whose unit price is far from the product's median."""
    return integrity.find_price_outliers(read_table(spark, folder, FACT_ORDERS))


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each order's messages into its latest state and time to close."""
    return order_log.summarize_lifecycles(read_table(spark, folder, ORDER_UPDATES))


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count transitions between order statuses and flag those that reopen an order."""
    return order_log.count_status_transitions(read_table(spark, folder, ORDER_UPDATES))


def order_log_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate, out-of-order and backdated order messages per day."""
    return order_log.measure_lateness(read_table(spark, folder, ORDER_UPDATES))


def customer_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find incoming customers with the same city and nearly the same name."""
    return identities.find_near_duplicates(read_table(spark, folder, CUSTOMERS.feed))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer ids that ever shared an email address, directly or transitively."""
    return identities.resolve_identities(read_table(spark, folder, DIM_CUSTOMER))
