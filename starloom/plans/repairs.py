"""Idempotent repairs for tables that are already loaded."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lead, lit, max_by, struct

from starloom.functions.calendar import date_key, date_from_key
from starloom.functions.text import normalize_text, is_non_empty
from starloom.model import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_ORDERS,
    MESSAGE_SORT_KEYS,
    ORDERS,
    PRODUCTS,
    Dataset,
    TableSpec,
)
from starloom.operators.dedup import greatest_per_key, find_superseded_rows
from starloom.operators.history import CURRENT, END, START
from starloom.operators.joins import semi_join, anti_join, union_by_name
from starloom.operators.merge import find_new_rows
from starloom.plans import gold
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse, WriteResult

DUPLICATE_FACTS = TableSpec(
    "quarantine", "repeated_facts", {**FACT_ORDERS.columns, "survivor_sk": "bigint"}
)


def correct_facts(warehouse: Warehouse, order_log: DataFrame) -> None:
    """Update each fact's date, quantity, amount and status from its order's latest message.

    All other keys are preserved. Only month partitions containing a corrected fact are rewritten;
    a fact whose date moves to another month is appended to that partition.
    """
    latest_messages = greatest_per_key(
        order_log.dropna(subset="order_id"), ["order_id"], MESSAGE_SORT_KEYS
    )
    new_values = struct(
        date_key("order_date").alias("date_sk"),
        "quantity",
        col("amount").alias("total_amount"),
        "status",
    )
    corrections = materialize(
        latest_messages.filter("order_date IS NOT NULL").select(
            "order_id", new_values.alias("correction")
        )
    )
    update_cols = corrections.schema["correction"].dataType.names

    table = warehouse.table(FACT_ORDERS)
    months = table.partitions_of(
        table.read().join(corrections, "order_id", "left_semi")
    )
    latest_values = coalesce("correction", struct(*update_cols))
    facts = table.read(months).join(corrections, "order_id", "left")
    table.replace(
        facts.withColumns({name: latest_values[name] for name in update_cols}), months
    )


def repair_history(warehouse: Warehouse) -> DataFrame:
    """Make each customer's SCD Type 2 date ranges contiguous and mark the latest version current.

    Versions with the same start date are deduplicated to the highest surrogate key, and their facts
    are remapped to it. Returns the key mapping as ``(customer_sk, survivor_sk)``.
    """
    dimension = warehouse.table(DIM_CUSTOMER)
    versions = dimension.read()
    dedup_keys = ["customer_id", START]
    key_mapping = _remap_fact_keys(
        warehouse,
        find_superseded_rows(versions, dedup_keys, "customer_sk"),
        "customer_sk",
    )

    # Deduplication leaves at most one version per customer per day, which bounds the window size.
    next_start = lead(START).over(Window.partitionBy("customer_id").orderBy(START))
    deduped = greatest_per_key(versions, dedup_keys, ["customer_sk"])
    dimension.replace(
        deduped.withColumns(
            {END: date_sub(next_start, 1), CURRENT: next_start.isNull()}
        )
    )
    return key_mapping


def merge_product_keys(warehouse: Warehouse) -> DataFrame:
    """Keep the highest surrogate key per product id, since duplicates fan out the fact load join.

    Facts are remapped to the surviving key. Returns the mapping as ``(product_sk, survivor_sk)``.
    """
    dimension = warehouse.table(DIM_PRODUCT)
    products = dimension.read()
    key_mapping = _remap_fact_keys(
        warehouse,
        find_superseded_rows(products, ["product_id"], "product_sk"),
        "product_sk",
    )
    dimension.replace(products.join(key_mapping, "product_sk", "left_anti"))
    return key_mapping


def merge_city_spellings(warehouse: Warehouse) -> DataFrame:
    """Remap each city's facts to its most frequent spelling, ignoring case and padding.

    Other spellings stay in the dimension because customers that use them must still resolve to a
    location. Returns the key mapping as ``(location_sk, survivor_sk)``.
    """
    fact_counts = warehouse.read(FACT_ORDERS).groupBy("location_sk").count()
    spellings = warehouse.read(DIM_LOCATION).select(
        "location_sk", normalize_text("city").alias("city")
    )
    spellings = materialize(spellings.join(fact_counts, "location_sk", "left"))
    canonical_key = max_by("location_sk", struct("count", "location_sk"))
    superseded = find_superseded_rows(spellings, ["city"], "location_sk", canonical_key)
    return _remap_fact_keys(warehouse, superseded, "location_sk")


def _remap_fact_keys(
    warehouse: Warehouse, superseded: DataFrame, key: str
) -> DataFrame:
    """Remap facts from superseded dimension rows to their ``survivor_sk`` and return the mapping.

    Call this before deleting the dimension rows, so an interrupted repair leaves no orphaned facts.
    """
    table = warehouse.table(FACT_ORDERS)
    key_mapping = materialize(superseded.select(key, "survivor_sk"))
    months = table.partitions_of(table.read().join(key_mapping, key, "left_semi"))
    facts = table.read(months).join(key_mapping, key, "left")
    table.replace(facts.withColumn(key, coalesce("survivor_sk", key)), months)
    return key_mapping


def remove_repeated_facts(warehouse: Warehouse) -> None:
    """Deduplicate facts by order id, keeping the highest key and quarantining duplicates first."""
    table = warehouse.table(FACT_ORDERS)
    quarantine = warehouse.table(DUPLICATE_FACTS)
    facts_with_id = table.read().filter(is_non_empty("order_id"))
    duplicates = materialize(
        find_superseded_rows(facts_with_id, ["order_id"], "order_sk")
    )
    quarantine.append(duplicates.join(quarantine.read(), "order_sk", "left_anti"))
    months = table.partitions_of(duplicates)
    table.replace(table.read(months).join(duplicates, "order_sk", "left_anti"), months)


def fill_calendar(warehouse: Warehouse) -> WriteResult:
    """Insert missing date dimension rows so that date-based reports include orphaned facts."""
    # With a plain distinct, Spark would push key parsing down and evaluate it for every fact row.
    date_keys = (
        warehouse.read(FACT_ORDERS)
        .groupBy("date_sk")
        .agg(F.max("date_sk").alias("key"))
    )
    return gold.load_dates(
        warehouse, date_keys.select(date_from_key("key").alias("order_date"))
    )


def recover_orders(warehouse: Warehouse) -> WriteResult:
    """Load staged orders that were rejected because their customer was missing from the batch.

    If the customer exists in the dimension, the current version supplies the key and city. Run this
    after the fact load. Orders that have no id or are already in the fact table are skipped.
    """
    table = warehouse.table(FACT_ORDERS)
    orders_with_id = warehouse.read(ORDERS.staging).filter(is_non_empty("order_id"))
    unmatched = anti_join(
        orders_with_id, warehouse.read(CUSTOMERS.staging), "customer_id"
    )
    rejected = materialize(anti_join(unmatched, table.read(), "order_id"))

    versions = warehouse.read(DIM_CUSTOMER).filter("is_current AND city IS NOT NULL")
    versions = semi_join(versions, rejected, "customer_id")
    gold.load_locations(warehouse, versions)
    customer_keys = gold.get_latest_customer_keys(
        versions, warehouse.read(DIM_LOCATION)
    )
    product_keys = gold.highest_product_keys(warehouse.read(DIM_PRODUCT))
    return table.append(gold.resolve_messages(rejected, customer_keys, product_keys))


def add_placeholders(
    warehouse: Warehouse, feeds: Mapping[Dataset, DataFrame], load_date: date
) -> DataFrame:
    """Insert inferred members (dimension rows without attributes) for ids found only in orders.

    Returns each placeholder's ``dimension``, ``natural_id``, ``surrogate_key`` and ``order_rows``.
    """

    def insert_placeholders(label: str, dataset: Dataset, spec: TableSpec) -> DataFrame:
        table, key = warehouse.table(spec), dataset.key
        order_counts = feeds[ORDERS].filter(is_non_empty(key)).groupBy(key).count()
        known_ids = table.read().select(key).union(feeds[dataset].select(key))
        missing_ids = materialize(find_new_rows(known_ids, order_counts, key))
        table.append(missing_ids.withColumn(START, lit(load_date)))
        placeholders = table.read().join(missing_ids, key)
        return placeholders.selectExpr(
            f"'{label}' AS dimension",
            f"{key} AS natural_id",
            f"{spec.identity} AS surrogate_key",
            "count AS order_rows",
        )

    targets = {
        "customer": (CUSTOMERS, DIM_CUSTOMER),
        "product": (PRODUCTS, DIM_PRODUCT),
    }
    jobs = {
        label: partial(insert_placeholders, label, *target)
        for label, target in targets.items()
    }
    return union_by_name(run_concurrently(warehouse.spark, jobs).values())
