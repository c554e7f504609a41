"""Queries that replay each streaming job from a snapshot directory into a temporary warehouse.

A replay processes the whole log out of order over several micro-batches, with one restart. Each
function returns the job's stored results after the log has been fully consumed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.functions.calendar import utc_day
from starloom.model import (
    CUSTOMER_UPDATES,
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_ORDERS,
    JSON_RECORDS,
    ORDER_UPDATES,
    ORDERS,
)
from starloom.operators.joins import union_by_name
from starloom.plans.bronze import RAW_RECORDS, UNPARSED_RECORDS
from starloom.sources.snapshot import read_table, read_tables, create_scratch_warehouse
from starloom.streaming import loads, totals, watches
from starloom.streaming.replay import replay


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw records and count the ingested and quarantined rows per source file and day."""
    warehouse = create_scratch_warehouse(spark, folder)
    records = read_table(spark, folder, JSON_RECORDS)
    replay([records], partial(loads.ingest_records, warehouse))
    return (
        union_by_name([warehouse.read(RAW_RECORDS), warehouse.read(UNPARSED_RECORDS)])
        .groupBy("source_file", utc_day("landed_at").alias("landed_day"))
        .agg(
            expr("count_if(outcome IS NULL) AS landed_count"),
            expr("count(outcome) AS quarantined_count"),
        )
    )


def stream_silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cast and stage incoming orders, dropping duplicates regardless of how late they arrive."""
    warehouse = create_scratch_warehouse(spark, folder)
    replay(
        read_tables(spark, folder, ORDERS.feed), partial(loads.stage_orders, warehouse)
    )
    return warehouse.read(ORDERS.staging)


def stream_customer_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain SCD Type 2 customer history, handling late and duplicate updates."""
    warehouse = create_scratch_warehouse(spark, folder, DIM_CUSTOMER)
    logs = read_tables(spark, folder, CUSTOMER_UPDATES)
    replay(logs, partial(loads.version_customers, warehouse))
    return warehouse.read(DIM_CUSTOMER)


def stream_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest message for each order into the fact table."""
    warehouse = create_scratch_warehouse(
        spark, folder, FACT_ORDERS, DIM_CUSTOMER, DIM_PRODUCT, DIM_LOCATION
    )
    replay(
        read_tables(spark, folder, ORDER_UPDATES),
        partial(loads.upsert_facts, warehouse),
    )
    return warehouse.read(FACT_ORDERS)


def stream_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running order counts and revenue per status."""
    warehouse = create_scratch_warehouse(spark, folder)
    replay(
        read_tables(spark, folder, ORDER_UPDATES),
        partial(totals.track_statuses, warehouse),
    )
    return totals.read_status_totals(warehouse)


def stream_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate incoming order messages by event-time hour and product category."""
    warehouse = create_scratch_warehouse(spark, folder, DIM_PRODUCT)
    replay(
        read_tables(spark, folder, ORDER_UPDATES),
        partial(totals.track_activity, warehouse),
    )
    return totals.read_hourly_activity(warehouse)


def stream_orders_await_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Match orders from unknown customers to late-arriving customer records on a second stream."""
    warehouse = create_scratch_warehouse(spark, folder, DIM_CUSTOMER)
    logs = read_tables(spark, folder, ORDER_UPDATES, CUSTOMER_UPDATES)
    replay(logs, partial(watches.await_customers, warehouse))
    return warehouse.read(watches.AWAITING_ORDERS).drop("sent_at")


def stream_overdue_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert row for each order still pending 24 hours after it was opened."""
    warehouse = create_scratch_warehouse(spark, folder)
    replay(
        read_tables(spark, folder, ORDER_UPDATES),
        partial(watches.watch_deadlines, warehouse),
    )
    return watches.read_overdue_orders(warehouse)
