"""Streaming loads for the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline, unix_date

from starloom.functions.calendar import utc_day
from starloom.functions.text import is_non_empty
from starloom.model import (
    CUSTOMER_BASELINE,
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    MESSAGE_SORT_KEYS,
    ORDERS,
    TRACKED_COLUMNS,
    TableSpec,
)
from starloom.operators.dedup import greatest_per_key
from starloom.operators.history import CURRENT, START, scd2_replay
from starloom.operators.joins import skew_safe_join
from starloom.plans import gold
from starloom.plans.bronze import land_json
from starloom.plans.silver import cast_fields
from starloom.session import run_concurrently
from starloom.sources.scratch import ScratchDir
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runtime import StreamJob
from starloom.streaming.state import deduplicate_stream, track_latest_message_changes

CUSTOMER_KEYS = TableSpec(
    "silver",
    "buyer_keys",
    {"customer_id": "string", "customer_sk": "bigint", "location_sk": "bigint"},
)
PRODUCT_KEYS = TableSpec(
    "silver", "product_keys", {"product_id": "string", "product_sk": "bigint"}
)


def ingest_records(warehouse: Warehouse, records: DataFrame) -> StreamJob:
    """Append incoming JSON records to the raw table and quarantine invalid ones."""
    return StreamJob(
        "ingest_records", warehouse, records, partial(land_json, append=True)
    )


def stage_orders(warehouse: Warehouse, order_feed: DataFrame) -> StreamJob:
    """Cast and deduplicate incoming orders, then append them to the staging table."""
    deduplicated_df = deduplicate_stream(cast_fields(order_feed, ORDERS))
    return StreamJob("stage_orders", warehouse, deduplicated_df, _append_orders)


def _append_orders(warehouse: Warehouse, orders: DataFrame) -> None:
    warehouse.table(ORDERS.staging).append(orders)


def upsert_facts(warehouse: Warehouse, updates_df: DataFrame) -> StreamJob:
    """Upsert the fact rows for each order in a micro-batch from its latest message so far."""
    latest_df = greatest_per_key(
        updates_df.dropna(subset="order_id"), ["order_id"], MESSAGE_SORT_KEYS
    )
    return StreamJob("upsert_facts", warehouse, latest_df, _upsert_orders)


def _upsert_orders(warehouse: Warehouse, batch: DataFrame) -> None:
    def get_customer_keys(
        dim_customer: DataFrame, dim_location: DataFrame
    ) -> DataFrame:
        return gold.get_latest_customer_keys(dim_customer.filter(CURRENT), dim_location)

    with ScratchDir(warehouse.spark) as scratch:
        get_lookup = partial(_get_or_refresh_derived, warehouse)
        jobs = {
            "orders": partial(scratch.hold, batch),
            "buyers": partial(
                get_lookup, CUSTOMER_KEYS, get_customer_keys, DIM_CUSTOMER, DIM_LOCATION
            ),
            "products": partial(
                get_lookup, PRODUCT_KEYS, gold.highest_product_keys, DIM_PRODUCT
            ),
        }
        orders, *key_lookups = run_concurrently(warehouse.spark, jobs).values()
        gold.replace_facts(
            warehouse, orders, gold.resolve_messages(orders, *key_lookups)
        )


def _get_or_refresh_derived(
    warehouse: Warehouse,
    spec: TableSpec,
    derive: Callable[..., DataFrame],
    *sources: TableSpec,
) -> DataFrame:
    """Read a derived table, recomputing it only if a source table's version has changed."""
    table = warehouse.table(spec)
    inputs = [warehouse.table(source) for source in sources]
    versions = [source.version for source in inputs]
    if table.mark("sources") != versions:
        table.replace(
            derive(*(source.read() for source in inputs)), marks={"sources": versions}
        )
    return table.read()


def version_customers(warehouse: Warehouse, updates_df: DataFrame) -> StreamJob:
    """Maintain SCD Type 2 history from each customer's latest message per event date.

    A late-arriving message can shift, add or remove later versions. The job therefore keeps a
    baseline snapshot of the dimension and stores each customer's latest message per day in
    streaming state. Each micro-batch rebuilds and replaces only the affected customers' histories.
    The job must be the dimension's only writer while it runs.
    """
    baseline = warehouse.table(CUSTOMER_BASELINE)
    dimension = warehouse.table(DIM_CUSTOMER)
    if not baseline.version:
        dimension.last_key()
        baseline.start_from(dimension)
    dated_df = updates_df.filter(is_non_empty("customer_id")).withColumn(
        "day", utc_day("sent_at")
    )
    state_cols = ["day", "name", *TRACKED_COLUMNS]
    changes_df = track_latest_message_changes(
        dated_df, "customer_id", state_cols, period=unix_date("day")
    )
    versions_df = gold.to_customer_versions(
        changes_df.select("customer_id", inline("after")), "day"
    )
    return StreamJob(
        "version_customers", warehouse, versions_df, _rebuild_customer_histories
    )


def _rebuild_customer_histories(warehouse: Warehouse, batch: DataFrame) -> None:
    baseline = warehouse.table(CUSTOMER_BASELINE)
    dimension = warehouse.table(DIM_CUSTOMER)
    with ScratchDir(warehouse.spark) as scratch:
        changes_df = scratch.hold(batch)
        affected_df = skew_safe_join(
            baseline.read(), changes_df, "customer_id", "left_semi"
        )
        rebuilt_df = scd2_replay(
            affected_df, changes_df, "customer_id", TRACKED_COLUMNS, "day"
        )

        # Preserve surrogate keys assigned by earlier batches, as facts may already reference them.
        inserted_df = dimension.read().filter(col("customer_sk") > baseline.last_key())
        inserted_df = inserted_df.join(changes_df, "customer_id", "left_semi")
        keys_df = inserted_df.select(
            "customer_id", START, col("customer_sk").alias("given_sk")
        )
        rekeyed_df = rebuilt_df.join(
            keys_df, ["customer_id", START], "left"
        ).withColumn("customer_sk", coalesce("customer_sk", "given_sk"))
        dimension.replace_keys(changes_df, rekeyed_df)
