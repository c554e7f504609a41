"""Backfill missed days from the change logs.

Loading one day at a time would rewrite and summarise the fact table once per day, so days are
processed in batches. Each batch computes the validity interval of every customer version and fact,
writes each table once, and derives the daily summaries from those intervals. The result does not
depend on how the days are batched.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lead,
    lit,
    map_from_arrays,
    max_by,
    struct,
    try_element_at,
    when,
)

from starloom.functions.calendar import utc_day
from starloom.functions.text import is_non_empty
from starloom.model import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_ORDERS,
    MESSAGE_SORT_KEYS,
    ORDERS,
    RUN_SUMMARY,
    TRACKED_COLUMNS,
    Dataset,
    TableSpec,
)
from starloom.operators.dedup import greatest_per_key
from starloom.operators.history import CURRENT, END, START, scd2_replay
from starloom.operators.joins import skew_safe_join, union_by_name
from starloom.plans import gold
from starloom.plans.summary import compute_kpis, store_figures
from starloom.session import run_concurrently
from starloom.sources.scratch import ScratchDir
from starloom.sources.warehouse import Table, Warehouse

JOB_NAME = "backfill"
DAYS_PER_BATCH = 7
# The only fact columns needed to compute a summary.
SUMMARY_INPUT_COLUMNS = ("customer_sk", "product_sk", "total_amount", "status")


def backfill(
    warehouse: Warehouse,
    customer_log: DataFrame,
    order_log: DataFrame,
    until: date = date.max,
    days_per_pass: int = DAYS_PER_BATCH,
) -> list[date]:
    """Replay the logs in UTC day order through ``until``, and return the days loaded.

    Each day applies the latest message per customer and then per order, and is complete once its
    summary is stored. Call again to resume an interrupted backfill: completed days are skipped, and
    a partially failed batch is finished first, with its original days.
    """
    last_completed, last_started = (
        _last_processed_day(warehouse.table(spec))
        for spec in (RUN_SUMMARY, DIM_CUSTOMER)
    )
    is_pending = expr(
        f"day > DATE '{last_completed}' AND day <= DATE '{max(until, last_started)}'"
    )
    jobs = {
        dataset: partial(_stage_latest_by_day, warehouse, dataset, log, is_pending)
        for dataset, log in {CUSTOMERS: customer_log, ORDERS: order_log}.items()
    }
    backlog = run_concurrently(warehouse.spark, jobs)

    staged_partitions = backlog[CUSTOMERS].partitions() | backlog[ORDERS].partitions()
    pending_days = sorted(map(date.fromisoformat, staged_partitions))
    for days in _plan_batches(pending_days, last_started, days_per_pass):
        partitions = [day.isoformat() for day in days]
        customers, orders = (
            backlog[dataset].read(partitions).filter(is_non_empty(dataset.key))
            for dataset in (CUSTOMERS, ORDERS)
        )
        batch_warehouse = warehouse.during(JOB_NAME, partitions[-1])
        _load_dimensions(batch_warehouse, customers, orders)
        _load_facts_and_summaries(batch_warehouse, orders, days)
    return pending_days


def backlog_table(dataset: Dataset) -> TableSpec:
    columns = {"day": "date", **dataset.fields}
    return TableSpec("silver", f"backlog_{dataset.name}", columns, partition="day")


def _last_processed_day(table: Table) -> date:
    return date.fromisoformat(table.mark(JOB_NAME, date.min.isoformat()))


def _plan_batches(
    pending_days: Sequence[date], last_started: date, batch_size: int
) -> list[Sequence[date]]:
    resumed_batch = [day for day in pending_days if day <= last_started]
    new_batches = [
        pending_days[i : i + batch_size]
        for i in range(len(resumed_batch), len(pending_days), batch_size)
    ]
    return [resumed_batch, *new_batches] if resumed_batch else new_batches


def _stage_latest_by_day(
    warehouse: Warehouse, dataset: Dataset, log: DataFrame, is_pending: Column
) -> Table:
    """Stage the latest message per key and day once, so each batch reads only its own partitions."""
    pending_messages = log.withColumn("day", utc_day("sent_at")).filter(is_pending)
    table = warehouse.table(backlog_table(dataset))
    table.replace(
        greatest_per_key(pending_messages, [dataset.key, "day"], MESSAGE_SORT_KEYS)
    )
    return table


def _load_dimensions(
    warehouse: Warehouse, customers: DataFrame, orders: DataFrame
) -> None:
    table = warehouse.table(DIM_CUSTOMER)
    versions = table.before_load().read()
    changes = gold.to_customer_versions(customers, "day")
    history = scd2_replay(versions, changes, "customer_id", TRACKED_COLUMNS, "day")
    # An order takes its city from the customer's version, which may be older than the logs.
    cities = customers.select("city").union(versions.filter(CURRENT).select("city"))
    jobs = {
        "customers": partial(table.replace, history),
        "locations": partial(gold.load_locations, warehouse, cities),
        "dates": partial(gold.load_dates, warehouse, orders),
    }
    run_concurrently(warehouse.spark, jobs)


def _load_facts_and_summaries(
    warehouse: Warehouse, orders: DataFrame, days: Sequence[date]
) -> None:
    """Load the batch's facts and upsert a summary for each day.

    A fact is valid from ``since`` (inclusive) to ``until`` (exclusive); a null bound is open-ended.
    """
    table = warehouse.table(FACT_ORDERS)
    pre_load_snapshot = table.before_load()
    first_change_days = orders.groupBy("order_id").agg(F.min("day").alias("until"))
    superseded = skew_safe_join(
        pre_load_snapshot.read(), first_change_days, "order_id"
    ).select(*SUMMARY_INPUT_COLUMNS, "until")
    with ScratchDir(warehouse.spark) as scratch:
        jobs = {
            "withdrawn": partial(scratch.hold, superseded),
            "added": partial(scratch.hold, _added_facts(warehouse, orders, days)),
            "last_old_key": pre_load_snapshot.last_key,
        }
        superseded, new_versions, max_existing_key = run_concurrently(
            warehouse.spark, jobs
        ).values()

        table.replace_keys(orders, new_versions.filter("until IS NULL"))

        unchanged = table.read().filter(col("order_sk") <= max_existing_key)
        day_filters = {day: _is_valid_on(day) for day in days}
        facts = union_by_name([unchanged, superseded, new_versions])
        store_figures(
            warehouse,
            compute_kpis(facts, warehouse.read(DIM_PRODUCT), day_filters),
            days,
        )


def _is_valid_on(day: date) -> Column:
    return expr(f"(since > DATE '{day}' OR until <= DATE '{day}') IS NOT TRUE")


def _added_facts(
    warehouse: Warehouse, orders: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Build a fact version from each daily order message, valid until that order's next message."""
    # An order has at most one message per day here, so the batch size bounds its window partition.
    next_change_day = lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    order_versions = orders.withColumns({"since": col("day"), "until": next_change_day})
    dimension_keys = try_element_at("keys_by_day", "day")
    with_customer_keys = (
        skew_safe_join(
            order_versions, _customer_keys_by_day(warehouse, days), "customer_id"
        )
        .withColumns(
            {name: dimension_keys[name] for name in ("customer_sk", "location_sk")}
        )
        .dropna(subset="customer_sk")
    )
    resolved = skew_safe_join(
        with_customer_keys,
        gold.highest_product_keys(warehouse.read(DIM_PRODUCT)),
        "product_id",
    )
    return gold.to_facts(resolved, "since", "until")


def _customer_keys_by_day(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    """Build a per-customer map from each day to the surrogate keys of the version current that day.

    If several versions were current, the highest ``customer_sk`` is used. Versions without a city
    are ignored. The batch must already be loaded into the dimension.
    """
    table = warehouse.table(DIM_CUSTOMER)
    pre_load_snapshot = table.before_load()
    is_preexisting = col("customer_sk") <= pre_load_snapshot.last_key()

    def keys_as_of(day: date) -> Column:
        is_current = (is_preexisting | (col(START) <= day)) & (
            col(CURRENT) | (col(END) >= day)
        )
        candidate_sk = when(is_current, col("customer_sk"))
        return struct(
            F.max(candidate_sk).alias("customer_sk"),
            max_by("location_sk", candidate_sk).alias("location_sk"),
        )

    # Exclude versions that were already expired before this batch, regardless of their end date.
    expired = pre_load_snapshot.read().filter(
        f"{CURRENT} IS NOT TRUE AND {END} >= DATE '{days[0]}'"
    )
    keys_by_day = map_from_arrays(lit(list(days)), array(*map(keys_as_of, days)))
    return (
        table.read()
        .join(expired, "customer_sk", "left_anti")
        .join(warehouse.read(DIM_LOCATION), "city")
        .groupBy("customer_id")
        .agg(keys_by_day.alias("keys_by_day"))
    )
