"""Streaming aggregates over the order log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, when

from starloom.functions.calendar import utc_hour
from starloom.functions.money import PAISE_TYPE, to_paise, to_rupees
from starloom.model import DIM_PRODUCT, TableSpec
from starloom.operators.dedup import greatest_per_key
from starloom.operators.joins import union_by_name
from starloom.reports.totals import roll_up
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runtime import StreamJob
from starloom.streaming.state import deduplicate_stream, track_latest_message_changes

STATUS_TOTALS = TableSpec(
    "gold",
    "status_totals",
    {"status": "string", "orders": "bigint", "paise": PAISE_TYPE},
)
HOURLY_ACTIVITY = TableSpec(
    "gold",
    "hourly_activity",
    {
        "hour_start": "timestamp",
        "category": "string",
        "message_count": "bigint",
        "cancelled_count": "bigint",
        "completed_paise": PAISE_TYPE,
    },
)


def track_statuses(warehouse: Warehouse, order_log: DataFrame) -> StreamJob:
    """Incrementally update the totals behind :func:`read_status_totals` as orders change.

    Each order's latest message is kept in stream state, so a micro-batch produces deltas only for
    the orders it contains.
    """
    keyed_messages = order_log.dropna(subset="order_id")
    changes = track_latest_message_changes(
        keyed_messages, "order_id", ["status", "amount"]
    )
    deltas = changes.selectExpr(
        "stack(2, -1L, before, 1L, after) AS (orders, messages)"
    )
    deltas = deltas.select("orders", inline("messages"))
    deltas = deltas.withColumn("paise", to_paise("amount") * col("orders"))
    return StreamJob("track_statuses", warehouse, deltas, _apply_status_deltas)


def _apply_status_deltas(warehouse: Warehouse, deltas: DataFrame) -> None:
    table = warehouse.table(STATUS_TOTALS)
    table.replace(
        roll_up(union_by_name([table.read(), deltas]), "status").filter("orders <> 0")
    )


def read_status_totals(warehouse: Warehouse) -> DataFrame:
    """Return the current order count and revenue for each status."""
    return warehouse.read(STATUS_TOTALS).select(
        "status",
        col("orders").alias("order_count"),
        to_rupees("paise").alias("revenue"),
    )


def track_activity(warehouse: Warehouse, order_log: DataFrame) -> StreamJob:
    """Deduplicate messages and aggregate them into hourly totals by ``sent_at``."""
    messages = order_log.select(
        "update_id", "sent_at", "product_id", "status", "amount"
    )
    return StreamJob(
        "track_activity",
        warehouse,
        deduplicate_stream(messages),
        _update_hourly_activity,
    )


def _update_hourly_activity(warehouse: Warehouse, messages: DataFrame) -> None:
    completed_paise = when(col("status") == "completed", to_paise("amount"))
    measures = {
        "message_count": count("*"),
        "cancelled_count": count_if(col("status") == "cancelled"),
        "completed_paise": F.sum(completed_paise),
    }
    per_product = messages.groupBy(
        utc_hour("sent_at").alias("hour_start"), "product_id"
    ).agg(*(expr.alias(name) for name, expr in measures.items()))
    products = warehouse.read(DIM_PRODUCT).select(
        "product_id", "product_sk", "category"
    )
    deltas = per_product.join(
        greatest_per_key(products, ["product_id"]), "product_id", "left"
    )

    table = warehouse.table(HOURLY_ACTIVITY)
    grouped = union_by_name([table.read(), deltas]).groupBy("hour_start", "category")
    table.replace(grouped.agg(*(F.sum(name).alias(name) for name in measures)))


def read_hourly_activity(warehouse: Warehouse) -> DataFrame:
    """Return message and cancellation counts and completed amount per UTC hour and category."""
    activity = warehouse.read(HOURLY_ACTIVITY)
    return activity.withColumn("completed_amount", to_rupees("completed_paise")).drop(
        "completed_paise"
    )
