"""Streaming monitors for overdue orders and orders from unknown customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct, unix_micros, when

from starloom.functions.calendar import DAY, HOUR, add_seconds, seconds_between
from starloom.functions.text import is_non_empty
from starloom.model import TERMINAL_STATUSES, DIM_CUSTOMER, MESSAGE_HEADER, TableSpec
from starloom.operators.joins import anti_join, union_by_name
from starloom.operators.sequences import with_range_bucket, with_running_aggregate
from starloom.sources.scratch import ScratchDir
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runtime import StreamJob

PENDING_LIMIT = 24 * HOUR
CUSTOMER_WAIT_LIMIT = HOUR

# Orders that are still open or were closed late. Rows with ``is_overdue`` set are active alerts.
ORDER_DEADLINES = TableSpec(
    "gold",
    "order_deadlines",
    {
        "order_id": "string",
        "pending_since": "timestamp",
        "deadline": "timestamp",
        "closed_at": "timestamp",
        "is_overdue": "boolean",
    },
    partition=f"floor(unix_seconds(deadline) / {DAY})",
)

SENT_DAY = f"floor(unix_seconds(sent_at) / {DAY})"
# Order and customer messages whose customer is missing from the customer dimension.
UNKNOWN_CUSTOMER_MESSAGES = TableSpec(
    "silver",
    "stranger_messages",
    {
        **MESSAGE_HEADER,
        "is_order": "boolean",
        "customer_id": "string",
        "order_id": "string",
        "city": "string",
    },
    partition=SENT_DAY,
)
AWAITING_ORDERS = TableSpec(
    "gold",
    "awaiting_orders",
    {
        **MESSAGE_HEADER,
        "order_id": "string",
        "customer_id": "string",
        "customer_update_id": "bigint",
        "city": "string",
        "wait_seconds": "bigint",
    },
    partition=SENT_DAY,
)


def watch_deadlines(warehouse: Warehouse, order_log: DataFrame) -> StreamJob:
    """Raise an alert for each order still open 24 hours after it first became pending.

    Deadlines are checked against event time: the maximum ``sent_at`` across all messages. An alert
    is retracted if a late-arriving message shows that the order closed on time.
    """
    status = col("status")
    sent_at = col("sent_at")
    orders = order_log.groupBy("order_id").agg(
        F.min(when(status == "pending", sent_at)).alias("pending_since"),
        F.min(when(status.isin(*TERMINAL_STATUSES), sent_at)).alias("closed_at"),
        F.max(unix_micros(sent_at)).alias("last_heard"),
    )
    return StreamJob("watch_deadlines", warehouse, orders, _update_deadlines)


def _update_deadlines(warehouse: Warehouse, batch: DataFrame) -> None:
    table = warehouse.table(ORDER_DEADLINES)
    with ScratchDir(warehouse.spark) as scratch:
        orders = scratch.hold(batch)
        max_event_time = orders.agg(
            greatest(F.max("last_heard"), lit(table.mark("clock")))
        ).first()[0]
        is_past_deadline = unix_micros("deadline") < lit(max_event_time)

        def join_with_batch(existing: DataFrame, how: str) -> DataFrame:
            return existing.join(orders, "order_id", how)

        newly_overdue = table.read().filter(~col("is_overdue") & is_past_deadline)
        affected_days = table.partitions_of(
            newly_overdue.union(join_with_batch(table.read(), "left_semi"))
        )
        monitored = orders.withColumn(
            "deadline", add_seconds("pending_since", PENDING_LIMIT)
        )
        monitored = monitored.dropna(subset=["order_id", "deadline"])
        monitored = monitored.filter("closed_at IS NULL OR closed_at > deadline")
        merged = union_by_name(
            [join_with_batch(table.read(affected_days), "left_anti"), monitored]
        )
        table.replace(
            merged.withColumn("is_overdue", is_past_deadline),
            affected_days,
            marks={"clock": max_event_time},
        )


def read_overdue_orders(warehouse: Warehouse) -> DataFrame:
    """Return the orders currently flagged as overdue."""
    return warehouse.read(ORDER_DEADLINES).filter("is_overdue").drop("is_overdue")


def await_customers(
    warehouse: Warehouse, order_log: DataFrame, customer_log: DataFrame
) -> StreamJob:
    """Match unknown customers' orders to the earliest customer record sent within +/- one hour.

    A stream-stream join would produce every order-record pair for a high-volume customer, and could
    not retract a match when an earlier record arrives late. Instead, both message types are stored
    in daily partitions, and each micro-batch recomputes only the partitions it can affect.
    """
    common_columns = [*MESSAGE_HEADER, "customer_id"]
    messages = union_by_name(
        [
            order_log.selectExpr(*common_columns, "order_id", "true AS is_order"),
            customer_log.selectExpr(*common_columns, "city", "false AS is_order"),
        ]
    )
    keyed_messages = messages.filter(is_non_empty("customer_id"))
    return StreamJob(
        "await_customers", warehouse, keyed_messages, _rematch_affected_days
    )


def _rematch_affected_days(warehouse: Warehouse, batch: DataFrame) -> None:
    message_table = warehouse.table(UNKNOWN_CUSTOMER_MESSAGES)
    message_table.append(anti_join(batch, warehouse.read(DIM_CUSTOMER), "customer_id"))
    if days := _with_adjacent_days(
        message_table.changed_partitions(message_table.before_load())
    ):
        is_affected = expr(SENT_DAY).isin([int(day) for day in days])
        with ScratchDir(warehouse.spark) as scratch:
            matched = _match_orders_to_customers(
                message_table.read(_with_adjacent_days(days)).distinct(), scratch
            )
            warehouse.table(AWAITING_ORDERS).replace(matched.filter(is_affected), days)


def _with_adjacent_days(days: set[str]) -> set[str]:
    """Return the given day partitions plus adjacent ones, since a match may cross midnight."""
    return {str(int(day) + offset) for day in days for offset in (-1, 0, 1)}


def _match_orders_to_customers(messages: DataFrame, scratch: ScratchDir) -> DataFrame:
    """As-of join orders to customer records using a per-customer running minimum in reverse time.

    Each order is sorted by the start of its match window, so its running minimum is the earliest
    customer record at or after that time.
    """
    is_order = col("is_order")
    window_start = add_seconds("sent_at", -CUSTOMER_WAIT_LIMIT)
    sort_time = when(is_order, window_start).otherwise(col("sent_at"))
    sort_keys = [sort_time.desc(), "is_order", "update_id"]
    with_earliest = with_running_aggregate(
        with_range_bucket(messages, ["customer_id", *sort_keys], scratch),
        ["customer_id"],
        order=sort_keys,
        block=col("range"),
        aggregate=F.min,
        value=when(~is_order, struct("sent_at", "update_id", "city")),
    )
    is_in_window = col("running.sent_at") <= add_seconds("sent_at", CUSTOMER_WAIT_LIMIT)
    customer_record = when(is_in_window, col("running"))
    return with_earliest.filter(is_order).withColumns(
        {
            "customer_update_id": customer_record["update_id"],
            "city": customer_record["city"],
            "wait_seconds": seconds_between("sent_at", customer_record["sent_at"]),
        }
    )
