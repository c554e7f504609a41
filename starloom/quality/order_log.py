"""Order lifecycle, status transition and late-arrival metrics from the order log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    shiftright,
    struct,
    when,
)

from starloom.functions.calendar import seconds_between, utc_day
from starloom.model import TERMINAL_STATUSES, MESSAGE_SORT_KEYS
from starloom.operators.sequences import (
    with_previous_row,
    with_range_bucket,
    with_running_aggregate,
)
from starloom.sources.scratch import ScratchDir


def summarize_lifecycles(order_log: DataFrame) -> DataFrame:
    """Return one row per order with its latest state, status change count and time to close."""
    status_history = _with_previous_status(order_log, "amount")
    latest_message = F.max(struct(*MESSAGE_SORT_KEYS, "status", "amount"))
    orders = status_history.groupBy("order_id").agg(
        count("*").alias("message_count"),
        F.min("sent_at").alias("first_sent_at"),
        latest_message["status"].alias("final_status"),
        latest_message["amount"].alias("final_amount"),
        expr("count_if(is_change) AS status_changes"),
        F.min(when(col("status").isin(*TERMINAL_STATUSES), col("sent_at"))).alias(
            "closed_at"
        ),
    )
    return orders.withColumn(
        "seconds_to_close", seconds_between("first_sent_at", "closed_at")
    )


def count_status_transitions(order_log: DataFrame) -> DataFrame:
    """Count transitions between each pair of statuses and flag those that reopen a closed order."""
    changes = _with_previous_status(order_log).filter("is_change")
    by_transition = changes.groupBy(
        expr("previous.status AS from_status"), expr("status AS to_status")
    )
    transition_counts = by_transition.agg(
        count("*").alias("change_count"),
        count_distinct("order_id").alias("order_count"),
        F.max("sent_at").alias("last_seen"),
    )
    was_closed, is_closed = (
        col(column).isin(*TERMINAL_STATUSES).eqNullSafe(True)
        for column in ("from_status", "to_status")
    )
    return transition_counts.withColumn("is_reopening", was_closed & ~is_closed)


def _with_previous_status(order_log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate messages, then add the order's ``previous`` status and an ``is_change`` flag."""
    messages = order_log.select("order_id", *MESSAGE_SORT_KEYS, "status", *columns)
    messages = messages.dropna(subset="order_id").distinct()
    messages = with_range_bucket(
        messages, ["order_id", *MESSAGE_SORT_KEYS], ScratchDir(order_log.sparkSession)
    )
    status_history = with_previous_row(
        messages, ["order_id"], MESSAGE_SORT_KEYS, col("range"), ["status"]
    )
    return status_history.withColumn("is_change", expr("previous <> struct(status)"))


def measure_lateness(order_log: DataFrame) -> DataFrame:
    """Count duplicate, out-of-order and backdated messages per UTC day, with the maximum order age.

    A message is out of order if one that was sent later for the same order arrived before it.
    """
    messages = order_log.groupBy(
        "update_id", "sent_at", "order_id", "order_date"
    ).count()
    # Update ids are unique here, so a bucket has at most 2**16 messages.
    bucket = shiftright("update_id", 16)
    arrivals = with_running_aggregate(
        messages, ["order_id"], ["update_id"], bucket, F.max, col("sent_at")
    )
    return (
        arrivals.withColumn("sent_day", utc_day("sent_at"))
        .groupBy("sent_day")
        .agg(
            expr("count(*) AS message_count"),
            expr("sum(count - 1) AS repeat_count"),
            expr(
                "count_if(order_id IS NOT NULL AND running > sent_at) AS out_of_order_count"
            ),
            expr("count_if(order_date < sent_day) AS backdated_count"),
            expr("max(datediff(sent_day, order_date)) AS max_age_days"),
        )
    )
