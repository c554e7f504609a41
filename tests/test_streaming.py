"""Test streaming jobs across micro-batches: late messages, restarts and batch replays."""

import re
from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq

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
from starloom.plans.bronze import RAW_RECORDS, UNPARSED_RECORDS
from starloom.streaming import loads, totals, watches
from starloom.streaming.runtime import STATE_STORE_CONF, read_parquet_stream
from starloom.streaming.state import STATE_BUCKETS
from tests.support import create_arrow_table, create_df, rows

UPDATE_IDS = count(1)


def make_message(hours, **fields):
    sent_at = datetime(2025, 7, 2, tzinfo=timezone.utc) + timedelta(hours=hours)
    return {"update_id": next(UPDATE_IDS), "sent_at": sent_at, **fields}


class MicroBatchRunner:
    """Run a streaming job one micro-batch at a time, restarting it for each batch."""

    def __init__(self, warehouse, build_job, *logs):
        self.warehouse, self.build = warehouse, build_job
        self.inboxes = {
            spec: Path(warehouse.folder).with_name(spec.name) for spec in logs
        }
        for input_dir in self.inboxes.values():
            input_dir.mkdir()

    def send(self, *batches):
        for (spec, input_dir), batch in zip(self.inboxes.items(), batches):
            pq.write_table(
                create_arrow_table(spec.columns, batch),
                input_dir / f"{next(UPDATE_IDS)}.parquet",
            )
        spark = self.warehouse.spark
        streams = [
            read_parquet_stream(spark, str(path), spec.schema, 9)
            for spec, path in self.inboxes.items()
        ]
        self.build(self.warehouse, *streams).catch_up()

    def repeat_last_batch(self, clock_ahead=timedelta()):
        """Replay the last batch, simulating a crash between table writes and checkpoint commit."""
        commit_files = Path(self.warehouse.folder).glob("_streams/*/commits/[0-9]*")
        last_commit = max(path for path in commit_files if path.name.isdigit())
        for file in last_commit.parent.glob(f"*{last_commit.name}*"):
            file.unlink()
        offset_file = last_commit.parents[1] / "offsets" / last_commit.name
        offset_file.with_name(f".{offset_file.name}.crc").unlink(missing_ok=True)
        shift_ms = clock_ahead // timedelta(milliseconds=1)
        timestamp_pattern = re.compile(r'(?<="batchTimestampMs":)\d+')
        offset_file.write_text(
            timestamp_pattern.sub(
                lambda match: str(int(match[0]) + shift_ms), offset_file.read_text()
            )
        )
        self.send()
        assert last_commit.exists()


def test_ingestion_is_idempotent_on_batch_replay(warehouse):
    runner = MicroBatchRunner(warehouse, loads.ingest_records, JSON_RECORDS)
    runner.send([(1, None, "orders.csv", "{}"), (2, None, "orders.csv", "[]")])
    runner.repeat_last_batch()
    assert rows(warehouse.read(RAW_RECORDS).select("record_id")) == [(1,)]
    assert rows(warehouse.read(UNPARSED_RECORDS).select("record_id", "raw_json")) == [
        (2, "[]")
    ]


def test_staging_deduplicates_across_restarts_and_replays(spark, warehouse):
    runner = MicroBatchRunner(warehouse, loads.stage_orders, ORDERS.feed)
    runner.send([{"amount": "12.5"}, {"amount": "0"}])
    runner.repeat_last_batch()
    runner.send([{"amount": "12.50"}, {"amount": "-0"}, {"amount": "3"}])
    assert rows(warehouse.read(ORDERS.staging).select("amount")) == [
        (0.0,),
        (3.0,),
        (12.5,),
    ]
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


def test_fact_upsert_keeps_latest_message_regardless_of_arrival_order_or_clock_skew(
    spark, warehouse
):
    def make_order(hours, status, product="p"):
        order_fields = {
            "customer_id": "c",
            "product_id": product,
            "order_date": date(2025, 7, 2),
        }
        return make_message(hours, order_id="o", status=status, **order_fields)

    def send_and_read_statuses(*messages):
        runner.send(messages)
        return [
            status for (status,) in rows(warehouse.read(FACT_ORDERS).select("status"))
        ]

    dimension_df = create_df(
        spark, "customer_id string, product_id string, city string", [("c", "p", "Goa")]
    )
    for spec in (DIM_CUSTOMER, DIM_PRODUCT, DIM_LOCATION):
        warehouse.table(spec).append(dimension_df)
    runner = MicroBatchRunner(warehouse, loads.upsert_facts, ORDER_UPDATES)
    completed = make_order(3, "completed")
    assert send_and_read_statuses(make_order(1, "pending")) == ["pending"]
    runner.repeat_last_batch(clock_ahead=timedelta(minutes=5))
    assert send_and_read_statuses(completed) == ["completed"]
    assert send_and_read_statuses(make_order(2, "late"), completed) == ["completed"]
    assert warehouse.table(loads.PRODUCT_KEYS).version == 1

    warehouse.table(DIM_PRODUCT).append(
        create_df(spark, "product_id string", [("new",)])
    )
    assert send_and_read_statuses(make_order(4, "amended", product="new")) == [
        "amended"
    ]


def test_batch_writes_only_changed_customer_histories(warehouse):
    runner = MicroBatchRunner(warehouse, loads.version_customers, CUSTOMER_UPDATES)
    messages = []
    for batch_id in range(4):
        messages += [
            make_message(0, customer_id=f"{batch_id}-{n}", city="Goa") for n in range(5)
        ]
        runner.send(messages)
        assert warehouse.table(DIM_CUSTOMER).last_write().rows == 5
    assert warehouse.read(DIM_CUSTOMER).count() == 20


def test_late_message_corrects_history_and_preserves_surrogate_keys(warehouse):
    def read_history():
        columns = ("effective_start_date", "effective_end_date", "city", "customer_sk")
        return rows(warehouse.read(DIM_CUSTOMER).select(*columns))

    runner = MicroBatchRunner(warehouse, loads.version_customers, CUSTOMER_UPDATES)
    city_by_hour = {0: "Pune", 72: "Goa"}
    runner.send(
        [
            make_message(hours, customer_id="c", city=city)
            for hours, city in city_by_hour.items()
        ]
    )
    first, second = read_history()
    assert second[:3] == (date(2025, 7, 5), None, "Goa")
    runner.send([make_message(24, customer_id="c", city="Goa")])
    runner.repeat_last_batch()
    corrected_first, corrected_second = read_history()
    assert corrected_first == (date(2025, 7, 2), date(2025, 7, 2), "Pune", first[3])
    assert corrected_second[:3] == (date(2025, 7, 3), None, "Goa")


def test_status_totals_apply_newer_updates_and_ignore_stale_ones(warehouse):
    runner = MicroBatchRunner(warehouse, totals.track_statuses, ORDER_UPDATES)
    runner.send([make_message(1, order_id="o", status="pending", amount=5.0)])
    assert rows(totals.read_status_totals(warehouse)) == [("pending", 1, 5.0)]
    runner.send([make_message(3, order_id="o", status="completed", amount=7.0)])
    runner.repeat_last_batch()
    runner.send([make_message(2, order_id="o", status="pending", amount=6.0)])
    assert rows(totals.read_status_totals(warehouse)) == [("completed", 1, 7.0)]


def test_orders_in_same_state_bucket_update_independently(spark, warehouse):
    def send_updates(hours, status, order_numbers):
        runner.send(
            [
                make_message(hours, order_id=f'"{n}\n', status=status)
                for n in order_numbers
            ]
        )

    runner = MicroBatchRunner(warehouse, totals.track_statuses, ORDER_UPDATES)
    send_updates(1, "pending", range(20_000))
    send_updates(3, "completed", range(0, 20_000, 2))
    send_updates(2, "late", range(10_000))
    expected = [
        ("completed", 10_000, 0.0),
        ("late", 5_000, 0.0),
        ("pending", 5_000, 0.0),
    ]
    assert rows(totals.read_status_totals(warehouse)) == expected
    state_df = spark.read.format("statestore").load(
        f"{warehouse.folder}/_streams/track_statuses"
    )
    assert state_df.count() <= STATE_BUCKETS < 20_000


def test_hourly_activity_includes_late_messages_and_ignores_duplicates(warehouse):
    runner = MicroBatchRunner(warehouse, totals.track_activity, ORDER_UPDATES)
    first_message = make_message(0, status="completed", amount=5.0)
    runner.send([first_message, make_message(99)])
    runner.send([first_message, make_message(0.5, status="cancelled")])
    runner.repeat_last_batch()
    assert rows(totals.read_hourly_activity(warehouse))[0] == (
        datetime(2025, 7, 2),
        None,
        2,
        1,
        5.0,
    )


def test_overdue_alert_is_raised_after_deadline_and_retracted_by_late_message(
    warehouse,
):
    def send_and_read_alerts(*messages):
        runner.send(messages)
        return rows(watches.read_overdue_orders(warehouse).select("order_id"))

    runner = MicroBatchRunner(warehouse, watches.watch_deadlines, ORDER_UPDATES)
    assert (
        send_and_read_alerts(
            make_message(0, order_id="o", status="pending"), make_message(24)
        )
        == []
    )
    assert send_and_read_alerts(make_message(25)) == [("o",)]
    assert (
        send_and_read_alerts(make_message(24, order_id="o", status="completed")) == []
    )


def test_order_matches_earliest_customer_update_in_join_window(warehouse):
    def send_and_read_matches(orders, customers):
        runner.send(orders, customers)
        return rows(
            warehouse.read(watches.AWAITING_ORDERS).select("city", "wait_seconds")
        )

    runner = MicroBatchRunner(
        warehouse, watches.await_customers, ORDER_UPDATES, CUSTOMER_UPDATES
    )
    too_early = make_message(22, customer_id="c", city="Agra")
    assert send_and_read_matches([make_message(24, customer_id="c")], [too_early]) == [
        (None, None)
    ]
    assert send_and_read_matches(
        [], [make_message(25, customer_id="c", city="Goa")]
    ) == [("Goa", 3600)]
    assert send_and_read_matches(
        [], [make_message(23, customer_id="c", city="Pune")]
    ) == [("Pune", -3600)]
