"""Jobs that replay days, against the same replay done row by row in plain Python."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest

from starloom.model import (
    CUSTOMER_UPDATES,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    FACT_ORDERS,
    ORDER_UPDATES,
    RUN_SUMMARY,
    STAR_TABLES,
)
from starloom.plans.backfill import backfill
from starloom.plans.queries import daily_backfill
from starloom.sources.snapshot import read_tables, create_scratch_warehouse
from starloom.streaming.queries import stream_customer_scd2
from tests.support import (
    assert_rows_equal,
    to_records,
    rows,
    read_records,
    check_and_mask_new_keys,
)


def last_messages_by_day(folder, log, key):
    days = defaultdict(dict)
    for message in sorted(
        read_records(folder, log), key=lambda it: (it["sent_at"], it["update_id"])
    ):
        days[message["sent_at"].date()][message[key]] = message
    return {day: [it for it in last.values() if it[key]] for day, last in days.items()}


def apply_customer_update(versions, message, day):
    customer = message["customer_id"]
    own = [it for it in versions if it["customer_id"] == customer and it["is_current"]]
    for version in own:
        compared = [(version[name], message[name]) for name in ("email", "city")]
        if any(None not in pair and pair[0] != pair[1] for pair in compared):
            version.update(effective_end_date=day - timedelta(1), is_current=False)
    if not any(version["is_current"] for version in own):
        versions.append(
            {
                "customer_sk": max((it["customer_sk"] for it in versions), default=0)
                + 1,
                "customer_id": message["customer_id"],
                "customer_name": message["name"],
                "email": message["email"],
                "city": message["city"],
                "effective_start_date": day,
                "effective_end_date": None,
                "is_current": True,
            }
        )


def compute_daily_summary(day, facts, products):
    categories = {product["product_sk"]: product["category"] for product in products}
    counts = Counter()
    by_status = Counter()
    by_category = Counter()
    for fact in facts:
        amount = Decimal(str(fact["total_amount"] or 0))
        counts[fact["status"]] += 1
        by_status[fact["status"]] += amount
        if fact["product_sk"] in categories:
            by_category[categories[fact["product_sk"]]] += amount

    def ranked(measures):
        return sorted(measures.items(), key=lambda it: (-it[1], it[0] is None, it[0]))

    top, top_revenue = (ranked(by_category) or [("N/A", 0)])[0]
    return (
        day,
        len(facts),
        float(sum(by_status.values())),
        len({fact["customer_sk"] for fact in facts}),
        len({fact["product_sk"] for fact in facts}),
        str(top),
        float(top_revenue),
        " | ".join(
            f"{it}: {n:,} orders (INR {by_status[it]:,.2f})" for it, n in ranked(counts)
        ),
    )


def expected_summaries(folder):
    versions = read_records(folder, "dim_customer")
    products = read_records(folder, "dim_product")
    facts = read_records(folder, "fact_orders")
    customers = last_messages_by_day(folder, "customer_updates", "customer_id")
    orders = last_messages_by_day(folder, "order_updates", "order_id")
    product_keys = dict(sorted((it["product_id"], it["product_sk"]) for it in products))
    for day in sorted({*customers, *orders}):
        for message in customers.get(day, []):
            apply_customer_update(versions, message, day)
        usable = [it for it in versions if it["is_current"] and it["city"] is not None]
        customer_keys = dict(
            sorted((it["customer_id"], it["customer_sk"]) for it in usable)
        )
        replaced = {order["order_id"] for order in orders.get(day, [])}
        facts = [fact for fact in facts if fact["order_id"] not in replaced]
        for order in orders.get(day, []):
            keys = {
                "customer_sk": customer_keys.get(order["customer_id"]),
                "product_sk": product_keys.get(order["product_id"]),
            }
            if order["order_date"] and None not in keys.values():
                facts.append({**order, **keys, "total_amount": order["amount"]})
        yield compute_daily_summary(day, facts, products)


def test_backfill(spark, snapshot):
    summaries = daily_backfill(spark, snapshot).drop("created_at")
    assert_rows_equal(summaries, list(expected_summaries(snapshot)))


def test_backfill_resumes_after_the_last_finished_day(spark, snapshots):
    folder = snapshots["awkward"]
    warehouse = create_scratch_warehouse(spark, folder, *STAR_TABLES)
    logs = read_tables(spark, folder, CUSTOMER_UPDATES, ORDER_UPDATES)
    assert backfill(warehouse, *logs, until=date(2025, 7, 2))[-1] == date(2025, 7, 2)
    assert backfill(warehouse, *logs)[0] == date(2025, 7, 3)
    assert backfill(warehouse, *logs) == []
    assert_rows_equal(
        warehouse.read(RUN_SUMMARY).drop("created_at"), list(expected_summaries(folder))
    )
    ordered_on = {
        message["order_date"] for message in read_records(folder, "order_updates")
    } - {None}
    assert ordered_on <= {
        day["full_date"] for day in to_records(warehouse.read(DIM_DATE))
    }


def run_backfills(spark, folder, *attempts):
    """What a warehouse holds, apart from keys and write times, after these calls on it."""
    warehouse = create_scratch_warehouse(spark, folder, *STAR_TABLES)
    for attempt in attempts:
        attempt(warehouse, *read_tables(spark, folder, CUSTOMER_UPDATES, ORDER_UPDATES))
    tables = {spec: warehouse.read(spec) for spec in (*STAR_TABLES, RUN_SUMMARY)}
    for spec in (DIM_CUSTOMER, DIM_LOCATION):
        tables[FACT_ORDERS] = tables[FACT_ORDERS].join(
            tables[spec], spec.identity, "left"
        )
    free = ("order_sk", "customer_sk", "location_sk", "created_at")
    return {
        spec.name: rows(table.drop(*free).collect()) for spec, table in tables.items()
    }


@pytest.fixture(scope="module")
def in_one_pass(spark, snapshots):
    return run_backfills(spark, snapshots["awkward"], backfill)


def test_one_day_at_a_time_stores_what_one_pass_does(spark, snapshots, in_one_pass):
    day_by_day = partial(backfill, days_per_pass=1)
    assert run_backfills(spark, snapshots["awkward"], day_by_day) == in_one_pass


@pytest.mark.parametrize("broken", ["_added_facts", "store_figures"])
def test_a_pass_that_failed_half_way_is_completed(
    spark, snapshots, in_one_pass, monkeypatch, broken
):
    def failing(*arguments):
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(f"starloom.plans.backfill.{broken}", None)
            backfill(*arguments, days_per_pass=3)

    assert run_backfills(spark, snapshots["awkward"], failing, backfill) == in_one_pass


def test_streamed_customer_history(spark, snapshot):
    versions = read_records(snapshot, "dim_customer")
    old_keys = [version["customer_sk"] for version in versions]
    for day, messages in last_messages_by_day(
        snapshot, "customer_updates", "customer_id"
    ).items():
        for message in messages:
            apply_customer_update(versions, message, day)
    actual = to_records(stream_customer_scd2(spark, snapshot))
    assert_rows_equal(
        *(
            check_and_mask_new_keys(it, "customer_sk", old_keys)
            for it in (actual, versions)
        )
    )
