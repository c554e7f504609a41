"""Repairs, checks and alerts on a few rows, with results worked out by hand."""

from datetime import date, datetime, timedelta, timezone
from functools import partial

import pytest

from starloom.plans import queries as plans
from starloom.quality import queries as quality
from starloom.reports import queries as reports
from tests.support import rows, write_snapshot

JUNE_30 = date(2025, 6, 30)


@pytest.fixture
def run(spark, tmp_path):
    def on_tables(query, *columns, **tables):
        return rows(
            query(spark, write_snapshot(tmp_path, **tables)).select(*columns or "*")
        )

    return on_tables


def facts(*changes):
    usual = {"customer_sk": 1, "product_sk": 1, "date_sk": 20250630, "location_sk": 1}
    return [
        {"order_sk": key, **usual, **change} for key, change in enumerate(changes, 1)
    ]


def test_a_products_facts_move_to_its_highest_key(run):
    assert run(
        plans.dim_product_merge_keys,
        *("product_sk", "merged_rows", "fact_rows"),
        dim_product=[
            {"product_sk": key, "product_id": name} for key, name in enumerate("aab", 1)
        ],
        fact_orders=facts({}, {}, {"product_sk": 2}),
    ) == [(2, 1, 3), (3, 0, 0)]


def test_a_citys_facts_move_to_its_most_used_spelling(run):
    cities = [
        {"location_sk": n, "city": it}
        for n, it in enumerate(["Pune", "pune ", "Goa"], 1)
    ]
    assert run(
        plans.city_spelling_merge,
        *("city", "merged_rows", "fact_rows"),
        dim_location=cities,
        fact_orders=facts({}, {}, {"location_sk": 2}),
    ) == [("Goa", 0, 0), ("Pune", 1, 3), ("pune ", 0, 0)]


def test_of_repeated_facts_the_last_stays(run):
    listed = [("a", 1.0), ("a", 2.0), ("a", 4.0), (None, 8.0), (None, 16.0)]
    assert run(
        plans.fact_repeat_removal,
        fact_orders=facts(
            *({"order_id": name, "total_amount": it} for name, it in listed)
        ),
    ) == [(None, False, 3, 28.0), (None, True, 2, 3.0)]


def test_only_real_days_fill_the_calendar(run):
    sales = facts({"date_sk": 20240229}, {"date_sk": 20250229})
    expected = (20240229, date(2024, 2, 29), "Thu", "Feb", 1, 2024)
    assert run(plans.dim_date_fill, fact_orders=sales) == [expected]


def test_an_order_of_a_known_but_undelivered_customer_is_recovered(run):
    order = {"product_id": "p", "order_date": "2025-06-30"}
    assert run(
        plans.fact_reject_recovery,
        *("order_id", "customer_sk", "city"),
        order_feed=[
            {"order_id": it, "customer_id": it, **order} for it in ("known", "stranger")
        ],
        dim_customer=[(7, "known", None, None, "Goa", JUNE_30, None, True)],
        dim_product=[{"product_sk": 1, "product_id": "p"}],
    ) == [("known", 7, "Goa")]


def test_an_export_keeps_people_countable_but_nameless(run):
    person = {
        "customer_id": "c",
        "customer_name": "Asha",
        "email": "a@x.example",
        "city": "Goa",
    }
    assert (
        run(
            plans.gold_share_export,
            *person,
            dim_customer=[{"customer_sk": key, **person} for key in (4, 9)],
        )
        == [("C4", None, None, "Goa")] * 2
    )


def test_each_broken_customer_rule_is_named(run):
    good = ("a", "Asha", "a@x.example", "Goa", "2025-07-01")
    bad = ("b", " ", "b@nowhere", "Goa ", "2025-07-02")
    assert run(quality.customer_rule_violations, customer_feed=[good, bad]) == [
        ("b", "city", "Goa "),
        ("b", "email", "b@nowhere"),
        ("b", "name", " "),
        ("b", "signup_date", "2025-07-02"),
    ]


def test_each_broken_product_rule_is_named(run):
    products = [("P0001", "Lamp", "Home", "99"), ("P1", "Lamp", "", "9999.01")]
    assert run(quality.product_rule_violations, product_feed=products) == [
        ("P1", "category", ""),
        ("P1", "price", "9999.01"),
        ("P1", "product_id", "P1"),
    ]


def test_product_changes_are_told_apart(run):
    delivered = {"a": "100", "b": "150", "d": "1"}
    assert run(
        quality.product_change_kinds,
        dim_product=[
            (key, name, "Lamp", "Home", 100.0) for key, name in enumerate("abc")
        ],
        product_feed=[
            (name, "Lamp", "Home", price) for name, price in delivered.items()
        ],
    ) == [
        ("a", "unchanged", False, False, False, 1.0),
        ("b", "changed", False, False, True, 1.5),
        ("c", "absent", False, False, False, None),
        ("d", "new", False, False, False, None),
    ]


def test_a_delivery_without_cancelled_orders_shows_as_a_shift(run):
    shifts = run(
        quality.order_mix_drift,
        *("measure", "value", "shift"),
        order_feed=[{"status": "completed"}],
        fact_orders=facts({"status": "cancelled"}, *[{"status": "completed"}] * 3),
    )
    assert shifts[2:] == [("status", "cancelled", -0.25), ("status", "completed", 0.25)]


def test_status_changes_follow_the_time_of_sending(run):
    sent = [(3, "pending"), (1, "pending"), (2, "completed"), (4, "pending")]
    log = [
        {
            "update_id": n,
            "sent_at": datetime(2025, 7, 2, hour, tzinfo=timezone.utc),
            "status": it,
        }
        for n, (hour, it) in enumerate(sent)
    ]
    assert run(
        quality.order_status_transitions,
        *("from_status", "to_status", "change_count", "is_reopening"),
        order_updates=[{"order_id": "o", **message} for message in log * 2],
    ) == [("completed", "pending", 1, True), ("pending", "completed", 1, False)]


def test_missing_latest_days_alert_and_missing_calendar_rows_do_not(run):
    days = [JUNE_30 - timedelta(back) for back in (*range(2, 50), 5, -1)]
    sales = facts(
        *({"date_sk": int(f"{day:%Y%m%d}"), "total_amount": 10.0} for day in days)
    )
    assert run(
        partial(reports.daily_revenue_alerts, as_of=JUNE_30), fact_orders=sales
    ) == [
        (date(2025, 6, 25), 2, 20.0, 10.0, "spike"),
        (date(2025, 6, 29), 0, 0.0, 10.0, "drop"),
        (JUNE_30, 0, 0.0, 10.0, "drop"),
    ]


def test_statuses_are_ranked_by_count_then_name_with_null_last(run):
    sales = facts(
        *({"status": it, "total_amount": 0.1} for it in (None, "b", "a", "c", "c", "c"))
    )
    assert run(reports.status_breakdown, fact_orders=sales) == [
        (None, 1, 0.1, 4),
        ("a", 1, 0.1, 2),
        ("b", 1, 0.1, 3),
        ("c", 3, 0.3, 1),
    ]


def test_ids_are_grouped_through_a_chain_of_addresses(run):
    uses = [("c", "one@x.example"), ("b", " ONE@x.example"), ("b", "two@x.example")]
    uses += [("a", "two@x.example"), ("d", ""), ("e", "")]
    versions = [{"customer_id": name, "email": email} for name, email in uses]
    assert run(quality.customer_identity_groups, dim_customer=versions) == [
        *((name, "a", 3) for name in "abc"),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
