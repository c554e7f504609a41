"""Unit tests for the star schema load rules. All customer data is synthetic."""

from datetime import date

from pyspark.sql.functions import isnull, lit

from starloom.model import (
    CUSTOMERS,
    DATASETS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_ORDERS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
    RUN_SUMMARY,
    STAR_TABLES,
)
from starloom.plans import gold, repairs, silver
from starloom.plans.running_totals import RunningTotals
from starloom.plans.summary import compute_kpis, store_summary, read_summary
from starloom.quality.integrity import find_history_violations
from starloom.sources.snapshot import read_feeds, read_tables, create_scratch_warehouse
from tests.support import create_df, rows

JAN_1 = date(2025, 1, 1)
JAN_31 = date(2025, 1, 31)
FEB_1 = date(2025, 2, 1)


def deliver(warehouse, load_date, *customers, load=gold.load_customers, **options):
    feed = create_df(
        warehouse.spark, CUSTOMERS.feed, [(*row, None) for row in customers]
    )
    load(warehouse, feed, load_date, **options)
    return rows(warehouse.read(DIM_CUSTOMER).drop("customer_sk"))


def test_tracked_change_expires_old_version_on_previous_day(warehouse):
    deliver(
        warehouse,
        JAN_1,
        ("c", "Asha", "a@x.example", "Pune"),
        ("gone", "Ravi", None, "Goa"),
    )
    assert deliver(warehouse, FEB_1, ("c", "Asha", "a@x.example", "Goa")) == [
        ("c", "Asha", "a@x.example", "Goa", FEB_1, None, True),
        ("c", "Asha", "a@x.example", "Pune", JAN_1, JAN_31, False),
        ("gone", "Ravi", None, "Goa", JAN_1, None, True),
    ]


def test_versioning_on_name_and_null_changes_is_opt_in(warehouse):
    initial = deliver(warehouse, JAN_1, ("c", "Asha", "a@x.example", None))
    changed = ("c", "Asha Rao", None, "Pune")
    assert deliver(warehouse, FEB_1, changed) == initial
    assert (
        len(deliver(warehouse, FEB_1, changed, load=gold.load_customers_null_safe)) == 2
    )
    assert (
        len(
            deliver(
                warehouse, FEB_1, ("c", "A", None, "Pune"), tracked=["customer_name"]
            )
        )
        == 3
    )


def test_second_change_on_same_day_sets_end_date_before_start_date(warehouse):
    deliver(warehouse, FEB_1, ("c", "Asha", None, "Pune"))
    deliver(warehouse, FEB_1, ("c", "Asha", None, "Goa"))
    assert rows(find_history_violations(warehouse.read(DIM_CUSTOMER))) == [
        ("c", "ends_before_start", 1)
    ]


def test_null_safe_load_quarantines_rejected_rows(warehouse):
    customers = [("", "A", None, None), ("c", "A", None, "Goa"), ("c", "A", None, None)]
    assert (
        deliver(warehouse, JAN_1, *customers, load=gold.load_customers_null_safe) == []
    )
    reasons = warehouse.read(gold.QUARANTINED_CUSTOMERS).select("customer_id", "reason")
    assert rows(reasons) == [
        ("", "missing_id"),
        ("c", "conflicting"),
        ("c", "conflicting"),
    ]


def test_date_dimension_supports_full_month_names(spark, warehouse):
    gold.load_dates(
        warehouse, create_df(spark, "order_date date", [(date(2024, 3, 15),)])
    )
    gold.load_dates(
        warehouse, create_df(spark, "order_date date", [(FEB_1,)]), full_month_name=True
    )
    assert rows(warehouse.read(DIM_DATE)) == [
        (20240315, date(2024, 3, 15), "Fri", "Mar", 1, 2024),
        (20250201, FEB_1, "Sat", "February", 1, 2025),
    ]


def test_reload_rewrites_only_affected_partitions_and_deletes_unmatched_orders(
    spark, warehouse
):
    def load(*orders):
        feeds = {
            CUSTOMERS: [("c", "Asha", None, "Pune", None)],
            PRODUCTS: [("p", "Lamp", "Home", "10")],
            ORDERS: [(*order, "1", "10", "pending") for order in orders],
        }
        silver.stage_feeds(
            warehouse,
            {
                dataset: create_df(spark, dataset.feed, feeds[dataset])
                for dataset in DATASETS
            },
        )
        gold.load_dimensions(warehouse, FEB_1)
        gold.load_facts(warehouse)
        return warehouse.table(FACT_ORDERS)

    before = load(
        *((f"o{month}", "c", "p", f"2024-0{month}-05") for month in (1, 2, 3))
    )
    after = load(("o2", "c", "p", "2024-04-05"), ("o3", "c", "unknown", "2024-03-05"))
    assert rows(after.read().select("order_id", "date_sk")) == [
        ("o1", 20240105),
        ("o2", 20240405),
    ]
    loaded_rows = rows(after.read())
    after.settle()
    assert rows(after.read()) == loaded_rows and after.partitions() == {
        "202401",
        "202404",
    }
    assert after.paths(["202401"]) == before.paths(["202401"])


def test_idempotent_loads_leave_dimensions_unchanged_on_rerun(spark, snapshots):
    warehouse = create_scratch_warehouse(spark, snapshots["awkward"], *STAR_TABLES)
    feeds = read_feeds(spark, snapshots["awkward"])
    silver.stage_feeds(warehouse, feeds)

    def load():
        gold.load_dimensions(warehouse, FEB_1, [DIM_PRODUCT, DIM_LOCATION, DIM_DATE])
        gold.load_customers_null_safe(warehouse, feeds[CUSTOMERS], FEB_1)
        repairs.add_placeholders(warehouse, feeds, FEB_1)
        return [rows(warehouse.read(spec)) for spec in gold.DIMENSIONS]

    assert load() == load()


def test_placeholders_have_no_attributes_and_are_current(spark, warehouse):
    feeds = {dataset: create_df(spark, dataset.feed, []) for dataset in DATASETS}
    feeds[ORDERS] = create_df(
        spark, ORDERS.feed, [{"customer_id": "c", "product_id": "p"}]
    )
    repairs.add_placeholders(warehouse, feeds, FEB_1)
    assert rows(warehouse.read(DIM_CUSTOMER)) == [
        (1, "c", None, None, None, FEB_1, None, True)
    ]
    assert rows(warehouse.read(DIM_PRODUCT)) == [(1, "p", None, None, None)]


def test_history_repair_fixes_violations_and_is_idempotent(spark, snapshots):
    warehouse = create_scratch_warehouse(
        spark, snapshots["awkward"], DIM_CUSTOMER, FACT_ORDERS
    )
    facts = rows(warehouse.read(FACT_ORDERS).drop("customer_sk"))

    def repair():
        repairs.repair_history(warehouse)
        return rows(warehouse.read(DIM_CUSTOMER)), rows(warehouse.read(FACT_ORDERS))

    assert repair() == repair()
    assert find_history_violations(warehouse.read(DIM_CUSTOMER)).count() == 0
    assert rows(warehouse.read(FACT_ORDERS).drop("customer_sk")) == facts


def test_running_totals_handle_replayed_and_out_of_order_updates(
    spark, snapshots, warehouse
):
    facts, log = read_tables(spark, snapshots["awkward"], FACT_ORDERS, ORDER_UPDATES)

    def compute_totals(name, *batches):
        totals = RunningTotals(warehouse, name, ["date_sk", "status"])
        totals.start(facts)
        for batch in batches:
            totals.apply(batch, facts)
        return rows(totals.read())

    assert compute_totals(
        "pieces", log.filter("update_id > 200"), log, log
    ) == compute_totals("once", log)


def test_kpis_for_empty_fact_table(warehouse):
    tables = warehouse.read(FACT_ORDERS), warehouse.read(DIM_PRODUCT)
    kpis = compute_kpis(*tables, {JAN_1: lit(True)})
    assert rows(kpis) == [(JAN_1, 0, 0.0, 0, 0, "N/A", 0.0, "")]


def test_kpis_break_ties_by_name_with_nulls_last(spark):
    products = create_df(
        spark, "product_sk bigint, category string", [(1, None), (2, "b"), (3, "a")]
    )
    facts = create_df(
        spark,
        "customer_sk bigint, product_sk bigint, total_amount double, status string",
        [(1, 1, 1234.5, None), (1, 2, 1234.5, "it's"), (2, 3, 1234.5, "Z")]
        + [(2, 9, None, "pending")] * 1000,
    )
    status_breakdown = (
        "pending: 1,000 orders (INR 0.00) | Z: 1 orders (INR 1,234.50)"
        " | it's: 1 orders (INR 1,234.50) | None: 1 orders (INR 1,234.50)"
    )
    kpis = compute_kpis(facts, products, {JAN_1: lit(True), FEB_1: isnull("status")})
    assert rows(kpis) == [
        (JAN_1, 1003, 3703.5, 2, 4, "a", 1234.5, status_breakdown),
        (FEB_1, 1, 1234.5, 1, 1, "None", 1234.5, "None: 1 orders (INR 1,234.50)"),
    ]


def test_rerun_overwrites_summary_for_its_run_date_only(spark, warehouse):
    store_summary(warehouse, JAN_1)
    store_summary(warehouse, FEB_1)
    unchanged = read_summary(warehouse, FEB_1).first()
    sale = create_df(spark, FACT_ORDERS, [{"date_sk": 20250101, "total_amount": 5.0}])
    warehouse.table(FACT_ORDERS).append(sale)
    store_summary(warehouse, JAN_1)
    updated = read_summary(warehouse, JAN_1).first()
    assert updated.total_revenue == 5.0 and updated.created_at > unchanged.created_at
    assert warehouse.read(RUN_SUMMARY).orderBy("run_date").collect() == [
        updated,
        unchanged,
    ]
