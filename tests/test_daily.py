"""End-to-end tests for the daily pipeline, using synthetic feeds."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import explode, lit

from starloom.model import (
    CUSTOMERS,
    DAILY_TABLES,
    DIM_CUSTOMER,
    FACT_ORDERS,
    ORDERS,
    PRODUCTS,
    RUN_SUMMARY,
    STAR_TABLES,
)
from starloom.operators.dedup import distinct_rows
from starloom.plans import bronze, gold, silver
from starloom.plans.daily import STEPS, StepFailedError, run_daily
from starloom.plans.extract import write_delivery
from starloom.quality import deliveries, integrity, rules
from starloom.sources.sample import SampleDelivery
from starloom.sources.snapshot import read_feeds, create_scratch_warehouse
from tests.support import create_df, rows, measure_shuffle_bytes

DAY = date(2025, 7, 1)


def read_daily_tables(warehouse):
    ignored_cols = (
        "order_sk",
        "customer_sk",
        "product_sk",
        "location_sk",
        "created_at",
        "raw_data",
    )
    return {
        spec.name: rows(warehouse.read(spec).drop(*ignored_cols))
        for spec in DAILY_TABLES
    }


def test_run_resumed_after_two_failures_matches_uninterrupted_run(
    spark, snapshots, tmp_path, monkeypatch
):
    folder = snapshots["awkward"]
    inputs = str(tmp_path)
    baseline, resumed = (
        create_scratch_warehouse(spark, folder, *STAR_TABLES) for _ in range(2)
    )
    counts = run_daily(
        spark, inputs, baseline.folder, DAY, feeds=read_feeds(spark, folder)
    )
    assert tuple(counts) == STEPS
    assert counts["extract"]["orders.csv"] == counts["bronze"]["raw_orders"] > 0

    old_facts = rows(resumed.read(FACT_ORDERS))
    # The first failure occurs after the customer load commits. Reapplying the conflicting
    # customer rows would create extra SCD2 versions.
    for function_name, step in (
        ("load_dates", "dimensions"),
        ("replace_facts", "facts"),
    ):
        with monkeypatch.context() as patch, pytest.raises(StepFailedError, match=step):
            patch.setattr(gold, function_name, None)
            run_daily(spark, inputs, resumed.folder, DAY)
        assert rows(resumed.read(FACT_ORDERS)) == old_facts
        assert resumed.read(RUN_SUMMARY).count() == 0

    run_daily(spark, str(tmp_path / "no longer there"), resumed.folder, DAY)
    assert read_daily_tables(resumed) == read_daily_tables(baseline)


def test_daily_loads_are_incremental_and_idempotent(spark, warehouse, tmp_path):
    def run(day, **customer_overrides):
        feeds = SampleDelivery(day).feeds(spark)
        feeds[CUSTOMERS] = feeds[CUSTOMERS].withColumns(customer_overrides)
        run_daily(spark, str(tmp_path), warehouse.folder, day, feeds=feeds, strict=True)
        return read_daily_tables(warehouse)

    first = run(DAY)
    row_counts = [
        len(first[name]) for name in ("dim_customer", "stg_orders", "fact_orders")
    ]
    assert row_counts == [300, 1000, 1000]
    second = run(date(2025, 7, 2), city=lit("Pune"))
    city_change_count = sum(version[3] != "Pune" for version in first["dim_customer"])
    assert len(second["dim_customer"]) == 300 + city_change_count
    assert [summary[1] for summary in second["run_summary"]] == [1000, 2000]
    assert integrity.find_history_violations(warehouse.read(DIM_CUSTOMER)).count() == 0
    assert run(date(2025, 7, 2), city=lit("Pune")) == second


def test_missing_file_fails_run_after_other_files_are_ingested(
    spark, warehouse, tmp_path
):
    feeds = SampleDelivery(DAY).feeds(spark)
    del feeds[ORDERS]
    write_delivery(spark, feeds, str(tmp_path))
    with pytest.raises(StepFailedError, match="bronze") as exc_info:
        run_daily(spark, str(tmp_path), warehouse.folder, DAY)
    assert "orders.csv" in str(exc_info.value.__cause__)
    assert warehouse.read(CUSTOMERS.raw).count() == 300
    assert warehouse.read(CUSTOMERS.staging).count() == 0

    write_delivery(spark, SampleDelivery(DAY, customers=7).feeds(spark), str(tmp_path))
    counts = run_daily(spark, str(tmp_path), warehouse.folder, DAY, stop_after="bronze")
    assert counts["bronze"] == {
        **{
            "customers.csv": 7,
            "products.csv": 50,
            "orders.csv": 1000,
            "files_set_aside": 0,
        },
        **{"raw_customers": 7, "raw_products": 50, "raw_orders": 1000},
    }


def test_ingests_irregular_csv_files_and_quarantines_malformed_file(
    spark, warehouse, tmp_path
):
    # Synthetic data; the last file is deliberately malformed.
    files = {
        "customers.csv": b'customer_id,name\r\n1,a\n2,"b\r\nb"\r\n3\n4,d,EXTRA\n',
        "products.csv": b"product_id,product_name\n1,a\r\n2,b\r\n",
        "orders.csv/lf.csv": b"order_id,status\n1,a\n",
        "orders.csv/crlf.csv": b'status,order_id\r\n"b\r\nb",2\r\n',
        "orders.csv/torn.csv": b'order_id,status\n3,"c',
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    counts = run_daily(
        spark, str(tmp_path), warehouse.folder, DAY, stop_after="silver"
    )["bronze"]
    assert list(counts.values()) == [4, 2, 2, 1, 4, 2, 2]

    def read_staged_values(dataset, column):
        return [
            value
            for _, value in rows(warehouse.read(dataset.staging)[[dataset.key, column]])
        ]

    assert read_staged_values(CUSTOMERS, "name") == ["a", "b\r\nb", None, "d"]
    assert read_staged_values(PRODUCTS, "product_name") == ["a", "b"]
    assert read_staged_values(ORDERS, "status") == ["a", "b\r\nb"]
    assert rows(warehouse.read(CUSTOMERS.raw).select(explode("surplus"))) == [
        ("EXTRA",)
    ]
    ((file, _, problem),) = rows(bronze.read_quarantined_files(warehouse))
    assert file.endswith("torn.csv") and problem == "broken_quoting"
    with pytest.raises(StepFailedError, match="bronze"):
        run_daily(
            spark, str(tmp_path), warehouse.folder, DAY, strict=True, resume=False
        )


def test_strict_run_fails_on_duplicate_key_and_can_restart(spark, warehouse, tmp_path):
    feeds = SampleDelivery(DAY).feeds(spark)
    feeds[PRODUCTS] = feeds[PRODUCTS].union(feeds[PRODUCTS])
    with pytest.raises(StepFailedError, match="silver") as exc_info:
        run_daily(spark, str(tmp_path), warehouse.folder, DAY, feeds=feeds, strict=True)
    assert isinstance(exc_info.value.__cause__, deliveries.NaturalKeyError)

    write_delivery(spark, SampleDelivery(DAY).feeds(spark), str(tmp_path))
    options = {"strict": True, "resume": False, "stop_after": "silver"}
    counts = run_daily(spark, str(tmp_path), warehouse.folder, DAY, **options)
    assert counts["silver"]["stg_products"] == 50


def test_deduplication_shuffles_only_duplicate_orders_and_ids(spark, warehouse):
    ids = spark.range(20_100).selectExpr("sha2(string(id % 20000), 512) AS order_id")
    feed = ids.withColumns(
        {name: lit("1") for name in ORDERS.fields if name != "order_id"}
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: silver.stage_feeds(warehouse, {ORDERS: feed})
        )
        < 500_000
    )
    assert rows(warehouse.read(ORDERS.staging).select("order_id")) == rows(
        ids.distinct()
    )

    table = warehouse.table(FACT_ORDERS)
    facts = ids.withColumn("date_sk", lit(20250101))
    table.append(facts)
    assert (
        measure_shuffle_bytes(spark, lambda: table.replace_keys(ids, facts.limit(0)))
        < 500_000
    )
    assert table.read().count() == 0


def test_distinct_rows_handles_hash_collisions_and_signed_zeros(spark):
    input_rows = [("a", None, 1.0), (None, "a", 1.0), ("b", "b", 0.0), ("b", "b", -0.0)]
    input_rows += [
        ("c", "c", -0.0),
        *[("d", "d", float("nan")), (None, None, None)] * 2,
    ]
    df = create_df(spark, "x string, y string, amount double", input_rows)
    assert repr(rows(distinct_rows(df))) == repr(rows(df.distinct()))


def test_sample_data_is_deterministic_and_passes_quality_checks(spark):
    sample = SampleDelivery(
        DAY, customers=2_000, products=12_000, orders=20_000, seed=5
    )
    feeds = sample.feeds(spark)
    assert rows(feeds[ORDERS]) == rows(sample.feeds(spark)[ORDERS])
    assert rows(feeds[ORDERS]) != rows(replace(sample, seed=6).feeds(spark)[ORDERS])
    assert deliveries.find_key_violations(feeds).count() == 0
    assert deliveries.find_unparseable_rows(feeds).count() == 0
    assert rules.find_order_violations(feeds[ORDERS], feeds[PRODUCTS], DAY).count() == 0
    assert rules.find_product_violations(feeds[PRODUCTS]).count() == 0
    assert rules.find_customer_violations(feeds[CUSTOMERS], DAY).count() == 0
    customer_orders = feeds[ORDERS].join(feeds[CUSTOMERS], "customer_id")
    assert customer_orders.join(feeds[PRODUCTS], "product_id").count() == 20_000
