"""Test CSV upload ingestion, data sharing, customer erasure and storage reclamation."""

import csv
import io
import re
import shutil
from collections import Counter
from pathlib import Path

import pytest

from starloom import model
from starloom.model import (
    DATASETS,
    DIM_CUSTOMER,
    DIM_LOCATION,
    FACT_ORDERS,
    RUN_SUMMARY,
)
from starloom.plans import bronze, queries, sql
from starloom.plans.erasure import erase_customers
from starloom.plans.reclaim import INPUTS, reclaim_storage, rows_on_disk
from starloom.plans.share import Share, changes
from starloom.sources.csv_files import read_csv, write_csv
from starloom.sources.files import Location
from starloom.sources.snapshot import create_scratch_warehouse
from tests.support import (
    create_df,
    to_records,
    rows,
    run_sql,
    measure_shuffle_bytes,
    read_records,
    write_snapshot,
)

SINGLE_BATCH_FEEDS = {
    "customer_feed": [("c", "Asha", "a@x.example", "Goa", None)],
    "product_feed": [("p", "Lamp", "Home", "5")],
    "order_feed": [("moved", "c", "p", "2025-06-30", "1", "5", "completed")],
    "dim_product": [(1, "p", "Lamp", "Home", 4.0), (2, "q", "Mat", "Home", 1.0)],
    "fact_orders": [
        (1, "moved", 9, 1, 20250501, 9, 1, 4.0, "pending"),
        (2, "stays", 9, 2, 20250601, 9, 1, 1.0, "pending"),
    ],
}


def create_orders_df(spark, *months):
    return create_df(
        spark,
        FACT_ORDERS,
        [{"order_id": str(month), "date_sk": month * 100} for month in months],
    )


def test_upload_ingestion_matches_python_csv_reader(spark, snapshot, tmp_path):
    file_names = [dataset.source_file for dataset in DATASETS]
    uploads = read_records(snapshot, "csv_files")
    valid_uploads = [
        file
        for file in uploads
        if file["content"] and file["source_file"] in file_names
    ]
    delivered = {(file["delivery_id"], file["source_file"]) for file in valid_uploads}
    ready_uploads = [
        file
        for file in valid_uploads
        if all((file["delivery_id"], name) in delivered for name in file_names)
    ]

    feeds, read_stats = {}, {}
    for dataset in DATASETS:
        contents = [
            file["content"]
            for file in ready_uploads
            if file["source_file"] == dataset.source_file
        ]
        parsed_files = [
            [row for row in csv.reader(io.StringIO(text, newline="")) if row]
            for text in contents
        ]
        header_row_pairs = [
            (lines[0], values) for lines in parsed_files for values in lines[1:]
        ]
        feeds[dataset.feed_name] = [dict(zip(*pair)) for pair in header_row_pairs]
        field_count_diffs = [
            len(values) - len(header) for header, values in header_row_pairs
        ]
        ragged_counts = sum(diff < 0 for diff in field_count_diffs), sum(
            diff > 0 for diff in field_count_diffs
        )
        read_stats[dataset] = (
            len(parsed_files),
            len(header_row_pairs),
            *ragged_counts,
            len(header_row_pairs),
        )
    star_tables = {
        spec.name: read_records(snapshot, spec.name) for spec in model.STAR_TABLES
    }
    reference_snapshot = write_snapshot(tmp_path, **feeds, **star_tables)

    gold_stats = {
        row["table_name"]: row
        for row in to_records(run_sql(reference_snapshot, sql.STAR_CHANGES))
    }
    staging_queries = sql.STAGED_CUSTOMERS, sql.STAGED_PRODUCTS, sql.STAGED_ORDERS
    expected = []
    targets = ("dim_customer", "dim_product", "fact_orders")
    for dataset, staging_query, target in zip(DATASETS, staging_queries, targets):
        staged_rows = rows(run_sql(reference_snapshot, staging_query))
        char_count = sum(
            len(value) for row in staged_rows for value in row if isinstance(value, str)
        )
        load_counts = (
            gold_stats[target]["rows_inserted"],
            gold_stats[target]["rows_after"],
        )
        expected.append(
            (
                dataset.source_file,
                *read_stats[dataset],
                len(staged_rows),
                char_count,
                *load_counts,
            )
        )
    assert rows(queries.uploads_run(spark, snapshot)) == rows(expected)


def test_rejected_uploads_are_quarantined_with_reason(spark, warehouse):
    # Synthetic test data, deliberately corrupted.
    files = [(1, dataset.source_file, "a\n1") for dataset in DATASETS]
    files += [
        (1, "orders.csv", content) for content in ('a\n"open', "a,a\n1,2", None, "\n")
    ]
    files += [(1, "ORDERS.CSV", "a\n1"), (2, "orders.csv", "a\n1")]
    uploads_df = create_df(
        spark, model.CSV_FILES, [(file_id, *file) for file_id, file in enumerate(files)]
    )
    assert bronze.land_deliveries(warehouse, uploads_df)["raw_orders"] == 1
    assert dict(
        rows(bronze.read_quarantined_files(warehouse).select("file", "problem"))
    ) == {
        "3": "broken_quoting",
        "4": "repeated_header_name",
        "5": "empty",
        "7": "unknown_name",
        "8": "incomplete_delivery",
    }


def test_share_refresh_reports_changes_visible_to_consumers(spark, tmp_path):
    assert rows(
        queries.share_refresh(spark, write_snapshot(tmp_path, **SINGLE_BATCH_FEEDS))
    ) == [
        *(
            (f"dim_{name}", None, 0, 1, 0, 1, None)
            for name in ("customer", "date", "location")
        ),
        ("dim_product", None, 2, 2, 1, 1, None),
        ("fact_orders", 202505, 1, 0, 1, 0, 0.0),
        ("fact_orders", 202506, 1, 2, 0, 1, 6.0),
        ("run_summary", None, 0, 1, 0, 1, None),
    ]


def test_share_refreshes_atomically_and_is_self_contained(
    spark, warehouse, tmp_path, monkeypatch
):
    share = Share(spark, str(tmp_path / "share"))
    warehouse.table(FACT_ORDERS).append(create_orders_df(spark, 202501, 202502))
    assert (
        share.refresh(warehouse) == ["fact_orders"] and share.refresh(warehouse) == []
    )
    (february_file,) = share.read(FACT_ORDERS, month=202502).inputFiles()

    warehouse.table(FACT_ORDERS).replace_keys(
        create_orders_df(spark, 202501), create_orders_df(spark, 202503, 202504)
    )
    warehouse.table(DIM_LOCATION).append(create_df(spark, "city string", [("Goa",)]))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Location, "publish_json", None)
        share.refresh(warehouse)
    assert (share.read(FACT_ORDERS).count(), share.read(DIM_LOCATION).count()) == (2, 0)

    share.refresh(warehouse)
    assert [
        share.read(spec).count() for spec in (FACT_ORDERS, DIM_LOCATION, RUN_SUMMARY)
    ] == [3, 1, 0]
    assert share.read(FACT_ORDERS, month=202502).inputFiles() == [february_file]
    assert (
        "/share/" in february_file
        and share.read(FACT_ORDERS, month=202501).count() == 0
    )


def test_new_facts_are_shared_and_counted_without_being_shuffled(
    spark, warehouse, tmp_path
):
    share = Share(spark, str(tmp_path / "share"))
    table = warehouse.table(FACT_ORDERS)
    report = []
    table.append(create_orders_df(spark, 202501))
    share.refresh(warehouse)
    before_df = share.read(FACT_ORDERS)
    order_ids_df = spark.range(20_000).selectExpr("sha2(string(id), 512) AS order_id")
    table.append(order_ids_df.selectExpr("order_id", "20250101 AS date_sk"))

    def refresh_and_report():
        share.refresh(warehouse)
        report.extend(rows(changes(FACT_ORDERS, before_df, share.read(FACT_ORDERS))))

    assert measure_shuffle_bytes(spark, refresh_and_report) < 100_000
    assert report == [("fact_orders", 202501, 1, 20_001, 0, 20_000, 0.0)]


def test_change_counts_include_duplicate_rows_and_null_keys(spark):
    def create_locations_df(*locations):
        return create_df(
            spark, DIM_LOCATION, [(*location, None, None) for location in locations]
        )

    before_df = create_locations_df((None, "a"), (2, "b"), (2, "b"), (3, "c"))
    after_df = create_locations_df(
        (None, "a"), (None, "z"), (1, "d"), (3, "c"), (4, "e"), (4, "e")
    )
    assert rows(changes(DIM_LOCATION, before_df, after_df)) == [
        ("dim_location", None, 4, 6, 2, 4, None)
    ]


def test_erasure_covers_all_six_stores_and_preserves_other_customers(spark, tmp_path):
    customers = [
        {"customer_id": customer_id, "name": "N", "email": "E", "city": "C"}
        for customer_id in ("x", "X", "")
    ]
    payloads = [
        '{"CUSTOMER_ID" : ["x"',
        '{"customer_id":"y","customer_id":"x"}',
        '{"name":"x"}',
    ]
    snapshot_dir = write_snapshot(
        tmp_path,
        erasure_requests=[
            {"customer_id": customer_id}
            for customer_id in ("x", "x", "", None, "unknown")
        ],
        customer_feed=customers,
        customer_updates=[
            {"update_id": n, **customer} for n, customer in enumerate(customers[:2])
        ],
        csv_files=[
            (5, 1, "Customers.CSV", "name,customer_id\nN,x\nN"),
            (6, 1, "b.csv", "a\n1"),
        ],
        json_records=[
            (n, None, "customers.csv", payload) for n, payload in enumerate(payloads)
        ],
        dim_customer=[
            (n, customer_id, "N", "E", "C", None, None, True)
            for n, customer_id in ((1, "x"), (2, "X"))
        ],
        fact_orders=[{"customer_sk": 1}] * 2,
    )
    assert rows(queries.customer_erasure(spark, snapshot_dir)) == [
        ("dimension", 1, "x", None, None, None, 2),
        ("dimension", 2, "X", "N", "E", "C", 0),
        ("json", 2, None, None, None, None, None),
        ("messages", 1, "X", "N", "E", "C", None),
        ("raw", None, "", "N", "E", "C", None),
        ("raw", None, "X", "N", "E", "C", None),
        ("staged", None, "X", "N", "E", "C", None),
        ("uploads", 5, None, "N", None, None, None),
    ]


def test_erasure_matches_brute_force_on_typical_snapshot(spark, snapshots):
    def load_records(table_name):
        records = read_records(snapshots["usual"], table_name)
        customer_file = "customers.csv"
        return [
            record
            for record in records
            if record.get("source_file", customer_file).lower() == customer_file
        ]

    erased_ids = {
        request["customer_id"] for request in load_records("erasure_requests")
    } - {None, ""}
    uploaded_records = [
        {**record, "file_id": file["file_id"]}
        for file in load_records("csv_files")
        for record in csv.DictReader(
            io.StringIO((file["content"] or "").lstrip("\r\n"), "")
        )
    ]
    stores = {
        ("raw", ""): load_records("customer_feed"),
        ("staged", ""): [
            record for record in load_records("customer_feed") if record["customer_id"]
        ],
        ("messages", "update_id"): load_records("customer_updates"),
        ("uploads", "file_id"): uploaded_records,
    }
    expected = [
        (
            store,
            *map(record.get, (key_col, "customer_id", "name", "email", "city")),
            None,
        )
        for (store, key_col), records in stores.items()
        for record in records
        if record.get("customer_id") not in erased_ids
    ]
    erased_id_pattern = re.compile(
        rf'(?i:"customer_id")[\s:\[]*"(?:{"|".join(map(re.escape, erased_ids))})"'
    )
    for record in load_records("json_records"):
        if not erased_id_pattern.search(record["raw_json"] or ""):
            expected.append(("json", record["record_id"], *[None] * 5))
    fact_counts = Counter(fact["customer_sk"] for fact in load_records("fact_orders"))
    for customer_sk, customer_id, *pii in (
        list(record.values())[:5] for record in load_records("dim_customer")
    ):
        pii = [None] * 3 if customer_id in erased_ids else pii
        expected.append(
            ("dimension", customer_sk, customer_id, *pii, fact_counts[customer_sk])
        )
    assert erased_ids and rows(
        queries.customer_erasure(spark, snapshots["usual"])
    ) == rows(expected)


def test_erasure_leaves_no_pii_in_superseded_files(spark, warehouse):
    payloads = ['{"customer_id": "x"}', '{"customer_id": "x"', '{"customer_id": "y"}']
    records = [
        (record_id, None, "customers.csv", payload)
        for record_id, payload in enumerate(payloads)
    ]
    bronze.land_json(warehouse, create_df(spark, model.JSON_RECORDS, records))
    customer_df = create_df(
        spark, "customer_id string, email string", [("x", "x@x.example")]
    )
    for _ in range(2):
        warehouse.table(DIM_CUSTOMER).replace(customer_df)
    for _ in range(2):
        assert erase_customers(warehouse, customer_df).left == []
    reader = spark.read.schema("record_id bigint, customer_id string, email string")
    on_disk_df = reader.option("recursiveFileLookup", True).parquet(warehouse.folder)
    assert rows(on_disk_df) == [(None, "x", None), (2, None, None)]


def test_reclaim_leaves_only_live_rows_on_disk_after_two_daily_loads(spark, snapshots):
    report = to_records(queries.storage_reclaim(spark, snapshots["awkward"]))
    assert len(report) == 12 and all(
        row["rows_on_disk"] == row["row_count"] > 0 for row in report
    )
    append_only_tables = {row["table_name"] for row in report if not row["bytes_freed"]}
    assert (
        {"run_summary"}
        <= append_only_tables
        <= {"run_summary", "dim_date", "dim_location"}
    )


def test_reclaim_preserves_live_and_externally_written_files(spark, warehouse):
    table = warehouse.table(FACT_ORDERS)
    table.append(create_orders_df(spark, 202501, 202502))
    external_dir = Path(table.home.path, "0" * 32)
    shutil.copytree(table.paths(["202501"])[0], external_dir)
    table.replace_keys(create_orders_df(spark, 202502), create_orders_df(spark, 202503))
    rows_before = rows(table.read())

    result = reclaim_storage(warehouse)
    assert result.freed["fact_orders"] > 0 and result.left == [f"file:{external_dir}"]
    assert (
        rows(warehouse.read(FACT_ORDERS)) == rows_before
        and not reclaim_storage(warehouse).freed
    )
    assert rows(rows_on_disk(warehouse, FACT_ORDERS)) == [
        ("fact_orders", len(rows_before) + 1)
    ]
    with pytest.raises(PermissionError):
        Location(spark, str(external_dir)).remove()

    scratch_warehouse = create_scratch_warehouse(spark, warehouse.folder, FACT_ORDERS)
    scratch_warehouse.table(FACT_ORDERS).replace(create_orders_df(spark))
    reclaim_storage(scratch_warehouse)
    assert rows(warehouse.read(FACT_ORDERS)) == rows_before


def test_reclaim_removes_only_csv_outputs_written_by_current_run(
    spark, warehouse, tmp_path
):
    path = tmp_path / "orders.csv"
    path.write_text("a\ndelivered\n")
    for value in ("first", "second"):
        write_csv(create_df(spark, "a string", [(value,)]), str(path))
    result = reclaim_storage(warehouse, str(tmp_path))
    (retained_file,) = tmp_path.glob("*.replaced")
    assert result.freed[INPUTS] > 0 and "delivered" in retained_file.read_text()
    assert rows(read_csv(spark, str(path))) == [("second",)]
