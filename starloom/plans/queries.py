"""Load jobs that run against a snapshot folder using a scratch warehouse.

Each job takes a Spark session and a snapshot folder, leaves the snapshot unmodified, and returns
the data it wrote or a report on that data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    variant_get,
)

from starloom.functions.money import to_paise, to_rupees
from starloom.functions.text import is_non_empty
from starloom.model import (
    CSV_FILES,
    CUSTOMER_UPDATES,
    CUSTOMERS,
    DAILY_TABLES,
    DATASETS,
    DELIVERY_DATE,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    ERASURE_REQUESTS,
    FACT_ORDERS,
    GOLD_TABLES,
    JSON_RECORDS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
    RUN_SUMMARY,
    STAR_TABLES,
    TRACKED_COLUMNS,
    Dataset,
    TableSpec,
)
from starloom.operators.dedup import dedup_by_key
from starloom.operators.joins import union_by_name
from starloom.operators.ranking import assign_surrogate_keys
from starloom.plans import bronze, erasure, extract, gold, repairs, share, silver
from starloom.plans.backfill import backfill
from starloom.plans.daily import run_daily, run_from_feeds, run_from_uploads
from starloom.plans.reclaim import reclaim_storage, rows_on_disk
from starloom.plans.running_totals import RunningTotals
from starloom.plans.silver import Field
from starloom.plans.summary import (
    compute_kpis,
    store_figures,
    store_summary,
    read_summary,
)
from starloom.quality.loads import count_table_rows
from starloom.reports.totals import join_dim_date, aggregate_totals
from starloom.session import run_concurrently
from starloom.sources.scratch import ScratchDir, materialize
from starloom.sources.snapshot import (
    read_feeds,
    read_table,
    read_tables,
    create_scratch_warehouse,
)
from starloom.sources.warehouse import Warehouse, WriteResult

ORDER_DETAILS = (
    Field("channel", "$.channel", "string"),
    Field("gift", "$.gift", "boolean"),
    Field("shipping_floor", "$.shipping.floor", "int"),
    Field("amount", "$.amount", "double"),
    Field("order_date", "$.order_date", "date"),
)


def daily_run(
    spark: SparkSession, folder: str, run_date: date = DELIVERY_DATE
) -> DataFrame:
    """Run the full daily job, from CSV files to the star schema, and return its summary row."""
    warehouse = create_scratch_warehouse(spark, folder, *STAR_TABLES)
    feeds = read_feeds(spark, folder)
    with ScratchDir(spark) as input_dir:
        run_daily(spark, input_dir.path, warehouse.folder, run_date, feeds=feeds)
    return read_summary(warehouse, run_date)


def daily_run_restart(
    spark: SparkSession, folder: str, run_date: date = DELIVERY_DATE
) -> DataFrame:
    """Stop a daily run before the fact load, resume it, and return row counts per table."""
    warehouse = create_scratch_warehouse(spark, folder, *STAR_TABLES)
    with ScratchDir(spark) as input_dir:
        run_job = partial(run_daily, spark, input_dir.path, warehouse.folder, run_date)
        run_job(feeds=read_feeds(spark, folder), stop_after="dimensions")
        run_job()
    return count_table_rows(warehouse, DAILY_TABLES)


def first_run(
    spark: SparkSession, folder: str, run_date: date = DELIVERY_DATE
) -> DataFrame:
    """Run the initial load from one batch and return the facts joined to their dimensions."""
    warehouse = create_scratch_warehouse(spark, folder)
    run_from_feeds(warehouse, read_feeds(spark, folder), run_date)
    return _read_facts_with_natural_keys(warehouse).select(
        "order_sk",
        "order_id",
        "customer_id",
        "email",
        "product_id",
        "date_sk",
        "city",
        "quantity",
        "total_amount",
        "status",
    )


def uploads_run(
    spark: SparkSession, folder: str, run_date: date = DELIVERY_DATE
) -> DataFrame:
    """Run the daily job on branch uploads and return read and write metrics for each layer."""
    warehouse = create_scratch_warehouse(spark, folder, *STAR_TABLES)
    run_from_uploads(warehouse, read_table(spark, folder, CSV_FILES), run_date)

    def build_layer_metrics(dataset: Dataset, target: TableSpec) -> DataFrame:
        is_loaded = isnull("problem") & (col("source_file") == dataset.source_file)
        string_cols = ", ".join(
            name for name, dtype in dataset.fields.items() if dtype == "string"
        )
        values_expr = "map_values(CAST(raw_data AS map<string, string>))"
        table = warehouse.table(target)
        layer_metrics = [
            warehouse.read(bronze.RECEIVED_FILES)
            .filter(is_loaded)
            .selectExpr("1L AS files_read", "row_count AS rows_read"),
            warehouse.read(dataset.raw).selectExpr(
                f"bigint(exists({values_expr}, value -> value IS NULL)) AS short_rows",
                "bigint(size(surplus) > 0) AS long_rows",
                "1L AS raw_rows",
            ),
            warehouse.read(dataset.staging).selectExpr(
                "1L AS staged_rows",
                f"length(concat_ws('', {string_cols})) AS staged_chars",
            ),
            spark.sql(
                "SELECT :rows AS gold_inserted", {"rows": table.last_write().inserted}
            ),
            table.read().selectExpr("1L AS gold_rows"),
        ]
        return union_by_name(layer_metrics).select(
            lit(dataset.source_file).alias("source_file"), "*"
        )

    metrics = union_by_name(
        map(build_layer_metrics, DATASETS, (DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS))
    )
    sum_exprs = (F.sum(name).alias(name) for name in metrics.columns[1:])
    return metrics.groupBy("source_file").agg(*sum_exprs).fillna(0)


def storage_reclaim(
    spark: SparkSession, folder: str, start_date: date = DELIVERY_DATE
) -> DataFrame:
    """Run two daily loads, reclaim storage, and return row counts and bytes freed per table."""
    warehouse = create_scratch_warehouse(spark, folder)
    _store_customer_copies(
        warehouse, {spec: read_table(spark, folder, spec) for spec in STAR_TABLES}
    )
    with ScratchDir(spark) as input_dir:
        run_daily(
            spark,
            input_dir.path,
            warehouse.folder,
            start_date,
            feeds=read_feeds(spark, folder),
        )
        uploads = read_table(spark, folder, CSV_FILES)
        run_from_uploads(warehouse, uploads, start_date + timedelta(days=1))
        bytes_freed = reclaim_storage(warehouse, input_dir.path).freed
    disk_stats = union_by_name(
        rows_on_disk(warehouse, spec).withColumn(
            "bytes_freed", expr(f"{bytes_freed[spec.name]}L")
        )
        for spec in DAILY_TABLES
    )
    return (
        count_table_rows(warehouse, DAILY_TABLES)
        .join(disk_stats, "table_name")
        .select("layer", "table_name", "row_count", "rows_on_disk", "bytes_freed")
    )


def daily_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every day in the change logs and return one summary row per day."""
    warehouse = create_scratch_warehouse(spark, folder, *STAR_TABLES)
    backfill(warehouse, *read_tables(spark, folder, CUSTOMER_UPDATES, ORDER_UPDATES))
    return warehouse.read(RUN_SUMMARY)


def extract_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three feeds as CSV, read them back, and profile every column."""
    output_path = ScratchDir(spark).path
    extract.write_delivery(spark, read_feeds(spark, folder), output_path)
    return extract.profile_delivery(spark, output_path)


def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Land the three CSV inputs as raw records and return each record's fields."""
    warehouse = create_scratch_warehouse(spark, folder)
    with ScratchDir(spark) as input_dir:
        extract.write_delivery(spark, read_feeds(spark, folder), input_dir.path)
        bronze.land_csv(warehouse, input_dir.path)
    return union_by_name(
        silver.extract_text_fields(warehouse.read(dataset.raw), dataset)
        for dataset in DATASETS
    )


def bronze_load_any_header(spark: SparkSession, folder: str) -> DataFrame:
    """Land uploaded CSV files using each file's header and return one row per stored field."""
    warehouse = create_scratch_warehouse(spark, folder)
    bronze.land_uploads(warehouse, read_table(spark, folder, CSV_FILES))
    return warehouse.read(bronze.RAW_UPLOADS).selectExpr(
        "file_id",
        "source_file",
        "record_no",
        "explode(CAST(raw_data AS map<string, string>)) AS (field_name, field_value)",
        "size(surplus) AS surplus_fields",
    )


def json_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land or quarantine each staged JSON record and return its outcome."""
    warehouse = create_scratch_warehouse(spark, folder)
    bronze.land_json(warehouse, read_table(spark, folder, JSON_RECORDS))
    landed = warehouse.read(bronze.RAW_RECORDS).selectExpr(
        "record_id",
        "source_file",
        "'landed' AS outcome",
        "size(CAST(raw_data AS map<string, variant>)) AS field_count",
    )
    unparsed = warehouse.read(bronze.UNPARSED_RECORDS)
    return union_by_name(
        [landed, unparsed.select("record_id", "source_file", "outcome")]
    )


def silver_customers(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Stage raw customer records, dropping those without a key."""
    return _land_and_stage(spark, folder, CUSTOMERS, strict)


def silver_products(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Stage raw product records."""
    return _land_and_stage(spark, folder, PRODUCTS, strict)


def silver_orders(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Stage raw order records, dropping exact duplicates after casting."""
    return _land_and_stage(spark, folder, ORDERS, strict)


def silver_from_json(spark: SparkSession, folder: str) -> DataFrame:
    """Build all three staging tables from JSON records and return their union."""
    warehouse = create_scratch_warehouse(spark, folder)
    bronze.land_json(warehouse, read_table(spark, folder, JSON_RECORDS))
    silver.stage_json(warehouse)
    return union_by_name(
        warehouse.read(dataset.staging).select(
            lit(dataset.source_file).alias("source_file"), "*"
        )
        for dataset in DATASETS
    )


def typed_field_extract(
    spark: SparkSession,
    folder: str,
    fields: Sequence[Field] = ORDER_DETAILS,
    strict: bool = False,
) -> DataFrame:
    """Extract typed columns from JSON records by path and count cast failures."""
    raw = bronze.filter_json_objects(read_table(spark, folder, JSON_RECORDS))
    return silver.extract_typed(raw.select("record_id", "raw_data"), fields, strict)


def orders_dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Cast orders and deduplicate by order id, keeping the row with the latest order date."""
    orders = silver.cast_fields(read_table(spark, folder, ORDERS.feed), ORDERS)
    deduped = dedup_by_key(
        orders.filter(is_non_empty("order_id")), ["order_id"], ["order_date"]
    )
    return deduped.select(*ORDERS.fields, "row_count", "variant_count")


def dim_product_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming products into the product dimension and return it."""
    warehouse = create_scratch_warehouse(spark, folder, DIM_PRODUCT)
    gold.load_products(warehouse, _read_and_stage(spark, folder, PRODUCTS))
    return warehouse.read(DIM_PRODUCT)


def dim_customer_scd2(
    spark: SparkSession,
    folder: str,
    load_date: date = DELIVERY_DATE,
    tracked: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Load and return the SCD Type 2 customer dimension, tracking email and city by default."""
    warehouse = create_scratch_warehouse(spark, folder, DIM_CUSTOMER)
    gold.load_customers(
        warehouse, _read_and_stage(spark, folder, CUSTOMERS), load_date, tracked
    )
    return warehouse.read(DIM_CUSTOMER)


def dim_customer_scd2_null_safe(
    spark: SparkSession, folder: str, load_date: date = DELIVERY_DATE
) -> DataFrame:
    """Apply SCD Type 2 changes with null-safe comparison, leaving one current row per customer."""
    warehouse = create_scratch_warehouse(spark, folder, DIM_CUSTOMER)
    gold.load_customers_null_safe(
        warehouse, read_table(spark, folder, CUSTOMERS.feed), load_date
    )
    return warehouse.read(DIM_CUSTOMER)


def dim_location_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the batch's new cities into the location dimension and return it."""
    warehouse = create_scratch_warehouse(spark, folder, DIM_LOCATION)
    gold.load_locations(warehouse, _read_and_stage(spark, folder, CUSTOMERS))
    return warehouse.read(DIM_LOCATION)


def dim_date_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the batch's new order dates into the date dimension and return it."""
    warehouse = create_scratch_warehouse(spark, folder, DIM_DATE)
    gold.load_dates(
        warehouse, silver.cast_fields(read_table(spark, folder, ORDERS.feed), ORDERS)
    )
    return warehouse.read(DIM_DATE)


def fact_orders_load(
    spark: SparkSession, folder: str, load_date: date = DELIVERY_DATE
) -> DataFrame:
    """Replace the batch's orders in the fact table and return all facts with natural keys."""
    dimensions = (DIM_PRODUCT, DIM_CUSTOMER, DIM_LOCATION)
    warehouse = create_scratch_warehouse(spark, folder, *dimensions, FACT_ORDERS)
    is_new = _is_new_fact(warehouse)
    _load_star(warehouse, read_feeds(spark, folder), load_date, dimensions)
    return _read_facts_with_natural_keys(warehouse).select(
        "order_sk",
        "order_id",
        "customer_id",
        "version_start",
        "product_id",
        "city",
        "date_sk",
        "quantity",
        "total_amount",
        "status",
        is_new.alias("is_new"),
    )


def gold_load(
    spark: SparkSession, folder: str, load_date: date = DELIVERY_DATE
) -> DataFrame:
    """Load one batch into the star schema and return change counts per table."""
    warehouse = create_scratch_warehouse(spark, folder, *STAR_TABLES)
    counts_before = count_table_rows(warehouse, STAR_TABLES).withColumnRenamed(
        "row_count", "rows_before"
    )
    results = _load_star(warehouse, read_feeds(spark, folder), load_date)
    counts_after = count_table_rows(warehouse, STAR_TABLES).withColumnRenamed(
        "row_count", "rows_after"
    )

    changes = create_map(
        *(
            lit(item)
            for name, result in results.items()
            for item in (name, [result.inserted, result.updated])
        )
    )
    return (
        union_by_name([counts_before, counts_after])
        .groupBy("table_name")
        .agg(
            F.max("rows_before").alias("rows_before"),
            F.max("rows_after").alias("rows_after"),
        )
        .withColumn("changes", changes[col("table_name")].cast("array<bigint>"))
        .selectExpr(
            "table_name",
            "rows_before",
            "changes[0] AS rows_inserted",
            "changes[1] AS rows_updated",
            "rows_before + changes[0] - rows_after AS rows_deleted",
            "rows_after",
        )
    )


def surrogate_keys_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Assign new order ids consecutive, deterministic surrogate keys above the current maximum."""
    orders, facts = read_tables(spark, folder, ORDERS.feed, FACT_ORDERS)
    return assign_surrogate_keys(
        orders.filter(is_non_empty("order_id")), facts, "order_id", "order_sk"
    )


def daily_summary_report(
    spark: SparkSession, folder: str, run_date: date = DELIVERY_DATE
) -> DataFrame:
    """Store and return the run date's summary row, with KPIs over the full fact table."""
    warehouse = create_scratch_warehouse(spark, folder, FACT_ORDERS, DIM_PRODUCT)
    store_summary(warehouse, run_date)
    return read_summary(warehouse, run_date)


def summary_replace_run_date(
    spark: SparkSession, folder: str, today: date = DELIVERY_DATE
) -> DataFrame:
    """Upsert KPIs for the previous three days, then recompute the middle day over all facts."""
    warehouse = create_scratch_warehouse(spark, folder, FACT_ORDERS, DIM_PRODUCT)
    facts = join_dim_date(
        warehouse.read(FACT_ORDERS), read_table(spark, folder, DIM_DATE)
    )
    run_dates = [today - timedelta(days=days_ago) for days_ago in (3, 2, 1)]
    date_filters = {day: col("full_date") <= day for day in run_dates}
    kpis = materialize(compute_kpis(facts, warehouse.read(DIM_PRODUCT), date_filters))
    for day in run_dates:
        store_figures(warehouse, kpis.filter(col("run_date") == day), [day])
    store_summary(warehouse, run_dates[1])
    return warehouse.read(RUN_SUMMARY)


def fact_month_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Partition facts by month, apply corrections from the order log, and return monthly metrics.

    ``rewritten`` reflects actual writes: it is true when the partition's folders have changed.
    """
    warehouse = create_scratch_warehouse(spark, folder)
    table_before = warehouse.table(FACT_ORDERS)
    table_before.replace(read_table(spark, folder, FACT_ORDERS))
    repairs.correct_facts(warehouse, read_table(spark, folder, ORDER_UPDATES))
    table_after = warehouse.table(FACT_ORDERS)

    rewritten_months = [
        int(month) for month in table_after.changed_partitions(table_before)
    ]
    old_facts = table_before.read().selectExpr("date_sk", "true AS is_old")
    return (
        union_by_name([old_facts, table_after.read().select("date_sk", "total_amount")])
        .groupBy(expr(FACT_ORDERS.partition).alias("month_key"))
        .agg(
            expr("count(is_old) AS rows_before"),
            expr("count_if(is_old IS NULL) AS rows_after"),
            to_rupees(F.sum(to_paise("total_amount"))).alias("revenue"),
        )
        .withColumn("rewritten", col("month_key").isin(rewritten_months))
    )


def revenue_aggregate_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily totals per status, refresh them from the order log, and return them."""
    facts, order_log = read_tables(spark, folder, FACT_ORDERS, ORDER_UPDATES)
    totals = RunningTotals(
        create_scratch_warehouse(spark, folder), "daily_totals", ["date_sk", "status"]
    )
    totals.start(facts)
    totals.apply(order_log, facts)
    return totals.read()


def scd2_timeline_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair customer history and return each version with its merged-row and fact counts."""
    warehouse = create_scratch_warehouse(spark, folder, DIM_CUSTOMER, FACT_ORDERS)
    return _with_merge_counts(
        warehouse, DIM_CUSTOMER, repairs.repair_history(warehouse)
    )


def dim_product_merge_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Merge duplicate product keys and return each product with its merged-row and fact counts."""
    warehouse = create_scratch_warehouse(spark, folder, DIM_PRODUCT, FACT_ORDERS)
    return _with_merge_counts(
        warehouse, DIM_PRODUCT, repairs.merge_product_keys(warehouse)
    )


def city_spelling_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Remap facts to each city's canonical spelling and return all spellings with fact counts."""
    warehouse = create_scratch_warehouse(spark, folder, DIM_LOCATION, FACT_ORDERS)
    return _with_merge_counts(
        warehouse, DIM_LOCATION, repairs.merge_city_spellings(warehouse)
    )


def fact_repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate facts by order id and report kept and removed rows and revenue per status."""
    warehouse = create_scratch_warehouse(spark, folder, FACT_ORDERS)
    repairs.remove_repeated_facts(warehouse)
    facts = union_by_name(
        [warehouse.read(FACT_ORDERS), warehouse.read(repairs.DUPLICATE_FACTS)]
    )
    totals = aggregate_totals(
        facts, "status", isnotnull("survivor_sk").alias("is_removed")
    )
    return totals.select(
        "status",
        "is_removed",
        col("orders").alias("fact_rows"),
        to_rupees("paise").alias("revenue"),
    )


def dim_date_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Insert missing dates referenced by facts into the date dimension and return it."""
    warehouse = create_scratch_warehouse(spark, folder, DIM_DATE, FACT_ORDERS)
    repairs.fill_calendar(warehouse)
    return warehouse.read(DIM_DATE)


def fact_reject_recovery(
    spark: SparkSession, folder: str, load_date: date = DELIVERY_DATE
) -> DataFrame:
    """Run a load, then recover and return rejected orders whose customer is in the dimension."""
    warehouse = create_scratch_warehouse(spark, folder, *STAR_TABLES)
    _load_star(warehouse, read_feeds(spark, folder), load_date)
    is_new = _is_new_fact(warehouse)
    repairs.recover_orders(warehouse)
    recovered = _read_facts_with_natural_keys(warehouse).filter(is_new)
    return recovered.select(
        "order_id",
        "customer_sk",
        "product_id",
        "city",
        "date_sk",
        "quantity",
        "total_amount",
        "status",
    )


def inferred_dimension_rows(
    spark: SparkSession, folder: str, load_date: date = DELIVERY_DATE
) -> DataFrame:
    """Insert and return placeholder customers and products for ids found only in orders."""
    warehouse = create_scratch_warehouse(spark, folder, DIM_CUSTOMER, DIM_PRODUCT)
    return repairs.add_placeholders(warehouse, read_feeds(spark, folder), load_date)


def gold_share_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star schema for external consumers and return the masked customer dimension."""
    output_path = ScratchDir(spark).path
    share.export_star(
        create_scratch_warehouse(spark, folder, *STAR_TABLES), output_path
    )
    return read_table(spark, output_path, DIM_CUSTOMER)


def share_refresh(
    spark: SparkSession, folder: str, run_date: date = DELIVERY_DATE
) -> DataFrame:
    """Publish the gold tables, refresh the share after a daily run, and report the changes."""
    warehouse = create_scratch_warehouse(spark, folder, *STAR_TABLES)
    gold_share = share.Share(spark, ScratchDir(spark).path)
    gold_share.refresh(warehouse)
    before = {spec: gold_share.read(spec) for spec in GOLD_TABLES}
    with ScratchDir(spark) as input_dir:
        run_daily(
            spark,
            input_dir.path,
            warehouse.folder,
            run_date,
            feeds=read_feeds(spark, folder),
        )
    gold_share.refresh(warehouse)
    return union_by_name(
        share.changes(spec, before[spec], gold_share.read(spec)) for spec in GOLD_TABLES
    )


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Populate all six customer data stores, apply erasure requests, and return what remains."""
    warehouse = create_scratch_warehouse(spark, folder, DIM_CUSTOMER, FACT_ORDERS)
    feed, uploads, messages, json_records, requests = read_tables(
        spark,
        folder,
        CUSTOMERS.feed,
        CSV_FILES,
        CUSTOMER_UPDATES,
        JSON_RECORDS,
        ERASURE_REQUESTS,
    )
    customer_tables = {
        CUSTOMERS.raw: bronze.to_raw_records(feed, CUSTOMERS.source_file),
        CUSTOMERS.staging: silver.to_staging_rows(feed, CUSTOMERS),
        bronze.RAW_UPLOADS: bronze.to_raw_uploads(uploads),
        erasure.CUSTOMER_MESSAGES: messages,
        erasure.JSON_TEXTS: json_records,
    }
    _store_customer_copies(warehouse, customer_tables)
    erasure.erase_customers(warehouse, requests)

    def read_customer_records(spec: TableSpec) -> DataFrame:
        return warehouse.read(spec).filter(
            lower("source_file") == CUSTOMERS.source_file
        )

    customer_cols = ("customer_id", "name", "email", "city")
    extracted_cols = {
        name: variant_get("raw_data", f"$.{name}", "string") for name in customer_cols
    }
    fact_counts = (
        warehouse.read(FACT_ORDERS)
        .groupBy("customer_sk")
        .agg(count("*").alias("fact_rows"))
    )
    versions = (
        warehouse.read(DIM_CUSTOMER)
        .join(fact_counts, "customer_sk", "left")
        .fillna(0, "fact_rows")
    )
    stores = {
        "raw": (warehouse.read(CUSTOMERS.raw).withColumns(extracted_cols), "NULL"),
        "staged": (warehouse.read(CUSTOMERS.staging), "NULL"),
        "messages": (warehouse.read(erasure.CUSTOMER_MESSAGES), "update_id"),
        "uploads": (
            read_customer_records(bronze.RAW_UPLOADS).withColumns(extracted_cols),
            "file_id",
        ),
        "json": (read_customer_records(erasure.JSON_TEXTS), "record_id"),
        "dimension": (
            versions.withColumnRenamed("customer_name", "name"),
            "customer_sk",
        ),
    }
    records = union_by_name(
        df.drop("raw_data").selectExpr(
            "*", f"'{store}' AS store", f"bigint({key}) AS record_key"
        )
        for store, (df, key) in stores.items()
    )
    return records.select("store", "record_key", *customer_cols, "fact_rows")


def _store_customer_copies(
    warehouse: Warehouse, tables: Mapping[TableSpec, DataFrame]
) -> None:
    jobs = {
        spec: partial(warehouse.table(spec).replace, df, gather=False)
        for spec, df in tables.items()
    }
    run_concurrently(warehouse.spark, jobs)


def _read_and_stage(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    return silver.to_staging_rows(read_table(spark, folder, dataset.feed), dataset)


def _land_and_stage(
    spark: SparkSession, folder: str, dataset: Dataset, strict: bool
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, folder)
    bronze.land_feeds(warehouse, {dataset: read_table(spark, folder, dataset.feed)})
    silver.stage_raw(warehouse, [dataset], strict)
    return warehouse.read(dataset.staging)


def _load_star(
    warehouse: Warehouse,
    feeds: Mapping[Dataset, DataFrame],
    load_date: date,
    dimensions: Sequence[TableSpec] = gold.DIMENSIONS,
) -> dict[str, WriteResult]:
    silver.stage_feeds(warehouse, feeds)
    dimension_results = gold.load_dimensions(warehouse, load_date, dimensions)
    return {**dimension_results, FACT_ORDERS.name: gold.load_facts(warehouse)}


def _is_new_fact(warehouse: Warehouse) -> Column:
    """Return a predicate for facts inserted after this call, whose keys exceed the current max."""
    return col("order_sk") > warehouse.table(FACT_ORDERS).last_key()


def _with_merge_counts(
    warehouse: Warehouse, spec: TableSpec, key_mapping: DataFrame
) -> DataFrame:
    """Return a dimension with per-row counts of ``merged_rows`` and referencing ``fact_rows``."""
    key = spec.identity
    merged = key_mapping.selectExpr(f"survivor_sk AS {key}", "true AS is_merge")
    counts = (
        union_by_name([merged, warehouse.read(FACT_ORDERS).select(key)])
        .groupBy(key)
        .agg(
            expr("count(is_merge) AS merged_rows"),
            expr("count_if(is_merge IS NULL) AS fact_rows"),
        )
    )
    return (
        warehouse.read(spec)
        .join(counts, key, "left")
        .fillna(0, ["merged_rows", "fact_rows"])
    )


def _read_facts_with_natural_keys(warehouse: Warehouse) -> DataFrame:
    """Return all facts with their dimension attributes, null where a dimension row is missing."""
    customers = warehouse.read(DIM_CUSTOMER).selectExpr(
        "customer_sk", "customer_id", "email", "effective_start_date AS version_start"
    )
    return (
        warehouse.read(FACT_ORDERS)
        .join(warehouse.read(DIM_PRODUCT), "product_sk", "left")
        .join(customers, "customer_sk", "left")
        .join(warehouse.read(DIM_LOCATION), "location_sk", "left")
    )
