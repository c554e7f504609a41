from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import (
    input_file_name,
    lit,
    raise_error,
    regexp_extract,
    upper,
)

from starloom.model import DIM_LOCATION, FACT_ORDERS, RUN_SUMMARY, TableSpec
from starloom.sources.scratch import ScratchDir
from starloom.sources.snapshot import read_table, create_scratch_warehouse
from starloom.sources.warehouse import PENDING_BYTES
from tests.support import (
    create_df,
    rows,
    settings,
    measure_shuffle_bytes,
    write_snapshot,
)

DAY_PARTITIONED_TABLE = TableSpec(
    "gold", "by_day", {"day": "int", "value": "string"}, partition="day"
)


def create_cities_df(spark, *names):
    return create_df(spark, "city string", [(name,) for name in names])


def test_unwritten_table_returns_empty_df_with_schema(warehouse):
    facts_df = warehouse.read_by_name("gold", "fact_orders")
    assert (
        facts_df.dtypes == list(FACT_ORDERS.columns.items()) and facts_df.count() == 0
    )


def test_missing_columns_use_default_values(spark, warehouse):
    warehouse.table(DIM_LOCATION).append(create_cities_df(spark, "Pune"))
    assert rows(warehouse.read(DIM_LOCATION)) == [(1, "Pune", None, "INDIA")]
    warehouse.table(RUN_SUMMARY).append(
        create_df(spark, "run_date date", [(date(2025, 7, 1),)])
    )
    assert warehouse.read(RUN_SUMMARY).first().created_at is not None


def test_surrogate_keys_are_unique_across_tasks_and_never_reused(spark, warehouse):
    table = warehouse.table(DIM_LOCATION)
    table.append(create_cities_df(spark, *map(str, range(100))).repartition(7))
    keys = [key for (key,) in rows(table.read().select("location_sk"))]
    assert len(set(keys)) == 100
    table.replace(create_cities_df(spark))
    warehouse.table(DIM_LOCATION).append(create_cities_df(spark, "Goa"))
    assert warehouse.read(DIM_LOCATION).first().location_sk > max(keys)


def test_surrogate_keys_grow_proportionally_to_row_count(spark, warehouse):
    table = warehouse.table(DIM_LOCATION)
    for _ in range(3):
        table.append(
            spark.range(4000, numPartitions=40).selectExpr("string(id) AS city")
        )
    assert table.read().select("location_sk").distinct().count() == 12_000
    assert table.last_key() <= 12_000 * max(
        2, spark.sparkContext.defaultParallelism / 40
    )


@pytest.mark.parametrize("pending_bytes", [0, PENDING_BYTES])
def test_replace_keys_gives_same_rows_with_eager_or_deferred_deletes(
    spark, warehouse, pending_bytes
):
    def load_batch(*records, deleted_keys=()):
        batch_df = create_df(
            spark, "order_id string, date_sk bigint, status string", records
        )
        keys_df = create_df(
            spark, "order_id string", [(item[0],) for item in (*records, *deleted_keys)]
        )
        table.replace_keys(keys_df, batch_df, pending_bytes)
        return read_order_statuses(warehouse)

    def read_order_statuses(source):
        return rows(source.read(FACT_ORDERS).select("order_id", "status"))

    table = warehouse.table(FACT_ORDERS)
    load_batch(
        ("a", 101, "1"),
        ("a", 201, "1"),
        ("b", 101, "1"),
        ("c", 301, "1"),
        (None, 101, "1"),
    )
    second_result = load_batch(("a", 301, "2"), (None, 101, "2"), deleted_keys="c")
    assert second_result == [(None, "1"), (None, "2"), ("a", "2"), ("b", "1")]
    third_result = load_batch(("a", 101, "3"), ("c", 101, "3"))
    assert third_result == [
        (None, "1"),
        (None, "2"),
        ("a", "3"),
        ("b", "1"),
        ("c", "3"),
    ]
    assert table.read().select("order_sk").distinct().count() == 5

    table.replace(table.read(["1"]), ["1"])
    assert (
        read_order_statuses(
            create_scratch_warehouse(spark, warehouse.folder, FACT_ORDERS)
        )
        == third_result
    )
    table.settle()
    assert (
        read_order_statuses(warehouse) == third_result
        and spark.read.parquet(*table.paths()).count() == 5
    )


def test_small_batch_does_not_read_or_rewrite_existing_facts(spark, warehouse):
    table = warehouse.table(FACT_ORDERS)
    table.append(
        spark.range(1000).selectExpr("string(id) AS order_id", "20250101 AS date_sk")
    )
    original_files = {
        file: file.read_bytes() for file in Path(table.home.path).rglob("*.parquet")
    }
    for file in original_files:
        file.write_bytes(b"unreadable for now")
    batch_df = create_df(spark, "order_id string, date_sk bigint", [("7", 20250102)])
    assert table.replace_keys(batch_df, batch_df).rows == 1
    for file, content in original_files.items():
        file.write_bytes(content)
    assert rows(table.read().groupBy("date_sk").count()) == [
        (20250101, 999),
        (20250102, 1),
    ]


def test_applying_pending_deletes_shuffles_only_candidate_rows(spark, warehouse):
    table = warehouse.table(FACT_ORDERS)
    facts_df = spark.range(20_000).selectExpr(
        "sha2(string(id), 512) AS order_id",
        "101 + id % 2 * 100 AS date_sk",
        "id AS quantity",
    )
    table.append(facts_df)
    updates_df = facts_df.filter("quantity % 1000 = 0")
    table.replace_keys(updates_df, updates_df.withColumn("date_sk", lit(202)))
    rows_before = rows(table.read())
    unaffected_paths = table.paths(["2"])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert measure_shuffle_bytes(spark, table.settle) < 100_000
    assert rows(table.read()) == rows_before and len(rows_before) == 20_000
    assert table.paths(["2"]) == unaffected_paths


def test_random_ids_are_compressed_on_disk(spark, warehouse):
    table = warehouse.table(DAY_PARTITIONED_TABLE)
    table.append(
        spark.range(20_000).selectExpr("1 AS day", "sha2(string(id), 512) AS value")
    )
    assert table.home.size() < 0.6 * 20_000 * 128


def test_task_retry_does_not_duplicate_rows_keys_or_counts(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.partitionId() % 2 and not task_context.attemptNumber():
            raise ConnectionError("executor lost")

    table = warehouse.table(DIM_LOCATION)
    flaky_df = (
        create_cities_df(spark, *map(str, range(100)))
        .repartition(4)
        .mapInArrow(fail_first_attempt, "city string")
    )
    assert table.append(flaky_df).rows == 100
    keys = [key for (key,) in rows(table.read().select("location_sk"))]
    assert len(set(keys)) == len(keys) == 100 and table.last_key() == max(keys)


def test_append_raises_if_surrogate_keys_could_overflow(spark, warehouse):
    table = warehouse.table(DIM_LOCATION)
    table.append(create_df(spark, "location_sk bigint", [(2**63 - 2,)]))
    with pytest.raises(OverflowError):
        table.append(create_cities_df(spark, "Goa", "Pune"))


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(DAY_PARTITIONED_TABLE)
    table.replace(create_df(spark, DAY_PARTITIONED_TABLE, [(1, "old")]))
    with pytest.raises(Exception, match="broken"):
        table.replace(table.read().withColumn("value", raise_error("broken")))
    assert rows(warehouse.read(DAY_PARTITIONED_TABLE)) == [(1, "old")]


def test_job_can_overwrite_its_source_table(spark, warehouse):
    table = warehouse.table(DAY_PARTITIONED_TABLE)
    table.replace(create_df(spark, DAY_PARTITIONED_TABLE, [(1, "a")]))
    original_df = table.read()
    table.replace(original_df.withColumn("value", upper("value")))
    assert (rows(original_df), rows(table.read())) == ([(1, "a")], [(1, "A")])


def test_partition_overwrite_drops_empty_partitions_and_preserves_others(
    spark, warehouse
):
    table = warehouse.table(DAY_PARTITIONED_TABLE)
    table.replace(
        create_df(
            spark, DAY_PARTITIONED_TABLE, [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
        )
    )
    unaffected_paths = table.paths(["4"])
    table.replace(
        create_df(spark, DAY_PARTITIONED_TABLE, [(2, "B"), (3, "more")]), ["1", "2"]
    )
    assert rows(table.read()) == [(2, "B"), (3, "c"), (3, "more"), (4, "d")]
    assert table.paths(["4"]) == unaffected_paths and table.partitions() == {
        "2",
        "3",
        "4",
    }


def test_writes_are_idempotent_per_load(spark, warehouse):
    for position in (1, 1, 2):
        warehouse.during("job", position).table(DAY_PARTITIONED_TABLE).append(
            create_df(spark, DAY_PARTITIONED_TABLE, [(1, "a")])
        )
    assert warehouse.read(DAY_PARTITIONED_TABLE).count() == 2


def test_retried_load_can_read_pre_load_version(spark, warehouse):
    warehouse.table(DAY_PARTITIONED_TABLE).append(
        create_df(spark, DAY_PARTITIONED_TABLE, [(1, "before")])
    )
    warehouse.during("job", 1).table(DAY_PARTITIONED_TABLE).replace(
        create_df(spark, DAY_PARTITIONED_TABLE, [(1, "after")])
    )
    assert rows(
        warehouse.during("job", 1).table(DAY_PARTITIONED_TABLE).before_load().read()
    ) == [(1, "before")]
    assert rows(
        warehouse.during("job", 2).table(DAY_PARTITIONED_TABLE).before_load().read()
    ) == [(1, "after")]


def test_stale_writer_fails_instead_of_overwriting_commit(spark, warehouse):
    first_writer = warehouse.table(DAY_PARTITIONED_TABLE)
    stale_writer = warehouse.table(DAY_PARTITIONED_TABLE)
    first_writer.append(create_df(spark, DAY_PARTITIONED_TABLE, [(1, "first")]))
    with pytest.raises(FileExistsError):
        stale_writer.append(create_df(spark, DAY_PARTITIONED_TABLE, [(1, "second")]))
    assert rows(warehouse.read(DAY_PARTITIONED_TABLE)) == [(1, "first")]


def test_compaction_merges_directories_and_preserves_rows(spark, warehouse):
    table = warehouse.table(DIM_LOCATION)
    for name in "abc":
        table.append(create_cities_df(spark, name))
    rows_before = rows(table.read())
    table.compact()
    assert len(table.paths()) == 1 and rows(table.read()) == rows_before


def test_scratch_warehouse_continues_key_sequence_without_modifying_snapshot(
    spark, tmp_path
):
    snapshot_dir = write_snapshot(
        tmp_path, dim_location=[(2**40, "Pune", None, "INDIA")]
    )
    original_files = {path: path.read_bytes() for path in tmp_path.iterdir()}
    scratch_warehouse = create_scratch_warehouse(spark, snapshot_dir, DIM_LOCATION)
    scratch_warehouse.table(DIM_LOCATION).append(create_cities_df(spark, "Goa"))
    locations_df = scratch_warehouse.read(DIM_LOCATION).select("location_sk", "city")
    assert rows(locations_df) == [(2**40, "Pune"), (2**40 + 1, "Goa")]
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == original_files


def test_warehouse_can_be_read_as_snapshot(spark, warehouse):
    warehouse.table(DIM_LOCATION).append(create_cities_df(spark, "Pune"))
    assert read_table(spark, warehouse.folder, DIM_LOCATION).count() == 1
    with pytest.raises(FileNotFoundError, match="fact_orders"):
        read_table(spark, warehouse.folder, FACT_ORDERS)


def test_scratch_dir_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert ScratchDir(spark).path.startswith(checkpoint_dir)


def test_scratch_dir_deletes_materialized_data_on_exit(spark):
    with ScratchDir(spark) as scratch:
        materialized_df = scratch.hold(create_cities_df(spark, "Pune"))
        (file,) = [
            Path(uri.removeprefix("file://")) for uri in materialized_df.inputFiles()
        ]
        assert rows(materialized_df) == [("Pune",)] and file.exists()
    assert not file.parent.exists()


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    month_expr = "if(id % 2 = 0, 12, id % 11 + 1)"
    facts_df = spark.range(80_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS order_id", f"20250001 + 100 * {month_expr} AS date_sk"
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    }
    with settings(spark, small_partition_conf):
        warehouse.table(FACT_ORDERS).append(facts_df)
    stored_df = warehouse.read(FACT_ORDERS)
    rows_per_task_df = stored_df.groupBy(
        regexp_extract(input_file_name(), r"part-(\d+)", 1)
    ).count()
    assert max(count for _, count in rows(rows_per_task_df)) <= 20_000
    assert stored_df.select("order_sk").distinct().count() == 80_000
