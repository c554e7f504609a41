"""Test physical plan properties that cannot be verified from query results on small inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from starloom.model import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_ORDERS,
    ORDERS,
)
from starloom.operators.joins import skew_safe_join
from starloom.operators.sequences import with_range_bucket
from starloom.plans import bronze, gold, silver
from starloom.quality import queries as quality
from starloom.quality.order_log import count_status_transitions
from starloom.reports import queries as reports
from starloom.reports import revenue
from starloom.sources.scratch import ScratchDir
from starloom.sources.snapshot import read_table, read_tables
from tests.support import settings

# Lower the thresholds so that Spark plans a few thousand rows as it would a terabyte-scale table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "50",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def category_totals(spark, folder):
    """Aggregate revenue by category, the only step of the ranking that scans the source tables."""
    return revenue.aggregate_by_category(
        *read_tables(spark, folder, FACT_ORDERS, DIM_PRODUCT)
    )


JOIN_QUERIES = (
    category_totals,
    reports.revenue_cube,
    reports.city_scorecard,
    reports.cohort_retention,
    reports.monthly_category_growth,
    reports.top_products_per_category,
    reports.fact_point_in_time,
    quality.fact_integrity,
    quality.amount_outliers,
    quality.order_change_kinds,
    quality.order_rule_violations,
    quality.revenue_reconciliation,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_splits_skewed_partition(spark, plan_of, how):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = spark.range(9_000).groupBy(expr("id % 3000 AS key")).count()
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = skew_safe_join(skewed_df, lookup_df, "key", how)
        assert len(joined_df.collect()) == skewed_df.join(lookup_df, "key", how).count()
        assert "skew=true" in plan_of(joined_df)

        aggregated_df = joined_df.groupBy("key").agg(F.max(struct("*")))
        aggregated_df.collect()
        assert "skew=true" in plan_of(aggregated_df)


@pytest.mark.parametrize("query", JOIN_QUERIES)
def test_join_queries_avoid_broadcasts_cartesian_products_and_python_udfs(
    spark, snapshots, plan_of, query
):
    with settings(spark, LARGE_TABLE_CONF):
        plan = plan_of(query(spark, snapshots["usual"]))
    assert not re.search("Broadcast|Cartesian|EvalPython", plan)


def test_exploded_signatures_are_never_broadcast(spark, snapshots, plan_of):
    plan = plan_of(quality.customer_near_duplicates(spark, snapshots["awkward"]))
    assert re.search(r"SortMergeJoin.*\nLeft keys \[1\]: \[signature", plan)


def test_near_duplicate_join_is_partitioned_by_spelling_and_tile(
    spark, snapshots, plan_of
):
    with settings(spark, LARGE_TABLE_CONF):
        plan = plan_of(quality.customer_near_duplicates(spark, snapshots["awkward"]))
    for side, tile_col in (("a", "tile"), ("b", "tile_b")):
        assert re.search(rf"hashpartitioning\(spelling_{side}#\d+L, {tile_col}#", plan)


def test_hot_key_with_identical_timestamps_is_split_across_range_buckets(spark):
    updates_df = spark.range(30_000, numPartitions=4).selectExpr(
        "id AS update_id",
        "timestamp_seconds(0) AS sent_at",
        "if(id % 3 = 0, 'hot', string(id)) AS order_id",
        "string(id div 30 % 2) AS status",
    )
    with settings(spark, LARGE_TABLE_CONF), ScratchDir(spark) as scratch:
        bucketed_df = with_range_bucket(
            updates_df, ["order_id", "sent_at", "update_id"], scratch
        )
        bucket_sizes = (
            bucketed_df.filter("order_id = 'hot'").groupBy("range").count().collect()
        )
        transition_count = (
            count_status_transitions(updates_df).agg(F.sum("change_count")).first()[0]
        )
    assert max(size for _, size in bucket_sizes) < 2_000 and transition_count == 999


def test_orders_are_resolved_with_one_scan_per_table_and_few_shuffles(
    spark, snapshots, plan_of
):
    specs = ORDERS.feed, CUSTOMERS.feed, DIM_CUSTOMER, DIM_PRODUCT, DIM_LOCATION
    with settings(spark, LARGE_TABLE_CONF):
        plan = plan_of(
            gold.resolve_orders(*read_tables(spark, snapshots["usual"], *specs))
        )
    assert plan.count(") Scan parquet") == 5 and plan.count(") Exchange") <= 9


def test_reports_prune_unused_columns(spark, snapshots, plan_of):
    plan = plan_of(category_totals(spark, snapshots["usual"]))
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<product_sk:bigint,total_amount:double>",
        "struct<product_sk:bigint,category:string>",
    }


def test_top_products_limit_is_applied_before_shuffle(spark, snapshots, plan_of):
    plan = plan_of(reports.top_products_per_category(spark, snapshots["usual"]))
    assert "row_number(), 10, Partial" in plan


def test_filters_are_pushed_down_to_table_scan(spark, snapshots, warehouse, plan_of):
    table = warehouse.table(DIM_CUSTOMER)
    table.replace(read_table(spark, snapshots["awkward"], DIM_CUSTOMER))
    assert "EqualTo(is_current,true)" in plan_of(table.read().filter("is_current"))


def test_reading_one_month_prunes_other_partitions(spark, snapshots, warehouse):
    table = warehouse.table(FACT_ORDERS)
    table.replace(read_table(spark, snapshots["awkward"], FACT_ORDERS))
    files = table.read(["202506"]).inputFiles()
    assert files and all("=202506/" in file for file in files)


def test_staging_pushes_field_extraction_into_scan(
    spark, snapshots, warehouse, plan_of
):
    bronze.land_feeds(
        warehouse, {ORDERS: read_table(spark, snapshots["awkward"], ORDERS.feed)}
    )
    plan = plan_of(silver.extract_text_fields(warehouse.read(ORDERS.raw), ORDERS))
    assert "ReadSchema: struct<raw_data:struct<" in plan
