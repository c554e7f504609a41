"""Compare every query expressible in SQL with its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from starloom.model import DIM_CUSTOMER, DIM_LOCATION, DIM_PRODUCT, FACT_ORDERS
from starloom.plans import queries as plans
from starloom.plans import sql as plans_sql
from starloom.quality import queries as quality
from starloom.quality import sql as quality_sql
from starloom.reports import queries as reports
from starloom.reports import sql as reports_sql
from starloom.streaming import queries as streaming
from starloom.streaming import sql as streaming_sql
from tests.support import (
    assert_rows_equal,
    to_records,
    run_sql,
    read_records,
    check_and_mask_new_keys,
)

EXACT_MATCH_CASES = {
    plans.daily_run_restart: plans_sql.TABLE_SIZES_AFTER_CSV_LOAD,
    plans.extract_csv_files: plans_sql.CSV_COLUMN_SIZES,
    plans.bronze_load: plans_sql.LANDED_CSV_FIELDS,
    plans.json_landing: plans_sql.JSON_OUTCOMES,
    plans.silver_customers: plans_sql.STAGED_CUSTOMERS,
    plans.silver_products: plans_sql.STAGED_PRODUCTS,
    plans.silver_orders: plans_sql.STAGED_ORDERS,
    plans.silver_from_json: plans_sql.STAGED_JSON,
    plans.typed_field_extract: plans_sql.ORDER_DETAILS,
    plans.orders_dedup_by_key: plans_sql.DEDUPLICATED_ORDERS,
    plans.dim_date_insert: plans_sql.EXTENDED_CALENDAR,
    plans.gold_load: plans_sql.STAR_CHANGES,
    plans.surrogate_keys_dense: plans_sql.DENSE_ORDER_KEYS,
    plans.fact_month_rewrite: plans_sql.CORRECTED_MONTHS,
    plans.revenue_aggregate_refresh: plans_sql.REFRESHED_DAILY_TOTALS,
    plans.scd2_timeline_repair: plans_sql.REPAIRED_HISTORY,
    plans.dim_product_merge_keys: plans_sql.DEDUPLICATED_DIM_PRODUCT,
    plans.city_spelling_merge: plans_sql.MERGED_CITIES,
    plans.fact_repeat_removal: plans_sql.FACT_DEDUP_TOTALS,
    plans.dim_date_fill: plans_sql.FILLED_CALENDAR,
    plans.fact_reject_recovery: plans_sql.RECOVERED_FACTS,
    plans.gold_share_export: plans_sql.MASKED_CUSTOMERS,
    quality.delivery_completeness: quality_sql.DELIVERY_COMPLETENESS,
    quality.source_key_uniqueness: quality_sql.KEY_VIOLATIONS,
    quality.silver_cast_rejects: quality_sql.UNPARSEABLE_VALUES,
    quality.feed_column_profile: quality_sql.COLUMN_PROFILE,
    quality.order_rule_violations: quality_sql.RULE_VIOLATIONS,
    quality.customer_rule_violations: quality_sql.CUSTOMER_VIOLATIONS,
    quality.product_rule_violations: quality_sql.PRODUCT_VIOLATIONS,
    quality.bronze_schema_drift: quality_sql.SCHEMA_DRIFT,
    quality.customer_change_kinds: quality_sql.CUSTOMER_CHANGES,
    quality.product_change_kinds: quality_sql.PRODUCT_CHANGES,
    quality.order_change_kinds: quality_sql.ORDER_CHANGES,
    quality.order_mix_drift: quality_sql.ORDER_DISTRIBUTION_DRIFT,
    quality.category_restatement: quality_sql.CATEGORY_CHANGES,
    quality.fact_rejects: quality_sql.REJECTED_ORDERS,
    quality.layer_count_check: quality_sql.LAYER_COUNTS,
    quality.revenue_reconciliation: quality_sql.RECONCILIATION,
    quality.scd2_integrity: quality_sql.HISTORY_VIOLATIONS,
    quality.fact_integrity: quality_sql.FACT_VIOLATIONS,
    quality.amount_outliers: quality_sql.PRICE_OUTLIERS,
    quality.order_lifecycle: quality_sql.ORDER_LIFECYCLES,
    quality.order_status_transitions: quality_sql.STATUS_TRANSITIONS,
    quality.order_log_lateness: quality_sql.LOG_LATENESS,
    quality.customer_near_duplicates: quality_sql.NEAR_DUPLICATES,
    quality.customer_identity_groups: quality_sql.IDENTITY_GROUPS,
    reports.star_join: reports_sql.WIDE_ORDERS,
    reports.status_breakdown: reports_sql.STATUS_RANKING,
    reports.category_revenue: reports_sql.CATEGORY_RANKING,
    reports.revenue_cube: reports_sql.REVENUE_CUBE,
    reports.daily_revenue_trend: reports_sql.DAILY_SERIES,
    reports.daily_revenue_alerts: reports_sql.REVENUE_ANOMALIES,
    reports.monthly_category_growth: reports_sql.CATEGORY_GROWTH,
    reports.city_scorecard: reports_sql.CITY_SCORECARD,
    reports.top_products_per_category: reports_sql.BEST_SELLERS,
    reports.product_abc_classes: reports_sql.ABC_CLASSES,
    reports.product_pair_affinity: reports_sql.PAIR_AFFINITY,
    reports.customer_value: reports_sql.CUSTOMER_SCORES,
    reports.cohort_retention: reports_sql.COHORT_RETENTION,
    reports.customers_as_of: reports_sql.CUSTOMERS_AT_QUARTER_ENDS,
    reports.customer_city_moves: reports_sql.CITY_MOVES,
    reports.fact_point_in_time: reports_sql.FACTS_WITH_VALID_VERSION,
    streaming.stream_bronze_ingest: streaming_sql.LANDINGS_PER_DAY,
    streaming.stream_silver_orders: plans_sql.STAGED_ORDERS,
    streaming.stream_status_breakdown: streaming_sql.STATUS_TOTALS,
    streaming.stream_hourly_activity: streaming_sql.HOURLY_ACTIVITY,
    streaming.stream_orders_await_customer: streaming_sql.AWAITING_ORDERS,
    streaming.stream_overdue_orders: streaming_sql.OVERDUE_ORDERS,
}
NEW_KEY_CASES = {
    plans.dim_product_upsert: (plans_sql.MERGED_PRODUCTS, DIM_PRODUCT),
    plans.dim_customer_scd2: (plans_sql.VERSIONED_CUSTOMERS, DIM_CUSTOMER),
    plans.dim_customer_scd2_null_safe: (
        plans_sql.NULL_SAFE_VERSIONED_CUSTOMERS,
        DIM_CUSTOMER,
    ),
    plans.dim_location_insert: (plans_sql.EXTENDED_LOCATIONS, DIM_LOCATION),
    plans.fact_orders_load: (plans_sql.LOADED_FACTS, FACT_ORDERS),
    streaming.stream_fact_upsert: (streaming_sql.UPSERTED_FACTS, FACT_ORDERS),
}
WRITE_TIME_CASES = {
    plans.daily_run: plans_sql.KPIS_AFTER_CSV_LOAD,
    plans.daily_summary_report: plans_sql.STORED_KPIS,
    plans.summary_replace_run_date: plans_sql.RESTATED_KPIS,
}


@pytest.fixture(scope="module")
def results(request, spark, snapshots):
    """Run the selected tests' queries concurrently, since a single query leaves cores idle."""

    def run_query(query, snapshot):
        return query(spark, snapshots[snapshot]).toArrow()

    selected_tests = [
        test for test in request.session.items if test.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        test.name: pool.submit(run_query, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, results, query) -> pa.Table:
    return results.pop(request.node.name).result()


def column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


@pytest.mark.parametrize("query", EXACT_MATCH_CASES)
def test_schema_and_rows_match_sql(snapshot, query, result):
    expected = run_sql(snapshot, EXACT_MATCH_CASES[query])
    assert column_types(result) == column_types(expected)
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("query", NEW_KEY_CASES)
def test_rows_match_sql_ignoring_new_surrogate_keys(snapshot, query, result):
    sql, spec = NEW_KEY_CASES[query]
    existing_keys = [row[spec.identity] for row in read_records(snapshot, spec.name)]
    assert_rows_equal(
        check_and_mask_new_keys(to_records(result), spec.identity, existing_keys),
        run_sql(snapshot, sql),
    )


@pytest.mark.parametrize("query", WRITE_TIME_CASES)
def test_rows_match_sql_ignoring_created_at(snapshot, query, result):
    actual = to_records(result)
    assert all(row.pop("created_at") for row in actual)
    assert_rows_equal(actual, run_sql(snapshot, WRITE_TIME_CASES[query]))


@pytest.mark.parametrize("query", [plans.first_run])
def test_initial_fact_load_matches_sql(snapshot, result):
    actual = check_and_mask_new_keys(to_records(result), "order_sk", [])
    assert_rows_equal(actual, run_sql(snapshot, plans_sql.INITIAL_FACTS))


@pytest.mark.parametrize("query", [plans.inferred_dimension_rows])
def test_inferred_dimension_rows_match_sql(snapshot, result):
    inferred_rows, actual = to_records(result), []
    for dimension in ("customer", "product"):
        existing_keys = [
            row[f"{dimension}_sk"] for row in read_records(snapshot, f"dim_{dimension}")
        ]
        inserted_rows = [row for row in inferred_rows if row["dimension"] == dimension]
        actual += check_and_mask_new_keys(inserted_rows, "surrogate_key", existing_keys)
    assert_rows_equal(actual, run_sql(snapshot, plans_sql.PLACEHOLDERS))
