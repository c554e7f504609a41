"""Test ingestion and type casting of individual values. All malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, parse_json

from starloom.functions.casts import try_parse
from starloom.functions.money import to_paise, to_rupees
from starloom.functions.variants import scalar_to_string
from starloom.model import CUSTOMERS, JSON_RECORDS, ORDERS, PRODUCTS
from starloom.plans import bronze, silver
from tests.support import create_df, rows

PARSING_CASES = {
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "2025-02-29": None,
        "2025-3-7": None,
        "2025": None,
    },
    "int": {
        "007": 7,
        "-0": 0,
        "1234567890": None,
        "+1": None,
        " 3": None,
        "3\n": None,
        "": None,
    },
    "double": {
        "12.50": 12.5,
        "-3": -3.0,
        "1e3": None,
        "NaN": None,
        "1,299.00": None,
        "1d": None,
    },
}


def json_records(spark, *payloads, source_file="orders.csv"):
    return create_df(
        spark,
        JSON_RECORDS,
        [(n, None, source_file, payload) for n, payload in enumerate(payloads)],
    )


@pytest.mark.parametrize("kind", PARSING_CASES)
def test_try_parse_accepts_only_well_formed_strings(spark, kind):
    input_df = create_df(
        spark, "text string", [(text,) for text in PARSING_CASES[kind]]
    )
    assert (
        dict(rows(input_df.withColumn("value", try_parse(col("text"), kind))))
        == PARSING_CASES[kind]
    )


def test_json_numbers_convert_to_plain_decimal_strings(spark):
    expected = {
        "7": "7",
        "2.0": "2.0",
        "-1.25": "-1.25",
        "1e3": "1000.0",
        "1.5E-7": "0.00000015",
    }
    expected |= {
        "2e0": "2.0",
        "2.00": "2.0",
        "12.50": "12.5",
        "1.25e1": "12.5",
        "100.0": "100.0",
    }
    expected |= {
        "1" * 30: "1" * 30,
        '" x"': " x",
        "true": None,
        "[1]": None,
        "null": None,
    }
    input_df = create_df(spark, "json string", [(text,) for text in expected])
    assert (
        dict(rows(input_df.withColumn("text", scalar_to_string(parse_json("json")))))
        == expected
    )


def test_money_sums_are_exact_and_rounded_only_after_aggregation(spark):
    def sum_amounts(df):
        return df.agg(to_rupees(F.sum(to_paise("amount")))).first()[0]

    assert (
        sum_amounts(spark.range(3_000_000).selectExpr("12345678.07D AS amount"))
        == 37037034210000.0
    )
    assert (
        sum_amounts(create_df(spark, "amount double", [(0.004,), (0.004,), (None,)]))
        == 0.01
    )
    precision_loss_rows = [(1e15,), (0.01,), (-1e15,), (0.01,)]
    assert (
        sum_amounts(create_df(spark, "amount double", precision_loss_rows).coalesce(1))
        == 0.02
    )


@pytest.mark.parametrize(
    ("dataset", "field"),
    [(CUSTOMERS, "signup_date"), (PRODUCTS, "price"), (ORDERS, "quantity")],
)
def test_strict_staging_fails_on_invalid_value_and_preserves_existing_table(
    spark, warehouse, dataset, field
):
    def stage(record):
        bronze.land_feeds(
            warehouse, {dataset: create_df(spark, dataset.feed, [record])}
        )
        silver.stage_raw(warehouse, [dataset], strict=True)

    stage({dataset.key: "old"})
    with pytest.raises(Exception, match=f"unreadable {field}: 'soon'"):
        stage({dataset.key: "new", field: "soon"})
    assert rows(warehouse.read(dataset.staging).select(dataset.key)) == [("old",)]


def test_json_with_trailing_content_is_malformed(spark):
    payloads = [
        '{"a": 1}',
        '{"a": 1} x',
        '{"a": 1}{"b": 2}',
        '{"a": 1}]',
        '{"a": 1}, 2',
        '{"a": [1',
    ]
    outcomes_df = bronze.classify_json(json_records(spark, *payloads)).select(
        "record_id", "outcome"
    )
    assert [outcome for _, outcome in rows(outcomes_df)] == ["landed"] + [
        "malformed"
    ] * 5


def test_unpaired_surrogates_are_quarantined_without_failing_load(spark, warehouse):
    invalid_payloads = [
        r'{"\ud800":1,"\ud801":2}',
        r'{"status":"\uDC00"}',
        r'{"a":["\ud83d\\ude00"]}',
    ]
    valid_payloads = [r'{"status":"\ud83d\uDE00"}', r'{"status":"\\ud800"}']
    bronze.land_json(warehouse, json_records(spark, *invalid_payloads, *valid_payloads))
    assert silver.stage_json(warehouse)["unusable"] == len(invalid_payloads)
    assert rows(warehouse.read(ORDERS.staging).select("status")) == [
        ("\\ud800",),
        ("😀",),
    ]


def test_quarantine_preserves_raw_json_and_is_overwritten_on_each_load(
    spark, warehouse
):
    bronze.land_json(warehouse, json_records(spark, "{}", "{oops"))
    quarantined_df = warehouse.read(bronze.UNPARSED_RECORDS).select(
        "raw_json", "outcome"
    )
    assert rows(quarantined_df) == [("{oops", "malformed")]
    bronze.land_json(warehouse, json_records(spark, "{}"))
    assert warehouse.read(bronze.UNPARSED_RECORDS).count() == 0
    assert warehouse.read(bronze.RAW_RECORDS).count() == 1


def test_json_keys_are_case_sensitive_in_raw_table(spark, warehouse):
    payloads = ['{"status": "lower", "STATUS": "upper", "": 1, "quantity": 2.0}'] * 20
    bronze.land_json(warehouse, json_records(spark, *payloads))
    silver.stage_json(warehouse)
    assert rows(warehouse.read(ORDERS.staging).select("status", "quantity")) == [
        ("lower", None)
    ]


def test_unusable_records_are_counted(spark, warehouse):
    unknown_source_df = json_records(spark, "{}", source_file="x")
    records_df = json_records(spark, "{}", "[]", None).union(unknown_source_df)
    bronze.land_json(warehouse, records_df)
    counts = silver.stage_json(warehouse)
    assert counts == {
        "stg_customers": 0,
        "stg_products": 0,
        "stg_orders": 1,
        "unusable": 3,
    }


def test_extracts_arbitrary_json_paths_in_lenient_and_strict_modes(spark):
    fields = [
        silver.Field("first", "$.sizes[0]", "int"),
        silver.Field("ok", "$.a.b", "boolean"),
    ]
    payloads = [
        '{"sizes": ["4"], "a": {"b": true}}',
        '{"sizes": [1.5], "a": {"b": "true"}}',
        '{"a": 1}',
    ]
    raw_df = bronze.filter_json_objects(json_records(spark, *payloads)).select(
        "record_id", "raw_data"
    )
    assert rows(silver.extract_typed(raw_df, fields)) == [
        (0, 4, True, 0),
        (1, None, None, 2),
        (2, None, None, 0),
    ]
    assert (
        len(
            rows(
                silver.extract_typed(
                    raw_df.filter("record_id <> 1"), fields, strict=True
                )
            )
        )
        == 2
    )
    with pytest.raises(Exception, match="unreadable first: '1.5'"):
        silver.extract_typed(raw_df, fields, strict=True).collect()
