"""Erase customer PII from every layer on request. Fact rows are retained."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    lit,
    regexp_extract_all,
    to_json,
    when,
)

from starloom.functions.text import is_non_empty
from starloom.model import (
    CUSTOMER_BASELINE,
    CUSTOMER_UPDATES,
    CUSTOMERS,
    DIM_CUSTOMER,
    JSON_RECORDS,
    TableSpec,
)
from starloom.plans.backfill import backlog_table
from starloom.plans.bronze import RAW_RECORDS, RAW_UPLOADS, UNPARSED_RECORDS
from starloom.plans.gold import QUARANTINED_CUSTOMERS
from starloom.plans.reclaim import ReclaimResult, reclaim_storage
from starloom.quality.deliveries import UNPARSEABLE_ROWS
from starloom.session import run_concurrently
from starloom.sources.scratch import ScratchDir
from starloom.sources.warehouse import Warehouse

# Bronze copies of the customer update log and the JSON record log.
CUSTOMER_MESSAGES = replace(CUSTOMER_UPDATES, layer="bronze", name="customer_messages")
JSON_TEXTS = replace(JSON_RECORDS, layer="bronze", name="json_texts")

ERASED_COLUMNS = ("customer_name", "email", "city")
# Matches a customer id in possibly malformed JSON. The lookahead allows overlapping matches.
CUSTOMER_ID_PATTERN = r'(?i)"customer_id(?="[\s:\[]*+"([^"]*+)")'
_IS_CUSTOMER_FILE = f"lower(source_file) = '{CUSTOMERS.source_file}'"


def erase_customers(warehouse: Warehouse, requests: DataFrame) -> ReclaimResult:
    """Erase each ``customer_id`` in ``requests``, then reclaim the files that held their records.

    Their dimension versions are retained with name, email and city set to null; all their other
    records are deleted. Each table is updated atomically, and erasure is idempotent. The result
    lists unused folders from earlier runs, which may still contain their records and which this
    run will not remove.
    """
    erasers = {
        CUSTOMERS.raw: partial(_drop_erased_records, "raw_data:customer_id::string"),
        RAW_UPLOADS: partial(
            _drop_erased_records, _if_customer_file("raw_data:customer_id::string")
        ),
        UNPARSEABLE_ROWS: partial(
            _drop_erased_records, _if_customer_file("record.customer_id")
        ),
        **dict.fromkeys(
            (
                CUSTOMERS.staging,
                CUSTOMER_MESSAGES,
                QUARANTINED_CUSTOMERS,
                backlog_table(CUSTOMERS),
            ),
            partial(_drop_erased_records, "customer_id"),
        ),
        **dict.fromkeys(
            (JSON_TEXTS, UNPARSED_RECORDS),
            partial(_drop_erased_mentions, col("raw_json")),
        ),
        RAW_RECORDS: partial(_drop_erased_mentions, to_json("raw_data")),
        **dict.fromkeys((DIM_CUSTOMER, CUSTOMER_BASELINE), _nullify_pii),
    }

    def erase_from_table(spec: TableSpec, erased_ids: DataFrame) -> None:
        table = warehouse.table(spec)
        if table.version:
            table.replace(erasers[spec](table.read(), erased_ids))

    with ScratchDir(warehouse.spark) as scratch:
        requested_ids = requests.filter(is_non_empty("customer_id")).selectExpr(
            "customer_id AS erased_id"
        )
        erased_ids = scratch.hold(requested_ids.distinct())
        run_concurrently(
            warehouse.spark,
            {spec: partial(erase_from_table, spec, erased_ids) for spec in erasers},
        )
    return reclaim_storage(warehouse)


def _if_customer_file(customer_id_expr: str) -> str:
    return f"if({_IS_CUSTOMER_FILE}, {customer_id_expr}, NULL)"


def _drop_erased_records(
    customer_id_expr: str, records: DataFrame, erased_ids: DataFrame
) -> DataFrame:
    return records.join(
        erased_ids, expr(customer_id_expr) == col("erased_id"), "left_anti"
    )


def _drop_erased_mentions(
    text: Column, records: DataFrame, erased_ids: DataFrame
) -> DataFrame:
    extracted_id = explode(regexp_extract_all(text, lit(CUSTOMER_ID_PATTERN), 1)).alias(
        "erased_id"
    )
    mentions = records.filter(_IS_CUSTOMER_FILE).select("record_id", extracted_id)
    return records.join(
        mentions.join(erased_ids, "erased_id"), "record_id", "left_anti"
    )


def _nullify_pii(versions: DataFrame, erased_ids: DataFrame) -> DataFrame:
    joined = versions.join(erased_ids, col("customer_id") == col("erased_id"), "left")
    keep_pii = isnull("erased_id")
    return joined.withColumns(
        {name: when(keep_pii, col(name)) for name in ERASED_COLUMNS}
    )
