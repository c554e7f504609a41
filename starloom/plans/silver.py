"""Silver: turn raw records into typed staging tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnull,
    lit,
    struct,
    variant_get,
)

from starloom.functions.casts import require_parsed, try_parse
from starloom.functions.text import is_non_empty
from starloom.functions.variants import scalar_to_string, try_cast_variant
from starloom.model import DATASETS, Dataset
from starloom.operators.dedup import distinct_rows
from starloom.plans.bronze import RAW_RECORDS, UNPARSED_RECORDS
from starloom.session import run_concurrently
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Field(NamedTuple):
    """A column to extract from raw records: name, path (e.g. ``$.shipping.floor``) and type."""

    name: str
    path: str
    kind: str


def cast_fields(
    records: DataFrame, dataset: Dataset, strict: bool = False
) -> DataFrame:
    """Cast string columns to the dataset's schema.

    Unparseable values become null, or fail the job if ``strict``.
    """
    casts = {}
    for name, data_type in dataset.fields.items():
        if data_type != "string":
            parsed = try_parse(col(name), data_type)
            casts[name] = require_parsed(parsed, col(name), name) if strict else parsed
    return records.select(*dataset.fields).withColumns(casts)


def to_staging_rows(
    records: DataFrame, dataset: Dataset, strict: bool = False
) -> DataFrame:
    """Convert a DataFrame of string columns to typed staging rows.

    Customers without a key are dropped, and orders are deduplicated after casting. Nothing else is
    filtered, trimmed or merged.
    """
    typed = _cast_and_drop_missing_keys(records, dataset, strict)
    return typed.distinct() if dataset.drops_repeats else typed


def extract_text_fields(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Extract ``source_file`` and the dataset's fields from string-only raw records."""
    fields = (
        variant_get("raw_data", f"$.{name}", "string").alias(name)
        for name in dataset.fields
    )
    return raw.select("source_file", *fields)


def stage_feeds(
    warehouse: Warehouse, feeds: Mapping[Dataset, DataFrame], strict: bool = False
) -> dict[str, int]:
    """Overwrite staging tables from string-typed feeds. A table whose load fails is unchanged."""

    def stage_dataset(dataset: Dataset) -> int:
        typed = _cast_and_drop_missing_keys(feeds[dataset], dataset, strict)
        rows = distinct_rows(typed) if dataset.drops_repeats else typed
        return warehouse.table(dataset.staging).replace(rows).rows

    jobs = {dataset.staging.name: partial(stage_dataset, dataset) for dataset in feeds}
    return run_concurrently(warehouse.spark, jobs)


def stage_raw(
    warehouse: Warehouse, datasets: Iterable[Dataset] = DATASETS, strict: bool = False
) -> dict[str, int]:
    """Overwrite staging tables from the raw tables of a delivery."""
    feeds = {
        dataset: extract_text_fields(warehouse.read(dataset.raw), dataset)
        for dataset in datasets
    }
    return stage_feeds(warehouse, feeds, strict)


def stage_json(warehouse: Warehouse, strict: bool = False) -> dict[str, int]:
    """Overwrite the staging tables from landed JSON records, and count the ``unusable`` ones.

    JSON strings and numbers are read as strings; missing keys and all other values become null.
    A record is unusable if it is quarantined or comes from an unknown source file.
    """
    raw = warehouse.read(RAW_RECORDS)

    def extract_feed(dataset: Dataset) -> DataFrame:
        variants = _extract_variants({name: f"$.{name}" for name in dataset.fields})
        records = raw.filter(col("source_file") == dataset.source_file)
        return records.select(inline(array(variants))).select(
            *(scalar_to_string(col(name)).alias(name) for name in dataset.fields)
        )

    def count_unusable() -> int:
        unknown = raw.filter(
            ~col("source_file").isin([dataset.source_file for dataset in DATASETS])
        )
        unparsed = warehouse.read(UNPARSED_RECORDS)
        return unknown.select("record_id").union(unparsed.select("record_id")).count()

    def stage_datasets() -> dict[str, int]:
        return stage_feeds(
            warehouse, {dataset: extract_feed(dataset) for dataset in DATASETS}, strict
        )

    results = run_concurrently(
        warehouse.spark, {"staged": stage_datasets, "unusable": count_unusable}
    )
    log.info("%d records were unusable", results["unusable"])
    return {**results["staged"], "unusable": results["unusable"]}


def extract_typed(
    raw: DataFrame, fields: Sequence[Field], strict: bool = False
) -> DataFrame:
    """Replace ``raw_data`` with typed columns and ``bad_fields``, the number of failed casts.

    A missing path or JSON null is not a failed cast. If ``strict``, any failed cast fails the job.
    """
    variants = _extract_variants({field.name: field.path for field in fields})
    passthrough_columns = [name for name in raw.columns if name != "raw_data"]
    typed_columns, bad_field_count = [], lit(0)
    for name, _, data_type in fields:
        value = col("found")[name]
        text = value.try_cast("string")
        parsed = try_cast_variant(value, data_type)
        typed_columns.append(
            (require_parsed(parsed, text, name) if strict else parsed).alias(name)
        )
        bad_field_count += (isnull(name) & text.isNotNull()).cast("int")
    return (
        raw.select(*passthrough_columns, explode(array(variants)).alias("found"))
        .select("*", *typed_columns)
        .withColumn("bad_fields", bad_field_count)
        .drop("found")
    )


def _cast_and_drop_missing_keys(
    records: DataFrame, dataset: Dataset, strict: bool
) -> DataFrame:
    """Drop records that lack a required key and cast the rest."""
    if dataset.requires_key:
        records = records.filter(is_non_empty(dataset.key))
    return cast_fields(records, dataset, strict)


def _extract_variants(paths: Mapping[str, str]) -> Column:
    """Build a struct with the variant at each named path of ``raw_data``."""
    values = (
        variant_get("raw_data", path, "variant").alias(name)
        for name, path in paths.items()
    )
    return struct(*values)
