"""Data quality checks that run on a delivery before it is loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    posexplode_outer,
    sha2,
    when,
)

from starloom.functions.casts import try_parse
from starloom.functions.text import is_non_empty
from starloom.functions.variants import json_type
from starloom.model import DATASETS, Dataset, TableSpec
from starloom.operators.joins import skew_safe_join, union_by_name
from starloom.sources.scratch import materialize

UNPARSEABLE_ROWS = TableSpec(
    "quarantine",
    "unreadable_rows",
    {
        "source_file": "string",
        "record": "map<string, string>",
        "failing_columns": "array<string>",
    },
)


class NaturalKeyError(ValueError):
    """A delivery has missing or duplicate natural keys."""


def check_completeness(files: DataFrame) -> DataFrame:
    """Report each delivery's usable files per dataset, duplicate files and first missing file."""
    aliases = {
        dataset.source_file: f"{dataset.name[:-1]}_files" for dataset in DATASETS
    }
    is_usable = is_non_empty("content") & col("source_file").isin(*aliases)
    # Files are compared by digest, so their content is never shuffled.
    digests = files.select(
        "delivery_id",
        when(is_usable, col("source_file")).alias("name"),
        when(is_usable, sha2("content", 256)).alias("digest"),
    )
    count_exprs = (
        expr(f"sum(if(name = '{name}', count, 0)) AS {aliases[name]}")
        for name in aliases
    )
    file_counts = (
        digests.groupBy("delivery_id", "name", "digest")
        .count()
        .groupBy("delivery_id")
        .agg(
            *count_exprs,
            expr("sum(if(name IS NULL, count, 0)) AS other_files"),
            expr("sum(if(name IS NULL, 0, count - 1)) AS repeated_files"),
        )
    )
    first_missing = coalesce(
        *(when(col(alias) == 0, name) for name, alias in aliases.items())
    )
    return file_counts.withColumns(
        {"first_missing": first_missing, "is_ready": first_missing.isNull()}
    )


def find_key_violations(
    feeds: Mapping[Dataset, DataFrame], strict: bool = False
) -> DataFrame:
    """Find natural keys that are ``missing`` or duplicated, as an exact ``copy`` or a ``conflict``.

    Duplicate keys cause fan-out in downstream joins. If ``strict``, raise on any violation.
    """

    def count_rows_per_key(dataset: Dataset) -> DataFrame:
        row_counts = feeds[dataset].groupBy(*dataset.fields).count()
        key_counts = row_counts.groupBy(col(dataset.key).alias("key_value")).agg(
            F.sum("count").alias("row_count"), count("*").alias("variant_count")
        )
        return key_counts.select(lit(dataset.feed_name).alias("table_name"), "*")

    violation_type = (
        when(~is_non_empty("key_value"), "missing")
        .when(col("variant_count") > 1, "conflict")
        .when(col("row_count") > 1, "copy")
    )
    violations = (
        union_by_name(map(count_rows_per_key, feeds))
        .withColumn("problem", violation_type)
        .dropna(subset="problem")
    )
    if strict and (violation := violations.first()):
        raise NaturalKeyError(
            f"{violation.table_name}, key {violation.key_value!r}: {violation.problem}"
        )
    return violations


def find_unparseable_rows(feeds: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return each row that would fail strict casting, unchanged, with its ``failing_columns``."""

    def find_cast_failures(dataset: Dataset) -> DataFrame:
        failure_flags = {
            name: isnotnull(name) & try_parse(col(name), data_type).isNull()
            for name, data_type in dataset.fields.items()
            if data_type != "string"
        }
        failing_columns = array_compact(
            array(*(when(failed, name) for name, failed in failure_flags.items()))
        )
        record = map_from_arrays(lit(list(dataset.fields)), array(*dataset.fields))
        return (
            feeds[dataset]
            .filter(greatest(lit(False), *failure_flags.values()))
            .select(
                lit(dataset.source_file).alias("source_file"),
                record.alias("record"),
                failing_columns.alias("failing_columns"),
            )
        )

    return union_by_name(map(find_cast_failures, feeds))


def count_unparseable_values(unparseable_rows: DataFrame) -> DataFrame:
    """Count the occurrences of each unparseable value by source file and column."""
    return (
        unparseable_rows.withColumn("column_name", explode("failing_columns"))
        .groupBy("source_file", "column_name", expr("record[column_name] AS raw_value"))
        .agg(count("*").alias("row_count"))
    )


def profile_columns(feeds: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Profile each column: null, empty and exact distinct counts, maximum length and mode."""

    def unpivot_feed(dataset: Dataset) -> DataFrame:
        rows = feeds[dataset].withColumn("weight", lit(1))
        # A zero-weight placeholder row keeps the columns of an empty feed in the result.
        placeholder = rows.sparkSession.sql("SELECT 0 AS weight")
        return (
            union_by_name([rows, placeholder])
            .unpivot("weight", list(dataset.fields), "column_name", "value")
            .withColumn("table_name", lit(dataset.feed_name))
        )

    group_keys = ["table_name", "column_name"]
    value_counts = (
        union_by_name(map(unpivot_feed, feeds))
        .groupBy(*group_keys, "value")
        .agg(F.sum("weight").alias("rows"))
    )
    return value_counts.groupBy(*group_keys).agg(
        expr("sum(rows) AS row_count"),
        expr("sum(if(value IS NULL, rows, 0)) AS null_count"),
        expr("sum(if(value = '', rows, 0)) AS empty_count"),
        expr("count(value) AS distinct_count"),
        expr("max(length(value)) AS max_length"),
        expr("min_by(value, if(value IS NULL, NULL, (-rows, value))) AS top_value"),
        expr("max(if(value IS NULL, 0, rows)) AS top_count"),
    )


def detect_schema_drift(raw: DataFrame) -> DataFrame:
    """Report the fields and JSON types in raw records, with frequency and first/last seen times."""
    entries = posexplode_outer(col("raw_data").cast("map<string, variant>"))
    fields = raw.select(
        "source_file", "landed_at", entries.alias("index", "field_name", "value")
    )
    value_type = json_type(col("value")).alias("json_type")
    field_stats = materialize(
        fields.groupBy("source_file", "field_name", value_type).agg(
            expr("count(*) AS record_count"),
            expr("count_if(coalesce(index, 0) = 0) AS records_begun"),
            expr("min(landed_at) AS first_seen"),
            expr("max(landed_at) AS last_seen"),
        )
    )
    source_counts = field_stats.groupBy("source_file").agg(
        F.sum("records_begun").alias("records")
    )
    is_expected_field = greatest(
        *(
            (col("source_file") == dataset.source_file)
            & col("field_name").isin(*dataset.fields)
            for dataset in DATASETS
        )
    )
    return skew_safe_join(
        field_stats.dropna(subset="field_name"), source_counts, "source_file"
    ).select(
        "source_file",
        "field_name",
        "json_type",
        "record_count",
        expr("record_count / records AS share"),
        "first_seen",
        "last_seen",
        (is_expected_field & (col("json_type") == "string")).alias("is_expected"),
    )
