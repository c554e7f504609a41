"""Point-in-time and change reports on the SCD Type 2 customer dimension."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from starloom.functions.text import is_non_empty
from starloom.operators.history import END, START, with_previous_version
from starloom.operators.intervals import with_valid_version


def get_versions_as_of(dim_customer: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return each customer's valid version on each date, using the latest if versions overlap."""
    output_cols = ["customer_sk", "customer_name", "email", "city"]

    def get_latest_valid_version(day: date) -> Column:
        is_valid = lit(day).between(col(START), coalesce(END, lit(day)))
        latest_version = F.max(when(is_valid, col("version")))
        return struct(lit(day).alias("as_of_date"), latest_version.alias("version"))

    return (
        dim_customer.withColumn("version", struct(START, *output_cols))
        .groupBy("customer_id")
        .agg(array(*map(get_latest_valid_version, days)).alias("days"))
        .select("customer_id", inline("days"))
        .filter("version IS NOT NULL")
        .select(
            "as_of_date", "customer_id", *(f"version.{name}" for name in output_cols)
        )
    )


def count_city_moves(dim_customer: DataFrame) -> DataFrame:
    """Count customer moves between each pair of cities, ignoring versions without a city."""
    versions_with_city = dim_customer.filter(is_non_empty("city"))
    transitions = with_previous_version(
        versions_with_city, ["customer_id"], "customer_sk", ["city"]
    )
    return (
        transitions.filter("previous.city <> city")
        .groupBy(col("previous.city").alias("from_city"), col("city").alias("to_city"))
        .agg(
            count("*").alias("move_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.max(START).alias("last_move_date"),
        )
    )


def resolve_point_in_time_versions(
    facts: DataFrame, dim_customer: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Compare each fact's loaded customer version with the version valid on its order date."""
    enriched_facts = (
        facts.select("order_sk", "customer_sk", "date_sk")
        .join(dim_date.select("date_sk", "full_date"), "date_sk", "left")
        .join(dim_customer.select("customer_sk", "customer_id"), "customer_sk", "left")
    )
    versioned_facts = with_valid_version(
        enriched_facts,
        dim_customer,
        dim_date,
        "customer_id",
        "full_date",
        ["customer_sk", "city"],
    )
    return versioned_facts.selectExpr(
        "order_sk",
        "customer_sk AS loaded_sk",
        "version.customer_sk AS valid_sk",
        "version.city AS valid_city",
        """CASE WHEN customer_id IS NULL OR full_date IS NULL THEN 'unresolved'
                WHEN version IS NULL THEN 'no_version'
                WHEN version.customer_sk = customer_sk THEN 'same'
                ELSE 'rebound' END AS outcome""",
    )
