"""Additive order count and revenue aggregates that can be rolled up further.

Reports pre-aggregate the facts by their foreign keys before joining dimensions. This avoids join
skew: even a customer or product with a third of all facts is reduced to a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starloom.functions.money import to_paise


def aggregate_totals(
    facts: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Group facts by ``keys`` and compute ``orders``, ``paise`` and any named ``extra_aggs``."""
    measures = {
        "orders": count("*"),
        "paise": F.sum(to_paise("total_amount")),
        **extra_aggs,
    }
    return facts.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )


def roll_up(totals: DataFrame, *keys: Column | str, **extra_aggs: Column) -> DataFrame:
    """Re-aggregate totals to a coarser grain."""
    measures = {"orders": F.sum("orders"), "paise": F.sum("paise"), **extra_aggs}
    return totals.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )


def join_dim_date(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Add ``full_date`` from the date dimension, dropping facts with no matching date."""
    return facts.join(dim_date.select("date_sk", "full_date"), "date_sk")
