"""RFM scores and cohort retention, aggregated across all SCD2 versions of each customer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, months_between, trunc

from starloom.functions.money import to_rupees
from starloom.operators.sequences import exact_quantiles
from starloom.reports.totals import join_dim_date, roll_up, aggregate_totals
from starloom.sources.scratch import materialize

SCORE_LEVELS = 5
# Maps each score to its measure expression, signed so that higher is better.
SCORED_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "value_score": "revenue",
}


def compute_customer_measures(
    facts: DataFrame, dim_customer: DataFrame, dim_date: DataFrame, as_of_date: date
) -> DataFrame:
    """Return each customer's first order date, days since last order, order count and revenue."""
    version_totals = aggregate_totals(
        join_dim_date(facts, dim_date),
        "customer_sk",
        first=F.min("full_date"),
        last=F.max("full_date"),
    )
    customer_totals = roll_up(
        version_totals.join(dim_customer, "customer_sk"),
        "customer_id",
        first_order_date=F.min("first"),
        recency_days=datediff(lit(as_of_date), F.max("last")),
    )
    return customer_totals.select(
        "customer_id",
        "first_order_date",
        "recency_days",
        col("orders").alias("order_count"),
        to_rupees("paise").alias("revenue"),
    )


def score_customers(measures: DataFrame) -> DataFrame:
    """Add RFM scores from 1 to 5, based on the share of customers who rank strictly lower.

    Ties get the same score. A customer outranks k fifths of all customers if and only if their
    value exceeds the k-th quintile. Twelve cutoffs therefore determine all scores, which avoids a
    global sort of the customers.
    """
    measures = materialize(measures)
    stack_args = ", ".join(
        f"'{name}', double({expr})" for name, expr in SCORED_MEASURES.items()
    )
    unpivoted = measures.selectExpr(
        f"stack({len(SCORED_MEASURES)}, {stack_args}) AS (score, value)"
    )
    scores = dict.fromkeys(SCORED_MEASURES, lit(1))
    for cutoff in exact_quantiles(unpivoted, "score", "value", SCORE_LEVELS).collect():
        scores[cutoff.score] += (
            F.expr(SCORED_MEASURES[cutoff.score]) > cutoff.value
        ).cast("int")
    return measures.withColumns(scores)


def compute_cohort_retention(
    facts: DataFrame, dim_customer: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    month = trunc("full_date", "month").alias("month")
    version_totals = aggregate_totals(
        join_dim_date(facts, dim_date), "customer_sk", month
    )
    # In both windows, a partition holds at most one row per month.
    monthly_activity = roll_up(
        version_totals.join(dim_customer, "customer_sk"), "customer_id", "month"
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    monthly_activity = monthly_activity.withColumn("cohort_month", first_month)
    cohorts = roll_up(
        monthly_activity, "cohort_month", "month", active_customers=count("*")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("months_since"),
        "active_customers",
        cohort_size.alias("cohort_size"),
        (col("active_customers") / cohort_size).alias("retention"),
        to_rupees("paise").alias("revenue"),
    )
