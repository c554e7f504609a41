"""Forecast daily revenue per category using a linear trend and weekly seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    when,
)

from starloom.reports.totals import join_dim_date, roll_up, aggregate_totals
from starloom.sources.scratch import materialize

# Ensures at least two observations of every weekday.
MIN_HISTORY_DAYS = 14


def forecast_revenue(
    facts: DataFrame, dim_date: DataFrame, dim_product: DataFrame, horizon: int = 28
) -> DataFrame:
    """Forecast ``horizon`` days from a least-squares fit of one slope and seven weekday levels.

    The fit has a closed form: each weekday's line passes through its mean day index and mean
    revenue, and the shared slope regresses revenue on the day index centred on that mean. Days
    without orders contribute zero to these sums, so no gap filling is needed.
    """
    sales = aggregate_totals(facts, "product_sk", "date_sk")
    sales = sales.join(dim_product.dropna(subset="category"), "product_sk")
    daily_sales = materialize(
        join_dim_date(roll_up(sales, "category", "date_sk"), dim_date)
    )
    min_date, max_date = daily_sales.agg(F.min("full_date"), F.max("full_date")).first()
    history_days = (max_date - min_date).days + 1 if min_date else 0

    # Days are indexed from 0, and the weekday is the day index modulo 7.
    days_by_weekday = [
        range(weekday, max(history_days, MIN_HISTORY_DAYS), 7) for weekday in range(7)
    ]
    mean_days = [sum(days) / len(days) for days in days_by_weekday]
    sum_of_squares = sum(
        (day - mean) ** 2
        for days, mean in zip(days_by_weekday, mean_days)
        for day in days
    )

    day = col("day")
    revenue = col("paise").cast("double") / 100
    start_date = lit(min_date).cast("date")
    centred_day = day - lit(mean_days)[day % 7]
    levels = (
        F.sum(when(day % 7 == days.start, revenue).otherwise(0.0)) / len(days)
        for days in days_by_weekday
    )
    slope = F.sum(centred_day * revenue) / sum_of_squares
    coefficients = (
        daily_sales.filter(lit(history_days >= MIN_HISTORY_DAYS))
        .withColumn("day", datediff("full_date", start_date))
        .groupBy("category")
        .agg(array(*levels).alias("levels"), slope.alias("slope"))
    )
    forecast_days = explode(
        sequence(lit(history_days), lit(history_days + horizon - 1))
    )
    return coefficients.withColumn("day", forecast_days).select(
        "category",
        date_add(start_date, day).alias("forecast_date"),
        (col("levels")[day % 7] + col("slope") * centred_day).alias("forecast_revenue"),
    )
