"""Revenue reports by status, category, date and location. Orders of every status are included."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    dayofweek,
    desc,
    explode,
    expr,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from starloom.functions.calendar import date_from_key, month_name
from starloom.functions.money import to_rupees
from starloom.model import STATUSES
from starloom.operators.joins import union_by_name
from starloom.operators.ranking import with_global_row_number
from starloom.reports.totals import join_dim_date, roll_up, aggregate_totals

# The bit set in a row's grouping ID (``level``) when each cube dimension is rolled up.
CUBE_DIMENSIONS = {"period": 4, "category": 2, "city": 1}


def rank_statuses(facts: DataFrame) -> DataFrame:
    """Return order count and revenue per status, ranked by descending order count."""
    return _rank_totals(aggregate_totals(facts, "status"), "status", "order_count")


def rank_categories(facts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return order count and revenue per category, ranked by descending revenue."""
    return _rank_totals(
        aggregate_by_category(facts, dim_product), "category", "revenue"
    )


def aggregate_by_category(facts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Aggregate ``orders`` and ``paise`` per category, excluding facts with no matching product."""
    return roll_up(
        aggregate_totals(facts, "product_sk").join(dim_product, "product_sk"),
        "category",
    )


def _rank_totals(totals: DataFrame, key_col: str, measure_col: str) -> DataFrame:
    """Rank totals, breaking ties by key. The key is free text, so its cardinality is unbounded."""
    summary = totals.select(
        key_col, col("orders").alias("order_count"), to_rupees("paise").alias("revenue")
    )
    ranked = with_global_row_number(
        summary, [desc(measure_col), asc_nulls_last(key_col)]
    )
    return ranked.withColumn("position", col("position").cast("int"))


def build_daily_series(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Build a daily series from the first order to the last, with seven-day and running revenue."""
    return _build_gap_filled_series(
        join_dim_date(aggregate_totals(facts, "date_sk"), dim_date)
    )


def _build_gap_filled_series(totals: DataFrame) -> DataFrame:
    """Gap-fill totals by ``full_date``. One row per day keeps the unpartitioned windows small."""
    daily_totals = totals.withColumnRenamed("full_date", "busy_day")
    gap_end = date_sub(lead("busy_day").over(Window.orderBy("busy_day")), 1)
    gap_filled = daily_totals.withColumn("until", coalesce(gap_end, "busy_day")).select(
        "*", posexplode(sequence("busy_day", "until")).alias("days_later", "full_date")
    )
    gap_filled = gap_filled.selectExpr(
        "full_date",
        "if(days_later = 0, orders, 0) AS order_count",
        "if(days_later = 0, paise, 0) AS paise",
    )
    date_window = Window.orderBy("full_date")
    return gap_filled.select(
        "full_date",
        month_name("full_date", full=True).alias("month_name"),
        "order_count",
        to_rupees("paise").alias("revenue"),
        to_rupees(F.sum("paise").over(date_window.rowsBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        to_rupees(F.sum("paise").over(date_window)).alias("revenue_to_date"),
    )


def detect_revenue_anomalies(
    facts: DataFrame, as_of: date, factor: float = 1.5, lookback_weeks: int = 5
) -> DataFrame:
    """Flag days up to ``as_of`` whose revenue deviates from the baseline by more than ``factor``.

    The baseline is the median for the same weekday over the previous ``lookback_weeks``, so weekly
    seasonality triggers no alerts and one outlier doesn't mask the next. A missing or duplicated
    delivery appears as a ``drop`` or a ``spike``. Dates are parsed from the facts' date keys, so
    gaps in the date dimension don't trigger alerts either.
    """
    # Parse an aggregate of the date key so Spark parses once per group instead of once per fact.
    daily_totals = aggregate_totals(facts, "date_sk", key=F.max("date_sk"))
    daily_totals = daily_totals.withColumn("full_date", date_from_key("key"))
    last_day = facts.sparkSession.sql(
        "SELECT :day AS full_date, 0L AS orders", {"day": as_of}
    )
    series = _build_gap_filled_series(
        roll_up(
            union_by_name(
                [daily_totals.filter(daily_totals.full_date <= as_of), last_day]
            ),
            "full_date",
        )
    )
    weekday_window = Window.partitionBy(dayofweek("full_date")).orderBy("full_date")
    prior_revenues = sort_array(
        collect_list("revenue").over(weekday_window.rowsBetween(-lookback_weeks, -1))
    )
    revenue = col("revenue")
    baseline = col("usual_revenue")
    alert = when(revenue > baseline * factor, "spike").when(
        revenue < baseline / factor, "drop"
    )
    return (
        series.withColumn(
            "usual_revenue",
            when(
                size(prior_revenues) == lookback_weeks,
                prior_revenues[lookback_weeks // 2],
            ),
        )
        .filter(baseline > 0)
        .select("full_date", "order_count", revenue, baseline, alert.alias("alert"))
        .dropna(subset="alert")
    )


def compute_category_growth(
    facts: DataFrame, dim_date: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year ratios."""
    month = trunc("full_date", "month").alias("month_start")
    product_sales = aggregate_totals(
        join_dim_date(facts, dim_date), "product_sk", month
    ).join(dim_product, "product_sk")
    monthly_totals = roll_up(product_sales, "category", "month_start").withColumn(
        "revenue", to_rupees("paise")
    )
    month_window = Window.partitionBy("category").orderBy(
        year("month_start") * 12 + F.month("month_start")
    )

    def compute_growth_ratio(months_back: int) -> Column:
        prior_revenue = F.max("revenue").over(
            month_window.rangeBetween(-months_back, -months_back)
        )
        return try_divide("revenue", prior_revenue)

    return monthly_totals.select(
        "category",
        "month_start",
        "revenue",
        compute_growth_ratio(1).alias("month_ratio"),
        compute_growth_ratio(12).alias("year_ratio"),
    )


def build_revenue_cube(
    facts: DataFrame,
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_location: DataFrame,
) -> DataFrame:
    """Build a cube of orders, exact distinct customers and revenue by quarter, category and city.

    A standard cube with a distinct count shuffles eight copies of its input. Repartitioning by
    customer first lets each task expand and aggregate the eight grouping sets locally. No customer
    spans partitions, so the per-partition distinct counts are additive.
    """
    periods = dim_date.selectExpr("date_sk", "concat(year, '-Q', quarter) AS period")
    enriched_facts = (
        facts.join(dim_product, "product_sk")
        .join(periods, "date_sk")
        .join(dim_location, "location_sk")
    )
    # Pre-aggregate to limit skew: each customer contributes at most one row per cube cell.
    cells = aggregate_totals(
        enriched_facts, "customer_sk", *CUBE_DIMENSIONS
    ).repartition("customer_sk")
    expanded = cells.withColumn("level", explode(sequence(lit(0), lit(7)))).withColumns(
        {
            dim: expr(f"if(level & {bit} = 0, {dim}, NULL)")
            for dim, bit in CUBE_DIMENSIONS.items()
        }
    )
    per_customer = roll_up(expanded, "customer_sk", "level", *CUBE_DIMENSIONS)
    return roll_up(
        per_customer, "level", *CUBE_DIMENSIONS, unique_customers=count("*")
    ).select(
        "level",
        *CUBE_DIMENSIONS,
        col("orders").alias("order_count"),
        "unique_customers",
        to_rupees("paise").alias("revenue"),
    )


def score_cities(
    facts: DataFrame,
    dim_location: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
) -> DataFrame:
    """Return order counts by status, revenue, distinct customers and top category per city."""
    status_counts = {
        f"{status}_orders": count_if(col("status") == status) for status in STATUSES
    }
    status_counts["other_orders"] = count("*") - count_if(col("status").isin(*STATUSES))
    totals = aggregate_totals(facts, "location_sk", **status_counts)

    customer_versions = (
        facts.select("location_sk", "customer_sk")
        .distinct()
        .join(dim_customer, "customer_sk")
    )
    distinct_customers = customer_versions.select(
        "location_sk", "customer_id"
    ).distinct()

    product_sales = aggregate_totals(facts, "location_sk", "product_sk").join(
        dim_product, "product_sk"
    )
    categories = roll_up(
        product_sales.dropna(subset="category"), "location_sk", "category"
    ).select(
        "location_sk",
        struct((-to_rupees("paise")).alias("rank"), "category").alias("contender"),
    )

    metrics = union_by_name([totals, distinct_customers, categories]).groupBy(
        "location_sk"
    )
    metrics = metrics.agg(
        *(F.sum(name).alias(name) for name in status_counts),
        to_rupees(F.sum("paise")).alias("revenue"),
        count("customer_id").alias("customer_count"),
        F.min("contender")["category"].alias("top_category"),
    )
    cities = dim_location.select("location_sk", "city")
    return cities.join(metrics, "location_sk", "left").drop("location_sk").fillna(0)
