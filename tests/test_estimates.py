"""Check that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

from starloom.reports import estimates, queries
from tests.support import to_records, rows, run_sql, read_records


def test_unique_counts(spark, snapshot):
    exact = run_sql(
        snapshot,
        """SELECT period, count(*), count(DISTINCT customer_sk), count(DISTINCT product_sk)
           FROM fact_orders JOIN dim_date USING (date_sk),
                unnest([strftime(full_date, '%Y-%m'), strftime(full_date, '%Y'), 'all']) p(period)
           GROUP BY ALL""",
    )
    actual = queries.approx_unique_counts(spark, snapshot)
    for estimated, expected in zip(rows(actual), rows(exact), strict=True):
        assert estimated[:2] == expected[:2]
        assert all(
            abs(a - b) <= max(0.05 * b, 2) for a, b in zip(estimated[2:], expected[2:])
        )


def test_amount_quantiles(spark, snapshot):
    exact = run_sql(
        snapshot,
        """SELECT category, list(total_amount ORDER BY total_amount)
           FROM fact_orders JOIN dim_product USING (product_sk)
           WHERE total_amount IS NOT NULL GROUP BY ALL""",
    )
    actual = queries.approx_amount_quantiles(spark, snapshot)
    for (category, n, *estimated), (name, amounts) in zip(
        rows(actual), rows(exact), strict=True
    ):
        assert (category, n) == (name, len(amounts)) and estimated == sorted(estimated)
        for quantile, amount in zip((0.5, 0.9, 0.99), estimated):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 0.005 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def check_heavy_keys(actual, values):
    counts, n = Counter(values), len(values)
    reported = {row["key_value"]: row for row in actual}
    assert {key for key, count in counts.items() if count >= 0.01 * n} - {None} <= set(
        reported
    )
    for key, row in reported.items():
        assert key is not None and counts[key] >= 0.005 * n
        assert (
            abs(row["estimated_rows"] - counts[key]) <= 0.005 * n
            and row["total_rows"] == n
        )


def test_heavy_hitters(spark, snapshot):
    actual = to_records(queries.approx_heavy_keys(spark, snapshot))
    for column in ("customer_id", "product_id"):
        values = [order[column] for order in read_records(snapshot, "order_feed")]
        check_heavy_keys(
            [row for row in actual if row["column_name"] == column], values
        )


def test_heavy_hitter_thresholds_when_cardinality_exceeds_sketch_capacity(spark):
    keys = spark.range(200_000, numPartitions=80).selectExpr(
        """CASE WHEN id % 100 = 0 THEN 'just in' WHEN id % 1000 < 5 THEN 'just out'
                WHEN id % 100 = 50 THEN NULL ELSE string(id) END AS key"""
    )
    actual = to_records(estimates.find_heavy_hitters(keys, ["key"]))
    assert [row["key_value"] for row in actual] == ["just in"]
    check_heavy_keys(actual, keys.toArrow()["key"].to_pylist())
