"""Row-level validation of the feeds against the source system's rules."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    inline,
    lit,
    rint,
    struct,
    trim,
    try_divide,
    when,
)

from starloom.functions.casts import try_parse
from starloom.functions.text import is_non_empty
from starloom.model import (
    MAX_ORDER_AGE_DAYS,
    MAX_PRICE,
    MAX_QUANTITY,
    MIN_PRICE,
    MIN_QUANTITY,
    PRODUCT_ID_PATTERN,
    PRODUCTS,
    STATUSES,
)
from starloom.operators.joins import skew_safe_join
from starloom.plans.silver import cast_fields

# An amount may differ from quantity times price by up to half a paisa.
AMOUNT_TOLERANCE = 0.005
# A local part, an at sign and a dotted domain, with no whitespace.
EMAIL_PATTERN = r"\A[^@\s]++@[^@.\s]++(?:\.[^@.\s]++)++\z"


def find_order_violations(
    order_feed: DataFrame, product_feed: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the order feed's violations of the quantity, status, date and amount rules.

    An amount is valid if it matches quantity times any of the product's prices in the product feed.
    """
    prices = cast_fields(product_feed, PRODUCTS).filter(is_non_empty("product_id"))
    prices = prices.select("product_id", "price").dropna()
    quantity = col("typed_quantity")
    amount = col("typed_amount")

    def matches_amount(price: Column) -> Column:
        return F.abs(amount - quantity * price) <= AMOUNT_TOLERANCE

    # Nearly every amount matches its product's only price, so the first pass checks just one price.
    min_prices = prices.groupBy("product_id").agg(F.min("price").alias("price"))
    orders = skew_safe_join(order_feed, min_prices, "product_id", "left").withColumns(
        {
            "typed_quantity": try_parse(col("quantity"), "int"),
            "typed_amount": try_parse(col("amount"), "double"),
            "typed_date": try_parse(col("order_date"), "date"),
        }
    )
    rules = {
        "quantity": quantity.between(MIN_QUANTITY, MAX_QUANTITY),
        "status": col("status").isin(*STATUSES),
        "order_date": col("typed_date").between(
            as_of_date - timedelta(MAX_ORDER_AGE_DAYS), as_of_date
        ),
        "amount": coalesce(matches_amount(col("price")), amount.isNotNull()),
    }
    candidates = _find_violations(orders, rules)

    # Another price can match only if it is within a paisa of amount / quantity. Bucketing prices
    # by paisa limits each order to those few comparisons, however many prices the product has.
    paisa_bucket = explode(
        array(*(rint(col("price") * 100) + offset for offset in (-1, 0, 1)))
    )
    bucketed_prices = prices.withColumn("paisa", paisa_bucket).groupBy(
        "product_id", "paisa"
    )
    bucketed_prices = bucketed_prices.agg(collect_set("price").alias("prices"))
    candidates = candidates.withColumn(
        "paisa", rint(try_divide(amount, quantity) * 100)
    )
    is_false_positive = (col("column_name") == "amount") & exists(
        "prices", matches_amount
    )
    return (
        skew_safe_join(candidates, bucketed_prices, ["product_id", "paisa"], "left")
        .filter(~is_false_positive.eqNullSafe(True))
        .select("order_id", "column_name", "raw_value")
    )


def find_customer_violations(customer_feed: DataFrame, as_of_date: date) -> DataFrame:
    """Return the customer feed's violations of the id, name, email, city and signup date rules.

    A city with leading or trailing spaces is invalid because it would create a separate location.
    """
    rules = {
        "customer_id": is_non_empty("customer_id"),
        "name": trim("name") != "",
        "email": col("email").rlike(EMAIL_PATTERN),
        "city": _is_nonempty_and_trimmed("city"),
        "signup_date": try_parse(col("signup_date"), "date") <= as_of_date,
    }
    return _find_violations(customer_feed, rules).select(
        "customer_id", "column_name", "raw_value"
    )


def find_product_violations(product_feed: DataFrame) -> DataFrame:
    """Return the product feed's violations of the id, name, category and price rules.

    Run this before the merge, which overwrites valid values with invalid ones and keeps no history.
    """
    rules = {
        "product_id": col("product_id").rlike(rf"\A{PRODUCT_ID_PATTERN}\z"),
        "product_name": trim("product_name") != "",
        "category": _is_nonempty_and_trimmed("category"),
        "price": try_parse(col("price"), "double").between(MIN_PRICE, MAX_PRICE),
    }
    return _find_violations(product_feed, rules).select(
        "product_id", "column_name", "raw_value"
    )


def _is_nonempty_and_trimmed(column: str) -> Column:
    return is_non_empty(column) & (trim(column) == col(column))


def _find_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each row once per false or null rule, adding ``column_name`` and ``raw_value``."""
    violations = [
        when(
            ~rule.eqNullSafe(True),
            struct(lit(column).alias("column_name"), col(column).alias("raw_value")),
        )
        for column, rule in rules.items()
    ]
    return df.select("*", inline(array(*violations))).dropna(subset="column_name")
