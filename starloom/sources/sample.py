"""Synthetic source data of any size, for warehouse demos and load tests.

Every value is derived from a hash of the row ID and a seed, so the output is deterministic across
clusters and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_sub,
    format_string,
    lit,
    lower,
    md5,
    pmod,
    regexp_replace,
    xxhash64,
)

from starloom.model import (
    CUSTOMERS,
    MAX_ORDER_AGE_DAYS,
    MAX_PRICE,
    MAX_QUANTITY,
    MIN_PRICE,
    MIN_QUANTITY,
    ORDERS,
    PRODUCTS,
    STATUSES,
    Dataset,
)

# Values and ranges used to generate sample data.
CITIES = ("Hyderabad", "Mumbai", "Pune", "Bangalore", "Delhi", "Chennai", "Kolkata")
CATEGORIES = ("Electronics", "Clothing", "Books", "Home", "Sports")
MAX_SIGNUP_AGE_DAYS = 730
GIVEN_NAMES = (
    "Anvi",
    "Bodhi",
    "Charu",
    "Devan",
    "Esha",
    "Farid",
    "Gauri",
    "Hemal",
    "Ira",
    "Jai",
)
FAMILY_NAMES = (
    "Amberkar",
    "Belvadi",
    "Corvane",
    "Dhavel",
    "Elwadi",
    "Fernik",
    "Gorvel",
    "Halden",
)
STYLES = ("Basic", "Classic", "Compact", "Deluxe", "Everyday", "Sturdy")
WARES = ("bundle", "edition", "kit", "pack", "set")


@dataclass(frozen=True)
class SampleDelivery:
    """A synthetic batch for ``today`` whose orders reference its own customers and products."""

    today: date
    customers: int = 300
    products: int = 50
    orders: int = 1_000
    seed: int = 0

    def feeds(self, spark: SparkSession) -> dict[Dataset, DataFrame]:
        """Generate the customer, product and order feeds with all columns as strings."""
        row_id = col("id")
        feed_specs = {
            CUSTOMERS: (self.customers, self._customer(row_id)),
            PRODUCTS: (self.products, self._product(row_id)),
            ORDERS: (self.orders, self._order(row_id)),
        }
        return {
            dataset: spark.range(num_rows).select(
                *(columns[name].cast("string").alias(name) for name in dataset.fields)
            )
            for dataset, (num_rows, columns) in feed_specs.items()
        }

    def _customer(self, row_id: Column) -> dict[str, Column]:
        names = self._pick(row_id, "given", GIVEN_NAMES), self._pick(
            row_id, "family", FAMILY_NAMES
        )
        return {
            "customer_id": self._uuid(row_id, "customer"),
            "name": concat_ws(" ", *names),
            "email": lower(format_string("%s.%s%d@shop.example", *names, row_id)),
            "city": self._pick(row_id, "city", CITIES),
            "signup_date": self._recent_day(row_id, "signup", MAX_SIGNUP_AGE_DAYS),
        }

    def _product(self, row_id: Column) -> dict[str, Column]:
        name_parts = self._pick(row_id, "style", STYLES), self._pick(
            row_id, "ware", WARES
        )
        price_paise = self._number(row_id, "price", MIN_PRICE * 100, MAX_PRICE * 100)
        return {
            "product_id": format_string("P%04d", row_id + 1),
            "product_name": concat_ws(" ", *name_parts),
            "category": self._pick(row_id, "category", CATEGORIES),
            "price": (price_paise / 100).cast("decimal(12, 2)"),
        }

    def _order(self, row_id: Column) -> dict[str, Column]:
        # Customer and product attributes are derived from their row IDs, so no join is needed.
        customer = self._customer(self._number(row_id, "buyer", 0, self.customers - 1))
        product = self._product(self._number(row_id, "product", 0, self.products - 1))
        quantity = self._number(row_id, "quantity", MIN_QUANTITY, MAX_QUANTITY)
        return {
            "order_id": self._uuid(row_id, f"order of {self.today}"),
            "customer_id": customer["customer_id"],
            "product_id": product["product_id"],
            "order_date": self._recent_day(row_id, "ordered", MAX_ORDER_AGE_DAYS),
            "quantity": quantity,
            "amount": product["price"] * quantity,
            "status": self._pick(row_id, "status", STATUSES),
        }

    def _number(
        self, row_id: Column, salt: str, min_value: int, max_value: int
    ) -> Column:
        hash_value = xxhash64(row_id, lit(salt), lit(self.seed))
        return pmod(hash_value, max_value - min_value + 1) + min_value

    def _pick(self, row_id: Column, salt: str, choices: Sequence[str]) -> Column:
        return lit(list(choices))[self._number(row_id, salt, 0, len(choices) - 1)]

    def _recent_day(self, row_id: Column, salt: str, max_age: int) -> Column:
        return date_sub(
            lit(self.today), self._number(row_id, salt, 0, max_age).cast("int")
        )

    def _uuid(self, row_id: Column, salt: str) -> Column:
        digest = md5(concat(lit(f"{salt}/{self.seed}/"), row_id))
        return regexp_replace(
            digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
        )
