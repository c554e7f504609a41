"""Denormalize the star schema into one wide table that can be queried without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_ORDERS,
    TableSpec,
)
from starloom.sources.warehouse import Warehouse, WriteResult

PUBLISHED_COLUMNS = {
    FACT_ORDERS: ("order_sk", "order_id", "quantity", "total_amount", "status"),
    DIM_CUSTOMER: ("customer_id", "customer_name", "is_current"),
    DIM_PRODUCT: ("product_id", "product_name", "category"),
    DIM_DATE: ("full_date", "day_of_week", "month_name", "quarter", "year"),
    DIM_LOCATION: ("city", "country"),
}
WIDE_ORDERS = TableSpec(
    "gold",
    "wide_orders",
    {
        name: spec.columns[name]
        for spec, names in PUBLISHED_COLUMNS.items()
        for name in names
    },
)
# Join the dimensions that may need a shuffle first, while the rows are still narrow.
JOIN_KEYS = {
    DIM_PRODUCT: "product_sk",
    DIM_CUSTOMER: "customer_sk",
    DIM_DATE: "date_sk",
    DIM_LOCATION: "location_sk",
}


def build_wide_orders(warehouse: Warehouse) -> DataFrame:
    """Join the facts to all four dimensions, dropping facts with an unmatched foreign key."""
    df = warehouse.read(FACT_ORDERS)
    for spec, join_key in JOIN_KEYS.items():
        df = df.join(
            warehouse.read(spec).select(join_key, *PUBLISHED_COLUMNS[spec]), join_key
        )
    return df.select(*WIDE_ORDERS.columns)


def publish_wide_orders(warehouse: Warehouse) -> WriteResult:
    """Overwrite the wide table. Readers see the previous version until the write completes."""
    return warehouse.table(WIDE_ORDERS).replace(build_wide_orders(warehouse))
