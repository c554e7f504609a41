"""The shop's data model: source datasets and star schema tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

# Default delivery date for jobs that run on a snapshot folder.
DELIVERY_DATE = date(2025, 7, 1)

# Source system constraints for products and orders.
PRODUCT_ID_PATTERN = "P[0-9]{4,}"
MIN_PRICE, MAX_PRICE = 99, 9_999
STATUSES = ("completed", "pending", "cancelled")
TERMINAL_STATUSES = ("completed", "cancelled")
MIN_QUANTITY, MAX_QUANTITY = 1, 5
MAX_ORDER_AGE_DAYS = 365


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition.

    ``columns`` maps names to SQL types. ``identity`` names a column whose nulls are filled with new
    surrogate keys on write. ``defaults`` holds SQL expressions for columns omitted from a write.
    ``partition`` is a SQL expression that evaluates to a non-null number or date; each partition is
    stored separately and can be overwritten independently. ``key`` names the column used to replace
    rows across partitions.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    identity: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition: str | None = None
    key: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


@dataclass(frozen=True, eq=False)
class Dataset:
    """One of the three record types in a delivery, with its source, bronze and silver tables."""

    name: str
    feed_name: str
    key: str
    fields: Mapping[str, str]
    requires_key: bool = False
    drops_repeats: bool = False

    @property
    def source_file(self) -> str:
        return f"{self.name}.csv"

    @property
    def feed(self) -> TableSpec:
        return TableSpec("source", self.feed_name, dict.fromkeys(self.fields, "string"))

    @property
    def raw(self) -> TableSpec:
        columns = {
            "raw_data": "variant",
            "source_file": "string",
            "surplus": "array<string>",
        }
        return TableSpec("bronze", f"raw_{self.name}", columns)

    @property
    def staging(self) -> TableSpec:
        return TableSpec("silver", f"stg_{self.name}", self.fields)


CUSTOMERS = Dataset(
    "customers",
    "customer_feed",
    key="customer_id",
    fields={
        "customer_id": "string",
        "name": "string",
        "email": "string",
        "city": "string",
        "signup_date": "date",
    },
    requires_key=True,
)
PRODUCTS = Dataset(
    "products",
    "product_feed",
    key="product_id",
    fields={
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "price": "double",
    },
)
ORDERS = Dataset(
    "orders",
    "order_feed",
    key="order_id",
    fields={
        "order_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "order_date": "date",
        "quantity": "int",
        "amount": "double",
        "status": "string",
    },
    drops_repeats=True,
)
DATASETS = (CUSTOMERS, PRODUCTS, ORDERS)

CSV_FILES = TableSpec(
    "source",
    "csv_files",
    {
        "file_id": "bigint",
        "delivery_id": "bigint",
        "source_file": "string",
        "content": "string",
    },
)
JSON_RECORDS = TableSpec(
    "source",
    "json_records",
    {
        "record_id": "bigint",
        "landed_at": "timestamp",
        "source_file": "string",
        "raw_json": "string",
    },
)
ERASURE_REQUESTS = TableSpec(
    "source",
    "erasure_requests",
    {"request_id": "bigint", "customer_id": "string", "requested_at": "timestamp"},
)

# Change messages start with these columns. Messages are ordered by MESSAGE_SORT_KEYS
# (greater is later), regardless of arrival order.
MESSAGE_HEADER = {"update_id": "bigint", "sent_at": "timestamp"}
MESSAGE_SORT_KEYS = ("sent_at", "update_id")
CUSTOMER_UPDATES = TableSpec(
    "source", "customer_updates", {**MESSAGE_HEADER, **CUSTOMERS.fields}
)
ORDER_UPDATES = TableSpec(
    "source", "order_updates", {**MESSAGE_HEADER, **ORDERS.fields}
)

DIM_PRODUCT = TableSpec(
    "gold",
    "dim_product",
    {"product_sk": "bigint", **PRODUCTS.fields},
    identity="product_sk",
)
DIM_CUSTOMER = TableSpec(
    "gold",
    "dim_customer",
    {
        "customer_sk": "bigint",
        "customer_id": "string",
        "customer_name": "string",
        "email": "string",
        "city": "string",
        "effective_start_date": "date",
        "effective_end_date": "date",
        "is_current": "boolean",
    },
    identity="customer_sk",
    defaults={"is_current": "true"},
    key="customer_id",
)
# Snapshot of the customer dimension before the change stream is applied.
CUSTOMER_BASELINE = replace(DIM_CUSTOMER, layer="silver", name="customer_baseline")
DIM_LOCATION = TableSpec(
    "gold",
    "dim_location",
    {
        "location_sk": "bigint",
        "city": "string",
        "region": "string",
        "country": "string",
    },
    identity="location_sk",
    defaults={"country": "'INDIA'"},
)
DIM_DATE = TableSpec(
    "gold",
    "dim_date",
    {
        "date_sk": "bigint",
        "full_date": "date",
        "day_of_week": "string",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
    },
)
FACT_ORDERS = TableSpec(
    "gold",
    "fact_orders",
    {
        "order_sk": "bigint",
        "order_id": "string",
        "customer_sk": "bigint",
        "product_sk": "bigint",
        "date_sk": "bigint",
        "location_sk": "bigint",
        "quantity": "int",
        "total_amount": "double",
        "status": "string",
    },
    identity="order_sk",
    partition="date_sk div 100",
    key="order_id",
)
RUN_SUMMARY = TableSpec(
    "gold",
    "run_summary",
    {
        "run_date": "date",
        "total_orders": "bigint",
        "total_revenue": "double",
        "unique_customers": "bigint",
        "unique_products": "bigint",
        "top_category": "string",
        "top_category_rev": "double",
        "status_breakdown": "string",
        "created_at": "timestamp",
    },
    defaults={"created_at": "current_timestamp()"},
    partition="run_date",
)

# A change to any of these columns creates a new SCD Type 2 version of the customer.
TRACKED_COLUMNS = ("email", "city")

STAR_TABLES = (DIM_PRODUCT, DIM_CUSTOMER, DIM_LOCATION, DIM_DATE, FACT_ORDERS)
GOLD_TABLES = (*STAR_TABLES, RUN_SUMMARY)
DAILY_TABLES = (
    *(dataset.raw for dataset in DATASETS),
    *(dataset.staging for dataset in DATASETS),
    *GOLD_TABLES,
)
