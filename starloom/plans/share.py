"""Export the star schema as plain Parquet for external consumers."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, format_string, lit

from starloom.functions.money import to_paise, to_rupees
from starloom.model import (
    DIM_CUSTOMER,
    FACT_ORDERS,
    GOLD_TABLES,
    STAR_TABLES,
    TableSpec,
)
from starloom.operators.joins import skew_safe_join, union_by_name
from starloom.session import run_concurrently
from starloom.sources.files import COMPRESSION, Location
from starloom.sources.snapshot import write_table
from starloom.sources.warehouse import Table, Warehouse

PERSONAL_COLUMNS = ("customer_name", "email")
MONTH, WHOLE = "month_key", "whole"

# Maps each month partition, or the whole table, to its ``folder`` and ``source`` fingerprint.
Parts = dict[str, dict[str, str]]


@dataclass(frozen=True)
class Share:
    """A persistent copy of the gold tables that any Parquet reader can consume.

    The highest-numbered manifest in ``releases/`` lists the folder for each table and each monthly
    fact partition. It is published last and atomically, so readers never see a partial refresh.
    """

    spark: SparkSession
    folder: str

    def release(self) -> dict[str, Parts]:
        manifest_names = self._releases.names("*.json")
        return (
            (self._releases / manifest_names[-1]).read_json() if manifest_names else {}
        )

    def read(self, spec: TableSpec, month: int | None = None) -> DataFrame:
        """Read a table or one month of facts from the current release; return no rows if absent."""
        paths = [
            (self._root / part["folder"]).path
            for name, part in self.release().get(spec.name, {}).items()
            if month is None or name == str(month)
        ]
        return self.spark.read.schema(spec.schema).parquet(*paths)

    def refresh(self, warehouse: Warehouse) -> list[str]:
        """Copy tables and partitions changed since the last release and return those tables' names.

        This calls :meth:`Table.settle` on each table first, so run it only between loads.
        """
        previous_release = self.release()
        jobs = {
            table.spec.name: partial(
                self._refreshed, table, previous_release.get(table.spec.name, {})
            )
            for table in map(warehouse.table, GOLD_TABLES)
            if table.version
        }
        release = run_concurrently(self.spark, jobs)
        if release != previous_release:
            self._releases.publish_json(
                f"{self._releases.count('*.json') + 1:08d}.json", release
            )
        return sorted(
            name
            for name, parts in release.items()
            if parts != previous_release.get(name)
        )

    @property
    def _root(self) -> Location:
        return Location(self.spark, self.folder)

    @property
    def _releases(self) -> Location:
        return self._root / "releases"

    def _refreshed(self, table: Table, previous_parts: Parts) -> Parts:
        def fingerprint(name: str) -> str:
            """Hash the source paths. Folders are immutable, so equal paths imply equal rows."""
            paths = table.paths(None if name == WHOLE else [name])
            return sha256("\n".join(sorted(paths)).encode()).hexdigest()

        table.settle()
        parts = {
            name: part
            for name, part in previous_parts.items()
            if part["source"] == fingerprint(name)
        }
        folder = f"{table.spec.name}/{uuid4().hex}"
        target = self._root / folder
        if table.spec is not FACT_ORDERS:
            if not parts:
                table.read().write.parquet(target.path, compression=COMPRESSION)
            return parts or {WHOLE: {"folder": folder, "source": fingerprint(WHOLE)}}

        stale_months = (
            (previous_parts.keys() | table.partitions()) - parts.keys()
            if parts
            else None
        )
        if stale_months is None or stale_months:
            # Each task partitions its own input files by month, which avoids a shuffle.
            facts = table.read(stale_months).withColumn(
                MONTH, expr(FACT_ORDERS.partition)
            )
            facts.write.parquet(target.path, partitionBy=MONTH, compression=COMPRESSION)
        for name in target.names(f"{MONTH}=*"):
            month = name.partition("=")[2]
            parts[month] = {"folder": f"{folder}/{name}", "source": fingerprint(month)}
        return parts


def changes(spec: TableSpec, before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize the full-row diff of a table between two releases, per month for the fact table.

    Rows with a surrogate key above the previous maximum must be new, so they are counted map-side.
    Only the remaining rows are shuffled for comparison.
    """
    is_fact_table = spec is FACT_ORDERS
    is_new = lit(False)
    if spec.identity:
        max_key = before.agg(F.max(spec.identity)).scalar()
        is_new = coalesce(col(spec.identity) > max_key, is_new)
    sides = {True: before, False: after.filter(~is_new)}
    compared = (
        union_by_name(df.withColumn("old", lit(is_old)) for is_old, df in sides.items())
        .groupBy(*spec.columns)
        .agg(expr("count_if(old) AS before"), expr("count_if(NOT old) AS after"))
    )
    row_counts = union_by_name(
        [compared, after.filter(is_new).selectExpr("*", "0L AS before", "1L AS after")]
    )
    month = expr(spec.partition if is_fact_table else "bigint(NULL)")
    revenue = (
        to_rupees(F.sum(to_paise("total_amount") * col("after")))
        if is_fact_table
        else lit(None)
    )
    return row_counts.groupBy(
        lit(spec.name).alias("table_name"), month.alias(MONTH)
    ).agg(
        expr("sum(before) AS rows_before"),
        expr("sum(after) AS rows_after"),
        expr("sum(if(after = 0, before, 0)) AS rows_removed"),
        expr("sum(if(before = 0, after, 0)) AS rows_added"),
        revenue.cast("double").alias("revenue"),
    )


def _table_fingerprint(table: Table) -> str:
    """Hash the table's folder URIs. Folders are immutable, so equal URIs imply equal rows."""
    return sha256(
        "\n".join(sorted(folder.uri() for folder in table.folders())).encode()
    ).hexdigest()


def mask_customers(dim_customer: DataFrame) -> DataFrame:
    """Null out customer names and email addresses, and pseudonymize source ids.

    All versions of a customer share a pseudonym derived from their lowest surrogate key, which
    preserves distinct customer counts.
    """
    min_keys = dim_customer.groupBy("customer_id").agg(
        F.min("customer_sk").alias("first_sk")
    )
    masks = dict.fromkeys(PERSONAL_COLUMNS, lit(None).cast("string"))
    masks["customer_id"] = format_string("C%d", "first_sk")
    return (
        skew_safe_join(dim_customer, min_keys, "customer_id")
        .withColumns(masks)
        .drop("first_sk")
    )


def export_star(warehouse: Warehouse, folder: str, masked: bool = True) -> None:
    """Write the five star schema tables to a new snapshot folder that any report can run on."""
    # Read the facts first so that the dimensions are at least as recent during a concurrent load.
    tables = {spec: warehouse.read(spec) for spec in reversed(STAR_TABLES)}
    if masked:
        tables[DIM_CUSTOMER] = mask_customers(tables[DIM_CUSTOMER])
    jobs = {spec: partial(write_table, df, folder, spec) for spec, df in tables.items()}
    run_concurrently(warehouse.spark, jobs)
