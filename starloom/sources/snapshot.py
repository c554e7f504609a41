"""Snapshot I/O for directories of ``<name>.parquet`` tables. Readers also accept a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.model import DATASETS, Dataset, TableSpec
from starloom.sources.files import Location
from starloom.sources.scratch import ScratchDir
from starloom.sources.warehouse import Table, Warehouse


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read one table with its declared schema."""
    location = _export_location(spark, folder, spec)
    if not location.exists():
        return _open_table(spark, folder, spec).read()
    return spark.read.schema(spec.schema).parquet(location.path)


def read_tables(spark: SparkSession, folder: str, *specs: TableSpec) -> list[DataFrame]:
    return [read_table(spark, folder, spec) for spec in specs]


def read_feeds(spark: SparkSession, folder: str) -> dict[Dataset, DataFrame]:
    """Read the raw customer, product and order feeds with all columns as strings."""
    return {dataset: read_table(spark, folder, dataset.feed) for dataset in DATASETS}


def write_table(rows: DataFrame, folder: str, spec: TableSpec) -> None:
    """Write a table to a snapshot directory. Fails if the table already exists."""
    rows.select(*spec.columns).write.parquet(
        _export_location(rows.sparkSession, folder, spec).path
    )


def import_tables(warehouse: Warehouse, folder: str, *specs: TableSpec) -> None:
    """Shallow-clone snapshot tables into a warehouse. The target tables must not exist yet.

    No data is copied, and later writes to the warehouse do not modify the snapshot.
    """
    spark = warehouse.spark
    tables = [warehouse.table(spec) for spec in specs]
    if existing := [table.spec.name for table in tables if table.version]:
        raise FileExistsError(f"{warehouse.folder} already has {', '.join(existing)}")

    files = {spec: _export_location(spark, folder, spec) for spec in specs}
    sources = {
        spec: _open_table(spark, folder, spec)
        for spec in specs
        if not files[spec].exists()
    }
    for table in tables:
        if table.spec in sources:
            table.start_from(sources[table.spec])
        else:
            table.adopt([files[table.spec].path])


def create_scratch_warehouse(
    spark: SparkSession, folder: str, *specs: TableSpec
) -> Warehouse:
    """Create a temporary warehouse initialized with the given snapshot tables."""
    warehouse = Warehouse(spark, ScratchDir(spark).path)
    import_tables(warehouse, folder, *specs)
    return warehouse


def _export_location(spark: SparkSession, folder: str, spec: TableSpec) -> Location:
    return Location(spark, str(folder)) / f"{spec.name}.parquet"


def _open_table(spark: SparkSession, folder: str, spec: TableSpec) -> Table:
    table = Warehouse(spark, str(folder)).table(spec)
    if not table.version:
        raise FileNotFoundError(f"{folder} holds no table {spec.name}")
    return table
