"""Reclaim storage used by superseded data files.

Only folders written by the current process are deleted. Unreferenced folders from earlier runs are
reported for manual cleanup; adopted external files are neither deleted nor reported.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from starloom.model import STAR_TABLES, TableSpec
from starloom.sources.files import Location
from starloom.sources.warehouse import PARTITION_COLUMN, Warehouse

INPUTS = "inputs"


@dataclass
class ReclaimResult:
    """Bytes ``freed`` per table (or ``inputs``), and the unreferenced folders ``left`` on disk."""

    freed: Counter[str] = field(default_factory=Counter)
    left: list[str] = field(default_factory=list)

    def dispose_of(self, name: str, folder: Location) -> None:
        if folder.is_own():
            self.freed[name] += folder.size()
            folder.remove()
        else:
            self.left.append(folder.path)


def reclaim_storage(
    warehouse: Warehouse, input_folder: str | None = None
) -> ReclaimResult:
    """Delete unreferenced table folders and the superseded CSV datasets in ``input_folder``.

    Table contents do not change, so this is safe to interrupt. Call it only between loads, because
    it invalidates DataFrames read from earlier table versions.
    """
    for spec in STAR_TABLES:
        warehouse.table(spec).settle()
    table_dirs = {
        tuple(loc.path.split("/")[-2:]): loc for loc in warehouse.root.find("[a-z]*/*")
    }
    referenced_uris = {
        folder.uri()
        for layer, name in table_dirs
        for folder in warehouse.table(TableSpec(layer, name, {})).folders()
    }
    parent_uris = {uri.rpartition("/")[0] for uri in referenced_uris}

    result = ReclaimResult()
    for (_, name), table_dir in table_dirs.items():
        for data_dir in table_dir.find("[0-9a-f]*"):
            candidates = (
                data_dir.find(f"{PARTITION_COLUMN}=*")
                if data_dir.uri() in parent_uris
                else [data_dir]
            )
            for candidate in candidates:
                if candidate.uri() not in referenced_uris:
                    result.dispose_of(name, candidate)
    if input_folder is not None:
        for stale_dir in Location(warehouse.spark, input_folder).find(
            "_*.{replaced,draft}"
        ):
            result.dispose_of(INPUTS, stale_dir)
    return result


def rows_on_disk(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return a single row counting the rows in all files the table wrote, referenced or not."""
    reader = warehouse.spark.read.schema(spec.schema).option(
        "recursiveFileLookup", True
    )
    df = reader.parquet(warehouse.table(spec).home.path)
    return df.agg(lit(spec.name).alias("table_name"), count("*").alias("rows_on_disk"))
