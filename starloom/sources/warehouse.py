"""Versioned Parquet warehouse tables with atomic commits.

Plain Parquet has no MERGE or DELETE, and an overwrite deletes the existing data before the new data
is committed. Each write therefore goes to a new directory, and a small commit file lists the
directories that make up the table::

    <root>/<layer>/<table>/<write id>/[part=<value>/]*.parquet
    <root>/<layer>/<table>/_commits/00000007.json

Files are immutable. Failed writes are never visible, a job can read the table it is overwriting,
and a DataFrame stays pinned to the version it was read from. Each table supports one writer at a
time.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_date,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starloom.model import DAILY_TABLES, TableSpec
from starloom.operators.dedup import distinct_rows
from starloom.operators.joins import build_bloom_filter, split_by_bloom_filter
from starloom.operators.merge import CHANGE_COLUMN, INSERTED, UPDATED
from starloom.operators.ranking import ROW_BITS
from starloom.session import run_concurrently
from starloom.sources.files import COMPRESSION, Location
from starloom.sources.scratch import ScratchDir

log = logging.getLogger(__name__)

PARTITION_COLUMN = "part"
# In keyed tables, the sequence number of the write that produced a row or tombstone (deleted key).
GENERATION_COLUMN = "generation"
GENERATION_DDL = f"{GENERATION_COLUMN} int"
KEY_HASH_COLUMN = "key_hash"
# Tombstones accumulate while they are small enough to broadcast and span few directories.
# Once either limit is exceeded, the deleted rows are purged.
PENDING_BYTES, PENDING_FOLDERS = 8 * 2**20, 24
KEY_LIMIT = 2**62


class WriteResult(NamedTuple):
    """Row counts for a write: the total, and those a merge flagged as inserted or updated."""

    rows: int = 0
    inserted: int = 0
    updated: int = 0


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version.

    ``folders`` maps each data path to its partition value, or to None if it is unpartitioned.
    ``last_key`` is the highest surrogate key assigned, if known. ``marks`` records the progress of
    each job that writes to the table. ``removals`` maps tombstone directories to their sizes in
    bytes. A tombstone marks all earlier rows with its key as deleted.
    """

    folders: Mapping[str, str | None] = field(default_factory=dict)
    last_key: int | None = 0
    marks: Mapping[str, Any] = field(default_factory=dict)
    written: Sequence[int] = WriteResult()
    removals: Mapping[str, int] = field(default_factory=dict)
    generation: int = 0


@dataclass(frozen=True)
class Load:
    """One load of a job, such as a day or batch, and the tables skipped as already committed."""

    job: str
    position: str | int
    skipped: set[str] = field(default_factory=set)


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under one root directory."""

    spark: SparkSession
    folder: str
    load: Load | None = None

    @property
    def root(self) -> Location:
        return Location(self.spark, self.folder)

    def table(self, spec: TableSpec) -> Table:
        return Table(self, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def read_by_name(self, layer: str, name: str) -> DataFrame:
        """Read a daily pipeline table by layer and name, such as ``("gold", "fact_orders")``."""
        specs = {(spec.layer, spec.name): spec for spec in DAILY_TABLES}
        return self.read(specs[layer, name])

    def during(self, job: str, position: str | int) -> Warehouse:
        """Return a copy of the warehouse scoped to one load, with idempotent writes.

        Each table commits one write per load and skips any others, so a partially completed load
        can be retried safely.
        """
        return replace(self, load=Load(job, position))

    def check_reachable(self) -> None:
        """Fail fast unless executors respond and the root directory exists or can be created."""
        self.spark.range(1, numPartitions=1).select(current_date()).collect()
        self.root.make_folder()


class Table:
    """A table pinned to one version, the latest by default. Its own writes advance the version."""

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, version: int | None = None
    ):
        self.warehouse = warehouse
        self.spec = spec
        self.home = warehouse.root / spec.layer / spec.name
        self._commits = self.home / "_commits"
        self.version = self._commits.count("*.json") if version is None else version
        self._head = Commit()
        if self.version:
            self._head = Commit(
                **(self._commits / _commit_name(self.version)).read_json()
            )

    def before_load(self) -> Table:
        """Return the version preceding the current load, even if a prior attempt committed."""
        table = copy(self)
        while table._has_had_load:
            table = Table(self.warehouse, self.spec, table.version - 1)
        return table

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed with the data, such as a job's position."""
        return self._head.marks.get(name, default)

    def last_write(self) -> WriteResult:
        return WriteResult(*self._head.written)

    def last_key(self) -> int:
        """Return the surrogate key high-water mark. New keys are always greater."""
        if self._head.last_key is None:
            max_key = self.read().agg(F.max(self.spec.identity)).first()[0]
            self._head = replace(self._head, last_key=max_key or 0)
        return self._head.last_key

    def partitions(self) -> set[str]:
        """Return the values of non-empty partitions as strings."""
        return {
            partition
            for partition in self._head.folders.values()
            if partition is not None
        }

    def changed_partitions(self, previous: Table) -> set[str]:
        """Return the partitions with files added or removed since a previous version."""
        changed = self._head.folders.items() ^ previous._head.folders.items()
        return {partition for _, partition in changed if partition is not None}

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data paths for the given partitions, or for the whole table."""
        return [
            self._locate(path).path
            for path, partition in self._head.folders.items()
            if partitions is None or partition is None or partition in partitions
        ]

    def folders(self) -> list[Location]:
        """Return all data and tombstone directories referenced by this version."""
        return [
            self._locate(path) for path in (*self._head.folders, *self._head.removals)
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A table with no commits reads as empty."""
        if self._head.removals:
            df = self._scan(partitions, GENERATION_DDL)
            return self._against_removals(df, "left_anti").drop(GENERATION_COLUMN)
        return self._scan(partitions)

    def partitions_of(self, df: DataFrame) -> set[str] | None:
        """Return the partitions to overwrite to update the rows in ``df``, or None for all.

        Tables are partitioned by date, so the collected result is small regardless of row count.
        """
        if not self._head.folders or not self.is_partitioned:
            return None
        return {
            row[0] for row in df.select(self._partition_value()).distinct().collect()
        }

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.version:
            self._commits.publish_json(_commit_name(1), asdict(self._head))
            self.version = 1

    def append(self, df: DataFrame) -> WriteResult:
        """Append ``df`` in one commit, with defaults and surrogate keys as in :meth:`replace`."""
        return self.replace(df, partitions=())

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        marks: Mapping[str, Any] | None = None,
        gather: bool = True,
    ) -> WriteResult:
        """Overwrite the given partitions, or the whole table, with ``df`` in one commit.

        Missing columns take their defaults and null identity values get new surrogate keys. A
        listed partition with no new rows is emptied; rows for unlisted partitions are appended.

        With ``gather=False``, the rebalance shuffle is skipped and each task writes one file per
        partition value in its input. This suits data read directly from large files.
        """
        if self._skips_repeated_load():
            return self.last_write()
        return self._commit(
            replace(self._replaced(df, partitions, gather), marks=marks or {})
        )

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, pending_bytes: int = PENDING_BYTES
    ) -> WriteResult:
        """Delete existing rows whose key is in ``keys_df`` and append ``df`` in one commit.

        Deletes are merge-on-read: the keys are written as tombstones, without reading or rewriting
        existing rows. Once tombstones exceed ``pending_bytes`` or ``PENDING_FOLDERS`` directories,
        the deleted rows are also purged as in :meth:`settle`.
        """
        if self._skips_repeated_load():
            return self.last_write()
        if not self._head.folders:
            return self.append(df)

        def write_tombstones() -> dict[str, int]:
            target = self.home.own_child()
            tombstones_df = self._stamped(
                distinct_rows(keys_df.select(self.spec.key).dropna())
            )
            tombstones_df.write.parquet(target.path, compression=COMPRESSION)
            return {**self._head.removals, _basename(target): target.size()}

        jobs = {"keys": write_tombstones, "rows": lambda: self._write(df)}
        removals, (added, result, last_key) = run_concurrently(
            self.warehouse.spark, jobs
        ).values()
        staged_table = copy(self)
        staged_table._head = base = replace(
            self._head, removals=removals, last_key=last_key
        )
        if sum(removals.values()) > pending_bytes or len(removals) > PENDING_FOLDERS:
            base = staged_table._settled()
        return self._commit(
            replace(base, folders={**base.folders, **added}, written=result)
        )

    def settle(self) -> None:
        """Purge tombstoned rows by rewriting the affected partitions."""
        if self._head.removals:
            self._commit(self._settled())

    def adopt(self, paths: Sequence[str], append: bool = False) -> None:
        """Register existing Parquet files as table data without copying or modifying them."""
        if self._skips_repeated_load():
            return
        if append and self._head.removals:
            raise ValueError(
                f"{self.spec.name} must be settled before it adopts more files"
            )
        added = {Location(self.warehouse.spark, path).uri(): None for path in paths}
        self._commit(
            Commit({**(self._head.folders if append else {}), **added}, last_key=None)
        )

    def start_from(self, source: Table) -> None:
        """Shallow-clone ``source``, including its tombstones and surrogate key high-water mark."""
        folders, removals = (
            {source._locate(path).uri(): value for path, value in manifest.items()}
            for manifest in (source._head.folders, source._head.removals)
        )
        self._commit(
            replace(source._head, folders=folders, removals=removals, marks={})
        )

    def compact(self) -> WriteResult:
        """Compact the table into fewer, evenly sized files. Useful after many small appends."""
        return self.replace(
            self.read() if self.spec.partition else self.read().hint("rebalance")
        )

    @property
    def is_partitioned(self) -> bool:
        """Whether each data directory holds one partition. Imported files may span several."""
        return (
            self.spec.partition is not None and None not in self._head.folders.values()
        )

    @property
    def _has_had_load(self) -> bool:
        load = self.warehouse.load
        return load is not None and self.mark(load.job) == load.position

    def _skips_repeated_load(self) -> bool:
        if self._has_had_load:
            self.warehouse.load.skipped.add(self.spec.name)
        return self._has_had_load

    def _partition_value(self) -> Column:
        return expr(self.spec.partition).cast("string")

    def _conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        exprs = {**self.spec.defaults, **{name: name for name in df.columns}}
        return df.selectExpr(
            *(
                f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
                for name, dtype in {
                    **self.spec.columns,
                    **dict.fromkeys(extra_cols, "string"),
                }.items()
            )
        )

    def _locate(self, path: str) -> Location:
        return (
            Location(self.warehouse.spark, path) if ":/" in path else self.home / path
        )

    def _scan(self, partitions: Collection[str] | None, *extra_ddl: str) -> DataFrame:
        spark = self.warehouse.spark
        paths = self.paths(partitions)
        schema = ", ".join([self.spec.schema, *extra_ddl])
        if not paths:
            empty_expr = f"inline(CAST(NULL AS array<struct<{schema}>>))"
            return spark.range(0).selectExpr(empty_expr).limit(0)
        df = spark.read.schema(schema).parquet(*paths)
        if partitions is not None and not self.is_partitioned:
            return df.filter(self._partition_value().isin(list(partitions)))
        return df

    def _removed_keys(self) -> DataFrame:
        key = self.spec.key
        reader = self.warehouse.spark.read.schema(
            f"{key} {self.spec.columns[key]}, {GENERATION_DDL}"
        )
        tombstones_df = reader.parquet(
            *(self._locate(path).path for path in self._head.removals)
        )
        return tombstones_df.toDF("removed_key", "removed_in")

    def _against_removals(self, df: DataFrame, how: str) -> DataFrame:
        is_deleted = f"{self.spec.key} = removed_key AND coalesce({GENERATION_COLUMN}, 0) < removed_in"
        return df.join(self._removed_keys(), expr(is_deleted), how)

    def _settled(self) -> Commit:
        """Rewrite the affected partitions without tombstoned rows and return the pending commit.

        Only rows matching a Bloom filter of the deleted keys are joined to the tombstones, and
        only once. All other rows in the affected partitions are rewritten without a shuffle.
        """
        with ScratchDir(self.warehouse.spark) as scratch:
            hashes_df = self._removed_keys().select(
                xxhash64("removed_key").alias(KEY_HASH_COLUMN)
            )
            bloom_filter = scratch.hold(build_bloom_filter(hashes_df, KEY_HASH_COLUMN))

            def scan_and_split(
                partitions: Collection[str] | None,
            ) -> tuple[DataFrame, DataFrame]:
                df = self._scan(partitions, GENERATION_DDL).withColumn(
                    KEY_HASH_COLUMN, xxhash64(self.spec.key)
                )
                return split_by_bloom_filter(df, bloom_filter, KEY_HASH_COLUMN)

            candidates_df, _ = scan_and_split(None)
            partition = self._partition_value() if self.is_partitioned else lit("")
            live_row = when(isnull("removed_key"), struct(*self.spec.columns))
            joined_df = self._against_removals(candidates_df, "left")
            joined_df = scratch.hold(
                joined_df.select(
                    partition.alias(PARTITION_COLUMN), live_row.alias("kept")
                )
            )

            affected_partitions, live_df = None, joined_df.filter("kept IS NOT NULL")
            if self.is_partitioned:
                affected_df = (
                    joined_df.filter("kept IS NULL").select(PARTITION_COLUMN).distinct()
                )
                affected_partitions = {row[0] for row in affected_df.collect()}
                live_df = live_df.filter(
                    col(PARTITION_COLUMN).isin(list(affected_partitions))
                )
                live_df = live_df.hint("rebalance", PARTITION_COLUMN)
            _, unmatched_df = scan_and_split(affected_partitions)
            df = unmatched_df.select(*self.spec.columns).unionByName(
                live_df.select("kept.*")
            )
            return replace(
                self._replaced(df, affected_partitions, gather=False), removals={}
            )

    def _replaced(
        self, df: DataFrame, partitions: Collection[str] | None, gather: bool
    ) -> Commit:
        if partitions and not self.is_partitioned:
            raise ValueError(
                f"{self.spec.name} must be replaced whole before it is by partition"
            )
        retained = {
            path: partition
            for path, partition in self._head.folders.items()
            if partitions is not None and partition not in partitions
        }
        added, result, last_key = self._write(df, gather)
        removals = self._head.removals if retained else {}
        return Commit(
            {**retained, **added}, last_key, written=result, removals=removals
        )

    def _stamped(self, df: DataFrame) -> DataFrame:
        next_generation = lit(self._head.generation + 1)
        return (
            df.withColumn(GENERATION_COLUMN, next_generation) if self.spec.key else df
        )

    def _write(
        self, df: DataFrame, gather: bool = True
    ) -> tuple[dict[str, str | None], WriteResult, int]:
        """Write a new directory and return its data paths, row counts and key high-water mark."""
        spark = self.warehouse.spark
        df = self._stamped(self._conform(df, CHANGE_COLUMN))
        if self.spec.partition:
            df = df.withColumn(PARTITION_COLUMN, expr(self.spec.partition))
            df = df.hint("rebalance", PARTITION_COLUMN) if gather else df

        # Assign keys and collect metrics in the write tasks, after the last shuffle. A retried task
        # replaces its entire output, so keys stay unique and rows are not double-counted.
        identity_col, last_key = self.spec.identity, 0
        if identity_col:
            last_key = self.last_key()
            if last_key >= KEY_LIMIT:
                raise OverflowError(f"{self.spec.name} has used up its surrogate keys")
            shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            num_tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
            # Interleave keys across tasks so that the key range grows with the row count.
            row_index = monotonically_increasing_id().bitwiseAND(2**ROW_BITS - 1)
            new_key = row_index * num_tasks + spark_partition_id() + (last_key + 1)
            df = df.coalesce(num_tasks).withColumn(
                identity_col, coalesce(identity_col, new_key)
            )
        observation = Observation()
        df = df.observe(
            observation,
            expr("count(1) AS rows"),
            expr(f"count_if({CHANGE_COLUMN} = '{INSERTED}') AS inserted"),
            expr(f"count_if({CHANGE_COLUMN} = '{UPDATED}') AS updated"),
            expr(f"greatest(max({identity_col or 0}), {last_key}) AS last_key"),
        )

        target = self.home.own_child()
        name = _basename(target)
        df.drop(CHANGE_COLUMN).write.parquet(
            target.path,
            partitionBy=self.spec.partition and PARTITION_COLUMN,
            compression=COMPRESSION,
        )
        *counts, last_key = observation.get.values()
        result = WriteResult(*counts)
        if self.spec.partition:
            parts = target.names(f"{PARTITION_COLUMN}=*")
            return (
                {f"{name}/{part}": part.partition("=")[2] for part in parts},
                result,
                last_key,
            )
        return ({name: None} if result.rows else {}), result, last_key

    def _commit(self, commit: Commit) -> WriteResult:
        """Commit the next version. Fails if a concurrent writer has already committed it."""
        marks = {**self._head.marks, **commit.marks}
        if load := self.warehouse.load:
            marks[load.job] = load.position
        generation = max(self._head.generation, commit.generation) + 1
        commit = replace(commit, marks=marks, generation=generation)
        self._commits.publish_json(_commit_name(self.version + 1), asdict(commit))
        self.version += 1
        self._head = commit
        log.info("%s.%s: %s", self.spec.layer, self.spec.name, commit.written)
        return self.last_write()


def _basename(location: Location) -> str:
    return location.path.rpartition("/")[2]


def _commit_name(version: int) -> str:
    return f"{version:08d}.json"
