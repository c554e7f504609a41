"""Test helpers for building small input datasets and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager, suppress
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starloom import model

SNAPSHOT_TABLES = (
    *(dataset.feed for dataset in model.DATASETS),
    model.CSV_FILES,
    model.JSON_RECORDS,
    model.CUSTOMER_UPDATES,
    model.ORDER_UPDATES,
    model.ERASURE_REQUESTS,
    *model.STAR_TABLES,
)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_arrow_table(columns, rows) -> pa.Table:
    """Create an Arrow table from tuples in column order or dicts. Missing keys become nulls."""
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, schema: model.TableSpec | str, rows):
    if isinstance(schema, str):
        columns = dict(column.split() for column in schema.split(","))
    else:
        columns = schema.columns
    return spark.createDataFrame(create_arrow_table(columns, rows))


def write_snapshot(folder: Path, **tables) -> str:
    """Write all snapshot tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for spec in SNAPSHOT_TABLES:
        table = create_arrow_table(spec.columns, tables.pop(spec.name, []))
        pq.write_table(table, folder / f"{spec.name}.parquet")
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_shuffle_bytes(spark, action) -> int:
    """Run the action and return the total size in bytes of the new shuffle files left on disk."""

    def get_shuffle_file_sizes() -> dict[Path, int]:
        file_sizes = {}
        for folder in (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
        ):
            for file in Path(folder.getPath()).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    file_sizes[file] = file.stat().st_size
        return file_sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for spec in SNAPSHOT_TABLES:
            conn.sql(f"CREATE VIEW {spec.name} AS FROM '{folder}/{spec.name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def to_records(result) -> list[dict]:
    """Convert a DataFrame or Arrow table to dicts, normalizing timestamps to naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def read_records(folder: str, table_name: str) -> list[dict]:
    return to_records(pq.read_table(f"{folder}/{table_name}.parquet"))


def rows(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of rows to sorted tuples, with nulls first."""
    records = result if isinstance(result, list) else to_records(result)
    tuples = [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in records
    ]
    return sorted(tuples, key=lambda row: [_sort_key(value) for value in row])


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows and duplicate counts match, ignoring order and small float differences."""
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def check_and_mask_new_keys(
    records: list[dict], key_column: str, existing_keys
) -> list[dict]:
    """Assert unique, non-null keys and null out those above the existing max, which are arbitrary."""
    keys = [row[key_column] for row in records]
    max_existing_key = max(existing_keys, default=0)
    assert None not in keys and len(set(keys)) == len(keys)
    return [
        {**row, key_column: None} if row[key_column] > max_existing_key else row
        for row in records
    ]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(value):
    return value is not None, round(value, 6) if isinstance(value, float) else value


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-9)
    return actual == expected
