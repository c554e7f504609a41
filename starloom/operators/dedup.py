"""Deduplication by key. Uses aggregates so that hot keys are reduced before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from starloom.operators.joins import (
    skew_safe_join,
    build_bloom_filter,
    split_by_bloom_filter,
)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return each key's greatest row by ``order``, breaking ties on the other columns, nulls lowest."""
    max_row = F.max(struct(*_sort_columns(df, keys, order))).alias("best")
    return df.groupBy(*keys).agg(max_row).select(*keys, "best.*")


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like :func:`greatest_per_key`, adding ``row_count`` and ``variant_count`` per key."""
    variants = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    per_key = variants.groupBy(*keys).agg(
        F.max(struct(*_sort_columns(df, keys, order))).alias("best"),
        F.sum("copies").alias("row_count"),
        count("*").alias("variant_count"),
    )
    return per_key.select(*keys, "best.*", "row_count", "variant_count")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop duplicates like ``distinct``, for flat, deterministic input with few duplicates.

    Counts row hashes first and shuffles only the rows whose hash may be duplicated. This takes
    three scans instead of one, and each scan must return the same rows.
    """
    # Adding zero normalises -0.0 to 0.0, as grouping does.
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    normalized = {
        name: col(name) + lit(0).cast(df.schema[name].dataType)
        for name in float_columns
    }
    hashed = df.withColumns(normalized).withColumn("row_hash", xxhash64(*df.columns))
    duplicate_hashes = (
        hashed.groupBy("row_hash").agg(count("*").alias("copies")).filter("copies > 1")
    )
    candidates, unique = split_by_bloom_filter(
        hashed, build_bloom_filter(duplicate_hashes, "row_hash"), "row_hash"
    )
    return unique.drop("row_hash").unionByName(candidates.drop("row_hash").distinct())


def summarize_key_conflicts(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row's ``columns`` per key, with a ``row_count`` and a ``conflicting`` flag."""
    values = struct(*columns)
    per_key = df.groupBy(key).agg(
        F.max(values).alias("best"),
        count("*").alias("row_count"),
        (F.min(values) != F.max(values)).alias("conflicting"),
    )
    return per_key.select(key, "best.*", "row_count", "conflicting")


def find_superseded_rows(
    df: DataFrame,
    keys: Sequence[str],
    surrogate_key: str,
    survivor_agg: Column | None = None,
) -> DataFrame:
    """Return the duplicates to remove, with the surviving row's surrogate key as ``survivor_sk``.

    ``survivor_agg`` is an aggregate that picks the surrogate key to keep, by default the highest.
    """
    survivor_agg = F.max(surrogate_key) if survivor_agg is None else survivor_agg
    per_key = df.groupBy(*keys).agg(
        survivor_agg.alias("survivor_sk"), count("*").alias("rivals")
    )
    duplicates = skew_safe_join(df, per_key.filter("rivals > 1"), keys)
    return duplicates.filter(f"{surrogate_key} <> survivor_sk").select(
        *df.columns, "survivor_sk"
    )


def _sort_columns(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[str]:
    return [*order, *(name for name in df.columns if name not in (*keys, *order))]
