"""Insert-only and SCD type 1 merges, as pure functions of a target and a source DataFrame.

New rows have a null surrogate key, which the table assigns on write. ``CHANGE_COLUMN`` flags
inserted and updated rows so that the write can count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from starloom.operators.joins import anti_join, skew_safe_join, union_by_name

CHANGE_COLUMN = "row_change"
INSERTED, UPDATED = "inserted", "updated"


def as_inserts(df: DataFrame) -> DataFrame:
    return df.withColumn(CHANGE_COLUMN, lit(INSERTED))


def find_new_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return the source rows whose key is not in the target, flagged as inserts."""
    return as_inserts(anti_join(source, target, key))


def scd1_merge(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert the source into the target. Source values overwrite existing ones, even when null.

    The source must have one row per key. Target columns missing from the source are unchanged.
    """
    value_columns = [name for name in source.columns if name != key]
    source_values = col("delivered")
    joined = skew_safe_join(
        target,
        source.select(key, struct(*value_columns).alias("delivered")),
        key,
        "left",
    )
    target_values = struct(*value_columns)
    merged = joined.withColumns(
        {
            CHANGE_COLUMN: when(source_values != target_values, UPDATED),
            **{
                name: coalesce(source_values, target_values)[name]
                for name in value_columns
            },
        }
    )
    return union_by_name([merged.drop("delivered"), find_new_rows(target, source, key)])
