"""Global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starloom.operators.joins import union_by_name
from starloom.sources.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], summed: str | None = None
) -> DataFrame:
    """Add ``position``: a consecutive, 1-based row number by ``order``, which must have no ties.

    If ``summed`` names a column, also add its ``running_total`` and ``grand_total``.

    Rows are range-partitioned, numbered within each partition, and offset by the row count of the
    preceding partitions. The sorted rows are materialised first, because recomputing the sort could
    produce different partition boundaries.
    """
    numbered = df.orderBy(*order).withColumns(
        {
            "range": spark_partition_id(),
            "position": monotonically_increasing_id().bitwiseAND(2**ROW_BITS - 1) + 1,
        }
    )
    numbered = materialize(numbered)

    partition_totals = numbered.groupBy("range").agg(
        count("*").alias("rows"), F.sum(summed or lit(0)).alias("total")
    )
    running_window = Window.orderBy("range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_totals.select(
        "range",
        (F.sum("rows").over(running_window) - col("rows")).alias("rows_before"),
        (F.sum("total").over(running_window) - col("total")).alias("total_before"),
        F.sum("total").over(full_window).alias("grand_total"),
    )
    # Safe to broadcast: ``offsets`` has one small row per shuffle partition.
    joined = numbered.join(broadcast(offsets), "range")
    new_columns = [(col("rows_before") + col("position")).alias("position")]
    if summed:
        local_running_total = F.sum(summed).over(
            Window.partitionBy("range").orderBy("position")
        )
        new_columns += [
            (col("total_before") + local_running_total).alias("running_total"),
            "grand_total",
        ]
    return joined.select(*df.columns, *new_columns)


def assign_surrogate_keys(
    ids: DataFrame, existing: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Assign each distinct id a deterministic surrogate key and an ``is_new`` flag.

    Ids found in ``existing`` reuse their lowest surrogate key. New ids are numbered consecutively in
    ascending order, starting after the highest key in use.
    """
    max_key = coalesce(existing.agg(F.max(surrogate_key)).scalar(), lit(0))
    requested_ids = ids.select(natural_key, lit(True).alias("is_wanted"))
    key_mapping = materialize(
        union_by_name([requested_ids, existing.select(natural_key, surrogate_key)])
        .groupBy(natural_key)
        .agg(
            F.min(surrogate_key).alias(surrogate_key),
            bool_or("is_wanted").alias("is_wanted"),
        )
        .filter("is_wanted")
    )
    is_new = isnull(surrogate_key)
    matched_ids = key_mapping.filter(~is_new).select(
        natural_key, surrogate_key, lit(False).alias("is_new")
    )
    new_ids = with_global_row_number(
        key_mapping.filter(is_new).select(natural_key), [natural_key]
    )
    return matched_ids.union(
        new_ids.select(natural_key, max_key + col("position"), lit(True))
    )
