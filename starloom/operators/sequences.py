"""Skew-safe window operations for keys that may have too many rows for one task.

A window partitioned by key sends all of a key's rows to one task. These operators split each key's
rows into ordered blocks, process the blocks in parallel, and carry over only one value per block.

``block`` must be a non-null expression that is non-decreasing in ``order``, such as the ``range``
column added by :func:`with_range_bucket`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    lag,
    last,
    lit,
    log1p,
    sequence,
    signum,
    spark_partition_id,
    struct,
    when,
)

from starloom.operators.joins import union_by_name
from starloom.sources.scratch import ScratchDir

# Values in one block of a quantile search differ by about 0.1%.
BLOCKS_PER_LOG_UNIT = 1024


def with_range_bucket(
    df: DataFrame, order: Sequence[Column | str], scratch: ScratchDir
) -> DataFrame:
    """Add ``range``: a bucket id that increases with ``order`` and splits the rows about evenly.

    Boundaries are sampled from the data, so even a burst of rows within one instant can be split.
    The result is materialised, because recomputing it could produce different boundaries.
    """
    return scratch.hold(
        df.repartitionByRange(*order).withColumn("range", spark_partition_id())
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's ``columns``, null for a key's first row."""
    values = struct(*columns)
    block_window = Window.partitionBy(*keys, "block").orderBy(*order)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged = df.withColumn("block", block).withColumns(
        {
            "previous": lag(values).over(block_window),
            "block_end": last(values).over(full_window),
        }
    )
    # The first rows of a key's blocks share a window partition. Other rows stay partitioned by block.
    boundary_window = Window.partitionBy(
        *keys, when(isnotnull("previous"), col("block"))
    )
    previous_block_end = lag("block_end").over(boundary_window.orderBy("block"))
    return lagged.select(
        *df.columns, coalesce("previous", previous_block_end).alias("previous")
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    aggregate: Callable[[str], Column],
    value: Column,
) -> DataFrame:
    """Add ``running``: the cumulative sum, min or max of ``value``, including this row and its ties."""
    data_rows = df.withColumns({"block": block, "value": value, "is_row": lit(True)})
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        data_rows.groupBy(*keys, "block")
        .agg(aggregate("value").alias("value"))
        .withColumn("value", aggregate("value").over(preceding_window))
        .filter("value IS NOT NULL")
    )
    # Seed each block with an extra first row holding the aggregate of all preceding blocks.
    block_window = Window.partitionBy(*keys, "block").orderBy(
        asc_nulls_first("is_row"), *order
    )
    return (
        union_by_name([data_rows, seed_rows])
        .withColumn("running", aggregate("value").over(block_window))
        .filter("is_row")
        .select(*df.columns, "running")
    )


def exact_quantiles(df: DataFrame, key: str, value: str, parts: int) -> DataFrame:
    """Compute exact quantiles per key, e.g. ``parts=2`` for the median or ``parts=5`` for quintiles.

    Returns one row per key and ``cut`` (1 to ``parts`` - 1), with the key's row count as ``total``
    and the value at ascending rank ceiling(total * cut / parts). Per-block counts locate the block
    containing each quantile, and only that block is sorted. Keys and values must not be null.
    """
    block = signum(value) * floor(log1p(F.abs(value)) * BLOCKS_PER_LOG_UNIT)
    value_counts = (
        df.groupBy(key, value).count().withColumn("block", block.cast("bigint"))
    )

    running_window = Window.partitionBy(key).orderBy("block")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = value_counts.groupBy(key, "block").agg(F.sum("count").alias("size"))
    blocks = blocks.withColumns(
        {
            "below": F.sum("size").over(running_window) - col("size"),
            "total": F.sum("size").over(full_window),
        }
    )
    quantile_blocks = (
        blocks.withColumn("cut", explode(sequence(lit(1), lit(parts - 1))))
        .withColumn("rank", expr(f"(total * cut + {parts - 1}) div {parts} - below"))
        .filter("rank BETWEEN 1 AND size")
        .select(key, "block", "cut", "rank", "total")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(key, "block", "cut").orderBy(value)
    )
    return (
        value_counts.join(quantile_blocks, [key, "block"])
        .withColumn("reached", cumulative_count)
        .filter("reached - count < rank AND rank <= reached")
        .select(key, "cut", "total", value)
    )
