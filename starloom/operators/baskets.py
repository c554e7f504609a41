"""Exact frequent item pair mining that scales to very large baskets.

A basket is the set of items one buyer bought on one day. Each buyer's days are grouped into 64-day
*blocks* (the ``page`` column), with one *bitmap* per item marking the days it was bought. The number
of baskets two items share in a block is the bit count of the AND of their bitmaps.

Two lossless pruning steps limit the candidate pairs. Infrequent items are dropped, since a pair's
support cannot exceed that of its items. *Dense* blocks (the ``crowded`` column) only generate pairs
that could reach minimum support from dense blocks alone; any other frequent pair also occurs in a
sparse block, and only needs a lookup in the dense ones. Large blocks are self-joined in tiles, so
no single task processes one in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from starloom.operators.joins import skew_safe_join
from starloom.sources.scratch import materialize

DENSE_BLOCK_ITEMS = 32
ITEMS_PER_TILE = 256
BLOCK_KEYS = ["buyer", "page"]
PAIR_COLUMNS = ["item_a", "item_b", "baskets_a", "baskets_b"]


def frequent_pairs(
    purchases: DataFrame,
    min_baskets: int,
    support_denominator: int,
    dense_block_items: int = DENSE_BLOCK_ITEMS,
    items_per_tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return the item pairs that meet minimum support, given ``(buyer, day, item)`` rows.

    A pair must occur in at least ``min_baskets`` baskets and at least ``1 / support_denominator``
    of all baskets. The result has ``item_a`` < ``item_b``, ``pair_baskets``, ``baskets_a``,
    ``baskets_b`` and ``lift``. ``day`` must be an integer.
    """
    bitmaps = materialize(
        purchases.groupBy("buyer", shiftright("day", 6).alias("page"), "item").agg(
            expr("bit_or(shiftleft(1L, int(day & 63))) AS days")
        )
    )
    blocks = bitmaps.groupBy(*BLOCK_KEYS).agg(bit_or("days").alias("days"))
    total_baskets = blocks.agg(_count_baskets()).first()[0] or 0
    min_support = max(
        min_baskets, (total_baskets + support_denominator - 1) // support_denominator
    )

    bitmaps = materialize(
        _filter_frequent_items(bitmaps, min_support, dense_block_items)
    )
    candidates = _generate_candidate_pairs(bitmaps, min_support, items_per_tile)
    pairs = _add_dense_block_counts(candidates, bitmaps.filter("crowded"), min_support)
    return pairs.filter(f"pair_baskets >= {min_support}").selectExpr(
        "item_a",
        "item_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        f"double(pair_baskets) * {total_baskets} / (double(baskets_a) * baskets_b) AS lift",
    )


def generate_block_pairs(
    bitmaps: DataFrame, items_per_tile: int = ITEMS_PER_TILE
) -> DataFrame:
    """Self-join each block into item pairs, aliased ``a`` and ``b``.

    ``bitmaps`` must have a ``width`` column with the number of items in the block.
    """
    num_splits = ceil(col("width") / items_per_tile)
    item_split = pmod(xxhash64("item"), num_splits)
    all_splits = explode(sequence(lit(0), num_splits - 1))
    # Spark sizes partitions by bytes and would put all tiles in one task despite the join's fan-out.
    num_partitions = int(bitmaps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_keys = [*BLOCK_KEYS, "row", "column"]
    a = bitmaps.select(
        "*", item_split.alias("row"), all_splits.alias("column")
    ).repartition(num_partitions, *tile_keys)
    b = bitmaps.select(
        "*", all_splits.alias("row"), item_split.alias("column")
    ).repartition(num_partitions, *tile_keys)
    return a.alias("a").join(b.alias("b"), tile_keys).filter("a.item < b.item")


def _count_baskets() -> Column:
    return F.sum(bit_count("days"))


def _filter_frequent_items(
    bitmaps: DataFrame, min_support: int, dense_block_items: int
) -> DataFrame:
    """Keep frequent items in blocks with at least two of them, adding item support as ``baskets``."""
    frequent_items = (
        bitmaps.groupBy("item")
        .agg(_count_baskets().alias("baskets"))
        .filter(f"baskets >= {min_support}")
    )
    filtered = skew_safe_join(bitmaps, frequent_items, "item")
    block_sizes = (
        filtered.groupBy(*BLOCK_KEYS).agg(count("*").alias("width")).filter("width > 1")
    )
    return skew_safe_join(filtered, block_sizes, BLOCK_KEYS).withColumn(
        "crowded", col("width") > dense_block_items
    )


def _generate_candidate_pairs(
    bitmaps: DataFrame, min_support: int, items_per_tile: int
) -> DataFrame:
    """Return candidate pairs, each with support between ``counted`` and ``counted + in_crowds``."""
    dense_support = (
        bitmaps.filter("crowded")
        .groupBy("item")
        .agg(_count_baskets().alias("in_crowds"))
    )
    eligible = (
        skew_safe_join(bitmaps, dense_support, "item", "left")
        .fillna(0, "in_crowds")
        .filter(f"NOT crowded OR in_crowds >= {min_support}")
    )
    return (
        generate_block_pairs(eligible, items_per_tile)
        .filter("a.days & b.days <> 0")
        .selectExpr(
            "a.item AS item_a",
            "b.item AS item_b",
            "a.baskets AS baskets_a",
            "b.baskets AS baskets_b",
            "least(a.in_crowds, b.in_crowds) AS in_crowds",
            "a.days & b.days AS days",
        )
        .groupBy(*PAIR_COLUMNS, "in_crowds")
        .agg(_count_baskets().alias("counted"))
        .filter(f"counted + in_crowds >= {min_support}")
    )


def _add_dense_block_counts(
    candidates: DataFrame, dense_bitmaps: DataFrame, min_support: int
) -> DataFrame:
    """Add dense-block basket counts to the candidates that only sparse blocks generated."""
    bitmaps_a = dense_bitmaps.selectExpr("item AS first", *BLOCK_KEYS, "days AS days_a")
    bitmaps_b = dense_bitmaps.selectExpr(
        "item AS item_b", *BLOCK_KEYS, "days AS days_b"
    )
    join_condition = expr(
        f"first = item_a AND in_crowds BETWEEN 1 AND {min_support - 1}"
    )
    return (
        candidates.join(bitmaps_a, join_condition, "left")
        .join(bitmaps_b, ["item_b", *BLOCK_KEYS], "left")
        .groupBy(*PAIR_COLUMNS)
        .agg(
            expr(
                "max(counted) + coalesce(sum(bit_count(days_a & days_b)), 0) AS pair_baskets"
            )
        )
    )
