"""Join, Bloom filter and union helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
)

MAX_PARTITIONS = 1_000_000
# Maximum rows in a Bloom filter, each holding two longs. About 50 MB as a hash table.
BLOOM_WORDS = 2**20
BLOOM_BITS_PER_KEY = 3


def skew_safe_join(
    df: DataFrame, aggregated: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame that may have hot keys to one aggregated by the join key.

    Spark broadcasts ``aggregated`` if its measured size is small. Otherwise adaptive query execution
    splits the skewed partitions of ``df``, unless the join shares a stage with an upstream or
    downstream aggregate on the same key. Clearing the partitioning information before and after the
    join gives it its own stage.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return _clear_partitioning(df.join(_clear_partitioning(aggregated), keys, how))


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``other``. Null keys never match."""
    return skew_safe_join(df, other.select(key).distinct(), key, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key does not exist in ``other``. Null keys never match."""
    return skew_safe_join(df, other.select(key).distinct(), key, "left_anti")


def build_bloom_filter(
    df: DataFrame, hash_column: str, num_words: int = BLOOM_WORDS
) -> DataFrame:
    """Build a blocked Bloom filter from 64-bit hashes, each of which sets a few bits in one word."""
    word_index, mask = _bloom_word_and_mask(hash_column, num_words)
    return df.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )


def split_by_bloom_filter(
    df: DataFrame,
    bloom_filter: DataFrame,
    hash_column: str,
    num_words: int = BLOOM_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against the Bloom filter.

    ``df`` is not shuffled. The false positive rate rises as the filter fills up.
    """
    word_index, mask = _bloom_word_and_mask(hash_column, num_words)
    may_match = (word_index == col("sieve_word")) & (
        mask.bitwiseAND(bitwise_not("sieve_bits")) == 0
    )
    # Spark would push an anti join below the hash projection and recompute the hash for each use.
    misses = df.join(broadcast(bloom_filter), may_match, "left").filter(
        "sieve_word IS NULL"
    )
    return df.join(broadcast(bloom_filter), may_match).drop(
        *bloom_filter.columns
    ), misses.drop(*bloom_filter.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _bloom_word_and_mask(hash_column: str, num_words: int) -> tuple[Column, Column]:
    word_index = pmod(shiftright(hash_column, 6 * BLOOM_BITS_PER_KEY), lit(num_words))
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_column}, {6 * i}) & 63))"
        for i in range(BLOOM_BITS_PER_KEY)
    )
    return word_index, expr(" | ".join(bit_exprs))


def _clear_partitioning(df: DataFrame) -> DataFrame:
    """Hide the partitioning from the planner. Coalescing to a higher partition count moves no data."""
    return df.coalesce(MAX_PARTITIONS)
