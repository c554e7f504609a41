"""Joins between documents and the narrow tables that operators derive from them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, pmod, sequence, struct

from starloom.llm.columns import unique_column_name, with_struct_fields
from starloom.operators.joins import (
    BLOOM_WORDS,
    skew_safe_join,
    build_bloom_filter,
    split_by_bloom_filter,
)


def join_document_results(
    docs: DataFrame,
    join_key: Column,
    results: DataFrame,
    build_output: Callable[[Column], Column] = lambda result: result,
) -> DataFrame:
    """Left join ``results`` to the documents and add the fields of ``build_output(result)``.

    ``results`` must be unique on its ``key`` column. ``result`` is a struct of its remaining
    columns, or null for an unmatched document.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    value_cols = [name for name in results.columns if name != "key"]
    packed_results = results.select(
        col("key").alias(key_col), struct(*value_cols).alias(result_col)
    )
    joined = skew_safe_join(
        docs.withColumn(key_col, join_key), packed_results, key_col, "left"
    )
    return with_struct_fields(joined, build_output(col(result_col))).drop(
        key_col, result_col
    )


def bloom_join(
    df: DataFrame, lookup_df: DataFrame, on: str, sieve_words: int = BLOOM_WORDS
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, a materialized table that is unique on the 64-bit hash ``on``.

    A Bloom filter is applied first, so few unmatched rows are shuffled.
    """
    return skew_safe_join(
        bloom_prefilter(df, lookup_df, on, sieve_words), lookup_df, on
    )


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, on: str, sieve_words: int = BLOOM_WORDS
) -> DataFrame:
    """Keep all rows whose 64-bit hash ``on`` may be in ``lookup_df``, without shuffling ``df``.

    Uses a blocked Bloom filter: each lookup hash sets a few bits in one of ``sieve_words`` words,
    which bounds the broadcast size regardless of the number of hashes. The false positive rate is
    4% at eight hashes per word, about 50% at 32, and 100% at several hundred.
    """
    return split_by_bloom_filter(
        df, build_bloom_filter(lookup_df, on, sieve_words), on, sieve_words
    )[0]


def assign_tiles(
    key: Column, bucket_size: Column, tile_size: int
) -> tuple[Column, Column]:
    """Return a key's tile index and an array of all tile indices in its bucket.

    Each tile has about ``tile_size`` rows, so comparing tiles pairwise spreads a bucket over many
    tasks of bounded size.
    """
    num_tiles = ceil(bucket_size / tile_size).cast("int")
    return pmod(F.hash(key), num_tiles), sequence(lit(0), num_tiles - 1)
