"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    greatest,
    isnull,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Return a deterministic document key for joining and sorting. The key is never null."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than on each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def ngram_hashes(items: Column, n: int) -> Column:
    """Return a 64-bit hash for each n-gram of ``items``, in order.

    Each pass combines pairs of n-grams to double their length, so this takes log2(n) passes.
    """
    if n < 1:
        raise ValueError("a window has at least one item")
    if n == 1:
        return transform(items, lambda item: xxhash64(item))

    def extend_ngrams(ngrams: Column, step: int) -> Column:
        count = greatest(size(ngrams) - step, lit(0))
        return zip_with(
            F.slice(ngrams, 1, count),
            F.slice(ngrams, 1 + step, count),
            lambda a, b: xxhash64(a, b),
        )

    ngram_length = 1
    while ngram_length < n:
        step = min(ngram_length, n - ngram_length)
        items = let(items, partial(extend_ngrams, step=step))
        ngram_length = ngram_length + step
    return items


def unique_column_name(df: DataFrame, candidate: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, overwriting any with the same names.

    The struct is emitted by a generator, so downstream filters and projections cannot recompute it.
    """
    temp_col = unique_column_name(df, "record")
    return flatten_struct(
        df.withColumn(temp_col, explode_outer(array(struct_expr))), temp_col
    )


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with one column per field."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in fields}).drop(
        struct_col
    )
