"""Document fingerprints: bottom-k (KMV) sketches of word shingles.

The k smallest hashes are a uniform, consistent sample of a text's distinct shingles. Sketches can
therefore be merged to represent a union, or compared to estimate set overlap (Broder 1997; Beyer
et al. 2007). A sketch is an array of 64-bit integers in ascending order. A sketch with fewer than
k entries contains its entire set, so results computed from such sketches are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    least,
    lit,
    lower,
    lpad,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starloom.llm.columns import (
    let,
    unique_column_name,
    text_or_empty,
    ngram_hashes,
    with_struct_fields,
    split_words,
)

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
LOWEST_HASH, HIGHEST_HASH = -(2**63), 2**63 - 1


def compute_sketch(
    text: Column, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a text's lowercased shingles.

    Text with fewer than ``shingle_words`` words forms one shingle. Null or blank text has none.
    """

    def hash_shingles(tokens: Column) -> Column:
        single_shingle = F.slice(array(xxhash64(tokens)), 1, F.size(tokens))
        is_short = F.size(tokens) < shingle_words
        return when(is_short, single_shingle).otherwise(
            ngram_hashes(tokens, shingle_words)
        )

    tokens = transform(split_words(coalesce(text, lit(""))), lambda word: lower(word))
    return _bottom_k(let(tokens, hash_shingles), size)


def with_sketch(
    docs: DataFrame, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``sketch`` of each full text and its estimated distinct shingle count ``n_shingles``.

    Rows are processed independently, so identical texts get identical sketches, and duplicates and
    null ids need no special handling. Null or empty text yields an empty sketch. Existing columns
    with the same names as the output columns are overwritten.
    """
    sketch_struct = struct(
        compute_sketch(text_or_empty(), size, shingle_words).alias("sketch")
    )
    return with_struct_fields(docs, sketch_struct).withColumn(
        "n_shingles", estimate_distinct_count(col("sketch"), size)
    )


def merge_sketches(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets."""
    return F.slice(sort_array(array_union(a, b)), 1, size)


def merge_sketches_by_group(
    df: DataFrame, group_cols: Sequence[str], size: int = SKETCH_SIZE
) -> DataFrame:
    """Return one merged ``sketch`` per group, such as a book's parts or a source's documents.

    For sizes up to 1,000, Spark also applies the rank limit before the shuffle, so each task
    shuffles only its smallest hashes. Null keys form their own group.
    """
    hash_col = unique_column_name(df, "value")
    rank_col = unique_column_name(df, "rank")
    window = Window.partitionBy(*group_cols).orderBy(asc_nulls_last(hash_col))
    return (
        df.select(*group_cols, explode_outer("sketch").alias(hash_col))
        .distinct()
        .withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) <= size)
        .groupBy(*group_cols)
        .agg(sort_array(collect_list(hash_col)).alias("sketch"))
    )


def estimate_distinct_count(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about 1 / sqrt(size)."""
    hash_space_fraction = (
        array_max(sketch).cast("double") - float(LOWEST_HASH) + 1
    ) / 2.0**64
    return when(F.size(sketch) < size, F.size(sketch)).otherwise(
        (size - 1) / hash_space_fraction
    )


def estimate_jaccard(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
    return _intersection_ratio(array_union(a, b), a, b, size)


def estimate_containment(
    query: Column, reference: Column, size: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``. Returns 1 for an empty query.

    Returns null if the query is so much smaller that the reference sketch covers none of its hashes.
    """
    return _intersection_ratio(query, query, reference, size)


def to_hex(sketch: Column) -> Column:
    """Format a sketch as a hex string with 16 digits per hash."""
    return lower(array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), ""))


def _intersection_ratio(sample: Column, a: Column, b: Column, size: int) -> Column:
    def hash_threshold(sketch: Column) -> Column:
        """Return the threshold up to which a sketch contains every hash in its set."""
        return coalesce(get(sketch, size - 1), lit(HIGHEST_HASH))

    common_threshold = least(hash_threshold(a), hash_threshold(b))
    sample_count = let(
        common_threshold,
        lambda threshold: F.size(F.filter(sample, lambda h: h <= threshold)),
    )
    ratio = try_divide(F.size(array_intersect(a, b)), sample_count)
    return coalesce(ratio, when(F.size(sample) == 0, 1.0))


def _bottom_k(hashes: Column, size: int) -> Column:
    """Return the ``size`` smallest distinct hashes. A loose cutoff usually avoids a full sort."""

    def select_candidates(all_hashes: Column) -> Column:
        fraction = least(2.0 * size / (F.size(all_hashes) + 1), lit(0.999))
        cutoff = (fraction * 2.0**64 + float(LOWEST_HASH)).cast("long")
        below_cutoff = let(
            cutoff,
            lambda threshold: array_distinct(
                F.filter(all_hashes, lambda h: h <= threshold)
            ),
        )
        candidates_or_null = let(
            below_cutoff,
            lambda candidates: when(F.size(candidates) >= size, candidates),
        )
        return coalesce(candidates_or_null, array_distinct(all_hashes))

    return F.slice(sort_array(let(hashes, select_candidates)), 1, size)
