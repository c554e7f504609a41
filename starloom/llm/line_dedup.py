"""Deduplicate lines across a corpus by exact match or edit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.llm.columns import WORD_PATTERN, document_key, let
from starloom.llm.edit_join import (
    BUCKET_SIZE,
    segment_probes,
    find_near_duplicate_lines,
)
from starloom.llm.joins import BLOOM_WORDS, bloom_join, join_document_results
from starloom.operators.joins import skew_safe_join
from starloom.sources.scratch import ScratchDir, materialize


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 24,
    bucket_size: int = BUCKET_SIZE,
    sieve_words: int = BLOOM_WORDS,
) -> DataFrame:
    """Remove duplicate lines from ``text``; count them in ``n_equal_lines`` and ``n_near_lines``.

    A line is removed if it equals an earlier line in the same or a preceding document. It is also
    removed if it is within ``max_edits`` of an earlier line and both have at least ``min_chars``
    characters; in shorter lines, a few edits change the meaning. Text is split on line feeds, and
    lines without words are kept. ``bucket_size`` and ``sieve_words`` only affect the query plan.

    Every row is kept, even if all its lines are removed. Null and empty texts are unchanged. Rows
    with the same id and text count as one document and get the same result. Null ids sort last.
    Lines are compared without truncation. Existing columns with the output names are overwritten.
    """
    lines = _explode_lines(docs)
    probes = segment_probes(col("line"), max_edits)["bucket"]
    buckets = when(length("line") >= min_chars, probes).alias("buckets")
    with ScratchDir(docs.sparkSession) as scratch:
        hashes = scratch.hold(lines.select("place", "hash", "check", buckets))

        # Most lines share no segment with another line, so their text never needs to be shuffled.
        candidate_hashes = scratch.hold(
            _find_candidate_hashes(hashes, scratch, sieve_words)
        )
        candidates = (
            bloom_join(lines, candidate_hashes, "hash", sieve_words)
            .filter(length("line") >= min_chars)
            .groupBy("line")
            .agg(F.min("place").alias("place"))
        )
        near_duplicates = find_near_duplicate_lines(
            scratch.hold(candidates), max_edits, scratch, bucket_size
        )

        exact_duplicates = _find_exact_duplicates(hashes).selectExpr(
            "place", "true AS is_equal"
        )
        removals = materialize(
            exact_duplicates.union(near_duplicates.selectExpr("place", "false"))
            .groupBy(col("place.document").alias("key"))
            .agg(
                expr("collect_set(place.number) FILTER (WHERE is_equal) AS equal"),
                expr("collect_set(place.number) FILTER (WHERE NOT is_equal) AS near"),
            )
        )
    # Avoid a broadcast join: the row count grows with the corpus and the row size is unbounded.
    return join_document_results(
        docs, document_key(), removals.hint("merge"), _drop_lines
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return each ``line`` with a word, its ``place`` and a 128-bit hash (``hash``, ``check``)."""
    numbered_lines = posexplode(split("text", "\n")).alias("number", "line")
    return (
        docs.select(document_key().alias("document"), "text")
        .select("document", numbered_lines)
        .filter(col("line").rlike(WORD_PATTERN))
        .select(
            "line",
            struct("document", "number").alias("place"),
            xxhash64("line").alias("hash"),
            xxhash64(octet_length("line"), "line").alias("check"),
        )
    )


def _find_exact_duplicates(hashes: DataFrame) -> DataFrame:
    duplicate_hashes = (
        hashes.groupBy("hash", "check")
        .agg(F.min("place").alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return skew_safe_join(hashes, duplicate_hashes, ["hash", "check"]).filter(
        "place > first"
    )


def _find_candidate_hashes(
    hashes: DataFrame, scratch: ScratchDir, sieve_words: int
) -> DataFrame:
    """Return the ``hash`` of each line that shares a bucket with a different line."""
    entries = hashes.select("hash", explode("buckets").alias("bucket"))
    bucket_flags = entries.groupBy("bucket").agg(
        (F.min("hash") < F.max("hash")).alias("is_mixed")
    )
    shared_buckets = scratch.hold(bucket_flags.filter("is_mixed").select("bucket"))
    return (
        bloom_join(entries, shared_buckets, "bucket", sieve_words)
        .select("hash")
        .distinct()
    )


def _drop_lines(removal: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        indices = sequence(lit(0), size(lines) - 1)
        retained_indices = array_except(
            indices, concat(removal["equal"], removal["near"])
        )
        return array_join(
            transform(retained_indices, lambda index: get(lines, index)), "\n"
        )

    text = when(removal.isNull(), col("text")).otherwise(
        let(split("text", "\n"), rebuild_text)
    )
    counts = (
        coalesce(array_size(removal[kind]), lit(0))
        .cast("long")
        .alias(f"n_{kind}_lines")
        for kind in ("equal", "near")
    )
    return struct(text.alias("text"), *counts)
