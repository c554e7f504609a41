"""A partition-based edit distance join, based on Li et al., "Pass-Join" (2011).

If a line is split into k + 1 segments, any k edits leave some segment i unchanged, with at most i
edits before it and k - i after it. Each line is therefore indexed by its segments and probes the
index with the few substrings that could match another line's unchanged segment. Lines of similar
length use the same segmentation, so one probe covers several lengths.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    call_function,
    col,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    overlay,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.llm.columns import let, with_struct_fields
from starloom.llm.edit_distance import banded_distance, common_prefix_length
from starloom.llm.joins import assign_tiles
from starloom.operators.joins import skew_safe_join, union_by_name
from starloom.sources.scratch import ScratchDir

BUCKET_SIZE = 512
MAX_REFINEMENTS = 2
MAX_DELETION_VARIANTS = 200
# Texts shorter than this are segmented by their exact length.
EXACT_LENGTHS = 16


def segment_probes(text: Column, max_edits: int, shortest: int = 0) -> Column:
    """Return an array of probes, one for each substring to look up in the segment index.

    Each has a ``bucket``, ``start``, ``size`` and ``is_segment``, which flags the text's own
    segments. No probes are generated for candidate lengths below ``shortest``.
    """
    num_segments = max_edits + 1
    max_shifts = {
        segment: min(segment, max_edits - segment) for segment in range(num_segments)
    }
    shifts = [
        (segment, shift)
        for segment, max_shift in max_shifts.items()
        for shift in range(-max_shift, max_shift + 1)
    ]

    def probes_for_length(length: Column) -> Column:
        def probes_for_class(length_class: Column) -> Column:
            segment_size = (length_class / num_segments).cast("int")

            def build_probe(segment: int, shift: int) -> Column:
                # Anchor each segment to the nearer end of the text, where fewer edits can shift it.
                from_start = 2 * segment <= max_edits
                start = (
                    segment * segment_size
                    if from_start
                    else length - (num_segments - segment) * segment_size
                )
                start = greatest(start + shift, lit(0))
                substring = F.substring(text, start + 1, segment_size)
                is_segment = (
                    lit(False) if shift else length_class == _length_class(length)
                )
                return _make_probe(
                    xxhash64(length_class, lit(segment), substring),
                    start,
                    segment_size,
                    is_segment,
                )

            return array(*(build_probe(segment, shift) for segment, shift in shifts))

        lengths = sequence(length - max_edits, length + max_edits)
        lengths = F.filter(
            lengths, lambda candidate_length: candidate_length >= shortest
        )
        length_classes = array_distinct(transform(lengths, _length_class))
        return flatten(transform(length_classes, probes_for_class))

    return let(F.length(text), probes_for_length)


def find_near_duplicate_lines(
    lines: DataFrame,
    max_edits: int,
    scratch: ScratchDir,
    max_bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return the ``place`` of each ``line`` within ``max_edits`` of one with a smaller ``place``.

    Pairs are never materialized: a probe stops at its first match. If more than ``max_bucket_size``
    lines share a segment (e.g. templated lines), they are re-indexed by the parts that differ. Each
    is then compared with the first line in each of its buckets, which resolves most near-duplicates
    early. The remaining lines are compared in tiles. No step introduces false negatives.
    """
    entries = lines.select(
        "place",
        "line",
        col("line").alias("core"),
        lit(True).alias("is_probe"),
        inline(segment_probes(col("line"), max_edits)),
    )
    matches = []
    for _ in range(MAX_REFINEMENTS):
        bucket_sizes = entries.filter("is_segment").groupBy("bucket").count()
        oversized_buckets = scratch.hold(
            bucket_sizes.filter(col("count") > max_bucket_size).select("bucket")
        )
        if oversized_buckets.isEmpty():
            return union_by_name(
                [*matches, _verify_candidates(entries, max_edits)]
            ).distinct()
        matches.append(
            _verify_candidates(
                skew_safe_join(entries, oversized_buckets, "bucket", "left_anti"),
                max_edits,
            )
        )
        entries = scratch.hold(
            _refine_buckets(
                skew_safe_join(entries, oversized_buckets, "bucket"), max_edits
            )
        )
        matches.append(
            early_matches := scratch.hold(_match_first_in_bucket(entries, max_edits))
        )
        entries = (
            skew_safe_join(
                entries,
                early_matches.withColumn("is_settled", lit(True)),
                "place",
                "left",
            )
            .withColumn("is_probe", expr("is_probe AND is_settled IS NULL"))
            .filter("is_probe OR is_segment")
            .drop("is_settled")
        )
    return union_by_name(
        [*matches, _verify_candidates_tiled(entries, max_edits, max_bucket_size)]
    ).distinct()


def _length_class(length: Column) -> Column:
    """Round a length down to the smallest length with the same segmentation."""
    return length - length % when(length < EXACT_LENGTHS, 1).when(
        length < 64, 4
    ).otherwise(16)


def _make_probe(
    bucket: Column, start: Column, size: Column, is_segment: Column
) -> Column:
    fields = {"bucket": bucket, "start": start, "size": size, "is_segment": is_segment}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _refine_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Split buckets by the segments of each ``core``, the part of a line not yet matched.

    Lines that match via a segment still match once it and their common affixes are removed.
    """
    remainders = entries.filter("size > 0").selectExpr(
        "place",
        "line",
        "is_probe",
        "bucket AS parent",
        "is_segment AS was_segment",
        "concat(substring(core, 1, start), substring(core, start + size + 1)) AS core",
    )
    # A group's common prefix is the common prefix of its lexicographic minimum and maximum.
    bucket_stats = remainders.groupBy("parent").agg(
        expr("array(min(core), max(core)) AS forwards"),
        expr("array(min(reverse(core)), max(reverse(core))) AS backwards"),
        expr("min(length(core)) AS shortest"),
        expr(
            "min(if(was_segment, place, NULL)) < max(if(is_probe, place, NULL)) AS is_open"
        ),
    )
    prefix_length, suffix_length = (
        common_prefix_length(col(name)[0], col(name)[1])
        for name in ("forwards", "backwards")
    )
    affix_lengths = bucket_stats.filter("is_open").select(
        "parent",
        prefix_length.alias("head"),
        least(prefix_length + suffix_length, "shortest").alias("shared"),
    )
    refined = (
        skew_safe_join(remainders, affix_lengths, "parent")
        .withColumn("core", expr("substring(core, head + 1, length(core) - shared)"))
        .select("*", inline(_core_probes(col("core"), max_edits)))
        .withColumn("bucket", xxhash64("parent", "bucket"))
        .withColumn("is_segment", col("was_segment") & col("is_segment"))
        .filter("is_probe OR is_segment")
        .select(*entries.columns)
    )
    return refined.union(entries.filter("size = 0"))


def _core_probes(core: Column, max_edits: int) -> Column:
    """Build probes like ``segment_probes``, but index short cores by their deletion variants.

    Segments of a short core, such as a counter, have low selectivity. Two texts within
    ``max_edits`` always share a variant obtained by at most ``max_edits`` deletions from each.
    """

    def count_variants(length: int) -> int:
        return sum(
            comb(length + max_edits, deletions) for deletions in range(max_edits + 1)
        )

    def single_deletion_variants(text: Column) -> Column:
        positions = sequence(lit(1), F.length(text) + 1)
        return transform(
            positions, lambda position: overlay(text, lit(""), position, 1)
        )

    length_threshold = sum(
        count_variants(length) <= MAX_DELETION_VARIANTS
        for length in range(EXACT_LENGTHS)
    )
    variants = array(core)
    for _ in range(max_edits if length_threshold else 0):
        variants = array_distinct(
            flatten(transform(variants, single_deletion_variants))
        )
    is_short = F.length(core) < length_threshold
    zero = lit(0)
    variant_probes = transform(
        variants, lambda variant: _make_probe(xxhash64(variant), zero, zero, is_short)
    )
    short_core_probes = when(
        F.length(core) < length_threshold + max_edits, variant_probes
    ).otherwise(array())
    return concat(
        segment_probes(core, max_edits, shortest=length_threshold), short_core_probes
    )


def _match_first_in_bucket(entries: DataFrame, max_edits: int) -> DataFrame:
    index = entries.filter("is_segment")
    first_lines = index.groupBy("bucket").agg(
        F.min(struct("place", "line")).alias("first")
    )
    return (
        skew_safe_join(entries.filter("is_probe"), first_lines, "bucket")
        .filter("first.place < place")
        .groupBy("place", "line")
        .agg(collect_set("first.line").alias("firsts"))
        .filter(
            exists(
                "firsts",
                lambda first_line: _is_within_distance(
                    col("line"), first_line, max_edits
                ),
            )
        )
        .select("place")
    )


def _verify_candidates(entries: DataFrame, max_edits: int) -> DataFrame:
    return _matches(
        entries.filter("is_probe"), entries.filter("is_segment"), lit(True), max_edits
    )


def _verify_candidates_tiled(
    entries: DataFrame, max_edits: int, tile_size: int
) -> DataFrame:
    bucket_sizes = entries.groupBy("bucket").agg(
        expr("count_if(is_probe) AS rows"),
        expr("count_if(is_segment) AS columns"),
        expr(
            "min(if(is_segment, place, NULL)) < max(if(is_probe, place, NULL)) AS is_open"
        ),
    )
    candidates = skew_safe_join(entries, bucket_sizes.filter("is_open"), "bucket")
    candidates = with_struct_fields(
        candidates, struct(_bigram_parity(col("line")).alias("parity"))
    )
    tile_row, all_tile_rows = assign_tiles(col("place"), col("rows"), tile_size)
    tile_column, all_tile_columns = assign_tiles(
        col("place"), col("columns"), tile_size
    )
    probes = candidates.filter("is_probe").withColumn(
        "column", explode(all_tile_columns)
    )
    probes = probes.withColumn("bucket", xxhash64("bucket", tile_row, "column"))
    index = candidates.filter("is_segment").withColumn("row", explode(all_tile_rows))
    index = index.withColumn("bucket", xxhash64("bucket", "row", tile_column))
    # Each edit removes at most two bigrams and adds at most two.
    prefilter = expr("bit_count(probe.parity ^ earlier.parity)") <= 4 * max_edits
    return _matches(probes, index, prefilter, max_edits)


def _matches(
    probes: DataFrame, index: DataFrame, prefilter: Column, max_edits: int
) -> DataFrame:
    within_distance = _is_within_distance(
        col("probe.line"), col("earlier.line"), max_edits
    )
    is_candidate = (
        expr("probe.bucket = earlier.bucket")
        & prefilter
        & expr("earlier.place < probe.place")
    )
    matched = probes.alias("probe").join(
        index.alias("earlier"), is_candidate & within_distance, "left_semi"
    )
    return matched.select("place")


def _is_within_distance(a: Column, b: Column, max_edits: int) -> Column:
    return banded_distance(a, b, max_edits) <= max_edits


def _bigram_parity(text: Column) -> Column:
    """Return a 64-bit signature in which each character bigram toggles the bit it hashes to."""

    def bigram_masks(chars: Column) -> Column:
        def bigram_mask(char: Column, position: Column) -> Column:
            bigram_hash = F.hash(char, get(chars, position + 1))
            return call_function(
                "shiftleft", lit(1).cast("long"), bigram_hash.bitwiseAND(63)
            )

        return transform(chars, bigram_mask)

    masks = let(split(text, ""), bigram_masks)
    return aggregate(
        masks, lit(0).cast("long"), lambda parity, mask: parity.bitwiseXOR(mask)
    )
