"""Banded bit-parallel edit distance as a column expression.

Implements Myers (1999) in the diagonal form of Hyyrö (2003). An alignment with at most k edits
stays within the 2k + 1 central diagonals, so the relevant vertical deltas of a matrix column fit in
an integer bit vector, and each character is processed with a few bitwise operations.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    call_function,
    get,
    getbit,
    least,
    length,
    lit,
    log2,
    sequence,
    shiftright,
    split,
    struct,
    substring,
    when,
)

from starloom.llm.columns import let

# The band and its carry bit must fit in a signed 64-bit integer.
MAX_SUPPORTED_EDITS = 30


def banded_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``max_edits`` + 1."""
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"the limit must lie between 0 and {MAX_SUPPORTED_EDITS}")
    passes_length_filter = F.abs(length(a) - length(b)) <= max_edits
    distance = let(
        _strip_common_affixes(a, b),
        lambda stripped: _scan_band(stripped.a, stripped.b, max_edits),
    )
    return when(passes_length_filter, distance).otherwise(max_edits + 1)


def common_prefix_length(a: Column, b: Column) -> Column:
    """Return the length of the longest common prefix of two strings."""
    min_length = least(length(a), length(b))
    return _binary_search_max(
        min_length, lambda size: a.startswith(substring(b, 1, size))
    )


def _binary_search_max(
    upper_bound: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Return the largest size up to ``upper_bound`` that satisfies a monotonic ``predicate``."""

    def search(max_size: Column) -> Column:
        def try_set_bit(size: Column, bit: Column) -> Column:
            candidate = size + call_function("shiftleft", lit(1), bit)
            return when(
                (candidate <= max_size) & predicate(candidate), candidate
            ).otherwise(size)

        return aggregate(
            sequence(log2(max_size + 1).cast("int"), lit(0)), lit(0), try_set_bit
        )

    return let(upper_bound, search)


def _strip_common_affixes(a: Column, b: Column) -> Column:
    """Strip the common prefix and suffix, which need no edits, and return two character arrays."""

    def strip_both(prefix_length: Column, suffix_length: Column) -> Column:
        def remaining_chars(text: Column) -> Column:
            size = length(text) - prefix_length - suffix_length
            return F.slice(split(substring(text, prefix_length + 1, size), ""), 1, size)

        return struct(remaining_chars(a).alias("a"), remaining_chars(b).alias("b"))

    def find_suffix_and_strip(prefix_length: Column) -> Column:
        max_suffix_length = least(length(a), length(b)) - prefix_length
        suffix_length = _binary_search_max(
            max_suffix_length, lambda size: a.endswith(substring(b, -size, size))
        )
        return let(suffix_length, lambda size: strip_both(prefix_length, size))

    return let(common_prefix_length(a, b), find_suffix_and_strip)


def _scan_band(row_chars: Column, column_chars: Column, max_edits: int) -> Column:
    """Scan the band by column, accumulating the score on the diagonal ending in the last cell.

    In column j, bit t represents row j - max_edits + t. Virtual rows above the matrix decrease
    towards the origin. ``up`` and ``down`` are bitmasks of the vertical deltas +1 and -1.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    virtual_rows_mask = (1 << max_edits) - 1
    length_diff = F.size(row_chars) - F.size(column_chars)

    def make_state(
        position: Column, score: Column, vertical_pos: Column, vertical_neg: Column
    ) -> Column:
        vertical_pos, vertical_neg = (
            bits.bitwiseAND(band_mask).cast("long")
            for bits in (vertical_pos, vertical_neg)
        )
        return struct(
            position.alias("at"),
            score.alias("score"),
            vertical_pos.alias("up"),
            vertical_neg.alias("down"),
        )

    def step(state: Column, char: Column) -> Column:
        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry_mask = (match_mask.bitwiseAND(state.up) + state.up).bitwiseXOR(
                state.up
            )
            return _bitwise_or(carry_mask, match_mask, state.down).bitwiseAND(band_mask)

        def advance(diagonal_zero: Column) -> Column:
            horizontal_pos = _bitwise_or(
                state.down, bitwise_not(_bitwise_or(diagonal_zero, state.up))
            )
            horizontal_neg = diagonal_zero.bitwiseAND(state.up)
            shifted_zero = shiftright(diagonal_zero, 1)
            score = state.score + 1 - getbit(diagonal_zero, length_diff + max_edits)
            vertical_pos = _bitwise_or(
                horizontal_neg, bitwise_not(_bitwise_or(shifted_zero, horizontal_pos))
            )
            return make_state(
                state.at + 1,
                score,
                vertical_pos,
                shifted_zero.bitwiseAND(horizontal_pos),
            )

        match_bits = (
            when(get(row_chars, state.at + (bit - max_edits)) == char, 1 << bit)
            .otherwise(0)
            .cast("long")
            for bit in range(2 * max_edits + 1)
        )
        # Scores never decrease along a diagonal, so stop updating once max_edits is exceeded.
        next_state = let(let(_bitwise_or(*match_bits), compute_diagonal_zero), advance)
        return when(state.score > max_edits, state).otherwise(next_state)

    initial_state = make_state(
        lit(0),
        F.abs(length_diff),
        lit(band_mask - virtual_rows_mask),
        lit(virtual_rows_mask),
    )
    return aggregate(column_chars, initial_state, step).score


def _bitwise_or(*masks: Column) -> Column:
    return reduce(lambda a, b: a.bitwiseOR(b), masks)
