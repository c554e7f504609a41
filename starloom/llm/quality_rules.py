"""Document quality rules, with results stored as a failure bitmask.

Scanning the text is the expensive step, so it happens once: ``evaluate_rules`` computes metrics for
each document and sets one bit per failed rule. A policy is just a mask over those bits. Persist the
results to change policies or measure the impact of each rule without rescanning the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bit_count,
    bitwise_not,
    col,
    concat_ws,
    create_map,
    explode,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starloom.llm.columns import (
    WORD_PATTERN,
    let,
    text_or_empty,
    ngram_hashes,
    with_struct_fields,
    split_words,
)

REPEAT_WINDOW = 8

# Failure condition for each rule, as SQL over the metrics. A rule's position determines its bit,
# and persisted results depend on it: append new rules, and never reorder or remove existing ones.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "few_letters": "2 * n_letters < word_chars",
    "shouting": "2 * n_capitals > n_letters",
    "exclamatory": "4 * n_exclamations > n_words",
    "mostly_bullets": "n_lines >= 5 AND 10 * n_bullet_lines > 9 * n_lines",
    "trailing_off": "n_lines >= 5 AND 10 * n_ellipsis_lines > 3 * n_lines",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "unfinished_lines": "2 * n_finished_lines < n_lines",
    "short": "n_words < 50",
}
RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}


def rules_to_mask(rules: Iterable[str]) -> int:
    return sum(RULE_BITS[rule] for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Reject documents that fail any ``fatal`` rule or more than ``tolerated`` ``warnings``."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def __post_init__(self) -> None:
        if unknown := {*self.fatal, *self.warnings} - RULES.keys():
            raise ValueError(f"unknown rules: {', '.join(sorted(unknown))}")

    def keeps(self, failures: Column) -> Column:
        warning_count = bit_count(failures.bitwiseAND(rules_to_mask(self.warnings)))
        return (failures.bitwiseAND(rules_to_mask(self.fatal)) == 0) & (
            warning_count <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.fatal,
        "symbol_heavy",
        "odd_word_length",
        "few_letters",
        "shouting",
        "broken_encoding",
    ),
    (
        "duplicate_lines",
        "exclamatory",
        "mostly_bullets",
        "trailing_off",
        "unfinished_lines",
    ),
    tolerated=1,
)
STRICT_POLICY = QualityPolicy(3, tuple(RULES))
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Add the metrics used by ``RULES`` and a ``failures`` bitmask with one bit per failed rule.

    Rows are evaluated independently, without a shuffle, so duplicate rows and null ids are safe.
    Null or empty text gets zero for every metric and fails only the two length rules. Takes
    O(n log n) time for n words. Existing columns with the same names are overwritten.
    """
    failure_bits = [
        when(expr(condition), RULE_BITS[rule]).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    ]
    metrics_df = with_struct_fields(docs, _compute_metrics(text_or_empty()))
    return metrics_df.withColumn(
        "failures", reduce(lambda a, b: a.bitwiseOR(b), failure_bits)
    )


def apply_policy(
    evaluated_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and ``policy_version`` to the output of ``evaluate_rules``."""
    is_kept = policy.keeps(col("failures"))
    return evaluated_df.withColumns(
        {"kept": is_kept, "policy_version": lit(policy.version)}
    )


def failed_rules(failures: Column) -> Column:
    """Decode a failure bitmask into an array of rule names."""
    names = [
        when(failures.bitwiseAND(bit) != 0, rule) for rule, bit in RULE_BITS.items()
    ]
    return array_compact(array(*names))


def compute_ablations(
    evaluated_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Per policy and rule, count the documents that fail the rule and the total kept without it.

    ``always_with`` is the bitmask of rules failed by all documents that fail this rule, and
    ``ever_with`` by any of them. The input is pre-aggregated to one row per failure bitmask.
    """
    failures = col("failures")
    policy_outcomes = [
        struct(
            lit(policy.version).alias("policy_version"),
            policy.keeps(failures).alias("kept"),
            policy.keeps(failures.bitwiseAND(bitwise_not("bit"))).alias("kept_without"),
        )
        for policy in policies
    ]
    rule_bits = create_map(*(lit(item) for pair in RULE_BITS.items() for item in pair))
    return (
        evaluated_df.groupBy("failures")
        .agg(F.count("*").alias("n"))
        .select("*", explode(rule_bits).alias("rule", "bit"))
        .select(
            "*",
            inline(array(*policy_outcomes)),
            expr("failures & bit <> 0").alias("fails"),
        )
        .groupBy("policy_version", "rule")
        .agg(
            expr("sum(if(fails, n, 0)) AS n_failing"),
            expr("sum(if(kept, n, 0)) AS n_kept"),
            expr("sum(if(kept_without, n, 0)) AS n_kept_without"),
            expr("bit_and(failures) FILTER (WHERE fails) AS always_with"),
            expr("bit_or(failures) FILTER (WHERE fails) AS ever_with"),
        )
    )


def _compute_metrics(text: Column) -> Column:
    def build_metrics_struct(parts: Column) -> Column:
        tokens, lines = parts["words"], parts["lines"]

        def count_lines_matching(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        def count_lines_ending_with(pattern: str) -> Column:
            return regexp_count(text, lit(rf"{pattern}[\x20\t\r]*+(?:\n|\z)"))

        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(
                ngram_hashes(tokens, REPEAT_WINDOW), _count_words_in_repeats
            ),
            "n_lines": size(lines),
            "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_broken_chars": regexp_count(text, lit(r"[\x00-\x08�]")),
            "n_bullet_lines": count_lines_matching(r"\A\s*+[-*•‣◦]\s"),
            "n_ellipsis_lines": count_lines_ending_with(r"[.…](?<=\.\.\.|…)"),
            "n_finished_lines": count_lines_ending_with(r"""[.!?"'”»。]"""),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        struct(split_words(text).alias("words"), non_blank_lines.alias("lines")),
        build_metrics_struct,
    )


def _count_words_in_repeats(hashes: Column) -> Column:
    """Count the words covered by repeated n-grams, given the hash of each n-gram."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1).hash, get(sorted_ngrams, i + 1).hash
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    indexed_hashes = transform(
        hashes, lambda x, i: struct(x.alias("hash"), i.alias("start"))
    )
    all_distinct = size(array_distinct(hashes)) == size(hashes)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(indexed_hashes), find_duplicate_starts), count_covered_words)
    )
