import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, expr, least, lit

from starloom.llm.edit_distance import banded_distance
from starloom.llm.edit_join import segment_probes
from starloom.llm.line_dedup import dedup_lines
from tests.llm.texts import (
    collect_column_by_id,
    create_documents_df,
    apply_random_edits,
    levenshtein,
    generate_prose,
)
from tests.support import create_df, rows


def random_pairs(spark, max_edits, alphabet):
    rng = random.Random(max_edits)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(100))) for _ in range(3000)]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, max_edits), alphabet))
        for text in texts
    ]
    return create_df(spark, "a string, b string", pairs)


def brute_force_dedup(texts, max_edits, min_chars):
    def is_near_duplicate(a, b):
        comparable = (
            min(len(a), len(b)) >= min_chars and abs(len(a) - len(b)) <= max_edits
        )
        return comparable and levenshtein(a, b) <= max_edits

    seen, result = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not (
                line in seen or any(is_near_duplicate(line, prev) for prev in seen)
            ):
                retained_lines.append(line)
            seen += [line] if line.strip() else []
        result.append("\n".join(retained_lines))
    return result


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 30])
def test_banded_distance_matches_levenshtein_up_to_limit(spark, limit):
    actual = banded_distance(col("a"), col("b"), limit)
    expected = least(F.levenshtein("a", "b"), lit(limit + 1))
    pairs = random_pairs(spark, 2 * limit + 2, "ab😀")
    assert pairs.filter(~actual.eqNullSafe(expected)).head(3) == []


@pytest.mark.parametrize("max_edits", [1, 2, 3, 4])
def test_near_duplicates_always_share_a_bucket(spark, max_edits):
    segments = F.filter(
        segment_probes(col("a"), max_edits), lambda probe: probe.is_segment
    )
    shares_bucket = arrays_overlap(
        segments["bucket"], segment_probes(col("b"), max_edits)["bucket"]
    )
    pairs = random_pairs(spark, max_edits, "abcdefghijklmnop😀")
    assert (
        pairs.filter(~shares_bucket | (F.size(segments) != max_edits + 1)).head(3) == []
    )


def test_keeps_first_occurrences_and_blank_lines(spark):
    notice = "Printed from the archive on page {}"
    texts = [f"{notice.format(1)}\n\nyes\nyes\n", f"yet\n \n{notice.format(27)}\n\nyes"]
    texts += ["yes", None, notice.format(3456)]
    result = sorted(
        map(tuple, dedup_lines(create_documents_df(spark, texts)).collect())
    )
    assert [row[1:] for row in result] == [
        (f"{notice.format(1)}\n\nyes\n", 1, 0),
        ("yet\n \n", 1, 1),
        ("", 1, 0),
        (None, 0, 0),
        (notice.format(3456), 0, 0),
    ]


@pytest.mark.parametrize("plan", [{}, {"bucket_size": 6, "sieve_words": 1}])
def test_dedup_matches_brute_force_including_oversized_buckets(spark, plan):
    rng = random.Random(5)
    base_lines = [
        "".join(rng.choices("abc😀 ", k=size)) for size in (9, 12, 17, 31, 64, 65)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(5), "abc😀")
        for _ in range(150)
    ]
    for _ in range(50):
        left, right = ("".join(rng.choices("xyz", k=rng.randint(2, 5))) for _ in "lr")
        lines += [
            f"posted by {left}{right} in the forum",
            f"{left} wrote in reply to {right}",
        ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]
    result = dedup_lines(
        create_documents_df(spark, texts), max_edits=2, min_chars=10, **plan
    )
    assert collect_column_by_id(result, "text") == brute_force_dedup(texts, 2, 10)


def test_long_lines_are_compared_without_truncation(spark):
    line = generate_prose(1, 20_000)
    texts = [line, f"A{line}Z", f"BC{line}XY"]
    assert collect_column_by_id(
        dedup_lines(create_documents_df(spark, texts)), "n_near_lines"
    ) == [0, 1, 0]


def test_deduplicates_thousands_of_templated_lines(spark):
    numbers = random.Random(1).sample(range(10**5, 10**6), 3000)
    docs = create_documents_df(
        spark, [f"You are visitor number {n} on this page" for n in numbers]
    )
    a, b = (create_documents_df(spark, map(str, numbers)).alias(name) for name in "ab")
    expected_duplicates = a.join(
        b, expr("b.doc_id < a.doc_id AND levenshtein(a.text, b.text) <= 2"), "semi"
    )
    emptied_docs = dedup_lines(docs).filter("text = ''")
    assert rows(emptied_docs.select("doc_id")) == rows(
        expected_duplicates.select("doc_id")
    )
