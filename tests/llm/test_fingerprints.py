from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from starloom.llm import fingerprints as prints
from starloom.llm import queries
from tests.llm.texts import collect_column_by_id, create_documents_df, generate_prose
from tests.support import create_df, read_records


def shingles(text):
    words = (text or "").lower().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1) if words else 0)
    }


def compute_sketch_metrics(spark, pairs, size):
    sketches = create_df(spark, "a string, b string", pairs).select(
        *(prints.compute_sketch(col(name), size).alias(name) for name in "ab")
    )
    a, b = col("a"), col("b")
    return sketches.select(
        prints.estimate_jaccard(a, b, size),
        prints.estimate_containment(a, b, size),
        prints.estimate_distinct_count(prints.merge_sketches(a, b, size), size),
    ).collect()


def compute_exact_metrics(a, b):
    a, b = shingles(a), shingles(b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a | b),
    )


def test_small_set_metrics_are_exact(spark):
    pairs = [
        (None, ""),
        ("", "a"),
        ("a b", "A\nB"),
        ("a b", "b a"),
        ("x " * 500, "x " * 5),
    ]
    pairs += [
        (generate_prose(1, 30), generate_prose(1, 50)),
        (generate_prose(1, 40), generate_prose(2, 40)),
    ]
    for pair, actual in zip(
        pairs, compute_sketch_metrics(spark, pairs, 128), strict=True
    ):
        assert tuple(actual) == pytest.approx(compute_exact_metrics(*pair))


def test_large_set_estimates_are_within_sampling_error(spark):
    words = generate_prose(1, 9000).split()
    base_text = " ".join(words[:4000])
    pairs = [(base_text, " ".join(words[i : i + 5000])) for i in range(0, 4001, 500)]
    for pair, actual in zip(
        pairs, compute_sketch_metrics(spark, pairs, 512), strict=True
    ):
        assert actual[:2] == pytest.approx(compute_exact_metrics(*pair)[:2], abs=0.08)
        assert actual[2] == pytest.approx(compute_exact_metrics(*pair)[2], rel=0.15)


def test_sketch_keeps_bottom_k_hashes_despite_duplicates(spark):
    docs = create_documents_df(
        spark, [generate_prose(1, 3000), f"{generate_prose(2, 20)} " * 200]
    )
    all_hashes = collect_column_by_id(prints.with_sketch(docs, size=10_000), "sketch")
    assert collect_column_by_id(prints.with_sketch(docs, size=16), "sketch") == [
        hashes[:16] for hashes in all_hashes
    ]
    assert [len(set(hashes)) for hashes in all_hashes] == [2996, 20]


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_prose(1, 2000).split()
    chunks = [(None, " ".join(words[i : i + 104])) for i in range(0, 2000, 100)]
    rows = [*chunks, *chunks[:3], (1, " ".join(words)), (2, None)]
    sketches = prints.with_sketch(create_df(spark, "value bigint, text string", rows))
    merged = dict(prints.merge_sketches_by_group(sketches, ["value"]).collect())
    assert merged[None] == merged[1] and len(merged[1]) == prints.SKETCH_SIZE
    assert merged[2] == []


def test_query_estimates_distinct_shingles_per_source(spark, data_dir):
    snapshot_dir = str(data_dir / "sf0.01")
    shingles_by_source = defaultdict(set)
    for doc in read_records(snapshot_dir, "documents"):
        shingles_by_source[doc["source"]] |= shingles(doc["text"])
    actual = {
        row.source: row.n_shingles
        for row in queries.source_sketches(spark, snapshot_dir).collect()
    }
    assert actual == pytest.approx(
        {source: len(values) for source, values in shingles_by_source.items()}, rel=0.3
    )
