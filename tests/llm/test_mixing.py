import math
from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit, spark_partition_id

from starloom.llm.mixing import replicate_in_parallel, mix
from tests.support import create_df, settings

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 9000 + ["books"] * 1000 + [None] * 250
    data = [(doc_id, "0123456789", source) for doc_id, source in enumerate(sources)]
    return create_df(spark, SCHEMA, [*data, (-1, "", "hollow"), (-2, None, "hollow")])


def get_source_proportions(rows):
    return {
        source: count / len(rows)
        for source, count in Counter(row.source for row in rows).items()
    }


def test_explicit_weights_are_normalized_over_non_empty_sources(docs):
    mixed_rows = mix(
        docs, {"web": 2, "books": 6, None: 2, "hollow": 5, "absent": 5}
    ).collect()
    assert get_source_proportions(mixed_rows) == pytest.approx(
        {"web": 0.2, "books": 0.6, None: 0.2}, abs=0.02
    )
    assert len(mixed_rows) == pytest.approx(10_250, rel=0.04)


def test_temperature_flattens_source_distribution(docs):
    target_weights = {
        row.source: row.target_weight for row in mix(docs, temperature=2).collect()
    }
    assert target_weights == pytest.approx({"web": 6 / 9, "books": 2 / 9, None: 1 / 9})


def test_copy_counts_follow_poisson_distribution(docs):
    mixed_rows = mix(docs, {"web": 1}, epochs=2 * 9000 / 10_250).collect()
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert all(
        1 <= row.copy <= row.n_copies == copy_counts[row.doc_id] for row in mixed_rows
    )
    frequencies = Counter(copy_counts[doc_id] for doc_id in range(9000))
    for count in range(8):
        probability = math.exp(-2) * 2**count / math.factorial(count)
        assert frequencies[count] / 9000 == pytest.approx(probability, abs=0.015)


def test_large_sampling_rate_is_not_capped_and_does_not_underflow(spark):
    mixed_df = mix(create_df(spark, SCHEMA, [(1, "text", "rare")]), epochs=40_000)
    assert mixed_df.count() == pytest.approx(40_000, abs=800)


def test_single_document_replication_is_distributed_across_tasks(spark):
    sampled_df = create_df(
        spark, "doc_id bigint, text string, n_copies bigint", [(1, "text", 40_001)]
    )
    copies = (
        replicate_in_parallel(sampled_df, tasks=8)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.copy for row in copies) == list(range(1, 40_002))
    assert max(Counter(row.task for row in copies).values()) < 10_000


def test_parallel_replication_preserves_rows_and_order(docs):
    conflicting_df = docs.withColumns(
        {"lane": create_map(lit("a"), lit(1)), "copy": lit("old")}
    )
    weights = {"web": 2, "books": 6, None: 2}
    assert (
        mix(conflicting_df, weights, spread_rate=1).collect()
        == mix(conflicting_df, weights).collect()
    )


def test_order_depends_on_seed_but_not_on_partitioning(spark, docs):
    def get_row_order(df, seed=0):
        return [(row.doc_id, row.copy) for row in mix(df, seed=seed).collect()]

    baseline = get_row_order(docs)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert get_row_order(docs.repartition(7)) == baseline
    assert get_row_order(docs, seed=1) != baseline
    assert sum(a[0] == b[0] for a, b in zip(baseline, baseline[1:])) < 20


@pytest.mark.parametrize(
    "wrong", [{"weights": {"web": -1}}, {"temperature": 0}, {"epochs": math.nan}]
)
def test_rejects_invalid_mixing_parameters(docs, wrong):
    with pytest.raises(ValueError):
        mix(docs, **wrong)
