import pytest
from pyspark.sql.functions import xxhash64

from starloom.llm.joins import BLOOM_WORDS, bloom_join, bloom_prefilter


def create_hashed_df(spark, end, step=1):
    return spark.range(0, end, step).withColumn("hash", xxhash64("id"))


@pytest.mark.parametrize("sieve_words", [1, 100, BLOOM_WORDS])
def test_bloom_join_is_exact_regardless_of_filter_saturation(spark, sieve_words):
    lookup = create_hashed_df(spark, 8000, 10).withColumnRenamed("id", "partner")
    joined = bloom_join(
        create_hashed_df(spark, 4000), lookup, "hash", sieve_words
    ).select("id", "partner")
    assert sorted(joined.collect()) == [(n, n) for n in range(0, 4000, 10)]


def test_bloom_filter_has_low_false_positive_rate_at_eight_keys_per_word(spark):
    candidates = bloom_prefilter(
        create_hashed_df(spark, 28_000),
        create_hashed_df(spark, 8000),
        "hash",
        sieve_words=1000,
    )
    ids = {row.id for row in candidates.collect()}
    assert ids >= set(range(8000)) and len(ids) - 8000 < 0.05 * 20_000


def test_bloom_filter_is_applied_before_shuffle(spark, capsys):
    bloom_join(
        create_hashed_df(spark, 100),
        create_hashed_df(spark, 10).select("hash").hint("merge"),
        "hash",
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange")
        < plan.index("BroadcastHashJoin")
    )
