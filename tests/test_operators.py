"""Compare operators with brute-force results, using low thresholds to cover every splitting path."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, spark_partition_id

from starloom.operators.baskets import frequent_pairs, generate_block_pairs
from starloom.operators.components import connected_components
from starloom.operators.history import END, START
from starloom.operators.intervals import with_valid_version
from starloom.operators.ranking import with_global_row_number
from starloom.operators.sequences import (
    exact_quantiles,
    with_previous_row,
    with_running_aggregate,
)
from starloom.operators.similarity import find_similar_pairs
from tests.support import assert_rows_equal, create_df, rows, settings


@pytest.fixture
def rng():
    return random.Random(7)


def generate_sequences(rng):
    """Return (step, value) pairs with distinct, sorted steps for each key, including a null key."""
    values = [None, *range(-3, 9)]
    return {
        key: [(step, rng.choice(values)) for step in sorted(rng.sample(range(300), n))]
        for key, n in (("hot", 200), (None, 20), ("one", 1))
    }


def sequences_to_df(spark, sequences):
    records = [(key, *step) for key, steps in sequences.items() for step in steps]
    return create_df(spark, "key string, step int, n int", records).repartition(5)


def test_previous_row_spans_block_boundaries(spark, rng):
    sequences = generate_sequences(rng)
    result_df = with_previous_row(
        sequences_to_df(spark, sequences), ["key"], ["step"], expr("step div 7"), ["n"]
    )
    expected = [
        (key, current[0], previous is not None, previous and previous[1])
        for key, steps in sequences.items()
        for previous, current in pairwise([None, *steps])
    ]
    assert_rows_equal(
        result_df.selectExpr("key", "step", "previous IS NOT NULL", "previous.n"),
        expected,
    )


def test_running_sum_spans_block_boundaries(spark, rng):
    sequences = generate_sequences(rng)
    block = expr("step div 7")
    value = expr("coalesce(n, 0)")
    result_df = with_running_aggregate(
        sequences_to_df(spark, sequences), ["key"], ["step"], block, F.sum, value
    )
    expected = [
        (key, step, total)
        for key, steps in sequences.items()
        for (step, _), total in zip(steps, accumulate(n or 0 for _, n in steps))
    ]
    assert_rows_equal(result_df.select("key", "step", "running"), expected)


@pytest.mark.parametrize("parts", [2, 5])
def test_quantiles_are_exact(spark, rng, parts):
    values_by_key = {
        "wide": [rng.uniform(-1, 1) * 10 ** rng.randint(-5, 12) for _ in range(301)],
        "narrow": [1000 + rng.randrange(90) / 100 for _ in range(200)],
        "single": [0.0],
    }
    records = [
        (key, value) for key, values in values_by_key.items() for value in values
    ]
    result_df = exact_quantiles(
        create_df(spark, "key string, x double", records), "key", "x", parts
    )
    expected = [
        (
            key,
            cut,
            len(values),
            sorted(values)[math.ceil(len(values) * cut / parts) - 1],
        )
        for key, values in values_by_key.items()
        for cut in range(1, parts)
    ]
    assert_rows_equal(result_df, expected)


def test_row_numbers_and_running_totals_span_range_partitions(spark):
    input_df = spark.range(1, 5001).repartition(6)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_global_row_number(input_df, [desc("id")], summed="id")
    assert len(ranked_df.inputFiles()) > 1
    ids_desc = range(5000, 0, -1)
    assert_rows_equal(
        ranked_df,
        list(zip(ids_desc, range(1, 5001), accumulate(ids_desc), [12502500] * 5000)),
    )


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = [f"chain{n:04d}" for n in range(300)]
    groups = [chain, ["hub", *(f"spoke{n}" for n in range(150))]]
    groups += [[f"left{n}", f"right{n}"] for n in range(20)]
    edges = [
        *pairwise(chain),
        *((group[0], member) for group in groups[1:] for member in group),
    ]
    nodes_by_component = defaultdict(list)
    labels_df = connected_components(create_df(spark, "a string, b string", edges))
    for node, component in rows(labels_df):
        nodes_by_component[component].append(node)
    assert nodes_by_component == {min(group): sorted(group) for group in groups}


def test_connected_components_ignore_self_loops_and_nulls(spark):
    edges_df = create_df(
        spark, "a int, b int", [(1, 1), (2, None), (4, 3), (3, 4), (4, 3)]
    )
    assert rows(connected_components(edges_df)) == [(3, 3), (4, 3)]
    assert rows(connected_components(edges_df.limit(0))) == []


def edit_distance(a, b):
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


def test_similar_pairs_are_found_at_chunk_boundaries_and_across_tiles(spark, rng):
    texts = ["".join(rng.choices("ab😀", k=rng.randint(1, 3))) for _ in range(60)]
    for length in (64, 65, 129):
        base_text = "".join(rng.choices("abc", k=length))
        texts.append(base_text)
        for pos in (0, 63, 64, length - 1):
            texts += [
                base_text[:pos] + replacement + base_text[pos + 1 :]
                for replacement in ("", "X", "XY")
            ]
    records = [(f"id{rng.randrange(80)}", rng.choice("xxxy"), text) for text in texts]

    expected = {}
    for (id_a, scope_a, a), (id_b, scope_b, b) in combinations(sorted(records), 2):
        if id_a != id_b and scope_a == scope_b and abs(len(a) - len(b)) < 2:
            if (distance := edit_distance(a, b)) < expected.get((id_a, id_b), 2):
                expected[id_a, id_b] = distance
    result_df = find_similar_pairs(
        create_df(spark, "id string, scope string, text string", records),
        ids_per_tile=2,
    )
    assert_rows_equal(
        result_df, [(*pair, distance) for pair, distance in expected.items()]
    )


@pytest.mark.parametrize(
    "crowded_items, tile", [(1, 256), (6, 256), (1000, 256), (6, 3)]
)
def test_frequent_pairs_are_independent_of_skew_threshold_and_tile_size(
    spark, rng, crowded_items, tile
):
    def sample_item():
        return f"item{int(rng.paretovariate(0.6)) % 40}"

    purchases = [("counter", rng.randrange(-40, 90), sample_item()) for _ in range(500)]
    purchases += [
        (f"buyer{rng.randrange(300)}", rng.randrange(2), sample_item())
        for _ in range(1500)
    ]
    baskets = defaultdict(set)
    for buyer, day, item in purchases:
        baskets[buyer, day].add(item)
    item_counts = Counter(item for basket in baskets.values() for item in basket)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            n * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n * 90 >= len(baskets)
    ]
    purchases_df = create_df(spark, "buyer string, day bigint, item string", purchases)
    assert_rows_equal(
        frequent_pairs(purchases_df, 2, 90, crowded_items, tile), expected
    )


def test_pair_generation_for_skewed_buyer_is_spread_across_partitions(spark):
    items_df = spark.range(600).selectExpr(
        "'counter' AS buyer", "0 AS page", "id AS item"
    )
    pairs_df = generate_block_pairs(
        items_df.withColumn("width", lit(600)), items_per_tile=50
    )
    partition_sizes = [
        count for _, count in rows(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == math.comb(600, 2)
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


@pytest.mark.parametrize("span_days", [16, 256])
def test_point_in_time_lookup_handles_key_with_many_versions(spark, rng, span_days):
    days = [date(2025, 1, 1) + timedelta(n) for n in range(150)]
    versions = [("few", days[9], None, -1), ("few", days[70], days[71], -2)]
    for version_number in range(600):
        start = rng.choice(days[5:60] + days[80:140])
        versions.append(
            ("hot", start, start + timedelta(rng.randrange(-1, 12)), version_number)
        )

    def find_valid_version(key, day):
        matches = [
            row
            for row in versions
            if row[0] == key and row[1] <= day <= (row[2] or day)
        ]
        return max(matches, key=lambda row: (row[1], row[3]))[3] if matches else None

    lookups = [(key, day) for key in ("hot", "few", "unknown") for day in days]
    lookups_df = create_df(spark, "key string, day date", lookups)
    history_df = create_df(
        spark, f"key string, {START} date, {END} date, number int", versions
    )
    result_df = with_valid_version(
        lookups_df, history_df, lookups_df, "key", "day", ["number"], span_days
    )
    assert_rows_equal(
        result_df.select("key", "day", "version.number"),
        [(*row, find_valid_version(*row)) for row in lookups],
    )
