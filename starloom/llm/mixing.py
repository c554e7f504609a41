"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is the number of times it must be repeated to reach its target share. Each
document's copy count is drawn from a Poisson distribution with that mean, which both downsamples
large sources and upsamples small ones. Sampling uses a hash of the document, so rows are processed
independently and task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log,
    map_from_arrays,
    octet_length,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from starloom.llm.columns import let, unique_column_name, text_or_empty
from starloom.llm.joins import join_document_results
from starloom.sources.scratch import ScratchDir, materialize

# Counts further from the mean than this many standard deviations, plus the margin, have a
# probability below the resolution of a 53-bit uniform sample.
TAIL_DEVIATIONS = 9
TAIL_MARGIN = 25
# Up to this rate, a document is replicated by the task that reads it.
SPREAD_RATE = 16


def compute_sampling_rates(
    sizes: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Add ``target_weight`` and ``rate`` to a DataFrame of ``n_bytes`` per ``source``.

    ``weights`` need not sum to one; unlisted sources get zero weight. By default, a source's weight
    is its size to the power of 1 / ``temperature``. The target output size is ``epochs`` times the
    corpus size. The weight of a source with no text is redistributed to the others.
    """
    values = (epochs, *(weights or {}).values())
    if not temperature > 0 or not all(0 <= value < math.inf for value in values):
        raise ValueError(
            "temperature must be positive, weights and epochs finite and not negative"
        )
    size = col("n_bytes")
    raw_weight = (
        F.pow(size, 1 / temperature) if weights is None else _configured_weight(weights)
    )
    weighted = sizes.withColumn("wish", when(size > 0, raw_weight).otherwise(0.0))
    total_weight, total_bytes = (
        weighted.agg(F.sum(column)).scalar() for column in ("wish", "n_bytes")
    )
    target_weight = coalesce(try_divide("wish", total_weight), lit(0.0))
    rate = coalesce(
        try_divide(col("target_weight") * total_bytes * epochs, size), lit(0.0)
    )
    return (
        weighted.withColumn("target_weight", target_weight)
        .withColumn("rate", rate)
        .drop("wish")
    )


def mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    spread_rate: float = SPREAD_RATE,
) -> DataFrame:
    """Resample and shuffle documents so that each ``source`` has its target share of the bytes.

    Targets come from ``compute_sampling_rates`` and are met in expectation. Each output row has its
    ``copy`` number, the document's ``n_copies``, and the source's ``target_weight`` and ``rate``.
    Rows are globally ordered by ``shuffle_key``, regardless of the partition count. Sources with a
    rate above ``spread_rate`` are replicated across multiple tasks, with the same result.

    Null is treated as a regular source. Null and empty texts count as zero bytes but are sampled at
    their source's rate. Rows with the same id and text get the same copy count. Existing columns
    with the output names are overwritten, and empty input produces empty output.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        sizes = docs.groupBy("source").agg(
            F.sum(octet_length(text_or_empty())).alias("n_bytes")
        )
        rates = compute_sampling_rates(
            scratch.hold(sizes), weights, temperature, epochs
        )
        cdfs = materialize(_build_poisson_cdfs(rates))

    def sample_copy_count(cdf: Column) -> Column:
        def invert_cdf(uniform: Column) -> Column:
            return F.size(
                F.filter(cdf["cumulative"], lambda probability: probability <= uniform)
            )

        hash_value = xxhash64(lit(seed), "doc_id", "text")
        count = cdf["lowest"] + let(_hash_to_uniform(hash_value), invert_cdf)
        return struct(
            cdf["target_weight"].alias("target_weight"),
            cdf["rate"].alias("rate"),
            count.alias("n_copies"),
        )

    with_counts = join_document_results(docs, struct("source"), cdfs, sample_copy_count)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_high_rate = col("rate") > spread_rate
    copies = _explode_copies(
        with_counts.filter(~is_high_rate), first=lit(1), step=lit(1)
    )
    if not cdfs.filter(is_high_rate).isEmpty():
        copies = copies.union(
            replicate_in_parallel(with_counts.filter(is_high_rate), num_partitions)
        )
    hash_value = xxhash64(lit(seed), "doc_id", "text", "copy")
    copies = copies.withColumn("shuffle_key", _hash_to_uniform(hash_value))

    # The key is uniform, so equal-width ranges give balanced partitions without a sampling pass.
    partition_id = floor(col("shuffle_key") * num_partitions).cast("int")
    return copies.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def replicate_in_parallel(docs: DataFrame, tasks: int) -> DataFrame:
    """Replicate each row across tasks, numbering ``copy`` from 1 to ``n_copies``.

    A small source may fit in one file yet make up a third of the output. To avoid this skew, a row
    with n copies is first repartitioned over sqrt(n) salts, each generating a share of the copies.
    """
    salt_col = unique_column_name(docs, "lane")
    num_salts = ceil(sqrt("n_copies"))
    salted = (
        docs.filter("n_copies > 0")
        .withColumn(salt_col, explode(sequence(lit(1), num_salts)))
        .repartition(tasks, "doc_id", "text", salt_col)
    )
    return _explode_copies(salted, first=col(salt_col), step=num_salts).drop(salt_col)


def _explode_copies(docs: DataFrame, first: Column, step: Column) -> DataFrame:
    copy_numbers = when(
        col("n_copies") >= first, sequence(first, "n_copies", step.cast("long"))
    )
    return docs.withColumn("copy", explode(copy_numbers))


def _configured_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)), lit(list(named_weights.values()))
    )
    source_weight = try_element_at(
        weight_map.cast("map<string, double>"), col("source")
    )
    null_source_weight = when(isnull("source"), float(weights.get(None, 0)))
    return coalesce(source_weight, null_source_weight, lit(0.0))


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Compute each source's ``cumulative`` Poisson probabilities, starting at count ``lowest``.

    Uses the recurrence p(k) = p(k - 1) * rate / k. Starting from 1 and normalizing by the total
    avoids exp(-rate), which underflows to zero in double precision for rates above 745.
    """
    rate, count = col("rate"), col("count")
    half_width = when(rate > 0, TAIL_DEVIATIONS * sqrt(rate) + TAIL_MARGIN).otherwise(0)
    min_count = greatest(floor(rate - half_width), lit(0))
    running_window = Window.partitionBy("source").orderBy("count")
    log_ratio = when(count > min_count, log(rate / count)).otherwise(0.0)
    return (
        rates.withColumn("count", explode(sequence(min_count, ceil(rate + half_width))))
        .withColumn("chance", exp(F.sum(log_ratio).over(running_window)))
        .withColumn("chance", F.sum("chance").over(running_window))
        .withColumn(
            "chance", col("chance") / F.max("chance").over(Window.partitionBy("source"))
        )
        .groupBy("source", "target_weight", "rate")
        .agg(
            F.min("count").alias("lowest"),
            sort_array(collect_list("chance")).alias("cumulative"),
        )
        .select(
            struct("source").alias("key"),
            "target_weight",
            "rate",
            "lowest",
            "cumulative",
        )
    )


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform double in [0, 1)."""
    return shiftrightunsigned(hash_value, 11) / float(2**53)
