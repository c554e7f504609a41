"""Point-in-time lookups against version histories that may have gaps and overlaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    greatest,
    least,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from starloom.operators.history import END, START
from starloom.operators.joins import skew_safe_join

SPAN_DAYS = 256


def with_valid_version(
    df: DataFrame,
    versions: DataFrame,
    calendar: DataFrame,
    key: str,
    day_column: str,
    columns: Sequence[str],
    span_days: int = SPAN_DAYS,
) -> DataFrame:
    """Add ``version``: a struct with ``columns`` of the key's version as of ``day_column``, or null.

    If several versions are valid, the latest start date is used, then the greatest by ``columns``.
    ``calendar`` must list every date that may be looked up in its own ``day_column``.

    Joining on the key alone would cross join a hot key's rows with its versions. Instead, dates are
    bucketed into spans of ``span_days``. Each key and span gets an array of at most ``span_days``
    candidate versions, and each row is joined to a single such array.
    """

    def span_index(name: str) -> Column:
        return floor(unix_date(name) / span_days)

    # Small enough to collect: 10,000 years is fewer than 15,000 spans.
    spans = calendar.agg(collect_set(span_index(day_column))).scalar()
    overlapping_spans = F.filter(
        "spans",
        lambda span: span.between(span_index(START), coalesce(span_index(END), span)),
    )
    span_start = col("span") * span_days
    version_spans = versions.withColumn("spans", spans).withColumn(
        "span", explode(overlapping_spans)
    )
    candidates = version_spans.groupBy(
        key,
        "span",
        greatest(unix_date(START), span_start).alias("first"),
        least(unix_date(END), span_start + (span_days - 1)).alias("last"),
    ).agg(F.max(struct(START, *columns)).alias("version"))
    sorted_candidates = sort_array(
        collect_list(struct("version", "first", "last")), asc=False
    )
    days = sequence(span_start, span_start + (span_days - 1))
    effective_versions = sort_array(
        array_distinct(transform(days, _version_as_of)), asc=False
    )
    pruned_candidates = when(
        size("contenders") > span_days, effective_versions
    ).otherwise(col("contenders"))
    lookup = (
        candidates.groupBy(key, "span")
        .agg(sorted_candidates.alias("contenders"))
        .withColumn("contenders", pruned_candidates)
    )
    joined = skew_safe_join(
        df.withColumn("span", span_index(day_column)), lookup, [key, "span"], "left"
    )
    return joined.select(
        *df.columns, _version_as_of(unix_date(day_column))["version"].alias("version")
    )


def _version_as_of(epoch_day: Column) -> Column:
    valid = F.filter(
        "contenders",
        lambda candidate: epoch_day.between(candidate["first"], candidate["last"]),
    )
    return get(valid, 0)
