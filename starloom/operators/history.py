"""Merges for type 2 slowly changing dimensions (SCD2).

A version is valid from ``START`` through ``END``, and is current if ``CURRENT`` is true; a null
flag is not current. As in :mod:`starloom.operators.merge`, each merge returns the full updated
table, with a null surrogate key in new versions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    date_sub,
    element_at,
    get,
    isnull,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
)

from starloom.operators.joins import anti_join, skew_safe_join, union_by_name
from starloom.operators.merge import CHANGE_COLUMN, UPDATED, as_inserts
from starloom.operators.sequences import with_previous_row

START = "effective_start_date"
END = "effective_end_date"
CURRENT = "is_current"


def scd2_merge(
    target: DataFrame,
    source: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    load_date: date,
) -> DataFrame:
    """Expire current versions that differ from any matching source row, then insert new versions.

    A null on either side does not count as a change. For keys left without a current version,
    every source row is inserted, including duplicates.
    """
    # A source value differs from the target if and only if the min or the max does. Comparing
    # against those two avoids a many-to-many join between a key's versions and its source rows.
    bounds = source.groupBy(key).agg(
        struct(*(F.min(name).alias(name) for name in tracked_columns)).alias("least"),
        struct(*(F.max(name).alias(name) for name in tracked_columns)).alias(
            "greatest"
        ),
    )
    target_values = struct(*tracked_columns)
    has_changed = _any_field_differs(
        target_values, col("least"), tracked_columns
    ) | _any_field_differs(target_values, col("greatest"), tracked_columns)
    current = skew_safe_join(target.filter(CURRENT), bounds, key, "left")
    current = _expire_versions(
        current, when(has_changed, lit(load_date)), target.columns
    )
    inserts = anti_join(source, current.filter(CURRENT), key)
    return union_by_name(
        [_historical_versions(target), current, _open_versions(inserts, lit(load_date))]
    )


def scd2_merge_null_safe(
    target: DataFrame,
    source: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    surrogate_key: str,
    load_date: date,
) -> DataFrame:
    """Merge so that each source key has exactly one current version, with the source's tracked values.

    The source must have one row per key, and comparisons are null-safe. If several current versions
    already match the source, the one with the highest surrogate key stays current.
    """
    current = target.filter(CURRENT)
    values = struct(*tracked_columns)
    survivors = (
        skew_safe_join(current, source.select(key, values.alias("delivered")), key)
        .filter(values == col("delivered"))
        .groupBy(key)
        .agg(F.max(surrogate_key).alias("staying"))
    )
    source_with_survivor = source.join(survivors, key, "left")
    joined = skew_safe_join(
        current,
        source_with_survivor.select(key, "staying", lit(True).alias("delivered")),
        key,
        "left",
    )
    is_superseded = col("delivered") & ~col(surrogate_key).eqNullSafe(col("staying"))
    return union_by_name(
        [
            _historical_versions(target),
            _expire_versions(
                joined, when(is_superseded, lit(load_date)), target.columns
            ),
            _open_versions(
                source_with_survivor.filter("staying IS NULL").drop("staying"),
                lit(load_date),
            ),
        ]
    )


def scd2_replay(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    day_column: str,
) -> DataFrame:
    """Apply several days of ``changes`` at once, as if :func:`scd2_merge` ran for each day in order.

    ``changes`` must have at most one row per key and day, which bounds each key's collected timeline
    by the number of days.
    """
    value_columns = [name for name in changes.columns if name not in (key, day_column)]
    timelines = changes.groupBy(key).agg(
        sort_array(collect_list(struct(day_column, *value_columns))).alias("timeline")
    )

    # Each existing version expires independently, at the first change that differs from it.
    target_values = struct(*tracked_columns)
    differing_changes = F.filter(
        "timeline",
        lambda change: _any_field_differs(target_values, change, tracked_columns),
    )
    current = skew_safe_join(target.filter(CURRENT), timelines, key, "left")
    current = current.withColumn("expiry", get(differing_changes, 0)[day_column])

    # Once all its existing versions have expired, a key has one current version at a time.
    key_expiries = current.groupBy(key).agg(
        F.max("expiry").alias("vacant_from"), bool_or(isnull("expiry")).alias("stays")
    )
    keys_to_insert = timelines.join(key_expiries, key, "left").filter(
        "stays IS NOT TRUE"
    )
    pending = F.filter(
        "timeline",
        lambda change: change[day_column]
        >= coalesce("vacant_from", change[day_column]),
    )
    versions = aggregate(
        pending,
        F.slice(pending, 1, 1),
        lambda acc, change: when(
            _any_field_differs(element_at(acc, -1), change, tracked_columns),
            concat(acc, array(change)),
        ).otherwise(acc),
    )
    inserts = (
        keys_to_insert.select(key, versions.alias("versions"))
        .select("*", posexplode("versions").alias("index", "version"))
        .select(
            key,
            "version.*",
            get("versions", col("index") + 1)[day_column].alias("expiry"),
        )
    )
    inserts = _open_versions(inserts, col(day_column))
    return union_by_name(
        [
            _historical_versions(target),
            _expire_versions(current, col("expiry"), target.columns),
            as_inserts(
                _expire_versions(
                    inserts, col("expiry"), [key, *value_columns, START, END, CURRENT]
                )
            ),
        ]
    )


def with_previous_version(
    versions: DataFrame, keys: Sequence[str], surrogate_key: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``: the preceding version's ``columns``, ordered by start date and surrogate key."""
    # Surrogate keys are unique, so a block has at most 2**18 rows even if all start on one day.
    block = struct(START, shiftright(surrogate_key, 18))
    return with_previous_row(versions, keys, [START, surrogate_key], block, columns)


def _any_field_differs(left: Column, right: Column, fields: Sequence[str]) -> Column:
    return reduce(or_, (left[name] != right[name] for name in fields))


def _historical_versions(target: DataFrame) -> DataFrame:
    """Return non-current versions, which merges never modify and so need no shuffle."""
    return target.filter(f"{CURRENT} IS NOT TRUE")


def _expire_versions(
    versions: DataFrame, expiry: Column, columns: Sequence[str]
) -> DataFrame:
    """End-date current versions on the day before ``expiry``, where it is not null."""
    expired = versions.withColumns(
        {
            END: coalesce(date_sub(expiry, 1), END),
            CURRENT: expiry.isNull(),
            CHANGE_COLUMN: when(expiry.isNotNull(), UPDATED),
        }
    )
    return expired.select(*columns, CHANGE_COLUMN)


def _open_versions(df: DataFrame, start_date: Column) -> DataFrame:
    scd_columns = {START: start_date, END: lit(None).cast("date"), CURRENT: lit(True)}
    return as_inserts(df.withColumns(scd_columns))
