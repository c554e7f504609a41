"""Stateful stream operators.

Unlike ``dropDuplicates``, these operators pre-aggregate each key's rows before the shuffle, so a
hot key doesn't overload a single task.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    current_timestamp,
    from_json,
    lit,
    lpad,
    pmod,
    split,
    struct,
    substr,
    to_json,
    transform,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Length of a 64-bit integer encoded as an order-preserving hex string.
HEX_WIDTH = 16
# Spark takes about 1 ms to pass each group state to Python, so keys share this many state buckets.
STATE_BUCKETS = 2**13


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``current_timestamp`` is constant within a micro-batch, even on replay. It is only used to
    distinguish batches, so it need not be monotonic.
    """
    return (
        stream.withColumn("batch", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch") == F.max("batch")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def track_latest_message_changes(
    stream: DataFrame,
    key: str,
    columns: Sequence[str],
    period: Column | None = None,
    num_buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Track the latest message per key, or per key and integer ``period``, and emit changes.

    Each micro-batch emits one row per changed key. ``before`` and ``after`` are arrays holding the
    ``columns`` of all the key's latest messages. Duplicate and stale messages produce no output.

    Keys are hashed into ``num_buckets`` state groups, and a batch reads only the groups containing
    its keys. Size it for at most about 10,000 keys per bucket, and keep it fixed for the lifetime
    of a checkpoint.
    """
    payload_schema = stream.select(*columns).schema
    sort_keys = (
        lit(0) if period is None else period,
        unix_micros("sent_at"),
        col("update_id"),
    )
    # Prefix the JSON with its sort keys so Python can order messages as strings, leaving them intact.
    serialized = concat(*map(_to_sortable_hex, sort_keys), to_json(struct(*columns)))
    candidates = stream.select(
        key, _to_sortable_hex(sort_keys[0]).alias("period"), serialized.alias("message")
    )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by([key, "period"], use_threads=False)
            latest = groups.aggregate([("message", "max")]).select([key, "message_max"])
            yield from latest.rename_columns([key, "message"]).to_batches()

    output_columns = pd.Index([key, "before", "after"])

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        latest_by_key = dict(json.loads(state.get[0])) if state.exists else {}
        incoming_by_key = defaultdict(list)
        changed_rows = []
        for pdf in pdfs:
            for key_value, message in zip(pdf[key].tolist(), pdf["message"].tolist()):
                incoming_by_key[key_value].append(message)
        for key_value, messages in incoming_by_key.items():
            before = latest_by_key.get(key_value, "")
            ordered = sorted([*before.split("\n"), *messages])
            latest_by_key[key_value] = after = "\n".join(
                {msg[:HEX_WIDTH]: msg for msg in ordered if msg}.values()
            )
            if after != before:
                changed_rows.append((key_value, before, after))
        if changed_rows:
            state.update((json.dumps(list(latest_by_key.items())),))
            yield pd.DataFrame(changed_rows, columns=output_columns, dtype=object)

    def deserialize(name: str) -> Column:
        messages = array_remove(split(name, "\n"), "")
        payload_start = lit(len(sort_keys) * HEX_WIDTH + 1)
        return transform(
            messages, lambda msg: from_json(substr(msg, payload_start), payload_schema)
        )

    changes = (
        candidates.mapInArrow(pre_aggregate, f"{key} string, message string")
        .withColumn("bucket", pmod(xxhash64(key), lit(num_buckets)))
        .groupBy("bucket")
        .applyInPandasWithState(
            update_state,
            f"{key} string, before string, after string",
            "messages string",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return changes.withColumns(
        {name: deserialize(name) for name in ("before", "after")}
    )


def _to_sortable_hex(number: Column) -> Column:
    return lpad(F.hex(number.cast("bigint").bitwiseXOR(-(2**63))), HEX_WIDTH, "0")
