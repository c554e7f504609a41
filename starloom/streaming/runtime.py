"""Shared streaming runtime: file sources and exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starloom.sources.warehouse import Warehouse

# Arbitrarily late messages are accepted, so state is never evicted and must be stored on disk.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A stream of new or updated rows and a handler that writes each micro-batch to the warehouse.

    Spark retries any micro-batch not committed to its checkpoint. Each micro-batch is one
    idempotent warehouse load, so tables that have already committed it skip the retry.
    """

    name: str
    warehouse: Warehouse
    changes: DataFrame
    apply: Callable[[Warehouse, DataFrame], object]

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the job with Spark trigger options such as ``processingTime="5 min"``."""

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_warehouse = self.warehouse.during(self.name, batch_id)
            self.apply(batch_warehouse, batch_df)
            if batch_warehouse.load.skipped:
                # Force evaluation: Spark only updates the state store when the batch is computed.
                batch_df.write.format("noop").mode("overwrite").save()

        writer = (
            self.changes.writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                (self.warehouse.root / "_streams" / self.name).path,
            )
            .foreachBatch(apply_batch)
        )
        with _START_LOCK, _temporary_conf_defaults(
            self.changes.sparkSession, STATE_STORE_CONF
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read Parquet files as a stream as they arrive under ``path``, including subdirectories."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(schema).parquet(path)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not set in the session.

    A streaming query copies the session config at startup, so it keeps these values afterwards.
    """
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
