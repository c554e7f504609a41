"""Replay stored logs through an unmodified streaming job to simulate live input."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from starloom.session import run_concurrently
from starloom.sources.files import Location
from starloom.sources.scratch import ScratchDir
from starloom.streaming.runtime import StreamJob, read_parquet_stream


def replay(
    logs: Sequence[DataFrame], build_job: Callable[..., StreamJob], num_batches: int = 3
) -> None:
    """Call ``build_job`` with one stream per log and run the job until all logs are consumed.

    Rows are assigned to batches round-robin, so messages arrive out of order and duplicates span
    batches. The job is stopped before the last batch and then resumed from its checkpoint.
    """
    spark = logs[0].sparkSession
    with ScratchDir(spark) as scratch:
        sources = [
            _ReplaySource(log, scratch / str(index)) for index, log in enumerate(logs)
        ]
        run_concurrently(
            spark,
            {source.home.path: partial(source.deal, num_batches) for source in sources},
        )
        for batch_ids in (range(num_batches - 1), [num_batches - 1]):
            build_job(*(source.deliver(batch_ids) for source in sources)).catch_up()


@dataclass(frozen=True)
class _ReplaySource:
    """A file source that stages a log in batches and publishes them to a stream on demand."""

    log: DataFrame
    home: Location

    def deal(self, num_batches: int) -> None:
        batched_df = self.log.withColumn(
            "wave", monotonically_increasing_id() % num_batches
        )
        batched_df.write.partitionBy("wave").parquet((self.home / "waiting").path)

    def deliver(self, batch_ids: Iterable[int]) -> DataFrame:
        """Publish the given batches and return a stream that reads one per trigger."""
        input_dir = self.home / "arrived"
        files_per_batch = 1
        input_dir.make_folder()
        for batch_id in batch_ids:
            staged_dir = self.home / "waiting" / f"wave={batch_id}"
            if num_files := staged_dir.count("*.parquet"):
                staged_dir.move_to(input_dir / str(batch_id))
                files_per_batch = max(files_per_batch, num_files)
        return read_parquet_stream(
            self.home.spark, input_dir.path, self.log.schema, files_per_batch
        )
