"""Temporary storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.files import Location


class ScratchDir(Location):
    """A newly made folder under ``spark.checkpoint.dir``.

    It is removed at the end of its ``with`` block, or else when the application ends.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, Location(spark, _shared_folder(spark)).own_child("starloom-").path
        )
        self.make_folder()
        self._system.deleteOnExit(self._handle)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()
        self._system.cancelDeleteOnExit(self._handle)

    def hold(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize ``df`` as Parquet in a new subdirectory and read it back."""
        path = (self / uuid4().hex).path
        df.write.parquet(path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage so that the result can be reused and survives executor loss.

    Unlike caching, this also gives the optimizer accurate size statistics and allows column
    pruning for each reader.
    """
    return ScratchDir(df.sparkSession).hold(df)


def _shared_folder(spark: SparkSession) -> str:
    """Return a path all executors can access: the checkpoint directory or Spark SQL's warehouse."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
