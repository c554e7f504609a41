"""Extract step: write a delivery as the pipeline's three input CSV datasets."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from starloom.model import DATASETS, Dataset
from starloom.operators.joins import union_by_name
from starloom.session import run_concurrently
from starloom.sources.csv_files import read_csv, write_csv

log = logging.getLogger(__name__)


def csv_path(folder: str, dataset: Dataset) -> str:
    return f"{folder.rstrip('/')}/{dataset.source_file}"


def write_delivery(
    spark: SparkSession, feeds: Mapping[Dataset, DataFrame], folder: str
) -> dict[str, int]:
    """Write each feed to ``folder``, overwriting existing output, and return the row counts."""
    jobs = {
        dataset.source_file: partial(write_csv, df, csv_path(folder, dataset))
        for dataset, df in feeds.items()
    }
    counts = run_concurrently(spark, jobs)
    log.info("extracted to %s: %s", folder, counts)
    return counts


def profile_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files back and count records, empty fields and characters per column."""
    jobs = {
        dataset: partial(_profile_dataset, spark, folder, dataset)
        for dataset in DATASETS
    }
    return union_by_name(run_concurrently(spark, jobs).values())


def _profile_dataset(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    column_stats = [
        struct(
            lit(dataset.source_file).alias("source_file"),
            lit(name).alias("column_name"),
            expr("count(*) AS row_count"),
            expr(f"count_if({name} = '') AS empty_count"),
            expr(f"coalesce(sum(length({name})), 0) AS char_count"),
        )
        for name in dataset.fields
    ]
    records = read_csv(spark, csv_path(folder, dataset), dataset.fields)
    return records.agg(array(*column_stats).alias("columns")).select(inline("columns"))
