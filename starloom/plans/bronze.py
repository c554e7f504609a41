"""Bronze layer: ingest each raw record as a VARIANT value along with its source file name."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    to_variant_object,
    when,
)

from starloom.functions.text import is_non_empty
from starloom.functions.variants import parse_strict_json
from starloom.model import DATASETS, JSON_RECORDS, Dataset, TableSpec
from starloom.operators.joins import skew_safe_join, union_by_name
from starloom.plans.extract import csv_path
from starloom.session import run_concurrently
from starloom.sources.csv_files import UnreadableInputError, parse_csv
from starloom.sources.csv_text import ParseResult, parse_whole_files, split_records
from starloom.sources.scratch import ScratchDir
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINED_FILES_KEY = "files_set_aside"
# Manifest of all files in the latest ingestion. Files with a ``problem`` were not loaded.
RECEIVED_FILES = TableSpec(
    "quarantine",
    "received_files",
    {
        "file": "string",
        "source_file": "string",
        "problem": "string",
        "names": "array<string>",
        "row_count": "bigint",
    },
)
RAW_UPLOADS = TableSpec(
    "bronze",
    "raw_uploads",
    {
        "file_id": "bigint",
        "source_file": "string",
        "record_no": "int",
        "raw_data": "variant",
        "surplus": "array<string>",
    },
)
RAW_RECORDS = TableSpec(
    "bronze",
    "raw_records",
    {
        "record_id": "bigint",
        "landed_at": "timestamp",
        "source_file": "string",
        "raw_data": "variant",
    },
)
UNPARSED_RECORDS = TableSpec(
    "quarantine", "unparsed_records", {**JSON_RECORDS.columns, "outcome": "string"}
)


def to_raw_records(records: DataFrame, source_file: str) -> DataFrame:
    """Pack each row into a ``raw_data`` VARIANT object keyed by column name, preserving nulls."""
    return records.select(
        to_variant_object(struct("*")).alias("raw_data"),
        lit(source_file).alias("source_file"),
    )


def land_csv(warehouse: Warehouse, folder: str, strict: bool = False) -> dict[str, int]:
    """Overwrite the raw tables from the CSV inputs in ``folder``, using each file's own header.

    Records with too few or too many fields are loaded intact. A file that can't be parsed
    unambiguously is quarantined, or fails its table's load if ``strict``. Returns the rows read
    per input, the rows written per table, and the number of quarantined files.

    Tables commit independently: a missing input fails the step but not the other two tables.
    """

    def parse_dataset(dataset: Dataset, scratch: ScratchDir) -> ParseResult:
        parsed = parse_csv(csv_path(folder, dataset), scratch)
        if strict and (invalid_file := parsed.files.dropna(subset="problem").first()):
            raise UnreadableInputError(f"{invalid_file.file}: {invalid_file.problem}")
        return parsed

    return _land_files(warehouse, parse_dataset)


def land_deliveries(warehouse: Warehouse, uploads: DataFrame) -> dict[str, int]:
    """Like :func:`land_csv`, for whole files stored in ``content`` and grouped by ``delivery_id``.

    Also quarantines files with an unknown name, and all files of a delivery with a missing input.
    """
    is_known = col("source_file").isin([dataset.source_file for dataset in DATASETS])
    input_count = count_distinct(
        when(is_known & is_non_empty("content"), col("source_file"))
    )
    deliveries = uploads.groupBy("delivery_id").agg(input_count.alias("inputs"))
    quarantine_reason = (
        when(~is_known, "unknown_name")
        .when(~is_non_empty("content"), "empty")
        .when(isnotnull("inputs"), "incomplete_delivery")
    )
    with ScratchDir(warehouse.spark) as delivery_scratch:
        incomplete = delivery_scratch.hold(
            deliveries.filter(col("inputs") < len(DATASETS))
        )
        files = skew_safe_join(uploads, incomplete, "delivery_id", "left").withColumns(
            {
                "file": col("file_id").cast("string"),
                "text": col("content"),
                "problem": quarantine_reason,
            }
        )

        def parse_dataset(dataset: Dataset, scratch: ScratchDir) -> ParseResult:
            dataset_files = files.filter(
                isnull("problem") & (col("source_file") == dataset.source_file)
            )
            return parse_whole_files(dataset_files.select("file", "text"), scratch)

        return _land_files(warehouse, parse_dataset, files.dropna(subset="problem"))


def _land_files(
    warehouse: Warehouse,
    parse_dataset: Callable[[Dataset, ScratchDir], ParseResult],
    *rejected: DataFrame,
) -> dict[str, int]:
    def land_dataset(dataset: Dataset) -> tuple[DataFrame, int]:
        files, records = parse_dataset(dataset, scratch)
        source_file = lit(dataset.source_file)
        raw_data = to_variant_object(map_from_arrays("names", "values"))
        raw_records = records.withColumns(
            {"raw_data": raw_data, "source_file": source_file}
        )
        rows_written = warehouse.table(dataset.raw).replace(raw_records).rows
        return files.withColumn("source_file", source_file), rows_written

    with ScratchDir(warehouse.spark) as scratch:
        jobs = {
            dataset.raw.name: partial(land_dataset, dataset) for dataset in DATASETS
        }
        results = run_concurrently(warehouse.spark, jobs)
        manifest = warehouse.table(RECEIVED_FILES)
        manifest.replace(
            union_by_name([*(files for files, _ in results.values()), *rejected])
        )

    source_files = [dataset.source_file for dataset in DATASETS]
    count_key = when(isnull("problem"), col("source_file")).otherwise(
        QUARANTINED_FILES_KEY
    )
    totals = (
        manifest.read().groupBy(count_key).agg(expr("sum(nvl2(problem, 1, row_count))"))
    )
    counts = dict.fromkeys([*source_files, QUARANTINED_FILES_KEY], 0) | dict(
        totals.collect()
    )
    if counts[QUARANTINED_FILES_KEY]:
        log.warning(
            "%d files were set aside; see %s",
            counts[QUARANTINED_FILES_KEY],
            RECEIVED_FILES.name,
        )
    return counts | {name: rows_written for name, (_, rows_written) in results.items()}


def read_quarantined_files(warehouse: Warehouse) -> DataFrame:
    """Return the files that the latest ingestion skipped, each with its ``problem``."""
    return (
        warehouse.read(RECEIVED_FILES)
        .dropna(subset="problem")
        .drop("names", "row_count")
    )


def land_feeds(
    warehouse: Warehouse, feeds: Mapping[Dataset, DataFrame]
) -> dict[str, int]:
    """Overwrite the raw tables from DataFrames of string columns.

    Unlike CSV ingestion, this distinguishes nulls from empty strings.
    """

    def land_dataset(dataset: Dataset) -> int:
        raw_records = to_raw_records(feeds[dataset], dataset.source_file)
        return warehouse.table(dataset.raw).replace(raw_records).rows

    return run_concurrently(
        warehouse.spark,
        {dataset.raw.name: partial(land_dataset, dataset) for dataset in feeds},
    )


def to_raw_uploads(files: DataFrame) -> DataFrame:
    """Split the CSV files in ``content`` into raw records, even if misnamed or malformed."""
    records = split_records(
        files.select("file_id", "source_file", "content"), "content"
    )
    return records.withColumn("raw_data", to_variant_object("fields"))


def land_uploads(warehouse: Warehouse, files: DataFrame) -> int:
    """Overwrite the raw uploads table with all records from ``files``."""
    return warehouse.table(RAW_UPLOADS).replace(to_raw_uploads(files)).rows


def classify_json(records: DataFrame) -> DataFrame:
    """Add each record's ``outcome``, plus ``raw_data`` if ``raw_json`` is a strict JSON object.

    The outcomes are ``landed``, ``empty``, ``malformed`` and ``not_object``.
    """
    raw_json = col("raw_json")
    outcome = (
        when(raw_json.isNull() | raw_json.rlike(r"\A[ \t\r\n]*+\z"), "empty")
        .when(isnull("value"), "malformed")
        .when(raw_json.rlike(r"\A[ \t\r\n]*+\{"), "landed")
        .otherwise("not_object")
    )
    # Explode a single-element array so that downstream filters don't re-parse the JSON.
    parsed = records.withColumn("value", explode(array(parse_strict_json(raw_json))))
    return (
        parsed.withColumn("outcome", outcome)
        .withColumn("raw_data", expr("if(outcome = 'landed', value, NULL)"))
        .drop("value")
    )


def filter_json_objects(records: DataFrame) -> DataFrame:
    """Return the records that are valid JSON objects, with their parsed ``raw_data``."""
    return (
        classify_json(records).filter("outcome = 'landed'").drop("raw_json", "outcome")
    )


def land_json(warehouse: Warehouse, records: DataFrame, append: bool = False) -> None:
    """Write every record exactly once: JSON objects to the raw table, the rest to quarantine.

    A single partitioned write covers both, and each table then registers its own partition.
    """
    classified = classify_json(records).withColumns(
        {
            "landed": expr("string(outcome = 'landed')"),
            "raw_json": expr("if(outcome = 'landed', NULL, raw_json)"),
        }
    )
    output_dir = (warehouse.root / RAW_RECORDS.layer / "json_landings").own_child()
    classified.write.partitionBy("landed").parquet(output_dir.path)
    for spec, partition in (
        (RAW_RECORDS, "landed=true"),
        (UNPARSED_RECORDS, "landed=false"),
    ):
        paths = [(output_dir / name).path for name in output_dir.names(partition)]
        warehouse.table(spec).adopt(paths, append)
