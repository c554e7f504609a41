"""Read and write RFC 4180 CSV datasets, stored as a single file or a folder of part files.

Spark's built-in reader supports one line ending style per file, drops extra fields, guesses at
malformed quoting, and can't split a file with multiline fields. This module instead reads input
splits as lines of text and groups them into chunks. The parity of the preceding quote count
determines whether a chunk starts inside a quoted field. Only headers and chunks with multiline
fields are shuffled to reassemble their lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    isnull,
    lit,
    nullif,
    raise_error,
    size,
    when,
)

from starloom.sources.csv_text import ParseResult, parse_chunks
from starloom.sources.files import COMPRESSION, Location
from starloom.sources.scratch import ScratchDir

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
LINES_PER_CHUNK = 1024

# Part file names written during this run, keyed by dataset URI.
_WRITTEN: dict[str, list[str]] = {}


class MissingInputError(FileNotFoundError):
    """Raised when a required CSV input does not exist."""


class UnreadableInputError(ValueError):
    """Raised when a CSV file can't be parsed without ambiguity or data loss."""


def write_csv(rows: DataFrame, path: str) -> int:
    """Write a CSV dataset, replacing any existing one, and return its row count.

    Every part file includes the header, and nulls are written as empty fields. The existing dataset
    stays in place until the write completes, then moves to a sibling backup ending in
    ``.replaced``. The backup may be deleted only if this run wrote its contents.
    """
    target = Location(rows.sparkSession, path)
    observation = Observation()
    staging = target.hidden_twin("draft").claim()
    rows.observe(observation, count("*").alias("rows")).write.options(
        **CSV_OPTIONS
    ).csv(staging.path)
    if target.exists():
        backup = target.hidden_twin("replaced")
        written_by_this_run = target.names("*") == _WRITTEN.get(target.uri())
        target.move_to(backup.claim() if written_by_this_run else backup)
    _WRITTEN[target.uri()] = staging.names("*")
    staging.move_to(target)
    return observation.get["rows"]


def parse_csv(
    path: str, scratch: ScratchDir, lines_per_chunk: int = LINES_PER_CHUNK
) -> ParseResult:
    """Parse each file using its own header. The result is valid for the lifetime of ``scratch``."""
    if not Location(scratch.spark, path).exists():
        raise MissingInputError(f"{path} is missing; the extract step writes it")
    # Line IDs are only ordered within a split and may differ between scans, so scan only once.
    lines = scratch.spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value || '\n' AS text",
        """octet_length(value) - octet_length(replace(value, '"')) AS quotes""",
        "value NOT IN ('', '\r') AS is_filled",
    )
    chunk_id = expr(f"array(split, line div {lines_per_chunk})")
    lines = scratch.hold(lines, COMPRESSION).withColumn("chunk", chunk_id)
    chunks_to_assemble = scratch.hold(_find_header_or_multiline_chunks(lines))
    lines = lines.join(chunks_to_assemble, ["file", "chunk"], "left")
    assembled_chunks = (
        lines.filter("line <= until")
        .groupBy("file", "chunk", "starts_quoted", "ends_quoted")
        .agg(
            expr("array_join(sort_array(collect_list((line, text))).text, '') AS text")
        )
    )
    standalone_lines = lines.filter("until IS NULL OR line > until").select(
        "file", "chunk", "text"
    )
    return parse_chunks(
        scratch.hold(assembled_chunks, COMPRESSION), scratch, standalone_lines
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Iterable[str] | None = None,
    empty_as_null: bool = False,
) -> DataFrame:
    """Read a dataset whose files share a header, returning one string column per field.

    Missing trailing fields are null. The read fails on a record with extra fields, an unreadable
    file, or a header that doesn't match ``columns``; :func:`parse_csv` tolerates all three.
    """
    files, records = parse_csv(path, ScratchDir(spark))
    header = list(columns or files.agg(F.min("names")).first()[0] or ())
    is_valid = isnull("problem") & (col("names") == lit(header).cast("array<string>"))
    if invalid := files.filter(~is_valid).first():
        raise UnreadableInputError(
            f"{invalid.file}: {invalid.problem or f'the header is not {header}'}"
        )

    error_message = format_string(
        "%s: a record has more fields than the header", "file"
    )
    values = when(size("surplus") == 0, col("values")).otherwise(
        raise_error(error_message)
    )
    fields = (col("values")[index] for index in range(len(header)))
    if empty_as_null:
        fields = (nullif(field, lit("")) for field in fields)
    return records.select(values.alias("values")).select(*fields).toDF(*header)


def _find_header_or_multiline_chunks(lines: DataFrame) -> DataFrame:
    """Find chunks with a header or multiline field, and flag boundaries that fall inside quotes.

    Within each chunk, only lines after line ID ``until`` can be parsed independently.
    """
    chunks = lines.groupBy("file", "chunk").agg(
        expr("sum(quotes) AS quotes"),
        expr("bool_or(quotes % 2 = 1) AS has_open_line"),
        expr("count_if(is_filled) AS filled"),
        expr("min(if(is_filled, line, NULL)) AS first_filled"),
        expr("max(line) AS last"),
    )
    file_window = Window.partitionBy("file").orderBy("chunk")
    running_quote_count = F.sum("quotes").over(file_window)
    flags = {
        "starts_quoted": (running_quote_count - col("quotes")) % 2 == 1,
        "ends_quoted": running_quote_count % 2 == 1,
        "is_first": F.sum("filled").over(file_window) == col("filled"),
    }
    until_sql = "CASE WHEN starts_quoted OR has_open_line THEN last WHEN is_first THEN first_filled END"
    chunks_to_assemble = (
        chunks.withColumns(flags)
        .withColumn("until", expr(until_sql))
        .dropna(subset="until")
    )
    return chunks_to_assemble.select(
        "file", "chunk", "starts_quoted", "ends_quoted", "until"
    )
