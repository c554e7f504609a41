"""Parse a column of RFC 4180 CSV text into records and fields, using each file's own header.

Records end with LF or CRLF, and empty lines are skipped. Whitespace is not trimmed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bool_or,
    col,
    concat,
    count_if,
    element_at,
    explode,
    expr,
    get,
    is_valid_utf8,
    length,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    substring,
    transform,
    when,
)

from starloom.operators.joins import skew_safe_join, union_by_name
from starloom.sources.scratch import ScratchDir

# All quantifiers are possessive to avoid stack overflows on long fields or records.
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
RECORD_PATTERN = rf'(?:(?<![^,\n]){QUOTED_FIELD_PATTERN}|[^"\r\n]++|\r(?!\n)|")++'
FIELD_AFTER_COMMA_PATTERN = rf",((?:{QUOTED_FIELD_PATTERN})?+[^,]*+)"
VALID_QUOTING_PATTERN = (
    rf'\A(?:[^"]++|(?<![^,\n]){QUOTED_FIELD_PATTERN}(?=,|\r?\n|\z))*+\z'
)


class ParseResult(NamedTuple):
    """Per-file validation results and the data records of the valid files.

    ``files`` has one row per ``file`` with its header ``names``, ``row_count`` and ``problem``,
    which is null or one of ``not_utf8``, ``broken_quoting`` and ``repeated_header_name``.
    ``records`` has one row per record with its ``file``, ``names``, ``values`` (null-padded to the
    header length) and ``surplus`` (any extra values).
    """

    files: DataFrame
    records: DataFrame


def parse_whole_files(files: DataFrame, scratch: ScratchDir) -> ParseResult:
    """Parse whole files from ``file`` and ``text`` columns, rejecting malformed files."""
    return parse_chunks(
        _with_unquoted_boundaries(files.withColumn("chunk", lit(0))), scratch
    )


def parse_chunks(
    chunks: DataFrame, scratch: ScratchDir, standalone_lines: DataFrame | None = None
) -> ParseResult:
    """Parse files split at line boundaries and ordered by ``chunk``, rejecting malformed files.

    ``starts_quoted`` and ``ends_quoted`` flag chunk boundaries that fall inside a quoted field. A
    quote is added at each such boundary so the chunk is valid CSV on its own. Only records that
    span those boundaries need to be reassembled.

    ``standalone_lines`` holds the remaining lines, one per row, with no headers or multiline fields.
    """
    chunks = chunks.withColumn("is_plain", lit(False))
    if standalone_lines is not None:
        chunks = union_by_name(
            [
                chunks,
                _with_unquoted_boundaries(standalone_lines).withColumn(
                    "is_plain", lit(True)
                ),
            ]
        )
    balanced_text_sql = (
        """if(starts_quoted, '"', '') || text || if(ends_quoted, '"', '')"""
    )
    split_chunks = _with_lines(
        chunks.withColumn("text", expr(balanced_text_sql)), "text"
    )
    files = scratch.hold(_validate_files(split_chunks))
    valid_files = files.filter("problem IS NULL").select(
        "file", "names", "header_chunk"
    )

    record_parts = (
        skew_safe_join(split_chunks.drop("text"), valid_files, "file")
        .selectExpr("*", "size(lines) - 1 AS last")
        .select("*", posexplode("lines").alias("number", "record"))
        .selectExpr(
            "file",
            "names",
            "record",
            "(chunk, number) AS place",
            "NOT is_plain AND chunk = header_chunk AND number = 0 AS is_header",
            "starts_quoted AND number = 0 AS continues",
            "ends_quoted AND number = last AS is_open",
        )
    )
    is_fragment = col("continues") | col("is_open")
    record_id = count_if(~col("continues")).over(
        Window.partitionBy("file").orderBy("place")
    )
    strip_added_quotes_sql = "substring(record, 1 + int(continues), length(record) - int(continues) - int(is_open))"
    reassembled = (
        record_parts.filter(expr("starts_quoted OR ends_quoted") & is_fragment)
        .withColumns({"opening": record_id, "record": expr(strip_added_quotes_sql)})
        .groupBy("file", "names", "opening")
        .agg(
            expr(
                "array_join(sort_array(collect_list((place, record))).record, '') AS record"
            ),
            bool_or("is_header").alias("is_header"),
        )
    )
    records = union_by_name([record_parts.filter(~is_fragment), reassembled]).filter(
        "NOT is_header"
    )
    records = _with_values(records.select("file", "names", "record"))
    return ParseResult(files.drop("header_chunk"), records)


def split_records(files: DataFrame, content_col: str) -> DataFrame:
    """Explode a column of whole CSV files into one row per data record, without rejecting files.

    ``content_col`` is replaced by ``record_no`` (1-based within each file), ``fields`` (a map from
    header name to string value, null for missing fields) and ``surplus`` (any extra values). For
    duplicate header names, the last column is used. Stray quotes are treated as literal text.
    """
    passthrough_cols = [name for name in files.columns if name != content_col]
    records = (
        _with_lines(files, content_col)
        .withColumn("names", _split_fields(get("lines", 0)))
        .select(
            *passthrough_cols, "names", posexplode("lines").alias("record_no", "record")
        )
    )
    # Finding record boundaries is cheap; rebalance to parse a large file's fields in parallel.
    records = _with_values(records.filter("record_no > 0").hint("rebalance"))
    names, values = col("names"), col("values")
    distinct_names = array_distinct(names)
    last_occurrence_values = transform(
        distinct_names,
        lambda name: element_at(
            values, -array_position(reverse(names), name).cast("int")
        ),
    )
    aligned_values = when(size(distinct_names) == size(names), values).otherwise(
        last_occurrence_values
    )
    fields = map_from_arrays(distinct_names, aligned_values)
    return records.select(
        *passthrough_cols, "record_no", fields.alias("fields"), "surplus"
    )


def _with_unquoted_boundaries(chunks: DataFrame) -> DataFrame:
    return chunks.withColumns(
        dict.fromkeys(("starts_quoted", "ends_quoted"), lit(False))
    )


def _with_lines(df: DataFrame, text_col: str) -> DataFrame:
    # Explode a single-element array so Spark evaluates the regex once, not once per reference.
    lines = regexp_extract_all(text_col, lit(RECORD_PATTERN), 0)
    return df.withColumn("lines", explode(array(lines)))


def _validate_files(chunks: DataFrame) -> DataFrame:
    """Return one validation row per file. A header spanning more than two chunks is invalid."""
    first_record_sql = "struct(chunk, get(lines, 0) AS record, ends_quoted AND size(lines) = 1 AS is_open)"
    header_sql = """
        CASE WHEN NOT head.is_open THEN head.record
             WHEN NOT rest.is_open
             THEN left(head.record, length(head.record) - 1) || substring(rest.record, 2) END
    """
    problem_sql = """
        CASE WHEN head IS NULL THEN NULL
             WHEN NOT is_utf8 THEN 'not_utf8'
             WHEN NOT is_well_quoted OR unclosed > 0 OR names IS NULL THEN 'broken_quoting'
             WHEN size(array_distinct(names)) < size(names) THEN 'repeated_header_name' END
    """
    chunk_stats = chunks.select(
        "file",
        "is_plain",
        expr(f"if(size(lines) > 0, {first_record_sql}, NULL) AS head"),
        expr(f"if(starts_quoted, {first_record_sql}, NULL) AS rest"),
        is_valid_utf8("text").alias("is_utf8"),
        col("text").rlike(VALID_QUOTING_PATTERN).alias("is_well_quoted"),
        expr("int(ends_quoted) - int(starts_quoted) AS unclosed"),
        expr("size(lines) - int(starts_quoted) AS records"),
    )
    aggs = [F.min(name).alias(name) for name in ("is_utf8", "is_well_quoted")]
    aggs += [F.sum(name).alias(name) for name in ("unclosed", "records")]
    # min() on a struct forces a sort-based aggregation, so pre-aggregate the many standalone lines.
    standalone_stats = chunk_stats.filter("is_plain").groupBy("file").agg(*aggs)
    return (
        union_by_name([chunk_stats.filter("NOT is_plain"), standalone_stats])
        .groupBy("file")
        .agg(*(F.min(name).alias(name) for name in ("head", "rest")), *aggs)
        .withColumn("header", expr(header_sql))
        .withColumn("names", _split_fields(col("header")))
        .selectExpr(
            "file",
            "names",
            "greatest(records - 1, 0) AS row_count",
            f"{problem_sql} AS problem",
            "head.chunk AS header_chunk",
        )
    )


def _with_values(records: DataFrame) -> DataFrame:
    """Replace ``record`` with ``values``, null-padded to match ``names``, and any ``surplus``."""
    padded_fields_sql = "concat(fields, array_repeat(NULL, size(names) - size(fields)))"
    columns = {
        "values": expr(f"slice({padded_fields_sql}, 1, size(names))"),
        "surplus": expr("slice(fields, size(names) + 1, size(fields))"),
    }
    parsed = records.withColumn("fields", _split_fields(col("record")))
    return parsed.withColumns(columns).drop("record", "fields")


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = substring(field, lit(2), length(field) - 2)
        is_quoted = field.rlike(rf"\A{QUOTED_FIELD_PATTERN}\z")
        return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(FIELD_AFTER_COMMA_PATTERN), 1
    )
    has_quotes = record.contains('"')
    return when(has_quotes, transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )
