"""Detect each file's license from its own text, falling back to its parent directories.

Notices and license files are matched to templates by TF-IDF cosine similarity. Vectors are stored
as one row per term, so a passage is compared only with templates that share a term with it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    inline_outer,
    isnotnull,
    lit,
    log,
    lower,
    max_by,
    min_by,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.llm.columns import let, flatten_struct, unique_column_name, text_or_empty
from starloom.llm.joins import join_document_results
from starloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from starloom.operators.joins import skew_safe_join
from starloom.sources.scratch import materialize

# Marks a license file that matches no template. It still overrides those in parent directories.
UNKNOWN_LICENSE = "NOASSERTION"
LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/]*|\.(?:txt|md|rst|lesser))?\z"
)
# A sentence containing one of these keywords may be part of a license notice.
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|rights reserved|copyright|permission|redistribut|public domain|\bgnu\b|cc0"
SENTENCE_END_PATTERN = r"(?<=[.!?])(?<!\bv\.)\s+|\n[^\p{L}\p{N}\n]*\n"
TERM_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
# Regex replacements that normalize spelling variants before tokenization.
SPELLING_REPLACEMENTS = {
    r"\.0\b(?<=[0-9]\.0)": "",
    r"v(?<=\bv|gplv)\.? ?(?=[0-9])": " version ",
    "licenc": "licens",
}
# An SPDX tag declares licenses explicitly: "MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)".
SPDX_TAG_PREFIX = "SPDX-License-Identifier:"
SPDX_ID_PATTERN = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?"
SPDX_TAG_PATTERN = rf"{SPDX_TAG_PREFIX}([ \t(]*+{SPDX_ID_PATTERN}(?:[ +)]++(?:AND|OR|WITH)[ (]++{SPDX_ID_PATTERN})*+)"
# The templates are broadcast, so their total length is limited.
MAX_TEMPLATE_CHARS = 5_000_000


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Add the ``license`` of each file, detected from its ``path`` and ``text``.

    ``license_origin`` is ``own`` if the license comes from a notice anywhere in the text,
    ``inherited`` if it comes from the nearest parent directory with a license file, and ``none``
    otherwise. ``license_path`` is the matched file, ``similarity`` its cosine similarity, and
    ``licenses`` lists all licenses found in that file or directory. License grants rank above
    "all rights reserved"; ties are broken by highest similarity, then by name. A template that
    contains its license's version only matches passages with that version number. Licenses in SPDX
    tags match with similarity 1, even without a template; "only" and "or later" are stripped.

    Null or empty text has no notice, and a null path has no directory. Rows with the same path and
    text get the same result. Existing columns with the output names are overwritten.
    """
    if (
        sum(len(text) for texts in templates.values() for text in texts)
        > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"the templates may have {MAX_TEMPLATE_CHARS} characters in all"
        )
    key = struct("path", xxhash64("text").alias("text_hash"))
    passages = files.select(key.alias("key"), "path", "text").select(
        "key",
        posexplode(_extract_passages(text_or_empty(), col("path"))).alias(
            "number", "passage"
        ),
    )
    matches = materialize(_match_templates(passages, templates, min_similarity))
    own_licenses = (
        matches.filter(col("license") != UNKNOWN_LICENSE)
        .groupBy("key")
        .agg(*_license_aggregates())
    )
    own_col = unique_column_name(files, "own")

    def resolve_license(inherited: Column) -> Column:
        resolved = coalesce(own_col, inherited)
        origin = when(isnotnull(own_col), "own").when(
            inherited.isNotNull(), "inherited"
        )
        fields = struct(
            resolved["best"]["license"].alias("license"),
            origin.otherwise("none").alias("license_origin"),
            resolved["best"]["path"].alias("license_path"),
            resolved["best"]["similarity"].alias("similarity"),
            coalesce(resolved["licenses"], array()).alias("licenses"),
        )
        return struct(fields.alias(own_col))

    with_own = join_document_results(
        files,
        key,
        materialize(own_licenses),
        lambda match: struct(match.alias(own_col)),
    )
    inherited = materialize(_resolve_inherited_licenses(files, matches))
    return flatten_struct(
        join_document_results(
            with_own, _parent_dirs(col("path")), inherited, resolve_license
        ),
        own_col,
    )


def _extract_passages(text: Column, path: Column) -> Column:
    """Extract candidate passages: sentences and lines with a keyword, and those sentences joined.

    The full text of a license file is also included. An SPDX tag yields one passage per license.
    """

    def filter_by_keyword(parts: Column) -> Column:
        return array_distinct(
            F.filter(parts, lambda part: part.rlike(LICENSE_KEYWORD_PATTERN))
        )

    def build_candidates(sentences: Column) -> Column:
        header = array_join(sentences, "\n")
        return concat(array(header), sentences, filter_by_keyword(split(header, "\n")))

    sentences = split(regexp_replace(text, SPDX_TAG_PATTERN, ""), SENTENCE_END_PATTERN)
    notices = when(
        text.rlike(LICENSE_KEYWORD_PATTERN),
        concat(
            let(filter_by_keyword(sentences), build_candidates),
            _extract_spdx_tags(text),
        ),
    )
    full_text = when(path.rlike(LICENSE_FILE_PATTERN), array(text))
    return array_union(notices.otherwise(array()), full_text.otherwise(array()))


def _extract_spdx_tags(text: Column) -> Column:
    expressions = array_join(regexp_extract_all(text, lit(SPDX_TAG_PATTERN), 1), " ")
    names = regexp_replace(
        expressions, r"-(?:only|or-later)\b|[ )](?:AND|OR|WITH +\S+)(?![\w-])", " "
    )
    identifiers = regexp_extract_all(names, lit(SPDX_ID_PATTERN), 0)
    return transform(identifiers, lambda name: concat(lit(SPDX_TAG_PREFIX), name))


def _tokenize(text: Column) -> Column:
    text = lower(text)
    for pattern, replacement in SPELLING_REPLACEMENTS.items():
        text = regexp_replace(text, pattern, replacement)
    return regexp_extract_all(text, lit(TERM_PATTERN), 0)


def _term_frequencies(passages: DataFrame, *key_cols: str) -> DataFrame:
    """Compute log-scaled ``tf`` per passage and ``term``. Passages without terms get a null term."""
    terms = explode_outer(_tokenize(col("passage")))
    grouped = passages.select(*key_cols, terms.alias("term")).groupBy(*key_cols, "term")
    return grouped.agg((1 + log(count("*"))).alias("tf"))


def _build_postings(
    spark: SparkSession, license_texts: list[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of each ``term``, its ``idf`` and L2-normalized template weights."""
    template_array = array(
        *(array(lit(name), lit(text)) for name, text in license_texts)
    )
    templates = spark.range(1, numPartitions=1).select(
        posexplode(template_array.cast("array<array<string>>")).alias(
            "template", "pair"
        )
    )
    passages = templates.selectExpr(
        "template", "pair[0] AS license", "pair[1] AS passage"
    )
    doc_freq = count("*").over(Window.partitionBy("term"))
    template_window = Window.partitionBy("template")
    norm = sqrt(F.sum(F.pow("weight", 2)).over(template_window))
    version = _tokenize(regexp_extract("license", "-([0-9.]+)$", 1))
    posting = struct("template", "license", "weight", "is_version", "has_version")
    return (
        _term_frequencies(passages, "template", "license")
        .withColumn("idf", _idf(doc_freq, len(license_texts)))
        .withColumn("weight", col("tf") * col("idf"))
        .withColumn("weight", col("weight") / norm)
        .withColumn("is_version", array_contains(version, col("term")))
        .withColumn("has_version", bool_or("is_version").over(template_window))
        .groupBy("term", "idf")
        .agg(collect_list(posting).alias("postings"))
    )


def _idf(doc_freq: Column, templates: int) -> Column:
    return 1 + log((1 + templates) / (1 + doc_freq))


def _match_templates(
    passages: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Return each passage's best ``license`` and ``similarity``, or ``UNKNOWN_LICENSE`` if none."""
    license_texts = [
        (name, text) for name, texts in templates.items() for text in texts
    ]
    postings = _build_postings(passages.sparkSession, license_texts)
    # After this single shuffle, all terms of a passage stay in the same partition.
    deduped = passages.groupBy("key", "number").agg(F.min("passage").alias("passage"))
    spdx_id = regexp_extract("passage", rf"\A{SPDX_TAG_PREFIX}({SPDX_ID_PATTERN})\z", 1)
    deduped = deduped.withColumn("tagged", nullif(spdx_id, lit("")))
    norm = sqrt(F.sum(F.pow("own", 2)).over(Window.partitionBy("key", "number")))
    version_matches = bool_or("is_version") == bool_or("has_version")
    similarity = when(version_matches, F.round(F.sum(col("own") * col("weight")), 9))
    accepted_match = when(col("best.similarity") >= min_similarity, col("best"))
    return (
        _term_frequencies(deduped, "key", "number", "tagged")
        .join(broadcast(postings), "term", "left")
        .withColumn(
            "own", col("tf") * coalesce("idf", _idf(lit(1), len(license_texts)))
        )
        .select("key", "number", "tagged", (col("own") / norm).alias("own"), "postings")
        .select("key", "number", "tagged", "own", inline_outer("postings"))
        .groupBy("key", "number", "tagged", "template", "license")
        .agg(coalesce(similarity, lit(0.0)).alias("similarity"))
        .groupBy("key", "number", "tagged")
        .agg(expr("min(struct(-similarity, license, similarity)) AS best"))
        .select(
            "key",
            coalesce("tagged", accepted_match["license"], lit(UNKNOWN_LICENSE)).alias(
                "license"
            ),
            when(isnotnull("tagged"), 1.0)
            .otherwise(accepted_match["similarity"])
            .alias("similarity"),
        )
    )


def _license_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``best`` match and all matched ``licenses``."""
    name = col("license")
    match = struct("license", "similarity", "key.path")
    rank = struct(
        name == UNKNOWN_LICENSE,
        name == ALL_RIGHTS_RESERVED,
        -col("similarity"),
        name,
        "key.path",
    )
    names = sort_array(collect_set(when(name != UNKNOWN_LICENSE, name)))
    return [min_by(match, rank).alias("best"), names.alias("licenses")]


def _resolve_inherited_licenses(files: DataFrame, matches: DataFrame) -> DataFrame:
    """Resolve each directory's licenses from the nearest license files at or above it."""
    dir_licenses = (
        matches.filter(col("key.path").rlike(LICENSE_FILE_PATTERN))
        .groupBy(_parent_dirs(col("key.path")).alias("ancestor"))
        .agg(*_license_aggregates())
    )
    dirs = files.select(_parent_dirs(col("path")).alias("key")).dropna().distinct()
    prefixes = transform(
        sequence(lit(0), size("key")), lambda depth: F.slice("key", 1, depth)
    )
    return (
        skew_safe_join(
            dirs.withColumn("ancestor", explode(prefixes)), dir_licenses, "ancestor"
        )
        .groupBy("key")
        .agg(max_by(struct("best", "licenses"), size("ancestor")).alias("nearest"))
        .select("key", "nearest.*")
    )


def _parent_dirs(path: Column) -> Column:
    """Return the directory components of a file path."""
    return array_remove(regexp_extract_all(path, lit("(?<![^/])([^/]++)/"), 1), ".")
