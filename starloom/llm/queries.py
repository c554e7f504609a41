"""Queries that run each operator on the tables in a corpus folder with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from starloom.llm import bpe, classifier, fingerprints, pii, quality_rules, secret_scan
from starloom.llm.corpus import VOCABULARY_FILE, read_documents, read_labels
from starloom.llm.line_dedup import dedup_lines
from starloom.llm.mixing import mix
from starloom.llm.simhash import near_duplicate_groups

# Spark config key for the surrogate secret. The default is public, so use it only for testing.
SECRET_SETTING = "spark.starloom.surrogates.secret"
TRIAL_SECRET = "trial"


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, failure bitmask, and base and standard policy results."""
    evaluated_df = quality_rules.evaluate_rules(_read_texts(spark, folder)).drop("text")
    result_df = quality_rules.apply_policy(evaluated_df).withColumn(
        "base_failed", ~quality_rules.BASE_POLICY.keeps(col("failures"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return result_df.select(
        *leading_cols, *(name for name in result_df.columns if name not in leading_cols)
    )


def quality_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each rule's impact under each policy, to help decide which rules to keep."""
    return quality_rules.compute_ablations(
        quality_rules.evaluate_rules(_read_texts(spark, folder))
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix(read_documents(spark, folder))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded_df = bpe.encode(
        _read_texts(spark, folder),
        bpe.Vocabulary.read(VOCABULARY_FILE),
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text with duplicates of earlier lines removed, and the number removed."""
    return dedup_lines(_read_texts(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return secret spans (``kind:start:end``), counts and a known-format digest per document."""

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return array_join(spans, ",")

    known_secrets = F.filter(
        "secrets", lambda secret: secret.kind != secret_scan.NOVEL_KIND
    )
    return secret_scan.scan_secrets(_read_texts(spark, folder)).select(
        "doc_id",
        *(_count_findings("secrets", kind) for kind in secret_scan.SECRET_PATTERNS),
        sha2(format_spans(known_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        _count_findings("secrets", secret_scan.NOVEL_KIND),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and its group's minimum id, linking within four bits."""
    groups_df = near_duplicate_groups(_read_texts(spark, folder))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's merged sketch and estimated distinct shingle count."""
    sketches_df = fingerprints.with_sketch(read_documents(spark, folder))
    merged_sketch = col("sketch")
    return fingerprints.merge_sketches_by_group(sketches_df, ["source"]).select(
        "source",
        fingerprints.estimate_distinct_count(merged_sketch).alias("n_shingles"),
        fingerprints.to_hex(merged_sketch).alias("fingerprint"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a third of the labels."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    labels_df = (
        read_labels(spark, folder)
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    docs = read_documents(spark, folder)
    scored_df = classifier.fit(docs, labels_df, metadata=["n_chars"]).score(docs)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text with PII replaced by surrogates, and replacement counts by kind."""
    secret = spark.conf.get(SECRET_SETTING, TRIAL_SECRET)
    counts = (_count_findings("replaced", kind) for kind in pii.PII_KINDS)
    return pii.replace_pii(_read_texts(spark, folder), secret).select(
        "doc_id", "text", size("replaced").cast("long").alias("n_replaced"), *counts
    )


def _count_findings(findings_col: str, kind: str) -> Column:
    return (
        size(F.filter(findings_col, lambda finding: finding.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(spark, folder).select("doc_id", "text")
