"""Turn raw documents into shuffled token ids: filter, deduplicate, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return the columns of the
``documents`` table and drop any others. See each stage's operator for how it handles nulls, empty
texts, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from starloom.llm import bpe, quality_rules
from starloom.llm.corpus import DOCUMENT_COLUMNS, VOCABULARY_FILE, read_documents
from starloom.llm.line_dedup import dedup_lines
from starloom.llm.mixing import mix
from starloom.llm.simhash import drop_near_duplicates
from starloom.session import build_session
from starloom.sources.scratch import ScratchDir, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty ones."""
    evaluated_df = quality_rules.apply_policy(
        quality_rules.evaluate_rules(docs), quality_rules.STANDARD_POLICY
    )
    return evaluated_df.filter("kept").select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first, and recompute ``n_chars``. No rows are dropped."""
    deduped_df = dedup_lines(docs).withColumn("n_chars", length("text").cast("long"))
    return deduped_df.select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix(docs, temperature=2.0).select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ``ids``, preserving row order, and check that it round-trips."""
    encoded_df = bpe.encode(docs, bpe.Vocabulary.read(VOCABULARY_FILE), round_trip=True)
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "ids", is_lossless.alias("is_lossless")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    *cleaning_stages, (_, last_text_stage), (_, encode_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with ScratchDir(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.hold(stage(spark, docs, sf_dir))
        docs = materialize(last_text_stage(spark, docs, sf_dir))
    return encode_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder with documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
