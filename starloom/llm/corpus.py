"""A corpus folder: ``documents.parquet``, and ``labels.parquet`` for some of its documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# BPE merge rank file used to tokenize a corpus.
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
        *DOCUMENT_COLUMNS
    )


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")
