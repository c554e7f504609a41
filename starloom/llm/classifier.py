"""A quality classifier: a factorisation machine over word, structure and metadata features.

Each feature has a weight and a low-dimensional latent vector. Pairwise interactions are the dot
products of these vectors (Rendle, "Factorization Machines", 2010). Their total is half the
difference between the squared sum and the sum of squares of the vectors, so scoring is linear-time.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat,
    concat_ws,
    lit,
    log2,
    pmod,
    rint,
    signum,
    xxhash64,
)

from starloom.llm.batches import with_batch_columns
from starloom.llm.columns import text_or_empty
from starloom.sources.scratch import ScratchDir

# Byte classes whose relative frequencies are included in the text statistics.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&<>=@^~_\\{}[]",
    b"|",
    b"!?",
    b".,;:",
    b"\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in BYTE_CLASSES], float
)
BIAS_INDEX = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Up to ``max_examples`` labelled documents are sampled by hash and partitioned into ``shards``.
    In each of the ``epochs``, one task per shard runs AdaGrad on that shard's examples, and the
    resulting parameters are averaged.
    """

    max_examples: int = 40_000
    slots: int = 2**15
    rank: int = 4
    shards: int = 4
    epochs: int = 4
    learning_rate: float = 0.1
    shrinkage: float = 1e-3
    seed: int = 0


@dataclass(frozen=True, eq=False)
class FactorisationMachine:
    """A model with one ``parameters`` row per hashed feature: a weight, then a latent vector."""

    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    def logit(self, indices: np.ndarray, values: np.ndarray) -> float:
        return _forward(self.parameters[indices] * values[:, None])[0]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if score >= 0.5.

        Scores depend only on the full text and the ``metadata`` columns, so duplicates and null ids
        need no special handling. Null text is scored as empty, and null metadata is a separate
        category. Existing columns with the same names as the output columns are overwritten.
        """

        def make_batch_fn() -> Callable[[pa.Array], list[tuple]]:
            def predict_probability(record: bytes) -> float:
                return _sigmoid(
                    self.logit(*_extract_features(record, len(self.parameters)))
                )

            return lambda records: [
                (predict_probability(record),) for record in records.to_pylist()
            ]

        scored = with_batch_columns(
            docs, _serialize_record(docs, self.metadata), "score double", make_batch_fn
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        row = (self.parameters.tolist(), list(self.metadata))
        schema = "parameters array<array<double>>, metadata array<string>"
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FactorisationMachine":
        parameters, metadata = spark.read.parquet(path).first()
        return FactorisationMachine(np.array(parameters), tuple(metadata))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    training: TrainingConfig = TrainingConfig(),
) -> FactorisationMachine:
    """Train a binary classifier on the ``label`` column of ``labels``, joined on ``doc_id``.

    Null ids and labels other than 0 or 1 are ignored. Labels are averaged per id, and documents
    are deduplicated by id. With no training examples, the model scores every document 0.5.
    The result is independent of row order and partitioning.
    """
    model = FactorisationMachine(
        np.zeros((training.slots, 1 + training.rank)), tuple(metadata)
    )
    with ScratchDir(docs.sparkSession) as scratch:
        examples = scratch.hold(_sample_examples(docs, labels, metadata, training))
        if examples.isEmpty():
            return model
        parameters = np.random.default_rng(training.seed).normal(
            0, 0.01, model.parameters.shape
        )
        for epoch in range(training.epochs):
            parameters = _train_epoch(parameters, examples, epoch, training)
    return replace(model, parameters=parameters)


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str],
    training: TrainingConfig,
) -> DataFrame:
    """Sample examples with ``label``, ``slots``, ``values`` and a unique random key ``draw``."""
    sample_key = xxhash64(lit(training.seed), "doc_id").alias("draw")
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(sample_key)
        .limit(training.max_examples)
    )
    records = (
        docs.select("doc_id", _serialize_record(docs, metadata).alias("record"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(sample_key, "label")
        .agg(F.min("record").alias("record"))
    )

    def make_batch_fn() -> Callable[[pa.Array], list[tuple]]:
        return lambda batch: [
            _extract_features(record, training.slots) for record in batch.to_pylist()
        ]

    output_schema = "slots array<int>, values array<float>"
    return with_batch_columns(
        records, col("record"), output_schema, make_batch_fn
    ).drop("record")


def _train_epoch(
    initial_parameters: np.ndarray,
    examples: DataFrame,
    epoch: int,
    training: TrainingConfig,
) -> np.ndarray:
    """Train for one epoch. Each shard returns one parameter matrix, regardless of its size."""

    def train_shard(shard: pa.Table) -> pa.Table:
        parameters = initial_parameters.copy()
        squared_gradient_sums = np.full_like(initial_parameters, 0.1)
        labels, shard_indices, shard_values = (
            shard[name] for name in ("label", "slots", "values")
        )
        for i in np.argsort(shard["turn"].to_numpy()):
            indices = shard_indices[i].values.to_numpy()
            values = shard_values[i].values.to_numpy()
            active_parameters = parameters[indices]
            logit, logit_gradient = _forward(active_parameters * values[:, None])
            error = _sigmoid(logit) - labels[i].as_py()
            gradient = values[:, None] * (
                error * logit_gradient + training.shrinkage * active_parameters
            )
            squared_gradient_sums[indices] = updated_sums = (
                squared_gradient_sums[indices] + gradient**2
            )
            parameters[indices] = (
                active_parameters
                - training.learning_rate * gradient / np.sqrt(updated_sums)
            )
        return pa.table(
            {"examples": [len(shard)], "parameters": [parameters.tobytes()]}
        )

    shuffle_key = xxhash64("draw", lit(epoch))
    results = sorted(
        examples.withColumns(
            {"turn": shuffle_key, "shard": pmod(shuffle_key, training.shards)}
        )
        .groupBy("shard")
        .applyInArrow(train_shard, "examples long, parameters binary")
        .collect()
    )
    shard_parameters = [
        np.frombuffer(row.parameters).reshape(initial_parameters.shape)
        for row in results
    ]
    return np.average(
        shard_parameters, axis=0, weights=[row.examples for row in results]
    )


def _forward(terms: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the logit and its gradient with respect to ``terms`` (parameters * feature values)."""
    sums = terms.sum(axis=0)
    interactions = (sums[1:] @ sums[1:] - np.square(terms[:, 1:]).sum()) / 2
    gradient = sums - terms
    gradient[:, 0] = 1
    return float(sums[0] + interactions), gradient


def _sigmoid(logit: float) -> float:
    return (1 + math.tanh(logit / 2)) / 2


def _serialize_record(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Prefix the text with a header line of metadata hashes. Numeric values are log-binned."""
    numeric_types = ("byte", "short", "integer", "long", "float", "double", "decimal")
    hashes = []
    for field in docs.select(*metadata).schema:
        value = col(field.name)
        if field.dataType.typeName() in numeric_types:
            value = signum(value) * rint(log2(F.abs(value.cast("double")) + 1))
        hashes.append(xxhash64(lit(field.name), value))
    return concat(concat_ws(" ", *hashes), lit("\n"), text_or_empty()).cast("binary")


def _extract_features(
    record: bytes, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a record's hashed sparse feature vector as distinct indices and their values.

    Word features are L2-normalized. The bias, the binned statistics and the metadata values are
    indicator features with value 1.
    """
    header, _, text = record.partition(b"\n")
    word_counts = Counter(text.lower().split())
    frequencies = np.fromiter(word_counts.values(), float, len(word_counts))
    indicators = [
        *header.split(),
        *_bin_statistics(_text_statistics(text, frequencies)),
    ]

    hashes = np.fromiter(map(crc32, [*word_counts, *indicators]), np.int64)
    word_values = np.sqrt(frequencies / max(frequencies.sum(), 1))
    indices, inverse = np.unique(
        np.append(hashes % (num_features - 1) + 1, BIAS_INDEX), return_inverse=True
    )
    values = np.bincount(inverse, np.append(word_values, np.ones(len(indicators) + 1)))
    return indices.astype(np.int32), values.astype(np.float32)


def _text_statistics(text: bytes, frequencies: np.ndarray) -> list[float]:
    """Compute structural statistics of a text, each a ratio between 0 and 1."""
    num_words = max(frequencies.sum(), 1)
    lines = text.split(b"\n")
    num_bytes = max(len(text), 1)
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        *(_BYTE_CLASS_MATRIX @ histogram / num_bytes).tolist(),
        1 / num_words,
        num_words / num_bytes,
        len(frequencies) / num_words,
        np.count_nonzero(frequencies == 1) / num_words,
        frequencies.max(initial=0) / num_words,
        1 - len(set(lines)) / len(lines),
    ]


def _bin_statistics(ratios: list[float]) -> list[bytes]:
    """Assign each ratio a fine log2 bin and a coarse bin, which needs fewer training examples."""
    bins = []
    for index, ratio in enumerate(ratios):
        fine_bin = int(-math.log2(ratio + 2**-12))
        bins += [
            b"narrow %d %d" % (index, fine_bin),
            b"wide %d %d" % (index, min(fine_bin // 2, 3)),
        ]
    return bins
