import zlib
from itertools import combinations

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.classifier import FactorisationMachine, TrainingConfig, fit
from tests.llm.texts import collect_column_by_id, create_documents_df, generate_prose
from tests.support import create_df, read_records

LABEL_SCHEMA = "doc_id bigint, label int"


def test_linear_time_logit_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    parameters = rng.normal(size=(50, 5))
    indices = np.arange(3, 40, 2)
    values = rng.normal(size=19)
    features = list(zip(parameters[indices], values))
    expected = sum(weights[0] * x for weights, x in features) + sum(
        a[1:] @ b[1:] * x * y for (a, x), (b, y) in combinations(features, 2)
    )
    assert FactorisationMachine(parameters).logit(indices, values) == pytest.approx(
        expected
    )


def test_learns_xor_feature_interaction(spark, tmp_path):
    doc_rows = [
        (n, ["cat", "dog"][n % 2], [None, "forum"][n // 2 % 2]) for n in range(2000)
    ]
    docs = create_df(spark, "doc_id bigint, text string, site string", doc_rows)
    labels = create_df(
        spark, LABEL_SCHEMA, [(n, (n + n // 2) % 2) for n in range(4, 2000)]
    )
    path = str(tmp_path / "model")
    fit(docs, labels, ["site"], TrainingConfig(slots=2**12, shards=2)).save(spark, path)
    model = FactorisationMachine.load(spark, path)
    assert collect_column_by_id(model.score(docs), "predicted")[:4] == [0, 1, 1, 0]


def test_fit_is_unaffected_by_partitioning_duplicates_and_invalid_labels(spark):
    docs = create_documents_df(
        spark, [generate_prose(n) if n % 2 else "spam " * n for n in range(40)]
    )
    label_rows = [(n, n % 2) for n in range(40)]
    config = TrainingConfig(max_examples=30, epochs=1)
    baseline_model = fit(
        docs, create_df(spark, LABEL_SCHEMA, label_rows), training=config
    )
    noisy_labels = create_df(
        spark, LABEL_SCHEMA, [*label_rows, *label_rows, (None, 1), (3, None), (4, 7)]
    )
    retrained_model = fit(
        docs.union(docs).repartition(5), noisy_labels, training=config
    )
    assert np.array_equal(baseline_model.parameters, retrained_model.parameters)


def test_scores_are_one_half_without_training_examples(spark):
    docs = create_documents_df(spark, [None, "", generate_prose(1)])
    assert (
        collect_column_by_id(
            fit(docs, create_df(spark, LABEL_SCHEMA, [])).score(docs), "score"
        )
        == [0.5] * 3
    )


def test_query_is_accurate_on_holdout_set(spark, data_dir):
    snapshot_dir = str(data_dir / "sf0.01")
    result = {
        row.doc_id: row for row in queries.quality_scores(spark, snapshot_dir).collect()
    }
    for doc_id, row in result.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = read_records(snapshot_dir, "labels")
    for quality in (0, 1):
        labelled = [
            result[label["doc_id"]] for label in labels if label["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in labelled if row.held_out])
            >= 0.9
        )
