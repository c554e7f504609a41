"""Test every operator and stage on nulls, duplicates, empty input and column name conflicts."""

import pytest
from pyspark.sql.functions import create_map, expr, lit

import corpus_pipeline
from starloom.llm import bpe, classifier, simhash
from starloom.llm.corpus import DOCUMENT_COLUMNS, VOCABULARY_FILE
from starloom.llm.fingerprints import with_sketch
from starloom.llm.licenses import scan_licenses
from starloom.llm.line_dedup import dedup_lines
from starloom.llm.mixing import mix
from starloom.llm.pii import replace_pii
from starloom.llm.quality_rules import apply_policy, evaluate_rules
from starloom.llm.secret_scan import scan_secrets
from tests.llm.texts import SCHEMA, generate_prose
from tests.support import create_df

# The email address and password are synthetic test data.
TEXT_WITH_PII_AND_LICENSE = f"{generate_prose(1)}\nann@example.com password=hunter22\nReleased under the MIT License."
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, None, None, None, None),
    (None, generate_prose(2), "en", "web", -1),
    (1, TEXT_WITH_PII_AND_LICENSE, "en", "web", 0),
    (1, TEXT_WITH_PII_AND_LICENSE, "en", "web", 0),
    (1, generate_prose(3), "de", "web", 5),
    (2, TEXT_WITH_PII_AND_LICENSE, None, None, 5),
    (3, "", "", "", 0),
    (-(2**63), "\n \n", "en", "web", 3),
    (2**63 - 1, generate_prose(4, 30_000), "en", "books", 2**63 - 1),
]
# Intermediate and output column names used by the operators.
INTERMEDIATE_COLUMNS = (
    "key KEY_ found record row own line place hash bucket first component count".split()
)
OUTPUT_COLUMNS = """
    n_words failures kept rate copy shuffle_key ids n_tokens decoded license similarity
    n_equal_lines secrets fingerprint sketch score predicted replaced
""".split()


def score(docs):
    labels_df = docs.selectExpr("doc_id", "pmod(doc_id, 2) AS label")
    return classifier.fit(
        docs, labels_df, ["n_chars"], classifier.TrainingConfig(epochs=1)
    ).score(docs)


ROW_PRESERVING_OPERATORS = {
    "rules": lambda docs: apply_policy(evaluate_rules(docs)),
    "bpe": lambda docs: bpe.encode(
        docs, bpe.Vocabulary.read(VOCABULARY_FILE), round_trip=True
    ),
    "licenses": lambda docs: scan_licenses(
        docs.withColumn("path", expr("source || '/LICENSE'"))
    ),
    "lines": dedup_lines,
    "secrets": scan_secrets,
    "sketch": with_sketch,
    "classifier": score,
    "pii": lambda docs: replace_pii(docs, "key"),
}
OPERATORS = {
    **ROW_PRESERVING_OPERATORS,
    "mix": mix,
    "simhash": simhash.drop_near_duplicates,
}
NATIVE_OPERATORS = ("rules", "licenses", "lines", "sketch", "pii", "mix")


def create_df_with_conflicting_columns(spark, data):
    extra_columns = {
        name: create_map(lit(name), lit(1))
        for name in INTERMEDIATE_COLUMNS + OUTPUT_COLUMNS
    }
    return create_df(spark, SCHEMA, data).withColumns({**extra_columns, "a.b": lit(1)})


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_edge_cases_and_conflicting_columns(spark, capsys, name):
    result_df = OPERATORS[name](
        create_df_with_conflicting_columns(spark, EDGE_CASE_ROWS)
    )
    actual = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert actual and all(
        row[column] == {column: 1} for row in actual for column in INTERMEDIATE_COLUMNS
    )
    if name in ROW_PRESERVING_OPERATORS:
        assert len(actual) == len(EDGE_CASE_ROWS) and len(set(map(str, actual))) == len(
            set(EDGE_CASE_ROWS)
        )
    result_df.explain()
    assert name not in NATIVE_OPERATORS or "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_empty_input(spark, name):
    assert OPERATORS[name](create_df(spark, SCHEMA, [])).collect() == []


def test_near_duplicate_groups_handles_edge_cases(spark):
    groups = simhash.near_duplicate_groups(
        create_df_with_conflicting_columns(spark, EDGE_CASE_ROWS)
    ).collect()
    min_id, max_id = -(2**63), 2**63 - 1
    expected = [*[(None, min_id)] * 2, (None, None), *[(1, 1)] * 3, (2, 1), (3, min_id)]
    expected += [(min_id, min_id), (max_id, max_id)]
    actual = [(row.doc_id, row.component_id) for row in groups]
    assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, name, stage):
    result_df = stage(
        spark, create_df_with_conflicting_columns(spark, EDGE_CASE_ROWS), ""
    )
    expected_counts = {
        "quality_rules": 6,
        "line_dedup": 10,
        "simhash_near_dedup": 5,
        "bpe_encoding": 10,
    }
    row_count = len(result_df.collect())
    assert row_count == expected_counts.get(name, row_count) > 0
    assert name == "bpe_encoding" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert (
        stage(spark, create_df_with_conflicting_columns(spark, []), "").collect() == []
    )
