import random
import re
from collections import Counter

import pytest

from starloom.llm import queries
from starloom.llm import quality_rules as rules
from tests.llm.texts import collect_column_by_id, create_documents_df, generate_prose
from tests.support import create_df, read_records

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "😀#\t", "\n", " \n", "\r", " ", "\x0b", "\x1c"]
    weights = [9, 3, *[1] * 8]
    texts = [
        "".join(rng.choices(fragments, weights, k=rng.randrange(120)))
        for _ in range(200)
    ]
    texts += [
        None,
        "",
        "x " * 8,
        "x " * 9,
        f"{generate_prose(1, 8)} gap {generate_prose(1, 8)}",
    ]
    texts.append(
        " ".join(
            [
                generate_prose(2, 40_000),
                generate_prose(3, 9_000),
                generate_prose(2, 40_000),
            ]
        )
    )
    result = sorted(
        rules.evaluate_rules(create_documents_df(spark, texts))
        .select("doc_id", *BASE_COLUMNS)
        .collect()
    )
    assert [tuple(row[1:]) for row in result] == [
        compute_expected_metrics(text) for text in texts
    ]


def test_each_quality_issue_sets_expected_failure_bits(spark):
    valid_text = generate_prose(1)
    # The low-quality samples are synthetic test data.
    expected = {
        valid_text: [],
        None: ["too_few_words", "short"],
        generate_prose(1, 20): ["short"],
        f"{valid_text} {valid_text}": ["repeated_passages"],
        valid_text.replace(" ", " | "): ["symbol_heavy"],
        valid_text.upper().replace(" ", "! "): ["shouting", "exclamatory"],
        valid_text + "�" * 5 + ".": ["broken_encoding"],
        "\n".join(f"- {generate_prose(n, 12)}.." for n in range(6)): [
            "mostly_bullets",
            "trailing_off",
        ],
        valid_text + "\nmenu" * 4: ["duplicate_lines", "unfinished_lines"],
        " ".join(str(7**n) for n in range(20, 80))
        + ".": ["odd_word_length", "few_letters"],
    }
    evaluated_df = rules.evaluate_rules(create_documents_df(spark, expected))
    failed_rules_df = evaluated_df.withColumn(
        "names", rules.failed_rules(evaluated_df.failures)
    )
    assert collect_column_by_id(failed_rules_df, "names") == list(expected.values())


def test_policies_and_ablations_require_only_failure_bitmask(spark):
    failures = [
        [],
        ["short"],
        ["shouting"],
        ["exclamatory"],
        ["exclamatory", "trailing_off"],
    ]
    failures += [["shouting", "short"], ["too_few_words", "short"]]
    masks = [rules.rules_to_mask(rule_names) for rule_names in failures]
    evaluated_df = create_df(
        spark, "doc_id bigint, failures bigint", list(enumerate(masks))
    )
    pass_flags = [
        collect_column_by_id(rules.apply_policy(evaluated_df, policy), "kept")
        for policy in rules.POLICIES
    ]
    assert pass_flags == [
        [1, 1, 1, 1, 1, 1, 0],
        [1, 1, 0, 1, 0, 0, 0],
        [1, 0, 0, 0, 0, 0, 0],
    ]

    report = {
        tuple(row[:2]): tuple(row[2:])
        for row in rules.compute_ablations(evaluated_df).collect()
    }
    assert len(report) == len(rules.POLICIES) * len(rules.RULES)
    assert report[2, "shouting"] == (2, 3, 5, masks[2], masks[5])
    assert report[2, "trailing_off"] == (1, 3, 4, masks[4], masks[4])
    assert report[3, "few_letters"] == (0, 1, 1, None, None)


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="rude"):
        rules.QualityPolicy(9, ("rude",))


def test_query_agrees_with_reference_metrics_and_quality_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    rows_by_id = {
        row.doc_id: row for row in queries.quality_ledger(spark, input_dir).collect()
    }
    for doc in read_records(input_dir, "documents"):
        row, expected = rows_by_id[doc["doc_id"]], compute_expected_metrics(doc["text"])
        assert tuple(row[name] for name in BASE_COLUMNS) == expected
        assert row.base_failed == (
            expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        )
        assert not (row.base_failed and row.kept)
    labeled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_records(input_dir, "labels")
    ]
    label_matches = [
        row.kept == quality for quality, row in labeled_rows if not row.base_failed
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)

    ablation_rows = (
        queries.quality_ablations(spark, input_dir)
        .filter("policy_version = 2")
        .collect()
    )
    assert {row.n_kept for row in ablation_rows} == {
        sum(row.kept for row in rows_by_id.values())
    }
