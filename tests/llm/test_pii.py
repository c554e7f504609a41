"""Test PII replacement. All names, addresses and numbers are synthetic test data."""

import re
from ipaddress import IPv6Address

import pytest

from starloom.llm import queries
from starloom.llm.pii import replace_pii
from starloom.llm.pii_lexicon import GIVEN_NAMES
from tests.llm.texts import collect_column_by_id, create_documents_df, generate_prose
from tests.support import read_records

PII_SAMPLES = {
    "jo.b_7@mail.example.org": "email",
    "4111 1111 1111 1111": "card",
    "9807915762804491": "card",
    "078-05-1120": "ssn",
    "192.0.2.17": "ip",
    "+1 (017) 555-0113": "phone",
    "+44 20 7946 0958": "phone",
    "GB82 WEST 1234 5698 7654 32": "iban",
}


def replaced(spark, texts, secret="key"):
    return collect_column_by_id(
        replace_pii(create_documents_df(spark, texts), secret), "text"
    )


def get_format_mask(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def test_preserves_format_and_surrounding_text_for_each_pii_type(spark):
    long_text = generate_prose(1, 20_000)
    texts = [
        f"{long_text} ({mention}), 😀 请用{mention}联系." for mention in PII_SAMPLES
    ]
    result = sorted(replace_pii(create_documents_df(spark, texts), "key").collect())
    for (mention, pii_type), text, row in zip(PII_SAMPLES.items(), texts, result):
        first, second = row.replaced
        assert first == second and first.kind == pii_type and first.surrogate != mention
        assert get_format_mask(first.surrogate) == get_format_mask(mention)
        assert row.text == text.replace(mention, first.surrogate)
        if pii_type == "card":
            luhn_terms = (
                int(digit) << i % 2
                for i, digit in enumerate(extract_digits(first.surrogate)[::-1])
            )
            assert sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0


def test_entity_maps_to_same_surrogate_across_formats(spark):
    texts = ["+1 (212) 555-0100", "212.555.0100", "ann@example.com", "ANN@EXAMPLE.COM"]
    texts += ["bob@example.com", "4111-1111-1111-1111", "4111111111111111"]
    international, national, lower, upper, same_domain, grouped, compact = result = (
        replaced(spark, texts)
    )
    assert (
        extract_digits(international) == "1" + extract_digits(national)
        and extract_digits(grouped) == compact
    )
    assert lower.upper() == upper and lower.split("@")[1] == same_domain.split("@")[1]
    assert not set(result) & set(replaced(spark, texts, "another key"))


def test_iban_surrogates_preserve_country_and_have_valid_check_digits(spark):
    texts = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "NO9386011117947"]
    texts += ["FR14 2004 1010 0505 0001 3M02 606", "BE68 5390 0754 7034 BIC"]
    grouped, compact, *others, with_suffix = result = replaced(spark, texts)
    assert grouped.replace(" ", "") == compact and with_suffix.endswith(" BIC")
    for original, surrogate in zip(texts, result):
        assert (
            surrogate != original
            and surrogate[:2] == original[:2]
            and get_format_mask(surrogate) == get_format_mask(original)
        )
    for iban in (
        text.replace(" ", "") for text in (compact, *others, with_suffix[:-4])
    ):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_ipv6_surrogates_are_consistent_across_notations_and_unique_per_address(spark):
    notations = ["2001:db8::8a2e:370:7334", "2001:0DB8:0000:0000:0000:8A2E:0370:7334"]
    notations += ["2001:db8:0::0:8a2e:0370:7334"]
    dense_range = [f"3fff:0::{number:x}" for number in range(16)]
    result = replaced(spark, notations + dense_range)
    originals, surrogates = (
        list(map(IPv6Address, texts)) for texts in (notations + dense_range, result)
    )
    assert (
        len(set(surrogates[:3])) == 1
        and len(set(surrogates)) == len(set(originals))
        and not set(surrogates) & set(originals)
    )
    for original, surrogate in zip(notations, result):
        assert re.sub(r"\w", "x", surrogate) == re.sub(r"\w", "x", original)
    assert result[1] == result[1].upper()


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = ["Mary Smith met John Smith. Ms. Smith left, and Mary too."]
    texts += [
        "Ольга Петрова и Иван Петров",
        "Ελένη Παππά",
        "Dr. Smith",
        "Smith is a word here.",
    ]
    english, russian, greek, with_title, non_name = replaced(spark, texts)
    female_name, surname, male_name = re.fullmatch(
        r"(\w+) ([A-Z][a-z]{4}) met (\w+) \2\. Ms\. \2 left, and \1 too\.", english
    ).groups()
    assert (
        female_name in set(GIVEN_NAMES["latin", "female"]) - {"Mary"}
        and surname != "Smith"
    )
    assert male_name in set(GIVEN_NAMES["latin", "male"]) - {"John"}
    female_name, male_name = re.fullmatch(
        r"(\w+) [А-Я][а-я]{3}ова и (\w+) [А-Я][а-я]{3}ов", russian
    ).groups()
    assert (
        female_name in GIVEN_NAMES["cyrillic", "female"]
        and male_name in GIVEN_NAMES["cyrillic", "male"]
    )
    assert (
        re.fullmatch(r"(\w+) [Α-Ω][α-ω]{4}", greek)[1] in GIVEN_NAMES["greek", "female"]
    )
    assert (with_title, non_name) == (f"Dr. {surname}", texts[4])


def test_hyphenated_name_is_fully_replaced_when_its_prefix_is_also_a_name(spark):
    (text,) = replaced(spark, ["Dr. Smith and Dr. Smith-Jones"])
    assert get_format_mask(text) == "Aa. Aaaaa aaa Aa. Aaaaa-Aaaaa" and not re.search(
        "Smith|Jones", text
    )


def test_replaces_all_parts_of_multipart_names(spark):
    sensitive_parts = {
        "John F. Quimby": "John Quimby",
        "Mr. J.R. Oakes": "Oakes",
        "Maria de la Cruz": "Maria Cruz",
        "Frau Prof. Dr. von Tessin": "Tessin",
        "Mrs. O'Brien's hat": "O'Brien",
        "Dr. Ann Whitlock": "Ann Whitlock",
        "Carlos García Ibarra": "Carlos García Ibarra",
        "Dr. Abbot Dr. Castle Mary Dunn Peter Ellis": "Abbot Castle Mary Dunn Peter Ellis",
    }
    for (original, parts), actual in zip(
        sensitive_parts.items(), replaced(spark, list(sensitive_parts))
    ):
        pattern = re.sub(parts.replace(" ", "|"), lambda _: r"([\w']+)", original)
        surrogates = re.fullmatch(pattern, actual).groups()
        assert all(a != b for a, b in zip(parts.split(), surrogates, strict=True))


def test_uppercase_name_maps_to_same_surrogate(spark):
    texts = ["Mary McAllister: MARY MCALLISTER", "Иван Петров: ИВАН ПЕТРОВ"]
    texts += ["Herr Weiß: HERR WEISS"]
    for original, actual in zip(texts, replaced(spark, texts)):
        mixed_case, upper_case = actual.split(": ")
        assert mixed_case.upper() == upper_case and upper_case not in original


def test_replaces_street_name_and_number_but_preserves_street_type(spark):
    expected_patterns = {
        "221 Old Baker Street": r"[1-9]\d\d [A-Z][a-z]{2} [A-Z][a-z]{4} Street",
        "12, rue de la Lanterne": r"[1-9]\d, rue de la [A-Z][a-z]{7}",
        "Calle del Almendro, 40": r"Calle del [A-Z][a-z]{7}, [1-9]\d",
        "Lindenstraße 7": r"[A-Z][a-z]{5}straße [1-9]",
    }
    result = replaced(
        spark, [f"To {street}. Again: {street}." for street in expected_patterns]
    )
    for pattern, actual in zip(expected_patterns.values(), result):
        assert re.fullmatch(rf"To ({pattern})\. Again: \1\.", actual)
        assert not re.search("Baker|Lanterne|Almendro|Linden", actual)


def test_numeric_pii_prefix_is_not_matched_as_house_number(spark):
    expected_types = {
        "212-555-0100": "phone",
        "192.0.2.17": "ip",
        "4111 1111 1111 1111": "card",
    }
    docs = create_documents_df(
        spark, [f"Wall Street, Lindenstraße {number}" for number in expected_types]
    )
    actual_types = [
        [entity.kind for entity in entities]
        for entities in collect_column_by_id(replace_pii(docs, "key"), "replaced")
    ]
    assert actual_types == [[pii_type] for pii_type in expected_types.values()]


def test_surrogates_are_unique_and_disjoint_from_inputs_in_dense_value_space(spark):
    texts = [
        f"{a}.{b}.{c}.1"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 5)
    ]
    texts += [f"Mr. {a}{b}" for a in "AEIOU" for b in "aeiou"]
    result = replaced(spark, texts)
    assert len(set(result)) == len(texts) and not set(result) & set(texts)


def test_non_pii_lookalikes_are_unchanged(spark):
    texts = ["version 1.2.3.4.5", "999.1.1.1", "pi 3.1415926535897932", "2024-01-15"]
    texts += ["ab4111111111111111cd", "a@b", "", None]
    texts += [
        "20:15:30",
        "2024:01:15",
        "face::add",
        "XX89370400440532013000",
        "DE89 3704",
    ]
    assert replaced(spark, texts) == texts


def test_rejects_empty_secret_key(spark):
    with pytest.raises(ValueError):
        replace_pii(create_documents_df(spark, []), "")


def test_query_replaces_all_pii_and_preserves_other_text(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|\b\d+(?:\.\d+){3}\b|\(\d{3}\) \d{3}-\d{4}"
    )
    rows_by_id = {
        row.doc_id: row for row in queries.surrogate_texts(spark, input_dir).collect()
    }
    for doc in read_records(input_dir, "documents"):
        row, mentions = rows_by_id[doc["doc_id"]], pii_pattern.findall(doc["text"])
        assert row.n_replaced == len(mentions) and not any(
            mention in row.text for mention in mentions
        )
        assert pii_pattern.split(row.text) == pii_pattern.split(doc["text"])
