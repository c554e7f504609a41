"""Generate surrogate values for PII entities and format them to match the original mentions.

An entity is a normalized mention, such as the digits of a number or a lowercased email address.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    right,
    sha2,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
)

from starloom.llm.columns import let
from starloom.llm.pii_lexicon import ALPHABETS, PARTICLES, STREET_TYPES, SURNAME_ENDINGS

NUMERIC_KINDS = ("card", "iban", "ssn", "phone")
# A format with few possible values, such as a two-letter surname, may run out of unused ones.
# After this many collisions, surrogates are drawn from a larger value space.
FORMAT_PRESERVING_ATTEMPTS = 6


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Normalize a mention to its entity. Phone numbers drop any prefix to their last ten digits."""
    digits = regexp_replace(mention, "[^0-9A-Z]", "")
    return (
        when(kind == "phone", right(digits, lit(10)))
        .when(kind.isin(*NUMERIC_KINDS), digits)
        .when(kind == "email", lower(mention))
        .when(kind == "ip", regexp_replace(mention, r"\b0+(?=[0-9])", ""))
        .when(kind == "ipv6", _expand_ipv6(mention))
        .otherwise(mention)
    )


def build_name_mapping(
    given_names: Mapping[object, Sequence[str]], key: str
) -> dict[str, str]:
    """Map each given name to the next in its group, cycling in HMAC order.

    A name listed in several groups belongs to the first.
    """
    mapping: dict[str, str] = {}
    for group, names in given_names.items():
        sorted_names = sorted(
            set(names) - mapping.keys(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), hashlib.sha256),
        )
        if len(sorted_names) < 2:
            raise ValueError(f"{group} needs two given names of its own")
        mapping.update(zip(sorted_names, sorted_names[1:] + sorted_names[:1]))
    return mapping


def generate_surrogate(entity: Column, kind: Column, key: str, attempt: int) -> Column:
    """Generate a synthetic entity of the same kind and format.

    Emails keep their top-level domain, and each domain maps to a consistent surrogate. Card numbers
    keep their first digit and IBANs their country code; both get valid check digits. Surnames keep
    gendered suffixes, and street addresses keep their street type.
    """
    seed = concat_ws(":", lit(f"{key}:{attempt}"), kind, entity)
    expansion = max(attempt + 1 - FORMAT_PRESERVING_ATTEMPTS, 0)

    def extract(pattern: str) -> Column:
        return regexp_extract(entity, pattern, 0)

    def pad_and_scramble(template: Column, padding: str) -> Column:
        return _scramble(concat(template, lit((padding * expansion)[:expansion])), seed)

    domain = extract(r"@.*\.")
    email = concat(
        pad_and_scramble(extract("^[^@]*"), "ab"),
        _scramble(domain, concat(lit(key), domain)),
        substring_index(entity, ".", -1),
    )
    card = concat(extract("^."), pad_and_scramble(extract("(?<=.).*(?=.)"), "0"))
    account = pad_and_scramble(extract("(?<=.{4}).+"), "0")
    suffix = extract(f"(?<=..)(?:{'|'.join(SURNAME_ENDINGS)})$")
    stem = substring(entity, 1, length(entity) - length(suffix))
    return (
        when(kind == "email", email)
        .when(kind == "card", let(card, _append_luhn_digit))
        .when(
            kind == "iban", let(account, lambda bban: _build_iban(extract("^.."), bban))
        )
        .when(kind.isin(*NUMERIC_KINDS), pad_and_scramble(entity, "0"))
        .when(kind == "ip", _generate_ipv4(entity, seed, expansion))
        .when(kind == "ipv6", _generate_ipv6(entity, seed, expansion))
        .when(kind == "street", _generate_street_address(entity, seed, expansion))
        .otherwise(concat(pad_and_scramble(stem, "ab"), suffix))
    )


def match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format the surrogate to match the mention's punctuation, abbreviation and case."""

    def substitute_char(acc: Column, char: Column) -> Column:
        should_replace = char.rlike("[0-9A-Z]") & (acc.left > 0)
        output_char = when(should_replace, substring(surrogate, acc.left, 1)).otherwise(
            char
        )
        remaining = acc.left - should_replace.cast("int")
        return struct(
            concat(output_char, acc.text).alias("text"), remaining.alias("left")
        )

    formatted_number = aggregate(
        reverse(split(mention, "")),
        struct(lit("").alias("text"), length(surrogate).alias("left")),
        substitute_char,
        lambda acc: concat(substring(surrogate, 1, acc.left), acc.text),
    )
    is_uppercase = (mention == upper(mention)) & (mention != lower(mention))
    formatted_text = when(
        kind == "ipv6", _match_ipv6_format(mention, surrogate)
    ).otherwise(surrogate)
    cased_text = when(is_uppercase, upper(formatted_text)).otherwise(formatted_text)
    return when(kind.isin(*NUMERIC_KINDS), formatted_number).otherwise(cased_text)


def _keyed_random(seed: Column, index: Column, upper_bound: Column) -> Column:
    """Return an integer below ``upper_bound`` that is unpredictable without the key in the seed."""
    digest = sha2(concat_ws(":", seed, index), 256)
    return (conv(substring(digest, 1, 12), 16, 10).cast("long") % upper_bound).cast(
        "int"
    )


def _scramble(template: Column, seed: Column) -> Column:
    """Replace each letter or digit with one of the same script and case. Vowels map to vowels."""

    def replace_char(char: Column, index: Column) -> Column:
        def sample_char(alphabet: Column) -> Column:
            letter = substring(
                alphabet, _keyed_random(seed, index, length(alphabet)) + 1, 1
            )
            return when(char != lower(char), upper(letter)).otherwise(letter)

        matching_alphabets = (
            when(char.rlike(pattern), alphabet)
            for pattern, alphabet in ALPHABETS.items()
        )
        return coalesce(let(coalesce(*matching_alphabets), sample_char), char)

    return array_join(transform(split(template, ""), replace_char), "")


def _generate_street_address(entity: Column, seed: Column, expansion: int) -> Column:
    """Generate an address with the same street type, adding ``expansion`` digits to its number."""
    words = "|".join(
        [*PARTICLES, *(word for types in STREET_TYPES.values() for word in types)]
    )
    preserved_pattern = (
        rf"(?:(?<!\S)(?:{words})|{'|'.join(STREET_TYPES['joined_to_name'])})(?!\S)"
    )
    template = regexp_replace(entity, "(?<=[0-9])(?![0-9])", "0" * expansion)

    def replace_token(original: Column, index: Column) -> Column:
        replacement = _scramble(original, concat_ws(":", seed, index))
        return when(length(original) > 1, original).otherwise(replacement)

    tokens = transform(
        regexp_extract_all(template, lit(f"{preserved_pattern}|."), 0), replace_token
    )
    return regexp_replace(array_join(tokens, ""), "(?<![0-9])0", "1")


def _append_luhn_digit(digits: Column) -> Column:
    """Append the Luhn check digit."""

    def apply_weight(char: Column, index: Column) -> Column:
        value = char.cast("int") * (2 - index % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(reverse(split(digits, "")), apply_weight)
    total = aggregate(values, lit(0), lambda a, b: a + b)
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with ISO 7064 mod-97 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_ipv4(entity: Column, seed: Column, expansion: int) -> Column:
    """Generate an IPv4 address with the same octet lengths, or any address if ``expansion`` > 0.

    If those are also exhausted, the last octet may exceed 255.
    """

    def generate_octet(original: Column, index: Column) -> Column:
        if expansion:
            last_octet_bound = 256 << max(expansion - FORMAT_PRESERVING_ATTEMPTS, 0)
            return _keyed_random(
                seed, index, when(index == 3, last_octet_bound).otherwise(256)
            )
        min_value = get(lit([1, 10, 100]), length(original) - 1)
        return min_value + _keyed_random(seed, index, least(9 * min_value, lit(155)))

    return array_join(
        transform(split(entity, r"\."), generate_octet).cast("array<string>"), "."
    )


def _generate_ipv6(entity: Column, seed: Column, expansion: int) -> Column:
    """Generate an IPv6 address, preserving the first group, zero groups and group lengths.

    If ``expansion`` > 0, only the first group is preserved.
    """

    def generate_group(original: Column, index: Column) -> Column:
        min_value = (
            lit(0x1000) if expansion else F.pow(16, length(original) - 1).cast("int")
        )
        is_preserved = index == 0 if expansion else (index == 0) | (original == "0")
        replacement = lower(
            F.hex(min_value + _keyed_random(seed, index, 15 * min_value))
        )
        return when(is_preserved, original).otherwise(replacement)

    return array_join(transform(split(entity, ":"), generate_group), ":")


def _expand_ipv6(address: Column) -> Column:
    """Lowercase an IPv6 address, expand ``::`` and strip leading zeros."""
    omitted_groups = repeat(lit("0:"), 8 - regexp_count(address, lit(":")))
    expanded = replace(lower(address), lit("::"), concat(lit(":"), omitted_groups))
    return regexp_replace(expanded, r"\b0+(?=[0-9a-f])", "")


def _match_ipv6_format(mention: Column, address: Column) -> Column:
    """Apply the mention's padding and ``::`` to an address, unless that drops a non-zero group."""
    prefix = substring_index(mention, "::", 1)
    groups = split(address, ":")

    def format_group(original: Column, index: Column) -> Column:
        in_prefix = index <= regexp_count(prefix, lit(":"))
        index_from_end = index - regexp_count(mention, lit(":")) - 1
        replacement = try_element_at(
            groups, when(in_prefix, index + 1).otherwise(index_from_end)
        )
        padded = lpad(replacement, greatest(length(original), length(replacement)), "0")
        return when(original == "", original).otherwise(padded)

    formatted = array_join(transform(split(mention, ":"), format_group), ":")
    return let(
        formatted, lambda x: when(_expand_ipv6(x) == address, x).otherwise(address)
    )
