"""Pseudonymize personally identifiable information (PII) with realistic surrogates.

Each entity maps to the same surrogate across the corpus, regardless of formatting, and no two
entities share one. Surrogates are derived from a secret key and reveal nothing without it.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    array_prepend,
    array_remove,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from starloom.llm import surrogates
from starloom.llm.columns import document_key, let, text_or_empty
from starloom.llm.joins import join_document_results
from starloom.llm.pii_lexicon import (
    GIVEN_NAMES,
    IBAN_COUNTRIES,
    PARTICLES,
    STREET_TYPES,
    TITLES,
)
from starloom.operators.joins import skew_safe_join, union_by_name
from starloom.sources.scratch import ScratchDir, materialize

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV6_GROUP = r"(?::\p{XDigit}{1,4})"
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_PROPER_NOUN = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:[-'’]?\p{Lu}\p{Ll}++)?"
_PARTICLES = rf"(?: (?:{'|'.join(PARTICLES)})){{0,2}}"
_STREET = {
    position: f"(?:{'|'.join(types)})" for position, types in STREET_TYPES.items()
}
_STREET_NAME = rf"(?: {_PROPER_NOUN}){{1,3}}"
_HOUSE = r"[1-9][0-9]{0,4}+(?![.-]?[0-9]| [0-9]{4}\b)"
# Java regex for each kind of PII. If several match, the first takes precedence.
PII_PATTERNS = {
    "email": r"(?<![._%+-])[\p{LC}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.){1,16}\p{LC}{2,}+",
    "card": r"(?<!\d\.)(?:\d{13,19}+|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "ip": rf"(?<![0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.[0-9])",
    "phone": (
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[1-9](?:[ -]?[0-9]){7,14}"
    ),
    "iban": rf"(?=[A-Z]{{2}}[0-9])(?:{_IBAN})",
    "ipv6": (
        r"[23]\p{XDigit}{3}"
        rf"(?:{_IPV6_GROUP}{{7}}|{_IPV6_GROUP}{{1,5}}:{_IPV6_GROUP}{{1,5}})(?!:\p{{XDigit}}|\.[0-9])"
    ),
    "street": (
        rf"{_HOUSE}{_STREET_NAME} {_STREET['after_name']}"
        rf"|{_HOUSE},? {_STREET['after_number']}{_PARTICLES}{_STREET_NAME}"
        rf"|{_STREET['before_name']}{_PARTICLES}{_STREET_NAME},? {_HOUSE}"
        rf"|\p{{Lu}}\p{{Ll}}{{2,30}}{_STREET['joined_to_name']} {_HOUSE}"
    ),
}
NAME = "name"
PII_KINDS = (*PII_PATTERNS, NAME)

# Only cased letters and digits count as word characters, as caseless scripts may not use spaces.
_START = r"(?<![\p{LC}\p{N}])"
_END = r"(?![\p{LC}\p{N}])"
_ANY_PII_PATTERN = "|".join(PII_PATTERNS.values())


def replace_pii(
    docs: DataFrame,
    secret: str,
    given_names: Mapping[object, Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Replace PII in ``text`` and list each replacement's kind and surrogate in ``replaced``.

    Detects names; street, email, IPv4 and global IPv6 addresses; and card, bank account (IBAN),
    social security and phone numbers. Check digits are not validated.

    A name is one or two capitalized words after a title or one of the ``given_names``; intervening
    initials and particles such as "van" are preserved. Each part of the name is then replaced
    throughout that document, including in uppercase. A given name maps to another in the same list.
    Other surrogates preserve the original format and script, and never equal a corpus entity.

    Texts without PII, including null and empty ones, are unchanged. Texts are scanned in full.
    Rows with the same id and text get the same result, even if the id is null. An existing
    ``replaced`` column is overwritten.
    """
    if not secret:
        raise ValueError("surrogates need a secret key")
    # Query plans expose literals, so use a derived key instead of the caller's secret.
    derived_key = hmac.new(secret.encode(), b"surrogates", hashlib.sha256).hexdigest()
    known_names = sorted({name for names in given_names.values() for name in names})

    with ScratchDir(docs.sparkSession) as scratch:
        detections = docs.select(
            document_key().alias("key"),
            inline(_detect_pii(text_or_empty(), known_names)),
        )
        detections = scratch.hold(detections)
        mentions = _explode_mentions(detections)
        entities = mentions.select("kind", "entity").distinct()
        assignments = _assign_surrogates(
            entities,
            derived_key,
            surrogates.build_name_mapping(given_names, derived_key),
            scratch,
        )

        formatted = surrogates.match_mention_format(
            col("mention"), col("kind"), col("surrogate")
        )
        entry = struct("number", "kind", formatted.alias("surrogate"))
        replacements = (
            skew_safe_join(mentions, assignments, ["kind", "entity"])
            .select("key", entry.alias("entry"))
            .unionByName(detections.select("key", "names"), allowMissingColumns=True)
            .groupBy("key")
            .agg(
                expr("sort_array(collect_set(entry)) AS entries"),
                expr("max(names) AS names"),
            )
        )
        # Avoid a broadcast join: the row count grows with the corpus and the row size is unbounded.
        return join_document_results(
            docs,
            document_key(),
            materialize(replacements).hint("merge"),
            _apply_surrogates,
        )


def _build_pii_pattern(names: Column) -> Column:
    """Build a document's PII regex, including its detected ``names``, each prefixed with ``|``."""
    return concat(lit(f"{_START}(?:{_ANY_PII_PATTERN}"), names, lit(f"){_END}"))


def _build_name_pattern(given_names: Sequence[str]) -> str:
    """Build a name regex that stops before a word starting the next name or ending an address."""
    given = "|".join(rf"\Q{name}\E" for name in given_names) or "(?!)"
    titles = "|".join(TITLES)
    title_or_given = rf"(?:(?:{titles})\.?|{given})"
    initials = r"(?: (?:\p{Lu}\.){1,3}){0,3}"
    second_word = (
        rf"(?: (?!(?:{title_or_given}|{_STREET['after_name']}){_END}){_PROPER_NOUN})?"
    )
    prefix = rf"(?=\p{{Lu}}){_START}{title_or_given}(?: {title_or_given}){{0,4}}"
    return rf"{prefix}{initials}{_PARTICLES} {_PROPER_NOUN}{second_word}{_END}"


def _detect_pii(text: Column, given_names: Sequence[str]) -> Column:
    """Return an array with one struct of ``names`` and ``mentions``, empty if there is no PII."""
    full_names = array_join(
        regexp_extract_all(text, lit(_build_name_pattern(given_names)), 0), " "
    )
    name_parts = array_except(
        regexp_extract_all(full_names, lit(_PROPER_NOUN), 0), lit(TITLES)
    )
    case_variants = let(
        name_parts, lambda parts: array_union(parts, transform(parts, upper))
    )
    # Sort descending so that a compound name is matched before its prefix.
    names = sort_array(case_variants, asc=False)

    def find_mentions(name_alternatives: Column) -> Column:
        may_contain_pii = (name_alternatives != "") | text.rlike("[@0-9]")
        mentions = when(
            may_contain_pii,
            regexp_extract_all(text, _build_pii_pattern(name_alternatives), 0),
        )
        return struct(name_alternatives.alias("names"), mentions.alias("mentions"))

    detection = let(array_join(array_prepend(names, ""), "|"), find_mentions)
    return F.filter(array(detection), lambda x: array_size(x["mentions"]) > 0)


def _explode_mentions(found: DataFrame) -> DataFrame:
    """Return one row per ``mention``, with its ``kind`` and normalized ``entity``."""

    def add_canonical_case(mention: Column) -> Column:
        other_names = array_remove(split("names", r"\|"), mention)
        name = array_min(F.filter(other_names, lambda x: upper(x) == mention))
        canonical = coalesce(when(mention.rlike(r"\A[\p{Lu}'’-]+\z"), name), mention)
        return struct(mention.alias("mention"), canonical.alias("usual"))

    with_canonical = transform("mentions", add_canonical_case)
    mention = col("mention")
    kinds = [
        when(mention.rlike(rf"\A(?:{pattern})\z"), kind)
        for kind, pattern in PII_PATTERNS.items()
    ]
    return (
        found.select("key", posexplode(with_canonical).alias("number", "spelt"))
        .select("key", "number", "spelt.*")
        .withColumn("kind", coalesce(*kinds, lit(NAME)))
        .withColumn("entity", surrogates.normalize_mention(col("usual"), col("kind")))
    )


def _assign_surrogates(
    entities: DataFrame, key: str, name_mapping: Mapping[str, str], scratch: ScratchDir
) -> DataFrame:
    """Assign each entity a unique ``surrogate``, retrying on collisions.

    A candidate is rejected if it equals a real entity, a given name or an assigned surrogate, or if
    an entity that sorts earlier has the same candidate. Given names use ``name_mapping`` directly,
    as it is a cyclic permutation with no collisions.
    """
    entities = scratch.hold(entities)
    name_map = map_from_arrays(
        lit(list(name_mapping)), lit(list(name_mapping.values()))
    )
    given_name_surrogates = entities.sparkSession.range(1, numPartitions=1).select(
        lit(NAME).alias("kind"),
        explode(name_map.cast("map<string, string>")).alias("entity", "surrogate"),
    )
    assignments = [given_name_surrogates]
    pending = entities.filter(
        (col("kind") != NAME) | ~col("entity").isin(list(name_mapping))
    )
    for attempt in count():
        candidate = surrogates.generate_surrogate(
            col("entity"), col("kind"), key, attempt
        )
        reserved = union_by_name(
            [entities.selectExpr("kind", "entity AS surrogate"), *assignments]
        )
        candidates = pending.withColumn("surrogate", candidate)
        accepted = (
            union_by_name([candidates, reserved.drop("entity")])
            .groupBy("kind", "surrogate")
            .agg(expr("if(count(entity) = count(1), min(entity), NULL) AS winner"))
            .dropna()
        )
        results = scratch.hold(
            skew_safe_join(candidates, accepted, ["kind", "surrogate"], "left")
        )
        assignments.append(results.filter("entity = winner").drop("winner"))
        pending = results.filter("entity IS DISTINCT FROM winner").select(
            "kind", "entity"
        )
        if pending.isEmpty():
            return union_by_name(assignments)


def _apply_surrogates(found: Column) -> Column:
    entries = found["entries"]
    segments = split("text", _build_pii_pattern(found["names"]))
    parts = zip_with(
        segments,
        entries["surrogate"],
        lambda segment, surrogate: concat_ws("", segment, surrogate),
    )
    text = when(found.isNull(), col("text")).otherwise(array_join(parts, ""))
    replaced = transform(entries, lambda entry: entry.dropFields("number"))
    return struct(text.alias("text"), coalesce(replaced, array()).alias("replaced"))
