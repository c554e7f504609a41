"""Detect credentials in text using known patterns and a compression-based novelty score.

Regexes match the well-known formats. Any other string that follows a sensitive keyword is a
candidate, and is scored by compressing it with zstandard and a dictionary of common identifiers.
Identifiers and prose repeat that dictionary or the surrounding code, so they add few bytes. A
random key adds roughly its own length.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from starloom.llm.batches import with_batch_columns
from starloom.llm.columns import text_or_empty

# For each known format, its regex and the minimum length of the last capture group.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]{16,})"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
NOVEL_KIND = "novel"
SECRET_KINDS = (*SECRET_PATTERNS, NOVEL_KIND)

# Token prefixes used by well-known services.
TOKEN_PREFIXES = (
    "AIza ghp_ gho_ ghs_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xoxb- xoxp-".split()
)
# A credential may start after one of these keywords, after a URL's username, or at a token prefix.
SENSITIVE_KEYWORD_PATTERN = re.compile(
    r"pass(?:w|phrase|code)|pwd|secret|token|key|auth(?!or(?!iz))|bearer|credential|signature"
    r"|session|cookie|salt|://[\w.-]{1,64}:"
    rf"|\b(?-i:(?={'|'.join(TOKEN_PREFIXES)}))",
    re.ASCII | re.IGNORECASE,
)
# Special characters used by password generators.
SYMBOLS = "!#$%&*?@^"
# A complete quoted or assigned value, which may contain symbols, or any long token without them.
CANDIDATE_PATTERN = re.compile(
    rf"""(?:(?<=["'=])|(?<=[:=] ))[A-Za-z0-9+/_~{SYMBOLS}-]{{12,}}(?![^\s"'])"""
    r"|(?<![\w+/~-])[A-Za-z0-9+/_~-]{12,}={0,2}(?![\w+/~-])"
)
# Text allowed between a keyword and its value. A line break must follow a continuation character.
KEYWORD_GAP_PATTERN = re.compile(r"""[^\n]*(?:[:=(\[|>\\-][ \t\r]*\n[\s"']*)?""")
# Separator in a multi-part value: a dot, or a literal or escaped line break after a full line.
PART_SEPARATOR_PATTERN = re.compile(r"\.|(?<=\S{60})(?:\r?\n[ \t]*|\\)")
PLAIN_WORDS_PATTERN = re.compile(
    rf"[a-z_/{SYMBOLS}-]*(?:[A-Z][a-z_/{SYMBOLS}-]{{2,}})*|[A-Z_/{SYMBOLS}-]+"
)

# Words commonly used in code and configuration identifiers.
COMMON_IDENTIFIERS = tuple("""
    access account address admin algorithm application argument attribute authentication
    authorization backend base64 bucket buffer builder cache callback certificate change channel
    client column command config configuration connection constant container content context
    controller cookie create credentials current customer database decode decrypt default delete
    development directory document element encode encrypt encryption endpoint environment example
    exception expiration factory field filename filter format from function generate get handler
    header helper here identifier index initialize input instance interface internal key length
    listener loader local location manager message metadata method middleware module name number
    oauth2 object options output parameter password path placeholder primary private process
    production profile project property provider public read refresh register replace repository
    request resolver resource response result secret security server service session settings
    sha256 signature source staging storage store string system template test timeout token
    update user username utf8 validate value variable version with write your
    """.split())
WARM_UP_LETTERS = 256
SECRETS_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long, novelty: double>>"
)


@dataclass(frozen=True)
class NoveltyConfig:
    """Settings for detecting secrets that match no known format.

    A candidate must start with one of the ``TOKEN_PREFIXES``, start at most ``reach`` characters
    after a sensitive keyword, or continue another candidate (such as signed token segments or
    private key lines). It must not look like plain words. When compressed after ``surroundings``
    characters of context from each side, it must add at least ``threshold`` bytes per character.
    Extend ``identifiers`` with names specific to your codebase.
    """

    threshold: float = 0.75
    reach: int = 40
    surroundings: int = 512
    identifiers: Sequence[str] = COMMON_IDENTIFIERS


def scan_secrets(docs: DataFrame, test: NoveltyConfig = NoveltyConfig()) -> DataFrame:
    """Add ``secrets``, with each finding's ``kind``, ``start`` and ``end`` but never its text.

    Offsets are zero-based, end-exclusive and measured in code points. Findings are sorted by start,
    then in ``SECRET_KINDS`` order. Known-format findings may overlap and span the full match, so an
    assignment starts at its variable name. Novel findings are never fully covered by them, and
    report their compressed bytes per character as ``novelty``.

    Each text is scanned in full, independently and in linear time, so duplicate rows and null ids
    are safe. Null or empty text has no findings. An existing ``secrets`` column is overwritten.
    """

    def create_batch_fn() -> Callable[[pa.Array], list[tuple]]:
        compressed_size = _build_compressed_size_fn(test.identifiers)

        def scan(text: str) -> list[tuple]:
            known_secrets = list(_find_known_secrets(text))
            findings = [
                *known_secrets,
                *_find_novel_secrets(text, known_secrets, test, compressed_size),
            ]
            return sorted(
                findings, key=lambda secret: (secret[1], SECRET_KINDS.index(secret[0]))
            )

        return lambda texts: [
            (scan(raw.decode(errors="replace")),) for raw in texts.to_pylist()
        ]

    return with_batch_columns(
        docs, text_or_empty().cast("binary"), SECRETS_SCHEMA, create_batch_fn
    )


def _find_known_secrets(text: str) -> Iterator[tuple]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= min_length:
                yield kind, *match.span(), None


def _find_novel_secrets(
    text: str,
    known_secrets: list[tuple],
    config: NoveltyConfig,
    compressed_size: Callable[[str], int],
) -> Iterator[tuple]:
    known_mask = bytearray(len(text))
    for _, start, end, _ in known_secrets:
        known_mask[start:end] = b"\1" * (end - start)
    for parts in _find_candidates(text, config.reach):
        candidate_start = parts[0][0]
        candidate_end = parts[-1][1]
        left_context = text[
            max(candidate_start - config.surroundings, 0) : candidate_start
        ]
        for start, end in parts:
            value = text[start:end]
            if all(known_mask[start:end]) or PLAIN_WORDS_PATTERN.fullmatch(value):
                continue
            # Exclude the key's other parts and repeat occurrences, which would lower its score.
            context = (
                text[candidate_end : candidate_end + config.surroundings] + left_context
            ).replace(value, "")
            novelty = (
                compressed_size(context + value) - compressed_size(context)
            ) / len(value)
            if novelty >= config.threshold:
                yield NOVEL_KIND, start, end, novelty


def _find_candidates(text: str, max_gap: int) -> list[list[tuple[int, int]]]:
    """Find values that closely follow a sensitive keyword, each as a list of its parts' spans."""
    keyword_ends = [
        keyword.end() for keyword in SENSITIVE_KEYWORD_PATTERN.finditer(text)
    ][::-1]
    if not keyword_ends:
        return []
    keyword_end, candidates = keyword_ends.pop(), []
    for match in CANDIDATE_PATTERN.finditer(text, keyword_end):
        start = match.start()
        while keyword_ends and keyword_ends[-1] <= start:
            keyword_end = keyword_ends.pop()
        if candidates and PART_SEPARATOR_PATTERN.fullmatch(
            text, candidates[-1][-1][1], start
        ):
            candidates[-1].append(match.span())
        elif start - keyword_end <= max_gap and KEYWORD_GAP_PATTERN.fullmatch(
            text, keyword_end, start
        ):
            candidates.append([match.span()])
    return candidates


def _build_compressed_size_fn(identifiers: Sequence[str]) -> Callable[[str], int]:
    """Build a function that returns a text's compressed size in bytes."""
    case_variants = [
        case(name) for case in (str.upper, str.title, str) for name in identifiers
    ]
    dictionary = zstandard.ZstdCompressionDict(
        "_".join(case_variants).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compressor = zstandard.ZstdCompressor(
        level=19, dict_data=dictionary, write_content_size=False
    )
    # Short input would be stored uncompressed, making every string look novel. The warm-up prefix
    # ensures that compression always outweighs the block and Huffman table header overhead.
    letters = "".join(map(str.title, COMMON_IDENTIFIERS)).encode()
    warm_up = bytes(random.Random(0).choices(letters, k=WARM_UP_LETTERS)) * 2
    return lambda text: len(compressor.compress(warm_up + text.encode()))
