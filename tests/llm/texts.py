"""Test helpers for generating synthetic text and small document DataFrames."""

import random

from tests.support import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé xi yo zü".split()


def generate_prose(seed, n_words=60) -> str:
    """Generate one line that passes the quality rules. Different seeds produce unrelated text."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words) + "."


def create_documents_df(spark, texts):
    """Create a DataFrame from the texts, with sequential doc_id values starting at 0."""
    return create_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def collect_column_by_id(df, column) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def levenshtein(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str
) -> str:
    """Apply n_edits random insertions, deletions or substitutions to the text."""
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        n_inserted, n_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:position]
            + rng.choice(alphabet) * n_inserted
            + text[position + n_deleted :]
        )
    return text
