"""String predicates and normalization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import col, translate, trim


def is_non_empty(col_name: str) -> Column:
    """Return whether the column is neither null nor empty. The result is never null."""
    text = col(col_name)
    return text.isNotNull() & (text != "")


def normalize_text(col_name: str) -> Column:
    """Trim spaces and lowercase ASCII letters. Non-ASCII letters keep their case."""
    return translate(trim(col_name), ascii_uppercase, ascii_lowercase)
