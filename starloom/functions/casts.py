"""Strict parsing of dates and numbers from strings.

Spark's casts are lenient: they trim whitespace and accept ``2025-3-7``, ``1e3`` and ``NaN``. Here a
source value is valid only if the entire string matches the expected format.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when

TYPE_PATTERNS = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "int": r"-?[0-9]{1,9}",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
}


def try_parse(text: Column, data_type: str) -> Column:
    """Parse ``text`` as a string, date, int or double, returning null for invalid values."""
    if data_type == "string":
        return text
    return when(
        text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def require_parsed(parsed: Column, text: Column, field_name: str) -> Column:
    """Return ``parsed``, or raise with the field and value if non-null ``text`` failed to parse."""
    error_message = concat(lit(f"unreadable {field_name}: '"), text, lit("'"))
    return coalesce(parsed, when(text.isNotNull(), raise_error(error_message)))
