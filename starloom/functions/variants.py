"""Parse JSON strings into variants and extract typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    format_string,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from starloom.functions.casts import try_parse

# Matches text with no unpaired surrogate escapes.
VALID_ESCAPES_PATTERN = r"(?is)\A(?:[^\\]++|\\ud[89ab]\p{XDigit}{2}\\ud[c-f]\p{XDigit}{2}|\\(?!ud[89a-f]).)*+\z"


def parse_strict_json(text: Column) -> Column:
    """Parse exactly one JSON value with no duplicate keys into a variant; otherwise return null.

    Spark's parser stops after the first value and would accept ``{"a": 1} junk``. To detect this,
    the text is wrapped in an array with its own hash appended as a sentinel. The sentinel is parsed
    as the second element only if the value has no trailing content.

    Unpaired surrogates cannot be encoded in UTF-8, so they also return null, as does input beyond
    the parser's limits: about 1,000 digits or nesting levels, or 50,000 characters in a key.
    """
    sentinel = xxhash64(text)
    encodable_text = when(
        ~text.contains("\\u") | text.rlike(VALID_ESCAPES_PATTERN), text
    )
    wrapped = try_parse_json(
        concat(lit("["), encodable_text, lit(","), sentinel.cast("string"), lit("]"))
    )
    validated = F.filter(
        array(wrapped), lambda x: try_variant_get(x, "$[1]", "bigint") == sentinel
    )
    return variant_get(get(validated, 0), "$[0]", "variant")


def json_type(value: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    type_names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    type_names |= {"ARRAY": "array", "OBJECT": "object"}
    type_map = create_map(*(lit(name) for pair in type_names.items() for name in pair))
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(
        try_element_at(type_map, spark_type), when(value.isNotNull(), "number")
    )


def scalar_to_string(value: Column) -> Column:
    """Return strings unescaped, numbers in plain decimal notation, and null for other types.

    Integers are unchanged. Numbers with a fraction or exponent use the fewest decimal places
    needed, but at least one: ``2.0``, ``2.00`` and ``2e0`` all become ``2.0``.
    """
    spark_type = schema_of_variant(value)
    text = value.try_cast("string")
    # A scale-0 decimal that fits in a BIGINT must have been written with a fractional part.
    needs_decimal_suffix = (
        spark_type.endswith(",0)") & value.try_cast("bigint").isNotNull()
    )
    fixed_point_text = regexp_replace(
        format_string("%.340f", value.try_cast("double")), r"(?<!\.)0+$", ""
    )
    return (
        when(spark_type.isin("STRING", "BIGINT"), text)
        .when(needs_decimal_suffix, concat(text, lit(".0")))
        .when(spark_type.startswith("DECIMAL"), text)
        .when(spark_type == "DOUBLE", fixed_point_text)
    )


def try_cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to string, boolean, date, int or double, returning null for invalid values.

    Strings and booleans must have the matching JSON type. Numbers may be quoted or unquoted.
    """
    if data_type in ("string", "boolean"):
        return when(
            schema_of_variant(value) == data_type.upper(), value.try_cast(data_type)
        )
    return try_parse(scalar_to_string(value), data_type)
