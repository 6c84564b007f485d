"""Strict parsers for raw provider payloads.

Each parser takes and returns a Spark SQL expression string, so it can also be used inside the
lambda of a higher-order array function. Malformed input yields null.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,4})?\s*\z"
_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A variant stores a number as a double if it has an exponent or more than 38 digits. Zero is exact.
_INEXACT_NUMBER_PATTERN = (
    r"(?<![0-9.eE+-])(?=-?[0.]*+[1-9])(?=-?[0-9.]++[eE]|-?[0-9.]{38})"
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]{1,4})?)(?=\s*[,\]}])"
)
_INEXACT_NUMBER_PREFILTER_PATTERN = r"[0-9](?:[eE]|[0-9.]{37})"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.?)*+)"?'

# A quote opens a quoted section only at the start of a field. The possessive quantifiers keep
# matching linear in the length of the file.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_CSV_LINE_PATTERN = rf"(?=[^\r\n]){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"


def let_sql(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_number(text: str, decimal_type: str) -> str:
    """Parse plain or scientific notation, rounding half away from zero; null on overflow."""
    return f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({text} AS {decimal_type}) END"


def parse_integer(text: str) -> str:
    """Parse a 32-bit integer."""
    return (
        f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS INT) END"
    )


def parse_date(text: str) -> str:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return f"CASE WHEN {text} RLIKE r'{_ISO_DATE_PATTERN}' THEN try_cast({text} AS DATE) END"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make `parse_json` keep the last value of a duplicate key. This is a session-wide setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json(text: str) -> str:
    """Parse exactly one JSON value into a variant, which distinguishes null from a missing key.

    Numbers that would lose precision are quoted first, which preserves their original text.
    Spark's parser ignores trailing content after the first value, so the text is parsed as the first
    element of an array and must be followed immediately by a sentinel element.
    """
    quoted = f"""regexp_replace({text}, r'{_JSON_STRING_PATTERN}|{_INEXACT_NUMBER_PATTERN}', '"$1$2"')"""
    lossless_json = (
        f"if({text} RLIKE r'{_INEXACT_NUMBER_PREFILTER_PATTERN}', {quoted}, {text})"
    )
    wrapped = f"""try_parse_json(concat('[', {lossless_json}, ',"end"]'))"""
    return let_sql(
        "parts",
        cast_variant(wrapped, "array<variant>"),
        """CASE WHEN array_size(parts) = 2 AND to_json(get(parts, 1)) = '"end"'
                THEN get(parts, 0) END""",
    )


def cast_variant(variant: str, data_type: str) -> str:
    """Cast a variant to `data_type`; values that do not match the schema become null."""
    return f"try_variant_get({variant}, '$', '{data_type}')"


def variant_to_string(variant: str) -> str:
    """Cast a string or numeric variant to a string; null for an object, array or boolean."""
    is_unsupported_type = (
        f"schema_of_variant({variant}) RLIKE '^(OBJECT|ARRAY|BOOLEAN)'"
    )
    return f"CASE WHEN NOT {is_unsupported_type} THEN {cast_variant(variant, 'string')} END"


def is_json_null_or_missing(variant: str) -> str:
    """Check whether a JSON field is missing or null."""
    return f"({variant} IS NULL OR is_variant_null({variant}))"


def split_csv_lines(text: str) -> str:
    """Split CSV text into non-blank lines, stripping the byte order mark.

    Line breaks inside quoted fields are preserved.
    """
    without_bom = rf"regexp_replace({text}, r'\A\x{{FEFF}}', '')"
    return f"regexp_extract_all({without_bom}, r'{_CSV_LINE_PATTERN}', 0)"


def split_csv_fields(line: str) -> str:
    """Split one CSV line into fields and unquote them."""
    return f"""
        transform(
            regexp_extract_all(concat({line}, ','), r'({_CSV_FIELD_PATTERN}),', 1),
            cell -> CASE WHEN cell LIKE '"%"'
                         THEN replace(substr(cell, 2, length(cell) - 2), '""', '"')
                         ELSE cell END)"""
