"""PII format definitions: how each is matched, validated, encoded as digits and decoded.

Encoding and decoding are inverses, and any sequence of digits within their radices decodes to a
valid value. A permutation of the digit space is therefore a permutation of the format's values.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    get,
    isnotnull,
    left,
    length,
    lit,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_make_timestamp_ntz,
    when,
    zip_with,
)

from saverscope.llm.columns import let
from saverscope.llm.feistel import digit


@dataclass(frozen=True)
class PiiFormat:
    """One text format for a kind of PII. `pattern` must not contain capturing groups."""

    kind: str
    pattern: str
    to_digits: Callable[[Column], Column]
    # Takes the original value, to preserve its separators, and the new digit values.
    from_digits: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = isnotnull


# Dates are permuted among the 17 * 4297 days from 1900-01-01 to 2099-12-31.
_MIN_DATE = "1900-01-01"
_DAY_RADICES = (17, 4297)

# Each character in the local part of an email address is replaced by one from the same alphabet.
_NAME_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
)
_HEX_ALPHABETS = (string.digits, "abcdef", "ABCDEF")

# Valid SSN area numbers are 1 to 899, excluding 666.
_INVALID_SSN_AREA = 666


def _split_characters(value: Column) -> Column:
    return regexp_extract_all(value, lit("."), 0)


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<long>")


def _extract_numbers(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]+"), 0).cast("array<long>")


def _to_radix_digits(values: Column, radix: int) -> Column:
    return transform(values, lambda value: digit(value, radix))


def interleave(segments: Column, replacements: Column) -> Column:
    """Join the segments of a split string, inserting one replacement between each adjacent pair."""
    return concat_ws(
        "", zip_with(segments, replacements, lambda x, y: concat_ws("", x, y))
    )


def _replace_digits(value: Column, digits: Column) -> Column:
    return interleave(split(value, "[0-9]"), digits)


def _luhn_remainder(digits: Column) -> Column:
    weighted = transform(
        reverse(digits),
        lambda d, i: when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    return aggregate(weighted, lit(0).cast("long"), lambda acc, d: acc + d) % 10


def _luhn_format(kind: str, pattern: str, passes: bool) -> PiiFormat:
    """Build a numeric format whose check digit is recomputed to preserve the Luhn remainder."""

    def to_digits(value: Column) -> Column:
        return _to_radix_digits(_extract_digits(left(value, length(value) - 1)), 10)

    def from_digits(value: Column, payload: Column) -> Column:
        delta = _luhn_remainder(_extract_digits(value)) - _luhn_remainder(
            array_append(payload, 0)
        )
        return _replace_digits(value, array_append(payload, pmod(delta, lit(10))))

    def is_valid(value: Column) -> Column:
        return (_luhn_remainder(_extract_digits(value)) == 0) == passes

    return PiiFormat(kind, pattern, to_digits, from_digits, is_valid)


def _iban_remainder(value: Column) -> Column:
    """Compute ISO 7064 MOD 97-10 over the BBAN followed by the country code and check digits."""
    rearranged = replace(concat(substr(value, lit(5)), left(value, lit(4))), lit(" "))
    numbers = transform(_split_characters(rearranged), lambda char: conv(char, 36, 10))
    return aggregate(numbers, lit(0), lambda acc, n: concat(acc, n).cast("int") % 97)


def _iban_format() -> PiiFormat:
    def to_digits(value: Column) -> Column:
        return _to_radix_digits(_extract_digits(substr(value, lit(5))), 10)

    def from_digits(value: Column, account_digits: Column) -> Column:
        def with_checksum(checksum: Column) -> Column:
            digits = concat(array(floor(checksum / 10), checksum % 10), account_digits)
            return _replace_digits(value, digits)

        return let(98 - _iban_remainder(with_checksum(lit(0))), with_checksum)

    def is_valid(value: Column) -> Column:
        return substring(value, 3, 2).between("02", "98") & (
            _iban_remainder(value) == 1
        )

    grouped_pattern = (
        r"(?: [A-Z0-9]{4}){1,6} (?![A-Z]{4})[A-Z0-9]{4}(?: \d[A-Z0-9]{0,2})?"
    )
    pattern = rf"[A-Z]{{2}}\d\d(?:[A-Z0-9]{{11,30}}|{grouped_pattern})"
    return PiiFormat("iban", pattern, to_digits, from_digits, is_valid)


def _phone_format(pattern: str, dialling_code_pattern: str) -> PiiFormat:
    """Build a format for phone numbers of 8 to 15 digits that preserves the dialling code."""

    def to_digits(value: Column) -> Column:
        return _to_radix_digits(
            _extract_digits(regexp_replace(value, dialling_code_pattern, "")), 10
        )

    def from_digits(value: Column, digits: Column) -> Column:
        dialling_code = _extract_digits(regexp_extract(value, dialling_code_pattern, 0))
        return _replace_digits(value, concat(dialling_code, digits))

    def is_valid(value: Column) -> Column:
        return size(_extract_digits(value)).between(8, 15)

    return PiiFormat("phone", pattern, to_digits, from_digits, is_valid)


def _ipv4_format() -> PiiFormat:
    return PiiFormat(
        "ipv4",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        lambda value: _to_radix_digits(_extract_numbers(value), 256),
        lambda _, octets: array_join(octets.cast("array<string>"), "."),
        lambda value: (array_max(_extract_numbers(value)) < 256)
        & ~value.rlike(r"\b0\d"),
    )


def _ssn_format() -> PiiFormat:
    def to_digits(value: Column) -> Column:
        area, group, serial = (_extract_numbers(value)[i] for i in range(3))
        area_rank = area - 1 - (area > _INVALID_SSN_AREA).cast("int")
        return array(
            digit(area_rank, 898), digit(group - 1, 99), digit(serial - 1, 9999)
        )

    def from_digits(_: Column, ranks: Column) -> Column:
        area = ranks[0] + 1 + (ranks[0] + 1 >= _INVALID_SSN_AREA).cast("int")
        return format_string("%03d-%02d-%04d", area, ranks[1] + 1, ranks[2] + 1)

    def is_valid(value: Column) -> Column:
        area = _extract_numbers(value)[0]
        return (
            (array_min(_extract_numbers(value)) > 0)
            & (area < 900)
            & (area != _INVALID_SSN_AREA)
        )

    return PiiFormat("ssn", r"\d{3}-\d{2}-\d{4}", to_digits, from_digits, is_valid)


def _date_format(pattern: str, date_format: str) -> PiiFormat:
    """Build a date format. A given date maps to the same pseudonym in every `date_format`."""
    field_order = sorted("yMd", key=date_format.index)
    high_radix, low_radix = _DAY_RADICES

    def to_day_offset(value: Column) -> Column:
        year, month, day = (
            _extract_numbers(value)[field_order.index(field)].cast("int")
            for field in "yMd"
        )
        midnight = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
        return datediff(midnight.cast("date"), lit(_MIN_DATE))

    def to_digits(value: Column) -> Column:
        return let(
            to_day_offset(value),
            lambda offset: array(
                digit(floor(offset / low_radix), high_radix),
                digit(offset % low_radix, low_radix),
            ),
        )

    def from_digits(_: Column, digits: Column) -> Column:
        date = date_add(lit(_MIN_DATE), (digits[0] * low_radix + digits[1]).cast("int"))
        return F.date_format(date, date_format)

    def is_valid(value: Column) -> Column:
        return let(
            to_day_offset(value),
            lambda offset: offset.between(0, high_radix * low_radix - 1),
        )

    return PiiFormat("date", pattern, to_digits, from_digits, is_valid)


def _alphabet_format(kind: str, pattern: str, alphabets: Sequence[str]) -> PiiFormat:
    """Build a format that maps each character before any `@` to one from the same alphabet."""

    def classify_characters(value: Column) -> Column:
        def with_alphabet(char: Column) -> Column:
            alphabet = get(
                F.filter(lit(list(alphabets)), lambda a: a.contains(char)), 0
            )
            return struct(char.alias("own"), coalesce(alphabet, char).alias("alphabet"))

        return transform(
            _split_characters(substring_index(value, "@", 1)), with_alphabet
        )

    def to_digits(value: Column) -> Column:
        return transform(
            classify_characters(value),
            lambda c: digit(
                position(c["own"], c["alphabet"]) - 1, length(c["alphabet"])
            ),
        )

    def from_digits(value: Column, indices: Column) -> Column:
        chars = zip_with(
            classify_characters(value),
            indices,
            lambda c, i: substring(c["alphabet"], i.cast("int") + 1, 1),
        )
        return concat_ws("", chars, regexp_extract(value, "@.*", 0))

    return PiiFormat(kind, pattern, to_digits, from_digits)


# Order matters: if several formats match a value, the first one that validates it is used.
FORMATS = (
    _alphabet_format(
        "email",
        r"[\p{L}\p{N}_][\p{L}\p{N}_.%+-]{0,63}@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
        _NAME_ALPHABETS,
    ),
    _alphabet_format("secret", r"[0-9a-fA-F]{32,128}", _HEX_ALPHABETS),
    _luhn_format(
        "card", r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}", passes=True
    ),
    # Card-length numbers that fail the Luhn check: account numbers or mistyped card numbers.
    _luhn_format("account", r"\d{16,19}|\d{4}(?:-\d{4}){3}", passes=False),
    _iban_format(),
    _phone_format(r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}", r"^\+1"),
    _phone_format(
        r"\+[1-9]\d{0,2}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){5,12}", r"^\+(?:[17]|\d\d?)"
    ),
    _ipv4_format(),
    _ssn_format(),
    _date_format(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    _date_format(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    _date_format(r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
)

# For corpora whose slash-separated dates put the day before the month.
DAY_FIRST_FORMATS = (*FORMATS[:-1], _date_format(r"\d\d/\d\d/\d{4}", "dd/MM/yyyy"))
