"""Numeric and date PII formats, with rank and unrank functions over their valid values.

``rank`` validates a match and maps it to an integer; ``spell`` unranks an integer using the match's
formatting. Any permutation of the ranks therefore maps valid values to valid values.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    concat,
    conv,
    date_add,
    date_diff,
    floor,
    format_string,
    least,
    left,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    shiftright,
    split,
    struct,
    substr,
    transform,
    translate,
    try_to_date,
    when,
)

from grantlake.llm.columns import interleave, let

# The grid shape factorizes the number of days from 1900 through 2099.
_MIN_DATE = date(1900, 1, 1)
_DATE_GRID_SHAPE = (17, 4297)

_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. ``rank`` returns a ``number`` below ``rows * columns``, or null if invalid."""

    kind: str
    pattern: str
    rank: Callable[[Column], Column]
    spell: Callable[[Column, Column], Column]


def _build_rank_struct(
    number: Column, rows: Column | int, columns: Column | int
) -> Column:
    fields = {"number": number, "rows": rows, "columns": columns}
    return struct(
        *[lit(value).cast("bigint").alias(name) for name, value in fields.items()]
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, r"\D", "")


def _replace_digits(match: Column, digits: Column) -> Column:
    """Replace the digits in ``match`` with ``digits``, preserving all other characters."""
    return interleave(split(match, r"\d"), split(digits, ""))


def _rank_suffix(digits: Column, suffix_length: Column) -> Column:
    """Rank the last ``suffix_length`` digits (at most 18), which may take any value."""
    rows = F.pow(10, floor(suffix_length / 2))
    columns = F.pow(10, ceil(suffix_length / 2))
    return _build_rank_struct(right(digits, suffix_length), rows, columns)


def _unrank_suffix(digits: Column, suffix_length: Column, number: Column) -> Column:
    prefix = left(digits, length(digits) - suffix_length)
    return concat(prefix, lpad(number.cast("string"), suffix_length, lit("0")))


def _drop_last_digit(digits: Column) -> Column:
    return left(digits, length(digits) - 1)


def _append_luhn_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(payload), ""), weight_digit)
    total = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _rank_card(match: Column) -> Column:
    """Rank a card number, excluding the preserved network digit and the Luhn check digit."""
    payload = _drop_last_digit(_extract_digits(match))
    is_valid = _append_luhn_digit(payload) == _extract_digits(match)
    return when(is_valid, _rank_suffix(payload, length(payload) - 1))


def _unrank_card(match: Column, number: Column) -> Column:
    payload = _drop_last_digit(_extract_digits(match))
    new_payload = _unrank_suffix(payload, length(payload) - 1, number)
    return _replace_digits(match, let(new_payload, _append_luhn_digit))


def _iban_check_digits(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = concat(substr(iban, lit(5)), left(iban, lit(2)), lit("00"))
    characters = regexp_extract_all(rotated, lit(r"\w"), 0)
    return format_string("%02d", 98 - aggregate(characters, lit(0), update_remainder))


def _count_iban_free_digits(match: Column) -> Column:
    return least(length(_extract_digits(match)) - 2, lit(18))


def _rank_iban(match: Column) -> Column:
    is_valid = (_iban_check_digits(match) == match.substr(3, 2)) & (
        _count_iban_free_digits(match) > 1
    )
    return when(
        is_valid, _rank_suffix(_extract_digits(match), _count_iban_free_digits(match))
    )


def _unrank_iban(match: Column, number: Column) -> Column:
    new_iban = _replace_digits(
        match,
        _unrank_suffix(_extract_digits(match), _count_iban_free_digits(match), number),
    )
    return let(new_iban, lambda iban: overlay(iban, _iban_check_digits(iban), 3))


def _rank_ssn(match: Column) -> Column:
    """Rank an SSN. Valid areas are 001-899 except 666, groups 01-99, and serials 0001-9999."""
    area, group, serial = (split(match, "-")[i].cast("bigint") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    area_rank = area - when(area > 666, 2).otherwise(1)
    number = (area_rank * 99 + group - 1) * 9999 + serial - 1
    return when(is_valid, _build_rank_struct(number, 898 * 99, 9999))


def _unrank_ssn(_: Column, number: Column) -> Column:
    area_rank = _int_div(number, 99 * 9999)
    area = area_rank + when(area_rank >= 665, 2).otherwise(1)
    group = _int_div(number, 9999) % 99 + 1
    serial = number % 9999 + 1
    return format_string("%03d-%02d-%04d", area, group, serial)


def _build_nanp_phone_format(pattern: str, area_codes: range) -> PiiFormat:
    """Build the format for ten-digit phone numbers that start with one of ``area_codes``."""
    numbers_per_area = 10**7
    min_number = area_codes.start * numbers_per_area

    def rank(match: Column) -> Column:
        number = right(_extract_digits(match), lit(10)).cast("bigint") - min_number
        return _build_rank_struct(
            number, len(area_codes) * 100, numbers_per_area // 100
        )

    def unrank(match: Column, number: Column) -> Column:
        return _replace_digits(
            match, _unrank_suffix(_extract_digits(match), lit(10), number + min_number)
        )

    return PiiFormat("phone", pattern, rank, unrank)


def _rank_international_phone(match: Column) -> Column:
    """Rank all but the first three digits, which contain the country code and are preserved."""
    return _rank_suffix(_extract_digits(match), length(_extract_digits(match)) - 3)


def _unrank_international_phone(match: Column, number: Column) -> Column:
    return _replace_digits(
        match,
        _unrank_suffix(
            _extract_digits(match), length(_extract_digits(match)) - 3, number
        ),
    )


def _rank_ipv4(match: Column) -> Column:
    octets = split(match, r"\.").cast("array<bigint>")
    number = aggregate(
        octets, lit(0).cast("bigint"), lambda acc, octet: acc * 256 + octet
    )
    return _build_rank_struct(number, 1 << 16, 1 << 16)


def _unrank_ipv4(_: Column, number: Column) -> Column:
    octets = [shiftright(number, bits) % 256 for bits in (24, 16, 8, 0)]
    return format_string("%d.%d.%d.%d", *octets)


def _build_date_format(pattern: str, date_format: str) -> PiiFormat:
    """Build a date format. A date has the same rank, and so the same pseudonym, in every format."""

    def rank(match: Column) -> Column:
        parsed_date = try_to_date(match, date_format)
        return when(
            parsed_date.isNotNull(),
            _build_rank_struct(
                date_diff(parsed_date, lit(_MIN_DATE)), *_DATE_GRID_SHAPE
            ),
        )

    def unrank(_: Column, number: Column) -> Column:
        return F.date_format(date_add(lit(_MIN_DATE), number.cast("int")), date_format)

    return PiiFormat("date", pattern, rank, unrank)


FORMATS = (
    PiiFormat(
        "card",
        r"[2-6]\d{12,18}|\d{16}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
        _rank_card,
        _unrank_card,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _rank_iban,
        _unrank_iban,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _rank_ssn, _unrank_ssn),
    _build_nanp_phone_format(
        r"(?:\+1[ .-]?|1-)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}|\+1 ?[2-9]\d{9}",
        range(200, 1000),
    ),
    # Area codes below 200 are invalid, but a country code or parentheses still imply a phone number.
    _build_nanp_phone_format(
        r"(?:(?:\+1[ .-]?|1-)?\([01]\d\d\) ?|\+1[ .-]?[01]\d\d[ .-])\d{3}[ .-]\d{4}",
        range(200),
    ),
    PiiFormat(
        "phone",
        r"\+[2-9](?:[ ()-]{0,2}\d){7,14}",
        _rank_international_phone,
        _unrank_international_phone,
    ),
    PiiFormat(
        "ip", rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}", _rank_ipv4, _unrank_ipv4
    ),
    _build_date_format(rf"{_YEAR_PATTERN}-\d\d-\d\d", "yyyy-MM-dd"),
    _build_date_format(rf"{_YEAR_PATTERN}/\d\d/\d\d", "yyyy/MM/dd"),
    _build_date_format(rf"\d\d/\d\d/{_YEAR_PATTERN}", "MM/dd/yyyy"),
    _build_date_format(rf"\d\d?/\d\d?/{_YEAR_PATTERN}", "M/d/yyyy"),
    _build_date_format(rf"\d\d\.\d\d\.{_YEAR_PATTERN}", "dd.MM.yyyy"),
    _build_date_format(rf"{_MONTH_PATTERN} [1-9]\d?, {_YEAR_PATTERN}", "MMMM d, yyyy"),
    _build_date_format(rf"[1-9]\d? {_MONTH_PATTERN} {_YEAR_PATTERN}", "d MMMM yyyy"),
)
