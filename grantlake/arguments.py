"""Parsing and defaults for the arguments common to all jobs: fiscal years and run time."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from datetime import date, datetime, timezone

FiscalYears = str | Iterable[int | str]

DEFAULT_YEARS = (2024, 2023)

_YEAR_RANGE_PATTERN = re.compile(r"\s*([0-9]{4})\s*(?:-\s*([0-9]{4})\s*)?")


def parse_years(years: FiscalYears) -> list[int]:
    """Parse years from a list, comma-separated string or JSON array; ``2019-2022`` is a range.

    Deduplicates while preserving order. Empty input raises an error rather than using a default.
    """
    if isinstance(years, str):
        years = (
            json.loads(years) if years.lstrip().startswith("[") else years.split(",")
        )
    parsed: list[int] = []
    for token in years:
        match = _YEAR_RANGE_PATTERN.fullmatch(str(token))
        year_range = (
            range(int(match[1]), int(match[2] or match[1]) + 1) if match else ()
        )
        if not year_range:
            raise ValueError(
                f"not a fiscal year or an ascending range of years: {token!r}"
            )
        parsed.extend(year_range)
    if not parsed:
        raise ValueError("at least one fiscal year is needed")
    return list(dict.fromkeys(parsed))


def get_scheduled_years(run_date: date) -> list[int]:
    """Return the years a scheduled run covers: the current and previous year."""
    return [run_date.year, run_date.year - 1]


def resolve_utc_time(timestamp: datetime | None = None) -> datetime:
    """Convert ``timestamp`` to UTC, defaulting to now. Naive datetimes are assumed to be UTC."""
    if timestamp is None:
        return datetime.now(timezone.utc)
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)
