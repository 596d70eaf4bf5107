"""Parse the various date formats found in source records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# The three date formats documented by the source.
DATE_FORMATS = {
    "fraction": rf"{_DATE_PATTERN}{_TIME_PATTERN}\.\d{{1,6}}",
    "seconds": _DATE_PATTERN + _TIME_PATTERN,
    "date": _DATE_PATTERN,
}


def lenient_date(text: Column) -> Column:
    """Parse ``yyyy``, ``yyyy-M`` or ``yyyy-M-d``, ignoring padding and a time after a full date.

    Returns null for anything else, including the signed or longer years a plain cast would accept.
    """
    return when(text.rlike(r"^\s*(?!0000)\d{4}(-|\s*$)"), text.try_cast("date"))


def documented_date(text: Column) -> Column:
    """Parse the date part if ``text`` fully matches one of ``DATE_FORMATS``, else return null."""
    combined_pattern = "|".join(DATE_FORMATS.values())
    return when(
        text.rlike(rf"^({combined_pattern})\z"), lenient_date(text.substr(1, 10))
    )


def documented_format(text: Column) -> Column:
    """Return the name of the format matched by ``documented_date``, or ``unparsed``."""
    format_names = [
        when(text.rlike(rf"^{pattern}\z"), name)
        for name, pattern in DATE_FORMATS.items()
    ]
    return when(documented_date(text).isNull(), "unparsed").otherwise(
        coalesce(*format_names)
    )


def to_utc_date(timestamp_column: str) -> Column:
    """Convert a timestamp column to its UTC date."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_column}) / 86400)))"
    )
