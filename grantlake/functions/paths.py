"""Extract metadata from landing file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, regexp_extract, substring_index

from grantlake.functions.dates import lenient_date

# Extracts are named like projects_FY2024_2024-11-03_batch0000_020413.jsonl and archived
# under year=2024/month=11/day=03 directories.
_FILENAME_YEAR_PATTERN = r"(?s)^projects_FY(\d{4})_.*\.jsonl\z"
_FILENAME_DATE_PATTERN = r"_(\d{4}-\d{2}-\d{2})_"
_FILENAME_BATCH_PATTERN = r"_batch(\d{4})?"
_FOLDER_DATE_PATTERN = r"year=(\d{4})/month=(\d{2})/day=(\d{2})"

# The ingestion job encodes the same metadata in partition directories.
_PARTITION_PATH_PATTERN = r"/fiscal_year=(\d+)/source_date=(\d{4}-\d{2}-\d{2})/[^/]+\z"


def name_year(path: str) -> Column:
    """Return the fiscal year in an extract's filename, or null for any other file."""
    return _extract_from_filename(path, _FILENAME_YEAR_PATTERN).try_cast("int")


def name_date(path: str) -> Column:
    """Return the first date in the filename, or null if missing or invalid."""
    return lenient_date(_extract_from_filename(path, _FILENAME_DATE_PATTERN))


def name_batch(path: str) -> Column:
    """Return the four-digit number after the first ``_batch`` in the filename, or null."""
    return _extract_from_filename(path, _FILENAME_BATCH_PATTERN).try_cast("int")


def folder_date(path: str) -> Column:
    """Return the date of the first year/month/day directories, or null if missing or invalid."""
    date_parts = [
        regexp_extract(path, _FOLDER_DATE_PATTERN, group) for group in (1, 2, 3)
    ]
    return lenient_date(concat_ws("-", *date_parts))


def extract_partition_year(path: str) -> Column:
    """Return ``fiscal_year`` from an ingestion partition path, or null for any other path."""
    return regexp_extract(path, _PARTITION_PATH_PATTERN, 1).try_cast("int")


def extract_partition_date(path: str) -> Column:
    """Return ``source_date`` from an ingestion partition path, or null for any other path."""
    return lenient_date(regexp_extract(path, _PARTITION_PATH_PATTERN, 2))


def _extract_from_filename(path: str, pattern: str) -> Column:
    return regexp_extract(substring_index(path, "/", -1), pattern, 1)
