"""ID watermarks: one file per entity and day, recording the highest ID number assigned."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, regexp_extract

from grantlake.control.store import write_files
from grantlake.functions.dates import lenient_date
from grantlake.functions.json_text import with_parsed_json
from grantlake.operators.latest import get_latest_records
from grantlake.sources.lake import Lake

GRANTS_PREFIX = "control_files/grants"

_MONTH_FOLDER_PATTERN = r"(?s)^(.+)/year=(\d{4})/month=(\d{2})/"
_WATERMARK_PATTERN = _MONTH_FOLDER_PATTERN + r"control_[^/]*\.json\z"
_DAILY_WATERMARK_PATTERN = (
    _MONTH_FOLDER_PATTERN + r"control_(\d{4}-\d{2}-\d{2})\.json\z"
)


def write_watermark(lake: Lake, prefix: str, run_date: date, max_part_id: int) -> None:
    """Write the watermark for ``run_date``, overwriting any existing one for that date."""
    path = f"{prefix}/year={run_date:%Y}/month={run_date:%m}/control_{run_date:%Y-%m-%d}.json"
    write_files(lake, [(path, json.dumps({"max_part_id": max_part_id}))])


def get_monthly_watermarks(latest_files_df: DataFrame) -> DataFrame:
    """Return the latest watermark per prefix and month, determined by file name.

    If that file is malformed, the value is null: falling back to an older watermark could
    assign duplicate IDs.
    """
    watermarks_df = _parse_watermark_files(
        latest_files_df.filter(col("file_path").rlike(_WATERMARK_PATTERN))
    ).select(
        regexp_extract("file_path", _WATERMARK_PATTERN, 1).alias("prefix"),
        regexp_extract("file_path", _WATERMARK_PATTERN, 2).cast("int").alias("year"),
        regexp_extract("file_path", _WATERMARK_PATTERN, 3).cast("int").alias("month"),
        col("file_path").alias("latest_path"),
        "content.max_part_id",
    )
    return get_latest_records(
        watermarks_df,
        ["prefix", "year", "month"],
        ["latest_path"],
        file_count=count("*"),
    )


def get_daily_watermarks(latest_files_df: DataFrame, prefix: str) -> DataFrame:
    """Return all daily watermarks under ``prefix``, passing through any extra columns."""
    extra_columns = [
        name
        for name in latest_files_df.columns
        if name not in ("file_path", "file_text")
    ]
    daily_files_df = latest_files_df.filter(
        regexp_extract("file_path", _DAILY_WATERMARK_PATTERN, 1) == prefix
    )
    return _parse_watermark_files(daily_files_df).select(
        "file_path",
        lenient_date(regexp_extract("file_path", _DAILY_WATERMARK_PATTERN, 4)).alias(
            "run_date"
        ),
        "content.max_part_id",
        *extra_columns,
    )


def _parse_watermark_files(watermark_files_df: DataFrame) -> DataFrame:
    return with_parsed_json(
        watermark_files_df, "file_text", {"max_part_id": "bigint"}, "content"
    )
