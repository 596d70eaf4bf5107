"""Entry points that run the control-file jobs on a directory of tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from grantlake.arguments import (
    DEFAULT_YEARS,
    FiscalYears,
    parse_years,
    resolve_utc_time,
)
from grantlake.control import flags, watermarks
from grantlake.control.store import get_latest_files, read_files
from grantlake.gold.ids import DEFAULT_ISSUE_TIME, get_available_id_range
from grantlake.operators.latest import get_latest_records
from grantlake.sources.inputs import read_table
from grantlake.sources.lake import Lake


def update_control_flags(
    spark: SparkSession, data_dir: str, years: FiscalYears = DEFAULT_YEARS
) -> DataFrame:
    """Record a silver run in every job's flag and return the flags' source entries."""
    latest_files_df = get_latest_files(read_table(spark, data_dir, "control_files"))
    updated_flags_df = flags.refresh_layer_flags(
        Lake.fresh(spark),
        latest_files_df,
        "silver",
        parse_years(years),
        resolve_utc_time(),
    )
    return flags.explode_flag_sources(updated_flags_df)


def latest_id_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ID watermark per entity and month."""
    latest_files_df = get_latest_files(read_table(spark, data_dir, "control_files"))
    return watermarks.get_monthly_watermarks(latest_files_df)


def record_id_watermark(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_ISSUE_TIME
) -> DataFrame:
    """Write the highest regular grant ID as the day's watermark and return all daily watermarks."""
    lake = Lake.fresh(spark)
    prefix = watermarks.GRANTS_PREFIX
    id_range = get_available_id_range(read_table(spark, data_dir, "grant_ids"))
    watermarks.write_watermark(
        lake, prefix, resolve_utc_time(run_time).date(), id_range.highest_used
    )

    new_files_df = read_files(lake, prefix).withColumn("written_now", lit(True))
    existing_files_df = read_table(spark, data_dir, "control_files").withColumn(
        "written_now", lit(False)
    )
    all_files_df = existing_files_df.unionByName(new_files_df, allowMissingColumns=True)
    latest_files_df = get_latest_records(
        all_files_df, ["file_path"], ["written_now", "written_at"]
    ).drop("written_at")
    return watermarks.get_daily_watermarks(latest_files_df, prefix)
