"""Entry points that run the bronze jobs on a directory of tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grantlake.arguments import DEFAULT_YEARS, FiscalYears
from grantlake.bronze.history import build_award_amount_history, replay_monthly_loads
from grantlake.bronze.load import load_bronze
from grantlake.bronze.versions import get_latest_versions
from grantlake.functions.dates import to_utc_date
from grantlake.functions.keys import PROJECT_KEY
from grantlake.landing.zone import read_line_table
from grantlake.sources.catalog import BRONZE_TABLE
from grantlake.sources.inputs import read_table
from grantlake.sources.lake import Lake

DECEMBER_2024 = datetime(2024, 12, 1, tzinfo=timezone.utc)


def bronze_load(
    spark: SparkSession, data_dir: str, years: FiscalYears = DEFAULT_YEARS
) -> DataFrame:
    """Merge the landing lines into bronze; return the loaded years with each row's action."""
    result = load_bronze(
        Lake.fresh(spark, seed=data_dir), years, read_line_table(spark, data_dir)
    )
    loaded_df = result.rows.filter(col("fiscal_year").isin(list(result.lines_read)))
    return loaded_df.select(*PROJECT_KEY, "data_object", "source_date", "action")


def bronze_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record and version count per project and fiscal year."""
    return get_latest_versions(read_table(spark, data_dir, BRONZE_TABLE))


def bronze_time_travel(
    spark: SparkSession, data_dir: str, before: datetime = DECEMBER_2024
) -> DataFrame:
    """Replay the monthly bronze loads, then read the last snapshot prior to ``before``."""
    table = replay_monthly_loads(Lake.fresh(spark), read_line_table(spark, data_dir))
    load_month = to_utc_date("ingestion_datetime").cast("string").substr(1, 7)
    return table.read_before(before).select(
        *PROJECT_KEY, "data_object", "source_date", load_month.alias("loaded_in")
    )


def award_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's award amount history across all retained extracts."""
    return build_award_amount_history(read_line_table(spark, data_dir))
