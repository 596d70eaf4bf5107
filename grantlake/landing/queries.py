"""Entry points for the landing jobs and reports, run against a directory of input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from grantlake.arguments import resolve_utc_time
from grantlake.landing import lines, pages
from grantlake.landing.ingest import land_pages
from grantlake.landing.zone import read_line_table
from grantlake.sources.inputs import read_table
from grantlake.sources.lake import Lake

log = logging.getLogger(__name__)


def land_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest successful pages as JSON Lines, register the files and return the landed records."""
    lake = Lake.fresh(spark)
    run_time = resolve_utc_time()
    api_pages = read_table(spark, data_dir, "api_pages")
    result = land_pages(api_pages, lake.landing, run_time=run_time, keep_pages=True)
    lake.table("landed_files").append(result.files(), run_time)
    return result.records()


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ingestion run: status, failed years, and file, record and retry counts."""
    return pages.summarize_runs(read_table(spark, data_dir, "api_pages"))


def plan_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the page requests for each result set and report truncation by the offset limit."""
    return pages.plan_pages(read_table(spark, data_dir, "api_pages"))


def extraction_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the records that each run received with the total reported by the API."""
    return pages.check_completeness(read_table(spark, data_dir, "api_pages"))


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing files with line counts and the year, dates and batch parsed from each path."""
    return lines.build_file_inventory(read_line_table(spark, data_dir))


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines without a valid bronze key, recording their location and rejection reason."""
    validated_lines = lines.validate_lines(read_line_table(spark, data_dir))
    quarantined_lines = lines.quarantine(
        Lake.fresh(spark), validated_lines, resolve_utc_time()
    )
    log.info(
        "quarantined lines per reason: %s",
        lines.count_quarantine_reasons(quarantined_lines),
    )
    return quarantined_lines.select("file_path", "line_no", "reason", "line_text")


def landing_lineage_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the project number components, search text and source file for each project."""
    run_time = resolve_utc_time()
    lineage_df = lines.extract_lineage_fields(read_line_table(spark, data_dir))
    timestamped_df = lineage_df.withColumn("processed_timestamp", lit(run_time))
    return (
        Lake.fresh(spark)
        .publish("project_lineage", timestamped_df, run_time)
        .select(*lineage_df.columns)
    )
