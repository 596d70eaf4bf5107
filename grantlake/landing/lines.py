"""Inventory, validation, quarantine and lineage extraction for landing files.

``lines`` is always a DataFrame returned by ``zone.read_lines`` or ``zone.with_filename_metadata``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from grantlake.functions.json_text import is_valid_json
from grantlake.functions.keys import PROJECT_KEY
from grantlake.functions.paths import folder_date, name_batch, name_date
from grantlake.landing.zone import with_line_numbers
from grantlake.operators.joins import null_safe_anti_join
from grantlake.operators.latest import get_latest_records
from grantlake.sources.lake import Lake
from grantlake.sources.records import select_record_schema, with_parsed_record

JOB_VERSION = "1.0.0"


def build_file_inventory(lines: DataFrame) -> DataFrame:
    """Return one row per file with its path metadata and its actual and declared line counts."""
    file_stats = (
        with_parsed_record(lines, "line_text", select_record_schema("appl_id"))
        .groupBy("file_path", "fiscal_year")
        .agg(
            expr("count(*) AS line_count"),
            expr("count(record) AS object_count"),
            expr("max(record_count) AS declared_count"),
            expr("min(landed_at) AS landed_at"),
        )
    )
    return file_stats.select(
        "file_path",
        expr("fiscal_year IS NOT NULL AS loadable"),
        "fiscal_year",
        name_date("file_path").alias("name_date"),
        folder_date("file_path").alias("folder_date"),
        name_batch("file_path").alias("batch_num"),
        "line_count",
        "object_count",
        "declared_count",
        expr("declared_count - line_count AS lines_missing"),
        "landed_at",
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``project_num`` and, for lines that can't be loaded to bronze, a rejection ``reason``."""
    reason = (
        when(expr("fiscal_year IS NULL"), "stray_file")
        .when(expr("record.project_num IS NOT NULL"), None)
        .when(expr("record IS NOT NULL"), "no_project_num")
        .when(col("line_text").rlike(r"^[ \t]*\z"), "blank")
        .when(is_valid_json("line_text"), "not_object")
        .otherwise("invalid_json")
    )
    return with_parsed_record(
        lines, "line_text", select_record_schema("project_num")
    ).select(*lines.columns, "record.project_num", reason.alias("reason"))


def parse_keyed_records(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse ``project_num`` and the given fields, keeping only lines with a full project key."""
    schema = select_record_schema("project_num", *fields)
    return (
        with_parsed_record(lines.filter("fiscal_year IS NOT NULL"), "line_text", schema)
        .select(*lines.columns, "record.*")
        .filter("project_num IS NOT NULL")
    )


def quarantine(lake: Lake, validated_lines: DataFrame, run_time: datetime) -> DataFrame:
    """Append lines with a rejection ``reason`` to the quarantine table and return the new rows.

    Lines already in the table are skipped, so reruns and replayed batches are idempotent.
    """
    table = lake.table("quarantine")
    rejected_lines = with_line_numbers(validated_lines, "reason IS NOT NULL").select(
        *table.spec.columns
    )
    return table.append(
        null_safe_anti_join(rejected_lines.distinct(), table.read()), run_time
    )


def count_quarantine_reasons(quarantined_lines: DataFrame) -> dict[str, int]:
    """Count quarantined lines by rejection reason, of which there are at most five."""
    return dict(sorted(quarantined_lines.groupBy("reason").count().collect()))


def extract_lineage_fields(lines: DataFrame) -> DataFrame:
    """Extract the documented fields that silver omits from each project's latest line.

    The result includes the source file and line number.
    """
    fields = ["project_num_split", "all_text"]
    order_by = ["source_date", "line_text", "file_path", "line_no"]
    candidates = parse_keyed_records(with_line_numbers(lines), *fields).select(
        *PROJECT_KEY, *order_by, *fields
    )
    latest_records = get_latest_records(candidates, PROJECT_KEY, order_by)
    return latest_records.select(
        *PROJECT_KEY,
        "project_num_split.*",
        "all_text",
        col("file_path").alias("source_file"),
        "line_no",
        "source_date",
        lit(JOB_VERSION).alias("job_version"),
    )
