"""Profile the fields of raw JSON records: types, coverage and first and last seen dates.

Every payload that is a single JSON object counts as a record, including duplicates and old versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from grantlake.functions.json_text import explode_json_members
from grantlake.operators.census import count_paths
from grantlake.operators.numbering import number_rows
from grantlake.session import checkpoint_to_shared_dir


def profile_field_types(lines: DataFrame) -> DataFrame:
    """Return the first-seen type and all types of each top-level field in the numbered lines."""
    file_stats = (
        explode_json_members(lines, "line_text")
        .filter("field_name IS NOT NULL")
        .groupBy("field_name", "json_type", "file_path")
        .agg(expr("min(line_no) AS line_no"), expr("count(*) AS records"))
    )
    return file_stats.groupBy("field_name").agg(
        expr("min_by(json_type, (file_path, line_no)) AS first_type"),
        expr("sort_array(collect_set(json_type)) AS all_types"),
        expr("sum(records) AS record_count"),
    )


def profile_field_coverage(bronze: DataFrame) -> DataFrame:
    """Count populated and empty values per top-level field, ranked by descending coverage.

    Null, ``""`` and ``[]`` count as empty. Coverage is a percentage of all records, so a missing
    field lowers it without counting as empty.
    """
    field_stats = checkpoint_to_shared_dir(
        explode_json_members(bronze, "data_object")
        .groupBy("field_name")
        .agg(
            expr("count_if(NOT is_empty) AS filled_count"),
            expr("count_if(is_empty) AS empty_count"),
            expr("count_if(nvl(place, 0) = 0) AS opened"),
        )
    )
    record_count = field_stats.selectExpr("nvl(sum(opened), 1)").first()[0]
    basis_points = expr(
        f"(20000 * filled_count + {record_count}L) DIV (2 * {record_count}L)"
    )
    report = field_stats.filter("field_name IS NOT NULL").withColumn(
        "coverage_pct", basis_points / 100
    )
    ranked = number_rows(
        report.drop("opened"), [desc("filled_count"), "field_name"], "rank_no"
    )
    return ranked.withColumn("rank_no", col("rank_no").cast("int"))


def profile_json_paths(bronze: DataFrame) -> DataFrame:
    """List every nested path and type with its extract date range, to detect schema drift."""
    return (
        count_paths(bronze, "data_object", by="source_date")
        .groupBy("field_path", "json_type")
        .agg(
            expr("sum(records) AS record_count"),
            expr("min(source_date) AS first_seen"),
            expr("max(source_date) AS last_seen"),
        )
    )
