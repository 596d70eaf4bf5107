"""DuckDB reference queries used by tests to verify the final output of the streaming jobs."""

from grantlake.silver.plain_sql import distinct_rows, union_standard_tables
from grantlake.sources.plain_sql import (
    LATEST_PROJECTS,
    VALID_LINES,
    NAMED_LINES,
    PROJECT_KEY_SQL,
    json_integer,
    json_object,
    qualify_latest,
    json_text,
)

STREAMED_BRONZE = f"""
SELECT {PROJECT_KEY_SQL}, line_text AS data_object, source_date
FROM {VALID_LINES} {qualify_latest(PROJECT_KEY_SQL, "source_date, line_text")}
"""

SILVER_ROWS_PER_DATE = f"""
WITH versions AS MATERIALIZED (
    SELECT source_date, {json_object("data_object")} AS record FROM bronze_projects)
SELECT table_name, source_date, count(*) AS row_count
FROM ({union_standard_tables(distinct_rows, "versions", "source_date")}) GROUP BY ALL
"""

DAILY_ARRIVALS = f"""
SELECT landed_day, fiscal_year, count(DISTINCT file_path) AS file_count, count(*) AS line_count,
       count(*) FILTER (project_num IS NULL) AS bad_lines,
       count(*) FILTER (source_date IS NULL) AS undated_lines,
       count(*) FILTER (source_date + 7 < landed_day) AS late_lines
FROM (SELECT *, make_timestamp(epoch_us(landed_at))::DATE AS landed_day FROM {NAMED_LINES})
WHERE fiscal_year IS NOT NULL GROUP BY ALL
"""

CURRENT_INSTITUTE_TOTALS = f"""
SELECT fiscal_year, {json_text("record", "agency_ic_admin.code")} AS ic_code,
       count(*) AS project_count,
       coalesce(sum({json_integer("record", "award_amount")}), 0)::BIGINT AS total_awards
FROM {LATEST_PROJECTS} WHERE ic_code IS NOT NULL GROUP BY ALL
"""
