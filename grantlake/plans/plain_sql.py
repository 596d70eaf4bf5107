"""DuckDB reference queries used to test the results of the multi-layer pipelines."""

from grantlake.bronze.plain_sql import MERGED_BRONZE
from grantlake.landing.plain_sql import LANDED_RECORDS
from grantlake.silver.plain_sql import distinct_rows, union_standard_tables, merged_rows
from grantlake.sources.plain_sql import (
    NAMED_LINES,
    PROJECT_KEY_SQL,
    json_integer,
    json_object,
    qualify_latest,
    merged,
    json_text_columns,
)

REFRESHED_TABLE_SIZES = f"""
WITH landing AS MATERIALIZED (FROM ({LANDED_RECORDS}) WHERE fiscal_year IN (2024, 2023)),
bronze AS MATERIALIZED (
    SELECT source_date, {json_object("line_text")} AS record, {json_text_columns("record", "project_num")}
    FROM landing WHERE project_num IS NOT NULL {qualify_latest(PROJECT_KEY_SQL, "source_date, line_text")})
SELECT 'landing' AS table_name, count(*) AS row_count FROM landing
UNION ALL SELECT 'bronze', count(*) FROM bronze
UNION ALL {union_standard_tables(distinct_rows, "bronze", "count(*)")}
"""

BACKFILL_COUNTS = f"""
WITH bronze AS MATERIALIZED (
    SELECT *, {json_object("data_object")} AS record FROM ({MERGED_BRONZE})
    WHERE fiscal_year BETWEEN 2019 AND 2022),
happened AS (
    SELECT unnest([2019, 2020, 2021, 2022]) AS fiscal_year, 'requested' AS what
    UNION ALL SELECT fiscal_year, IF(project_num IS NULL, 'bad line', 'line') FROM {NAMED_LINES}
    UNION ALL SELECT fiscal_year, 'bronze ' || action FROM bronze
    UNION ALL SELECT fiscal_year, 'silver ' || action FROM {merged_rows("projects", "bronze")})
SELECT fiscal_year, count(*) FILTER (what LIKE '%line') AS line_count,
       count(*) FILTER (what = 'bad line') AS quarantined,
       count(*) FILTER (what = 'bronze inserted') AS bronze_inserted,
       count(*) FILTER (what = 'bronze updated') AS bronze_updated,
       count(*) FILTER (what = 'silver inserted') AS silver_inserted,
       count(*) FILTER (what = 'silver updated') AS silver_updated
FROM happened WHERE fiscal_year BETWEEN 2019 AND 2022 GROUP BY fiscal_year
"""

_KEEP_LATEST = qualify_latest(PROJECT_KEY_SQL, "source_date, data_object")


def _build_run_ctes(n: int) -> str:
    """Build the CTEs for bronze and silver projects after run ``n``, from the previous run's."""
    return f"""
    arriving{n} AS MATERIALIZED (
        SELECT {PROJECT_KEY_SQL}, line_text AS data_object, source_date FROM lines
        WHERE run_no = {n} AND project_num IS NOT NULL {_KEEP_LATEST}),
    bronze{n} AS MATERIALIZED (
        {merged(f"(SELECT * EXCLUDE (action) FROM bronze{n - 1})", f"arriving{n}", PROJECT_KEY_SQL)}),
    parsed{n} AS MATERIALIZED (
        SELECT {json_text_columns("record", "project_num")},
               {json_integer("record", "fiscal_year", "INT")} AS fiscal_year,
               max(source_date) AS source_date
        FROM (SELECT {json_object("data_object")} AS record, source_date FROM bronze{n})
        WHERE {n} IN (SELECT run_no FROM lines) GROUP BY ALL),
    silver{n} AS MATERIALIZED (
        {merged(f"(SELECT * EXCLUDE (action) FROM silver{n - 1})", f"parsed{n}", PROJECT_KEY_SQL)}),
    counts{n} AS (
        SELECT {n} AS run_no, count(*) = 0 AS skipped, count(DISTINCT file_path) AS file_count,
               count(*) AS line_count, count(*) - count(project_num) AS quarantined_lines,
               (SELECT count(*) FROM bronze{n} WHERE action = 'inserted') AS bronze_inserted,
               (SELECT count(*) FROM bronze{n} WHERE action = 'updated') AS bronze_updated,
               (SELECT count(*) FROM silver{n} WHERE action = 'inserted')
                   AS silver_projects_inserted,
               (SELECT count(*) FROM silver{n} WHERE action = 'updated') AS silver_projects_updated
        FROM lines WHERE lines.run_no = {n})"""


THREE_RUN_COUNTS = f"""
WITH lines AS MATERIALIZED (
    SELECT *, IF(min(epoch_us(landed_at)) OVER (PARTITION BY file_path)
                 < epoch_us(TIMESTAMP '2024-12-15'), 1, 2) AS run_no
    FROM {NAMED_LINES} WHERE fiscal_year IN (2024, 2023)),
bronze0 AS MATERIALIZED (
    SELECT {PROJECT_KEY_SQL}, data_object, source_date, '' AS action FROM bronze_projects
    WHERE project_num IS NOT NULL AND fiscal_year IN (2024, 2023) {_KEEP_LATEST}),
silver0 AS (SELECT {PROJECT_KEY_SQL}, source_date, '' AS action FROM silver_projects),
{_build_run_ctes(1)}, {_build_run_ctes(2)}, {_build_run_ctes(3)}
FROM counts1 UNION ALL FROM counts2 UNION ALL FROM counts3
"""

_PUBLISHED_TABLES = """
    bronze_projects silver_projects silver_project_orgs silver_principal_investigators
    silver_publications silver_clinical_trials silver_agencies_admin silver_terms"""

PUBLISHED_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT split_part('{table}', '_', 1) AS layer, '{table}' AS table_name, column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(split_part(column_type, ' ', 1)) END AS data_type,
           (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM {table}) - filled AS null_count, distinct_count
    FROM (DESCRIBE {table})
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE filled) USING (column_name)
    JOIN (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE distinct_count) USING (column_name)"""
    for table in _PUBLISHED_TABLES.split()
)
