"""DuckDB reference queries used to test the results of the profiles and audits."""

from grantlake.sources.plain_sql import (
    HAS_PROJECT_KEY,
    NAMED_LINES,
    PROJECT_KEY_SQL,
    json_integer,
    json_object,
    lenient_date,
    json_text,
)

_RAW_OBJECTS = f"""(
    SELECT row_number() OVER () AS row_no, fiscal_year, source_date,
           {json_object("data_object")} AS record
    FROM bronze_projects WHERE record IS NOT NULL)"""

_MEMBER_TYPE = """
    CASE coalesce(json_type(member), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN IF(member::VARCHAR SIMILAR TO '-?[0-9]+', 'integer', 'float')
        ELSE lower(coalesce(json_type(member), 'NULL')) END"""


def _unnest_members(json_expr: str) -> str:
    return f"unnest(json_keys({json_expr})) AS name, unnest(json_extract({json_expr}, '$.*')) AS member"


FIELD_TYPES = f"""
WITH members AS (
    SELECT *, {_MEMBER_TYPE} AS kind
    FROM (SELECT file_path, line_no, {_unnest_members("record")} FROM {NAMED_LINES}))
SELECT name AS field_name, first(kind ORDER BY file_path, line_no) AS first_type,
       list_sort(list(DISTINCT kind)) AS all_types, count(*) AS record_count
FROM members GROUP BY name
"""

FIELD_COVERAGE = f"""
WITH records AS MATERIALIZED {_RAW_OBJECTS},
fields AS (
    SELECT name AS field_name,
           count(*) FILTER (member::VARCHAR NOT IN ('null', '""', '[]')) AS filled_count,
           count(*) - filled_count AS empty_count
    FROM (SELECT {_unnest_members("record")} FROM records) GROUP BY name)
SELECT *, floor(10000 * filled_count / (SELECT count(*) FROM records) + 0.5) / 100 AS coverage_pct,
       row_number() OVER (ORDER BY filled_count DESC, field_name)::INT AS rank_no
FROM fields
"""

PATH_INVENTORY = f"""
WITH RECURSIVE members(row_no, source_date, field_path, member) AS (
    SELECT row_no, source_date, {_unnest_members("record")} FROM {_RAW_OBJECTS}
    UNION ALL
    SELECT row_no, source_date, prefix || name, member
    FROM (SELECT *, {_unnest_members("holder")}
          FROM (SELECT row_no, source_date, json_type(member) = 'ARRAY' AS is_list,
                       field_path || IF(is_list, '[].', '.') AS prefix,
                       unnest(IF(is_list, json_extract(member, '$[*]'), [member])) AS holder
                FROM members WHERE json_type(member) IN ('ARRAY', 'OBJECT'))))
SELECT field_path, {_MEMBER_TYPE} AS json_type, count(DISTINCT row_no) AS record_count,
       min(source_date) AS first_seen, max(source_date) AS last_seen
FROM members GROUP BY ALL
"""

KEY_QUALITY = f"""
WITH marked AS (
    SELECT *, IF(project_num IS NULL, 0, count(*) OVER (PARTITION BY {PROJECT_KEY_SQL})) AS key_rows,
           count(DISTINCT data_object) OVER (PARTITION BY {PROJECT_KEY_SQL}, source_date) AS texts,
           count(DISTINCT fiscal_year) OVER (PARTITION BY project_num) AS key_years
    FROM bronze_projects)
SELECT fiscal_year, count(*) AS row_count, count(*) - count(project_num) AS null_key_rows,
       count(*) - count(source_date) AS undated_rows, count(DISTINCT project_num) AS key_count,
       count(DISTINCT project_num) FILTER (key_rows > 1) AS repeated_keys,
       count(DISTINCT project_num) FILTER (texts > 1) AS conflicting_keys,
       count(DISTINCT project_num) FILTER (key_years > 1) AS multi_year_keys,
       first(project_num ORDER BY key_rows DESC, project_num) AS largest_key,
       max(key_rows) AS largest_key_rows
FROM marked GROUP BY fiscal_year
"""

_LONGS = "appl_id award_amount direct_cost_amt indirect_cost_amt total_cost total_cost_sub_project"
_DATES = "project_start_date project_end_date budget_start budget_end award_notice_date"
_CASTS = {
    **{
        name: json_integer("record", name, "INT")
        for name in ("fiscal_year", "publication_count")
    },
    **{name: json_integer("record", name) for name in _LONGS.split()},
    **{name: lenient_date(json_text("record", name)) for name in _DATES.split()},
}

CAST_FAILURES = f"WITH records AS MATERIALIZED {_RAW_OBJECTS} " + " UNION ALL ".join(
    f"""SELECT fiscal_year, '{name}' AS field_name,
               count(*) - count(nullif(json_type(record, '$.{name}'), 'NULL')) AS absent_count,
               count({cast}) AS valid_count, count(*) - absent_count - valid_count AS failed_count
        FROM records GROUP BY fiscal_year""" for name, cast in _CASTS.items()
)

PROJECTS_OUT_OF_STEP = f"""
WITH raw AS (SELECT {PROJECT_KEY_SQL}, max(source_date) AS bronze_date FROM bronze_projects GROUP BY ALL)
SELECT {PROJECT_KEY_SQL},
       CASE WHEN s.fiscal_year IS NULL THEN 'missing_in_silver'
            WHEN raw.fiscal_year IS NULL THEN 'missing_in_bronze'
            WHEN bronze_date IS NULL OR source_date IS NULL THEN 'undated'
            WHEN bronze_date > source_date THEN 'stale' ELSE 'ahead' END AS state,
       bronze_date, source_date AS silver_date, (bronze_date - source_date)::INT AS lag_days
FROM raw FULL JOIN silver_projects s USING ({PROJECT_KEY_SQL})
WHERE {HAS_PROJECT_KEY} AND coalesce(bronze_date != source_date, true)
"""

_CHILDREN = "project_orgs agencies_admin principal_investigators publications clinical_trials terms"

CHILD_TABLE_INTEGRITY = " UNION ALL ".join(
    f"""SELECT 'silver_{name}' AS table_name, count(*) AS row_count,
               count(*) FILTER (NOT ({HAS_PROJECT_KEY})) AS null_key_rows,
               count(*) FILTER ({HAS_PROJECT_KEY} AND p.ingestion_datetime IS NULL) AS orphan_rows,
               count(*) FILTER (p.source_date > c.source_date) AS stale_rows,
               count(*) FILTER (p.source_date < c.source_date) AS ahead_rows,
               (SELECT count(*) FROM silver_projects ANTI JOIN silver_{name} USING ({PROJECT_KEY_SQL})
                WHERE {HAS_PROJECT_KEY}) AS childless_projects
        FROM silver_{name} c LEFT JOIN silver_projects p USING ({PROJECT_KEY_SQL})"""
    for name in _CHILDREN.split()
)

CONTRADICTIONS = f"""
WITH projects AS (FROM silver_projects WHERE {HAS_PROJECT_KEY})
SELECT {PROJECT_KEY_SQL}, 'cost_split' AS rule_name,
       (direct_cost_amt::HUGEINT + indirect_cost_amt - award_amount)::BIGINT AS difference
FROM projects WHERE difference != 0
UNION ALL
SELECT {PROJECT_KEY_SQL}, 'budget_dates', budget_end_date - budget_start_date
FROM projects WHERE budget_end_date < budget_start_date
UNION ALL
SELECT {PROJECT_KEY_SQL}, 'project_dates', project_end_date - project_start_date
FROM projects WHERE project_end_date < project_start_date
UNION ALL
SELECT {PROJECT_KEY_SQL}, 'publication_count', publication_count - count(pmid)
FROM projects LEFT JOIN silver_publications USING ({PROJECT_KEY_SQL})
GROUP BY {PROJECT_KEY_SQL}, publication_count HAVING publication_count != count(pmid)
"""
