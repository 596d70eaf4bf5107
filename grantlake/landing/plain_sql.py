"""DuckDB reference SQL for the landing queries, used to compute expected results in tests."""

from grantlake.sources.plain_sql import (
    VALID_LINES,
    NAMED_LINES,
    PROJECT_KEY_SQL,
    json_integer,
    json_object,
    qualify_latest,
    json_list,
    json_text_columns,
)

_ATTEMPTS = f"""(
    SELECT *, IF(http_status = 200, {json_object("response_body")}, NULL) AS body,
           {json_integer("body", "meta.total")} AS total, {json_list("body", "results")} AS results
    FROM (SELECT DISTINCT * FROM api_pages))"""

_PAGES = f"""(
    SELECT *, count(*) OVER (PARTITION BY run_id, fiscal_year, page_offset) - 1 AS retries
    FROM {_ATTEMPTS} {qualify_latest("run_id, fiscal_year, page_offset", "attempt_no")})"""

LANDED_RECORDS = f"""
WITH landed AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, fiscal_year ORDER BY page_offset) AS page_no
    FROM {_PAGES} WHERE len(results) > 0),
lines AS (SELECT *, unnest(results) AS line, generate_subscripts(results, 1) AS place FROM landed)
SELECT run_id, fiscal_year, (page_no - 1)::INT AS batch_num, place::INT AS line_no,
       make_timestamp(epoch_us(fetched_at))::DATE AS source_date,
       {json_integer("line", "appl_id")} AS appl_id, coalesce(line::VARCHAR, 'null') AS line_text
FROM lines
"""

RUN_OUTCOMES = f"""
WITH years AS (
    SELECT run_id, fiscal_year, count(body) < count(*) AS failed, sum(retries) AS retries,
           IF(failed, 0, count(*) FILTER (len(results) > 0)) AS files,
           IF(failed, 0, sum(len(results))) AS records
    FROM {_PAGES} GROUP BY run_id, fiscal_year)
SELECT run_id,
       CASE WHEN NOT bool_or(failed) THEN 'success'
            WHEN sum(files) > 0 THEN 'partial_success' ELSE 'failed' END AS status,
       list(fiscal_year ORDER BY fiscal_year) AS fiscal_years,
       coalesce(list(fiscal_year ORDER BY fiscal_year) FILTER (failed), []) AS failed_years,
       sum(files)::BIGINT AS file_count, sum(records)::BIGINT AS total_records,
       sum(retries)::BIGINT AS retry_count
FROM years GROUP BY run_id
"""

PLANNED_PAGES = f"""
WITH totals AS (
    SELECT run_id, fiscal_year, total FROM {_ATTEMPTS} WHERE total IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, fiscal_year ORDER BY page_offset, attempt_no DESC) = 1)
SELECT run_id, fiscal_year, (start // 500)::INT AS batch_num, start::INT AS page_offset,
       least(500, total - start)::INT AS expected_records, total, total > 15000 AS truncated,
       greatest(total - 15000, 0) AS missing_records
FROM (SELECT *, unnest(range(0, 15000, 500)) AS start FROM totals) WHERE start < total
"""

EXTRACT_COMPLETENESS = f"""
WITH pages AS {_PAGES},
received AS (
    SELECT run_id, fiscal_year, count(DISTINCT {json_integer("element", "appl_id")}) AS applications
    FROM (SELECT *, unnest(results) AS element FROM pages) GROUP BY ALL),
extracts AS (
    SELECT run_id, fiscal_year, count(*) AS page_count, count(*) - count(body) AS failed_pages,
           last(total ORDER BY page_offset) FILTER (total IS NOT NULL) AS announced_total,
           sum(len(results))::BIGINT AS received_records
    FROM pages GROUP BY ALL)
SELECT extracts.*, coalesce(applications, 0) AS distinct_applications,
       IF(announced_total < distinct_applications, 0, announced_total - distinct_applications)
           AS missing_records,
       coalesce(failed_pages = 0 AND missing_records = 0, false) AS complete
FROM extracts LEFT JOIN received USING (run_id, fiscal_year)
"""

FILE_INVENTORY = rf"""
SELECT file_path, fiscal_year IS NOT NULL AS loadable, fiscal_year, source_date AS name_date,
       try_strptime(regexp_extract(file_path, 'year=\d{{4}}/month=\d\d/day=\d\d'),
                    'year=%Y/month=%m/day=%d')::DATE AS folder_date,
       try_cast(regexp_extract(split_part(file_name, '_batch', 2), '^\d{{4}}') AS INT) AS batch_num,
       count(*) AS line_count, count(record) AS object_count, max(record_count) AS declared_count,
       max(record_count) - count(*) AS lines_missing,
       make_timestamp(epoch_us(min(landed_at))) AS landed_at
FROM {NAMED_LINES} GROUP BY ALL
"""

QUARANTINED_LINES = f"""
SELECT file_path, line_no,
       CASE WHEN fiscal_year IS NULL THEN 'stray_file'
            WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank'
            WHEN NOT json_valid(line_text) THEN 'invalid_json'
            WHEN record IS NULL THEN 'not_object' ELSE 'no_project_num' END AS reason,
       line_text
FROM {NAMED_LINES} WHERE fiscal_year IS NULL OR project_num IS NULL
"""

_PROJECT_NUM_FIELDS = (
    "appl_type_code activity_code ic_code serial_num support_year suffix_code"
)

LINEAGE_FIELDS = f"""
SELECT {PROJECT_KEY_SQL}, {json_text_columns("json_extract(record, '$.project_num_split')", _PROJECT_NUM_FIELDS)},
       {json_text_columns("record", "all_text")}, file_path AS source_file, line_no, source_date,
       '1.0.0' AS job_version
FROM {VALID_LINES} {qualify_latest(PROJECT_KEY_SQL, "source_date, line_text, file_path, line_no")}
"""
