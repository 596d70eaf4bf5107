"""DuckDB reference SQL that tests compare the control-file queries against."""

from grantlake.sources.plain_sql import (
    json_integer,
    json_object,
    qualify_latest,
    json_text,
)

_CURRENT_FILES = f"""(
    SELECT file_path, {json_object("file_text")} AS content
    FROM control_files {qualify_latest("file_path", "written_at")})"""

SILVER_FLAG_ENTRIES = rf"""
WITH flags AS (
    SELECT split_part(file_path, '/', 2) AS layer, split_part(file_path, '/', 3) AS job_name,
           content
    FROM {_CURRENT_FILES} WHERE file_path SIMILAR TO 'control_flags/[^/]+/[^/]+/flag\.json'),
due AS (
    SELECT job_name, 'bronze_' || job_name AS source_key,
           {json_text("content", "last_updated_at")} AS source_updated_at
    FROM flags WHERE layer = 'bronze' AND source_updated_at IS NOT NULL),
entries AS (
    SELECT job_name, json_extract(content, '$.sources_last_updated_at') AS sources,
           try_cast(json_extract(content, '$.batch_to_process') AS INT[]) AS batch,
           unnest(json_keys(content, '$.sources_last_updated_at')) AS source_key,
           job_name IN (SELECT job_name FROM due) AS refreshed
    FROM flags WHERE layer = 'silver')
SELECT *, [2024, 2023] AS batch_to_process, true AS refreshed FROM due
UNION ALL
SELECT job_name, source_key, sources ->> source_key, IF(refreshed, [2024, 2023], batch), refreshed
FROM entries ANTI JOIN due USING (job_name, source_key)
"""

MONTHLY_WATERMARKS = rf"""
SELECT array_to_string(split(file_path, '/')[:-4], '/') AS prefix,
       split(file_path, '/')[-3][6:]::INT AS year, split(file_path, '/')[-2][7:]::INT AS month,
       file_path AS latest_path, {json_integer("content", "max_part_id")} AS max_part_id,
       count(*) OVER (PARTITION BY prefix, year, month) AS file_count
FROM {_CURRENT_FILES} WHERE file_path SIMILAR TO '.+/year=\d{{4}}/month=\d\d/control_[^/]*\.json'
{qualify_latest("prefix, year, month", "file_path")}
"""

_NEW_FILE = "control_files/grants/year=2024/month=12/control_2024-12-29.json"

DAILY_GRANT_WATERMARKS = rf"""
SELECT file_path, try_cast(file_path[-15:-6] AS DATE) AS run_date,
       {json_integer("content", "max_part_id")} AS max_part_id, false AS written_now
FROM {_CURRENT_FILES}
WHERE file_path != '{_NEW_FILE}' AND file_path
      SIMILAR TO 'control_files/grants/year=\d{{4}}/month=\d\d/control_\d{{4}}-\d\d-\d\d\.json'
UNION ALL
SELECT '{_NEW_FILE}', DATE '2024-12-29', coalesce(max(id_number), 0), true
FROM grant_ids WHERE id_number < 100000000000
"""
