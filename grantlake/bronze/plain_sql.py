"""DuckDB reference SQL that tests compare the bronze queries against."""

from grantlake.sources.plain_sql import (
    VALID_LINES,
    PROJECT_KEY_SQL,
    json_integer,
    qualify_latest,
    merged,
)

_LATEST_VERSION_FILTER = qualify_latest(PROJECT_KEY_SQL, "source_date, data_object")

LATEST_LINES = f"""
SELECT {PROJECT_KEY_SQL}, line_text AS data_object, source_date FROM {VALID_LINES} {_LATEST_VERSION_FILTER}
"""

MERGED_BRONZE = f"""
WITH arriving AS ({LATEST_LINES}),
held AS (
    SELECT {PROJECT_KEY_SQL}, data_object, source_date FROM bronze_projects
    WHERE project_num IS NOT NULL {_LATEST_VERSION_FILTER})
{merged("held", "arriving", PROJECT_KEY_SQL)}
"""

LOADED_RECENT_YEARS = (
    f"SELECT * FROM ({MERGED_BRONZE}) WHERE fiscal_year IN (2024, 2023)"
)

LATEST_VERSIONS = f"""
SELECT * REPLACE (make_timestamp(epoch_us(ingestion_datetime)) AS ingestion_datetime),
       count(*) OVER (PARTITION BY {PROJECT_KEY_SQL}) AS version_count
FROM bronze_projects {qualify_latest(PROJECT_KEY_SQL, "source_date, data_object, ingestion_datetime")}
"""

# A key first loaded with a null source_date is never updated. For other keys, keep the earliest
# load of the latest source_date.
BRONZE_BEFORE_DECEMBER = f"""
WITH loads AS (
    SELECT {PROJECT_KEY_SQL}, line_text AS data_object, source_date,
           strftime(make_timestamp(epoch_us(landed_at)), '%Y-%m') AS loaded_in
    FROM {VALID_LINES} WHERE loaded_in < '2024-12'
    {qualify_latest(f"{PROJECT_KEY_SQL}, loaded_in", "source_date, data_object")}),
marked AS (
    SELECT *, first_value(source_date) OVER (PARTITION BY {PROJECT_KEY_SQL} ORDER BY loaded_in) IS NULL
              AS frozen
    FROM loads)
SELECT * EXCLUDE (frozen) FROM marked
QUALIFY row_number() OVER (
    PARTITION BY {PROJECT_KEY_SQL} ORDER BY IF(frozen, NULL, source_date) DESC NULLS LAST, loaded_in) = 1
"""

AMOUNT_PERIODS = f"""
WITH extracts AS (
    SELECT {PROJECT_KEY_SQL}, {json_integer("record", "appl_id")} AS appl_id, source_date,
           {json_integer("record", "award_amount")} AS award_amount
    FROM {VALID_LINES} WHERE source_date IS NOT NULL AND appl_id IS NOT NULL
    {qualify_latest(f"{PROJECT_KEY_SQL}, appl_id, source_date", "line_text")}),
changes AS (
    SELECT *, row_number() OVER w = 1 OR award_amount IS DISTINCT FROM lag(award_amount) OVER w
              AS changed
    FROM extracts WINDOW w AS (PARTITION BY {PROJECT_KEY_SQL}, appl_id ORDER BY source_date)),
numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY {PROJECT_KEY_SQL}, appl_id ORDER BY source_date)::INT
              AS version_no
    FROM changes)
SELECT {PROJECT_KEY_SQL}, appl_id, version_no, award_amount, min(source_date) AS valid_from,
       lead(min(source_date)) OVER w AS valid_to, count(*) AS extract_count,
       award_amount - lag(award_amount) OVER w AS amount_change
FROM numbered GROUP BY {PROJECT_KEY_SQL}, appl_id, version_no, award_amount
WINDOW w AS (PARTITION BY {PROJECT_KEY_SQL}, appl_id ORDER BY version_no)
"""
