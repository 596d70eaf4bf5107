"""DuckDB reference SQL for the silver queries, used to compute expected results in tests."""

from __future__ import annotations

from typing import NamedTuple

from grantlake.sources.plain_sql import (
    LATEST_PROJECTS,
    LATEST_RECORDS,
    PROJECT_KEY_SQL,
    json_boolean,
    json_integer,
    json_object,
    qualify_latest,
    lenient_date,
    json_list,
    merged,
    json_text,
    json_text_columns,
)


class _SqlTableSpec(NamedTuple):
    item: str
    columns: str
    keys: str
    required: str


def _table_from_object(
    name: str, columns: str, required: str, keys: str = PROJECT_KEY_SQL
) -> _SqlTableSpec:
    return _SqlTableSpec(f"json_extract(record, '$.{name}')", columns, keys, required)


def _table_from_list(name: str, columns: str, key: str) -> _SqlTableSpec:
    return _SqlTableSpec(
        f"unnest({json_list('record', name)})",
        columns,
        f"{PROJECT_KEY_SQL}, {key}",
        key,
    )


def _select_integers(names: str, data_type: str = "BIGINT") -> str:
    return ", ".join(
        f"{json_integer('item', name, data_type)} AS {name}" for name in names.split()
    )


_PROJECT_COLUMNS = f"""
    {_select_integers("appl_id")},
    {json_text_columns("item", "subproject_id project_serial_num core_project_num activity_code")},
    {json_text_columns("item", "project_title")},
    {lenient_date(json_text("item", "project_start_date"))} AS project_start_date,
    {lenient_date(json_text("item", "project_end_date"))} AS project_end_date,
    {lenient_date(json_text("item", "budget_start"))} AS budget_start_date,
    {lenient_date(json_text("item", "budget_end"))} AS budget_end_date,
    {lenient_date(json_text("item", "award_notice_date"))} AS award_notice_date,
    {json_text_columns("item", "award_type")},
    {_select_integers("award_amount direct_cost_amt indirect_cost_amt total_cost total_cost_sub_project")},
    {json_text_columns("item", "abstract_text phr_text project_detail_url contact_pi_name")},
    {_select_integers("publication_count", "INT")},
    {json_text_columns("item", "arra_funded funding_mechanism cfda_code")}"""
_ORGANIZATION_COLUMNS = f"""
    {json_text_columns("item", "org_name org_city org_state org_state_name org_country org_zipcode")},
    {json_text_columns("item", "org_fips dept_type org_duns org_uei org_ipf_code")},
    md5(concat(org_name, '_', org_city, '_', org_state)) AS org_key"""
_NAME_COLUMNS = json_text_columns("item", "first_name middle_name last_name full_name")
_INVESTIGATOR_COLUMNS = f"""
    {_select_integers("profile_id")}, {_NAME_COLUMNS},
    {json_boolean("item", "is_contact_pi")} AS is_contact_pi"""
_INSTITUTE_COLUMNS = ", ".join(
    f"{json_text('item', name)} AS ic_{name}"
    for name in ("code", "abbreviation", "name")
)
_PANEL_COLUMNS = f"""
    {json_text_columns("item", "srg_code srg_flex sra_designator_code sra_flex_code group_code")},
    {json_text("item", "name")} AS study_section_name"""
_ARTICLE_COLUMNS = f"{_select_integers('pmid')}, {json_text_columns('item', 'pmc_id')}"

_STANDARD_TABLES = {
    "projects": _SqlTableSpec("record", _PROJECT_COLUMNS, PROJECT_KEY_SQL, "true"),
    "organizations": _table_from_object(
        "organization", _ORGANIZATION_COLUMNS, "org_name", "org_key"
    ),
    "principal_investigators": _table_from_list(
        "principal_investigators", _INVESTIGATOR_COLUMNS, "profile_id"
    ),
    "program_officers": _table_from_list(
        "program_officers", _NAME_COLUMNS, "full_name"
    ),
    "publications": _table_from_list("publications", _ARTICLE_COLUMNS, "pmid"),
    "clinical_trials": _table_from_list(
        "clinical_trials", json_text_columns("item", "nct_id"), "nct_id"
    ),
    "agencies_admin": _table_from_object(
        "agency_ic_admin", _INSTITUTE_COLUMNS, "ic_code"
    ),
    "agencies_funding": _table_from_list(
        "agency_ic_fundings", _INSTITUTE_COLUMNS, "ic_code"
    ),
    "spending_categories": _table_from_list(
        "spending_categories",
        f"{json_text('item', 'name')} AS category_name",
        "category_name",
    ),
    "terms": _table_from_list(
        "terms", f"{json_text('item')} AS term_text", "term_text"
    ),
    "study_sections": _table_from_object(
        "full_study_section", _PANEL_COLUMNS, "srg_code"
    ),
}
_TABLES = {
    **_STANDARD_TABLES,
    "project_orgs": _STANDARD_TABLES["organizations"]._replace(
        keys=f"org_key, {PROJECT_KEY_SQL}"
    ),
}
_STORED_ENTITIES = (
    "projects project_orgs principal_investigators publications clinical_trials agencies_admin"
    " terms"
).split()


def select_entity_rows(name: str, records: str = LATEST_RECORDS) -> str:
    """Build SQL to extract an entity's rows from a relation with ``source_date`` and ``record``."""
    spec = _TABLES[name]
    return f"""(
        SELECT source_date, {json_text_columns("record", "project_num")},
               {json_integer("record", "fiscal_year", "INT")} AS fiscal_year, {spec.columns}
        FROM (SELECT source_date, record, {spec.item} AS item FROM {records})
        WHERE {spec.required} IS NOT NULL)"""


def distinct_rows(name: str, records: str = LATEST_RECORDS) -> str:
    """Build SQL for an entity's latest row per key, breaking ties on each column descending."""
    return f"""(
        SELECT DISTINCT ON ({_TABLES[name].keys}) * FROM {select_entity_rows(name, records)}
        ORDER BY ALL DESC NULLS LAST)"""


def merged_rows(name: str, records: str = LATEST_RECORDS) -> str:
    """Build SQL to merge ``distinct_rows`` into any existing table, with an ``action`` per row."""
    target_sql = "FROM batch WHERE false"
    if name in _STORED_ENTITIES:
        target_sql = f"SELECT * EXCLUDE (ingestion_datetime) FROM silver_{name}"
    return f"""(
        WITH batch AS MATERIALIZED {distinct_rows(name, records)}, held AS ({target_sql})
        {merged("held", "batch", _TABLES[name].keys)})"""


def union_standard_tables(build_query, records: str, columns: str) -> str:
    """Union ``columns`` from ``build_query`` for all standard tables, adding ``table_name``."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, {columns} FROM {build_query(name, records)}"
        for name in _STANDARD_TABLES
    )


def _select_merged_table(name: str, leading_columns: str = PROJECT_KEY_SQL) -> str:
    other_columns = f"* EXCLUDE ({leading_columns}, source_date, action)"
    return f"SELECT {leading_columns}, {other_columns}, source_date FROM {merged_rows(name)}"


PROJECTS = _select_merged_table("projects")
ORGANIZATIONS = _select_merged_table("organizations", "org_key")
PROJECT_ORGS = _select_merged_table("project_orgs", "org_key")
PRINCIPAL_INVESTIGATORS = _select_merged_table("principal_investigators")
PROGRAM_OFFICERS = _select_merged_table("program_officers")
PUBLICATIONS = _select_merged_table("publications")
CLINICAL_TRIALS = _select_merged_table("clinical_trials")
AGENCIES_ADMIN = _select_merged_table("agencies_admin")
AGENCIES_FUNDING = _select_merged_table("agencies_funding")
SPENDING_CATEGORIES = _select_merged_table("spending_categories")
TERMS = _select_merged_table("terms")
STUDY_SECTIONS = _select_merged_table("study_sections")

_CHANGE_COUNTS = """
    count(*) FILTER (action = 'inserted') AS inserted,
    count(*) FILTER (action = 'updated') AS updated, count(*) AS row_count"""

LOAD_COUNTS = f"""
WITH recent AS MATERIALIZED (FROM {LATEST_RECORDS} WHERE fiscal_year IN (2024, 2023))
{union_standard_tables(merged_rows, "recent", _CHANGE_COUNTS)}
"""


def _unpivot_project_fields(query: str) -> str:
    fields = f"COLUMNS(* EXCLUDE ({PROJECT_KEY_SQL}, source_date))"
    return f"""(
        FROM (SELECT {PROJECT_KEY_SQL}, source_date, {fields}::VARCHAR FROM ({query}))
        UNPIVOT INCLUDE NULLS (value FOR field_name IN ({fields})))"""


OVERWRITTEN_PROJECT_FIELDS = f"""
SELECT b.project_num, b.fiscal_year, b.field_name, a.value AS old_value, b.value AS new_value
FROM {_unpivot_project_fields("SELECT * EXCLUDE (ingestion_datetime) FROM silver_projects")} a
JOIN {_unpivot_project_fields(PROJECTS)} b
  ON a.project_num IS NOT DISTINCT FROM b.project_num
 AND a.fiscal_year IS NOT DISTINCT FROM b.fiscal_year AND a.field_name = b.field_name
WHERE a.value IS DISTINCT FROM b.value
"""

SYNCED_PUBLICATIONS = f"""
WITH known AS (
    SELECT {PROJECT_KEY_SQL}, max(source_date) AS stored_date, count(*) AS stored_rows
    FROM silver_publications GROUP BY ALL),
refreshed AS (
    SELECT r.* FROM {LATEST_PROJECTS} r LEFT JOIN known USING ({PROJECT_KEY_SQL})
    WHERE json_type(record, '$.publications') = 'ARRAY'
      AND (stored_rows IS NULL OR source_date > stored_date)),
listed AS (
    SELECT {PROJECT_KEY_SQL}, {_ARTICLE_COLUMNS}, source_date
    FROM (SELECT *, unnest({json_list("record", "publications")}) AS item FROM refreshed))
SELECT {PROJECT_KEY_SQL}, pmid, max(pmc_id) AS pmc_id, source_date
FROM listed WHERE pmid IS NOT NULL GROUP BY ALL
UNION ALL
SELECT {PROJECT_KEY_SQL}, pmid, pmc_id, source_date
FROM silver_publications ANTI JOIN refreshed USING ({PROJECT_KEY_SQL})
"""

TERMS_IN_EITHER_FORM = f"""
WITH found AS (
    SELECT {PROJECT_KEY_SQL}, {json_text("item")} AS term_text, 'list' AS source_form, source_date
    FROM (SELECT *, unnest({json_list("record", "terms")}) AS item FROM {LATEST_PROJECTS})
    UNION ALL
    SELECT {PROJECT_KEY_SQL}, unnest(IF(len(pieces) = 0, [whole], pieces)), 'text', source_date
    FROM (SELECT *, json_extract_string(record, '$.terms') AS whole,
                 regexp_extract_all(whole, '<([^<>]*)>', 1) AS pieces
          FROM {LATEST_PROJECTS} WHERE json_type(record, '$.terms') = 'VARCHAR'))
SELECT DISTINCT * FROM found WHERE term_text != ''
"""

DATE_TEXT_FORMATS = rf"""
WITH fields AS (
    UNPIVOT (SELECT {PROJECT_KEY_SQL}, {json_text_columns("record", "project_start_date project_end_date")},
                    {json_text_columns("record", "budget_start budget_end award_notice_date")}
             FROM {LATEST_PROJECTS})
    ON COLUMNS(* EXCLUDE ({PROJECT_KEY_SQL})) INTO NAME field_name VALUE raw_text),
checked AS (
    SELECT *, regexp_replace(raw_text, '\d', '9', 'g') AS pattern,
           try_cast(raw_text[:10] AS DATE) AS written_day,
           raw_text[12:13] < '24' AND raw_text[15:16] < '60' AND raw_text[18:19] < '60' AS real_time
    FROM fields)
SELECT {PROJECT_KEY_SQL}, field_name, raw_text,
       CASE WHEN written_day IS NULL OR year(written_day) < 1 OR NOT real_time THEN 'unparsed'
            WHEN pattern = '9999-99-99' THEN 'date'
            WHEN pattern = '9999-99-99T99:99:99' THEN 'seconds'
            WHEN pattern SIMILAR TO '9999-99-99T99:99:99\.9{{1,6}}' THEN 'fraction'
            ELSE 'unparsed' END AS matched_format,
       IF(matched_format = 'unparsed', NULL, written_day) AS parsed_date
FROM checked
"""

SUBPROJECT_COSTS = f"""
WITH applications AS (
    SELECT {PROJECT_KEY_SQL}, {_select_integers("appl_id total_cost total_cost_sub_project")},
           {json_text("item", "subproject_id")} IS NOT NULL AS is_sub
    FROM (SELECT *, {json_object("data_object")} AS item FROM bronze_projects)
    WHERE project_num IS NOT NULL AND appl_id IS NOT NULL
    {qualify_latest(f"{PROJECT_KEY_SQL}, appl_id", "source_date, data_object")})
SELECT {PROJECT_KEY_SQL}, count(*) AS application_count, count(*) FILTER (is_sub) AS subproject_count,
       sum(total_cost_sub_project) FILTER (is_sub)::BIGINT AS subproject_cost,
       sum(total_cost) FILTER (NOT is_sub)::BIGINT AS parent_cost
FROM applications GROUP BY ALL HAVING bool_or(is_sub)
"""
