"""DuckDB reference SQL that computes the expected results of the gold queries for tests."""

from grantlake.silver.plain_sql import select_entity_rows, distinct_rows
from grantlake.sources.plain_sql import HAS_PROJECT_KEY, PROJECT_KEY_SQL, qualify_latest

ID_REGISTRY = f"""
WITH added AS (
    SELECT {PROJECT_KEY_SQL}, row_number() OVER (ORDER BY {PROJECT_KEY_SQL}) + (
        SELECT coalesce(max(id_number), 0) FROM grant_ids WHERE id_number < 100000000000) AS number
    FROM silver_projects ANTI JOIN grant_ids USING ({PROJECT_KEY_SQL}) WHERE {HAS_PROJECT_KEY})
SELECT {PROJECT_KEY_SQL}, id_number, grant_id, false AS is_new FROM grant_ids
UNION ALL SELECT *, printf('RID-GR-%013d-1.0-1735437600', number), true FROM added
"""

_GRANTS = f"""(
    FROM silver_projects JOIN ({ID_REGISTRY}) USING ({PROJECT_KEY_SQL})
    {qualify_latest(PROJECT_KEY_SQL, "-id_number")})"""

GRANT_DIMENSION = f"""
SELECT {PROJECT_KEY_SQL}, grant_id, id_number, appl_id, subproject_id, project_serial_num,
       core_project_num, activity_code, project_title, project_start_date, project_end_date,
       abstract_text, phr_text, project_detail_url, contact_pi_name, publication_count
FROM {_GRANTS}
"""

ORGANIZATION_DIMENSION = f"""
SELECT * EXCLUDE ({PROJECT_KEY_SQL}, ingestion_datetime),
       count(*) OVER (PARTITION BY org_key) AS project_count
FROM silver_project_orgs {qualify_latest("org_key", f"source_date, {PROJECT_KEY_SQL}")}
"""

PERSONNEL_DIMENSION = f"""
SELECT {PROJECT_KEY_SQL}, 'PI' AS role_type, profile_id, full_name, first_name, middle_name, last_name,
       is_contact_pi
FROM silver_principal_investigators WHERE {HAS_PROJECT_KEY}
UNION ALL
SELECT {PROJECT_KEY_SQL}, 'PO', NULL, full_name, first_name, middle_name, last_name, NULL
FROM {distinct_rows("program_officers")} WHERE {HAS_PROJECT_KEY}
"""

_STUDY_SECTION_COLUMNS = (
    "srg_flex, sra_designator_code, sra_flex_code, group_code, study_section_name"
)

STUDY_SECTION_DIMENSION = f"""
SELECT srg_code, {_STUDY_SECTION_COLUMNS}, source_date, count(*) OVER (PARTITION BY srg_code) AS record_count
FROM {select_entity_rows("study_sections")} {qualify_latest("srg_code", f"source_date, {_STUDY_SECTION_COLUMNS}")}
"""

AGENCY_DIMENSION = f"""
SELECT ic_code, ic_abbreviation, ic_name, source_date,
       bool_or(is_admin) OVER (PARTITION BY ic_code) AS administers,
       bool_or(NOT is_admin) OVER (PARTITION BY ic_code) AS funds
FROM (SELECT *, true AS is_admin FROM silver_agencies_admin
      UNION ALL BY NAME SELECT *, false AS is_admin FROM {select_entity_rows("agencies_funding")})
{qualify_latest("ic_code", "source_date, ic_abbreviation, ic_name")}
"""

FUNDING_FACT = f"""
WITH hosts AS (FROM silver_project_orgs {qualify_latest(PROJECT_KEY_SQL, "source_date, org_key")})
SELECT {PROJECT_KEY_SQL}, printf('FUND-%013d', id_number) AS funding_key, grant_id, org_key,
       ic_code AS admin_ic_key, award_amount, direct_cost_amt, indirect_cost_amt, total_cost,
       total_cost_sub_project, budget_start_date, budget_end_date, award_notice_date, award_type,
       funding_mechanism, arra_funded, cfda_code
FROM {_GRANTS} LEFT JOIN hosts USING ({PROJECT_KEY_SQL}) LEFT JOIN silver_agencies_admin USING ({PROJECT_KEY_SQL})
"""

BRIDGE_LINKS = f"""
SELECT * FROM (
    SELECT 'publications' AS bridge, {PROJECT_KEY_SQL}, pmid::VARCHAR AS linked_key FROM silver_publications
    UNION SELECT 'clinical_trials', {PROJECT_KEY_SQL}, nct_id FROM silver_clinical_trials
    UNION SELECT 'terms', {PROJECT_KEY_SQL}, term_text FROM silver_terms
    UNION SELECT 'spending_categories', {PROJECT_KEY_SQL}, category_name
          FROM {select_entity_rows("spending_categories")})
WHERE {HAS_PROJECT_KEY}
"""

_PROJECT_KEYED_TABLES = {
    "dim_grants": GRANT_DIMENSION,
    "fact_funding": FUNDING_FACT,
    "dim_personnel": PERSONNEL_DIMENSION,
    **{
        f"bridge_{name}": f"FROM links WHERE bridge = '{name}'"
        for name in ("publications", "clinical_trials", "spending_categories", "terms")
    },
}
_CODE_KEYED_TABLES = {
    "dim_organizations": ORGANIZATION_DIMENSION,
    "dim_study_sections": STUDY_SECTION_DIMENSION,
    "dim_agencies": AGENCY_DIMENSION,
}

STAR_TABLE_SIZES = f"WITH links AS MATERIALIZED ({BRIDGE_LINKS}) " + " UNION ALL ".join(
    [
        f"""SELECT '{name}' AS table_name, count(*) AS row_count,
                   count(*) - count(p.ingestion_datetime) AS orphan_count
            FROM ({query}) LEFT JOIN silver_projects p USING ({PROJECT_KEY_SQL})"""
        for name, query in _PROJECT_KEYED_TABLES.items()
    ]
    + [
        f"SELECT '{name}', count(*), 0 FROM ({query})"
        for name, query in _CODE_KEYED_TABLES.items()
    ]
)

GRANTS_OF_ONE_ORGANIZATION = f"""
SELECT f.project_num, f.fiscal_year, grant_id, org_key, core_project_num, activity_code,
       project_title, contact_pi_name, project_start_date, project_end_date, award_amount,
       direct_cost_amt, indirect_cost_amt, total_cost, budget_start_date, budget_end_date,
       award_type, funding_mechanism
FROM ({FUNDING_FACT}) f JOIN ({GRANT_DIMENSION}) USING (grant_id)
JOIN ({ORGANIZATION_DIMENSION}) USING (org_key)
WHERE org_name = 'UNIVERSITY OF VELMORRAN' AND f.fiscal_year = 2024
"""

PUBLICATIONS_PER_NAME = f"""
WITH awards AS (
    SELECT full_name, project_num, p.fiscal_year, award_amount
    FROM (FROM silver_principal_investigators WHERE {HAS_PROJECT_KEY})
    JOIN (FROM silver_projects WHERE {HAS_PROJECT_KEY}) p USING (project_num)),
fair AS (
    SELECT full_name, sum(award_amount)::BIGINT AS total_funding
    FROM (SELECT DISTINCT * FROM awards) GROUP BY ALL),
joined AS (
    SELECT full_name, count(DISTINCT pmid) AS publication_count,
           sum(award_amount)::BIGINT AS joined_funding
    FROM awards LEFT JOIN (FROM silver_publications WHERE {HAS_PROJECT_KEY}) USING (project_num)
    GROUP BY ALL)
SELECT f.full_name, publication_count, total_funding, joined_funding,
       row_number() OVER (ORDER BY total_funding DESC NULLS LAST, f.full_name NULLS LAST) AS rank_no
FROM fair f JOIN joined j ON f.full_name IS NOT DISTINCT FROM j.full_name
"""

_CURRENT_AWARDS = f"""(
    FROM funder_awards WHERE funder != 'HOME' AND {HAS_PROJECT_KEY}
    {qualify_latest(f"funder, {PROJECT_KEY_SQL}", "source_date, record_id")})"""

GRANTS_OF_ALL_FUNDERS = f"""
WITH grants AS (
    SELECT funder, {PROJECT_KEY_SQL}, project_title, project_start_date, project_end_date, award_amount,
           md5(org_name || concat('_', org_city, '_', org_state)) AS org_key
    FROM {_CURRENT_AWARDS}
    UNION ALL
    SELECT NULL, {PROJECT_KEY_SQL}, project_title, project_start_date, project_end_date, award_amount,
           org_key
    FROM silver_projects LEFT JOIN silver_project_orgs o USING ({PROJECT_KEY_SQL})
    WHERE {HAS_PROJECT_KEY} {qualify_latest(PROJECT_KEY_SQL, "o.source_date, org_key")}),
first_ids AS (
    FROM grant_ids QUALIFY row_number() OVER (PARTITION BY {PROJECT_KEY_SQL} ORDER BY id_number) = 1),
numbered AS (
    SELECT g.*, r.grant_id AS known_id,
           coalesce(r.id_number,
                    (SELECT coalesce(max(id_number), 0) FROM grant_ids
                     WHERE id_number < 100000000000)
                    + row_number() OVER (
                        PARTITION BY r.id_number IS NULL
                        ORDER BY g.funder NULLS FIRST, g.project_num, g.fiscal_year)) AS id_number
    FROM grants g LEFT JOIN first_ids r
        ON g.funder IS NULL AND g.project_num = r.project_num AND g.fiscal_year = r.fiscal_year)
SELECT coalesce(known_id, printf('RID-GR-%013d-1.0-1735437600', id_number)) AS grant_id,
       id_number, coalesce(funder, 'HOME') AS funder, {PROJECT_KEY_SQL}, project_title,
       project_start_date, project_end_date, printf('FUND-%013d', id_number) AS funding_key,
       org_key, award_amount
FROM numbered
"""

_NORMALIZED_ORG_COLUMNS = ", ".join(
    f"upper(regexp_replace(coalesce(org_{field}, ''), '[^A-Za-z0-9]', '', 'g')) AS {field}"
    for field in ("name", "city", "state")
)

RECIPIENT_LINKS = f"""
WITH spellings AS (
    SELECT org_name, org_city, org_state, list_sort(list(DISTINCT funder)) AS funders, {_NORMALIZED_ORG_COLUMNS}
    FROM funder_awards WHERE org_name IS NOT NULL GROUP BY ALL),
known AS (SELECT DISTINCT org_key, {_NORMALIZED_ORG_COLUMNS} FROM silver_project_orgs)
SELECT org_name, org_city, org_state, funders,
       first(org_key ORDER BY levenshtein(s.name, k.name), s.city != k.city, org_key)
           AS matched_org_key,
       min(levenshtein(s.name, k.name)) AS edit_count,
       count(DISTINCT org_key) AS candidate_count
FROM spellings s LEFT JOIN known k
    ON s.state = k.state AND s.name != '' AND k.name != '' AND levenshtein(s.name, k.name) <= 2
GROUP BY org_name, org_city, org_state, funders
"""

OVERLAPPING_GRANTS = f"""
WITH grants AS (
    SELECT funder, {PROJECT_KEY_SQL}, award_amount, list_distinct(
        [lower(word) FOR word IN regexp_extract_all(project_title, '[A-Za-z0-9]+')]) AS words
    FROM (FROM {_CURRENT_AWARDS}
          UNION ALL BY NAME SELECT 'HOME' AS funder, * FROM silver_projects WHERE {HAS_PROJECT_KEY})
    WHERE len(words) >= 3)
SELECT fiscal_year, a.funder AS funder_a, a.project_num AS project_num_a,
       b.funder AS funder_b, b.project_num AS project_num_b,
       len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity,
       a.award_amount AS award_amount_a, b.award_amount AS award_amount_b
FROM grants a JOIN grants b USING (fiscal_year)
WHERE a.funder < b.funder AND similarity >= 0.7
"""
