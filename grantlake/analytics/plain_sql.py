"""DuckDB reference queries that give the tests expected results for the exact reports."""

from grantlake.silver.plain_sql import distinct_rows
from grantlake.sources.plain_sql import (
    HAS_PROJECT_KEY,
    LATEST_PROJECTS,
    PROJECT_KEY_SQL,
    json_integer,
    qualify_latest,
    json_list,
    json_text,
)


def _rank_sql(order_by: str) -> str:
    nulls_last = ", ".join(
        f"{sort_expr} NULLS LAST" for sort_expr in order_by.split(", ")
    )
    return f"row_number() OVER (ORDER BY {nulls_last})::INT AS rank_no"


def _distinct_values_sql(path: str, value_expr: str) -> str:
    return f"list_distinct([{value_expr} FOR item IN {json_list('record', path)}])"


def _connected_components_sql(edges: str) -> str:
    """Label each node with its smallest reachable node. ``edges`` must include self-loops."""
    return f"""(
        WITH RECURSIVE reached(node, other) AS (
            SELECT a, a FROM {edges}
            UNION SELECT b, other FROM reached JOIN {edges} ON node = a WHERE other < b)
        SELECT node, min(other) AS component FROM reached GROUP BY node)"""


PROJECT_COUNTS = f"""
SELECT fiscal_year, count(*) AS project_count, {_rank_sql("fiscal_year DESC")}
FROM silver_projects GROUP BY fiscal_year
"""

PROJECTS_OF_2024 = """
SELECT * REPLACE (make_timestamp(epoch_us(ingestion_datetime)) AS ingestion_datetime)
FROM silver_projects WHERE fiscal_year = 2024
"""

PROJECTS_WITH_ORGANIZATIONS = f"""
SELECT p.*, org_key, org_name, org_city, org_state
FROM ({PROJECTS_OF_2024}) p JOIN silver_project_orgs USING ({PROJECT_KEY_SQL})
"""


def _top_organizations_sql(org_table: str) -> str:
    return f"""
        SELECT {_rank_sql("sum(award_amount) DESC, org_name, org_state, org_city")},
               org_name, org_state, org_city, count(DISTINCT project_num) AS project_count,
               sum(award_amount)::BIGINT AS total_funding, avg(award_amount) AS avg_award
        FROM silver_projects JOIN {org_table} USING ({PROJECT_KEY_SQL}) WHERE fiscal_year = 2024
        GROUP BY org_name, org_state, org_city QUALIFY rank_no <= 20"""


TOP_ORGANIZATIONS = _top_organizations_sql("silver_project_orgs")
TOP_ORGANIZATIONS_BY_LATEST_PROJECT = _top_organizations_sql(
    distinct_rows("organizations")
)

INSTITUTE_TOTALS = f"""
SELECT ic_abbreviation, ic_name, count(DISTINCT project_num) AS project_count,
       sum(award_amount)::BIGINT AS total_awards, avg(award_amount) AS avg_award,
       {_rank_sql("sum(award_amount) DESC, ic_abbreviation, ic_name")}
FROM silver_projects JOIN silver_agencies_admin USING ({PROJECT_KEY_SQL}) WHERE fiscal_year = 2024
GROUP BY ic_abbreviation, ic_name
"""

TOP_TRIAL_AWARDS = f"""
SELECT {_rank_sql("award_amount DESC, project_num, nct_id")},
       project_title, project_num, nct_id, award_amount
FROM silver_projects JOIN silver_clinical_trials USING ({PROJECT_KEY_SQL}) WHERE fiscal_year = 2024
QUALIFY rank_no <= 100
"""

TOP_TERMS = f"""
SELECT {_rank_sql("count(DISTINCT project_num) DESC, term_text")}, term_text,
       count(DISTINCT project_num) AS project_count, sum(award_amount)::BIGINT AS total_funding
FROM silver_projects JOIN silver_terms USING ({PROJECT_KEY_SQL}) WHERE fiscal_year = 2024
GROUP BY term_text QUALIFY rank_no <= 100
"""

TOP_INVESTIGATORS = f"""
WITH joined AS (
    SELECT *, row_number() OVER (PARTITION BY full_name, is_contact_pi, project_num) AS copy_no
    FROM silver_principal_investigators JOIN silver_projects USING ({PROJECT_KEY_SQL})
    LEFT JOIN silver_publications USING ({PROJECT_KEY_SQL}) WHERE fiscal_year = 2024),
people AS (
    SELECT full_name, is_contact_pi, count(DISTINCT project_num) AS project_count,
           count(DISTINCT pmid) AS publication_count,
           sum(award_amount) FILTER (copy_no = 1)::BIGINT AS total_funding,
           sum(award_amount)::BIGINT AS joined_funding
    FROM joined GROUP BY ALL)
SELECT {_rank_sql("publication_count DESC, full_name, is_contact_pi")}, *
FROM people WHERE publication_count > 0 QUALIFY rank_no <= 50
"""

GRANT_HISTORY = """
WITH years AS (
    SELECT core_project_num, fiscal_year, count(*) AS project_count,
           coalesce(sum(award_amount), 0)::BIGINT AS year_funding
    FROM silver_projects WHERE core_project_num IS NOT NULL AND fiscal_year IS NOT NULL
    GROUP BY ALL)
SELECT *, sum(year_funding) OVER w::BIGINT AS cumulative_funding,
       lag(fiscal_year) OVER w AS previous_year,
       year_funding - lag(year_funding) OVER w AS funding_change,
       count(*) OVER (PARTITION BY core_project_num) AS years_funded
FROM years WINDOW w AS (PARTITION BY core_project_num ORDER BY fiscal_year)
"""

INSTITUTE_TREND = f"""
WITH totals AS (
    SELECT ic_code, fiscal_year, count(*) AS project_count,
           coalesce(sum(award_amount), 0)::BIGINT AS total_funding
    FROM silver_projects JOIN silver_agencies_admin USING ({PROJECT_KEY_SQL}) GROUP BY ALL)
SELECT t.*,
       t.total_funding / nullif(sum(t.total_funding) OVER (PARTITION BY t.fiscal_year), 0)
           AS year_share,
       t.total_funding / nullif(earlier.total_funding, 0) AS growth_ratio,
       rank() OVER (PARTITION BY t.fiscal_year ORDER BY t.total_funding DESC)::INT AS year_rank
FROM totals t
LEFT JOIN totals earlier ON earlier.ic_code = t.ic_code AND earlier.fiscal_year = t.fiscal_year - 1
"""

FUNDING_PER_PUBLICATION = f"""
SELECT pmid, count(*) AS project_count, count(DISTINCT core_project_num) AS grant_count,
       count(DISTINCT ic_code) AS institute_count, min(fiscal_year) AS first_fiscal_year,
       max(fiscal_year) AS last_fiscal_year,
       sum(coalesce(award_amount, 0) / listed) AS attributed_funding
FROM (SELECT *, count(*) OVER (PARTITION BY {PROJECT_KEY_SQL}) AS listed FROM silver_publications)
JOIN silver_projects USING ({PROJECT_KEY_SQL}) LEFT JOIN silver_agencies_admin USING ({PROJECT_KEY_SQL})
GROUP BY pmid
"""

_AWARDS = f"""(
    SELECT fiscal_year, record, coalesce({json_integer("record", "award_amount")}, 0) AS award
    FROM {LATEST_PROJECTS})"""

CATEGORY_FUNDING = f"""
WITH named AS (
    SELECT *, {_distinct_values_sql("spending_categories", json_text("item", "name"))} AS found,
           IF(len(found) = 0, [NULL], found) AS categories
    FROM {_AWARDS})
SELECT fiscal_year, category_name, count(*) AS project_count, sum(award)::BIGINT AS total_funding,
       sum(award / len(categories)) AS apportioned_funding
FROM (SELECT *, unnest(categories) AS category_name FROM named) GROUP BY ALL
"""

COFUNDING = f"""
WITH administered AS (
    SELECT *, {json_text("record", "agency_ic_admin.code")} AS admin_ic_code,
           count(*) OVER (PARTITION BY fiscal_year, admin_ic_code) AS all_records,
           {_distinct_values_sql("agency_ic_fundings", json_text("item", "code"))} AS funders
    FROM {_AWARDS})
SELECT fiscal_year, admin_ic_code, funding_ic_code, count(*) AS project_count,
       sum(award)::BIGINT AS total_awards, count(*) / max(all_records) AS admin_share
FROM (SELECT *, unnest(funders) AS funding_ic_code FROM administered)
WHERE funding_ic_code != admin_ic_code GROUP BY ALL
"""

OFFICER_PORTFOLIOS = f"""
WITH handled AS (
    SELECT *, unnest({_distinct_values_sql("program_officers", json_text("item", "full_name"))}) AS full_name,
           {_distinct_values_sql("principal_investigators", json_integer("item", "profile_id"))} AS team
    FROM {_AWARDS})
SELECT fiscal_year, full_name, count(*) AS project_count, sum(award)::BIGINT AS total_funding,
       list_unique(flatten(list(team)))::BIGINT AS investigator_count,
       count(DISTINCT {json_text("record", "full_study_section.srg_code")}) AS study_section_count
FROM handled GROUP BY ALL
"""

CO_OCCURRING_TERMS = f"""
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY term_text) AS n FROM silver_terms WHERE {HAS_PROJECT_KEY})
SELECT a.term_text, b.term_text AS related_term,
       row_number() OVER (PARTITION BY a.term_text ORDER BY count(*) DESC, b.term_text)::INT
           AS rank_no,
       count(*) AS shared_projects,
       count(*) * (SELECT count(DISTINCT ({PROJECT_KEY_SQL})) FROM uses) / (a.n * b.n) AS lift
FROM uses a JOIN uses b USING ({PROJECT_KEY_SQL}) WHERE a.term_text != b.term_text
GROUP BY a.term_text, b.term_text, a.n, b.n HAVING count(*) >= 2 QUALIFY rank_no <= 10
"""


def _child_list_sql(table: str, value_expr: str) -> str:
    return f"""coalesce((
        SELECT list({value_expr} ORDER BY {value_expr}) FROM {table} c
        WHERE c.project_num = p.project_num AND c.fiscal_year = p.fiscal_year), [])"""


_INVESTIGATOR_STRUCT = "struct_pack(profile_id, full_name, is_contact_pi)"

NESTED_PROJECTS = f"""
WITH hosts AS (FROM silver_project_orgs {qualify_latest(PROJECT_KEY_SQL, "source_date, org_key")})
SELECT {PROJECT_KEY_SQL}, project_title, award_amount, org_name, ic_code,
       {_child_list_sql("silver_principal_investigators", _INVESTIGATOR_STRUCT)} AS investigators,
       {_child_list_sql("silver_publications", "pmid")} AS pmids,
       {_child_list_sql("silver_clinical_trials", "nct_id")} AS nct_ids,
       {_child_list_sql("silver_terms", "term_text")} AS terms
FROM silver_projects p LEFT JOIN hosts USING ({PROJECT_KEY_SQL})
LEFT JOIN silver_agencies_admin USING ({PROJECT_KEY_SQL}) WHERE {HAS_PROJECT_KEY}
"""

INSTITUTIONS = f"""
WITH claims AS (
    SELECT DISTINCT org_key, registry, identifier
    FROM (UNPIVOT (SELECT *, org_key AS itself FROM silver_project_orgs)
          ON org_duns, org_uei, org_ipf_code, itself INTO NAME registry VALUE identifier)
    WHERE identifier != ''),
links AS (
    SELECT DISTINCT x.org_key AS a, y.org_key AS b
    FROM claims x JOIN claims y USING (registry, identifier)),
placed AS (SELECT node AS org_key, component AS institution_key FROM {_connected_components_sql("links")}),
totals AS (
    SELECT institution_key, count(DISTINCT org_key) AS key_count,
           count(DISTINCT ({PROJECT_KEY_SQL})) FILTER ({HAS_PROJECT_KEY}) AS project_count
    FROM silver_project_orgs JOIN placed USING (org_key) GROUP BY ALL)
SELECT * FROM placed JOIN totals USING (institution_key)
"""

_CO_INVESTIGATOR_PAIRS = f"""(
    SELECT DISTINCT x.profile_id AS a, y.profile_id AS b
    FROM silver_principal_investigators x
    JOIN silver_principal_investigators y USING ({PROJECT_KEY_SQL}))"""

COLLABORATION_NETWORKS = f"""
WITH links AS MATERIALIZED {_CO_INVESTIGATOR_PAIRS}
SELECT node AS profile_id, component AS network_id,
       count(*) OVER (PARTITION BY component) AS network_size,
       (SELECT count(*) FROM links WHERE a = node AND b != node) AS collaborator_count
FROM {_connected_components_sql("links")}
"""

INVESTIGATOR_PAGE_RANK = f"""
WITH RECURSIVE links AS MATERIALIZED (FROM {_CO_INVESTIGATOR_PAIRS} WHERE a != b),
people AS MATERIALIZED (SELECT a, count(*) AS degree, count(*) OVER () AS n FROM links GROUP BY a),
scores(step, a, score) AS (
    SELECT 0, a, 1 / n FROM people
    UNION ALL
    SELECT step + 1, b, 0.15::DOUBLE / n + 0.85 * sum(score / degree)
    FROM scores JOIN people USING (a) JOIN links USING (a) WHERE step < 20 GROUP BY step, b, n)
SELECT a AS profile_id, degree AS collaborator_count, score AS influence
FROM scores JOIN people USING (a) WHERE step = 20
"""
