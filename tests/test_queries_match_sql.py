"""Every query with an exact result against the same result stated in DuckDB SQL."""

import pytest

from grantlake.analytics import plain_sql as analytics_sql
from grantlake.analytics import queries as analytics
from grantlake.bronze import plain_sql as bronze_sql
from grantlake.bronze import queries as bronze
from grantlake.control import plain_sql as control_sql
from grantlake.control import queries as control
from grantlake.gold import plain_sql as gold_sql
from grantlake.gold import queries as gold
from grantlake.landing import plain_sql as landing_sql
from grantlake.landing import queries as landing
from grantlake.plans import plain_sql as plans_sql
from grantlake.plans import queries as plans
from grantlake.quality import plain_sql as quality_sql
from grantlake.quality import queries as quality
from grantlake.session import run_concurrently
from grantlake.silver import plain_sql as silver_sql
from grantlake.silver import queries as silver
from grantlake.streaming import plain_sql as streaming_sql
from grantlake.streaming import queries as streaming
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, write_tables

PLAIN_SQL = {
    plans.weekly_refresh: plans_sql.REFRESHED_TABLE_SIZES,
    plans.backfill_fiscal_years: plans_sql.BACKFILL_COUNTS,
    plans.refresh_new_deliveries: plans_sql.THREE_RUN_COUNTS,
    plans.publish_lake_catalog: plans_sql.PUBLISHED_COLUMNS,
    landing.land_api_pages: landing_sql.LANDED_RECORDS,
    landing.ingest_run_summary: landing_sql.RUN_OUTCOMES,
    landing.plan_api_pages: landing_sql.PLANNED_PAGES,
    landing.extraction_completeness: landing_sql.EXTRACT_COMPLETENESS,
    landing.landing_file_inventory: landing_sql.FILE_INVENTORY,
    landing.landing_quarantine: landing_sql.QUARANTINED_LINES,
    landing.landing_lineage_fields: landing_sql.LINEAGE_FIELDS,
    bronze.bronze_load: bronze_sql.LOADED_RECENT_YEARS,
    bronze.bronze_latest_versions: bronze_sql.LATEST_VERSIONS,
    bronze.bronze_time_travel: bronze_sql.BRONZE_BEFORE_DECEMBER,
    bronze.award_change_history: bronze_sql.AMOUNT_PERIODS,
    silver.silver_load: silver_sql.LOAD_COUNTS,
    silver.merge_projects: silver_sql.PROJECTS,
    silver.load_organizations: silver_sql.ORGANIZATIONS,
    silver.merge_project_orgs: silver_sql.PROJECT_ORGS,
    silver.merge_principal_investigators: silver_sql.PRINCIPAL_INVESTIGATORS,
    silver.load_program_officers: silver_sql.PROGRAM_OFFICERS,
    silver.merge_publications: silver_sql.PUBLICATIONS,
    silver.merge_clinical_trials: silver_sql.CLINICAL_TRIALS,
    silver.merge_agencies_admin: silver_sql.AGENCIES_ADMIN,
    silver.load_agencies_funding: silver_sql.AGENCIES_FUNDING,
    silver.load_spending_categories: silver_sql.SPENDING_CATEGORIES,
    silver.merge_terms: silver_sql.TERMS,
    silver.load_study_sections: silver_sql.STUDY_SECTIONS,
    silver.sync_publications_with_deletes: silver_sql.SYNCED_PUBLICATIONS,
    silver.project_field_changes: silver_sql.OVERWRITTEN_PROJECT_FIELDS,
    silver.terms_from_both_forms: silver_sql.TERMS_IN_EITHER_FORM,
    silver.normalize_record_dates: silver_sql.DATE_TEXT_FORMATS,
    silver.subproject_rollup: silver_sql.SUBPROJECT_COSTS,
    control.update_control_flags: control_sql.SILVER_FLAG_ENTRIES,
    control.latest_id_watermarks: control_sql.MONTHLY_WATERMARKS,
    control.record_id_watermark: control_sql.DAILY_GRANT_WATERMARKS,
    gold.gold_star_build: gold_sql.STAR_TABLE_SIZES,
    gold.assign_grant_ids: gold_sql.ID_REGISTRY,
    gold.dim_grants: gold_sql.GRANT_DIMENSION,
    gold.dim_organizations: gold_sql.ORGANIZATION_DIMENSION,
    gold.dim_personnel: gold_sql.PERSONNEL_DIMENSION,
    gold.dim_study_sections: gold_sql.STUDY_SECTION_DIMENSION,
    gold.dim_agencies: gold_sql.AGENCY_DIMENSION,
    gold.fact_funding: gold_sql.FUNDING_FACT,
    gold.grant_bridges: gold_sql.BRIDGE_LINKS,
    gold.star_organization_grants: gold_sql.GRANTS_OF_ONE_ORGANIZATION,
    gold.star_investigator_publications: gold_sql.PUBLICATIONS_PER_NAME,
    gold.gold_multi_source_grants: gold_sql.GRANTS_OF_ALL_FUNDERS,
    gold.match_funder_organizations: gold_sql.RECIPIENT_LINKS,
    gold.cross_funder_overlaps: gold_sql.OVERLAPPING_GRANTS,
    analytics.projects_per_fiscal_year: analytics_sql.PROJECT_COUNTS,
    analytics.projects_of_year: analytics_sql.PROJECTS_OF_2024,
    analytics.projects_with_organizations: analytics_sql.PROJECTS_WITH_ORGANIZATIONS,
    analytics.top_funded_organizations: analytics_sql.TOP_ORGANIZATIONS,
    analytics.top_organizations_by_latest_project: (
        analytics_sql.TOP_ORGANIZATIONS_BY_LATEST_PROJECT
    ),
    analytics.institute_funding: analytics_sql.INSTITUTE_TOTALS,
    analytics.top_clinical_trial_projects: analytics_sql.TOP_TRIAL_AWARDS,
    analytics.top_research_terms: analytics_sql.TOP_TERMS,
    analytics.top_investigators_by_publications: analytics_sql.TOP_INVESTIGATORS,
    analytics.grant_funding_history: analytics_sql.GRANT_HISTORY,
    analytics.institute_funding_trend: analytics_sql.INSTITUTE_TREND,
    analytics.publication_funding: analytics_sql.FUNDING_PER_PUBLICATION,
    analytics.spending_category_funding: analytics_sql.CATEGORY_FUNDING,
    analytics.institute_cofunding: analytics_sql.COFUNDING,
    analytics.program_officer_portfolios: analytics_sql.OFFICER_PORTFOLIOS,
    analytics.related_terms: analytics_sql.CO_OCCURRING_TERMS,
    analytics.project_documents: analytics_sql.NESTED_PROJECTS,
    analytics.resolve_organizations: analytics_sql.INSTITUTIONS,
    analytics.investigator_networks: analytics_sql.COLLABORATION_NETWORKS,
    analytics.investigator_influence: analytics_sql.INVESTIGATOR_PAGE_RANK,
    quality.json_field_types: quality_sql.FIELD_TYPES,
    quality.json_field_coverage: quality_sql.FIELD_COVERAGE,
    quality.json_path_inventory: quality_sql.PATH_INVENTORY,
    quality.bronze_key_quality: quality_sql.KEY_QUALITY,
    quality.cast_failure_audit: quality_sql.CAST_FAILURES,
    quality.bronze_silver_reconciliation: quality_sql.PROJECTS_OUT_OF_STEP,
    quality.silver_integrity_check: quality_sql.CHILD_TABLE_INTEGRITY,
    quality.project_consistency_audit: quality_sql.CONTRADICTIONS,
    streaming.stream_bronze_load: streaming_sql.STREAMED_BRONZE,
    streaming.stream_silver_load: streaming_sql.SILVER_ROWS_PER_DATE,
    streaming.stream_landing_arrivals: streaming_sql.DAILY_ARRIVALS,
    streaming.stream_institute_funding: streaming_sql.CURRENT_INSTITUTE_TOTALS,
}


@pytest.fixture(scope="module")
def data_dirs(data_root, tmp_path_factory):
    tables = generate_edge_case_tables()
    return [
        str(data_root / "sf0.01"),
        write_tables(tmp_path_factory.mktemp("awkward"), **tables),
        write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(tables, ())),
    ]


@pytest.mark.parametrize("query", PLAIN_SQL, ids=lambda query: query.__name__)
def test_on_sample_awkward_and_empty_tables(spark, data_dirs, query):
    def compare(data_dir):
        assert_matches_sql(query(spark, data_dir), data_dir, PLAIN_SQL[query])

    run_concurrently(spark, compare, data_dirs)
