"""Entry points for the gold jobs and star schema queries.

The input directory is read-only. Output tables and new IDs are written to a new lake seeded from it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from grantlake.analytics.funding import REPORT_YEAR
from grantlake.functions.keys import HAS_PROJECT_KEY, PROJECT_KEY
from grantlake.gold import build, funders, ids, matching, reports, star
from grantlake.gold.ids import DEFAULT_ISSUE_TIME
from grantlake.operators.joins import union_with_label
from grantlake.silver.entities import parse_latest
from grantlake.sources.catalog import BRONZE_TABLE
from grantlake.sources.inputs import read_silver, read_table
from grantlake.sources.lake import Lake


def gold_star_build(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_ISSUE_TIME
) -> DataFrame:
    """Build the full star schema and return row and orphan counts for each table."""
    return build.build_table_report(
        build.build_star_schema(Lake.fresh(spark, seed=data_dir), run_time)
    )


def assign_grant_ids(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_ISSUE_TIME
) -> DataFrame:
    """Assign sequential IDs to new projects and return the registry with new rows flagged."""
    lake = Lake.fresh(spark, seed=data_dir)
    registry = ids.register_grants(lake, lake.read("silver_projects"), run_time)
    return registry.select(*PROJECT_KEY, "id_number", "grant_id", "is_new")


def dim_grants(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_ISSUE_TIME
) -> DataFrame:
    """Write the grant dimension: one row per project and fiscal year, with a stable ID."""
    lake = Lake.fresh(spark, seed=data_dir)
    return lake.publish(
        "dim_grants",
        star.build_grant_dimension(build.identified_grants(lake, run_time)),
    )


def dim_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the organization dimension: one current row per name, city and state."""
    dim_df = star.build_organization_dimension(
        read_table(spark, data_dir, "silver_project_orgs")
    )
    return Lake.fresh(spark).publish("dim_organizations", dim_df)


def dim_personnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the personnel dimension: investigators and program officers, labeled by role."""
    records = parse_latest(read_table(spark, data_dir, BRONZE_TABLE), [build.OFFICERS])
    investigators = read_table(spark, data_dir, "silver_principal_investigators")
    dim_df = star.build_personnel_dimension(
        investigators, build.OFFICERS.distinct_rows(records)
    )
    return Lake.fresh(spark).publish("dim_personnel", dim_df)


def dim_study_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the study section dimension: one current row per study section code."""
    records = parse_latest(
        read_table(spark, data_dir, BRONZE_TABLE), [build.STUDY_SECTIONS]
    )
    dim_df = star.build_study_section_dimension(build.STUDY_SECTIONS.rows(records))
    return Lake.fresh(spark).publish("dim_study_sections", dim_df)


def dim_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the agency dimension, covering both administering and funding institutes."""
    records = parse_latest(
        read_table(spark, data_dir, BRONZE_TABLE), [build.FUNDING_AGENCIES]
    )
    admin_agencies = read_table(spark, data_dir, "silver_agencies_admin")
    dim_df = star.build_agency_dimension(
        admin_agencies, build.FUNDING_AGENCIES.rows(records)
    )
    return Lake.fresh(spark).publish("dim_agencies", dim_df)


def fact_funding(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_ISSUE_TIME
) -> DataFrame:
    """Write the funding fact table: amounts, dates and dimension keys for each grant."""
    lake = Lake.fresh(spark, seed=data_dir)
    link_tables = read_silver(spark, data_dir, "project_orgs", "agencies_admin")
    fact_df = star.build_funding_fact(
        build.identified_grants(lake, run_time), *link_tables
    )
    return lake.publish("fact_funding", fact_df)


def grant_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four bridge tables and return their union, with linked keys cast to string."""
    lake = Lake.fresh(spark, seed=data_dir)
    records = parse_latest(lake.read(BRONZE_TABLE), [build.CATEGORIES])
    bridge_tables = build.publish_tables(lake, build.build_bridge_tables(lake, records))
    links = {
        name: bridge_tables[f"bridge_{name}"].selectExpr(
            *PROJECT_KEY, f"string({key}) AS linked_key"
        )
        for name, key in star.BRIDGE_KEYS.items()
    }
    return union_with_label(links, "bridge")


def star_organization_grants(
    spark: SparkSession,
    data_dir: str,
    name: str = "UNIVERSITY OF VELMORRAN",
    fiscal_year: int = REPORT_YEAR,
    run_time: datetime = DEFAULT_ISSUE_TIME,
) -> DataFrame:
    """Return an organization's grants and their funding for one fiscal year."""
    projects, project_orgs = read_silver(spark, data_dir, "projects", "project_orgs")
    registry = read_table(spark, data_dir, ids.REGISTRY_TABLE)
    grants = ids.with_grant_ids(
        projects,
        registry.unionByName(ids.generate_grant_ids(projects, registry, run_time)),
    )
    funding = grants.join(star.get_current_organizations(project_orgs), PROJECT_KEY)
    organizations = star.build_organization_dimension(project_orgs)
    return reports.filter_grants_by_organization(
        funding, organizations, name, fiscal_year
    )


def star_investigator_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate publications and funding by investigator name across all fiscal years."""
    silver_tables = read_silver(
        spark, data_dir, "principal_investigators", "projects", "publications"
    )
    investigators, projects, publications = (
        df.filter(HAS_PROJECT_KEY) for df in silver_tables
    )
    personnel = investigators.withColumn("role_type", lit("PI"))
    return reports.summarize_investigator_publications(
        personnel, projects, publications
    )


def gold_multi_source_grants(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_ISSUE_TIME
) -> DataFrame:
    """Write a grant dimension and funding fact table for all funders and return them joined."""
    funder_awards = read_table(spark, data_dir, "funder_awards")
    tables = funders.combine_funders(
        Lake.fresh(spark, seed=data_dir), funder_awards, run_time=run_time
    )
    funding = tables["fact_all_funding"].drop("funder", "fiscal_year")
    return tables["dim_all_grants"].join(funding, "grant_id")


def match_funder_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match other funders' recipient names to known organizations and write the mapping."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("funder_awards", "silver_project_orgs")
    ]
    links = matching.link_organizations(*tables)
    return Lake.fresh(spark).publish("dim_funder_organizations", links)


def cross_funder_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grants with near-duplicate titles across funders, which totals may double-count."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("funder_awards", "silver_projects")
    ]
    return matching.find_overlapping_grants(*tables)
