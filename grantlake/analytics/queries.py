"""Entry points that run each report against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlake.analytics import (
    documents,
    estimates,
    funding,
    networks,
    portfolios,
    productivity,
    terms,
)
from grantlake.analytics.funding import REPORT_YEAR
from grantlake.session import new_work_dir
from grantlake.silver.entities import entity_named, parse_latest
from grantlake.sources.catalog import BRONZE_TABLE
from grantlake.sources.inputs import read_silver, read_table


def projects_per_fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count projects per fiscal year, latest year first."""
    return funding.count_projects_per_year(*read_silver(spark, data_dir, "projects"))


def projects_of_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return a fiscal year's projects with all columns."""
    return funding.filter_by_fiscal_year(
        read_table(spark, data_dir, "silver_projects"), year
    )


def projects_with_organizations(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return a fiscal year's projects with their organizations' names and locations."""
    tables = _read_silver_for_year(spark, data_dir, year, "projects", "project_orgs")
    return funding.join_organizations(*tables)


def top_funded_organizations(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the top 20 organizations by funding for a fiscal year."""
    return funding.get_top_organizations(
        *_read_silver_for_year(spark, data_dir, year, "projects", "project_orgs")
    )


def top_organizations_by_latest_project(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the top 20 by funding from the organizations table (one project per organization).

    That grain undercounts funding. Use this to reconcile reports built on that table.
    """
    entity = entity_named("organizations")
    records = parse_latest(read_table(spark, data_dir, BRONZE_TABLE), [entity])
    (projects,) = _read_silver_for_year(spark, data_dir, year, "projects")
    return funding.get_top_organizations(projects, entity.distinct_rows(records))


def institute_funding(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate projects and funding by administering institute for a fiscal year."""
    tables = _read_silver_for_year(spark, data_dir, year, "projects", "agencies_admin")
    return funding.institute_totals(*tables)


def top_clinical_trial_projects(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the 100 largest awards linked to clinical trials for a fiscal year."""
    tables = _read_silver_for_year(spark, data_dir, year, "projects", "clinical_trials")
    return funding.get_top_trial_awards(*tables)


def top_research_terms(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the top 100 terms by project count for a fiscal year, with their funding."""
    return terms.get_top_terms(
        *_read_silver_for_year(spark, data_dir, year, "terms", "projects")
    )


def top_investigators_by_publications(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the top 50 investigators by publication count on a fiscal year's projects."""
    tables = read_silver(
        spark, data_dir, "principal_investigators", "projects", "publications"
    )
    return productivity.get_top_investigators(*tables, year)


def grant_funding_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grant's yearly funding, running total and change between funded years."""
    return funding.compute_grant_history(*read_silver(spark, data_dir, "projects"))


def institute_funding_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each institute's funding per fiscal year, with its share, rank and growth."""
    return funding.compute_institute_trend(
        *read_silver(spark, data_dir, "projects", "agencies_admin")
    )


def publication_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grant count, institute count and attributed funding for each publication."""
    tables = read_silver(spark, data_dir, "publications", "projects", "agencies_admin")
    return productivity.compute_funding_per_publication(*tables)


def spending_category_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate projects and funding by spending category and fiscal year."""
    return portfolios.compute_category_funding(
        read_table(spark, data_dir, BRONZE_TABLE)
    )


def institute_cofunding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate co-funded projects by fiscal year, administering institute and funder."""
    return portfolios.compute_cofunding(read_table(spark, data_dir, BRONZE_TABLE))


def program_officer_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each program officer's portfolio per fiscal year."""
    return portfolios.summarize_officer_portfolios(
        read_table(spark, data_dir, BRONZE_TABLE)
    )


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's top 10 co-occurring terms by shared project count."""
    return terms.find_co_occurring_terms(*read_silver(spark, data_dir, "terms"))


def project_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one nested document per project as JSON Lines, and return the documents."""
    entities = list(documents.DOCUMENT_FIELD_EXPRS)
    tables = dict(zip(entities, read_silver(spark, data_dir, *entities)))
    return documents.export_documents(
        documents.build_project_documents(tables), new_work_dir(spark)
    )


def resolve_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each organization key to an institution using shared identifiers."""
    return networks.resolve_institutions(*read_silver(spark, data_dir, "project_orgs"))


def investigator_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the investigator collaboration graph."""
    return networks.build_collaboration_networks(
        *read_silver(spark, data_dir, "principal_investigators")
    )


def investigator_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each investigator's PageRank in the collaboration graph."""
    return networks.influence(*read_silver(spark, data_dir, "principal_investigators"))


def approx_institute_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct investigator and publication counts per institute, by year and overall."""
    entities = ["agencies_admin", "principal_investigators", "publications"]
    return estimates.estimate_institute_reach(*read_silver(spark, data_dir, *entities))


def approx_award_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate award amount quantiles per fiscal year and activity code."""
    return estimates.estimate_award_quantiles(*read_silver(spark, data_dir, "projects"))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fiscal year's frequent terms with approximate counts."""
    return estimates.estimate_frequent_terms(*read_silver(spark, data_dir, "terms"))


def _read_silver_for_year(
    spark: SparkSession, data_dir: str, year: int, *entities: str
) -> list[DataFrame]:
    return [
        funding.filter_by_fiscal_year(df, year)
        for df in read_silver(spark, data_dir, *entities)
    ]
