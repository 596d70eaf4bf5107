"""Reporting queries over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc

from grantlake.analytics.productivity import aggregate_publications_and_funding
from grantlake.functions.keys import PROJECT_KEY
from grantlake.operators.numbering import number_rows

_DESCRIPTION_COLUMNS = (
    "core_project_num activity_code project_title contact_pi_name project_start_date"
    " project_end_date"
).split()
_FUNDING_COLUMNS = (
    "award_amount direct_cost_amt indirect_cost_amt total_cost budget_start_date"
    " budget_end_date award_type funding_mechanism"
).split()


def get_organization_grants(
    grants: DataFrame,
    funding: DataFrame,
    organizations: DataFrame,
    name: str,
    fiscal_year: int,
) -> DataFrame:
    """Return a fiscal year's grants whose organization's current name exactly matches ``name``."""
    grant_funding = funding.join(
        grants.select(*PROJECT_KEY, *_DESCRIPTION_COLUMNS), PROJECT_KEY
    )
    return filter_grants_by_organization(
        grant_funding, organizations, name, fiscal_year
    )


def filter_grants_by_organization(
    grants: DataFrame, organizations: DataFrame, name: str, fiscal_year: int
) -> DataFrame:
    """Filter grants by organization name and fiscal year.

    Like ``get_organization_grants``, but ``grants`` must have both description and funding columns.
    """
    matching_org_keys = organizations.filter(col("org_name") == name).select("org_key")
    return (
        grants.filter(col("fiscal_year") == fiscal_year)
        .join(matching_org_keys, "org_key", "left_semi")
        .select(
            *PROJECT_KEY,
            "grant_id",
            "org_key",
            *_DESCRIPTION_COLUMNS,
            *_FUNDING_COLUMNS,
        )
    )


def summarize_investigator_publications(
    personnel: DataFrame, funding: DataFrame, publications: DataFrame
) -> DataFrame:
    """Aggregate publications and funding by investigator name and rank all names by funding.

    Project numbers are matched across fiscal years.
    """
    investigator_totals = aggregate_publications_and_funding(
        personnel.filter("role_type = 'PI'"), ["full_name"], funding, publications
    ).drop("project_count")
    order_by = [desc("total_funding"), asc_nulls_last("full_name")]
    return number_rows(investigator_totals, order_by, "rank_no")
