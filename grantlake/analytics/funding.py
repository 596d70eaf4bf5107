"""Funding reports by year, organization, institute, grant and clinical trial."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    lag,
    rank,
    try_divide,
)

from grantlake.functions.keys import HAS_PROJECT_KEY, PROJECT_KEY
from grantlake.operators.numbering import rank_report, top

REPORT_YEAR = 2024

_AVG_AWARD_EXPR = "try_divide(sum(award_amount), count(award_amount)) AS avg_award"


def filter_by_fiscal_year(df: DataFrame, fiscal_year: int = REPORT_YEAR) -> DataFrame:
    """Filter to one fiscal year. On a partitioned table, other years' partitions are pruned."""
    return df.filter(col("fiscal_year") == fiscal_year)


def join_award_amounts(child_df: DataFrame, projects: DataFrame) -> DataFrame:
    """Inner-join a child table to projects to add ``award_amount``."""
    return child_df.join(projects.select(*PROJECT_KEY, "award_amount"), PROJECT_KEY)


def with_institute(projects: DataFrame, admin_agencies: DataFrame) -> DataFrame:
    """Left-join ``ic_code`` onto projects, dropping those with an incomplete key."""
    ic_codes = admin_agencies.select(*PROJECT_KEY, "ic_code")
    return projects.filter(HAS_PROJECT_KEY).join(ic_codes, PROJECT_KEY, "left")


def build_ranking_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return sort columns: ``measure`` descending, then ``tie_breakers`` ascending, nulls last."""
    return [desc_nulls_last(measure), *[asc_nulls_last(name) for name in tie_breakers]]


def count_projects_per_year(projects: DataFrame) -> DataFrame:
    """Count projects per fiscal year, ranked with the latest year first."""
    yearly_counts = projects.groupBy("fiscal_year").agg(
        expr("count(*) AS project_count")
    )
    return rank_report(yearly_counts, build_ranking_order("fiscal_year"))


def join_organizations(projects: DataFrame, project_orgs: DataFrame) -> DataFrame:
    """Join projects to the key, name, city and state of their current and past organizations."""
    orgs = project_orgs.select(
        *PROJECT_KEY, "org_key", "org_name", "org_city", "org_state"
    )
    return projects.join(orgs, PROJECT_KEY)


def get_top_organizations(
    projects: DataFrame, project_orgs: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top organizations by funding. A transferred project counts toward each one."""
    org_cols = ["org_name", "org_state", "org_city"]
    totals = (
        join_award_amounts(project_orgs, projects)
        .groupBy(*org_cols)
        .agg(
            expr("count(DISTINCT project_num) AS project_count"),
            expr("sum(award_amount) AS total_funding"),
            expr(_AVG_AWARD_EXPR),
        )
    )
    return top(totals, build_ranking_order("total_funding", *org_cols), limit)


def institute_totals(projects: DataFrame, admin_agencies: DataFrame) -> DataFrame:
    """Aggregate projects and awards by administering institute name, ranked by total awards."""
    name_cols = ["ic_abbreviation", "ic_name"]
    totals = (
        join_award_amounts(admin_agencies, projects)
        .groupBy(*name_cols)
        .agg(
            expr("count(*) AS project_count"),
            expr("sum(award_amount) AS total_awards"),
            expr(_AVG_AWARD_EXPR),
        )
    )
    return rank_report(totals, build_ranking_order("total_awards", *name_cols))


def get_top_trial_awards(
    projects: DataFrame, trials: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the largest awards linked to clinical trials, one row per project-trial link."""
    links = projects.join(trials.select(*PROJECT_KEY, "nct_id"), PROJECT_KEY).select(
        "project_title", "project_num", "nct_id", "award_amount"
    )
    return top(
        links, build_ranking_order("award_amount", "project_num", "nct_id"), limit
    )


def compute_grant_history(projects: DataFrame) -> DataFrame:
    """Compute each grant's yearly funding, running total and change from its last funded year."""
    yearly_totals = (
        projects.dropna(subset=["core_project_num", "fiscal_year"])
        .groupBy("core_project_num", "fiscal_year")
        .agg(
            expr("count(*) AS project_count"),
            expr("sum(nvl(award_amount, 0)) AS year_funding"),
        )
    )
    grant_window = Window.partitionBy("core_project_num").orderBy("fiscal_year")
    full_window = grant_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return yearly_totals.withColumns(
        {
            "cumulative_funding": F.sum("year_funding").over(grant_window),
            "previous_year": lag("fiscal_year").over(grant_window),
            "funding_change": col("year_funding")
            - lag("year_funding").over(grant_window),
            "years_funded": count("*").over(full_window),
        }
    )


def compute_institute_trend(
    projects: DataFrame, admin_agencies: DataFrame
) -> DataFrame:
    """Compute each institute's yearly funding, share, rank and year-over-year growth."""
    totals = (
        join_award_amounts(admin_agencies, projects)
        .groupBy("ic_code", "fiscal_year")
        .agg(
            expr("count(*) AS project_count"),
            expr("sum(nvl(award_amount, 0)) AS total_funding"),
        )
    )
    same_year = Window.partitionBy("fiscal_year")
    prior_year = (
        Window.partitionBy("ic_code")
        .orderBy(expr("bigint(fiscal_year)"))
        .rangeBetween(-1, -1)
    )
    return totals.withColumns(
        {
            "year_share": try_divide(
                "total_funding", F.sum("total_funding").over(same_year)
            ),
            "growth_ratio": try_divide(
                "total_funding", F.sum("total_funding").over(prior_year)
            ),
            "year_rank": rank().over(same_year.orderBy(desc("total_funding"))),
        }
    )
