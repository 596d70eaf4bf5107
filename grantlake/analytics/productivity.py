"""Reports linking publications to investigators and funding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from grantlake.analytics.funding import (
    REPORT_YEAR,
    build_ranking_order,
    filter_by_fiscal_year,
    with_institute,
)
from grantlake.functions.keys import PROJECT_KEY
from grantlake.operators.joins import splittable_join, union_all
from grantlake.operators.numbering import top
from grantlake.operators.reach import find_cooccurrences
from grantlake.session import checkpoint_to_shared_dir


def aggregate_publications_and_funding(
    investigators: DataFrame,
    group_cols: Sequence[str],
    projects: DataFrame,
    publications: DataFrame,
) -> DataFrame:
    """Aggregate projects, distinct publications and funding per group, joining on ``project_num``.

    ``total_funding`` counts each award once. ``joined_funding`` equals the sum over a naive
    three-way join, whose fan-out repeats an award for every investigator row and publication. It
    exists to reconcile with legacy reports and is derived from row counts to avoid that join.
    """
    project_totals = (
        union_all(
            [
                projects.selectExpr(
                    "project_num", "award_amount", "true AS is_project"
                ),
                publications.select("project_num", "pmid"),
            ]
        )
        .groupBy("project_num")
        .agg(
            expr("sum(award_amount) AS funding"),
            expr("greatest(count(pmid), 1) AS fan_out"),
            expr("bool_or(is_project) AS is_project"),
        )
        .filter("is_project")
    )
    row_counts = investigators.groupBy(*group_cols, "project_num").agg(
        expr("count(*) AS seats")
    )
    funding = checkpoint_to_shared_dir(
        splittable_join(row_counts, project_totals, ["project_num"])
    )
    publication_counts = find_cooccurrences(
        funding.select(struct(*group_cols).alias("owner"), "project_num"),
        publications.selectExpr("pmid AS item", "project_num").distinct(),
        ["project_num"],
    ).counts()
    return (
        union_all([funding, publication_counts.select("owner.*", "reached")])
        .groupBy(*group_cols)
        .agg(
            expr("count(project_num) AS project_count"),
            expr("nvl(max(reached), 0) AS publication_count"),
            expr("sum(funding) AS total_funding"),
            expr("sum(funding * seats * fan_out) AS joined_funding"),
        )
    )


def get_top_investigators(
    investigators: DataFrame,
    projects: DataFrame,
    publications: DataFrame,
    fiscal_year: int = REPORT_YEAR,
    limit: int = 50,
) -> DataFrame:
    """Return the investigator names with the most publications on a fiscal year's projects."""
    group_cols = ["full_name", "is_contact_pi"]
    totals = aggregate_publications_and_funding(
        filter_by_fiscal_year(investigators, fiscal_year),
        group_cols,
        filter_by_fiscal_year(projects, fiscal_year),
        filter_by_fiscal_year(publications, fiscal_year),
    )
    order_by = build_ranking_order("publication_count", *group_cols)
    return top(totals.filter("publication_count > 0"), order_by, limit)


def compute_funding_per_publication(
    publications: DataFrame, projects: DataFrame, admin_agencies: DataFrame
) -> DataFrame:
    """Count each publication's grants and institutes, and sum its equal share of each award."""
    pub_counts = publications.groupBy(*PROJECT_KEY).agg(expr("count(*) AS listed"))
    shares = with_institute(
        projects.join(pub_counts, PROJECT_KEY), admin_agencies
    ).selectExpr(
        *PROJECT_KEY,
        "core_project_num",
        "ic_code",
        "nvl(award_amount, 0) / listed AS share",
    )
    return (
        splittable_join(publications.select(*PROJECT_KEY, "pmid"), shares, PROJECT_KEY)
        .groupBy("pmid")
        .agg(
            expr("count(*) AS project_count"),
            expr("count(DISTINCT core_project_num) AS grant_count"),
            expr("count(DISTINCT ic_code) AS institute_count"),
            expr("min(fiscal_year) AS first_fiscal_year"),
            expr("max(fiscal_year) AS last_fiscal_year"),
            expr("sum(share) AS attributed_funding"),
        )
    )
