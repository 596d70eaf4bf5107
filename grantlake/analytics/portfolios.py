"""Reports on categories, co-funding and program officers, from the latest bronze records.

Each record has all the required fields, so these reports explode its arrays and need no joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from grantlake.bronze.versions import parse_latest_projects
from grantlake.functions.json_text import Shape

_CODE_SCHEMA = {"code": "string"}


def compute_category_funding(bronze: DataFrame) -> DataFrame:
    """Aggregate projects and funding by year and spending category (null if uncategorized).

    ``total_funding`` counts an award in full for each of its categories.
    ``apportioned_funding`` splits it evenly, so it sums to the year's total awards.
    """
    records = _parse_awards(
        bronze,
        {"spending_categories": [{"name": "string"}]},
        f"{_distinct_values_sql('spending_categories.name')} AS names",
    )
    return (
        records.selectExpr("*", "explode_outer(names) AS category_name")
        .groupBy("fiscal_year", "category_name")
        .agg(
            expr("count(*) AS project_count"),
            expr("sum(award) AS total_funding"),
            expr("sum(award / greatest(size(names), 1)) AS apportioned_funding"),
        )
    )


def compute_cofunding(bronze: DataFrame) -> DataFrame:
    """Compute yearly totals and shares of each institute's projects by co-funding institute."""
    records = _parse_awards(
        bronze,
        {"agency_ic_admin": _CODE_SCHEMA, "agency_ic_fundings": [_CODE_SCHEMA]},
        "record.agency_ic_admin.code AS admin_ic_code",
        f"{_distinct_values_sql('agency_ic_fundings.code')} AS funders",
    ).filter("admin_ic_code IS NOT NULL")
    # Add each administering institute as its own funder to get its project count in the same pass.
    pairs = (
        records.selectExpr(
            "*", "explode(array_union(funders, array(admin_ic_code))) AS funder"
        )
        .groupBy("fiscal_year", "admin_ic_code", col("funder").alias("funding_ic_code"))
        .agg(expr("count(*) AS project_count"), expr("sum(award) AS total_awards"))
    )
    admin_total = F.max("project_count").over(
        Window.partitionBy("fiscal_year", "admin_ic_code")
    )
    shares = pairs.withColumn("admin_share", col("project_count") / admin_total)
    return shares.filter("funding_ic_code != admin_ic_code")


def summarize_officer_portfolios(bronze: DataFrame) -> DataFrame:
    """Aggregate projects, funding, investigators and study sections by program officer and year."""
    records = _parse_awards(
        bronze,
        {
            "program_officers": [{"full_name": "string"}],
            "principal_investigators": [{"profile_id": "bigint"}],
            "full_study_section": {"srg_code": "string"},
        },
        f"explode({_distinct_values_sql('program_officers.full_name')}) AS full_name",
        f"{_distinct_values_sql('principal_investigators.profile_id')} AS team",
        "record.full_study_section.srg_code",
    )
    return (
        records.selectExpr("*", "posexplode_outer(team) AS (place, profile_id)")
        .withColumn("opens_record", expr("nvl(place, 0) = 0"))
        .groupBy("fiscal_year", "full_name")
        .agg(
            expr("count_if(opens_record) AS project_count"),
            expr("sum(IF(opens_record, award, 0)) AS total_funding"),
            expr("count(DISTINCT profile_id) AS investigator_count"),
            expr("count(DISTINCT srg_code) AS study_section_count"),
        )
    )


def _parse_awards(
    bronze: DataFrame, schema: dict[str, Shape], *expressions: str
) -> DataFrame:
    records = parse_latest_projects(bronze, {"award_amount": "bigint", **schema})
    return records.selectExpr(
        "fiscal_year", "nvl(record.award_amount, 0) AS award", *expressions
    )


def _distinct_values_sql(path: str) -> str:
    """Return SQL for the distinct non-null array values at ``path``; the result is never null."""
    return f"nvl(array_except(record.{path}, array(NULL)), array())"
