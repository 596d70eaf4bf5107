"""Transformations that build the star schema tables from silver data.

``grants`` always refers to the silver projects with IDs, as returned by ``ids.with_grant_ids``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, format_string

from grantlake.functions.keys import HAS_PROJECT_KEY, PROJECT_KEY
from grantlake.operators.joins import union_with_label
from grantlake.operators.latest import get_latest_records
from grantlake.sources.catalog import AMOUNT_FIELDS, ORGANIZATION_FIELDS

_GRANT_ATTRIBUTES = (
    "appl_id subproject_id project_serial_num core_project_num activity_code project_title"
    " project_start_date project_end_date abstract_text phr_text project_detail_url"
    " contact_pi_name publication_count"
).split()
_FUNDING_ATTRIBUTES = (
    "budget_start_date budget_end_date award_notice_date award_type funding_mechanism"
    " arra_funded cfda_code"
).split()

# Key column of the entity that each bridge table links to a grant.
BRIDGE_KEYS = {
    "publications": "pmid",
    "clinical_trials": "nct_id",
    "spending_categories": "category_name",
    "terms": "term_text",
}


def build_grant_dimension(grants: DataFrame) -> DataFrame:
    """Select the grant ID and descriptive attributes for each project and fiscal year."""
    return grants.select(*PROJECT_KEY, "grant_id", "id_number", *_GRANT_ATTRIBUTES)


def build_organization_dimension(project_orgs: DataFrame) -> DataFrame:
    """Return one row per ``org_key`` with attributes from its latest project and a project count."""
    order_by = ["source_date", *PROJECT_KEY]
    org_records = project_orgs.select("org_key", *ORGANIZATION_FIELDS, *order_by)
    return get_latest_records(
        org_records, ["org_key"], order_by, project_count=count("*")
    ).drop(*PROJECT_KEY)


def build_personnel_dimension(
    investigators: DataFrame, officers: DataFrame
) -> DataFrame:
    """Union investigators (``PI``) and program officers (``PO``), once per project and role."""
    personnel = union_with_label(
        {"PI": investigators, "PO": officers}, "role_type"
    ).filter(HAS_PROJECT_KEY)
    name_columns = ["full_name", "first_name", "middle_name", "last_name"]
    return personnel.select(
        *PROJECT_KEY, "role_type", "profile_id", *name_columns, "is_contact_pi"
    )


def build_study_section_dimension(study_sections: DataFrame) -> DataFrame:
    """Return the latest record and the record count for each study section."""
    section_records = study_sections.drop(*PROJECT_KEY, "ingestion_datetime")
    return get_latest_records(section_records, ["srg_code"], record_count=count("*"))


def build_agency_dimension(
    admin_agencies: DataFrame, funding_agencies: DataFrame
) -> DataFrame:
    """Return each institute's latest name, with flags for its administering and funding roles."""
    agency_records = union_with_label(
        {"admin": admin_agencies, "funding": funding_agencies}, "role"
    )
    return get_latest_records(
        agency_records.select(
            "ic_code", "ic_abbreviation", "ic_name", "source_date", "role"
        ),
        ["ic_code"],
        administers=expr("bool_or(role = 'admin')"),
        funds=expr("bool_or(role = 'funding')"),
    ).drop("role")


def get_current_organizations(project_orgs: DataFrame, *columns: str) -> DataFrame:
    """Return the latest ``org_key`` and any extra ``columns`` for each project.

    A project that changed organizations has multiple input rows.
    """
    org_records = project_orgs.select(*PROJECT_KEY, "source_date", "org_key", *columns)
    return get_latest_records(
        org_records, PROJECT_KEY, ["source_date", "org_key"]
    ).drop("source_date")


def funding_key() -> Column:
    """Derive the funding fact's surrogate key from ``id_number``, so it is unique and stable."""
    return format_string("FUND-%013d", "id_number").alias("funding_key")


def build_funding_fact(
    grants: DataFrame, project_orgs: DataFrame, admin_agencies: DataFrame
) -> DataFrame:
    """Return amounts, dates and dimension keys for each grant. The joins do not fan out."""
    admin_keys = admin_agencies.selectExpr(*PROJECT_KEY, "ic_code AS admin_ic_key")
    return (
        grants.join(get_current_organizations(project_orgs), PROJECT_KEY, "left")
        .join(admin_keys, PROJECT_KEY, "left")
        .select(
            *PROJECT_KEY,
            funding_key(),
            "grant_id",
            "org_key",
            "admin_ic_key",
            *AMOUNT_FIELDS,
            *_FUNDING_ATTRIBUTES,
        )
    )


def bridge(child_df: DataFrame) -> DataFrame:
    """Build a bridge table from child rows that have a project key, including orphan rows."""
    return child_df.filter(HAS_PROJECT_KEY).drop("ingestion_datetime", "source_date")
