"""Entry points that run the profiles and audits on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlake.landing.zone import with_line_numbers, read_line_table
from grantlake.quality import audits, profiles
from grantlake.session import repartition_if_small
from grantlake.sources.catalog import BRONZE_TABLE
from grantlake.sources.inputs import read_silver, read_table

CHILD_TABLES = (
    "silver_project_orgs",
    "silver_agencies_admin",
    "silver_principal_investigators",
    "silver_publications",
    "silver_clinical_trials",
    "silver_terms",
)


def json_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-level fields of the landed records and their observed types."""
    return profiles.profile_field_types(
        repartition_if_small(with_line_numbers(read_line_table(spark, data_dir)))
    )


def json_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each top-level field of the raw records is populated."""
    return profiles.profile_field_coverage(
        repartition_if_small(read_table(spark, data_dir, BRONZE_TABLE))
    )


def json_path_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every nested path of the raw records, with its types and when each was seen."""
    return profiles.profile_json_paths(
        repartition_if_small(read_table(spark, data_dir, BRONZE_TABLE))
    )


def bronze_key_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, duplicate and multi-year keys, null dates and skew in bronze per fiscal year."""
    return audits.audit_key_quality(read_table(spark, data_dir, BRONZE_TABLE))


def cast_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that become null when cast to their declared silver types."""
    return audits.count_cast_failures(
        repartition_if_small(read_table(spark, data_dir, BRONZE_TABLE))
    )


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the projects that are missing or out of sync between bronze and silver."""
    projects = read_table(spark, data_dir, "silver_projects")
    return audits.reconcile_projects(
        read_table(spark, data_dir, BRONZE_TABLE), projects
    )


def silver_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each silver child table's referential integrity and freshness against the projects."""
    child_tables = {name: read_table(spark, data_dir, name) for name in CHILD_TABLES}
    return audits.audit_referential_integrity(
        read_table(spark, data_dir, "silver_projects"), child_tables
    )


def project_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the projects with inconsistent amounts, dates or publication counts."""
    return audits.find_rule_violations(
        *read_silver(spark, data_dir, "projects", "publications")
    )
