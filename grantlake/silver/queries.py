"""Entry points that run the silver jobs against a directory of input tables.

The input directory is never modified. Merged tables are written to a new lake seeded from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlake.arguments import DEFAULT_YEARS, FiscalYears
from grantlake.functions.keys import PROJECT_KEY
from grantlake.silver import recovery
from grantlake.silver.history import find_changed_fields
from grantlake.silver.load import load_silver, refresh_entity
from grantlake.silver.sync import sync_children
from grantlake.sources.catalog import BRONZE_TABLE
from grantlake.sources.inputs import read_table
from grantlake.sources.lake import Lake


def silver_load(
    spark: SparkSession, data_dir: str, years: FiscalYears = DEFAULT_YEARS
) -> DataFrame:
    """Merge bronze into the eleven silver tables and return the change counts for each."""
    result = load_silver(Lake.fresh(spark, seed=data_dir), years)
    return result.counts().select("table_name", "inserted", "updated", "row_count")


def merge_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the typed fields of the latest records into the projects table and return it."""
    return _refresh_in_new_lake(spark, data_dir, "projects")


def load_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the organizations table, keyed by a hash of name, city and state."""
    return _refresh_in_new_lake(spark, data_dir, "organizations")


def merge_project_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and return project-organization links; a transferred project keeps both links."""
    return _refresh_in_new_lake(spark, data_dir, "project_orgs")


def merge_principal_investigators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and return the investigators table, with one row per project and profile ID."""
    return _refresh_in_new_lake(spark, data_dir, "principal_investigators")


def load_program_officers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the program officers table, with one row per project and full name."""
    return _refresh_in_new_lake(spark, data_dir, "program_officers")


def merge_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and return the publications table, retaining articles removed from the source."""
    return _refresh_in_new_lake(spark, data_dir, "publications")


def merge_clinical_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and return the clinical trials table, with one row per project and trial ID."""
    return _refresh_in_new_lake(spark, data_dir, "clinical_trials")


def merge_agencies_admin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and return the administering institutes table, with one row per project."""
    return _refresh_in_new_lake(spark, data_dir, "agencies_admin")


def load_agencies_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the funding institutes table, with one row per project and institute code."""
    return _refresh_in_new_lake(spark, data_dir, "agencies_funding")


def load_spending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the spending categories table, with one row per project and category name."""
    return _refresh_in_new_lake(spark, data_dir, "spending_categories")


def merge_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and return the research terms table, with one row per project and exact term."""
    return _refresh_in_new_lake(spark, data_dir, "terms")


def load_study_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the study sections table, which holds each project's review panel."""
    return _refresh_in_new_lake(spark, data_dir, "study_sections")


def sync_publications_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each updated project's publications with its current list and return the table."""
    result = sync_children(Lake.fresh(spark, seed=data_dir), "publications")
    return result.rows.drop("ingestion_datetime")


def project_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into the projects table and return the field values that changed."""
    lake = Lake.fresh(spark, seed=data_dir)
    old_df = lake.read("silver_projects")
    return find_changed_fields(old_df, refresh_entity(lake, "projects"), PROJECT_KEY)


def terms_from_both_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract research terms from both arrays and bracket-delimited strings."""
    return recovery.extract_terms(read_table(spark, data_dir, BRONZE_TABLE))


def normalize_record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records' date strings and report which documented format each matches, if any."""
    return recovery.detect_date_formats(read_table(spark, data_dir, BRONZE_TABLE))


def subproject_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sub-project counts and costs for each shared project number."""
    return recovery.sum_subproject_costs(read_table(spark, data_dir, BRONZE_TABLE))


def _refresh_in_new_lake(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return refresh_entity(Lake.fresh(spark, seed=data_dir), name).drop(
        "ingestion_datetime"
    )
