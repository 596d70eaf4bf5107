"""Gold job: assign IDs to new grants, then write and validate the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from grantlake.arguments import resolve_utc_time
from grantlake.functions.keys import PROJECT_KEY
from grantlake.gold import star
from grantlake.gold.ids import register_grants, with_grant_ids
from grantlake.operators.joins import union_with_label, sum_per_table, union_all
from grantlake.session import cached, run_concurrently
from grantlake.silver.entities import entity_named, parse_current_records
from grantlake.sources.catalog import BRONZE_TABLE
from grantlake.sources.lake import Lake

OFFICERS = entity_named("program_officers")
STUDY_SECTIONS = entity_named("study_sections")
FUNDING_AGENCIES = entity_named("agencies_funding")
CATEGORIES = entity_named("spending_categories")

# Maps each foreign key in the funding fact to the dimension table and column it references.
_FACT_FOREIGN_KEYS = {
    "grant_id": ("dim_grants", "grant_id"),
    "org_key": ("dim_organizations", "org_key"),
    "admin_ic_key": ("dim_agencies", "ic_code"),
}


class ReferentialIntegrityError(RuntimeError):
    """Raised when a foreign key in the funding fact has no matching dimension row."""


def build_star_schema(
    lake: Lake, run_time: datetime | None = None
) -> dict[str, DataFrame]:
    """Write five dimensions, the funding fact and four bridge tables, and return them by name.

    Program officers, study sections, funding agencies and spending categories come from the
    latest bronze records, so they reflect the current state. IDs are stable across rebuilds.
    """
    run_time = resolve_utc_time(run_time)
    project_orgs = lake.read("silver_project_orgs")
    admin_agencies = lake.read("silver_agencies_admin")
    investigators = lake.read("silver_principal_investigators")
    records = parse_current_records(
        lake.input_table(BRONZE_TABLE),
        [OFFICERS, STUDY_SECTIONS, FUNDING_AGENCIES, CATEGORIES],
    )
    with cached(records):
        # Materialize the cache with a count first, so each table doesn't reparse the records.
        tasks = [partial(identified_grants, lake, run_time), records.count]
        grants, _ = run_concurrently(lake.spark, lambda task: task(), tasks)
        officers = OFFICERS.distinct_rows(records)
        tables = {
            "dim_grants": star.build_grant_dimension(grants),
            "dim_organizations": star.build_organization_dimension(project_orgs),
            "dim_personnel": star.build_personnel_dimension(investigators, officers),
            "dim_study_sections": star.build_study_section_dimension(
                STUDY_SECTIONS.rows(records)
            ),
            "dim_agencies": star.build_agency_dimension(
                admin_agencies, FUNDING_AGENCIES.rows(records)
            ),
            "fact_funding": star.build_funding_fact(
                grants, project_orgs, admin_agencies
            ),
            **build_bridge_tables(lake, records),
        }
        published_tables = publish_tables(lake, tables, run_time)
    validate_foreign_keys(published_tables)
    return published_tables


def identified_grants(lake: Lake, run_time: datetime) -> DataFrame:
    """Register any new grants and return the silver projects with their grant IDs."""
    projects = lake.read("silver_projects")
    return with_grant_ids(projects, register_grants(lake, projects, run_time))


def build_bridge_tables(lake: Lake, records: DataFrame) -> dict[str, DataFrame]:
    """Return the four bridge tables by name; ``records`` supplies the spending categories."""
    return {
        f"bridge_{name}": star.bridge(
            CATEGORIES.rows(records).drop("source_date").distinct()
            if name == CATEGORIES.name
            else lake.read(f"silver_{name}")
        )
        for name in star.BRIDGE_KEYS
    }


def publish_tables(
    lake: Lake, tables: Mapping[str, DataFrame], run_time: datetime | None = None
) -> dict[str, DataFrame]:
    """Write derived tables concurrently and return the stored tables by name."""
    published_tables = run_concurrently(
        lake.spark, lambda name: lake.publish(name, tables[name], run_time), tables
    )
    return dict(zip(tables, published_tables))


def validate_foreign_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``ReferentialIntegrityError`` if a non-null fact foreign key has no dimension row."""
    fact_keys = tables["fact_funding"].unpivot(
        [], list(_FACT_FOREIGN_KEYS), "fact_key", "value"
    )
    dimension_keys = {
        key: tables[dimension].selectExpr(f"{column} AS value", "true AS found")
        for key, (dimension, column) in _FACT_FOREIGN_KEYS.items()
    }
    orphan_counts = (
        union_all([fact_keys, union_with_label(dimension_keys, "fact_key")])
        .filter("value IS NOT NULL")
        .groupBy("fact_key", "value")
        .agg(count("found").alias("found"))
        .filter("found = 0")
        .groupBy("fact_key")
        .count()
        .collect()
    )
    if orphan_counts:
        raise ReferentialIntegrityError(
            f"fact keys without a dimension row: {dict(orphan_counts)}"
        )


def build_table_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows and orphans (rows whose project is missing from ``dim_grants``)."""
    keys_by_table = {
        name: df.select(*[key for key in PROJECT_KEY if key in df.columns])
        for name, df in tables.items()
    }
    project_counts = (
        union_with_label(keys_by_table).groupBy("table_name", *PROJECT_KEY).count()
    )
    known_grants = tables["dim_grants"].selectExpr(*PROJECT_KEY, "true AS known")
    return sum_per_table(
        project_counts.join(known_grants, PROJECT_KEY, "left"),
        tables,
        row_count=col("count"),
        orphan_count=expr("IF(project_num IS NOT NULL AND known IS NULL, `count`, 0)"),
    )
