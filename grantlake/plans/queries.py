"""Entry points that run the multi-layer pipelines on a directory of tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grantlake.arguments import DEFAULT_YEARS, FiscalYears
from grantlake.landing.zone import read_line_table
from grantlake.plans.adoption import import_tables, profile_published_tables
from grantlake.plans.runs import RunCounts, backfill, refresh, ingest_new_files
from grantlake.session import create_literal_df, new_work_dir
from grantlake.sources.catalog import BRONZE_TABLE
from grantlake.sources.inputs import read_table
from grantlake.sources.lake import Lake

AUGUST_2024 = datetime(2024, 8, 1, tzinfo=timezone.utc)
MID_DECEMBER_2024 = datetime(2024, 12, 15, tzinfo=timezone.utc)

_STORED_ENTITIES = (
    "projects project_orgs principal_investigators publications clinical_trials agencies_admin"
    " terms"
)


def weekly_refresh(
    spark: SparkSession, data_dir: str, years: FiscalYears = DEFAULT_YEARS
) -> DataFrame:
    """Load the API pages into an empty lake, and count the rows of every layer and table."""
    return refresh(Lake.fresh(spark), read_table(spark, data_dir, "api_pages"), years)


def backfill_fiscal_years(
    spark: SparkSession, data_dir: str, years: FiscalYears = "2019-2022"
) -> DataFrame:
    """Backfill older fiscal years into bronze and the silver projects, and count the changes."""
    return backfill(
        Lake.fresh(spark, seed=data_dir), years, lines=read_line_table(spark, data_dir)
    )


def refresh_new_deliveries(
    spark: SparkSession, data_dir: str, first_run_at: datetime = MID_DECEMBER_2024
) -> DataFrame:
    """Run three incremental loads on a seeded lake: early files, remaining files, and a no-op."""
    lake = Lake.fresh(spark, seed=data_dir)
    lines = read_line_table(spark, data_dir)
    early_files = (
        lines.filter(col("landed_at") < first_run_at).select("file_path").distinct()
    )
    lines_per_run = [lines.join(early_files, "file_path", "left_semi"), lines, lines]
    run_counts = [
        {"run_no": run_no, **ingest_new_files(lake, lines=run_lines)._asdict()}
        for run_no, run_lines in enumerate(lines_per_run, 1)
    ]
    schema = {
        "run_no": "int",
        **dict.fromkeys(RunCounts._fields, "bigint"),
        "skipped": "boolean",
    }
    return create_literal_df(spark, run_counts, schema)


def publish_lake_catalog(
    spark: SparkSession, data_dir: str, second_load_from: datetime = AUGUST_2024
) -> DataFrame:
    """Import bronze and silver into a lake in two batches, and profile the catalog tables.

    The trial databases get a unique prefix to avoid name collisions with a real lake.
    """
    root = new_work_dir(spark)
    lake = Lake(spark, root, catalog_prefix=f"trial_{root[-8:]}_")
    table_names = [
        BRONZE_TABLE,
        *[f"silver_{entity}" for entity in _STORED_ENTITIES.split()],
    ]
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    is_early = (col("ingestion_datetime") < second_load_from).eqNullSafe(True)
    for label, condition in {"early rows": is_early, "late rows": ~is_early}.items():
        import_tables(
            lake, {name: df.filter(condition) for name, df in tables.items()}, label
        )
    return profile_published_tables(lake, table_names)
