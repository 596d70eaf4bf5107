"""The scheduled refresh, incremental load and on-demand backfill pipelines.

Stages exchange data only through the lake. A failing stage raises, which stops downstream stages.
Every stage is idempotent, so a failure is always recovered by rerunning the whole pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from grantlake.arguments import (
    DEFAULT_YEARS,
    FiscalYears,
    parse_years,
    resolve_utc_time,
)
from grantlake.bronze.load import load_bronze, load_new_files
from grantlake.control.flags import record_run
from grantlake.landing.ingest import land_pages
from grantlake.operators.joins import union_with_label, sum_per_table
from grantlake.session import create_literal_df
from grantlake.silver.entities import STANDARD_ENTITIES, get_entities
from grantlake.silver.load import follow_bronze, load_silver
from grantlake.sources.catalog import BRONZE_TABLE, LOADED_FILES_TABLE
from grantlake.sources.lake import Lake
from grantlake.sources.upsert import MergeResult


class RunCounts(NamedTuple):
    """Metrics for one incremental load."""

    skipped: bool = True
    file_count: int = 0
    line_count: int = 0
    quarantined_lines: int = 0
    bronze_inserted: int = 0
    bronze_updated: int = 0
    silver_projects_inserted: int = 0
    silver_projects_updated: int = 0


def refresh(
    lake: Lake,
    api_pages: DataFrame,
    years: FiscalYears = DEFAULT_YEARS,
    entities: Sequence[str] = STANDARD_ENTITIES,
    run_time: datetime | None = None,
) -> DataFrame:
    """Land the new pages of the given years, then load all new files into bronze and silver.

    Returns the ``row_count`` of each ``table_name``; for ``landing``, these years' line count.
    """
    years = parse_years(years)
    run_time = resolve_utc_time(run_time)
    tables = {
        "bronze": BRONZE_TABLE,
        **{entity.name: entity.table for entity in get_entities(entities)},
    }
    land_pages(api_pages, lake.landing, years, run_time)
    ingest_new_files(lake, years, entities, run_time=run_time)

    sizes = {
        name: lake.table(tables[name]).read().selectExpr("1L AS size")
        for name in tables
    }
    sizes["landing"] = (
        lake.table(LOADED_FILES_TABLE).read(years).selectExpr("line_count AS size")
    )
    return sum_per_table(union_with_label(sizes), sizes, row_count=col("size"))


def ingest_new_files(
    lake: Lake,
    years: FiscalYears = DEFAULT_YEARS,
    entities: Sequence[str] = STANDARD_ENTITIES,
    lines: DataFrame | None = None,
    run_time: datetime | None = None,
) -> RunCounts:
    """Incrementally load unprocessed files into bronze and silver.

    Files are read from the landing zone unless ``lines`` supplies them. Silver parses only the
    bronze changes since its last completed load, including any left by an interrupted run. If
    neither layer has pending work, the run is skipped and writes nothing.
    """
    years = parse_years(years)
    run_time = resolve_utc_time(run_time)
    file_count, bronze = load_new_files(lake, years, run_time, lines)
    has_loaded_files = (
        not lake.table(LOADED_FILES_TABLE).last_loads().keys().isdisjoint(years)
    )
    silver = (
        follow_bronze(lake, years, entities, run_time) if has_loaded_files else None
    )
    if not (bronze or silver):
        return RunCounts()
    record_run(lake, "silver", years, run_time)

    bronze_merge = bronze.merged if bronze else MergeResult()
    projects_merge = (
        silver.merged.get("projects", MergeResult()) if silver else MergeResult()
    )
    return RunCounts(
        skipped=False,
        file_count=file_count,
        line_count=sum(bronze.lines_read.values()) if bronze else 0,
        quarantined_lines=sum(bronze.lines_rejected.values()) if bronze else 0,
        bronze_inserted=bronze_merge.inserted.total(),
        bronze_updated=bronze_merge.updated.total(),
        silver_projects_inserted=projects_merge.inserted.total(),
        silver_projects_updated=projects_merge.updated.total(),
    )


def backfill(
    lake: Lake,
    years: FiscalYears,
    entities: Sequence[str] = ("projects",),
    lines: DataFrame | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load all landed files of the given years into bronze and the named silver entities.

    Existing bronze rows without a project number are left unchanged and excluded from silver.
    Returns one row per year with its line counts and the insert and update counts of both layers.
    """
    years, run_time = parse_years(years), resolve_utc_time(run_time)
    bronze = load_bronze(lake, years, lines, run_time, keep_unkeyed=True)
    silver_merges = load_silver(
        lake, years, entities, run_time, keyed_only=True
    ).merged.values()
    counts = [
        {
            "fiscal_year": year,
            "line_count": bronze.lines_read[year],
            "quarantined": bronze.lines_rejected[year],
            "bronze_inserted": bronze.merged.inserted[year],
            "bronze_updated": bronze.merged.updated[year],
            "silver_inserted": sum(result.inserted[year] for result in silver_merges),
            "silver_updated": sum(result.updated[year] for result in silver_merges),
        }
        for year in years
    ]
    schema = dict.fromkeys(counts[0], "bigint") | {"fiscal_year": "int"}
    return create_literal_df(lake.spark, counts, schema)
