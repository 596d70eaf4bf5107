"""Bronze job: upsert landing lines into the raw table, keeping the latest extract per key."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from grantlake.arguments import (
    DEFAULT_YEARS,
    FiscalYears,
    parse_years,
    resolve_utc_time,
)
from grantlake.bronze.versions import VERSION_ORDER_COLUMNS
from grantlake.control.flags import record_run
from grantlake.functions.keys import PROJECT_KEY
from grantlake.landing.lines import quarantine, validate_lines
from grantlake.landing.zone import with_line_numbers, read_lines, read_new_lines
from grantlake.operators.joins import union_all
from grantlake.operators.latest import get_latest_records
from grantlake.operators.merge import Replace, with_merge_action
from grantlake.session import cached
from grantlake.sources.catalog import BRONZE_TABLE, LOADED_FILES_TABLE
from grantlake.sources.lake import Lake
from grantlake.sources.table import Snapshot, Table
from grantlake.sources.upsert import MergeResult, merge_into

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BronzeLoadResult:
    """Line counts and merge results per fiscal year for one bronze load."""

    lines_read: dict[int, int]
    lines_rejected: dict[int, int]
    merged: MergeResult
    table: Table
    before: Snapshot

    @property
    def rows(self) -> DataFrame:
        """Post-merge rows for the loaded fiscal years, each with its merge ``action``."""
        years = list(self.lines_read)
        before_df = self.table.read_snapshot(self.before).filter(
            self.table.in_partitions(years)
        )
        return with_merge_action(self.table.read(years), before_df, PROJECT_KEY)


def load_bronze(
    lake: Lake,
    years: FiscalYears = DEFAULT_YEARS,
    lines: DataFrame | None = None,
    run_time: datetime | None = None,
    keep_unkeyed: bool = False,
) -> BronzeLoadResult:
    """Load all landing files for the given fiscal years, leaving other partitions untouched.

    Reads ``lines`` if provided, otherwise the lake's landing zone, which must exist. The load is
    idempotent: reloading the same files writes nothing. Seed table rows in these years that have
    no project number are moved to quarantine unless ``keep_unkeyed`` is set.
    """
    years = parse_years(years)
    if lines is None:
        lines = read_lines(lake.spark, lake.landing)
    with cached(_validate_lines_for_years(lines, years)) as validated_df:
        return _merge_into_bronze(
            lake,
            validated_df,
            resolve_utc_time(run_time),
            years,
            keep_unkeyed=keep_unkeyed,
        )


def load_new_files(
    lake: Lake, years: list[int], run_time: datetime, lines: DataFrame | None = None
) -> tuple[int, BronzeLoadResult | None]:
    """Incrementally load new files for the given years; return the file count and load result.

    If there are no new files, writes nothing and returns ``(0, None)``. Files are marked as
    loaded only after the bronze merge, so a failure between the two steps loses no data.
    """
    loaded_files_table = lake.table(LOADED_FILES_TABLE)
    if lines is None:
        lines = read_new_lines(
            lake.spark, lake.landing, years, loaded_files_table.read(years)
        )
    else:
        lines = lines.join(loaded_files_table.read(years), "file_path", "left_anti")
    with cached(_validate_lines_for_years(lines, years)) as validated_df:
        new_files_df = validated_df.groupBy("file_path", "fiscal_year").agg(
            expr("count(*) AS line_count")
        )
        if not (file_count := new_files_df.count()):
            return 0, None
        result = _merge_into_bronze(lake, validated_df, run_time, years)
        loaded_files_table.append(new_files_df, run_time)
    return file_count, result


def merge_lines(
    lake: Lake, lines: DataFrame, run_time: datetime, replace: Replace
) -> BronzeLoadResult:
    """Merge landing lines from any fiscal year into bronze, e.g. a streaming micro-batch."""
    with cached(_validate_lines_for_years(lines)) as validated_df:
        return _merge_into_bronze(lake, validated_df, run_time, replace=replace)


def to_bronze(keyed_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Map lines with a ``project_num`` to the bronze schema, without the ingestion timestamp."""
    return keyed_lines.selectExpr(
        "project_num",
        "fiscal_year",
        "line_text AS data_object",
        "source_date",
        *extra_columns,
    )


def _validate_lines_for_years(
    lines: DataFrame, years: list[int] | None = None
) -> DataFrame:
    filtered_df = lines.filter(col("fiscal_year").isin(years)) if years else lines
    return validate_lines(filtered_df.drop("landed_at", "record_count"))


def _merge_into_bronze(
    lake: Lake,
    validated_df: DataFrame,
    run_time: datetime,
    years: list[int] | None = None,
    replace: Replace = Replace.IF_LATER,
    keep_unkeyed: bool = True,
) -> BronzeLoadResult:
    """Quarantine the lines that have no key, merge the others and update the bronze flag.

    The quarantine is written first, so a stop in between loses nothing.
    """
    line_counts = (
        validated_df.groupBy("fiscal_year", isnotnull("reason")).count().collect()
    )
    valid_counts = Counter(
        {year: count for year, is_invalid, count in line_counts if not is_invalid}
    )
    invalid_counts = Counter(
        {year: count for year, is_invalid, count in line_counts if is_invalid}
    )
    years = years or sorted({*valid_counts, *invalid_counts} - {None}, reverse=True)
    lines_read = {year: valid_counts[year] + invalid_counts[year] for year in years}
    lines_rejected = {year: invalid_counts[year] for year in years}
    log.info(
        "lines read per fiscal year: %s, of which rejected: %s",
        lines_read,
        lines_rejected,
    )

    table = lake.table(BRONZE_TABLE)
    previous_snapshot = table.current
    years_to_clean = (
        [] if keep_unkeyed else [year for year in years if table.reads_seed([year])]
    )
    quarantine_dfs = (
        [with_line_numbers(validated_df, "reason IS NOT NULL")]
        if invalid_counts
        else []
    )
    quarantine_dfs += (
        [_get_unkeyed_rows(table.read(years_to_clean))] if years_to_clean else []
    )
    if quarantine_dfs:
        quarantine(lake, union_all(quarantine_dfs), run_time)
    batch_df = to_bronze(validated_df.filter("reason IS NULL"))
    deduplicate = (
        partial(_deduplicate_by_key, keep_unkeyed=keep_unkeyed)
        if table.reads_seed(years)
        else None
    )
    merge_result = merge_into(
        table, batch_df, run_time, years, replace, deduplicate, rewrite=years_to_clean
    )
    record_run(lake, "bronze", years, run_time)
    return BronzeLoadResult(
        lines_read, lines_rejected, merge_result, table, previous_snapshot
    )


def _deduplicate_by_key(adopted: DataFrame, keep_unkeyed: bool) -> DataFrame:
    """Deduplicate seed table rows by key. Partitions written by the lake have no duplicates."""
    deduplicated_df = get_latest_records(
        adopted.filter("project_num IS NOT NULL"), PROJECT_KEY, VERSION_ORDER_COLUMNS
    )
    return (
        deduplicated_df.unionByName(adopted.filter("project_num IS NULL"))
        if keep_unkeyed
        else deduplicated_df
    )


def _get_unkeyed_rows(bronze_df: DataFrame) -> DataFrame:
    return bronze_df.filter("project_num IS NULL").selectExpr(
        "string(NULL) AS file_path",
        "bigint(NULL) AS line_no",
        "'no_project_num' AS reason",
        "data_object AS line_text",
        "fiscal_year",
        "source_date",
    )
