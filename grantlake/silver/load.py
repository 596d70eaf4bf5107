"""The silver job: parse bronze once and merge it into the normalised tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from grantlake.arguments import (
    DEFAULT_YEARS,
    FiscalYears,
    parse_years,
    resolve_utc_time,
)
from grantlake.control.flags import record_run
from grantlake.operators.joins import union_with_label, union_all
from grantlake.operators.merge import Replace
from grantlake.session import (
    create_literal_df,
    get_shared_dir,
    run_concurrently,
    write_work_table,
)
from grantlake.silver.entities import (
    STANDARD_ENTITIES,
    Entity,
    get_entities,
    entity_named,
    parse_all,
    parse_current_records,
    parse_latest,
)
from grantlake.sources import files
from grantlake.sources.catalog import BRONZE_TABLE
from grantlake.sources.lake import Lake
from grantlake.sources.table import Table
from grantlake.sources.upsert import MergeResult, read_changes_since, merge_into

log = logging.getLogger(__name__)

# Tables are merged concurrently, so a small batch gains nothing from smaller partitions.
_RECORDS_PER_TASK = 10_000

# Tracks the last bronze load merged into silver for each entity and fiscal year.
_BOOKMARK_PATH = "bookmarks/bronze_loads_in_silver.json"
_NEVER_LOADED = -1


@dataclass(frozen=True)
class SilverLoadResult:
    """Result of a silver load: bronze rows read, records parsed and per-entity merge results."""

    bronze_rows: int
    record_count: int
    merged: dict[str, MergeResult]
    tables: dict[str, Table]

    def counts(self) -> DataFrame:
        """Return the parsed, distinct, inserted, updated and total row counts for each table."""
        metrics = [
            {
                "table_name": name,
                "parsed_rows": result.batch_rows,
                "distinct_rows": result.batch_keys,
                "inserted": result.inserted.total(),
                "updated": result.updated.total(),
                "row_count": 0,
            }
            for name, result in self.merged.items()
        ]
        column_types = dict.fromkeys(metrics[0], "bigint") | {"table_name": "string"}
        table_rows_df = union_with_label(
            {n: t.read().selectExpr("1L AS row_count") for n, t in self.tables.items()}
        )
        return (
            union_all(
                [
                    create_literal_df(
                        table_rows_df.sparkSession, metrics, column_types
                    ),
                    table_rows_df,
                ]
            )
            .groupBy("table_name")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in column_types
                    if name != "table_name"
                ]
            )
        )


def load_silver(
    lake: Lake,
    years: FiscalYears = DEFAULT_YEARS,
    names: Sequence[str] = STANDARD_ENTITIES,
    run_time: datetime | None = None,
    keyed_only: bool = False,
) -> SilverLoadResult:
    """Merge the latest bronze records for the given fiscal years into the named entities.

    The bronze table must exist; ``keyed_only`` excludes its rows with a null project number.
    Tables commit independently, and a failure in any of them fails the job. A rerun completes
    the remaining tables without writing to those already committed.
    """
    years = parse_years(years)
    run_time = resolve_utc_time(run_time)
    entities = get_entities(names)
    records = parse_current_records(
        lake.input_table(BRONZE_TABLE), entities, years, keyed_only
    )
    result = merge_records(lake, records, entities, run_time)
    record_run(lake, "silver", years, run_time)
    return result


def follow_bronze(
    lake: Lake,
    years: Sequence[int] | None = None,
    names: Sequence[str] = STANDARD_ENTITIES,
    run_time: datetime | None = None,
    replace: Replace = Replace.IF_LATER,
) -> SilverLoadResult | None:
    """Incrementally merge any projects changed by bronze loads completed since the last call.

    The first call for a fiscal year or entity loads the full year. ``years`` defaults to all
    years loaded into bronze. The bookmark only advances once every table is merged, so the next
    call completes an interrupted run.
    """
    bronze = lake.input_table(BRONZE_TABLE)
    entities = get_entities(names)
    last_loads, bookmark = bronze.last_loads(), _read_bookmark(lake)
    last_processed = {
        year: min(bookmark.get(f"{name}/{year}", _NEVER_LOADED) for name in names)
        for year in (last_loads if years is None else years)
    }
    pending = {
        year: load_id
        for year, load_id in last_processed.items()
        if load_id < last_loads.get(year, 0)
    }
    if not pending:
        return None
    changes_df = union_all(
        (
            bronze.read([year])
            if load_id == _NEVER_LOADED
            else read_changes_since(bronze, load_id, [year])
        )
        for year, load_id in pending.items()
    )
    parse = parse_latest if bronze.reads_seed(pending) else parse_all
    records = parse(changes_df.filter("project_num IS NOT NULL"), entities)
    result = merge_records(lake, records, entities, resolve_utc_time(run_time), replace)
    bookmark |= {
        f"{name}/{year}": bronze.current.number for name in names for year in pending
    }
    files.write_text(lake.spark, lake.path(_BOOKMARK_PATH), json.dumps(bookmark))
    return result


def merge_records(
    lake: Lake,
    records: DataFrame,
    entities: Sequence[Entity],
    run_time: datetime,
    replace: Replace = Replace.IF_LATER,
) -> SilverLoadResult:
    """Merge parsed records into the tables of ``entities`` concurrently.

    Only fiscal year partitions with changed rows are rewritten. These can differ from the
    requested years, because the fiscal year comes from the record itself.
    """
    with files.temporary_folder(lake.spark, get_shared_dir(lake.spark)) as staging_dir:
        # Stage the records as Parquet so each entity scans only the columns it needs.
        records = write_work_table(records, f"{staging_dir}/records")
        count_exprs = expr("sum(version_count) AS versions"), expr(
            "count(*) AS records"
        )
        year_counts = records.groupBy("fiscal_year").agg(*count_exprs).collect()
        years = [row.fiscal_year for row in year_counts]
        bronze_rows = sum(row.versions for row in year_counts)
        record_count = sum(row.records for row in year_counts)
        log.info("parsed %d records from %d bronze rows", record_count, bronze_rows)
        parsed_df = records.coalesce(record_count // _RECORDS_PER_TASK + 1)

        def merge_entity(entity: Entity) -> tuple[MergeResult, Table]:
            table = lake.table(entity.table)
            result = merge_into(table, entity.rows(parsed_df), run_time, years, replace)
            log.info("merged into %s: %s", entity.table, result)
            return result, table

        results, tables = zip(*run_concurrently(lake.spark, merge_entity, entities))
    names = [entity.name for entity in entities]
    return SilverLoadResult(
        bronze_rows, record_count, dict(zip(names, results)), dict(zip(names, tables))
    )


def refresh_entity(
    lake: Lake, name: str, run_time: datetime | None = None
) -> DataFrame:
    """Merge all of bronze into one entity's table and return the updated table.

    Only that entity's fields are parsed.
    """
    entity = entity_named(name)
    entity_df = entity.rows(
        parse_current_records(lake.input_table(BRONZE_TABLE), [entity])
    )
    table = lake.table(entity.table)
    merge_into(table, entity_df, resolve_utc_time(run_time))
    return table.read()


def _read_bookmark(lake: Lake) -> dict[str, int]:
    """Read the bookmark. A truncated file is ignored, forcing a full reload but losing no data."""
    try:
        return json.loads(
            files.read_text(lake.spark, lake.path(_BOOKMARK_PATH)) or "{}"
        )
    except json.JSONDecodeError:
        log.warning(
            "the bookmark %s is broken; all years are merged again", _BOOKMARK_PATH
        )
        return {}
