"""Upsert into child tables and delete the rows that were removed upstream."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, expr, lit

from grantlake.arguments import resolve_utc_time
from grantlake.bronze.versions import parse_latest_projects
from grantlake.functions.keys import PROJECT_KEY
from grantlake.operators.joins import splittable_join, union_all
from grantlake.operators.latest import get_latest_records
from grantlake.session import cached
from grantlake.silver.entities import Entity, entity_named
from grantlake.sources.catalog import BRONZE_TABLE
from grantlake.sources.lake import Lake
from grantlake.sources.records import RECORD_SCHEMA, select_record_schema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncResult:
    """Result of a sync: inserted, updated and deleted row counts, and the resulting table."""

    counts: dict[str, int]
    rows: DataFrame


def sync_children(
    lake: Lake, name: str, run_time: datetime | None = None
) -> SyncResult:
    """Replace each project's child rows with those in its latest record, if that record is newer.

    A record is newer if the project has no existing child rows, or if its ``source_date`` is
    later than all of theirs. An empty array deletes all child rows; a missing or non-array value
    is ignored. Projects are matched on the bronze key. Only fiscal year partitions with a newer
    record are rewritten, and the sync is idempotent.
    """
    entity = entity_named(name)
    run_time = resolve_utc_time(run_time)
    if not isinstance(RECORD_SCHEMA.get(entity.source), list):
        raise ValueError(
            f"{name} isn't a list in the record, so it has no children to remove"
        )
    table = lake.table(entity.table)
    source_df = (
        parse_latest_projects(
            lake.read(BRONZE_TABLE), select_record_schema(entity.source)
        )
        .select(*PROJECT_KEY, "source_date", "record.*")
        .filter(f"{entity.source} IS NOT NULL")
    )
    target_df, action_counts = table.read(), Counter()
    with cached(_filter_newer_records(entity, source_df, target_df)) as updates_df:
        if (years := table.partitions_of(updates_df)) or not table.exists:
            affected_df = target_df.filter(table.in_partitions(years))
            with cached(
                _replace_children(entity, affected_df, updates_df, run_time)
            ) as synced_df:
                table.write(synced_df, run_time, years)
                actions_df = synced_df.select("action").union(
                    affected_df.selectExpr("'before'")
                )
                action_counts.update(
                    dict(actions_df.groupBy("action").count().collect())
                )
    deleted_count = (
        action_counts["before"] - action_counts["updated"] - action_counts["kept"]
    )
    counts = {
        "inserted": action_counts["inserted"],
        "updated": action_counts["updated"],
        "deleted": deleted_count,
    }
    log.info("synced %s: %s", entity.table, counts)
    return SyncResult(counts, table.read())


def _filter_newer_records(
    entity: Entity, source_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    target_stats_df = target_df.groupBy(*PROJECT_KEY).agg(
        expr("max(source_date) AS stored_date"), expr("count(*) AS stored_rows")
    )
    return (
        source_df.join(target_stats_df, PROJECT_KEY, "left")
        .filter(
            f"IF(stored_rows IS NULL, size({entity.source}) > 0, source_date > stored_date)"
        )
        .select(*source_df.columns)
    )


def _replace_children(
    entity: Entity, target_df: DataFrame, updates_df: DataFrame, run_time: datetime
) -> DataFrame:
    updated_keys_df = updates_df.selectExpr(*PROJECT_KEY, "true AS outdated")
    existing_df = target_df.withColumn("arrived", lit(False))
    existing_df = splittable_join(existing_df, updated_keys_df, PROJECT_KEY, "left")
    incoming_df = entity.rows(updates_df).withColumns(
        {"ingestion_datetime": lit(run_time), "arrived": lit(True)}
    )
    merged_df = get_latest_records(
        union_all([existing_df, incoming_df]),
        entity.spec.keys,
        ["arrived"],
        is_new=bool_and("arrived"),
    )
    return merged_df.filter("outdated IS NULL").selectExpr(
        *target_df.columns,
        "CASE WHEN is_new THEN 'inserted' WHEN arrived THEN 'updated' ELSE 'kept' END AS action",
    )
