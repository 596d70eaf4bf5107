"""Upsert batches into tables and read the rows changed by those upserts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from grantlake.operators.merge import Replace, apply_upsert, plan_upsert
from grantlake.session import get_broadcast_threshold, cached
from grantlake.sources.table import Partitions, Table

# Per-entry overhead in a broadcast hash table, excluding the key itself.
_BYTES_PER_ENTRY = 32


@dataclass(frozen=True)
class MergeResult:
    """Merge metrics: inserted and updated key counts per partition, and the batch size."""

    inserted: Counter = field(default_factory=Counter)
    updated: Counter = field(default_factory=Counter)
    batch_rows: int = 0
    batch_keys: int = 0


def merge_into(
    table: Table,
    batch_df: DataFrame,
    run_time: datetime,
    partitions: Partitions | None = None,
    replace: Replace = Replace.IF_LATER,
    clean_existing: Callable[[DataFrame], DataFrame] | None = None,
    rewrite: Partitions = (),
) -> MergeResult:
    """Upsert ``batch_df`` on the table's merge keys, writing only changed partitions in one load.

    A batch with no changes writes nothing, except to create a missing table. If given,
    ``partitions`` must cover the batch; other partitions are pruned. ``clean_existing`` is applied
    to existing rows being rewritten. Partitions in ``rewrite`` are written even if unchanged.
    """
    keys = table.spec.keys
    target_df = table.read()
    pruned_df = target_df.filter(table.in_partitions(partitions))
    with cached(plan_upsert(pruned_df, batch_df, keys, replace)) as plan_df:
        entry_size_expr = (
            f"octet_length(concat_ws('', {', '.join(keys)})) + {_BYTES_PER_ENTRY}"
        )
        stats = (
            plan_df.groupBy(
                expr(f"{table.spec.partition_by or 'int(NULL)'} AS part"), "action"
            )
            .agg(
                expr("count(*) AS key_count"),
                expr("sum(batch_rows) AS batch_rows"),
                expr(f"sum({entry_size_expr}) AS bytes"),
            )
            .collect()
        )
        inserted, updated = (
            Counter({row.part: row.key_count for row in stats if row.action == action})
            for action in ("inserted", "updated")
        )
        changed_partitions = list({*inserted, *updated, *rewrite})
        if changed_partitions or not table.exists:
            key_bytes = sum(row.bytes for row in stats if row.action == "updated")
            broadcast_keys = key_bytes <= get_broadcast_threshold(table.spark)
            existing_df = (
                clean_existing(target_df) if clean_existing else target_df
            ).filter(table.in_partitions(changed_partitions))
            table.write(
                apply_upsert(existing_df, plan_df, keys, run_time, broadcast_keys),
                run_time,
                changed_partitions,
            )
    batch_keys = sum(row.key_count for row in stats)
    return MergeResult(
        inserted, updated, sum(row.batch_rows for row in stats), batch_keys
    )


def read_changes_since(
    table: Table, load_number: int, partitions: Partitions | None = None
) -> DataFrame:
    """Read the current rows inserted or updated by merges committed after ``load_number``."""
    newer_snapshots = takewhile(
        lambda snapshot: snapshot.number > load_number, table.history()
    )
    load_timestamps = [
        datetime.fromisoformat(snapshot.loaded_at) for snapshot in newer_snapshots
    ]
    return table.read(partitions).filter(
        col("ingestion_datetime").isin(load_timestamps)
    )
