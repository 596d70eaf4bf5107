"""Conditional upsert on ``source_date``, shared by the bronze and silver layers.

New keys are inserted and nothing is deleted. Key comparisons are null-safe. Duplicate keys on
either side resolve to the latest ``source_date``, with ties broken by the greatest other columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, lit

from grantlake.operators.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    null_safe_left_join,
)
from grantlake.operators.latest import get_latest_records


class Replace(Enum):
    """Controls when an incoming row replaces the existing row."""

    IF_LATER = "later"
    """Replace if both have a ``source_date`` and the incoming one is later. Used by batch jobs."""

    IF_GREATER = "greater"
    """Replace if the incoming row ranks higher in the ordering used to deduplicate a batch.
    This makes the result independent of arrival order, which streaming jobs require."""


def plan_upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    policy: Replace = Replace.IF_LATER,
) -> DataFrame:
    """Return the latest batch row per key, with its merge ``action`` and ``batch_rows`` count.

    ``batch`` must have all the target columns except ``ingestion_datetime``.
    """
    columns = [name for name in target.columns if name != "ingestion_datetime"]
    incoming = get_latest_records(
        batch.selectExpr(*columns), keys, batch_rows=count("*")
    )
    if policy is Replace.IF_LATER:
        return with_merge_action(incoming, target, keys)
    version_cols = [
        "source_date",
        *[name for name in columns if name not in (*keys, "source_date")],
    ]
    matched_target = null_safe_semi_join(target, batch.select(*keys))
    return with_merge_action(
        incoming, matched_target, keys, f"struct({', '.join(version_cols)})"
    )


def with_merge_action(
    incoming: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    version_expr: str = "source_date",
) -> DataFrame:
    """Add ``action``: inserted for a new key, updated for a greater version, otherwise kept.

    Only the keys and the columns in ``version_expr`` are read from ``target``.
    """
    target_versions = target.groupBy(*keys).agg(
        expr(f"max({version_expr}) AS known"), expr("1 AS is_known")
    )
    action = f"""
        CASE WHEN is_known IS NULL THEN 'inserted'
             WHEN {version_expr} > known THEN 'updated'
             ELSE 'kept' END AS action"""
    return null_safe_left_join(incoming, target_versions, keys).selectExpr(
        *incoming.columns, action
    )


def apply_upsert(
    target: DataFrame,
    plan: DataFrame,
    keys: Sequence[str],
    run_time: datetime,
    broadcast_keys: bool = False,
) -> DataFrame:
    """Apply a ``plan_upsert`` result to ``target``, timestamping upserted rows with ``run_time``.

    Set ``broadcast_keys`` when the updated key set is known to be small, to avoid shuffling
    the target.
    """
    upserts = plan.filter("action != 'kept'").withColumn(
        "ingestion_datetime", lit(run_time)
    )
    updated_keys = plan.filter("action = 'updated'").selectExpr(*keys)
    unchanged = null_safe_anti_join(
        target, broadcast(updated_keys) if broadcast_keys else updated_keys
    )
    return unchanged.union(upserts.selectExpr(*target.columns))
