"""Deterministic deduplication to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("source_date",),
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Nulls sort lowest, and null keys are grouped together. Ties are broken by the greatest
    remaining columns, left to right, so neither row order nor task retries affect the result.
    ``aggregates`` are computed over all rows for the key.

    Uses an aggregation rather than a window to handle skew: with map-side partial aggregation,
    even a hot key shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    if not value_cols and len(order_by) == 1:
        # Link tables have the most rows in the lake but hold only a key and a date. A plain max
        # lets Spark use a hash aggregate for them instead of a sort aggregate.
        aggregated = df.groupBy(*keys).agg(
            F.max(order_by[0]).alias(order_by[0]), *agg_exprs
        )
        return aggregated.selectExpr(*df.columns, *aggregates)
    return (
        _group_for_sort_aggregate(df, keys)
        .agg(
            F.expr(f"max(struct({', '.join([*order_by, *value_cols])})) AS best"),
            *agg_exprs,
        )
        .selectExpr(*[n if n in keys else f"best.{n}" for n in df.columns], *aggregates)
    )


def _group_for_sort_aggregate(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` with a leading ``key_hash`` column to speed up a sort aggregate.

    Spark sorts fastest when rows differ in the first eight bytes of the first column.
    Project numbers share long prefixes, but their hashes do not.
    """
    return df.groupBy(xxhash64(*keys).alias("key_hash"), *keys)
