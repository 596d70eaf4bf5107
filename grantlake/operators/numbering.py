"""Row numbering, ranking and top-N helpers."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, from_json, get, lit, row_number

from grantlake.session import checkpoint_to_shared_dir

SortOrder = Sequence[str | Column]


def number_rows(
    df: DataFrame, order_by: SortOrder, name: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers from ``start`` at any scale; ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition. Only per-partition
    statistics are collected to the driver. The sorted rows are checkpointed so that losing an
    executor cannot make the partition counts and row numbers inconsistent.
    """
    sorted_df = checkpoint_to_shared_dir(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS place",
        )
    )
    partitions = sorted(
        sorted_df.groupBy("range_no").agg(F.min("place"), count("*")).collect()
    )
    offsets = [0] * (partitions[-1].range_no + 1 if partitions else 0)
    for partition_id, first_id, row_count in partitions:
        offsets[partition_id] = start - first_id
        start += row_count
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "range_no")
    return sorted_df.withColumn(name, col("place") + offset).drop("range_no", "place")


def number_rows_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    name: str,
    block_size: int = 65536,
) -> DataFrame:
    """Number each group's rows from 0 by ``position_col``, an integer unique within the group.

    Groups are split into blocks of adjacent positions, so each row-numbering window partition
    holds at most ``block_size`` rows regardless of group size.
    """
    block_keys = [*group_cols, "block"]
    blocked_df = df.withColumn("block", floor(col(position_col) / block_size))
    running_window = Window.partitionBy(*group_cols).orderBy("block")
    block_offsets = (
        blocked_df.groupBy(*block_keys)
        .count()
        .select(
            *block_keys,
            (F.sum("count").over(running_window) - col("count")).alias("start"),
        )
    )
    return (
        blocked_df.withColumn(
            name,
            row_number().over(Window.partitionBy(*block_keys).orderBy(position_col)),
        )
        .join(block_offsets, block_keys)
        .select(*df.columns, (col("start") + col(name) - 1).alias(name))
    )


def top(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with ``rank_no`` first. Each task keeps only its local top N."""
    return rank_report(df.orderBy(*order_by).limit(n), order_by).select(
        "rank_no", *df.columns
    )


def top_n_per_key(df: DataFrame, key: str, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows per key with ``rank_no``, pruning rows before the shuffle."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def rank_report(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Append ``rank_no`` to a report with a bounded row count.

    Sorts in a single partition. Use ``number_rows`` for output that grows with the data.
    """
    return df.withColumn("rank_no", row_number().over(Window.orderBy(*order_by)))
