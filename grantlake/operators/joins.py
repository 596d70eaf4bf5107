"""Join and union helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod, xxhash64


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split skewed keys across tasks.

    AQE only handles skew when both sides come directly from a shuffle, which is not the case
    after an aggregation or join on the same keys. Adding the key hash as a join key gives each
    side its own shuffle, and costs nothing when one side is small enough to broadcast.
    """
    key_hash = xxhash64(*keys)
    return (
        left.withColumn("key_hash", key_hash)
        .join(right.withColumn("key_hash", key_hash), ["key_hash", *keys], how)
        .drop("key_hash")
    )


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows that match ``keys_df`` on all its columns, using null-safe equality."""
    return _filter_by_key(df, keys_df, "left_semi")


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows that match ``keys_df`` on all its columns, using null-safe equality."""
    return _filter_by_key(df, keys_df, "left_anti")


def null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on ``keys`` using null-safe equality, adding the non-key columns of ``right``."""
    key_aliases = {name: f"other_{name}" for name in keys}
    join_condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in key_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(key_aliases), expr(join_condition), "left"
    )
    return joined.drop(*key_aliases.values())


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int = 1024,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run a salted inner join for keys that have many rows on both sides.

    AQE detects skew by input size, so it misses keys where only the output is large. This join
    salts each side of a key into buckets of about ``tile_rows`` rows. Each pair of left and right
    buckets forms a tile that is assigned to a partition independently.

    Disable ``may_broadcast`` when the inputs are far larger than the planner estimates. It does
    not account for the rows that an explode adds, and would broadcast them all.
    """
    sides = [
        left.selectExpr(*keys, "true AS is_left"),
        right.selectExpr(*keys, "false AS is_left"),
    ]
    bucket_counts = (
        union_all(sides)
        .groupBy(*keys)
        .agg(
            expr(f"ceil(count_if(is_left) / {tile_rows:d}) AS tile_rows"),
            expr(f"ceil(count_if(NOT is_left) / {tile_rows:d}) AS tile_columns"),
        )
        .filter("tile_rows > 0 AND tile_columns > 0")
    )
    tile_keys = [*keys, "tile_rows", "tile_columns"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            splittable_join(
                df if may_broadcast else df.hint("merge"), bucket_counts, keys
            )
            .withColumn(salt_col, pmod(xxhash64(*df.columns), salt_col))
            .withColumn(replica_col, expr(f"explode(sequence(0, {replica_col} - 1))"))
            .repartition(num_partitions, *tile_keys)
        )

    salted_right = add_salt(right, "tile_columns", "tile_rows").hint("shuffle_hash")
    return (
        add_salt(left, "tile_rows", "tile_columns")
        .join(salted_right, tile_keys)
        .drop(*tile_keys[-2:])
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union the DataFrames, prepending ``label_col`` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def sum_per_table(
    df: DataFrame, table_names: Iterable[str], **metrics: Column
) -> DataFrame:
    """Sum ``metrics`` per ``table_name``, returning zeros for listed tables that have no rows."""
    tables_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(table_names))).alias("table_name")
    )
    metrics_df = df.select(
        "table_name", *[v.cast("bigint").alias(n) for n, v in metrics.items()]
    )
    return (
        union_all([metrics_df, tables_df])
        .groupBy("table_name")
        .agg(*[expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics])
    )


def _filter_by_key(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_condition = " AND ".join(
        f"{name} <=> wanted_{name}" for name in keys_df.columns
    )
    renamed_keys = keys_df.toDF(*[f"wanted_{name}" for name in keys_df.columns])
    return df.join(renamed_keys, expr(join_condition), how)
