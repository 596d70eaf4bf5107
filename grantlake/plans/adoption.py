"""Import existing tables into a lake and profile them as published in the catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from grantlake.arguments import resolve_utc_time
from grantlake.operators.joins import union_with_label, union_all
from grantlake.session import create_literal_df, run_concurrently
from grantlake.sources.catalog import string_columns
from grantlake.sources.lake import Lake
from grantlake.sources.names import catalog_name, get_layer

# Longer strings are counted by their SHA-256 hash to avoid shuffling raw records.
_MAX_UNHASHED_LENGTH = 63


def import_tables(
    lake: Lake,
    tables: Mapping[str, DataFrame],
    label: str,
    run_time: datetime | None = None,
) -> None:
    """Append rows unchanged to the named tables, skipping any with ``label`` in their history."""
    run_time = resolve_utc_time(run_time)

    def import_table(name: str) -> None:
        table = lake.table(name)
        if all(snapshot.label != label for snapshot in table.history()):
            table.append(tables[name], run_time, label)

    run_concurrently(lake.spark, import_table, tables)


def profile_published_tables(lake: Lake, table_names: Iterable[str]) -> DataFrame:
    """Return the type and the row, null and distinct counts of each catalog table column."""
    tables = {
        name: lake.spark.table(catalog_name(name, lake.catalog_prefix))
        for name in table_names
    }
    columns = [
        {
            "layer": get_layer(name),
            "table_name": name,
            "column_name": column,
            "data_type": dtype,
        }
        for name, df in tables.items()
        for column, dtype in df.dtypes
    ]
    column_metadata = create_literal_df(
        lake.spark, columns, string_columns("layer table_name column_name data_type")
    )
    values = union_with_label({name: _values(df) for name, df in tables.items()})
    return (
        union_all(
            [
                column_metadata,
                values.groupBy("table_name", "column_name", "value").count(),
            ]
        )
        .groupBy("table_name", "column_name")
        .agg(
            expr("max(layer) AS layer"),
            expr("max(data_type) AS data_type"),
            expr("nvl(sum(`count`), 0) AS row_count"),
            expr("nvl(sum(`count`) FILTER (WHERE value IS NULL), 0) AS null_count"),
            expr("count(value) AS distinct_count"),
        )
        .select(*column_metadata.columns, "row_count", "null_count", "distinct_count")
    )


def _values(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, as strings that are equal exactly when the values are."""
    sql_templates = {
        "string": f"IF(octet_length({{0}}) > {_MAX_UNHASHED_LENGTH}, sha2({{0}}, 256), {{0}})",
        "timestamp": "string(unix_micros({0}))",
    }
    exprs = [
        sql_templates.get(dtype, "string({0})").format(name) + f" AS {name}"
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(*exprs).unpivot([], df.columns, "column_name", "value")
