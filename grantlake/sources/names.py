"""Register a table's current snapshot in the Spark catalog.

Load directories are registered as partitions of an external table, and a view selects the current
ones. The view is replaced atomically, so readers never see a partial load. The tables are visible
to other sessions if Spark is configured with a shared metastore.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

from grantlake.sources import files
from grantlake.sources.catalog import TableSpec
from grantlake.sources.table import Table

_LAYER_BY_PREFIX = {
    "bronze": "bronze",
    "silver": "silver",
    "dim": "gold",
    "fact": "gold",
    "bridge": "gold",
}


def get_layer(table_name: str) -> str:
    """Return the table's layer: ``bronze``, ``silver``, ``gold`` or, by default, ``operations``."""
    return _LAYER_BY_PREFIX.get(table_name.partition("_")[0], "operations")


def catalog_name(table_name: str, prefix: str = "") -> str:
    """Return the table name qualified by its layer's database, e.g. ``silver.silver_projects``."""
    return f"{prefix}{get_layer(table_name)}.{table_name}"


def register_table(table: Table, prefix: str = "") -> None:
    """Create or update the ``catalog_name`` view of the table's current rows and declared columns.

    Without a prefix, also create a temporary view under the unqualified table name.
    """
    spark, snapshot = table.spark, table.current
    view_name = catalog_name(table.name, prefix)
    columns = ", ".join(snapshot.columns)
    for database in (get_layer(table.name), "lake_files"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{database}")

    partitions_by_load = defaultdict(list)
    for load, partition in snapshot.parts:
        partitions_by_load[load].append(partition)
    predicates = [
        f"load = {n} AND {table.partition_condition(partitions_by_load[n])}"
        for n in partitions_by_load
    ]
    query = f"SELECT {columns} FROM {_register_loads_table(table, prefix)} WHERE {' OR '.join(predicates) or 'false'}"
    if snapshot.seed:
        seed_table = _create_external_table(
            table, prefix, snapshot.seed, snapshot.columns
        )
        replaced_predicate = table.partition_condition(snapshot.seed_replaced)
        query += f" UNION ALL SELECT {columns} FROM {seed_table} WHERE NOT {replaced_predicate}"
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view_name) else 'CREATE'} VIEW {view_name} AS {query}"
    )
    if not prefix:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {table.name} AS SELECT * FROM {view_name}"
        )


def _register_loads_table(table: Table, prefix: str) -> str:
    """Register committed load directories as external table partitions; return the table name."""
    snapshot = table.current
    partition_cols = (
        ["load", snapshot.partition_by] if snapshot.partition_by else ["load"]
    )
    name = _create_external_table(
        table, prefix, table.path, {**snapshot.columns, "load": "int"}, *partition_cols
    )
    partition_clauses = []
    for part in snapshot.parts:
        partition_spec = [
            f"{column} = {'NULL' if value is None else value}"
            for column, value in zip(partition_cols, part)
        ]
        location = _location_clause(table, table.folder_of(*part))
        partition_clauses.append(f"PARTITION ({', '.join(partition_spec)}) {location}")
    if partition_clauses:
        table.spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
        )
    return name


def _create_external_table(
    table: Table, prefix: str, path: str, columns: dict[str, str], *partition_by: str
) -> str:
    """Create an external table named with a hash of its definition, so it never needs dropping."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    definition = f"({TableSpec(columns).schema}) USING parquet {partition_clause} {_location_clause(table, path)}"
    name = f"{prefix}lake_files.{table.name}_{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
    table.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")
    return name


def _location_clause(table: Table, path: str) -> str:
    escaped_path = (
        files.qualify_path(table.spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"
