"""Field-level change detection between two snapshots of a silver table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def find_changed_fields(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key and changed field, with the old and new values as strings.

    Only keys in both snapshots are compared, using a null-safe join. ``source_date`` and
    ``ingestion_datetime`` are ignored, so a newer extract with identical data is not a change.
    """
    fields = [
        n
        for n in new_df.columns
        if n not in (*keys, "source_date", "ingestion_datetime")
    ]
    change_exprs = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, struct('{name}' AS field_name,"
        f" string(old.{name}) AS old_value, string(new.{name}) AS new_value))"
        for name in fields
    )
    join_condition = expr(" AND ".join(f"old.{key} <=> new.{key}" for key in keys))
    return (
        old_df.alias("old")
        .join(new_df.alias("new"), join_condition)
        .selectExpr(
            *[f"new.{key}" for key in keys], f"explode(array({change_exprs})) AS change"
        )
        .filter("change IS NOT NULL")
        .select(*keys, "change.*")
    )
