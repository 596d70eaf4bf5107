"""Nested field profiling for JSON objects with an unknown schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from grantlake.functions.json_text import (
    array_elements_sql,
    member_map_sql,
    tag_strings_sql,
    tagged_type_sql,
    untag_string_sql,
)
from grantlake.operators.joins import union_all
from grantlake.session import checkpoint_to_shared_dir

# Most records are fully expanded in one pass. More deeply nested ones need additional passes.
_LEVELS_PER_PASS = 3


def count_paths(df: DataFrame, json_col: str, by: str) -> DataFrame:
    """Return partial counts of the JSON objects in ``json_col`` by field path and type.

    The output columns are ``by``, ``field_path``, ``json_type`` and ``records``. A combination may
    appear more than once, so the caller must sum the counts. Paths look like ``a``, ``a.b`` and
    ``a[].b``, and cover every nesting level and array element. Non-object inputs are ignored.

    Each record stays in one row while its objects are expanded level by level, so its paths are
    deduplicated map-side and only counts are shuffled.
    """
    root_sql = (
        f"array(('' AS prefix, {tag_strings_sql(json_col)} AS object)) AS pending"
    )
    records = df.selectExpr(by, "1L AS records", "array() AS found", root_sql)
    counts = []
    while not counts or not records.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            records = _expand_pending_objects(records, by)
        aggregated = checkpoint_to_shared_dir(
            records.selectExpr(
                by,
                "records",
                "IF(size(pending) > 0, (found, pending), NULL) AS unfinished",
                "explode_outer(IF(size(pending) > 0, NULL, found)) AS typed_path",
            )
            .groupBy(by, "unfinished", "typed_path")
            .agg(expr("sum(records) AS records"))
        )
        counts.append(aggregated.filter("typed_path IS NOT NULL"))
        records = aggregated.filter("unfinished IS NOT NULL").select(
            by, "records", "unfinished.*"
        )
    return union_all(counts).selectExpr(
        by,
        "split(typed_path, ' ', 2)[1] AS field_path",
        "split(typed_path, ' ', 2)[0] AS json_type",
        "records",
    )


def _expand_pending_objects(records: DataFrame, by: str) -> DataFrame:
    """Add the ``pending`` objects' typed paths to ``found`` and queue their nested objects."""
    member = (
        f"(concat(o.prefix, {untag_string_sql('e.key')}) AS path, e.value AS value)"
    )
    entries = f"nvl(map_entries({member_map_sql('o.object')}), array())"
    members = f"flatten(transform(pending, o -> transform({entries}, e -> {member})))"
    nested_objects = f"""
        transform(
            filter(coalesce({array_elements_sql("m.value")}, array(m.value)), v -> left(v, 1) = '{{'),
            v -> (concat(m.path, IF(left(m.value, 1) = '[', '[].', '.')) AS prefix, v AS object))"""
    typed_paths = (
        f"transform(members, m -> concat({tagged_type_sql('m.value')}, ' ', m.path))"
    )
    return records.selectExpr(
        by, "records", "found", f"{members} AS members"
    ).selectExpr(
        by,
        "records",
        f"array_union(found, {typed_paths}) AS found",
        f"flatten(transform(members, m -> {nested_objects})) AS pending",
    )
