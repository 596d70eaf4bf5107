"""Pieces of DuckDB SQL that the other ``plain_sql`` modules share.

Each package states what its queries return a second time, in the plainest SQL and without
regard for scale. The tests compare the two. No job runs this SQL, and it shares no code with
the jobs, so a mistake in one doesn't hide in the other.
"""

from __future__ import annotations

PROJECT_KEY_SQL = "project_num, fiscal_year"
HAS_PROJECT_KEY = "project_num IS NOT NULL AND fiscal_year IS NOT NULL"


def json_object(text: str) -> str:
    """The text as JSON if it is one object, else null."""
    return f"IF(json_valid({text}), IF(json_type({text}) = 'OBJECT', {text}::JSON, NULL), NULL)"


def json_text(value: str, path: str = "") -> str:
    """The text or number at a path as text, else null."""
    return _json_typed_value(
        value, path, "'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'", "VARCHAR"
    )


def json_integer(value: str, path: str, kind: str = "BIGINT") -> str:
    """The integer at a path if it fits ``kind``, else null."""
    return _json_typed_value(value, path, "'BIGINT', 'UBIGINT'", kind)


def json_boolean(value: str, path: str) -> str:
    """The boolean at a path, else null."""
    return _json_typed_value(value, path, "'BOOLEAN'", "BOOLEAN")


def json_text_columns(value: str, names: str) -> str:
    """A select list of the space-separated text fields, each under its own name."""
    return ", ".join(f"{json_text(value, name)} AS {name}" for name in names.split())


def json_list(value: str, path: str) -> str:
    """The elements of the list at a path; none if there is no list."""
    return f"coalesce(json_extract({value}, '$.{path}[*]'), [])"


def qualify_latest(keys: str, order: str) -> str:
    """A clause that keeps each key's row with the greatest ``order`` columns, nulls last."""
    descending = ", ".join(
        f"{name.strip()} DESC NULLS LAST" for name in order.split(",")
    )
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {descending}) = 1"


def lenient_date(text: str) -> str:
    """The date of ``yyyy``, ``yyyy-M`` or ``yyyy-M-d`` with an optional time, else null."""
    return rf"""try_cast(CASE
        WHEN trim({text}) LIKE '0000%' THEN NULL
        WHEN regexp_full_match(trim({text}), '\d{{4}}') THEN trim({text}) || '-1-1'
        WHEN regexp_full_match(trim({text}), '\d{{4}}-\d\d?') THEN trim({text}) || '-1'
        ELSE regexp_extract(trim({text}), '^(\d{{4}}-\d\d?-\d\d?)($|[T ])', 1) END AS DATE)"""


def merged(stored: str, batch: str, keys: str) -> str:
    """The upsert of two relations with unique keys, with the ``action`` taken on each row."""
    same = " AND ".join(f"s.{k} IS NOT DISTINCT FROM b.{k}" for k in keys.split(", "))
    later = f"{same} AND b.source_date > s.source_date"
    return f"""
        SELECT *, 'kept' AS action FROM {stored} s WHERE NOT EXISTS (FROM {batch} b WHERE {later})
        UNION ALL BY NAME
        SELECT *, 'updated' AS action FROM {batch} b WHERE EXISTS (FROM {stored} s WHERE {later})
        UNION ALL BY NAME
        SELECT *, 'inserted' AS action FROM {batch} b
        WHERE NOT EXISTS (FROM {stored} s WHERE {same})"""


def _json_typed_value(value: str, path: str, json_types: str, kind: str) -> str:
    at = f"'$.{path}'" if path else "'$'"
    converted = f"try_cast(json_extract_string({value}, {at}) AS {kind})"
    return f"IF(json_type({value}, {at}) IN ({json_types}), {converted}, NULL)"


# The latest row of every bronze key, with its JSON object as ``record``.
LATEST_RECORDS = f"""(
    SELECT {PROJECT_KEY_SQL}, source_date, {json_object("data_object")} AS record
    FROM bronze_projects {qualify_latest(PROJECT_KEY_SQL, "source_date, data_object")})"""

LATEST_PROJECTS = f"(FROM {LATEST_RECORDS} WHERE project_num IS NOT NULL)"

# Every landing line with what its file's name says and what it holds.
NAMED_LINES = rf"""(
    SELECT *, split_part(file_path, '/', -1) AS file_name,
           try_cast(regexp_extract(file_name, '^projects_FY(\d{{4}})_.*\.jsonl$', 1) AS INT)
               AS fiscal_year,
           try_cast(regexp_extract(file_name, '_(\d{{4}}-\d\d-\d\d)_', 1) AS DATE) AS source_date,
           {json_object("line_text")} AS record,
           {json_text("record", "project_num")} AS project_num
    FROM landing_lines)"""

VALID_LINES = f"(FROM {NAMED_LINES} WHERE {HAS_PROJECT_KEY})"
