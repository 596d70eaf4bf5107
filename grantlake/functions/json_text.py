"""Lenient, typed parsing of JSON strings.

A *schema* (``Shape``) declares what to parse: a Spark type name for a scalar, a one-element list
for a JSON array, or a dict for a JSON object. ``{"pmid": "bigint", "terms": ["string"]}`` parses
two fields and ignores the rest.

The same rules apply across the lake: input that isn't exactly one JSON object parses to null; a
value of the wrong type becomes null without affecting other fields; a number in a string field
keeps its original formatting; for duplicate keys, the last value wins.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Shape = str | list["Shape"] | dict[str, "Shape"]

# Spark ignores anything after the first JSON value. To detect trailing content, the input is
# wrapped in an array whose second and last element must be a sentinel. The array and sentinel
# use a random key, so the input can't pass the check by closing the array or injecting another.
_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"
_JSON_WRAPPER = (f'{{"{_SENTINEL_KEY}":[', f',{{"{_SENTINEL_KEY}":true}}]}}')
_WRAPPED_VALUE_EXPR = f"get(parsed.{_SENTINEL_KEY}, 0)"
_TRAILING_SENTINEL_EXPR = (
    f"IF(size(parsed.{_SENTINEL_KEY}) = 2, get(parsed.{_SENTINEL_KEY}, 1), NULL)"
)

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'maxStringLen', '2147483647', 'columnNameOfCorruptRecord', 'flaw')"
)

# The variant types that each declared type accepts.
_ACCEPTED_TYPES = {
    "string": "STRING|BIGINT|DECIMAL|DOUBLE",
    "int": "BIGINT",
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
}

# Captures everything up to the next number with a fraction or exponent, then the number itself.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
)


def with_parsed_json(
    df: DataFrame, json_col: str, schema: dict[str, Shape], name: str
) -> DataFrame:
    """Parse the JSON object in ``json_col`` into a new struct column ``name``, null if invalid.

    A single typed ``from_json`` handles nearly every record. If a conversion fails, or Spark may
    have coerced a value in a string field, the record falls back to field-by-field parsing. The
    path taken affects only performance, never the result.
    """
    fast_path_fields = ", ".join(
        f"{_WRAPPED_VALUE_EXPR}.{field} AS {field}" for field in schema
    )
    floats_quoted = f"""regexp_replace({tag_strings_sql(json_col)}, r'{_NEXT_FLOAT_PATTERN}', '$1" $2"')"""
    fallback = _parse_tagged_object_sql(floats_quoted, schema)
    # Spark also skips some malformed tokens as if they were type mismatches. Parsing without
    # any type conversion distinguishes the two kinds of error.
    is_well_formed = (
        f"{_parse_wrapped_sql(json_col, 'struct<unused: string>')}.flaw IS NULL"
    )
    use_fast_path = (
        f"parsed.flaw IS NULL AND NOT ({_may_be_coerced_sql(json_col, schema)})"
    )
    record = f"""
        CASE WHEN {_TRAILING_SENTINEL_EXPR}.{_SENTINEL_KEY} IS NULL OR {_WRAPPED_VALUE_EXPR} IS NULL THEN NULL
             WHEN {use_fast_path} THEN struct({fast_path_fields})
             WHEN parsed.flaw IS NULL OR {is_well_formed} THEN {fallback} END"""
    parsed = _parse_wrapped_sql(
        json_col, _schema_to_ddl({**schema, _SENTINEL_KEY: "boolean"})
    )
    return (
        df.selectExpr("*", f"{parsed} AS parsed").selectExpr(
            "* EXCEPT (parsed)", f"{record} AS checked"
        )
        # Avoid reparsing: Spark inlines projections into filters, but not a generator's output.
        .selectExpr("* EXCEPT (checked)", f"explode(array(checked)) AS {name}")
    )


def parse_json_members(json_col: str) -> Column:
    """Parse the JSON object in ``json_col`` into a map of variants, or null if invalid."""
    return expr(member_map_sql(json_col, "variant"))


def explode_json_members(df: DataFrame, json_col: str) -> DataFrame:
    """Explode the JSON object in ``json_col`` into one row per member, dropping non-object rows.

    ``json_col`` is replaced by ``place`` (zero-based position), ``field_name``, ``json_type`` and
    ``is_empty``, which is true for null, ``""`` and ``[]``. An empty object produces one row
    with a null ``field_name``.
    """
    passthrough_cols = [name for name in df.columns if name != json_col]
    return (
        df.selectExpr(
            *passthrough_cols,
            f"explode(array({member_map_sql(tag_strings_sql(json_col))})) AS members",
        )
        .filter("members IS NOT NULL")
        .selectExpr(
            *passthrough_cols, "posexplode_outer(members) AS (place, name, value)"
        )
        .selectExpr(
            *passthrough_cols,
            "place",
            f"{untag_string_sql('name')} AS field_name",
            f"{tagged_type_sql('value')} AS json_type",
            "value IS NULL OR value IN (' ', '[]') AS is_empty",
        )
    )


def merge_maps(*map_exprs: str) -> Column:
    """Merge the given SQL map expressions, keeping the last value for each key.

    Null maps are treated as empty.
    """
    entries = ", ".join(
        f"nvl(map_entries({map_expr}), array())" for map_expr in map_exprs
    )
    return expr(_deduplicated_map_sql(f"concat({entries})"))


def is_valid_json(json_col: str) -> Column:
    """Return whether ``json_col`` contains exactly one JSON value of any type; never null."""
    is_valid = f"(contains({_TRAILING_SENTINEL_EXPR}, '{_SENTINEL_KEY}') AND parsed.flaw IS NULL) IS TRUE"
    return expr(_let_sql("parsed", _parse_wrapped_sql(json_col, "string"), is_valid))


def cast_variant(value: str, schema: str | list[Shape]) -> Column:
    """Cast the SQL variant expression ``value`` to a scalar or array type."""
    return expr(_cast_variant_sql(value, schema))


def tag_strings_sql(json_expr: str) -> str:
    """Return SQL that tags JSON strings by inserting a space after every double quote.

    Parsed as strings, ``"12"`` and ``12`` are identical. The space distinguishes them without
    affecting whether the JSON is valid.
    """
    return f"""replace({json_expr}, '"', '" ')"""


def untag_string_sql(tagged_expr: str) -> str:
    """Return SQL that reverses ``tag_strings_sql`` for a key or string value."""
    return f"""replace(substr({tagged_expr}, 2), '" ', '"')"""


def tagged_type_sql(value: str) -> str:
    """Return SQL for the JSON type of a value parsed as a string from ``tag_strings_sql`` output.

    A number is an ``integer`` if it has no fraction or exponent.
    """
    return f"""
        CASE nvl(left({value}, 1), 'n')
            WHEN ' ' THEN 'string' WHEN 'n' THEN 'null' WHEN '[' THEN 'array'
            WHEN '{{' THEN 'object' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
            ELSE IF({value} RLIKE '^-?[0-9]+$', 'integer', 'float') END"""


def member_map_sql(json_expr: str, value_type: str = "string") -> str:
    """Return SQL that parses the input into a map, or null unless it is exactly one JSON object."""
    has_unique_keys = f"size(array_distinct(map_keys({_WRAPPED_VALUE_EXPR}))) = size({_WRAPPED_VALUE_EXPR})"
    members = f"IF({has_unique_keys}, {_WRAPPED_VALUE_EXPR}, {_deduplicated_map_sql(f'map_entries({_WRAPPED_VALUE_EXPR})')})"
    is_valid = f"map_contains_key({_TRAILING_SENTINEL_EXPR}, '{_SENTINEL_KEY}') AND parsed.flaw IS NULL"
    parsed = _parse_wrapped_sql(json_expr, f"map<string, {value_type}>")
    return _let_sql("parsed", parsed, f"IF({is_valid}, {members}, NULL)")


def array_elements_sql(value: str) -> str:
    """Return SQL that parses a tagged JSON array into an array of strings; null for non-arrays."""
    elements = f"from_json({value}, 'array<string>', {_STRICT_JSON_OPTIONS})"
    return f"IF(left({value}, 1) = '[', {elements}, NULL)"


def _parse_wrapped_sql(json_expr: str, element_type: str) -> str:
    ddl = f"{_SENTINEL_KEY} array<{element_type}>, flaw string"
    return f"from_json(concat('{_JSON_WRAPPER[0]}', {json_expr}, '{_JSON_WRAPPER[1]}'), '{ddl}', {_STRICT_JSON_OPTIONS})"


def _deduplicated_map_sql(entries: str) -> str:
    is_last = "i = size(entries) - array_position(reverse(entries.key), entry.key)"
    return _let_sql(
        "entries",
        entries,
        f"map_from_entries(filter(entries, (entry, i) -> {is_last}))",
    )


def _let_sql(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _schema_to_ddl(schema: Shape) -> str:
    if isinstance(schema, dict):
        fields = ", ".join(
            f"{name}: {_schema_to_ddl(field_type)}"
            for name, field_type in schema.items()
        )
        return f"struct<{fields}>"
    return f"array<{_schema_to_ddl(schema[0])}>" if isinstance(schema, list) else schema


def _iter_string_fields(
    path: str, schema: Shape, listed: bool = False
) -> Iterator[str]:
    """Yield SQL for string fields at any depth, truncating the possibly long ones outside arrays."""
    if isinstance(schema, list):
        yield from _iter_string_fields(path, schema[0], listed=True)
    elif isinstance(schema, dict):
        for name, field_type in schema.items():
            yield from _iter_string_fields(f"{path}.{name}", field_type, listed)
    elif schema == "string":
        yield path if listed else f"left({path}, 10)"


def _may_be_coerced_sql(json_expr: str, schema: Shape) -> str:
    """Return SQL for whether ``from_json`` may have stringified an object, array, boolean or double."""
    joined = f"concat_ws(chr(0), {', '.join([repr(''), *_iter_string_fields(_WRAPPED_VALUE_EXPR, schema)])})"
    has_float = rf"{json_expr} RLIKE r'[:,\[]\s*-?\d+[.eE]'"
    return rf"""
        {joined} RLIKE r'\x00([\[{{]|(true|false)(\x00|\z))'
        OR {joined} RLIKE r'\x00(-?\d+\.|"?-?Inf)' AND {has_float}"""


def _parse_tagged_object_sql(value: str, schema: dict[str, Shape]) -> str:
    """Return SQL that parses a tagged JSON object field by field.

    Top-level ``variant`` fields accept any type, so they are reused from the typed parse.
    """
    string_ddl = ", ".join(f"` {name}` string" for name in schema)
    field_exprs = [
        (
            f"{_WRAPPED_VALUE_EXPR}.{name}"
            if field_type == "variant"
            else _parse_tagged_sql(f"o.` {name}`", field_type)
        )
        for name, field_type in schema.items()
    ]
    aliased_fields = ", ".join(
        f"{field_expr} AS {name}" for name, field_expr in zip(schema, field_exprs)
    )
    return _let_sql(
        "o",
        f"from_json({value}, '{string_ddl}', {_STRICT_JSON_OPTIONS})",
        f"struct({aliased_fields})",
    )


def _parse_tagged_sql(value: str, schema: Shape) -> str:
    if isinstance(schema, dict):
        return f"IF(left({value}, 1) = '{{', {_parse_tagged_object_sql(value, schema)}, NULL)"
    if isinstance(schema, list):
        return f"transform({array_elements_sql(value)}, e -> {_parse_tagged_sql('e', schema[0])})"
    if schema == "string":
        return f"""IF({value} RLIKE '^[ 0-9-]', regexp_replace({value}, '(^|") ', '$1'), NULL)"""
    prefix_pattern = "[tf]" if schema == "boolean" else "[0-9-]"
    return f"IF({value} RLIKE '^{prefix_pattern}', try_cast({value} AS {schema}), NULL)"


def _cast_variant_sql(value: str, schema: str | list[Shape]) -> str:
    if isinstance(schema, list):
        element = _cast_variant_sql("e", schema[0])
        return f"transform(try_cast({value} AS array<variant>), e -> {element})"
    is_accepted = f"schema_of_variant({value}) RLIKE '^({_ACCEPTED_TYPES[schema]})'"
    return f"IF({is_accepted}, try_cast({value} AS {schema}), NULL)"
