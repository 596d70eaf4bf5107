"""Recover data from bronze that the standard silver tables drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from grantlake.bronze.versions import VERSION_ORDER_COLUMNS, parse_latest_projects
from grantlake.functions.dates import documented_date, documented_format
from grantlake.functions.json_text import cast_variant
from grantlake.functions.keys import PROJECT_KEY
from grantlake.operators.latest import get_latest_records
from grantlake.sources.records import (
    DATE_FIELDS,
    select_record_schema,
    with_parsed_record,
)


def extract_terms(bronze_df: DataFrame) -> DataFrame:
    """Extract each project's distinct terms from either ``["a", "b"]`` or ``"<a><b>"``.

    A string without brackets is a single term. Empty terms are dropped; whitespace isn't trimmed.
    """
    is_string = "schema_of_variant(record.terms) = 'STRING'"
    terms_df = parse_latest_projects(bronze_df, {"terms": "variant"}).select(
        *PROJECT_KEY,
        "source_date",
        cast_variant("record.terms", ["string"]).alias("listed"),
        expr(f"IF({is_string}, string(record.terms), NULL) AS text"),
    )
    split_terms_expr = (
        "nvl(nullif(regexp_extract_all(text, '<([^<>]*)>'), array()), array(text))"
    )
    return terms_df.selectExpr(
        *PROJECT_KEY,
        f"explode(array_distinct(nvl(listed, {split_terms_expr}))) AS term_text",
        "IF(listed IS NULL, 'text', 'list') AS source_form",
        "source_date",
    ).filter("term_text != ''")


def detect_date_formats(bronze_df: DataFrame) -> DataFrame:
    """Return each date string in the latest records with its documented format and parsed date."""
    stack_args = ", ".join(f"'{name}', record.{name}" for name in DATE_FIELDS)
    raw_text = col("raw_text")
    return (
        parse_latest_projects(bronze_df, DATE_FIELDS)
        .selectExpr(
            *PROJECT_KEY,
            f"stack({len(DATE_FIELDS)}, {stack_args}) AS (field_name, raw_text)",
        )
        .filter(raw_text.isNotNull())
        .withColumn("matched_format", documented_format(raw_text))
        .withColumn("parsed_date", documented_date(raw_text))
    )


def sum_subproject_costs(bronze_df: DataFrame) -> DataFrame:
    """Aggregate the sub-projects that share a project number; silver keeps only one of them."""
    schema = select_record_schema(
        "appl_id", "subproject_id", "total_cost", "total_cost_sub_project"
    )
    versions_df = (
        with_parsed_record(
            bronze_df.filter("project_num IS NOT NULL"), "data_object", schema
        )
        .select(*PROJECT_KEY, *VERSION_ORDER_COLUMNS, "record.*")
        .filter("appl_id IS NOT NULL")
    )
    return (
        get_latest_records(
            versions_df, [*PROJECT_KEY, "appl_id"], VERSION_ORDER_COLUMNS
        )
        .groupBy(*PROJECT_KEY)
        .agg(
            expr("count(*) AS application_count"),
            expr("count(subproject_id) AS subproject_count"),
            expr(
                "sum(nvl2(subproject_id, total_cost_sub_project, NULL)) AS subproject_cost"
            ),
            expr("sum(nvl2(subproject_id, NULL, total_cost)) AS parent_cost"),
        )
        .filter("subproject_count > 0")
    )
