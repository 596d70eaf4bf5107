"""Data quality audits for bronze and silver. They report issues without modifying data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    lit,
    row_number,
    struct,
    xxhash64,
)

from grantlake.functions.dates import lenient_date
from grantlake.functions.json_text import cast_variant
from grantlake.functions.keys import HAS_PROJECT_KEY, PROJECT_KEY
from grantlake.operators.joins import union_with_label, sum_per_table
from grantlake.sources.records import DATE_FIELDS, RECORD_SCHEMA, with_parsed_record

CAST_FIELDS = [
    *(name for name, dtype in RECORD_SCHEMA.items() if dtype in ("int", "bigint")),
    *DATE_FIELDS,
]


def audit_key_quality(bronze: DataFrame) -> DataFrame:
    """Report null, duplicate, conflicting, multi-year and most frequent keys per fiscal year.

    A key conflicts if it has two different payloads on one date. Payloads are compared by a
    64-bit hash to avoid shuffling them.
    """
    date_stats = (
        bronze.withColumn("text_hash", xxhash64("data_object"))
        .groupBy(*PROJECT_KEY, "source_date")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(text_hash) != max(text_hash) AS conflict"),
        )
    )
    key_stats = (
        date_stats.groupBy(*PROJECT_KEY)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(IF(source_date IS NULL, n, 0)) AS undated"),
            F.expr("bool_or(conflict) AS conflict"),
        )
        .withColumn("years", count("*").over(Window.partitionBy("project_num")))
        .withColumn("keyed", F.expr("project_num IS NOT NULL"))
    )
    return key_stats.groupBy("fiscal_year").agg(
        F.expr("sum(n) AS row_count"),
        F.expr("sum(IF(keyed, 0, n)) AS null_key_rows"),
        F.expr("sum(undated) AS undated_rows"),
        F.expr("count_if(keyed) AS key_count"),
        F.expr("count_if(keyed AND n > 1) AS repeated_keys"),
        F.expr("count_if(keyed AND conflict) AS conflicting_keys"),
        F.expr("count_if(keyed AND years > 1) AS multi_year_keys"),
        F.expr(
            "min_by(project_num, (-n, project_num)) FILTER (WHERE keyed) AS largest_key"
        ),
        F.expr("max(IF(keyed, n, 0)) AS largest_key_rows"),
    )


def count_cast_failures(bronze: DataFrame) -> DataFrame:
    """Count the values that are absent, valid or fail the silver cast, per year and typed field."""
    records = with_parsed_record(
        bronze, "data_object", dict.fromkeys(CAST_FIELDS, "variant")
    )
    counts = [
        struct(
            lit(name).alias("field_name"),
            F.expr(f"count_if(schema_of_variant(record.{name}) != 'VOID') AS present"),
            count(_parse_typed_field(name)).alias("valid"),
        )
        for name in CAST_FIELDS
    ]
    return (
        records.filter("record IS NOT NULL")
        .groupBy("fiscal_year")
        .agg(F.expr("count(*) AS records"), array(*counts).alias("counts"))
        .selectExpr("fiscal_year", "records", "inline(counts)")
        .selectExpr(
            "fiscal_year",
            "field_name",
            "records - present AS absent_count",
            "valid AS valid_count",
            "present - valid AS failed_count",
        )
    )


def reconcile_projects(bronze: DataFrame, projects: DataFrame) -> DataFrame:
    """Return projects that are missing from one layer or have null or mismatched extract dates."""
    bronze_dates = (
        bronze.filter(HAS_PROJECT_KEY)
        .groupBy(*PROJECT_KEY)
        .agg(F.expr("max(source_date) AS bronze_date"), F.expr("true AS in_bronze"))
    )
    silver_dates = projects.filter(HAS_PROJECT_KEY).selectExpr(
        *PROJECT_KEY, "source_date AS silver_date", "true AS in_silver"
    )
    state_sql = """
        CASE WHEN in_silver IS NULL THEN 'missing_in_silver'
             WHEN in_bronze IS NULL THEN 'missing_in_bronze'
             WHEN lag_days IS NULL THEN 'undated'
             WHEN lag_days > 0 THEN 'stale'
             WHEN lag_days < 0 THEN 'ahead' END AS state"""
    return (
        bronze_dates.join(silver_dates, PROJECT_KEY, "full")
        .withColumn("lag_days", datediff("bronze_date", "silver_date"))
        .selectExpr(*PROJECT_KEY, state_sql, "bronze_date", "silver_date", "lag_days")
        .filter("state IS NOT NULL")
    )


def audit_referential_integrity(
    projects: DataFrame, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count orphan rows and rows whose date differs from their project's, per child table.

    Child rows are pre-aggregated by project and date, so a project with very many of them
    does not skew the join.
    """
    parents = projects.filter(HAS_PROJECT_KEY).selectExpr(
        *PROJECT_KEY, "source_date AS parent_date", "true AS has_parent"
    )
    child_dates = union_with_label(
        {
            name: df.select(*PROJECT_KEY, "source_date")
            for name, df in child_tables.items()
        }
    )
    child_counts = (
        child_dates.groupBy("table_name", *PROJECT_KEY, "source_date")
        .agg(F.expr("count(*) AS n"))
        .join(parents, PROJECT_KEY, "left")
    )
    date_rank = row_number().over(
        Window.partitionBy(*PROJECT_KEY, "table_name").orderBy("source_date")
    )
    totals = sum_per_table(
        child_counts.withColumn("date_no", date_rank),
        child_tables,
        row_count=col("n"),
        null_key_rows=F.expr(f"IF({HAS_PROJECT_KEY}, 0, n)"),
        orphan_rows=F.expr(f"IF({HAS_PROJECT_KEY} AND has_parent IS NULL, n, 0)"),
        stale_rows=F.expr("IF(parent_date > source_date, n, 0)"),
        ahead_rows=F.expr("IF(parent_date < source_date, n, 0)"),
        parents=F.expr("has_parent AND date_no = 1"),
    )
    project_count = parents.agg(count("*")).scalar()
    return totals.withColumn("childless_projects", project_count - col("parents")).drop(
        "parents"
    )


def find_rule_violations(projects: DataFrame, publications: DataFrame) -> DataFrame:
    """Return one row per project and violated consistency rule, with the ``difference``."""
    publication_counts = publications.groupBy(*PROJECT_KEY).agg(
        F.expr("count(*) AS listed")
    )
    difference_exprs = {
        "cost_split": "CAST(direct_cost_amt AS decimal(20)) + indirect_cost_amt - award_amount",
        "budget_dates": "least(datediff(budget_end_date, budget_start_date), 0)",
        "project_dates": "least(datediff(project_end_date, project_start_date), 0)",
        "publication_count": "publication_count - nvl(listed, 0)",
    }
    stack_args = ", ".join(
        f"'{rule}', bigint({expr})" for rule, expr in difference_exprs.items()
    )
    return (
        projects.filter(HAS_PROJECT_KEY)
        .join(publication_counts, PROJECT_KEY, "left")
        .selectExpr(
            *PROJECT_KEY,
            f"stack({len(difference_exprs)}, {stack_args}) AS (rule_name, difference)",
        )
        .filter("difference != 0")
    )


def _parse_typed_field(name: str) -> Column:
    value = cast_variant(f"record.{name}", RECORD_SCHEMA[name])
    return lenient_date(value) if name in DATE_FIELDS else value
