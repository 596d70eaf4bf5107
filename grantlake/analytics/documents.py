"""Build and export one nested document per project for a search index."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from grantlake.functions.keys import HAS_PROJECT_KEY, PROJECT_KEY
from grantlake.operators.joins import union_all

# SQL expression for the field that each silver entity contributes to the project document.
DOCUMENT_FIELD_EXPRS = {
    "projects": "struct(project_title, award_amount) AS project",
    "project_orgs": "struct(source_date, org_key, org_name) AS organization",
    "agencies_admin": "ic_code",
    "principal_investigators": "struct(profile_id, full_name, is_contact_pi) AS investigator",
    "publications": "pmid",
    "clinical_trials": "nct_id",
    "terms": "term_text",
}


def build_project_documents(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize the silver tables, keyed by entity name, into one nested row per project.

    Arrays are sorted, never truncated, and empty rather than null. The tables are unioned and
    grouped by project, which takes a single shuffle and no joins.
    """
    unioned = union_all(
        silver_tables[entity]
        .filter(HAS_PROJECT_KEY)
        .selectExpr(*PROJECT_KEY, field_expr)
        for entity, field_expr in DOCUMENT_FIELD_EXPRS.items()
    )
    arrays = {
        "investigators": "investigator",
        "pmids": "pmid",
        "nct_ids": "nct_id",
        "terms": "term_text",
    }
    return (
        unioned.groupBy(*PROJECT_KEY)
        .agg(
            expr("max(project) AS project"),
            expr("max(organization).org_name AS org_name"),
            expr("max(ic_code) AS ic_code"),
            *[
                expr(f"sort_array(collect_list({col})) AS {name}")
                for name, col in arrays.items()
            ],
        )
        .filter("project IS NOT NULL")
        .select(*PROJECT_KEY, "project.*", "org_name", "ic_code", *arrays)
    )


def export_documents(documents: DataFrame, path: str) -> DataFrame:
    """Write the documents as JSON Lines to a new directory and read them back."""
    documents.write.json(path, ignoreNullFields=False)
    return documents.sparkSession.read.json(
        path, schema=documents.schema, mode="FAILFAST"
    )
