"""Schema and parsing helpers for raw award records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantlake.functions.json_text import Shape, with_parsed_json
from grantlake.sources.catalog import AMOUNT_FIELDS, ORGANIZATION_FIELDS, string_columns

_PERSON_SCHEMA = string_columns("first_name middle_name last_name full_name")
_INSTITUTE_SCHEMA = string_columns("code abbreviation name")

DATE_FIELDS = string_columns(
    "project_start_date project_end_date budget_start budget_end award_notice_date"
)

# The documented fields of a record. Any of them may be missing, null or of the wrong type.
RECORD_SCHEMA: dict[str, Shape] = {
    "project_num": "string",
    "fiscal_year": "int",
    "appl_id": "bigint",
    **string_columns(
        "subproject_id project_serial_num core_project_num activity_code project_title"
    ),
    **DATE_FIELDS,
    "award_type": "string",
    **AMOUNT_FIELDS,
    **string_columns(
        "abstract_text phr_text all_text project_detail_url contact_pi_name"
    ),
    "publication_count": "int",
    **string_columns("arra_funded funding_mechanism cfda_code"),
    "project_num_split": string_columns(
        "appl_type_code activity_code ic_code serial_num support_year suffix_code"
    ),
    "organization": ORGANIZATION_FIELDS,
    "principal_investigators": [
        {"profile_id": "bigint", **_PERSON_SCHEMA, "is_contact_pi": "boolean"}
    ],
    "program_officers": [_PERSON_SCHEMA],
    "publications": [{"pmid": "bigint", "pmc_id": "string"}],
    "clinical_trials": [string_columns("nct_id")],
    "agency_ic_admin": _INSTITUTE_SCHEMA,
    "agency_ic_fundings": [_INSTITUTE_SCHEMA],
    "spending_categories": [string_columns("name")],
    "terms": ["string"],
    "full_study_section": string_columns(
        "srg_code srg_flex sra_designator_code sra_flex_code group_code name"
    ),
}


def select_record_schema(*fields: str) -> dict[str, Shape]:
    """Prune ``RECORD_SCHEMA`` to the given top-level fields. Narrow schemas parse faster."""
    return {name: RECORD_SCHEMA[name] for name in fields}


def with_parsed_record(
    df: DataFrame, json_col: str, schema: dict[str, Shape]
) -> DataFrame:
    """Add a ``record`` column, parsed once from ``json_col``; null if parsing fails."""
    return with_parsed_json(df, json_col, schema, "record")
