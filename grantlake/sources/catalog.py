"""Table definitions for the data lake."""

from __future__ import annotations

from dataclasses import dataclass

BRONZE_TABLE = "bronze_projects"
LOADED_FILES_TABLE = "loaded_files"


@dataclass(frozen=True)
class TableSpec:
    """A table's column names and types, merge keys and integer partition column."""

    columns: dict[str, str]
    keys: tuple[str, ...] = ()
    partition_by: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def string_columns(names: str) -> dict[str, str]:
    """Map each of the space-separated column ``names`` to the string type."""
    return dict.fromkeys(names.split(), "string")


_PROJECT_KEY_FIELDS = {"project_num": "string", "fiscal_year": "int"}
_LOAD_TIME_FIELDS = {"ingestion_datetime": "timestamp", "source_date": "date"}
_PERSON_FIELDS = string_columns("first_name middle_name last_name full_name")
_INSTITUTE_FIELDS = string_columns("ic_code ic_abbreviation ic_name")

ORGANIZATION_FIELDS = string_columns(
    "org_name org_city org_state org_state_name org_country org_zipcode org_fips dept_type"
    " org_duns org_uei org_ipf_code"
)
AMOUNT_FIELDS = dict.fromkeys(
    "award_amount direct_cost_amt indirect_cost_amt total_cost total_cost_sub_project".split(),
    "bigint",
)

_ORGANIZATION_SCHEMA = {
    "org_key": "string",
    **_PROJECT_KEY_FIELDS,
    **ORGANIZATION_FIELDS,
    **_LOAD_TIME_FIELDS,
}


def _build_silver_spec(columns: dict[str, str], *extra_keys: str) -> TableSpec:
    return TableSpec(
        {**_PROJECT_KEY_FIELDS, **columns, **_LOAD_TIME_FIELDS},
        (*_PROJECT_KEY_FIELDS, *extra_keys),
        "fiscal_year",
    )


TABLES = {
    "api_pages": TableSpec(
        {
            "run_id": "bigint",
            "fiscal_year": "int",
            "page_offset": "int",
            "page_limit": "int",
            "attempt_no": "int",
            "fetched_at": "timestamp",
            "http_status": "int",
            "response_body": "string",
        }
    ),
    "landing_lines": TableSpec(
        {
            "file_path": "string",
            "line_no": "bigint",
            "line_text": "string",
            "landed_at": "timestamp",
            "record_count": "int",
        }
    ),
    "landed_files": TableSpec(
        {
            "file_path": "string",
            "fiscal_year": "int",
            "source_date": "date",
            "record_count": "bigint",
        }
    ),
    LOADED_FILES_TABLE: TableSpec(
        {"file_path": "string", "fiscal_year": "int", "line_count": "bigint"},
        partition_by="fiscal_year",
    ),
    "control_files": TableSpec(
        {**string_columns("file_path file_text"), "written_at": "timestamp"}
    ),
    "quarantine": TableSpec(
        {
            "file_path": "string",
            "line_no": "bigint",
            "reason": "string",
            "line_text": "string",
            "fiscal_year": "int",
            "source_date": "date",
        }
    ),
    BRONZE_TABLE: TableSpec(
        {
            **_PROJECT_KEY_FIELDS,
            "data_object": "string",
            "source_date": "date",
            "ingestion_datetime": "timestamp",
        },
        tuple(_PROJECT_KEY_FIELDS),
        "fiscal_year",
    ),
    "silver_projects": _build_silver_spec(
        {
            "appl_id": "bigint",
            **string_columns(
                "subproject_id project_serial_num core_project_num activity_code"
            ),
            "project_title": "string",
            "project_start_date": "date",
            "project_end_date": "date",
            "budget_start_date": "date",
            "budget_end_date": "date",
            "award_notice_date": "date",
            "award_type": "string",
            **AMOUNT_FIELDS,
            **string_columns(
                "abstract_text phr_text project_detail_url contact_pi_name"
            ),
            "publication_count": "int",
            **string_columns("arra_funded funding_mechanism cfda_code"),
        }
    ),
    "silver_organizations": TableSpec(_ORGANIZATION_SCHEMA, ("org_key",)),
    "silver_project_orgs": TableSpec(
        _ORGANIZATION_SCHEMA, ("org_key", *_PROJECT_KEY_FIELDS), "fiscal_year"
    ),
    "silver_principal_investigators": _build_silver_spec(
        {"profile_id": "bigint", **_PERSON_FIELDS, "is_contact_pi": "boolean"},
        "profile_id",
    ),
    "silver_program_officers": _build_silver_spec(_PERSON_FIELDS, "full_name"),
    "silver_publications": _build_silver_spec(
        {"pmid": "bigint", "pmc_id": "string"}, "pmid"
    ),
    "silver_clinical_trials": _build_silver_spec(string_columns("nct_id"), "nct_id"),
    "silver_agencies_admin": _build_silver_spec(_INSTITUTE_FIELDS),
    "silver_agencies_funding": _build_silver_spec(_INSTITUTE_FIELDS, "ic_code"),
    "silver_spending_categories": _build_silver_spec(
        string_columns("category_name"), "category_name"
    ),
    "silver_terms": _build_silver_spec(string_columns("term_text"), "term_text"),
    "silver_study_sections": _build_silver_spec(
        string_columns(
            "srg_code srg_flex sra_designator_code sra_flex_code group_code study_section_name"
        )
    ),
    "funder_awards": TableSpec(
        {
            "record_id": "bigint",
            "funder": "string",
            **_PROJECT_KEY_FIELDS,
            "project_title": "string",
            "project_start_date": "date",
            "project_end_date": "date",
            "award_amount": "bigint",
            **string_columns("org_name org_city org_state"),
            "source_date": "date",
        }
    ),
    # funder is null for the lake's own awards; a registry with only those may omit the column.
    "grant_ids": TableSpec(
        {
            "id_number": "bigint",
            "grant_id": "string",
            **_PROJECT_KEY_FIELDS,
            "funder": "string",
        }
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
