import json
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from grantlake.control.flags import record_run
from grantlake.silver.entities import ALL_ENTITIES, STANDARD_ENTITIES
from grantlake.silver.load import follow_bronze, load_silver, refresh_entity
from grantlake.silver.recovery import extract_terms
from grantlake.silver.sync import sync_children
from grantlake.sources.lake import Lake
from tests.support import (
    make_bronze_row,
    day,
    failing_writes,
    utc_datetime,
    collect_sorted_rows,
    make_silver_row,
    make_table_df,
    write_tables,
)

FULL_RECORD = {
    "budget_start": "2024-03-01T00:00:00",
    "award_amount": 500,
    "organization": {"org_name": "U", "org_city": "C"},
    "principal_investigators": [
        {"profile_id": 1},
        {"profile_id": 1, "first_name": "Z"},
        {},
        None,
    ],
    "program_officers": [{"full_name": ""}],
    "publications": [{"pmid": 1}, {"pmid": "2"}],
    "clinical_trials": [{"nct_id": "N"}],
    "agency_ic_admin": {"code": "X"},
    "agency_ic_fundings": [{"code": "Y"}],
    "spending_categories": [{"name": "K"}],
    "terms": ["t", "t", None],
    "full_study_section": {"srg_code": "S", "name": "Panel"},
}


def make_seeded_lake(spark, tmp_path, **tables) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), write_tables(tmp_path, **tables))


def test_full_record_populates_every_table_with_declared_schema(spark, tmp_path):
    bronze_rows = [
        make_bronze_row("A", 2, **FULL_RECORD),
        make_bronze_row("A", 1),
        make_bronze_row("B", 1, year=2020),
    ]
    lake = make_seeded_lake(spark, tmp_path, bronze_projects=bronze_rows)
    record_run(lake, "bronze", [2024], utc_datetime(3))

    result = load_silver(lake, names=ALL_ENTITIES, run_time=utc_datetime(4))

    assert len(STANDARD_ENTITIES) == 11
    for name in ALL_ENTITIES:
        table = lake.table(f"silver_{name}")
        assert dict(table.read().dtypes) == table.spec.columns
        assert [row.ingestion_datetime.day for row in table.read().collect()] == [4]
        assert table.last_loads() == {None if name == "organizations" else 2024: 1}
    assert collect_sorted_rows(lake.read("silver_projects"), "budget_start_date") == [
        (date(2024, 3, 1),)
    ]
    assert collect_sorted_rows(
        lake.read("silver_principal_investigators"), "first_name"
    ) == [("Z",)]

    assert (result.bronze_rows, result.record_count) == (2, 1)
    assert ("terms", 2, 1, 1, 0, 1) in collect_sorted_rows(result.counts())
    flag = json.loads(
        Path(lake.path("control_flags/silver/awards/flag.json")).read_text()
    )
    assert flag["sources_last_updated_at"] == {
        "bronze_awards": utc_datetime(3).isoformat()
    }
    assert flag["batch_to_process"] == [2024, 2023]


def test_unknown_entity_is_rejected_before_any_write(lake):
    with pytest.raises(ValueError, match="unknown entity 'patents'"):
        load_silver(lake, names=["projects", "patents"])
    assert lake.table_names() == []


def test_silver_fails_without_bronze(lake):
    for job in (load_silver, partial(refresh_entity, name="terms"), follow_bronze):
        with pytest.raises(FileNotFoundError, match="no table bronze_projects"):
            job(lake)
    assert lake.table_names() == []


def test_record_is_partitioned_by_payload_fiscal_year(spark, tmp_path):
    payload = json.dumps({"project_num": "A", "fiscal_year": 2019, "award_amount": 2})
    existing_rows = [make_silver_row(name, 1, 2019, award_amount=1) for name in "AB"]
    bronze_rows = [make_bronze_row("A", 2, payload)]
    lake = make_seeded_lake(
        spark, tmp_path, bronze_projects=bronze_rows, silver_projects=existing_rows
    )
    load_silver(lake, [2024], ["projects"])
    project_rows = collect_sorted_rows(
        lake.read("silver_projects"), "project_num", "fiscal_year", "award_amount"
    )
    assert project_rows == [("A", 2019, 2), ("B", 2019, 1)]


def test_table_write_failure_fails_job_and_rerun_completes_load(spark, tmp_path):
    entity_names = ["projects", "terms", "publications"]
    lake = make_seeded_lake(
        spark, tmp_path, bronze_projects=[make_bronze_row("A", 2, **FULL_RECORD)]
    )
    with failing_writes("silver_terms"), pytest.raises(OSError):
        load_silver(lake, names=entity_names, run_time=utc_datetime(4))
    assert not Path(lake.path("control_flags")).exists()

    rerun_result = load_silver(lake, names=entity_names, run_time=utc_datetime(4))

    insert_counts = collect_sorted_rows(rerun_result.counts(), "table_name", "inserted")
    assert insert_counts == [("projects", 0), ("publications", 0), ("terms", 1)]
    baseline_lake = Lake(spark, str(tmp_path / "unbroken"), lake.seed)
    load_silver(baseline_lake, names=entity_names, run_time=utc_datetime(4))
    for name in entity_names:
        assert collect_sorted_rows(lake.read(f"silver_{name}")) == collect_sorted_rows(
            baseline_lake.read(f"silver_{name}")
        )


def test_upsert_replaces_row_only_when_source_date_is_newer(spark, tmp_path):
    def load_organization(source_day, zipcode):
        organization = {"org_name": "U", "org_zipcode": zipcode}
        bronze_rows = [make_bronze_row(zipcode, source_day, organization=organization)]
        merged_df = refresh_entity(
            make_seeded_lake(spark, tmp_path, bronze_projects=bronze_rows),
            "organizations",
        )
        return collect_sorted_rows(merged_df, "org_zipcode")

    assert [
        load_organization(2, "1"),
        load_organization(2, "2"),
        load_organization(3, "0"),
    ] == [[("1",)], [("1",)], [("0",)]]


def test_sync_deletes_child_rows_missing_from_newer_record(spark, tmp_path):
    bronze_rows = [
        make_bronze_row("changed", 3, publications=[{"pmid": 2}, {"pmid": 3}]),
        make_bronze_row("emptied", 3, publications=[]),
        make_bronze_row("unlisted", 3, publications=None),
        make_bronze_row("same day", 2, publications=[]),
    ]
    existing_rows = [
        make_silver_row(row["project_num"], 2, pmid=n)
        for row in bronze_rows
        for n in (1, 2)
    ]
    lake = make_seeded_lake(
        spark, tmp_path, bronze_projects=bronze_rows, silver_publications=existing_rows
    )

    result = sync_children(lake, "publications")

    assert result.counts == {"inserted": 1, "updated": 1, "deleted": 3}
    assert collect_sorted_rows(
        lake.read("silver_publications"), "project_num", "pmid", "source_date"
    ) == [
        ("changed", 2, day(3)),
        ("changed", 3, day(3)),
        *[(name, pmid, day(2)) for name in ("same day", "unlisted") for pmid in (1, 2)],
    ]
    rerun_result = sync_children(lake, "publications")
    assert rerun_result.counts == {"inserted": 0, "updated": 0, "deleted": 0}
    assert collect_sorted_rows(rerun_result.rows) == collect_sorted_rows(result.rows)


def test_sync_rejects_non_list_entities(lake):
    with pytest.raises(ValueError, match="isn't a list"):
        sync_children(lake, "projects")


def test_array_and_delimited_string_formats_yield_same_terms(spark):
    terms_by_format = {
        "list": ["a", "b", "a", ""],
        "text": "<a><b><><a>",
        "plain": "a b",
        "number": 5,
    }
    bronze_rows = [
        make_bronze_row(name, 1, terms=terms) for name, terms in terms_by_format.items()
    ]
    bronze_df = make_table_df(spark, "bronze_projects", bronze_rows)
    assert collect_sorted_rows(
        extract_terms(bronze_df), "project_num", "term_text"
    ) == [
        ("list", "a"),
        ("list", "b"),
        ("plain", "a b"),
        ("text", "a"),
        ("text", "b"),
    ]
