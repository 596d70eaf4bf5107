import hashlib
import json
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from grantlake.gold import plain_sql, reports
from grantlake.gold.build import (
    ReferentialIntegrityError,
    build_star_schema,
    validate_foreign_keys,
)
from grantlake.gold.funders import FEED_COLUMNS, combine_funders
from grantlake.gold.ids import (
    DEFAULT_ISSUE_TIME,
    IdFormat,
    generate_grant_ids,
    register_grants,
)
from grantlake.gold.matching import link_organizations, find_overlapping_grants
from grantlake.sources.lake import Lake
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    make_df,
    utc_datetime,
    collect_sorted_rows,
    make_silver_row,
    make_table_df,
    write_tables,
)


def make_grant_id_row(id_number, project_num):
    project_key = {"project_num": project_num, "fiscal_year": 2024}
    return {"id_number": id_number, "grant_id": f"old-{id_number}", **project_key}


def projects(spark, *project_nums):
    return make_df(
        spark, "project_num string, fiscal_year int", [(n, 2024) for n in project_nums]
    )


@pytest.fixture(scope="module")
def built_lake(spark, data_root):
    lake = Lake.fresh(spark, seed=str(data_root / "sf0.01"))
    build_star_schema(lake, DEFAULT_ISSUE_TIME)
    return lake


def test_new_ids_continue_sequence_and_existing_ids_are_stable(spark, tmp_path):
    existing_ids = [
        make_grant_id_row(2, "b"),
        make_grant_id_row(7, "gone"),
        make_grant_id_row(100_000_000_001, "reserved"),
    ]
    lake = Lake(
        spark, str(tmp_path / "lake"), write_tables(tmp_path, grant_ids=existing_ids)
    )

    first_run = register_grants(
        lake, projects(spark, "c", "b", "Z", None), DEFAULT_ISSUE_TIME
    )
    second_run = register_grants(
        lake, projects(spark, "c", "b", "Z", "A"), utc_datetime(30, month=12)
    )
    third_run = register_grants(
        lake, projects(spark, "c", "b", "Z", "A"), utc_datetime(30, month=12)
    )

    assert collect_sorted_rows(
        first_run.filter("is_new"), "project_num", "grant_id"
    ) == [
        ("Z", "RID-GR-0000000000008-1.0-1735437600"),
        ("c", "RID-GR-0000000000009-1.0-1735437600"),
    ]
    assert collect_sorted_rows(
        second_run.filter("is_new"), "project_num", "id_number"
    ) == [("A", 10)]
    assert collect_sorted_rows(
        second_run.filter("NOT is_new").drop("is_new")
    ) == collect_sorted_rows(first_run.drop("is_new"))
    assert third_run.filter("is_new").isEmpty()
    control_files = sorted(
        Path(lake.path("control_files/grants")).rglob("control_*.json")
    )
    assert [json.loads(path.read_text())["max_part_id"] for path in control_files] == [
        9,
        10,
    ]


def test_id_overflow_raises_instead_of_truncating(spark):
    def format_id(id_number):
        id_col = IdFormat(scheme="X", kind="OR").spell(col("id"), DEFAULT_ISSUE_TIME)
        return spark.range(id_number, id_number + 1).select(id_col).first()[0]

    assert format_id(10**13 - 1) == "X-OR-9999999999999-1.0-1735437600"
    with pytest.raises(SparkRuntimeException, match="more than 13 digits"):
        format_id(10**13)


def test_id_sequence_raises_on_reaching_reserved_number(spark):
    existing_ids = [
        make_grant_id_row(99_999_999_998, "a"),
        make_grant_id_row(100_000_000_000, "b"),
    ]
    registry = make_table_df(spark, "grant_ids", existing_ids)
    assert (
        len(
            generate_grant_ids(
                projects(spark, "c"), registry, utc_datetime(1)
            ).collect()
        )
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="reached reserved"):
        generate_grant_ids(
            projects(spark, "c", "d"), registry, utc_datetime(1)
        ).collect()


def test_rebuild_preserves_ids_and_keys(built_lake):
    def collect_keys():
        return collect_sorted_rows(
            built_lake.read("fact_funding"), "project_num", "grant_id", "funding_key"
        )

    original_keys = collect_keys()
    build_star_schema(built_lake, utc_datetime(31, month=12))
    assert collect_keys() == original_keys
    assert len({funding_key for _, _, funding_key in original_keys}) == len(
        original_keys
    )


def test_star_schema_queries_on_written_tables_match_reference_sql(built_lake):
    grants = built_lake.read("dim_grants")
    fact = built_lake.read("fact_funding")
    university_grants = reports.get_organization_grants(
        grants,
        fact,
        built_lake.read("dim_organizations"),
        "UNIVERSITY OF VELMORRAN",
        2024,
    )
    assert_matches_sql(
        university_grants, built_lake.seed, plain_sql.GRANTS_OF_ONE_ORGANIZATION
    )
    publications_by_name = reports.summarize_investigator_publications(
        built_lake.read("dim_personnel"), fact, built_lake.read("bridge_publications")
    )
    assert_matches_sql(
        publications_by_name, built_lake.seed, plain_sql.PUBLICATIONS_PER_NAME
    )


def test_orphaned_foreign_key_raises_referential_integrity_error(built_lake):
    tables = {name: built_lake.read(name) for name in built_lake.table_names()}
    tables["dim_agencies"] = tables["dim_agencies"].filter("NOT administers")
    with pytest.raises(ReferentialIntegrityError, match=r"\{'admin_ic_key': \d+\}"):
        validate_foreign_keys(tables)


def test_funders_share_id_sequence_and_organization_key(spark, tmp_path):
    org_key = hashlib.md5(b"U_C_").hexdigest()
    seed_dir = write_tables(
        tmp_path,
        grant_ids=[make_grant_id_row(4, "A")],
        silver_projects=[
            make_silver_row("A", award_amount=10),
            make_silver_row("B", award_amount=20),
        ],
        silver_project_orgs=[make_silver_row("A", org_key=org_key)],
    )
    lake = Lake(spark, str(tmp_path / "lake"), seed_dir)
    feed_rows = [
        (
            "trust",
            "A",
            "2024",
            "title",
            "2024-03",
            None,
            "1",
            "U",
            "C",
            None,
            "2024-11-01",
        ),
        (
            "trust",
            "A",
            "2024",
            "title",
            "2024-03",
            None,
            "2",
            "U",
            "C",
            None,
            "2024-11-02",
        ),
        ("state", "A", "2024", None, None, None, "n/a", None, None, None, None),
        (None, "A", "2024", None, None, None, "9", None, None, None, None),
    ]
    rows_with_ids = [(str(record_id), *row) for record_id, row in enumerate(feed_rows)]
    feed_df = make_df(
        spark, ", ".join(f"{name} string" for name in FEED_COLUMNS), rows_with_ids
    )

    for run_time in (utc_datetime(1), utc_datetime(2)):
        tables = combine_funders(lake, feed_df, "institute", run_time)
        joined_df = tables["dim_all_grants"].join(
            tables["fact_all_funding"], ["grant_id", "funder"]
        )
        assert collect_sorted_rows(
            joined_df, "id_number", "funder", "project_num", "org_key", "award_amount"
        ) == [
            (4, "institute", "A", org_key, 10),
            (5, "institute", "B", None, 20),
            (6, "state", "A", None, None),
            (7, "trust", "A", org_key, 2),
        ]
    assert lake.read("grant_ids").count() == 4


def test_build_star_schema_requires_project_orgs_table(spark, tmp_path):
    tables = dict.fromkeys(
        generate_edge_case_tables().keys() - {"silver_project_orgs"}, ()
    )
    lake = Lake(spark, str(tmp_path / "lake"), write_tables(tmp_path, **tables))
    with pytest.raises(FileNotFoundError, match="no table silver_project_orgs"):
        build_star_schema(lake)


def test_id_assignment_optionally_includes_number_and_timestamp(spark):
    df = make_df(spark, "name string", [("b",), ("a",)])
    id_format = IdFormat(digits=2)
    expected = [("a", "RID-GR-08-1.0-1735437600"), ("b", "RID-GR-09-1.0-1735437600")]
    assert (
        collect_sorted_rows(id_format.assign(df, ["name"], 7, DEFAULT_ISSUE_TIME))
        == expected
    )
    id_parts_df = id_format.assign(
        df, ["name"], 7, DEFAULT_ISSUE_TIME, number_as="n", time_as="at"
    )
    assert collect_sorted_rows(id_parts_df, "n", "at") == [
        (8, 1735437600),
        (9, 1735437600),
    ]


def test_recipients_fuzzy_match_closest_organization_in_same_state(spark):
    def make_org_row(name, city, state, **extra_fields):
        return {"org_name": name, "org_city": city, "org_state": state, **extra_fields}

    known_orgs = [
        ("1", "Elm College", "Ayr"),
        ("2", "ELM COLLEGE", "Bree"),
        ("3", "Elk College", "Cay"),
    ]
    project_orgs = [
        make_org_row(name, city, "NY", org_key=key) for key, name, city in known_orgs
    ]
    recipients = [("elm-college", "BREE", "n.y."), ("Elm College", "Cay", "NY")]
    recipients += [
        ("Elk Colege!", None, "NY"),
        ("Elm College", "Ayr", None),
        ("--", "Ayr", "NY"),
    ]
    awards = [
        make_org_row(*recipient, funder=funder)
        for recipient in recipients
        for funder in "bab"
    ]

    links = link_organizations(
        make_table_df(spark, "funder_awards", awards),
        make_table_df(spark, "silver_project_orgs", project_orgs),
    )
    assert collect_sorted_rows(links) == [
        ("--", "Ayr", "NY", ["a", "b"], None, None, 0),
        ("Elk Colege!", None, "NY", ["a", "b"], "3", 1, 3),
        ("Elm College", "Ayr", None, ["a", "b"], None, None, 0),
        ("Elm College", "Cay", "NY", ["a", "b"], "1", 0, 3),
        ("elm-college", "BREE", "n.y.", ["a", "b"], "2", 0, 3),
    ]


def test_grant_overlap_requires_at_least_70_percent_title_similarity(spark):
    def make_award_row(record_id, funder, project_num, title, year=2024):
        return make_silver_row(
            project_num,
            1,
            year,
            record_id=record_id,
            funder=funder,
            project_title=title,
        )

    home_projects = [
        make_silver_row("H", project_title="a b c d e f g h i j", award_amount=5)
    ]
    awards = [
        make_award_row(1, "Fund", "seven", "outdated version of it"),
        make_award_row(2, "Fund", "seven", "G, f e-d c b A a"),
        make_award_row(3, "Fund", "six", "a b c d e f"),
        make_award_row(4, "Trust", "last year", "a b c d e f g", 2023),
        *[
            make_award_row(5, funder, "short", "stock title")
            for funder in ("Fund", "Trust")
        ],
    ]
    overlaps = find_overlapping_grants(
        make_table_df(spark, "funder_awards", awards),
        make_table_df(spark, "silver_projects", home_projects),
    )
    assert collect_sorted_rows(overlaps) == [
        (2024, "Fund", "seven", "HOME", "H", 0.7, None, 5)
    ]
