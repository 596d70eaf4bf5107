"""Test queries against hand-computed results for a small synthetic dataset."""

import pytest

from grantlake.analytics import queries as analytics
from grantlake.gold import queries as gold
from grantlake.quality import queries as quality
from grantlake.quality.profiles import profile_json_paths
from grantlake.silver import queries as silver
from tests.support import (
    assert_same_rows,
    make_bronze_row,
    day,
    collect_sorted_rows,
    make_silver_row,
    make_table_df,
    write_tables,
)

BRONZE = [
    make_bronze_row("A", 1, program_officers=[{"full_name": "Gone"}], award_amount="7"),
    make_bronze_row(
        "A",
        3,
        award_amount=90,
        project_title="New title",
        program_officers=[
            {"full_name": "Kim", "first_name": "K"},
            {"full_name": "Kim", "first_name": "Kim"},
            {"first_name": "Nameless"},
        ],
        principal_investigators=[{"profile_id": 1}, {"profile_id": 2}, {}],
        spending_categories=[{"name": "Eyes"}, {"name": "Eyes"}, {"name": ""}],
        agency_ic_admin={"code": "X"},
        agency_ic_fundings=[
            {"code": "X", "name": "Renamed"},
            {"code": "Y"},
            {"code": "Y"},
        ],
        full_study_section={"srg_code": "S", "name": "Zoology"},
    ),
    make_bronze_row(
        "B",
        3,
        program_officers=[{"full_name": "Kim"}, {"full_name": ""}],
        principal_investigators=[{"profile_id": 2}],
        spending_categories=[],
        agency_ic_admin={"code": "X"},
        full_study_section={"srg_code": "S", "srg_flex": "a"},
        budget_start="2024-02-30",
    ),
    make_bronze_row("B", 3, "[broken on purpose, and smaller than its rival"),
    *[make_bronze_row("B", None, year=2023, award_amount=1.5, budget_start=" 2023-1 ")]
    * 2,
    make_bronze_row(
        None,
        2,
        program_officers=[{"full_name": "Keyless"}],
        spending_categories=[{"name": "Keyless"}],
        full_study_section={"srg_code": "S", "srg_flex": "z"},
    ),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        bronze_projects=BRONZE,
        silver_projects=[
            make_silver_row(
                "A", 2, award_amount=90, project_title="Title", core_project_num="G"
            ),
            make_silver_row("B", None, 2023, core_project_num="G"),
            make_silver_row(None, 2, award_amount=1000),
        ],
        silver_project_orgs=[
            make_silver_row("A", 1, org_key="9", org_name="Former"),
            make_silver_row("A", 2, org_key="1", org_name="Tied"),
            make_silver_row("A", 2, org_key="2", org_name="Host"),
        ],
        silver_agencies_admin=[
            make_silver_row("A", 2, ic_code="X", ic_name="Original"),
            make_silver_row("orphan", None, ic_code="Z"),
        ],
        silver_principal_investigators=[
            make_silver_row("A", 3, profile_id=2, full_name="Kim", is_contact_pi=True),
            make_silver_row("A", 2, profile_id=1),
            make_silver_row(None, profile_id=3),
        ],
        silver_publications=[
            make_silver_row("A", 2, pmid=11),
            make_silver_row("A", 2, pmid=5),
            make_silver_row("B", 1, 2023, pmid=5),
            make_silver_row(None, pmid=5),
        ],
        silver_clinical_trials=[],
        silver_terms=[
            make_silver_row("A", None, term_text=term) for term in ("a", "B")
        ],
    )


EXPECTED = {
    gold.dim_personnel: [
        ("A", 2024, "PI", 1, None, None, None, None, None),
        ("A", 2024, "PI", 2, "Kim", None, None, None, True),
        ("A", 2024, "PO", None, "Kim", "Kim", None, None, None),
        ("B", 2024, "PO", None, "", None, None, None, None),
        ("B", 2024, "PO", None, "Kim", None, None, None, None),
    ],
    gold.dim_study_sections: [("S", "a", None, None, None, None, day(3), 3)],
    gold.dim_agencies: [
        ("X", None, "Renamed", day(3), True, True),
        ("Y", None, None, day(3), False, True),
        ("Z", None, None, None, True, False),
    ],
    gold.grant_bridges: [
        ("publications", "A", 2024, "11"),
        ("publications", "A", 2024, "5"),
        ("publications", "B", 2023, "5"),
        ("spending_categories", "A", 2024, ""),
        ("spending_categories", "A", 2024, "Eyes"),
        ("terms", "A", 2024, "B"),
        ("terms", "A", 2024, "a"),
    ],
    analytics.publication_funding: [
        (5, 2, 1, 1, 2023, 2024, 45.0),
        (11, 1, 1, 1, 2024, 2024, 45.0),
    ],
    analytics.spending_category_funding: [
        (2023, None, 1, 0, 0.0),
        (2024, None, 1, 0, 0.0),
        (2024, "", 1, 90, 45.0),
        (2024, "Eyes", 1, 90, 45.0),
    ],
    analytics.institute_cofunding: [(2024, "X", "Y", 1, 90, 0.5)],
    analytics.program_officer_portfolios: [
        (2024, "", 1, 0, 1, 1),
        (2024, "Kim", 2, 90, 2, 1),
    ],
    analytics.project_documents: [
        (
            *("A", 2024, "Title", 90, "Host", "X"),
            *([(1, None, None), (2, "Kim", True)], [5, 11], [], ["B", "a"]),
        ),
        ("B", 2023, None, None, None, None, [], [5], [], []),
    ],
    quality.bronze_key_quality: [
        (2023, 2, 0, 2, 1, 1, 0, 1, "B", 2),
        (2024, 5, 1, 0, 2, 2, 1, 1, "A", 2),
    ],
    quality.silver_integrity_check: [
        ("silver_project_orgs", 3, 0, 0, 1, 0, 1),
        ("silver_agencies_admin", 2, 0, 1, 0, 0, 1),
        ("silver_principal_investigators", 3, 1, 0, 0, 1, 1),
        ("silver_publications", 4, 1, 0, 0, 0, 0),
        ("silver_clinical_trials", 0, 0, 0, 0, 0, 2),
        ("silver_terms", 2, 0, 0, 0, 0, 1),
    ],
    silver.project_field_changes: [
        ("A", 2024, "core_project_num", "G", None),
        ("A", 2024, "project_title", "Title", "New title"),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir).collect(), EXPECTED[query])


def test_audit_counts_cast_failures(spark, data_dir):
    audit_df = quality.cast_failure_audit(spark, data_dir)
    assert collect_sorted_rows(
        audit_df.filter("field_name IN ('award_amount', 'budget_start')")
    ) == [
        (2023, "award_amount", 0, 0, 2),
        (2023, "budget_start", 0, 2, 0),
        (2024, "award_amount", 2, 1, 1),
        (2024, "budget_start", 3, 0, 1),
    ]


def test_json_paths_are_profiled_at_any_depth_and_counted_once_per_record(spark):
    nested_json = '{"a":' * 7 + '{"n":1e2}' + "}" * 7
    json_with_array = '{"l":[{"x":1},{"x":"1"},{"x":2},[{"y":1}],"{}"],"l[].x":3,"q\\"":0,"q\\"":null}'
    rows = [
        *[make_bronze_row("A", source_day, nested_json) for source_day in (1, 1, 5)],
        make_bronze_row("B", None, json_with_array),
    ]
    assert collect_sorted_rows(
        profile_json_paths(make_table_df(spark, "bronze_projects", rows))
    ) == [
        *[
            (".".join("a" * depth), "object", 3, day(1), day(5))
            for depth in range(1, 8)
        ],
        ("a.a.a.a.a.a.a.n", "float", 3, day(1), day(5)),
        ("l", "array", 1, None, None),
        ("l[].x", "integer", 1, None, None),
        ("l[].x", "string", 1, None, None),
        ('q"', "null", 1, None, None),
    ]
