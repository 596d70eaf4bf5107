"""Example-based tests for the reports and audits with the most error-prone rules."""

from grantlake.analytics import queries as analytics
from grantlake.quality import queries as quality
from grantlake.silver import queries as silver
from tests.support import (
    make_bronze_row,
    day,
    collect_sorted_rows,
    make_silver_row,
    write_tables,
)


def test_award_is_counted_once_regardless_of_publication_count(spark, tmp_path):
    same_name_rows = [
        make_silver_row("A", profile_id=n, full_name="Made Up") for n in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path,
        silver_projects=[
            make_silver_row("A", award_amount=100),
            make_silver_row("B", award_amount=7),
        ],
        silver_principal_investigators=[
            *same_name_rows,
            {**same_name_rows[0], "project_num": "B"},
        ],
        silver_publications=[make_silver_row("A", pmid=n) for n in (1, 2, 3)],
    )
    ranking_df = analytics.top_investigators_by_publications(spark, data_dir)
    assert collect_sorted_rows(ranking_df) == [
        (1, "Made Up", None, 2, 3, 107, 2 * 3 * 100 + 7)
    ]


def test_organization_funding_is_complete_only_via_link_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bronze_projects=[
            make_bronze_row(name, 1, organization={"org_name": "U"}) for name in "AB"
        ],
        silver_projects=[
            make_silver_row("A", award_amount=10),
            make_silver_row("B", award_amount=1),
        ],
        silver_project_orgs=[
            make_silver_row(name, org_key="u", org_name="U") for name in "AB"
        ],
    )
    complete_df = analytics.top_funded_organizations(spark, data_dir)
    partial_df = analytics.top_organizations_by_latest_project(spark, data_dir)
    assert collect_sorted_rows(complete_df, "project_count", "total_funding") == [
        (2, 11)
    ]
    assert collect_sorted_rows(partial_df, "project_count", "total_funding") == [(1, 1)]


def test_grant_funding_change_spans_missing_years_but_institute_growth_does_not(
    spark, tmp_path
):
    amounts_by_year = {2020: 10, 2021: 30, 2023: None}
    data_dir = write_tables(
        tmp_path,
        silver_projects=[
            make_silver_row("A", 1, year, core_project_num="G", award_amount=amount)
            for year, amount in amounts_by_year.items()
        ],
        silver_agencies_admin=[
            make_silver_row("A", 1, year, ic_code="X") for year in amounts_by_year
        ],
    )
    history_df = analytics.grant_funding_history(spark, data_dir)
    assert collect_sorted_rows(
        history_df, "fiscal_year", "cumulative_funding", "funding_change"
    ) == [
        (2020, 10, None),
        (2021, 40, 20),
        (2023, 40, -30),
    ]
    trend_df = analytics.institute_funding_trend(spark, data_dir)
    assert collect_sorted_rows(
        trend_df, "fiscal_year", "year_share", "growth_ratio"
    ) == [
        (2020, 1.0, None),
        (2021, 1.0, 3.0),
        (2023, None, None),
    ]


def test_organizations_match_only_on_identifiers_of_same_type(spark, tmp_path):
    identifiers = {
        "a": {"org_duns": "1"},
        "b": {"org_duns": "1", "org_uei": "2", "org_ipf_code": ""},
        "c": {"org_uei": "2"},
        "d": {"org_uei": "1", "org_ipf_code": ""},
    }
    link_rows = [
        make_silver_row("P", org_key=key, **ids) for key, ids in identifiers.items()
    ]
    data_dir = write_tables(tmp_path, silver_project_orgs=link_rows)
    assert collect_sorted_rows(analytics.resolve_organizations(spark, data_dir)) == [
        *[(key, "a", 3, 1) for key in "abc"],
        ("d", "d", 1, 1),
    ]


def test_subproject_rollup_deduplicates_to_latest_version(spark, tmp_path):
    bronze_rows = [
        make_bronze_row("A", 1, appl_id=1, total_cost=50),
        make_bronze_row(
            "A", 1, appl_id=2, subproject_id=5001, total_cost_sub_project=1
        ),
        make_bronze_row(
            "A", 2, appl_id=2, subproject_id=5001, total_cost_sub_project=20
        ),
        make_bronze_row(
            "A", 1, appl_id=3, subproject_id="5002", total_cost_sub_project=30
        ),
        make_bronze_row("alone", 1, appl_id=4),
    ]
    rollup_df = silver.subproject_rollup(
        spark, write_tables(tmp_path, bronze_projects=bronze_rows * 2)
    )
    assert collect_sorted_rows(rollup_df) == [("A", 2024, 3, 2, 50, 50)]


def test_consistency_audit_skips_null_inputs_and_compares_costs_without_overflow(
    spark, tmp_path
):
    max_bigint = 2**63 - 1
    project_rows = [
        make_silver_row(
            "huge",
            award_amount=max_bigint,
            direct_cost_amt=max_bigint,
            indirect_cost_amt=5,
        ),
        make_silver_row(
            "gaps", award_amount=1, direct_cost_amt=2, budget_start_date=day(9)
        ),
        make_silver_row(
            "early",
            budget_start_date=day(9),
            budget_end_date=day(2),
            publication_count=3,
        ),
    ]
    data_dir = write_tables(
        tmp_path, silver_projects=project_rows, silver_publications=[]
    )
    assert collect_sorted_rows(
        quality.project_consistency_audit(spark, data_dir).drop("fiscal_year")
    ) == [
        ("early", "budget_dates", -7),
        ("early", "publication_count", 3),
        ("huge", "cost_split", 5),
    ]


def test_field_coverage_treats_only_nulls_empty_strings_and_empty_arrays_as_empty(
    spark, tmp_path
):
    non_empty = ["0", "false", "{}", '" "', '"null"', '"[]"', "[null]"]
    empty = ["null", '""', "[ ]"]
    payloads = (
        [f'{{"a": {value}}}' for value in non_empty + empty] + ["{}"] * 22 + ["[]"]
    )
    data_dir = write_tables(
        tmp_path,
        bronze_projects=[make_bronze_row("A", 1, payload) for payload in payloads],
    )
    assert collect_sorted_rows(quality.json_field_coverage(spark, data_dir)) == [
        ("a", 7, 3, 21.88, 1)
    ]


def test_path_inventory_reports_record_count_and_date_range_per_type(spark, tmp_path):
    bronze_rows = [
        make_bronze_row("A", 1, '{"a": [{"b": 1}, {"b": 2}, [{"c": 1}]]}'),
        make_bronze_row("A", 5, '{"a": [{"b": 1.0}]}'),
        make_bronze_row("A", None, '{"a": {"b": null}}'),
    ]
    inventory_df = quality.json_path_inventory(
        spark, write_tables(tmp_path, bronze_projects=bronze_rows)
    )
    assert collect_sorted_rows(inventory_df) == [
        ("a", "array", 2, day(1), day(5)),
        ("a", "object", 1, None, None),
        ("a.b", "null", 1, None, None),
        ("a[].b", "float", 1, day(5), day(5)),
        ("a[].b", "integer", 1, day(1), day(1)),
    ]
