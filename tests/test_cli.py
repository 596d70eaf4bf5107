import pytest

from grantlake.arguments import resolve_utc_time
from grantlake.cli import main, discover_queries
from tests.support import (
    make_extract_filename,
    make_api_page_row,
    write_lines,
    record,
    collect_sorted_rows,
    write_tables,
)


def test_loads_and_queries_lake_end_to_end(spark, lake, tmp_path, capsys):
    award = record(
        "A", award_amount=700, organization={"org_name": "Made-up University"}
    )
    pages_path = f"{write_tables(tmp_path, api_pages=[make_api_page_row(0, [award])])}/api_pages.parquet"
    star_query = """
        SELECT org_name, sum(award_amount) FROM fact_funding
        LEFT JOIN dim_organizations USING (org_key) GROUP BY org_name"""

    def run_cli(*args):
        main([*args, "--lake", lake.root], spark)

    run_cli("refresh", "--pages", pages_path, "--years", "2024")
    write_lines(lake.landing, make_extract_filename(9), [record("B", award_amount=5)])
    run_cli("catch-up")
    run_cli("gold")
    assert "dim_grants" in capsys.readouterr().out
    run_cli("sql", star_query, "--output", str(tmp_path / "result"))

    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted_rows(result_df) == [(None, 5), ("Made-up University", 700)]


def test_runs_stages_individually(spark, lake, tmp_path):
    pages = [
        make_api_page_row(0, [record("A")]),
        make_api_page_row(0, [record("B", 2020)], year=2020),
    ]
    pages_path = f"{write_tables(tmp_path, api_pages=pages)}/api_pages.parquet"
    for args in (
        ["land", "--pages", pages_path],
        ["bronze"],
        ["silver", "--entities", "projects"],
        ["backfill", "--years", "2019-2020", "--entities", "projects"],
    ):
        main([*args, "--lake", lake.root], spark)
    assert collect_sorted_rows(lake.read("silver_projects"), "project_num") == [
        ("A",),
        ("B",),
    ]


def test_time_travel_returns_deleted_child_rows(spark, lake, capsys):
    def run_cli(*args):
        main([*args, "--lake", lake.root], spark)
        return capsys.readouterr().out

    def load_term(source_day, term):
        write_lines(
            lake.landing, make_extract_filename(source_day), [record(terms=[term])]
        )
        run_cli("bronze")
        run_cli("sync", "terms")

    load_term(1, "dropped")
    cutoff_time = resolve_utc_time().isoformat()
    load_term(2, "current")

    query = "SELECT concat_ws('+', collect_list(term_text)) AS t FROM silver_terms"
    assert "|current|" in run_cli("sql", query)
    assert "|dropped|" in run_cli("sql", query, "--before", cutoff_time)


def test_queries_run_on_lake_and_report_missing_inputs(spark, lake):
    write_lines(
        lake.landing,
        make_extract_filename(1, 2020),
        [record("A", 2020), record("B", 2020)],
    )
    main(
        ["backfill", "--years", "2020", "--entities", "projects", "--lake", lake.root],
        spark,
    )

    def run_query(name):
        return discover_queries()[name](spark, lake.root)

    assert collect_sorted_rows(run_query("projects_per_fiscal_year")) == [(2020, 2, 1)]
    assert collect_sorted_rows(run_query("json_field_types"), "first_type") == [
        ("integer",),
        ("string",),
    ]
    with pytest.raises(FileNotFoundError, match="no table silver_terms"):
        run_query("related_terms")
    with pytest.raises(FileNotFoundError):
        run_query("stream_silver_load")
    with pytest.raises(ValueError, match="can't seed another"):
        run_query("silver_load")


def test_lists_builtin_queries_and_runs_them_by_name(spark, data_root, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries()) > 80
    main(
        ["query", "projects_per_fiscal_year", "--data", str(data_root / "sf0.001")],
        spark,
    )
    assert "project_count" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="unknown query"):
        main(["query", "nothing", "--data", "."], spark)
