import json
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from grantlake.plans.runs import RunCounts, backfill, refresh, ingest_new_files
from grantlake.sources.inputs import read_table
from grantlake.sources.lake import Lake
from tests.support import (
    make_bronze_row,
    make_extract_filename,
    failing_writes,
    get_file_mtimes,
    utc_datetime,
    make_api_page_row,
    write_lines,
    record,
    collect_sorted_rows,
    make_silver_row,
    make_table_df,
    write_tables,
)


def read_flag_years(lake, layer):
    flag_path = Path(lake.path(f"control_flags/{layer}/awards/flag.json"))
    return json.loads(flag_path.read_text())["batch_to_process"]


def collect_all_tables(lake):
    return {name: collect_sorted_rows(lake.read(name)) for name in lake.table_names()}


def test_refresh_stops_on_stage_failure_and_reruns_are_idempotent(spark, lake):
    pages = [
        make_api_page_row(0, [record("A", terms=["x", "y"]), record(None)]),
        make_api_page_row(0, [record("A", terms=["older"])], run=2, at=utc_datetime(1)),
        make_api_page_row(0, [record("not requested")], year=2020),
    ]
    api_pages_df = make_table_df(spark, "api_pages", pages)

    def run_refresh():
        return dict(
            collect_sorted_rows(
                refresh(lake, api_pages_df, entities=["projects", "terms"])
            )
        )

    with failing_writes("bronze_projects"), pytest.raises(OSError):
        run_refresh()
    assert lake.table_names() == ["quarantine"]

    row_counts = run_refresh()
    tables = collect_all_tables(lake)
    assert row_counts == {"landing": 3, "bronze": 1, "projects": 1, "terms": 2}
    assert collect_sorted_rows(lake.read("quarantine"), "reason") == [
        ("no_project_num",)
    ]
    assert (
        read_flag_years(lake, "bronze")
        == read_flag_years(lake, "silver")
        == [2024, 2023]
    )
    mtimes = get_file_mtimes(lake.root)
    assert (run_refresh(), collect_all_tables(lake), get_file_mtimes(lake.root)) == (
        row_counts,
        tables,
        mtimes,
    )


def test_refresh_without_new_pages_does_not_read_response_bodies(spark, lake, tmp_path):
    data_dir = write_tables(tmp_path, api_pages=[make_api_page_row(0, [record("A")])])
    api_pages_df = read_table(spark, data_dir, "api_pages")
    row_counts = collect_sorted_rows(refresh(lake, api_pages_df, entities=["projects"]))
    unreadable_df = api_pages_df.withColumn(
        "response_body", raise_error("read").cast("string")
    )
    assert (
        collect_sorted_rows(refresh(lake, unreadable_df, entities=["projects"]))
        == row_counts
    )


def test_incremental_ingest_loads_each_file_once_and_resumes_after_failure(
    spark, tmp_path
):
    existing_rows = [
        make_bronze_row("old", 1, year=2023),
        make_bronze_row(None, 1, "{made up and broken"),
    ]
    lake = Lake(
        spark,
        str(tmp_path / "lake"),
        write_tables(tmp_path, bronze_projects=existing_rows),
    )

    def run_ingest():
        return ingest_new_files(lake, entities=["projects", "terms"])

    write_lines(
        lake.landing, f"by hand [1]/{make_extract_filename(2)}", [record("A"), ""]
    )
    assert run_ingest() == RunCounts(False, 1, 2, 1, 1, 0, 2, 0)

    write_lines(
        lake.landing,
        f"by hand [1]/{make_extract_filename(2)}",
        [record("changed after it was read")],
    )
    write_lines(lake.landing, make_extract_filename(3), [record("A", terms=["new"])])
    with failing_writes("silver_projects"), pytest.raises(OSError):
        run_ingest()
    assert run_ingest() == RunCounts(skipped=False, silver_projects_updated=1)

    mtimes = get_file_mtimes(lake.root)
    assert (run_ingest(), get_file_mtimes(lake.root)) == (
        RunCounts(skipped=True),
        mtimes,
    )
    assert collect_sorted_rows(lake.read("bronze_projects"), "project_num") == [
        (None,),
        ("A",),
        ("old",),
    ]
    assert collect_sorted_rows(lake.read("silver_terms"), "term_text") == [("new",)]
    assert lake.table("bronze_projects").last_loads() == {2024: 2}
    assert lake.table("silver_projects").last_loads() == {2023: 1, 2024: 2}


def test_backfill_preserves_bronze_rows_with_null_keys(spark, tmp_path):
    null_key_row = make_bronze_row(None, 1, year=2020, terms=["stray"])
    seed_dir = write_tables(tmp_path, bronze_projects=[null_key_row] * 2)
    lake = Lake(spark, str(tmp_path / "lake"), seed_dir)
    write_lines(
        lake.landing, make_extract_filename(2, 2020), [record("A", 2020, terms=["t"])]
    )

    backfill(lake, [2020], ["projects", "terms"])

    assert collect_sorted_rows(lake.read("bronze_projects"), "project_num") == [
        (None,),
        (None,),
        ("A",),
    ]
    assert collect_sorted_rows(lake.read("silver_projects"), "project_num") == [("A",)]
    assert collect_sorted_rows(lake.read("silver_terms"), "term_text") == [("t",)]


def test_backfill_updates_only_requested_years_and_is_idempotent(spark, tmp_path):
    seed_dir = write_tables(
        tmp_path,
        bronze_projects=[
            make_bronze_row("A", 1, year=2020),
            make_bronze_row("recent", 5),
        ],
        silver_projects=[make_silver_row("A", 1, 2020), make_silver_row("recent", 1)],
    )
    lake = Lake(spark, str(tmp_path / "lake"), seed_dir)
    write_lines(
        lake.landing,
        make_extract_filename(2, 2020),
        [record("A", 2020), record("B", 2020), ""],
    )
    write_lines(lake.landing, make_extract_filename(9), [record("recent")])

    counts = collect_sorted_rows(backfill(lake, "[2020, 2021]"))

    assert counts == [(2020, 3, 1, 1, 1, 1, 1), (2021, 0, 0, 0, 0, 0, 0)]
    source_days = collect_sorted_rows(
        lake.read("silver_projects"), "project_num", "day(source_date)"
    )
    assert source_days == [("A", 2), ("B", 2), ("recent", 1)]
    assert (
        read_flag_years(lake, "bronze")
        == read_flag_years(lake, "silver")
        == [2020, 2021]
    )
    tables = collect_all_tables(lake)
    assert collect_sorted_rows(backfill(lake, "2020,2021"))[0] == (
        2020,
        3,
        1,
        0,
        0,
        0,
        0,
    )
    assert collect_all_tables(lake) == tables
