from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from grantlake.landing import lines
from grantlake.landing.ingest import land_pages
from grantlake.landing.pages import check_completeness, plan_pages, summarize_runs
from grantlake.landing.zone import with_line_numbers, read_lines
from tests.support import (
    day,
    make_extract_filename,
    lose_power,
    utc_datetime,
    make_api_page_row,
    write_lines,
    record,
    collect_sorted_rows,
    settings,
    make_table_df,
)


def make_request_log(spark, *pages):
    return make_table_df(spark, "api_pages", pages)


def test_records_land_unchanged_in_files_of_at_most_500_lines(spark, lake):
    records = [
        f'{{"appl_id": {n}, "cost": 1.50, "title":"é \\u00e9"}}' for n in range(1201)
    ]
    api_pages = make_request_log(
        spark,
        make_api_page_row(0, records[:700]),
        make_api_page_row(700, records[700:]),
    )

    delivery = land_pages(api_pages, lake.landing)

    part_files = list(
        Path(delivery.path).glob("fiscal_year=2024/source_date=2024-11-03/part-*")
    )
    contents = [path.read_text(encoding="utf-8").splitlines() for path in part_files]
    assert sorted(sum(contents, [])) == sorted(records)
    assert max(map(len, contents)) == 500
    manifest_rows = collect_sorted_rows(
        delivery.files(), "fiscal_year", "source_date", "record_count"
    )
    assert manifest_rows == sorted((2024, day(3), len(content)) for content in contents)


def test_only_latest_attempt_lands_and_failed_pages_do_not_block_others(spark, lake):
    api_pages = make_request_log(
        spark,
        make_api_page_row(0, [record("replaced")]),
        make_api_page_row(0, "busy", attempt=2, status=503),
        make_api_page_row(5, '{"results": [{"cut'),
        *[make_api_page_row(10, [record("A", appl_id=1)] * 2)] * 2,
        make_api_page_row(15, []),
        make_api_page_row(20, [record("B", appl_id="2")], at=utc_datetime(4, hour=0)),
    )
    landed_df = land_pages(api_pages, lake.landing).records()
    assert collect_sorted_rows(
        landed_df, "batch_num", "line_no", "source_date", "appl_id"
    ) == [
        (0, 1, day(3), 1),
        (0, 2, day(3), 1),
        (1, 1, day(4), None),
    ]


def test_incremental_run_keeps_existing_files_and_lands_only_new_pages(spark, lake):
    first_page = make_api_page_row(0, [record("A")])
    second_page = make_api_page_row(0, [record("B")], run=2)
    land_pages(make_request_log(spark, first_page), lake.landing)
    other_year_page = make_api_page_row(0, [record("C")], year=2020)
    land_pages(
        make_request_log(spark, first_page, second_page, other_year_page),
        lake.landing,
        years=[2024],
    )
    rerun_delivery = land_pages(
        make_request_log(spark, first_page, second_page), lake.landing
    )

    assert collect_sorted_rows(read_lines(spark, lake.landing), "line_text") == [
        (record("A"),),
        (record("B"),),
    ]
    assert rerun_delivery.files().isEmpty()


def test_uncommitted_delivery_is_ignored_and_reingested(spark, lake, monkeypatch):
    api_pages = make_request_log(spark, make_api_page_row(0, [record("A")]))

    def fail_on_manifest_write(
        writer, path, original_write=DataFrameWriter.parquet, **options
    ):
        return (
            lose_power()
            if "_manifest" in path
            else original_write(writer, path, **options)
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DataFrameWriter, "parquet", fail_on_manifest_write)
        land_pages(api_pages, lake.landing)
    assert list(Path(lake.landing).rglob("part-*.txt"))
    assert read_lines(spark, lake.landing).isEmpty()

    land_pages(api_pages, lake.landing)
    assert collect_sorted_rows(read_lines(spark, lake.landing), "line_text") == [
        (record("A"),)
    ]


def test_record_exceeding_nesting_limit_lands_with_rest_of_page(spark, lake):
    nested_record = (
        '{"project_num": "D", "x": ' + '["]",' * 50_000 + "1" + "]" * 50_000 + "}"
    )
    land_pages(
        make_request_log(
            spark, make_api_page_row(0, [record("A"), nested_record, record("B")])
        ),
        lake.landing,
    )
    validated_df = lines.validate_lines(read_lines(spark, lake.landing))
    assert collect_sorted_rows(validated_df, "line_text", "reason") == [
        (record("A"), None),
        (record("B"), None),
        (nested_record, "invalid_json"),
    ]


def test_fiscal_year_filter_prunes_files(spark, lake):
    for year in (2020, 2024):
        write_lines(lake.landing, make_extract_filename(1, year), [record()])
    landed_df = read_lines(spark, lake.landing)
    Path(lake.landing, make_extract_filename(1, 2020)).unlink()
    assert collect_sorted_rows(landed_df.filter("fiscal_year = 2024"), "line_text") == [
        (record(),)
    ]


def test_line_numbers_are_correct_across_file_splits(spark, lake):
    line_counts = {1: 3000, 2: 1, 3: 40}
    for source_day, line_count in line_counts.items():
        write_lines(
            lake.landing,
            make_extract_filename(source_day),
            [f"line {n}" for n in range(1, line_count + 1)],
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        landed_df = read_lines(spark, lake.landing)
        assert landed_df.select("block_start").distinct().count() > 5
        numbered_df = with_line_numbers(landed_df, "line_text LIKE '%1'")
        actual = collect_sorted_rows(numbered_df, "source_date", "line_no", "line_text")

    assert actual == [
        (day(source_day), n, f"line {n}")
        for source_day, line_count in line_counts.items()
        for n in range(1, line_count + 1, 10)
    ]


def test_invalid_lines_are_quarantined_once_with_line_number_and_reason(spark, lake):
    # Synthetic lines, some intentionally invalid.
    content = [
        record(""),
        " \t",
        "{bad",
        "{bad",
        f"[{record()}]",
        record(None),
        record(7),
    ]
    write_lines(lake.landing, make_extract_filename(None), content)
    write_lines(lake.landing, "notes.txt", [record()])
    validated_df = lines.validate_lines(read_lines(spark, lake.landing))

    first_run = lines.quarantine(lake, validated_df, utc_datetime(1))
    second_run = lines.quarantine(lake, validated_df, utc_datetime(2))

    assert collect_sorted_rows(lake.read("quarantine"), "line_no", "reason") == [
        (1, "stray_file"),
        (2, "blank"),
        (3, "invalid_json"),
        (4, "invalid_json"),
        (5, "not_object"),
        (6, "no_project_num"),
    ]
    assert lines.count_quarantine_reasons(first_run)["invalid_json"] == 2
    assert lines.count_quarantine_reasons(second_run) == {}


def test_inventory_and_lineage_support_files_on_disk(spark, lake):
    write_lines(
        lake.landing,
        make_extract_filename(2, batch=7),
        ["", record("A", all_text="words")],
    )
    landed_df = read_lines(spark, lake.landing)
    inventory = lines.build_file_inventory(landed_df).drop("file_path", "landed_at")
    assert collect_sorted_rows(inventory) == [
        (True, 2024, day(2), None, 7, 2, 1, None, None)
    ]
    assert collect_sorted_rows(
        lines.extract_lineage_fields(landed_df), "all_text", "line_no"
    ) == [("words", 2)]


def test_page_plan_stops_at_offset_limit(spark):
    totals = {1: 1000, 2: 1001, 3: 15_001, 4: 0}
    api_pages = make_request_log(
        spark,
        *[
            make_api_page_row(0, f'{{"meta": {{"total": {n}}}}}', run=run)
            for run, n in totals.items()
        ],
    )
    plan = collect_sorted_rows(
        plan_pages(api_pages), "run_id", "expected_records", "missing_records"
    )
    assert (
        plan == [(1, 500, 0)] * 2 + [(2, 1, 0)] + [(2, 500, 0)] * 2 + [(3, 500, 1)] * 30
    )


def test_page_failures_propagate_to_year_and_run_status(spark):
    api_pages = make_request_log(
        spark,
        make_api_page_row(0, None, run=1, status=None),
        make_api_page_row(0, [record(), record()], run=1, attempt=2),
        make_api_page_row(0, [record()], run=2),
        make_api_page_row(0, [record()], run=2, year=2023),
        make_api_page_row(1, "too many", run=2, year=2023, status=429),
        make_api_page_row(0, "{cut", run=3),
    )
    assert collect_sorted_rows(summarize_runs(api_pages)) == [
        (1, "success", [2024], [], 1, 2, 1),
        (2, "partial_success", [2023, 2024], [2023], 1, 1, 0),
        (3, "failed", [2024], [2024], 0, 0, 0),
    ]


def test_completeness_check_detects_missing_records_masked_by_duplicates(spark):
    api_pages = make_request_log(
        spark, make_api_page_row(0, [record(appl_id=1), record(appl_id=1)])
    )
    assert collect_sorted_rows(check_completeness(api_pages)) == [
        (1, 2024, 1, 0, 2, 2, 1, 1, False)
    ]
