import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from grantlake.bronze.history import build_award_amount_history, replay_monthly_loads
from grantlake.bronze.load import load_bronze
from grantlake.landing.zone import with_filename_metadata
from grantlake.sources.catalog import BRONZE_TABLE
from grantlake.sources.lake import Lake
from tests.support import (
    make_bronze_row,
    day,
    make_extract_filename,
    make_landing_lines,
    utc_datetime,
    write_lines,
    record,
    collect_sorted_rows,
    make_table_df,
    write_tables,
)

INGESTION_DAY_EXPR = (
    "day(date_from_unix_date(int(unix_seconds(ingestion_datetime) DIV 86400)))"
)


def test_upserts_newer_extracts_and_timestamps_only_changed_rows(lake):
    write_lines(
        lake.landing,
        make_extract_filename(2),
        [record(project_num) for project_num in "ABC"],
    )
    write_lines(lake.landing, make_extract_filename(None), [record("U")])
    load_bronze(lake, run_time=utc_datetime(10))
    write_lines(lake.landing, make_extract_filename(1), [record("A", late=True)])
    write_lines(
        lake.landing, make_extract_filename(2, batch=1), [record("B", same_day=True)]
    )
    write_lines(
        lake.landing,
        make_extract_filename(3),
        [record(project_num, new=True) for project_num in "CDU"],
    )

    result = load_bronze(lake, run_time=utc_datetime(11))

    assert collect_sorted_rows(
        result.rows, "project_num", "source_date", INGESTION_DAY_EXPR, "action"
    ) == [
        ("A", day(2), 10, "kept"),
        ("B", day(2), 10, "kept"),
        ("C", day(3), 11, "updated"),
        ("D", day(3), 11, "inserted"),
        ("U", None, 10, "kept"),
    ]
    assert result.lines_read == {2024: 9, 2023: 0}
    rows_before = collect_sorted_rows(lake.read(BRONZE_TABLE))
    load_bronze(lake, run_time=utc_datetime(12))
    assert collect_sorted_rows(lake.read(BRONZE_TABLE)) == rows_before


def test_cleans_seeded_table_only_for_loaded_years(spark, tmp_path):
    seed_rows = [
        make_bronze_row("A", 1),
        make_bronze_row("A", 2),
        make_bronze_row(None, 1, "{bad"),
    ]
    seed_rows += [make_bronze_row("Z", 1, year=2020)] * 2 + [
        make_bronze_row(None, 1, year=2020)
    ]
    lake = Lake(
        spark, str(tmp_path / "lake"), write_tables(tmp_path, bronze_projects=seed_rows)
    )
    write_lines(lake.landing, make_extract_filename(3), [""])
    write_lines(lake.landing, make_extract_filename(3, year=2020), [record("Y")])

    for _ in range(2):
        result = load_bronze(lake, "2024")

    assert collect_sorted_rows(
        lake.read(BRONZE_TABLE), "fiscal_year", "project_num", "source_date"
    ) == [
        (2020, None, day(1)),
        (2020, "Z", day(1)),
        (2020, "Z", day(1)),
        (2024, "A", day(2)),
    ]
    assert collect_sorted_rows(lake.read("quarantine"), "line_no", "line_text") == [
        (None, "{bad"),
        (1, ""),
    ]
    assert result.lines_rejected == {2024: 1}


def test_empty_landing_zone_loads_nothing_and_missing_zone_raises(lake):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_bronze(lake)
    Path(lake.landing).mkdir(parents=True)
    assert load_bronze(lake).lines_read == {2024: 0, 2023: 0}
    assert lake.read(BRONZE_TABLE).isEmpty() and lake.table_names() == [BRONZE_TABLE]


def test_writes_control_flag_and_logs_write_failure_without_raising(lake, caplog):
    write_lines(lake.landing, make_extract_filename(1), [record()])
    load_bronze(lake, [2024], run_time=utc_datetime(5))
    assert json.loads(
        Path(lake.path("control_flags/bronze/awards/flag.json")).read_text()
    ) == {
        "job_name": "awards",
        "source_layer": "landing",
        "target_layer": "bronze",
        "batch_to_process": [2024],
        "last_updated_at": "2024-11-05T02:00:00+00:00",
        "sources_last_updated_at": {},
    }

    blocked_lake = Lake(lake.spark, lake.path("other"))
    write_lines(blocked_lake.landing, make_extract_filename(1), [record()])
    write_lines(
        blocked_lake.root, "control_flags", ["a file where the folder should be"]
    )
    assert load_bronze(blocked_lake).rows.count() == 1
    assert "could not update the bronze flag" in caplog.text


def test_each_monthly_load_creates_readable_snapshot(spark, lake):
    landing_rows = [
        *make_landing_lines(
            make_extract_filename(1), [record("A")], utc_datetime(5, month=10)
        ),
        *make_landing_lines(
            make_extract_filename(2),
            [record("A"), record("B")],
            utc_datetime(1, hour=0),
        ),
        *make_landing_lines(
            make_extract_filename(3), [record("A")], utc_datetime(1, hour=0, month=12)
        ),
    ]
    table = replay_monthly_loads(
        lake,
        with_filename_metadata(make_table_df(spark, "landing_lines", landing_rows)),
    )
    snapshots = [
        collect_sorted_rows(table.read_snapshot(s), "day(source_date)")
        for s in table.history()
    ]
    assert snapshots == [[(2,), (3,)], [(2,), (2,)], [(1,)]]


def test_reverted_award_amount_starts_new_period(spark):
    landing_rows = [
        line
        for source_day, amount in enumerate([None, 5, 5, 8, 5], 1)
        for line in make_landing_lines(
            make_extract_filename(source_day),
            [record(appl_id=1, award_amount=amount)] * 2,
        )
    ]
    history_df = build_award_amount_history(
        with_filename_metadata(make_table_df(spark, "landing_lines", landing_rows))
    )
    assert collect_sorted_rows(
        history_df.drop("project_num", "fiscal_year", "appl_id")
    ) == [
        (1, None, day(1), day(2), 1, None),
        (2, 5, day(2), day(4), 2, None),
        (3, 8, day(4), day(5), 1, 3),
        (4, 5, day(5), None, 1, -3),
    ]
