"""Test each stream on edge-case rows shuffled across files, with a failure and a restart."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from grantlake.landing.plain_sql import QUARANTINED_LINES
from grantlake.landing.zone import stream_lines, with_filename_metadata
from grantlake.silver.entities import entity_named, parse_all
from grantlake.silver.load import follow_bronze
from grantlake.sources import files
from grantlake.sources.catalog import BRONZE_TABLE
from grantlake.sources.inputs import read_table, stream_table
from grantlake.streaming import plain_sql
from grantlake.streaming.loads import stream_bronze, stream_silver
from grantlake.streaming.monitors import monitor_arrivals, monitor_institute_funding
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    make_bronze_row,
    make_extract_filename,
    failing_writes,
    lose_power,
    write_lines,
    record,
    collect_sorted_rows,
    write_tables,
)


def run_with_failure_and_restart(spark, data_dir: Path, table: str, job, stops_at: str):
    """Run ``job`` on a third of ``table``, add the rest, fail a write to ``stops_at``, and restart."""
    rows = generate_edge_case_tables(seed=1)[table]
    random.Random(2).shuffle(rows)

    def run_job():
        return job(stream_table(spark, str(data_dir), table, files_per_batch=1))

    write_tables(data_dir, **{table: rows[0::3]})
    run_job()
    write_tables(data_dir, **{table: rows[1::3]})
    write_tables(data_dir, **{table: rows[2::3]})
    with failing_writes(stops_at), pytest.raises(StreamingQueryException):
        run_job()
    return run_job()


def test_bronze_resumes_without_data_loss_or_duplicates(spark, lake, tmp_path):
    def run_stream(lines_df):
        stream_bronze(lake, with_filename_metadata(lines_df))

    run_with_failure_and_restart(
        spark, tmp_path, "landing_lines", run_stream, stops_at=BRONZE_TABLE
    )

    bronze_df = lake.read(BRONZE_TABLE).drop("ingestion_datetime")
    assert_matches_sql(bronze_df, tmp_path, plain_sql.STREAMED_BRONZE)
    quarantined_df = lake.read("quarantine").drop("fiscal_year", "source_date")
    assert_matches_sql(quarantined_df, tmp_path, QUARANTINED_LINES)
    assert len(list(lake.table(BRONZE_TABLE).history())) == 3


def test_silver_resumes_after_failure_between_table_writes(spark, lake, tmp_path):
    entity_names = ["projects", "organizations", "principal_investigators", "terms"]

    def run_stream(bronze_df):
        stream_silver(lake, bronze_df, entity_names)

    run_with_failure_and_restart(
        spark, tmp_path, BRONZE_TABLE, run_stream, stops_at="silver_terms"
    )

    full_bronze_df = read_table(spark, str(tmp_path), BRONZE_TABLE)
    for entity in map(entity_named, entity_names):
        expected_df = entity.distinct_rows(parse_all(full_bronze_df, [entity]))
        assert collect_sorted_rows(
            lake.read(entity.table).drop("ingestion_datetime")
        ) == collect_sorted_rows(expected_df)


def test_arrivals_do_not_double_count_lines_or_files(spark, lake, tmp_path):
    def run_stream(lines_df):
        return monitor_arrivals(lake, with_filename_metadata(lines_df))

    counts_df = run_with_failure_and_restart(
        spark, tmp_path, "landing_lines", run_stream, stops_at="daily_arrivals"
    )
    assert_matches_sql(counts_df, tmp_path, plain_sql.DAILY_ARRIVALS)


def test_institute_totals_do_not_double_count_records(spark, lake, tmp_path):
    def run_stream(bronze_df):
        return monitor_institute_funding(lake, bronze_df)

    totals_df = run_with_failure_and_restart(
        spark, tmp_path, BRONZE_TABLE, run_stream, stops_at="institute_totals"
    )
    assert_matches_sql(totals_df, tmp_path, plain_sql.CURRENT_INSTITUTE_TOTALS)


def test_updated_record_retracts_previous_contribution_to_totals(spark, lake, tmp_path):
    def ingest_and_get_totals(source_day, ic_code):
        row = make_bronze_row(
            "A", source_day, agency_ic_admin={"code": ic_code}, award_amount=source_day
        )
        data_dir = write_tables(tmp_path, bronze_projects=[row])
        return collect_sorted_rows(
            monitor_institute_funding(lake, stream_table(spark, data_dir, BRONZE_TABLE))
        )

    assert ingest_and_get_totals(2, "X") == [(2024, "X", 1, 2)]
    assert ingest_and_get_totals(3, "Y") == [(2024, "Y", 1, 3)]
    assert ingest_and_get_totals(1, "late") == [(2024, "Y", 1, 3)]
    assert ingest_and_get_totals(4, None) == []


def test_new_files_load_into_silver_and_processed_files_are_skipped(spark, lake):
    def process_new_files():
        stream_bronze(lake, stream_lines(spark, lake.landing))
        follow_bronze(lake, names=["projects"])
        return collect_sorted_rows(
            lake.read("silver_projects"), "project_num", "award_amount"
        )

    write_lines(
        lake.landing, make_extract_filename(1), [record("A", award_amount=1), "{bad"]
    )
    assert process_new_files() == [("A", 1)]

    write_lines(
        lake.landing, make_extract_filename(1), [record("rewritten after it was read")]
    )
    write_lines(lake.landing, make_extract_filename(2), [record("A", award_amount=2)])
    write_lines(
        lake.landing,
        make_extract_filename(1, batch=1),
        [record("copied in with an old time")],
    )
    os.utime(Path(lake.landing, make_extract_filename(1, batch=1)), (1e9, 1e9))
    assert process_new_files() == [("A", 2), ("copied in with an old time", None)]
    assert collect_sorted_rows(lake.read("quarantine"), "line_no", "reason") == [
        (2, "invalid_json")
    ]


def test_silver_ignores_uncommitted_bronze_load(spark, lake, monkeypatch):
    write_lines(lake.landing, make_extract_filename(1), [record("A")])
    stream_bronze(lake, stream_lines(spark, lake.landing))
    write_lines(lake.landing, make_extract_filename(2), [record("GHOST")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "publish_text", lose_power)
        stream_bronze(lake, stream_lines(spark, lake.landing))

    follow_bronze(lake, names=["projects"])

    assert Path(lake.table(BRONZE_TABLE).folder_of(2, 2024)).exists()
    assert collect_sorted_rows(lake.read("silver_projects"), "project_num") == [("A",)]
