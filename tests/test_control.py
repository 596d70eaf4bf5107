import json
from datetime import date
from pathlib import Path

from grantlake.control import flags, watermarks
from grantlake.control.store import read_files
from grantlake.sources.lake import Lake
from tests.support import make_df, utc_datetime, write_lines, collect_sorted_rows


def read_flag(lake, job):
    return json.loads(
        Path(lake.path(f"control_flags/silver/{job}/flag.json")).read_text()
    )


def test_refresh_preserves_unrelated_fields_and_tolerates_malformed_flags(lake):
    existing_flag = {
        "owner": {"team": [1, None]},
        "sources_last_updated_at": {"bronze_a": "0", "x": "1"},
    }
    # Synthetic flags; two are intentionally truncated.
    contents = {
        "bronze/a": '{"last_updated_at": "monday"}',
        "silver/a": json.dumps(existing_flag),
        "bronze/b": '{"last_updated_at": "tuesday"}',
        "silver/b": '{"job_name": "b", "sou',
        "bronze/c": '{"last_upd',
    }
    for directory, text in contents.items():
        write_lines(lake.path("control_flags", directory), "flag.json", [text])

    refreshed_df = flags.refresh_layer_flags(
        lake, read_files(lake, "control_flags"), "silver", [2021], utc_datetime(5)
    )

    assert read_flag(lake, "a") == {
        "owner": {"team": [1, None]},
        "job_name": "a",
        "source_layer": "bronze",
        "target_layer": "silver",
        "batch_to_process": [2021],
        "last_updated_at": "2024-11-05T02:00:00+00:00",
        "sources_last_updated_at": {"bronze_a": "monday", "x": "1"},
    }
    assert read_flag(lake, "b")["sources_last_updated_at"] == {"bronze_b": "tuesday"}
    assert collect_sorted_rows(
        flags.explode_flag_sources(refreshed_df), "source_key"
    ) == [
        ("bronze_a",),
        ("bronze_b",),
        ("x",),
    ]


def test_rejects_path_traversal_in_job_name(spark, lake, caplog):
    malicious_rows = [
        ("control_flags/bronze/../flag.json", '{"last_updated_at": "now"}')
    ]
    files_df = make_df(spark, "file_path string, file_text string", malicious_rows)
    flags.refresh_layer_flags(lake, files_df, "silver", [2024], utc_datetime(5))
    assert not Path(lake.root).exists() and "could not update" in caplog.text


def test_daily_watermark_is_overwritten_and_monthly_uses_latest(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "a lake"))
    prefix = watermarks.GRANTS_PREFIX
    for day_of_month, max_part_id in [(9, 30), (8, 10), (9, 40)]:
        watermarks.write_watermark(
            lake, prefix, date(2024, 3, day_of_month), max_part_id
        )
    files_df = read_files(lake, "control_files")

    assert collect_sorted_rows(
        watermarks.get_daily_watermarks(files_df, prefix), "max_part_id"
    ) == [(10,), (40,)]
    assert collect_sorted_rows(watermarks.get_monthly_watermarks(files_df)) == [
        (prefix, 2024, 3, f"{prefix}/year=2024/month=03/control_2024-03-09.json", 40, 2)
    ]


def test_flag_tracks_multiple_upstream_jobs(lake):
    for run_day, job in enumerate(["awards", "trials"], 1):
        flags.record_run(lake, "bronze", [2024], utc_datetime(run_day), job)
    flags.record_run(
        lake,
        "silver",
        [2024],
        utc_datetime(5),
        "all",
        ["awards", "trials", "never ran"],
    )
    assert read_flag(lake, "all")["sources_last_updated_at"] == {
        "bronze_awards": utc_datetime(1).isoformat(),
        "bronze_trials": utc_datetime(2).isoformat(),
    }
