from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from grantlake.operators.merge import Replace
from grantlake.session import get_shared_dir
from grantlake.sources import files
from grantlake.sources.lake import Lake
from grantlake.sources.upsert import read_changes_since, merge_into
from tests.support import (
    day,
    get_executed_plan,
    get_file_mtimes,
    lose_power,
    utc_datetime,
    collect_sorted_rows,
    get_shuffle_write_bytes,
    make_silver_row,
    make_table_df,
    write_tables,
)

ADMIN_TABLE = "silver_agencies_admin"


def admin(spark, *rows):
    """Build an admin agency DataFrame from (project_num, fiscal_year, source day, ic_code) tuples."""
    silver_rows = [
        make_silver_row(project_num, source_day, year, ic_code=code)
        for project_num, year, source_day, code in rows
    ]
    return make_table_df(spark, ADMIN_TABLE, silver_rows)


def arriving(spark, *rows):
    return admin(spark, *rows).drop("ingestion_datetime")


def content(df):
    return collect_sorted_rows(df, "project_num", "fiscal_year", "ic_code")


def test_table_starts_empty_and_writes_partitioned_zstd_parquet(spark, lake):
    table = lake.table(ADMIN_TABLE)
    assert table.read().isEmpty() and lake.table_names() == []
    table.write(admin(spark, ("A", 2024, 1, "x"), ("B", None, 1, "y")), utc_datetime(1))

    assert content(lake.read(ADMIN_TABLE)) == [("A", 2024, "x"), ("B", None, "y")]
    (parquet_file,) = Path(table.path).glob("*/fiscal_year=2024/*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "ZSTD"
    assert "PartitionFilters: [isnotnull(fiscal_year" in get_executed_plan(
        table.read([2024])
    )


def test_write_replaces_only_specified_partitions_without_modifying_existing_files(
    spark, lake
):
    table = lake.table(ADMIN_TABLE)
    initial_rows = [
        ("A", 2024, 1, "x"),
        ("B", 2023, 1, "x"),
        ("C", None, 1, "x"),
        ("D", 202, 1, "x"),
    ]
    table.write(admin(spark, *initial_rows), utc_datetime(1))
    mtimes_before = get_file_mtimes(table.path)

    table.write(
        admin(spark, ("E", 2024, 1, "y"), ("F", 202, 1, "y")),
        utc_datetime(2),
        [2024, None],
    )

    assert [row[0] for row in content(lake.read(ADMIN_TABLE))] == ["B", "D", "E", "F"]
    assert mtimes_before.items() <= get_file_mtimes(table.path).items()


def test_earlier_snapshots_stay_readable(spark, lake):
    table = lake.table(ADMIN_TABLE)
    for source_day, code in enumerate("xyz", 1):
        merge_into(
            table,
            arriving(spark, ("A", 2024, source_day, code)),
            utc_datetime(source_day),
            [2024],
        )

    reopened_table = lake.table(ADMIN_TABLE)
    assert [
        content(reopened_table.read_snapshot(s))[0][2] for s in reopened_table.history()
    ] == list("zyx")
    assert content(reopened_table.read_before(utc_datetime(3))) == [("A", 2024, "y")]
    assert content(reopened_table.read_before(utc_datetime(1))) == []


def test_seed_backs_unchanged_partitions_and_is_not_modified(spark, tmp_path):
    seed_rows = [
        make_silver_row("A", 1, year, ic_code="old") for year in (2024, 2023, None)
    ]
    seed_dir = write_tables(tmp_path / "seed", **{ADMIN_TABLE: seed_rows})
    mtimes_before = get_file_mtimes(seed_dir)
    table = Lake(spark, str(tmp_path / "lake"), seed_dir).table(ADMIN_TABLE)

    merge_into(table, arriving(spark, ("A", 2024, 2, "new")), utc_datetime(5), [2024])

    assert table.last_loads() == {2024: 1}
    reopened_table = Lake(spark, str(tmp_path / "lake")).table(ADMIN_TABLE)
    assert content(reopened_table.read()) == [
        ("A", None, "old"),
        ("A", 2023, "old"),
        ("A", 2024, "new"),
    ]
    assert {row[2] for row in content(reopened_table.read_before(utc_datetime(5)))} == {
        "old"
    }
    assert get_file_mtimes(seed_dir) == mtimes_before


def test_uncommitted_write_is_not_visible(spark, lake, monkeypatch):
    lake.table(ADMIN_TABLE).write(admin(spark, ("A", 2024, 1, "x")), utc_datetime(1))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "publish_text", lose_power)
        lake.table(ADMIN_TABLE).write(
            admin(spark, ("B", 2024, 1, "x")), utc_datetime(2)
        )

    assert content(lake.read(ADMIN_TABLE)) == [("A", 2024, "x")]
    lake.table(ADMIN_TABLE).append(admin(spark, ("C", 2024, 1, "x")), utc_datetime(3))
    assert content(lake.read(ADMIN_TABLE)) == [("A", 2024, "x"), ("C", 2024, "x")]


def test_append_from_stale_table_handle_preserves_newer_commits(spark, lake):
    table = lake.table(ADMIN_TABLE)
    stale_table = lake.table(ADMIN_TABLE)
    table.append(admin(spark, ("A", 2024, 1, "x")), utc_datetime(1))
    stale_table.append(admin(spark, ("B", 2024, 1, "x")), utc_datetime(1))
    assert content(lake.read(ADMIN_TABLE)) == [("A", 2024, "x"), ("B", 2024, "x")]


@pytest.mark.parametrize("replace", Replace)
def test_merge_writes_only_changed_partitions(spark, lake, replace):
    table = lake.table(ADMIN_TABLE)
    table.write(
        admin(spark, *[("A", year, 2, "x") for year in (2024, 2023, None)]),
        utc_datetime(1),
    )
    batch_df = arriving(
        spark, ("A", 2024, 3, "y"), ("A", 2023, 1, "y"), ("B", None, 1, "y")
    )

    merge_result = merge_into(table, batch_df, utc_datetime(2), replace=replace)

    assert (merge_result.inserted, merge_result.updated) == ({None: 1}, {2024: 1})
    assert table.last_loads() == {2023: 1, 2024: 2, None: 2}
    assert content(read_changes_since(table, 1)) == [("A", 2024, "y"), ("B", None, "y")]
    mtimes_before = get_file_mtimes(table.path)
    merge_into(table, batch_df, utc_datetime(3), replace=replace)
    assert get_file_mtimes(table.path) == mtimes_before


@pytest.mark.parametrize("replace", Replace)
def test_small_batch_merge_does_not_shuffle_existing_payloads(spark, lake, replace):
    table = lake.table("bronze_projects")
    payload_expr = (
        "array_join(transform(sequence(1, 60), n -> sha2(concat(id, n), 256)), '')"
    )
    existing_df = spark.range(5000).selectExpr(
        "string(id) AS project_num",
        "2024 AS fiscal_year",
        f"{payload_expr} AS data_object",
        "DATE'2024-11-01' AS source_date",
    )
    table.write(
        existing_df.withColumn("ingestion_datetime", lit(utc_datetime(1))),
        utc_datetime(1),
    )
    batch_df = existing_df.limit(10).withColumn("source_date", lit(day(2)))

    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    assert merge_into(table, batch_df, utc_datetime(2), [2024], replace).updated == {
        2024: 10
    }
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 0.02 * 5000 * 60 * 64


def test_catalog_reads_return_latest_committed_snapshot(spark, tmp_path, monkeypatch):
    seed_rows = [make_silver_row("S", 1, year, ic_code="seed") for year in (2024, 2020)]
    lake = Lake(
        spark,
        str(tmp_path / "the lake's root"),
        write_tables(tmp_path, **{ADMIN_TABLE: seed_rows}),
    )
    table = lake.table(ADMIN_TABLE)
    for source_day, code in enumerate("xy", 1):
        batch_df = arriving(
            spark, ("A", 2024, source_day, code), (code, None, source_day, code)
        )
        merge_into(table, batch_df, utc_datetime(source_day))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "publish_text", lose_power)
        merge_into(table, arriving(spark, ("GHOST", 2024, 1, "z")), utc_datetime(3))

    for df in (
        spark.table(ADMIN_TABLE),
        spark.newSession().table(f"silver.{ADMIN_TABLE}"),
    ):
        assert df.dtypes == list(table.spec.columns.items())
        assert content(df) == [
            ("A", 2024, "y"),
            ("S", 2020, "seed"),
            ("S", 2024, "seed"),
            ("x", None, "x"),
            ("y", None, "y"),
        ]


def test_derived_tables_can_be_read_by_name_and_with_sql(spark, lake):
    lake.publish(
        "doubled", spark.range(2).selectExpr("2024 AS fiscal_year", "id * 2 AS n")
    )
    lake.publish(
        "doubled", spark.range(3).selectExpr("2024 AS fiscal_year", "id * 2 AS n")
    )
    lake.publish("nothing", spark.range(0).withColumn("fiscal_year", lit(2024)))
    assert collect_sorted_rows(spark.sql("SELECT sum(n) FROM doubled")) == [(6,)]
    assert lake.read("nothing").columns == ["id", "fiscal_year"]
    with pytest.raises(FileNotFoundError):
        lake.read("never_written")


def test_fresh_lake_uses_shared_dir_and_rejects_nonexistent_seed(spark, tmp_path):
    assert Lake.fresh(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))
    with pytest.raises(FileNotFoundError):
        Lake.fresh(spark, seed=str(tmp_path / "mistyped"))


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=mock_spark_context, conf={}))
