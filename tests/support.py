"""Helpers for building small tables and comparing results. All test records are synthetic."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grantlake.sources.catalog import TABLES
from grantlake.sources.table import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(day_of_month: int | None) -> date | None:
    """Return the given day in November 2024, or None if the input is None."""
    return None if day_of_month is None else date(2024, 11, day_of_month)


def utc_datetime(day_of_month: int, hour: int = 2, month: int = 11) -> datetime:
    return datetime(2024, month, day_of_month, hour, tzinfo=timezone.utc)


def record(project_num="P1", fiscal_year=2024, **fields) -> str:
    return json.dumps(
        {"project_num": project_num, "fiscal_year": fiscal_year, **fields}
    )


def make_bronze_row(
    project_num, source_day: int | None, text: str | None = None, year=2024, **fields
) -> dict:
    return {
        "project_num": project_num,
        "fiscal_year": year,
        "data_object": record(project_num, year, **fields) if text is None else text,
        "source_date": day(source_day),
        "ingestion_datetime": utc_datetime(1),
    }


def make_silver_row(
    project_num, source_day: int | None = 1, year: int | None = 2024, **columns
) -> dict:
    return {
        "project_num": project_num,
        "fiscal_year": year,
        "ingestion_datetime": utc_datetime(1),
        "source_date": day(source_day),
        **columns,
    }


def make_api_page_row(
    offset: int, body, run=1, year=2024, attempt=1, status=200, at=None
) -> dict:
    """Build an API request log row. A list ``body`` is wrapped as the results of a JSON page."""
    if isinstance(body, list):
        body = f'{{"meta":{{"total":{len(body)}}},"results":[{",".join(body)}]}}'
    return {
        "run_id": run,
        "fiscal_year": year,
        "page_offset": offset,
        "page_limit": 500,
        "attempt_no": attempt,
        "fetched_at": at or utc_datetime(3),
        "http_status": status,
        "response_body": body,
    }


def make_extract_filename(
    source_day: int | None, year: int = 2024, batch: int = 0
) -> str:
    date_part = "" if source_day is None else f"{day(source_day)}_"
    return f"projects_FY{year}_{date_part}batch{batch:04d}_020000.jsonl"


def make_landing_lines(
    name: str, lines: Iterable[str], at=None, record_count=None
) -> list[dict]:
    file_metadata = {
        "file_path": f"landing/{name}",
        "landed_at": at or utc_datetime(9),
        "record_count": record_count,
    }
    return [
        {**file_metadata, "line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    ]


def write_lines(directory: str | Path, name: str, lines: Iterable[str]) -> None:
    path = Path(directory) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    types = {
        column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].columns.items()
    }
    return pa.Table.from_pylist(list(rows), pa.schema(types))


def make_table_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of a catalog table. Columns omitted from a row are null."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return _sort_rows((df.selectExpr(*columns) if columns else df).collect())


def run_sql(data_dir: str | Path, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection.execute(sql)


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def failing_writes(table_name: str) -> Iterator[None]:
    """Make every write to the given table fail, simulating a job interrupted at that write."""
    original_write = Table.write

    def write_or_fail(table: Table, *args, **kwargs):
        if table.path.endswith(f"/{table_name}"):
            raise OSError(f"stopped at {table_name}")
        return original_write(table, *args, **kwargs)

    with mock.patch.object(Table, "write", write_or_fail):
        yield


def lose_power(*_) -> None:
    """Raise OSError to simulate a job crashing at the patched step."""
    raise OSError("stopped")


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 2000}):
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, tuple):
        return tuple(map(_normalize_value, value))
    return list(map(_normalize_value, value)) if isinstance(value, list) else value


def _nulls_first_key(value):
    if isinstance(value, (tuple, list)):
        return (1, [_nulls_first_key(part) for part in value])
    return (0, 0) if value is None else (1, value)


def _sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(_normalize_value, rows), key=_nulls_first_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
