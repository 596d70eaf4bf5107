"""Ingestion job that writes API responses to JSON Lines files, one unmodified record per line.

Each run writes one delivery::

    <zone>/delivery=<time>-<id>/fiscal_year=2024/source_date=2024-11-03/part-*.txt
    <zone>/delivery=<time>-<id>/_manifest/pages/

The manifest lists the responses that the run processed. It is written last, so it also serves as
the delivery's completion marker. Earlier deliveries are immutable.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from grantlake.arguments import FiscalYears, parse_years, resolve_utc_time
from grantlake.functions.dates import to_utc_date
from grantlake.functions.verbatim import extract_raw_json_elements
from grantlake.landing.pages import EXTRACT_KEY, PAGE_KEY
from grantlake.landing.zone import (
    PAGE_MANIFEST_PATH,
    list_completed_deliveries,
    read_lines,
)
from grantlake.operators.latest import get_latest_records
from grantlake.operators.numbering import number_rows_per_group
from grantlake.session import create_literal_df, write_work_table
from grantlake.sources.catalog import TABLES
from grantlake.sources.files import make_dirs
from grantlake.sources.records import select_record_schema, with_parsed_record

LINES_PER_FILE = 500

_ATTEMPT_KEY = [*PAGE_KEY, "attempt_no"]


@dataclass(frozen=True)
class IngestionResult:
    """Output of an ingestion run: the delivery path, if any, and the pages split into lines."""

    path: str | None
    pages: DataFrame

    def files(self) -> DataFrame:
        """Read the delivery back from the landing zone and return the record count per file."""
        spark = self.pages.sparkSession
        if self.path is None:
            return create_literal_df(spark, [], TABLES["landed_files"].columns)
        return (
            read_lines(spark, self.path)
            .groupBy("file_path", "fiscal_year", "source_date")
            .agg(count("*").alias("record_count"))
        )

    def records(self) -> DataFrame:
        """Return the landed records. ``batch_num`` numbers the delivery's pages per run and year."""
        batches = number_rows_per_group(
            self.pages.select(*PAGE_KEY), EXTRACT_KEY, "page_offset", "batch"
        )
        lines = self.pages.join(write_work_table(batches), PAGE_KEY).selectExpr(
            *EXTRACT_KEY,
            "batch",
            "source_date",
            "posexplode(lines) AS (place, line_text)",
        )
        return with_parsed_record(
            lines, "line_text", select_record_schema("appl_id")
        ).selectExpr(
            *EXTRACT_KEY,
            "int(batch) AS batch_num",
            "place + 1 AS line_no",
            "source_date",
            "record.appl_id",
            "line_text",
        )


def land_pages(
    api_pages: DataFrame,
    landing_dir: str,
    years: FiscalYears | None = None,
    run_time: datetime | None = None,
    keep_pages: bool = False,
) -> IngestionResult:
    """Incrementally ingest new pages into ``landing_dir`` for the given years (default: all).

    A page is ingested if its latest attempt has status 200 and a non-empty ``results`` list.
    Other pages are skipped without blocking the rest. If there are no new responses, no body is
    read and nothing is written. ``keep_pages`` materializes the split pages, which is only
    worthwhile if ``IngestionResult.records`` will be read.
    """
    spark = api_pages.sparkSession
    if years is not None:
        api_pages = api_pages.filter(col("fiscal_year").isin(parse_years(years)))
    make_dirs(spark, landing_dir)
    manifest_paths = [
        f"{landing_dir}/{name}/{PAGE_MANIFEST_PATH}"
        for name in list_completed_deliveries(spark, landing_dir)
    ]
    response_keys = write_work_table(_find_new_response_keys(api_pages, manifest_paths))
    min_run_id = response_keys.agg(F.min("run_id")).first()[0]
    if min_run_id is None:
        return IngestionResult(None, _split_pages_into_lines(api_pages.limit(0)))

    # Predicate pushdown lets the scan skip the log's older files.
    recent_pages = api_pages.filter(col("run_id") >= min_run_id)
    pages = _split_pages_into_lines(
        recent_pages.join(response_keys, _ATTEMPT_KEY, "left_semi")
    )
    if keep_pages:
        pages = write_work_table(pages)
    path = f"{landing_dir}/delivery={resolve_utc_time(run_time):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    (
        pages.select("fiscal_year", "source_date", explode("lines"))
        .write.partitionBy("fiscal_year", "source_date")
        .option("maxRecordsPerFile", LINES_PER_FILE)
        .text(path)
    )
    response_keys.write.parquet(f"{path}/{PAGE_MANIFEST_PATH}")
    return IngestionResult(path, pages)


def _find_new_response_keys(
    api_pages: DataFrame, manifest_paths: list[str]
) -> DataFrame:
    """Return the key of each page's latest attempt if it succeeded and is not in any manifest."""
    attempts = api_pages.select(*_ATTEMPT_KEY, "http_status")
    latest_attempts = get_latest_records(attempts, PAGE_KEY, ["attempt_no"])
    response_keys = latest_attempts.filter("http_status = 200").drop("http_status")
    if not manifest_paths:
        return response_keys
    processed_keys = api_pages.sparkSession.read.schema(response_keys.schema).parquet(
        *manifest_paths
    )
    return response_keys.join(processed_keys, _ATTEMPT_KEY, "left_anti")


def _split_pages_into_lines(responses: DataFrame) -> DataFrame:
    """Deduplicate responses, extract their records into a ``lines`` array and drop empty pages."""
    bodies = responses.select(*_ATTEMPT_KEY, "fetched_at", "response_body")
    return (
        bodies.dropDuplicates(_ATTEMPT_KEY)
        .select(
            *PAGE_KEY,
            to_utc_date("fetched_at").alias("source_date"),
            extract_raw_json_elements("response_body", "results").alias("lines"),
        )
        .filter("size(lines) > 0")
    )
