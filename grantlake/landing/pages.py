"""Reports on the API request log.

The log has one row per page request attempt and may contain duplicates. The latest attempt
determines a page's response. Bodies can be megabytes long, so they are parsed before the shuffle
and only a few numeric values per attempt are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size, when

from grantlake.functions.json_text import Shape, with_parsed_json
from grantlake.operators.latest import get_latest_records

EXTRACT_KEY = ["run_id", "fiscal_year"]
PAGE_KEY = [*EXTRACT_KEY, "page_offset"]

# API pagination limits: maximum page size and maximum start offset.
PAGE_SIZE = 500
MAX_OFFSET = 14_999

_TOTAL_SCHEMA = {"meta": {"total": "bigint"}}
_APPLICATIONS_SCHEMA = {"results": [{"appl_id": "bigint"}]}


def plan_pages(
    api_pages: DataFrame, page_size: int = PAGE_SIZE, max_offset: int = MAX_OFFSET
) -> DataFrame:
    """Plan the page requests for each result set and count records beyond the pagination limit.

    The plan uses the total reported by the earliest parseable page.
    """
    max_records = (max_offset // page_size + 1) * page_size
    totals = (
        _with_parsed_body(api_pages.filter("http_status = 200"), _TOTAL_SCHEMA)
        .filter("body.meta.total IS NOT NULL")
        .groupBy(*EXTRACT_KEY)
        .agg(
            expr("min_by(body.meta.total, (page_offset, -bigint(attempt_no))) AS total")
        )
        .filter("total > 0")
    )
    offsets_sql = f"sequence(0, int(least(total - 1, {max_offset})), {page_size})"
    return totals.selectExpr(
        "*", f"posexplode({offsets_sql}) AS (batch_num, page_offset)"
    ).selectExpr(
        *EXTRACT_KEY,
        "batch_num",
        "page_offset",
        f"int(least(total - page_offset, {page_size})) AS expected_records",
        "total",
        f"total > {max_records} AS truncated",
        f"greatest(total - {max_records}, 0) AS missing_records",
    )


def summarize_runs(api_pages: DataFrame) -> DataFrame:
    """Return each run's status and its file, record and retry counts.

    A single failed page fails its fiscal year and excludes that year from the file and record
    counts. A run with failed years is a ``partial_success`` if the remaining years produced at
    least one file, and ``failed`` otherwise.
    """
    page_stats = (
        _with_parsed_body(api_pages, _APPLICATIONS_SCHEMA)
        .selectExpr(
            *PAGE_KEY,
            "attempt_no",
            "IF(body IS NULL, NULL, coalesce(array_size(body.results), 0)) AS records",
        )
        .groupBy(*PAGE_KEY)
        .agg(
            expr("max_by(records, attempt_no) AS records"),
            expr("count(DISTINCT attempt_no) - 1 AS retries"),
        )
    )
    year_stats = page_stats.groupBy(*EXTRACT_KEY).agg(
        expr("bool_or(records IS NULL) AS failed"),
        expr("count_if(records > 0) AS files"),
        expr("sum(records) AS records"),
        expr("sum(retries) AS retries"),
    )
    run_stats = year_stats.groupBy("run_id").agg(
        expr("sort_array(collect_list(fiscal_year)) AS fiscal_years"),
        expr("sort_array(collect_list(IF(failed, fiscal_year, NULL))) AS failed_years"),
        expr("sum(IF(failed, 0, files)) AS file_count"),
        expr("sum(IF(failed, 0, records)) AS total_records"),
        expr("sum(retries) AS retry_count"),
    )
    status = (
        when(size("failed_years") == 0, "success")
        .when(col("file_count") > 0, "partial_success")
        .otherwise("failed")
    )
    return run_stats.select("run_id", status.alias("status"), *run_stats.columns[1:])


def check_completeness(api_pages: DataFrame) -> DataFrame:
    """Reconcile the applications received with the last reported total, per run and year.

    Result sets can change during pagination, so an extract can have duplicate or missing
    records even if every request succeeded.
    """
    attempts = _with_parsed_body(
        api_pages, _TOTAL_SCHEMA | _APPLICATIONS_SCHEMA
    ).selectExpr(
        *PAGE_KEY,
        "attempt_no",
        "body IS NULL AS failed",
        "body.meta.total",
        "body.results.appl_id AS appl_ids",
    )
    return (
        get_latest_records(attempts, PAGE_KEY, ["attempt_no"])
        .selectExpr("*", "posexplode_outer(appl_ids) AS (place, appl_id)")
        .withColumn("opens_page", expr("coalesce(place, 0) = 0"))
        .groupBy(*EXTRACT_KEY)
        .agg(
            expr("count_if(opens_page) AS page_count"),
            expr("count_if(failed) AS failed_pages"),
            expr(
                "max_by(total, IF(total IS NULL, NULL, page_offset)) AS announced_total"
            ),
            expr("count(place) AS received_records"),
            expr("count(DISTINCT appl_id) AS distinct_applications"),
        )
        .withColumn(
            "missing_records",
            expr("announced_total - least(announced_total, distinct_applications)"),
        )
        .withColumn("complete", expr("failed_pages = 0 AND missing_records <=> 0"))
    )


def _with_parsed_body(api_pages: DataFrame, schema: dict[str, Shape]) -> DataFrame:
    """Add ``body``, which is null unless the status is 200 and the response is a JSON object."""
    responses = api_pages.selectExpr(
        "*", "IF(http_status = 200, response_body, NULL) AS answer"
    )
    return with_parsed_json(responses, "answer", schema, "body")
