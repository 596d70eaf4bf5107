"""Change history of the raw records, derived from the retained landing files."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    row_number,
    trunc,
)

from grantlake.bronze.load import to_bronze
from grantlake.functions.dates import to_utc_date
from grantlake.functions.keys import PROJECT_KEY
from grantlake.landing.lines import parse_keyed_records
from grantlake.operators.latest import get_latest_records
from grantlake.session import cached
from grantlake.sources.catalog import BRONZE_TABLE
from grantlake.sources.lake import Lake
from grantlake.sources.table import Table
from grantlake.sources.upsert import merge_into

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def replay_monthly_loads(lake: Lake, lines: DataFrame) -> Table:
    """Rebuild bronze with one snapshot per UTC month in which files landed, oldest first.

    Each load is timestamped with its latest ``landed_at``, so ``Table.read_before`` can
    time travel to the end of any month.
    """
    table = lake.table(BRONZE_TABLE)
    month = trunc(to_utc_date("landed_at"), "month")
    with cached(
        to_bronze(parse_keyed_records(lines), "landed_at").withColumn("month", month)
    ) as bronze_df:
        monthly_loads_df = bronze_df.groupBy("month").agg(
            expr("unix_micros(max(landed_at)) AS last_micros"),
            expr("collect_set(fiscal_year) AS years"),
        )
        for load in sorted(monthly_loads_df.collect()):
            batch_df = bronze_df.filter(col("month") == load.month).drop(
                "landed_at", "month"
            )
            merge_into(
                table,
                batch_df,
                _EPOCH + timedelta(microseconds=load.last_micros),
                load.years,
            )
    return table


def build_award_amount_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of award amounts per application, with the change per version.

    Lines are first deduplicated by application and extract date, which bounds each window
    partition to one row per calendar day.
    """
    application_key = [*PROJECT_KEY, "appl_id"]
    dated_df = parse_keyed_records(
        lines.filter("source_date IS NOT NULL"), "appl_id", "award_amount"
    )
    extracts_df = get_latest_records(
        dated_df.filter("appl_id IS NOT NULL").select(
            *application_key, "source_date", "line_text", "award_amount"
        ),
        [*application_key, "source_date"],
        ["line_text"],
    )
    date_window = Window.partitionBy(*application_key).orderBy("source_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts_df = extracts_df.select(
        *application_key,
        "source_date",
        "award_amount",
        lag("award_amount").over(date_window).alias("previous_amount"),
        row_number().over(date_window).alias("extract_no"),
        (count("*").over(unbounded_window) + 1).alias("end_no"),
    ).filter("extract_no = 1 OR NOT award_amount <=> previous_amount")
    next_start = coalesce(lead("extract_no").over(date_window), "end_no")
    return period_starts_df.select(
        *application_key,
        row_number().over(date_window).alias("version_no"),
        "award_amount",
        col("source_date").alias("valid_from"),
        lead("source_date").over(date_window).alias("valid_to"),
        (next_start - col("extract_no")).alias("extract_count"),
        expr("award_amount - previous_amount AS amount_change"),
    )
