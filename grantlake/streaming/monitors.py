"""Small aggregate tables that are updated as data arrives.

Each monitor maintains a detail table and uses it to recompute the aggregates affected by a batch.
Aggregates are never incremented, so a failure between the two writes can't cause double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from grantlake.arguments import resolve_utc_time
from grantlake.bronze.versions import get_latest_versions
from grantlake.functions.dates import to_utc_date
from grantlake.functions.keys import PROJECT_KEY
from grantlake.operators.merge import Replace
from grantlake.session import cached
from grantlake.sources.catalog import BRONZE_TABLE, TABLES, TableSpec
from grantlake.sources.lake import Lake
from grantlake.sources.records import select_record_schema, with_parsed_record
from grantlake.sources.upsert import merge_into
from grantlake.streaming.runner import catch_up

LATE_AFTER_DAYS = 7

_DAILY_GROUP_COLUMNS = {
    "landed_month": "int",
    "landed_day": "date",
    "fiscal_year": "int",
}
_LINE_COUNT_COLUMNS = dict.fromkeys(
    ["line_count", "bad_lines", "undated_lines", "late_lines"], "bigint"
)

ARRIVED_FILES = TableSpec(
    {**_DAILY_GROUP_COLUMNS, "file_path": "string", **_LINE_COUNT_COLUMNS},
    partition_by="landed_month",
)
DAILY_ARRIVALS = TableSpec(
    {**_DAILY_GROUP_COLUMNS, "file_count": "bigint", **_LINE_COUNT_COLUMNS},
    partition_by="landed_month",
)

# Keep the raw JSON as a tiebreaker between versions with the same source date.
CURRENT_AWARDS = TableSpec(
    {**TABLES[BRONZE_TABLE].columns, "ic_code": "string", "award_amount": "bigint"},
    tuple(PROJECT_KEY),
    "fiscal_year",
)
INSTITUTE_TOTALS = TableSpec(
    {
        "fiscal_year": "int",
        "ic_code": "string",
        "project_count": "bigint",
        "total_awards": "bigint",
    },
    partition_by="fiscal_year",
)


def monitor_arrivals(lake: Lake, lines_df: DataFrame) -> DataFrame:
    """Count streamed landing lines by day and fiscal year, and return the current counts.

    Counts are tracked per file, so a file that spans several batches is counted once.
    """
    file_table = lake.table("arrived_files", ARRIVED_FILES)
    daily_table = lake.table("daily_arrivals", DAILY_ARRIVALS)
    sum_exprs = [F.sum(name).alias(name) for name in _LINE_COUNT_COLUMNS]

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        run_time = resolve_utc_time()
        label = f"batch {batch_id}"
        with cached(_count_lines_per_file(batch_df)) as batch_counts_df:
            months = file_table.partitions_of(batch_counts_df)
            # Adding counts isn't idempotent, so commit the batch ID with them to detect replays.
            if file_table.current.label != label:
                grouped_by_file = (
                    file_table.read(months)
                    .unionByName(batch_counts_df)
                    .groupBy(*_DAILY_GROUP_COLUMNS, "file_path")
                )
                file_table.write(
                    grouped_by_file.agg(*sum_exprs), run_time, months, label=label
                )
        daily_counts_df = (
            file_table.read(months)
            .groupBy(*_DAILY_GROUP_COLUMNS)
            .agg(expr("count(*) AS file_count"), *sum_exprs)
        )
        daily_table.write(daily_counts_df, run_time, months)

    catch_up(lake, "arrivals", lines_df, update_counts)
    return daily_table.read().drop("landed_month")


def monitor_institute_funding(lake: Lake, bronze_df: DataFrame) -> DataFrame:
    """Aggregate streamed bronze rows by fiscal year and institute, and return the current totals.

    Only a project's latest version is counted, so a revision retracts the previous amount even if
    its institute is different or missing.
    """
    awards_table = lake.table("current_awards", CURRENT_AWARDS)
    totals_table = lake.table("institute_totals", INSTITUTE_TOTALS)

    def update_totals(batch_df: DataFrame, _batch_id: int) -> None:
        run_time = resolve_utc_time()
        valid_df = batch_df.filter("project_num IS NOT NULL")
        with cached(
            _with_award_columns(get_latest_versions(valid_df))
        ) as latest_awards_df:
            years = awards_table.partitions_of(latest_awards_df)
            merge_into(
                awards_table, latest_awards_df, run_time, years, Replace.IF_GREATER
            )
        totals_df = (
            awards_table.read(years)
            .filter("ic_code IS NOT NULL")
            .groupBy("fiscal_year", "ic_code")
            .agg(
                expr("count(*) AS project_count"),
                expr("sum(nvl(award_amount, 0)) AS total_awards"),
            )
        )
        totals_table.write(totals_df, run_time, years)

    catch_up(lake, "institute_funding", bronze_df, update_totals)
    return totals_table.read()


def _count_lines_per_file(lines_df: DataFrame) -> DataFrame:
    loadable_df = lines_df.filter("fiscal_year IS NOT NULL")
    return (
        with_parsed_record(
            loadable_df, "line_text", select_record_schema("project_num")
        )
        .withColumn("landed_day", to_utc_date("landed_at"))
        .withColumn("landed_month", expr("year(landed_day) * 100 + month(landed_day)"))
        .groupBy(*_DAILY_GROUP_COLUMNS, "file_path")
        .agg(
            expr("count(*) AS line_count"),
            expr("count_if(record.project_num IS NULL) AS bad_lines"),
            expr("count_if(source_date IS NULL) AS undated_lines"),
            expr(
                f"count_if(source_date + {LATE_AFTER_DAYS} < landed_day) AS late_lines"
            ),
        )
    )


def _with_award_columns(bronze_df: DataFrame) -> DataFrame:
    schema = {"agency_ic_admin": {"code": "string"}, "award_amount": "bigint"}
    return with_parsed_record(bronze_df, "data_object", schema).selectExpr(
        *PROJECT_KEY,
        "data_object",
        "source_date",
        "record.agency_ic_admin.code AS ic_code",
        "record.award_amount",
    )
