"""Incremental jobs that stream a directory of input tables into an empty lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from grantlake.landing.zone import with_filename_metadata
from grantlake.operators.joins import union_with_label
from grantlake.silver.entities import STANDARD_ENTITIES
from grantlake.sources.catalog import BRONZE_TABLE
from grantlake.sources.inputs import stream_table
from grantlake.sources.lake import Lake
from grantlake.streaming.loads import stream_bronze, stream_silver
from grantlake.streaming.monitors import monitor_arrivals, monitor_institute_funding


def stream_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing lines into bronze and return the table."""
    lake = Lake.fresh(spark)
    stream_bronze(
        lake, with_filename_metadata(stream_table(spark, data_dir, "landing_lines"))
    )
    return lake.read(BRONZE_TABLE).drop("ingestion_datetime")


def stream_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into the eleven silver tables and count their rows per extract date."""
    lake = Lake.fresh(spark)
    stream_silver(lake, stream_table(spark, data_dir, BRONZE_TABLE))
    dates_by_table = {
        name: lake.read(f"silver_{name}").select("source_date")
        for name in STANDARD_ENTITIES
    }
    return (
        union_with_label(dates_by_table)
        .groupBy("table_name", "source_date")
        .agg(expr("count(*) AS row_count"))
    )


def stream_landing_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count daily files, lines, invalid lines and late extracts per fiscal year."""
    lines_df = with_filename_metadata(stream_table(spark, data_dir, "landing_lines"))
    return monitor_arrivals(Lake.fresh(spark), lines_df)


def stream_institute_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funding by year and institute, updating it as revised and late records arrive."""
    return monitor_institute_funding(
        Lake.fresh(spark), stream_table(spark, data_dir, BRONZE_TABLE)
    )
