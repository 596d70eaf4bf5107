"""Read and write control files as rows of lake-relative ``file_path`` and ``file_text``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from grantlake.operators.latest import get_latest_records
from grantlake.sources import files
from grantlake.sources.lake import Lake


def get_latest_files(control_files_df: DataFrame) -> DataFrame:
    """Deduplicate the write log, keeping the latest content for each path."""
    return get_latest_records(control_files_df, ["file_path"], ["written_at"]).drop(
        "written_at"
    )


def read_files(lake: Lake, directory: str) -> DataFrame:
    """Recursively read all files under a lake directory, one row per file."""
    relative_path_start = len(files.to_spark_uri(lake.spark, lake.path(directory))) + 1
    reader = lake.spark.read.option("recursiveFileLookup", "true")
    return reader.text(lake.path(directory), wholetext=True).select(
        concat(
            lit(directory), expr(f"substr(_metadata.file_path, {relative_path_start})")
        ).alias("file_path"),
        col("value").alias("file_text"),
    )


def write_files(lake: Lake, contents: Iterable[tuple[str, str]]) -> None:
    """Write each ``(path, text)`` pair to the lake, overwriting any existing file."""
    for file_path, file_text in contents:
        if ".." in file_path.split("/"):
            raise ValueError(
                f"a control file can't lie outside its folder: {file_path}"
            )
        files.write_text(lake.spark, lake.path(file_path), file_text)
