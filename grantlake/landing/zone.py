"""Batch and streaming readers that load landing zone files as lines of text.

The landing zone contains the ingestion job's deliveries and any extracts written by external
tools, with names like ``projects_FY2024_2024-11-03_batch0000_020413.jsonl``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    when,
)

from grantlake.functions.paths import (
    name_date,
    name_year,
    extract_partition_date,
    extract_partition_year,
)
from grantlake.session import write_work_table
from grantlake.sources import files
from grantlake.sources.inputs import read_table
from grantlake.sources.lake import Lake, is_lake

# The leading underscore makes Spark skip this directory when reading the landing zone.
PAGE_MANIFEST_PATH = "_manifest/pages"


def list_completed_deliveries(spark: SparkSession, landing_dir: str) -> list[str]:
    """Return the directory names of deliveries whose manifest has a ``_SUCCESS`` marker."""
    success_markers = files.glob(
        spark, landing_dir, f"delivery=*/{PAGE_MANIFEST_PATH}/_SUCCESS"
    )
    return [marker.partition("/")[0] for marker in success_markers]


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the lines of all files under ``landing_dir``, excluding incomplete deliveries.

    ``fiscal_year`` and ``source_date`` are derived from the file path, so filtering on them
    prunes whole files. Use ``with_line_numbers`` to add line numbers. Raises an error if the
    directory does not exist.
    """
    lines = _with_file_metadata(spark.read.text(landing_dir, recursiveFileLookup=True))
    incomplete_deliveries = {*files.glob(spark, landing_dir, "delivery=*")} - {
        *list_completed_deliveries(spark, landing_dir)
    }
    return lines.filter(
        ~regexp_extract("file_path", "/(delivery=[^/]+)/", 1).isin(
            incomplete_deliveries
        )
    )


def read_new_lines(
    spark: SparkSession, landing_dir: str, years: list[int], processed_files: DataFrame
) -> DataFrame:
    """Read the given years' files whose ``file_path`` is not in ``processed_files``.

    This is the incremental version of ``read_lines``. No other file is opened, and the contents
    of already processed delivery partitions are not listed.
    """
    if not files.exists(spark, landing_dir):
        raise FileNotFoundError(f"no landing zone at {landing_dir}")
    year_partition = regexp_extract(
        "file_path", r"/(delivery=[^/]+/fiscal_year=\d+)/", 1
    )
    processed_partitions = {
        row[0] for row in processed_files.select(year_partition).distinct().collect()
    }
    completed_deliveries = list_completed_deliveries(spark, landing_dir)
    new_partitions = {
        f"{name}/fiscal_year={year}" for name in completed_deliveries for year in years
    } - processed_partitions
    paths = [
        f"{landing_dir}/{subdir}"
        for subdir in files.glob(spark, landing_dir, "delivery=*/*")
        if subdir in new_partitions
    ]

    external_names = [
        name
        for name in files.list_names(spark, landing_dir)
        if not name.startswith(("delivery=", "_", "."))
    ]
    if external_names:
        # Safe to collect: Spark keeps a scan's file list on the driver anyway. No content is read.
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        extracts = reader.load(
            [files.literal_path(f"{landing_dir}/{name}") for name in external_names]
        )
        extracts = extracts.select("path", "_metadata.file_path")
        new_extracts = extracts.filter(name_year("file_path").isin(years)).join(
            processed_files, "file_path", "anti"
        )
        paths += [row.path for row in new_extracts.collect()]
    return _with_file_metadata(
        spark.read.text(list(map(files.literal_path, paths)), recursiveFileLookup=True)
    )


def stream_lines(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of files under ``landing_dir``, with the same schema as ``read_lines``.

    Files are picked up as soon as they appear, even if their delivery never completes. The next
    run lands those records again, which is safe because the merge is idempotent.
    """
    reader = spark.readStream.schema("value string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(
        reader.options(**files.NO_FILE_AGE_LIMIT).text(
            landing_dir, recursiveFileLookup=True
        )
    )


def read_line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing zone if ``data_dir`` is a lake, or its ``landing_lines`` table otherwise."""
    if is_lake(spark, data_dir):
        return read_lines(spark, Lake(spark, data_dir).landing)
    return with_filename_metadata(read_table(spark, data_dir, "landing_lines"))


def with_filename_metadata(landing_lines: DataFrame) -> DataFrame:
    """Add ``fiscal_year`` and ``source_date`` columns parsed from each line's file name."""
    return landing_lines.withColumns(
        {"fiscal_year": name_year("file_path"), "source_date": name_date("file_path")}
    )


def with_line_numbers(lines: DataFrame, condition: str = "true") -> DataFrame:
    """Return the lines matching ``condition``, each with its ``line_no`` in the source file.

    ``lines`` must contain whole files in read order. Large files are split into blocks across
    tasks, so lines are counted per block and only matching lines are joined to the block offsets.
    Row positions are materialized first because a second scan might be split differently.
    """
    if "line_no" in lines.columns:
        return lines.filter(condition)
    block_key = ["file_path", "block_start"]
    indexed_lines = lines.withColumn("place", monotonically_increasing_id())
    matching_line = when(expr(condition), struct(*lines.columns)).alias("line")
    indexed_lines = write_work_table(
        indexed_lines.select(*block_key, "place", matching_line)
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("block_start")
    block_offsets = indexed_lines.groupBy(*block_key).agg(
        (F.sum(count("*")).over(cumulative_window) - F.max("place")).alias("shift")
    )
    joined = indexed_lines.filter("line IS NOT NULL").join(block_offsets, block_key)
    return joined.selectExpr("line.*", "place + shift AS line_no")


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    path_col = "_metadata.file_path"
    return text_df.select(
        col(path_col).alias("file_path"),
        expr("_metadata.file_block_start AS block_start"),
        expr("value AS line_text"),
        expr("_metadata.file_modification_time AS landed_at"),
        expr("int(NULL) AS record_count"),
        coalesce(name_year(path_col), extract_partition_year(path_col)).alias(
            "fiscal_year"
        ),
        coalesce(name_date(path_col), extract_partition_date(path_col)).alias(
            "source_date"
        ),
    )
