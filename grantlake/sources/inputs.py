"""Read inputs for the built-in queries from a lake or a directory of ``<name>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlake.sources import files
from grantlake.sources.catalog import TABLES, table_path
from grantlake.sources.lake import Lake, is_lake


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``TABLES``, raising an error if it doesn't exist."""
    if not is_lake(spark, data_dir):
        return spark.read.schema(TABLES[name].schema).parquet(
            table_path(data_dir, name)
        )
    return Lake(spark, data_dir).read(name)


def read_silver(spark: SparkSession, data_dir: str, *entities: str) -> list[DataFrame]:
    """Read the silver tables for the given entities."""
    return [read_table(spark, data_dir, f"silver_{entity}") for entity in entities]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<name>.parquet`` as a stream of existing and newly arriving files."""
    if not files.exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(table_path(data_dir, name))
    reader = spark.readStream.schema(TABLES[name].schema).options(
        **files.NO_FILE_AGE_LIMIT
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
