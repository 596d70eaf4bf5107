"""Recover the order in which a sorted table was written."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from grantlake.session import write_work_table


def with_stored_order(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and add ``progress``, the fraction of rows stored before each row.

    Spark names a sorted table's files in order but does not read them in that order. Rows not read
    directly from Parquet have no stored order, so they are distributed uniformly by hash.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        rows = df.select(*columns, metadata.file_path, metadata.row_index)
    except AnalysisException:
        return df.select(
            *columns, (xxhash64(*columns) / 2.0**64 + 0.5).alias("progress")
        )

    rows = rows.toDF(*columns, "file", "place")
    # These unpartitioned windows run in a single task, but process only one row per file.
    preceding_rows = F.sum("count").over(Window.orderBy("file")) - col("count")
    total_rows = F.sum("count").over(Window.partitionBy())
    file_offsets = (
        rows.groupBy("file")
        .count()
        .withColumns({"before": preceding_rows, "total": total_rows})
    )
    progress = expr("(before + place) / total AS progress")
    return rows.join(write_work_table(file_offsets), "file").select(*columns, progress)
