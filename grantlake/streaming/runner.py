"""Run a streaming query until all available input has been processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from grantlake.sources.lake import Lake


def catch_up(
    lake: Lake,
    name: str,
    source_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Pass all unprocessed input of the stream ``name`` to ``process_batch``, then stop.

    The checkpoint is stored in the lake. After a failure, Spark replays the uncommitted
    micro-batch with the same batch ID, so ``process_batch`` must be idempotent.

    The jobs keep their state in tables, not in Spark's state store. No watermark is needed to
    bound the state, so late rows are never dropped.
    """
    query = (
        source_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", lake.path("bookmarks", name))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
