"""Incremental bronze and silver jobs.

Both keep the highest version of each key, regardless of when it arrives. The same rule applies
within and across batches, so results are independent of arrival order, batch size and replays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from grantlake.arguments import resolve_utc_time
from grantlake.bronze.load import merge_lines
from grantlake.operators.merge import Replace
from grantlake.silver.entities import STANDARD_ENTITIES, get_entities, parse_all
from grantlake.silver.load import merge_records
from grantlake.sources.lake import Lake
from grantlake.streaming.runner import catch_up


def stream_bronze(lake: Lake, lines_df: DataFrame) -> None:
    """Merge a stream of landing lines into bronze, quarantining each invalid line once."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_lines(lake, batch_df, resolve_utc_time(), Replace.IF_GREATER)

    catch_up(lake, "bronze", lines_df, merge_batch)


def stream_silver(
    lake: Lake, bronze_df: DataFrame, entity_names: Sequence[str] = STANDARD_ENTITIES
) -> None:
    """Merge a stream of bronze rows, including older versions, into the given silver entities."""
    entities = get_entities(entity_names)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_records(
            lake,
            parse_all(batch_df, entities),
            entities,
            resolve_utc_time(),
            Replace.IF_GREATER,
        )

    catch_up(lake, "silver", bronze_df, merge_batch)
