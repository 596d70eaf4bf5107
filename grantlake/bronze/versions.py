"""Select the latest version of each bronze record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from grantlake.functions.json_text import Shape
from grantlake.functions.keys import PROJECT_KEY
from grantlake.operators.latest import get_latest_records
from grantlake.sources.records import with_parsed_record

VERSION_ORDER_COLUMNS = ["source_date", "data_object"]


def get_latest_versions(bronze_df: DataFrame) -> DataFrame:
    """Return the latest row and the version count for each key."""
    return get_latest_records(
        bronze_df, PROJECT_KEY, VERSION_ORDER_COLUMNS, version_count=count("*")
    )


def parse_latest_records(bronze_df: DataFrame, schema: dict[str, Shape]) -> DataFrame:
    """Apply ``get_latest_versions`` and replace the raw JSON with the parsed ``record``.

    Deduplication runs first, so only the latest versions are parsed.
    """
    latest_df = get_latest_versions(
        bronze_df.select(*PROJECT_KEY, *VERSION_ORDER_COLUMNS)
    )
    return with_parsed_record(latest_df, "data_object", schema).drop("data_object")


def parse_latest_projects(bronze_df: DataFrame, schema: dict[str, Shape]) -> DataFrame:
    """Apply ``parse_latest_records`` to rows with a non-null project number."""
    return parse_latest_records(bronze_df.filter("project_num IS NOT NULL"), schema)
