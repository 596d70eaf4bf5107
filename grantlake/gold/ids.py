"""Assign immutable grant IDs from a single gapless sequence."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_string,
    lit,
    lpad,
    raise_error,
    when,
)

from grantlake.arguments import resolve_utc_time
from grantlake.control.watermarks import GRANTS_PREFIX, write_watermark
from grantlake.functions.keys import HAS_PROJECT_KEY, PROJECT_KEY
from grantlake.operators.joins import null_safe_anti_join
from grantlake.operators.numbering import number_rows
from grantlake.sources.lake import Lake

REGISTRY_TABLE = "grant_ids"
GRANT_KEY = ["funder", *PROJECT_KEY]

# Numbers at or above this value are assigned manually and don't advance the sequence.
RESERVED_ID_START = 100_000_000_000

# Fixed timestamp that the built-in queries embed in IDs to keep their results reproducible.
DEFAULT_ISSUE_TIME = datetime(2024, 12, 29, 2, tzinfo=timezone.utc)


@dataclass(frozen=True)
class IdFormat:
    """Format for IDs like ``RID-GR-0000000000042-1.0-1735437600``, ending in the run's Unix time."""

    scheme: str = "RID"
    kind: str = "GR"
    digits: int = 13
    version: str = "1.0"

    def spell(self, number: Column, run_time: datetime) -> Column:
        """Format ``number`` as an ID. A number with too many digits fails the job, never truncates."""
        overflow_message = format_string(
            f"id number %d has more than {self.digits} digits", number
        )
        padded = when(
            number < 10**self.digits, lpad(number.cast("string"), self.digits, "0")
        )
        return concat(
            lit(f"{self.scheme}-{self.kind}-"),
            padded.otherwise(raise_error(overflow_message)),
            lit(f"-{self.version}-{int(resolve_utc_time(run_time).timestamp())}"),
        )

    def assign(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        start_after: int,
        run_time: datetime,
        name: str = "id",
        number_as: str | None = None,
        time_as: str | None = None,
    ) -> DataFrame:
        """Add the ID column ``name``, numbering rows from ``start_after + 1`` in ``order_by`` order.

        ``number_as`` and ``time_as`` name optional columns for the sequence number and Unix time.
        """
        number_col = number_as or name
        numbered_df = number_rows(df, order_by, number_col, start=start_after + 1)
        assigned_df = numbered_df.withColumn(
            name, self.spell(col(number_col), run_time)
        )
        epoch_seconds = lit(int(resolve_utc_time(run_time).timestamp())).cast("bigint")
        return (
            assigned_df.withColumn(time_as, epoch_seconds) if time_as else assigned_df
        )


GRANT_ID_FORMAT = IdFormat()


@dataclass(frozen=True)
class IdRange:
    """Exclusive bounds for new IDs: the highest sequential and lowest reserved numbers in use."""

    highest_used: int
    lowest_reserved: int | None


def get_available_id_range(registry: DataFrame) -> IdRange:
    """Return the range of available ID numbers, which starts at 1 for an empty registry."""
    bounds = registry.selectExpr(
        f"coalesce(max(id_number) FILTER (WHERE id_number < {RESERVED_ID_START}), 0)",
        f"min(id_number) FILTER (WHERE id_number >= {RESERVED_ID_START})",
    )
    return IdRange(*bounds.first())


def generate_grant_ids(
    grants: DataFrame,
    registry: DataFrame,
    run_time: datetime,
    id_format: IdFormat = GRANT_ID_FORMAT,
) -> DataFrame:
    """Return registry rows for unregistered grants, numbered consecutively in key order.

    ``grants`` must be unique on the project key, combined with ``funder`` if that column exists.
    """
    if "funder" not in grants.columns:
        grants = grants.withColumn("funder", lit(None).cast("string"))
    id_range = get_available_id_range(registry)
    new_grants = null_safe_anti_join(
        grants.filter(HAS_PROJECT_KEY).select(*GRANT_KEY), registry.select(*GRANT_KEY)
    )
    assigned_df = id_format.assign(
        new_grants,
        GRANT_KEY,
        id_range.highest_used,
        run_time,
        "grant_id",
        number_as="id_number",
    )
    grant_id = col("grant_id")
    if id_range.lowest_reserved is not None:
        exhausted_error = raise_error(
            f"the id sequence has reached reserved {id_range.lowest_reserved}"
        )
        grant_id = when(
            col("id_number") < id_range.lowest_reserved, grant_id
        ).otherwise(exhausted_error)
    return assigned_df.withColumn("grant_id", grant_id).select(*registry.columns)


def register_grants(
    lake: Lake, grants: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Append IDs for new grants to the registry and write the watermark for the run date.

    Returns the full registry with an ``is_new`` flag. The next number comes from the registry,
    not the watermark file, so a failure between the two writes can't cause duplicate IDs.
    """
    run_time = resolve_utc_time(run_time)
    table = lake.table(REGISTRY_TABLE)
    existing_ids = table.read()
    new_ids = table.append(generate_grant_ids(grants, existing_ids, run_time), run_time)
    registry = existing_ids.withColumn("is_new", lit(False)).unionByName(
        new_ids.withColumn("is_new", lit(True))
    )
    write_watermark(
        lake,
        GRANTS_PREFIX,
        run_time.date(),
        get_available_id_range(registry).highest_used,
    )
    return registry


def with_grant_ids(grants: DataFrame, registry: DataFrame) -> DataFrame:
    """Join ``id_number`` and ``grant_id`` from the registry onto home or external grants.

    If a grant was registered more than once, its lowest ID number is used.
    """
    if "funder" in grants.columns:
        join_keys = GRANT_KEY
    else:
        join_keys = PROJECT_KEY
        registry = registry.filter("funder IS NULL")
    lowest_ids = registry.groupBy(*join_keys).agg(
        expr("min(struct(id_number, grant_id)) AS id")
    )
    return grants.join(lowest_ids.select(*join_keys, "id.*"), join_keys)
