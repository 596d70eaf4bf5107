"""Build a combined grant dimension and funding fact across funders.

External funders deliver a feed with the ``FEED_COLUMNS`` schema. Their grants use the same ID
registry and sequence as the home funder's, and their organizations use the same surrogate key,
so a university's funding can be aggregated across funders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from grantlake.arguments import resolve_utc_time
from grantlake.functions.keys import HAS_PROJECT_KEY, PROJECT_KEY, build_surrogate_key
from grantlake.gold.ids import GRANT_KEY, register_grants, with_grant_ids
from grantlake.gold.star import get_current_organizations, funding_key
from grantlake.operators.conform import conform_to_schema
from grantlake.operators.joins import union_all
from grantlake.operators.latest import get_latest_records
from grantlake.session import cached, write_work_table
from grantlake.sources.catalog import TABLES
from grantlake.sources.lake import Lake

_DESCRIPTION_COLUMNS = ["project_title", "project_start_date", "project_end_date"]
_ORG_COLUMNS = ["org_name", "org_city", "org_state"]

# Funder name for the lake's own awards in cross-funder tables.
HOME = "HOME"

FEED_COLUMNS = TABLES["funder_awards"].columns


def current_awards(feed: DataFrame, home_funder: str = HOME) -> DataFrame:
    """Return the latest record for each external grant, breaking ties by highest ``record_id``."""
    valid_awards = feed.filter(HAS_PROJECT_KEY).filter(col("funder") != home_funder)
    return get_latest_records(valid_awards, GRANT_KEY, ["source_date", "record_id"])


def combine_funders(
    lake: Lake,
    feed: DataFrame,
    home_funder: str = HOME,
    run_time: datetime | None = None,
) -> dict[str, DataFrame]:
    """Write ``dim_all_grants`` and ``fact_all_funding`` and return them by name.

    Grants are keyed by funder, project number and fiscal year, since funders may share a project
    number. The feed is deduplicated to the latest row per grant, and rows with an incomplete key
    are dropped. The lake's own grants keep their IDs and are labeled ``home_funder``.
    """
    run_time = resolve_utc_time(run_time)
    projects = lake.read("silver_projects").filter(HAS_PROJECT_KEY)
    current_orgs = get_current_organizations(lake.read("silver_project_orgs"))
    awards = write_work_table(
        current_awards(conform_to_schema(feed, FEED_COLUMNS), home_funder)
    )
    grant_keys = union_all([projects.select(*PROJECT_KEY), awards.select(*GRANT_KEY)])
    registry = register_grants(lake, grant_keys, run_time)

    home_grants = with_grant_ids(
        projects.join(current_orgs, PROJECT_KEY, "left"), registry
    )
    external_grants = with_grant_ids(awards, registry)
    org_key = when(col("org_name").isNotNull(), build_surrogate_key(*_ORG_COLUMNS))
    grants = union_all(
        [
            home_grants.withColumn("funder", lit(home_funder)),
            external_grants.withColumn("org_key", org_key),
        ]
    ).select(
        "grant_id",
        "id_number",
        *GRANT_KEY,
        *_DESCRIPTION_COLUMNS,
        "org_key",
        "award_amount",
    )
    with cached(grants):
        tables = {
            "dim_all_grants": grants.drop("org_key", "award_amount"),
            "fact_all_funding": grants.select(
                funding_key(),
                "grant_id",
                "funder",
                "fiscal_year",
                "org_key",
                "award_amount",
            ),
        }
        return {name: lake.publish(name, df, run_time) for name, df in tables.items()}
