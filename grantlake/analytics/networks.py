"""Graph reports: organization entity resolution and investigator collaboration networks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count_distinct, expr

from grantlake.functions.keys import HAS_PROJECT_KEY, PROJECT_KEY
from grantlake.operators.graph import connected_components, page_rank
from grantlake.operators.joins import splittable_join
from grantlake.operators.reach import find_member_cooccurrences

REGISTRY_IDENTIFIERS = ["org_duns", "org_uei", "org_ipf_code"]


def resolve_institutions(project_orgs: DataFrame) -> DataFrame:
    """Map each ``org_key`` to an institution using connected components over shared identifiers.

    The smallest key in a component identifies it. Null and empty identifiers are ignored.
    """
    links = project_orgs.withColumnRenamed("org_key", "member")
    identifiers = links.unpivot(
        "member", REGISTRY_IDENTIFIERS, "registry", "identifier"
    )
    components = connected_components(
        identifiers.filter("identifier != ''").distinct(), ["registry", "identifier"]
    )
    totals = (
        _with_component(links.select("member", *PROJECT_KEY), components)
        .groupBy("component")
        .agg(
            count_distinct("member").alias("key_count"),
            count_distinct(*PROJECT_KEY).alias("project_count"),
        )
    )
    org_keys = _with_component(links.select("member").distinct(), components)
    return splittable_join(org_keys, totals, ["component"]).selectExpr(
        "member AS org_key",
        "component AS institution_key",
        "key_count",
        "project_count",
    )


def build_collaboration_networks(investigators: DataFrame) -> DataFrame:
    """Return each investigator's connected component, its size and direct collaborator count."""
    members = _get_project_members(investigators)
    nodes = (
        find_member_cooccurrences(members, PROJECT_KEY)
        .counts()
        .withColumnRenamed("owner", "member")
    )
    components = connected_components(members, PROJECT_KEY)
    sizes = components.groupBy("component").agg(expr("count(*) + 1 AS size"))
    joined = splittable_join(
        _with_component(nodes, components), sizes, ["component"], "left"
    )
    return joined.selectExpr(
        "member AS profile_id",
        "component AS network_id",
        "nvl(size, 1) AS network_size",
        "reached - 1 AS collaborator_count",
    )


def influence(investigators: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for every investigator with at least one collaborator."""
    scores = page_rank(_get_project_members(investigators), PROJECT_KEY, iterations)
    return scores.toDF("profile_id", "collaborator_count", "influence")


def _get_project_members(investigators: DataFrame) -> DataFrame:
    return investigators.filter(HAS_PROJECT_KEY).selectExpr(
        "profile_id AS member", *PROJECT_KEY
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "member", "left")
    return joined.withColumn("component", coalesce("component", "member"))
