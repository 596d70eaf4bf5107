"""Connected components and PageRank on a graph where members of the same group are neighbours.

Both take distinct rows of ``member`` and group columns, and neither materializes the cliques of
large groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from grantlake.operators.joins import splittable_join, union_all
from grantlake.operators.reach import (
    LARGE_GROUP_SIZE,
    LargeGroupIndex,
    find_member_cooccurrences,
)
from grantlake.session import checkpoint_to_shared_dir

# A member whose degree exceeds this threshold has its edges spread over multiple tasks.
HUB_DEGREE = 1_000_000

_STEPS_PER_CHECKPOINT = 5


def connected_components(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Map each ``member`` to the smallest member of its ``component``, omitting self-mappings.

    Each group starts as a star around its smallest member. Large-star and small-star steps
    (Kiveris et al., Connected Components in MapReduce and Beyond, 2014) then alternate until
    every component is a single star. Each iteration shortens all paths by a constant factor.
    """
    centres = members.groupBy(*group_cols).agg(expr("min(member) AS low"))
    star_edges = splittable_join(members, centres, group_cols).selectExpr(
        "member AS high", "low"
    )
    edges = star_edges.filter("high != low").distinct()
    while not _is_star_forest(edges := checkpoint_to_shared_dir(edges)):
        edges = _small_star(_large_star(edges))
    return edges.selectExpr("high AS member", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest neighbour, if smaller."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF("low", "parent")
    joined = splittable_join(edges, parents, ["low"], "left")
    return joined.selectExpr("high", "nvl(parent, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    parents = edges.groupBy("high").agg(expr("min(low) AS parent"))
    joined = splittable_join(edges, parents, ["high"])
    return joined.selectExpr(
        "IF(low = parent, high, low) AS high", "parent AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def page_rank(
    members: DataFrame,
    group_cols: Sequence[str],
    steps: int = 20,
    damping: float = 0.85,
    large_group_size: int = LARGE_GROUP_SIZE,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return the ``degree`` and PageRank ``score`` of each non-isolated ``member``.

    Scores sum to 1. Members that share multiple groups are connected by a single edge. Without
    hubs or large groups, each iteration needs only one shuffle, because its output is already
    partitioned on the next iteration's join key.
    """
    cooccurrences = find_member_cooccurrences(members, group_cols, large_group_size)
    counts = cooccurrences.counts().filter("reached > 1")
    nodes = checkpoint_to_shared_dir(
        counts.selectExpr("owner AS member", "reached - 1 AS degree")
    )
    node_count, max_degree = nodes.selectExpr("count(*)", "max(degree)").first()
    scores = nodes.withColumn("score", lit(1 / max(node_count, 1)))
    if node_count == 0:
        return scores

    dst_nodes = nodes.selectExpr("member AS owner", "degree AS owner_degree")
    pairs = cooccurrences.pairs_outside_crowds().filter("owner != item")
    edges = checkpoint_to_shared_dir(
        pairs.join(dst_nodes, "owner").withColumnRenamed("item", "member")
    )
    new_score = ((1 - damping) / node_count + damping * F.sum("value")).alias("score")
    for step in range(1, steps + 1):
        if max_degree > hub_degree:
            scored_edges = splittable_join(edges, scores, ["member"])
        else:
            scored_edges = edges.join(scores.hint("shuffle_hash"), "member")
        contribs = scored_edges.selectExpr(
            "owner", "owner_degree", "score / degree AS value"
        )
        if cooccurrences.crowds:
            contribs = union_all(
                [contribs, _sum_large_group_contributions(cooccurrences.crowds, scores)]
            )
        scores = contribs.groupBy("owner").agg(F.max("owner_degree"), new_score)
        scores = scores.toDF("member", "degree", "score")
        if cooccurrences.crowds or step % _STEPS_PER_CHECKPOINT == 0:
            scores = checkpoint_to_shared_dir(scores)
    return scores


def _sum_large_group_contributions(
    large_groups: LargeGroupIndex, scores: DataFrame
) -> DataFrame:
    """Return partial sums of each member's large-group contributions, minus its own."""
    contribs = scores.selectExpr("member AS item", "degree", "score / degree AS value")
    self_contribs = contribs.join(large_groups.blocks, "item", "left_semi")
    return union_all(
        [
            large_groups.partial_sums(contribs),
            self_contribs.selectExpr(
                "item AS owner", "degree AS owner_degree", "-value AS value"
            ),
        ]
    )
