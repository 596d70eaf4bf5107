"""Compare the co-occurrence and graph operators with brute-force results.

Group size thresholds are set low enough to exercise both the small- and large-group code paths.
"""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from grantlake.operators.graph import connected_components, page_rank
from grantlake.operators.joins import tiled_join
from grantlake.operators.reach import (
    find_member_cooccurrences,
    find_top_partners,
    find_cooccurrences,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
)

GROUP_SIZE_THRESHOLDS = [1, 6, 1000]


def generate_groups(seed: int) -> dict[int, set[int]]:
    rng = random.Random(seed)
    sizes = [45, 30, 12, 9, 8, 7] + [rng.randint(1, 4) for _ in range(40)]
    groups = {
        group_id: set(rng.sample(range(130), size))
        for group_id, size in enumerate(sizes)
    }
    return groups | {100: set(groups[0]), 101: {500}, 102: set(range(600, 610))}


def make_membership_df(spark, groups, name="member"):
    rows = [
        (member, group_id) for group_id, members in groups.items() for member in members
    ]
    return make_df(spark, f"{name} bigint, team int", rows)


def count_cooccurrences(owners, items) -> Counter:
    return Counter(
        pair
        for group_id in owners
        for pair in product(owners[group_id], items[group_id])
    )


@pytest.mark.parametrize("crowd_size", GROUP_SIZE_THRESHOLDS)
def test_counts_distinct_cooccurring_items(spark, crowd_size):
    owners = generate_groups(1)
    items = generate_groups(2)
    input_dfs = make_membership_df(spark, owners, "owner"), make_membership_df(
        spark, items, "item"
    )
    cooccurrences = find_cooccurrences(*input_dfs, ["team"], crowd_size)
    assert (cooccurrences.crowds is None) == (crowd_size == 1000)
    expected = Counter(owner for owner, _ in count_cooccurrences(owners, items))
    assert dict(collect_sorted_rows(cooccurrences.counts())) == expected


@pytest.mark.parametrize("crowd_size", GROUP_SIZE_THRESHOLDS)
def test_top_partners_match_brute_force(spark, crowd_size):
    groups = generate_groups(3)
    partners = defaultdict(list)
    for (member, partner), shared_count in count_cooccurrences(groups, groups).items():
        if member != partner and shared_count > 1:
            partners[member].append((-shared_count, partner))
    expected = [
        (member, partner, -negated_count, rank)
        for member, candidates in partners.items()
        for rank, (negated_count, partner) in enumerate(sorted(candidates)[:3], 1)
    ]
    top_partners_df = find_top_partners(
        make_membership_df(spark, groups), ["team"], 3, crowd_size
    )
    assert_same_rows(top_partners_df.collect(), expected)


@pytest.mark.parametrize(
    ("crowd_size", "hub_degree"), [(1, 1000), (6, 5), (1000, 1000)]
)
def test_page_rank_matches_brute_force(spark, crowd_size, hub_degree):
    groups, iterations = generate_groups(4), 3
    adjacency = defaultdict(list)
    for member, neighbor in count_cooccurrences(groups, groups):
        if member != neighbor:
            adjacency[member].append(neighbor)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        scores = {
            member: 0.15 / len(scores)
            + 0.85 * sum(scores[n] / len(adjacency[n]) for n in neighbors)
            for member, neighbors in adjacency.items()
        }
    ranks_df = page_rank(
        make_membership_df(spark, groups),
        ["team"],
        iterations,
        0.85,
        crowd_size,
        hub_degree,
    )
    assert_same_rows(
        ranks_df.collect(), [(m, len(adjacency[m]), s) for m, s in scores.items()]
    )


def test_connected_components_handles_long_chains_in_any_order(spark):
    shuffled_ids = random.Random(5).sample(range(1000, 1200), 200)
    chains = [shuffled_ids, list(range(70)), [500, 501], [900]]
    edges = [set(chain[i : i + 2]) for chain in chains for i in range(len(chain))]
    components_df = connected_components(
        make_membership_df(spark, dict(enumerate(edges))), ["team"]
    )
    assert collect_sorted_rows(components_df) == sorted(
        (member, min(chain))
        for chain in chains
        for member in chain
        if member != min(chain)
    )


def test_group_with_many_owners_and_few_items_uses_large_group_path(spark):
    owners_df = spark.range(200_000).selectExpr("id AS owner", "int(id < 0) AS team")
    items_df = spark.range(900).selectExpr("id AS item", "int(id < 0) AS team")
    cooccurrences = find_cooccurrences(owners_df, items_df, ["team"])
    assert cooccurrences.meetings.isEmpty()
    assert collect_sorted_rows(cooccurrences.counts().groupBy("reached").count()) == [
        (900, 200_000)
    ]


def test_large_groups_do_not_materialize_pairs(spark):
    """Materializing all pairs in the two large groups would produce 180 billion rows."""
    size = 300_000
    membership_df = spark.range(size).selectExpr(
        f"stack(3, id, -1L, id + {size // 2}, -2L, id, id DIV 1000) AS (member, team)"
    )
    cooccurrences = find_member_cooccurrences(membership_df, ["team"], crowd_size=256)
    assert collect_sorted_rows(cooccurrences.counts().groupBy("reached").count()) == [
        (size, size),
        (size * 3 // 2, size // 2),
    ]


def test_sixteen_overlapping_large_groups_match_brute_force(spark):
    rng = random.Random(6)
    groups = {group_id: set(rng.sample(range(200), 100)) for group_id in range(16)}
    cooccurrences = find_member_cooccurrences(
        make_membership_df(spark, groups), ["team"], crowd_size=20
    )
    expected = Counter(owner for owner, _ in count_cooccurrences(groups, groups))
    assert dict(collect_sorted_rows(cooccurrences.counts())) == expected
    assert "tile_rows" in get_executed_plan(cooccurrences.crowds.overlaps)


def test_tiled_join_distributes_skewed_key_across_all_partitions(spark):
    input_dfs = [
        make_membership_df(spark, {1: range(200), 2: [7]}, name)
        for name in ("owner", "item")
    ]
    pairs_df = tiled_join(*input_dfs, ["team"], tile_rows=20)
    rows = collect_sorted_rows(
        pairs_df, "team", "owner", "item", "spark_partition_id()"
    )
    assert [row[:3] for row in rows] == [
        *product([1], range(200), range(200)),
        (2, 7, 7),
    ]
    rows_per_partition = Counter(row[3] for row in rows)
    assert (
        len(rows_per_partition) == 8
        and max(rows_per_partition.values()) < len(rows) / 4
    )
