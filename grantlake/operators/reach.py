"""Exact co-occurrence through shared groups, without enumerating the pairs of large groups.

An ``owner`` co-occurs with an ``item`` if some group contains both: a person co-occurs with the
publications of their projects, and also with the other people on them. Joining owners to items
enumerates these pairs, which is fine for small groups. A group with more than ``LARGE_GROUP_SIZE``
squared pairs is a *large group* (column ``crowd``), and its pairs are never enumerated:

* Owners in the same set of large groups form an *owner class* (``circle``), and items in the same
  set an *item class* (``block``). Co-occurrence only needs to be computed between these classes.
* The largest group of an owner class is its ``anchor``. The class co-occurs with every item in it,
  so one total per group serves all classes with that anchor, and only the smaller ones are joined.

A consortium with a third of all rows therefore costs a few aggregations, even when it recurs in
several years. If many large groups overlap so that nearly every member is in a different set of
them, there are about as many classes as members. Their pairs are then processed with a tiled join,
distributed across the cluster and never persisted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr

from grantlake.operators.joins import splittable_join, tiled_join, union_all
from grantlake.operators.numbering import top_n_per_key
from grantlake.session import checkpoint_to_shared_dir

# Enumerating the pairs of small groups yields at most this many rows per input row. Typical groups
# of a few hundred members overlap too little to benefit from being treated as large groups.
LARGE_GROUP_SIZE = 1024

# Identifies a set of large groups by a 128-bit hash, without collecting the set.
_GROUP_SET_HASH_SQL = (
    "concat(bit_xor(xxhash64(crowd)), ':', bit_xor(xxhash64('again', crowd)))"
)


@dataclass(frozen=True)
class LargeGroupIndex:
    """Co-occurrences within large groups, indexed by owner class and item class.

    ``circles``: owner, circle, anchor. ``blocks``: item, block. ``seats``: crowd, block.
    ``overlaps``: circle, block, ``others`` (the number of shared large groups, excluding the
    anchor) and ``in_anchor`` (whether the item class is also in the anchor group).
    """

    circles: DataFrame
    blocks: DataFrame
    seats: DataFrame
    overlaps: DataFrame

    def count_shared(self, pairs: DataFrame) -> DataFrame:
        """Add ``shared_crowds``, the number of large groups with both ``owner`` and ``item``."""
        anchor_classes = self.seats.selectExpr(
            "crowd AS anchor", "block", "1 AS seated"
        )
        joined = splittable_join(pairs, self.circles, ["owner"], "left")
        joined = splittable_join(joined, self.blocks, ["item"], "left")
        joined = splittable_join(joined, self.overlaps, ["circle", "block"], "left")
        joined = splittable_join(joined, anchor_classes, ["anchor", "block"], "left")
        return joined.selectExpr(
            *pairs.columns, "nvl(others, 0) + nvl(seated, 0) AS shared_crowds"
        )

    def partial_sums(self, values: DataFrame) -> DataFrame:
        """Sum ``value`` over the items in each owner's large groups, as up to two partial sums."""
        pools = self.seats.selectExpr("crowd AS pool", "block").unionByName(
            self.overlaps.filter("NOT in_anchor").selectExpr("circle AS pool", "block")
        )
        total = expr("sum(value) AS value")
        class_totals = self.blocks.join(values, "item").groupBy("block").agg(total)
        pool_totals = (
            splittable_join(pools, class_totals, ["block"]).groupBy("pool").agg(total)
        )
        owner_pools = self.circles.selectExpr(
            "owner", "explode(array(anchor, circle)) AS pool"
        )
        return splittable_join(owner_pools, pool_totals, ["pool"]).select(
            "owner", "value"
        )

    def closest_items(self, n: int) -> DataFrame:
        """Return each owner's top ``n`` items by shared large groups (at least two), then item."""
        smallest_items = top_n_per_key(self.blocks, "block", ["item"], n).drop(
            "rank_no"
        )
        shared_counts = self.overlaps.selectExpr(
            "circle", "block", "others + int(in_anchor) AS shared"
        )
        candidates = splittable_join(
            shared_counts.filter("shared > 1"), smallest_items, ["block"]
        )
        top_items = top_n_per_key(candidates, "circle", [desc("shared"), "item"], n)
        return splittable_join(self.circles, top_items, ["circle"]).select(
            "owner", "item"
        )


@dataclass(frozen=True)
class Cooccurrence:
    """Owner-item co-occurrences. ``meetings`` has one row per pair and shared small group."""

    meetings: DataFrame
    crowds: LargeGroupIndex | None

    def pairs_outside_crowds(self) -> DataFrame:
        """Return the distinct pairs that share no large group. The index covers all other pairs."""
        pairs = self.meetings.distinct()
        if self.crowds is None:
            return pairs
        return (
            self.crowds.count_shared(pairs)
            .filter("shared_crowds = 0")
            .select("owner", "item")
        )

    def counts(self) -> DataFrame:
        """Count distinct co-occurring items per owner as ``reached``, omitting owners with none."""
        partial_counts = [
            self.pairs_outside_crowds().selectExpr("owner", "1L AS value")
        ]
        if self.crowds:
            ones = self.crowds.blocks.selectExpr("item", "1L AS value")
            partial_counts.append(self.crowds.partial_sums(ones))
        return (
            union_all(partial_counts)
            .groupBy("owner")
            .agg(expr("sum(value) AS reached"))
        )


def find_cooccurrences(
    owners: DataFrame,
    items: DataFrame,
    group_cols: Sequence[str],
    crowd_size: int = LARGE_GROUP_SIZE,
) -> Cooccurrence:
    """Find co-occurrences between distinct (``owner``, group) and (``item``, group) rows."""
    group_sizes = (
        union_all([owners, items])
        .groupBy(*group_cols)
        .agg(count("owner"), count("item"))
    )
    return _split_large_groups(owners, items, group_sizes, group_cols, crowd_size)


def find_member_cooccurrences(
    members: DataFrame, group_cols: Sequence[str], crowd_size: int = LARGE_GROUP_SIZE
) -> Cooccurrence:
    """Find co-occurrences among distinct (``member``, group) rows, including self-pairs."""
    owners, items = (
        members.withColumnRenamed("member", side) for side in ("owner", "item")
    )
    group_sizes = members.groupBy(*group_cols).agg(count("*"), count("*"))
    return _split_large_groups(owners, items, group_sizes, group_cols, crowd_size)


def find_top_partners(
    members: DataFrame,
    group_cols: Sequence[str],
    n: int,
    crowd_size: int = LARGE_GROUP_SIZE,
) -> DataFrame:
    """Find each member's top ``n`` partners by number of shared groups, requiring at least two.

    Returns ``owner``, ``item``, ``shared`` and ``rank_no``; ties go to the smaller item.

    Of the partners that share only large groups with a member, only the top ``n`` can appear
    in the result, so the rest are safely pruned.
    """
    cooccurrence = find_member_cooccurrences(members, group_cols, crowd_size)
    pairs = (
        cooccurrence.meetings.filter("owner < item")
        .groupBy("owner", "item")
        .agg(expr("count(*) AS shared"))
        .selectExpr("stack(2, owner, item, item, owner) AS (owner, item)", "shared")
    )
    if cooccurrence.crowds:
        large_group_pairs = cooccurrence.crowds.closest_items(n + 1).filter(
            "owner != item"
        )
        candidates = (
            union_all([pairs, large_group_pairs])
            .groupBy("owner", "item")
            .agg(expr("nvl(max(shared), 0) AS shared"))
        )
        pairs = cooccurrence.crowds.count_shared(candidates).selectExpr(
            "owner", "item", "shared + shared_crowds AS shared"
        )
    return top_n_per_key(
        pairs.filter("shared > 1"), "owner", [desc("shared"), "item"], n
    )


def _split_large_groups(
    owners: DataFrame,
    items: DataFrame,
    group_sizes: DataFrame,
    group_cols: Sequence[str],
    crowd_size: int,
) -> Cooccurrence:
    """Index large groups and join the rest. ``group_sizes`` has owner and item counts per group."""
    large_groups = (
        group_sizes.toDF(*group_cols, "owners", "size")
        .filter(f"double(owners) * size > {crowd_size**2}")
        .selectExpr(
            *group_cols,
            f"md5(to_json(struct({', '.join(group_cols)}))) AS crowd",
            "size",
        )
    )
    index = None
    if not large_groups.isEmpty():
        large_groups = checkpoint_to_shared_dir(large_groups)
        memberships = [
            splittable_join(df, large_groups, group_cols) for df in (owners, items)
        ]
        index = _build_large_group_index(*memberships, tile_rows=crowd_size)
        owners, items = (
            splittable_join(df, large_groups, group_cols, "left_anti")
            for df in (owners, items)
        )
    # The join fans out, so force a shuffle to distribute it even if a side could be broadcast.
    pairs = splittable_join(owners, items.hint("merge"), group_cols)
    return Cooccurrence(pairs.select("owner", "item"), index)


def _build_large_group_index(
    owners: DataFrame, items: DataFrame, tile_rows: int
) -> LargeGroupIndex:
    owner_classes = checkpoint_to_shared_dir(
        owners.groupBy("owner").agg(
            expr(f"{_GROUP_SET_HASH_SQL} AS circle"),
            expr("max_by(crowd, (size, crowd)) AS anchor"),
        )
    )
    item_classes = checkpoint_to_shared_dir(
        items.groupBy("item").agg(expr(f"{_GROUP_SET_HASH_SQL} AS block"))
    )
    group_item_classes = checkpoint_to_shared_dir(
        items.join(item_classes, "item").select("crowd", "block").distinct()
    )
    non_anchor_groups = checkpoint_to_shared_dir(
        owners.join(owner_classes, "owner")
        .filter("crowd != anchor")
        .select("circle", "anchor", "crowd")
        .distinct()
    )
    shared_counts = (
        tiled_join(non_anchor_groups, group_item_classes, ["crowd"], tile_rows)
        .groupBy("circle", "anchor", "block")
        .agg(expr("count(*) AS others"))
    )
    anchor_classes = group_item_classes.selectExpr(
        "crowd AS anchor", "block", "true AS seated"
    )
    overlaps = shared_counts.join(
        anchor_classes, ["anchor", "block"], "left"
    ).selectExpr("circle", "block", "others", "seated IS NOT NULL AS in_anchor")
    return LargeGroupIndex(owner_classes, item_classes, group_item_classes, overlaps)
