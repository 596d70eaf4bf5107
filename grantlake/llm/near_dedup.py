"""Near-duplicate clustering using weighted MinHash over TF-IDF word shingles.

Documents whose signatures share an LSH band are candidates. A candidate pair becomes an edge if its
exact weighted Jaccard similarity meets the threshold, and clusters are the connected components.
Signatures and similarities are computed with both raw and capped IDF, and either can produce an
edge. The cap prevents edits to a heavily duplicated text from outweighing the shared content.

Candidate pairs are never materialized. Documents with identical shingles are reduced to one
representative. Buckets with the same minimum document ID (the pivot) form a candidate group, and
each task verifies one tile of a group and returns a spanning forest. A group too large for one tile
is first split into slices that are each compared with the pivot, which connects a large cluster of
near duplicates in linear time. Documents that remain unconnected are then compared with every slice
that could contain a match, so no candidate is missed.

Text is lowercased and split on whitespace. A text shorter than a shingle becomes a single shingle,
long texts are not truncated, and null and blank texts are all treated as identical. Rows with the
same ``doc_id`` count as one document, and rows with a null ``doc_id`` are never compared. Empty
input returns an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    max_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from grantlake.llm.columns import index_range, row_hash
from grantlake.llm.shingle_counts import unpack_arrays
from grantlake.llm.shingle_profiles import (
    WEIGHTINGS,
    SimilarityConfig,
    build_shingle_profiles,
)
from grantlake.llm.weighted_minhash import cluster_similar
from grantlake.operators.graph import connected_components
from grantlake.operators.joins import splittable_join, union_all
from grantlake.session import (
    checkpoint_to_shared_dir,
    get_shared_dir,
    distribute_package,
    write_work_table,
)
from grantlake.sources.files import temporary_folder

# Target shingles per slice. Each document costs its shingle count plus _DOCUMENT_OVERHEAD.
SLICE_SHINGLES = 500_000

_DOCUMENT_OVERHEAD = 256

# Bit flags. Two documents that share a flag don't need to be compared.
_IN_LARGEST_CLASS, _TOO_DISTINCT = 1, 2
_NUM_SUBGROUPS = 4


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's minimum ID) and ``kept`` for each input row.

    Other columns are ignored.
    """
    class_id = coalesce("component", "doc_id")
    return (
        docs.select("doc_id")
        .join(_find_duplicates(docs, config, slice_shingles), "doc_id", "left")
        .select(
            "doc_id",
            class_id.alias("class_id"),
            col("component").isNull().alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum ID in each cluster, preserving all columns.

    Rows with the same ``doc_id`` and text are deduplicated to one row.
    """
    keyed_docs = docs.select(
        struct("*").alias("row"), "doc_id", row_hash(docs).alias("tie")
    )
    dedup_window = Window.partitionBy("doc_id", xxhash64("row.text")).orderBy("tie")
    return (
        keyed_docs.join(
            _find_duplicates(docs, config, SLICE_SHINGLES), "doc_id", "left_anti"
        )
        .select("row", row_number().over(dedup_window).alias("place"))
        .filter("place = 1")
        .select("row.*")
    )


def _find_duplicates(
    docs: DataFrame, config: SimilarityConfig, slice_shingles: int
) -> DataFrame:
    """Map each ``doc_id`` to its cluster's minimum ID (``component``), omitting that ID itself."""
    spark = docs.sparkSession
    distribute_package(spark)
    with temporary_folder(spark, get_shared_dir(spark)) as temp_dir:
        profiles = build_shingle_profiles(docs.filter("doc_id IS NOT NULL"), config)
        profiles = write_work_table(profiles, f"{temp_dir}/profiles")
        exact_duplicates = checkpoint_to_shared_dir(_find_exact_duplicates(profiles))
        representatives = exact_duplicates.filter("doc_id = component")
        unique_profiles = profiles.join(
            representatives, ["doc_id", "digest"], "left_semi"
        )
        members = checkpoint_to_shared_dir(
            _assign_slices(
                _build_candidate_groups(unique_profiles, config), slice_shingles
            )
        )

        edges = _verify_candidates(_build_pivot_tiles(members), profiles, config)
        clusters = _merge_components(edges, exact_duplicates.drop("digest"))
        large_groups = members.filter("slices > 1").drop("slices", "slice")
        if large_groups.isEmpty():
            return clusters
        tiles = _build_remaining_tiles(large_groups, clusters, slice_shingles)
        return _merge_components(_verify_candidates(tiles, profiles, config), clusters)


def _find_exact_duplicates(profiles: DataFrame) -> DataFrame:
    representatives = profiles.groupBy("digest").agg(F.min("doc_id").alias("component"))
    return splittable_join(
        profiles.select("doc_id", "digest"), representatives, ["digest"]
    )


def _build_candidate_groups(profiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per document and ``pivot`` for LSH buckets with multiple documents.

    ``too_distinct`` flags a document that would not even match a copy differing only in having its
    own unshared shingles. Two flagged documents cannot match each other.
    """
    similarity_sql = "{0}shared_weight / (2 * {0}total_weight - {0}shared_weight)"
    similarity_bound = greatest(
        *[expr(similarity_sql.format(prefix)) for prefix in WEIGHTINGS]
    )
    bands = array_union(*[f"{prefix}bands" for prefix in WEIGHTINGS])
    entries = profiles.select(
        "doc_id",
        (col("n_shared") + _DOCUMENT_OVERHEAD).alias("cost"),
        (similarity_bound < config.threshold - 1e-6).alias("too_distinct"),
        explode(bands).alias("band"),
    )
    buckets = entries.groupBy("band").agg(
        expr("min(doc_id) AS pivot"), expr("count(*) AS n")
    )
    # Force a sort-merge join: the planner estimates one entry per document and may broadcast them.
    candidates = splittable_join(
        entries.hint("merge"), buckets.filter("n > 1"), ["band"]
    )
    return candidates.select("pivot", "doc_id", "cost", "too_distinct").distinct()


def _assign_slices(
    members: DataFrame, slice_shingles: int, *subgroup_cols: str
) -> DataFrame:
    """Hash-partition the members of each candidate group, or subgroup, into ``slices``."""
    num_slices = ceil(F.sum("cost") / slice_shingles).cast("int").alias("slices")
    keys = ["pivot", *subgroup_cols]
    with_counts = splittable_join(members, members.groupBy(*keys).agg(num_slices), keys)
    return with_counts.withColumn("slice", pmod(xxhash64("doc_id", "pivot"), "slices"))


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    is_pivot = col("doc_id") == col("pivot")
    tile_ids = when(is_pivot, index_range(col("slices"))).otherwise(array("slice"))
    return members.withColumn("tile", explode(tile_ids)).selectExpr(
        "pivot", "tile", "doc_id", "doc_id AS label"
    )


def _build_remaining_tiles(
    large_groups: DataFrame, clusters: DataFrame, slice_shingles: int
) -> DataFrame:
    """Build a tile for each pair of slices in a candidate group that could produce a new edge."""
    labeled = splittable_join(large_groups, clusters, ["doc_id"], "left")
    labeled = labeled.withColumn("label", coalesce("component", "doc_id"))
    largest = max_by("label", struct("count", "label")).alias("largest")
    largest = labeled.groupBy("pivot", "label").count().groupBy("pivot").agg(largest)
    flags = f"IF(label = largest, {_IN_LARGEST_CLASS}, 0) + IF(too_distinct, {_TOO_DISTINCT}, 0)"
    flagged = splittable_join(labeled, largest, ["pivot"]).withColumn(
        "kind", expr(flags)
    )
    members = checkpoint_to_shared_dir(
        _assign_slices(flagged, slice_shingles, "kind").selectExpr(
            "pivot", f"slice * {_NUM_SUBGROUPS} + kind AS slice", "doc_id", "label"
        )
    )

    slices = members.select("pivot", "slice").distinct()
    tiles = (
        slices.join(slices.toDF("pivot", "other"), "pivot")
        .filter(f"slice & other & {_NUM_SUBGROUPS - 1} = 0")
        .withColumn(
            "tile", expr("shiftleft(least(slice, other), 32) + greatest(slice, other)")
        )
    )
    return members.join(tiles, ["pivot", "slice"]).drop("slice", "other")


def _verify_candidates(
    tiles: DataFrame, profiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each tile's edges from a ``label`` (``doc_id``) to a smaller one (``component``)."""

    def find_edges(tile: pa.Table) -> pa.Table:
        labels = merged = tile["label"].to_numpy()
        shingles = unpack_arrays(tile["shingles"], np.uint64)
        for prefix in WEIGHTINGS:
            if (merged == merged[0]).all():
                break
            merged = cluster_similar(
                shingles,
                unpack_arrays(tile[f"{prefix}weights"], np.float32),
                tile[f"{prefix}total_weight"].to_numpy(),
                tile[f"{prefix}bands"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(tile), -1),
                merged,
                config.threshold,
            )
        return pa.table(
            {"doc_id": labels[merged != labels], "component": merged[merged != labels]}
        )

    weight_cols = [
        prefix + name
        for prefix in WEIGHTINGS
        for name in ("weights", "total_weight", "bands")
    ]
    features = profiles.select("doc_id", "shingles", *weight_cols)
    grouped = tiles.join(features, "doc_id").groupBy("pivot", "tile")
    return grouped.applyInArrow(find_edges, "doc_id bigint, component bigint")


def _merge_components(*edge_dfs: DataFrame) -> DataFrame:
    """Return the connected components of ``(doc_id, component)`` edges, in the same schema."""
    endpoints = explode(array(col("doc_id"), col("component"))).alias("member")
    memberships = checkpoint_to_shared_dir(
        union_all(edge_dfs).select(col("component").alias("star"), endpoints).distinct()
    )
    return connected_components(memberships, ["star"]).withColumnRenamed(
        "member", "doc_id"
    )
