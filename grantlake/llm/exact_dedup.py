"""Exact deduplication with separate handling of heavy hitters.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
Misra-Gries summaries find candidate heavy hitters, which are verified with exact counts. Their
canonical IDs are broadcast to resolve their duplicates map-side. Only other digests are shuffled.

Null text is treated as empty, and long text is hashed in full. The smallest ``doc_id`` is kept,
with nulls ordered last. Empty input yields an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    regexp_replace,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from grantlake.llm.columns import null_to_empty, row_hash
from grantlake.operators.joins import splittable_join
from grantlake.session import checkpoint_to_shared_dir

# A heavy hitter has more than 1 / (counters + 1) of the rows. Also caps the rows per broadcast.
DEFAULT_NUM_COUNTERS = 1_000

_BLOCK_ROWS = 1 << 18


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text, with whitespace runs collapsed to one space."""
    return unhex(sha2(regexp_replace(null_to_empty(text), r"\s{2,}|[\t-\r]", " "), 256))


def find_exact_duplicate_groups(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Identical rows each count towards the group and get the same result. Extra columns are ignored.
    """
    digests = _compute_digests(docs)
    joined = digests.join(
        broadcast(find_heavy_hitter_groups(digests, counters)), "digest", "left"
    )
    frequent = joined.filter("group_size IS NOT NULL")
    infrequent = joined.filter("group_size IS NULL").select("digest", "doc_id")
    return frequent.unionByName(
        splittable_join(infrequent, _aggregate_duplicate_groups(infrequent), ["digest"])
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        expr("doc_id <=> keep_id AS kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Keep exactly one row per distinct text, even among identical rows, preserving all columns."""
    heavy_hitters = find_heavy_hitter_groups(_compute_digests(docs), counters)
    hashed_docs = docs.select(
        struct("*").alias("row"),
        col("doc_id"),
        text_digest("text").alias("digest"),
        row_hash(docs).alias("tie"),
    )
    dedup_window = Window.partitionBy("digest").orderBy(asc_nulls_last("doc_id"), "tie")
    return (
        hashed_docs.join(broadcast(heavy_hitters), "digest", "left")
        .filter("group_size IS NULL OR doc_id <=> keep_id")
        .select("row", row_number().over(dedup_window).alias("place"))
        .filter("place = 1")
        .select("row.*")
    )


def find_heavy_hitter_groups(
    digests: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return the exact ``keep_id`` and ``group_size`` per ``digest``, for heavy hitters only.

    The summary uses an 8-byte hash of each digest. A collision only adds a candidate to verify.
    """
    short_hash = xxhash64("digest")
    summary = misra_gries(digests.select(short_hash.alias("digest")), counters)
    candidates = broadcast(summary.selectExpr("digest AS candidate"))
    verified = _aggregate_duplicate_groups(
        digests.join(candidates, short_hash == col("candidate"), "left_semi")
    )
    return checkpoint_to_shared_dir(
        verified.filter(col("group_size") > digests.count() // (counters + 1))
    )


def misra_gries(
    digests: DataFrame, counters: int, block_rows: int = _BLOCK_ROWS
) -> DataFrame:
    """Return at most ``counters`` rows of ``digest`` and ``count``, including all heavy hitters.

    Blocks of rows are summarised independently, then the summaries are merged and pruned again
    (Agarwal et al., Mergeable Summaries, 2012). Regardless of how rows are split into blocks,
    counts are never overestimated, and are underestimated by at most ``rows / (counters + 1)``.
    """
    block_id = floor(monotonically_increasing_id() / block_rows).alias("block")
    # Counting and decrementing share this shuffle. Block size is unaffected by digest skew.
    blocks = digests.select(block_id, "digest").repartition("block")
    summaries = _decrement_counters(
        blocks.groupBy("block", "digest").count(), counters, "block"
    )
    merged = summaries.groupBy("digest").agg(F.sum("count").alias("count"))
    return _decrement_counters(
        merged.orderBy(desc("count"), "digest").limit(counters + 1), counters
    )


def _decrement_counters(
    counts: DataFrame, counters: int, *partition_cols: str
) -> DataFrame:
    """Decrement all counts in a summary equally, until at most ``counters`` remain positive."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    count_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(desc("count"))
        .rowsBetween(*full_frame)
    )
    decrement = coalesce(nth_value("count", counters + 1).over(count_window), lit(0))
    return counts.withColumn("count", col("count") - decrement).filter("count > 0")


def _compute_digests(docs: DataFrame) -> DataFrame:
    return checkpoint_to_shared_dir(
        docs.select("doc_id", text_digest("text").alias("digest"))
    )


def _aggregate_duplicate_groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
