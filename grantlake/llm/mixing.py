"""Mix sources into a single training order with time-varying mixture weights.

A source's schedule lists its weights at evenly spaced points from the start to the end of training,
with linear interpolation between them. The area under the schedule determines the source's share of
all tokens, and the area up to a given time is its cumulative token demand. Each source's documents
are shuffled and concatenated, and that sequence repeats per epoch. A document's position is the time
at which demand reaches its midpoint, and a range sort by position interleaves the sources.

No step needs a whole source in one task, and the source list is never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    forall,
    greatest,
    least,
    lit,
    raise_error,
    shiftright,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from grantlake.llm.columns import index_range, let, row_hash, word_count
from grantlake.operators.joins import splittable_join
from grantlake.operators.numbering import number_rows
from grantlake.session import checkpoint_to_shared_dir, write_work_table


@dataclass(frozen=True)
class Mix:
    """The result of mixing sources.

    ``placed`` is sorted in training order. It holds each input ``row`` as a struct, with its
    ``position`` from 0 to 1 and its zero-based ``epoch``. ``sources`` holds the ``source_size``,
    ``target`` and ``source_taken`` token counts for each ``source``.
    """

    placed: DataFrame
    sources: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The rows in training order, with exactly the input columns."""
        return self.placed.select("row.*")


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    token_count: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Mix ``docs`` according to ``schedules``, which has one row of ``weights`` per ``source``.

    The mix targets ``budget`` times the total input tokens, as measured by ``token_count`` (word
    count by default). Each source is capped at ``max_epochs`` times its size, and any shortfall is
    redistributed to the other sources by weight. Documents are never split, so a source misses its
    target by at most half a document. The result is deterministic regardless of partitioning.

    Null is treated as a regular source, and a source without a schedule has zero weight. Documents
    with no tokens, including null texts, are excluded. Duplicate rows and rows with a null
    ``doc_id`` count as separate documents. All columns are preserved, whatever their names. Empty
    input returns an empty mix.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError("the budget must not be negative, and max_epochs at least 1")
    token_count = word_count("text") if token_count is None else token_count
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_docs = docs.select(
        struct("*").alias("row"),
        _source_key(),
        coalesce(token_count, lit(0)).cast("bigint").alias("size"),
        xxhash64(lit(seed), coalesce("doc_id", row_hash(docs))).alias("draw"),
        row_hash(docs).alias("tie"),
    ).withColumn("slice", shiftright("draw", 62 - num_partitions.bit_length()))

    sizes = checkpoint_to_shared_dir(keyed_docs.drop("row"))
    offsets = write_work_table(_compute_slice_offsets(sizes))
    sources = _with_token_targets(
        _compute_source_weights(offsets, schedules), budget, max_epochs
    )
    plan = write_work_table(
        _with_partial_epoch(sources, _with_token_offsets(sizes, offsets))
    )
    positioned = _explode_epochs(
        splittable_join(_with_token_offsets(keyed_docs, offsets), plan, ["source_key"])
    )
    return Mix(
        positioned.orderBy("position", "source_key", "before").select(
            "row", "position", "epoch"
        ),
        plan.select("source_key.source", "source_size", "target", "source_taken"),
    )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct()
    numbered = number_rows(sources, [asc_nulls_last("source")], "number", start=0)
    choices = array(
        *[lit([float(weight) for weight in weights]) for weights in schedules]
    )
    schedule_idx = (col("number") % len(schedules)).cast("int")
    return numbered.select("source", choices[schedule_idx].alias("weights"))


def schedule_inverse_cdf(weights: Column, fraction: Column) -> Column:
    """Return the time, from 0 to 1, at which a schedule reaches ``fraction`` of its tokens."""

    def invert(areas: Column) -> Column:
        target = fraction * element_at(areas, -1)
        segment = greatest(
            size(F.filter(areas, lambda area: area < target)) - 1, lit(0)
        )
        return let(
            segment,
            lambda i: (i + solve_offset(i, target - areas[i])) / (size(weights) - 1),
        )

    def solve_offset(segment: Column, area: Column) -> Column:
        """Solve ``weight * x + slope * x * x / 2 = area`` in a form that handles zero slope."""
        weight = weights[segment]
        slope = weights[segment + 1] - weights[segment]
        end_weight = sqrt(greatest(weight * weight + 2 * slope * area, lit(0)))
        return coalesce(try_divide(2 * area, weight + end_weight), lit(0))

    return let(_cumulative_areas(weights), invert)


def _cumulative_areas(weights: Column) -> Column:
    """Return the cumulative area at each schedule point, using unit-width trapezoids."""

    def append_area(acc: Column, i: Column) -> Column:
        return array_append(acc, acc[i] + (weights[i] + weights[i + 1]) / 2)

    return aggregate(index_range(size(weights) - 1), array(lit(0.0)), append_area)


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").alias("source")).alias("source_key")


def _compute_slice_offsets(sizes: DataFrame) -> DataFrame:
    """Compute the token count and start offset of each slice, a hash range within a source."""
    running_total = F.sum("tokens").over(
        Window.partitionBy("source_key").orderBy("slice")
    )
    totals = sizes.groupBy("source_key", "slice").agg(F.sum("size").alias("tokens"))
    return totals.withColumn("slice_start", running_total - col("tokens"))


def _with_token_offsets(docs: DataFrame, slice_offsets: DataFrame) -> DataFrame:
    """Drop rows with no tokens and add ``before``, the token offset in the shuffled source."""
    window = Window.partitionBy("source_key", "slice").orderBy("draw", "size", "tie")
    running_total = F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        docs.withColumn("before", running_total - col("size"))
        .filter("size > 0")
        .join(slice_offsets.drop("tokens"), ["source_key", "slice"])
        .withColumn("before", col("slice_start") + col("before"))
    )


def _compute_source_weights(
    slice_offsets: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Return each source's size, schedule ``weights`` (two or more points) and mean ``weight``."""
    raw_weights = col("weights").cast("array<double>")
    is_valid = (size(raw_weights) > 0) & forall(
        raw_weights, lambda w: w.between(0, 1e100)
    )
    weights = (
        when(raw_weights.isNull(), lit([0.0, 0.0]))
        .when(is_valid & (size(raw_weights) == 1), concat(raw_weights, raw_weights))
        .when(is_valid, raw_weights)
        .otherwise(
            raise_error("a schedule needs weights that are finite and not negative")
        )
    )
    mean_weight = element_at(_cumulative_areas(col("weights")), -1) / (
        size("weights") - 1
    )
    return checkpoint_to_shared_dir(
        slice_offsets.groupBy("source_key")
        .agg(F.sum("tokens").alias("source_size"))
        .join(schedules.select(_source_key(), "weights"), "source_key", "left")
        .withColumn("weights", weights)
        .withColumn("weight", mean_weight)
    )


def _with_token_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate each source's token ``target`` by water-filling.

    Tokens per unit of weight increase until the uncapped sources cover the remaining budget.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    scale, prev_num_capped = 0.0, -1
    while True:
        below_cap = weight * scale < cap
        remaining = F.sum(
            col("source_size") * budget - when(below_cap, 0).otherwise(cap)
        )
        scale_expr = try_divide(remaining, F.sum(when(below_cap, weight)))
        num_capped, next_scale = sources.agg(count_if(~below_cap), scale_expr).first()
        if num_capped <= prev_num_capped or next_scale is None:
            return sources.withColumn("target", least(cap, weight * scale))
        # Round for determinism: the last digits of a double sum depend on task completion order.
        scale = float(f"{next_scale:.12e}")
        prev_num_capped = num_capped


def _with_partial_epoch(sources: DataFrame, doc_offsets: DataFrame) -> DataFrame:
    """Plan the partial epoch that follows each source's ``full_passes``.

    It takes the longest prefix of whole documents that fits, totaling ``filled`` tokens. The
    remaining document closest in size to the gap is added as ``filler`` if that brings the total
    closer to the target.
    """
    full_epochs = floor(coalesce(try_divide("target", "source_size"), lit(0)))
    sources = sources.withColumn("full_passes", full_epochs.cast("int"))
    remainders = sources.selectExpr(
        "source_key", "target - full_passes * source_size AS rest"
    )
    candidates = splittable_join(doc_offsets, remainders, ["source_key"])
    candidates = checkpoint_to_shared_dir(candidates.filter("before + size > rest"))
    cutoffs = candidates.groupBy("source_key").agg(F.min("before").alias("filled"))
    error = F.abs(col("filled") + col("size") - col("rest"))
    filler = when(error < col("rest") - col("filled"), struct(error, "before", "size"))
    grouped = splittable_join(candidates, cutoffs, ["source_key"]).groupBy(
        "source_key", "filled"
    )
    selected_tokens = expr("full_passes * source_size + filled + nvl(filler.size, 0)")
    return (
        sources.join(grouped.agg(F.min(filler).alias("filler")), "source_key", "left")
        .fillna({"filled": 0})
        .withColumn("source_taken", selected_tokens)
    )


def _explode_epochs(planned: DataFrame) -> DataFrame:
    """Explode each document into one row per ``epoch`` it appears in, with its ``position``."""
    in_partial_epoch = expr("before < filled OR before <=> filler.before").cast("int")
    start = expr(
        "epoch * source_size + IF(epoch < full_passes, before, least(before, filled))"
    )
    midpoint = (start + col("size") / 2) / col("source_taken")
    exploded = planned.withColumn(
        "epoch", explode(index_range(col("full_passes") + in_partial_epoch))
    )
    return exploded.withColumn(
        "position", schedule_inverse_cdf(col("weights"), midpoint)
    )
