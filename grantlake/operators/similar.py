"""Exact similarity joins on word sets (Jaccard) and strings (Levenshtein), without a cross join."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    levenshtein,
    sort_array,
    struct,
)

from grantlake.operators.joins import splittable_join, tiled_join
from grantlake.session import write_work_table


def find_similar_sets(
    sets: DataFrame, group_cols: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Find (``set_id``, ``other_id``) pairs per group with Jaccard ``similarity`` >= ``threshold``.

    ``sets`` has one row per ``set_id`` with its group and distinct ``words``. Only pairs that share
    at least two words are found. Each is returned in both orders, and self-pairs are included.

    Uses prefix filtering, with words sorted by ascending frequency. A match lacks at most
    ``k = n - ceil(threshold * n)`` of a set's ``n`` words, so the two rarest shared words are among
    the first ``k + 2`` of each set. Only sets whose prefixes share a pair of words are compared.
    """
    key_cols, (numerator, denominator) = [
        *group_cols,
        "set_id",
    ], threshold.as_integer_ratio()
    words = sets.select(*key_cols, explode("words").alias("word"))
    with_frequency = splittable_join(
        words, words.groupBy(*group_cols, "word").count(), [*group_cols, "word"]
    )
    words_by_frequency = sort_array(collect_list(struct("count", "word"))).word
    sorted_sets = write_work_table(
        with_frequency.groupBy(*key_cols).agg(words_by_frequency.alias("words"))
    )

    signatures = (
        sorted_sets.selectExpr(*key_cols, "size(words) AS n", "words")
        .withColumn(
            "start",
            expr(
                f"slice(words, 1, n * {denominator - numerator} DIV {denominator} + 2)"
            ),
        )
        .selectExpr(*key_cols, "n", "start", "posexplode(start) AS (place, second)")
        .selectExpr(
            *key_cols, "n", "second", "explode(slice(start, 1, place)) AS first"
        )
        .selectExpr(
            "set_id",
            "n",
            f"xxhash64({', '.join([*group_cols, 'first', 'second'])}) AS pair",
        )
    )
    candidates = (
        tiled_join(signatures, signatures.toDF("other_id", "other_n", "pair"), ["pair"])
        .filter(
            f"least(n, other_n) * {denominator}L >= greatest(n, other_n) * {numerator}L"
        )
        .select("set_id", "other_id")
        .distinct()
    )
    other_sets = sorted_sets.selectExpr(
        *group_cols, "set_id AS other_id", "words AS other_words"
    )
    return (
        candidates.join(sorted_sets, "set_id")
        .join(other_sets, [*group_cols, "other_id"])
        .withColumn("shared", expr("size(array_intersect(words, other_words))"))
        .withColumn("either", expr("size(words) + size(other_words) - shared"))
        .filter(f"shared * {denominator}L >= either * {numerator}L")
        .selectExpr(*key_cols, "other_id", "shared / either AS similarity")
    )


def find_similar_spellings(
    spellings: DataFrame,
    known_spellings: DataFrame,
    group_cols: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Match each ``form`` to every ``known_form`` in its group with ``edits`` <= ``max_edits``.

    Both inputs have distinct (group, ``form``) rows. Uses symmetric deletion: matching strings
    become equal after deleting at most ``max_edits`` characters from each, as do their prefixes.
    These deletion variants are the join keys, and the full strings are then compared. A string has
    hundreds of variants, so they are generated across many tasks and never broadcast, however
    small the inputs are.
    """
    input_keys = _generate_deletion_keys(spellings, max_edits)
    known_keys = _generate_deletion_keys(known_spellings, max_edits).withColumnRenamed(
        "form", "known_form"
    )
    return (
        tiled_join(
            input_keys, known_keys, [*group_cols, "remainder"], may_broadcast=False
        )
        .select(*group_cols, "form", "known_form")
        .distinct()
        .withColumn("edits", levenshtein("form", "known_form", max_edits))
        .filter("edits >= 0")
    )


def _generate_deletion_keys(
    spellings: DataFrame, max_deletions: int, prefix_length: int = 40
) -> DataFrame:
    """Hash each prefix's deletion variants. Longer prefixes trade more keys for fewer comparisons.

    The resulting matches do not depend on ``prefix_length``.
    """
    variants_sql = f"array(left(form, {prefix_length}))"
    for _ in range(max_deletions):
        delete_one_sql = (
            "transform(sequence(1, length(rest) + 1), at -> overlay(rest, '', at, 1))"
        )
        variants_sql = f"array_distinct(flatten(transform({variants_sql}, rest -> {delete_one_sql})))"
    num_partitions = int(
        spellings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = spellings.repartition(num_partitions, "form")
    return repartitioned.selectExpr(
        "*", f"explode(transform({variants_sql}, it -> xxhash64(it))) AS remainder"
    )
