"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"\S+")).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for every element, and may inline a column's
    definition there. On long text, that turns a linear scan into a quadratic one.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def index_range(stop: Column, step: int = 1) -> Column:
    """Return ``range(0, stop, step)`` as an array, which is empty unless ``stop`` is positive."""
    indices = sequence(lit(0), stop - 1, lit(step))
    return when(stop > 0, indices).otherwise(F.array().cast("array<int>"))


def deduplicate_sorted(items: Column, key: Callable[[Column], Column]) -> Column:
    """Sort an array and drop each element whose ``key`` equals the previous element's."""

    def drop_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items, lambda x, i: ~key(x).eqNullSafe(key(get(sorted_items, i - 1)))
        )

    return let(sort_array(items), drop_adjacent_duplicates)


def interleave(left: Column, right: Column) -> Column:
    """Concatenate alternating elements of two string arrays into one string."""
    return array_join(zip_with(left, right, lambda a, b: concat_ws("", a, b)), "")


def ngram_hashes(items: Column, n: int) -> Column:
    """Return the 64-bit hash of each n-gram in an array, in order."""
    return let(
        items,
        lambda array: transform(
            index_range(size(array) - (n - 1)),
            lambda start: xxhash64(
                *[get(array, start + offset) for offset in range(n)]
            ),
        ),
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, regardless of type, for use as a deterministic tiebreaker."""
    quoted_names = ["`" + name.replace("`", "``") + "`" for name in df.columns]
    return xxhash64(*[xxhash64(col(name).cast("string")) for name in quoted_names])
