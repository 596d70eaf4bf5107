"""Document fingerprinting with word-level closed syncmers (Edgar, 2021).

A k-gram of words is an anchor if its first or last s-gram has the minimum hash of all its s-grams.
Selection depends only on those words, so a passage has the same anchors in any context. About
``2 / (k - s + 1)`` of all k-grams are anchors, and fewer than ``k - s`` consecutive k-grams are
ever skipped, so the anchors cover every word.

All functions are column expressions with no shuffle, so extra columns, duplicate rows and empty
tables don't affect them. Cost is roughly linear in text length. A k-gram is still an anchor if the
minimum hash is tied between an edge and the interior. Texts that differ only in whitespace have the
same anchors; null and blank texts have none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_join,
    array_position,
    array_repeat,
    array_union,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    isnull,
    least,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_divide,
    when,
    xxhash64,
)

from grantlake.llm.columns import (
    deduplicate_sorted,
    index_range,
    let,
    null_to_empty,
    ngram_hashes,
)

K_WORDS = 8
S_WORDS = 2

# Chinese and Japanese are written without spaces, so each character is treated as a word.
_WORD_PATTERN = r"[^\s\x{2E80}-\x{9FFF}]+|\S"

# In two texts' concatenated anchors, the range [first, last] matches that range shifted by offset.
_MATCH_SCHEMA = "struct<offset: int, first: int, last: int>"


def syncmers(text: Column | str, k: int = K_WORDS, s: int = S_WORDS) -> Column:
    """Return a text's anchors in order, each a bigint packing ``anchor_hash`` and ``anchor_end``.

    The text is padded with empty words so that its boundaries and very short texts get anchors too.
    """
    if not 0 < s <= k - 2:
        raise ValueError("s must be between 1 and k - 2")
    max_offset = k - s

    def select_anchors(sgram_hashes: Column) -> Column:
        def is_closed_syncmer(i: Column) -> Column:
            hashes = [get(sgram_hashes, i + j) for j in range(max_offset + 1)]
            interior_min = least(*hashes[1:-1]) if max_offset > 2 else hashes[1]
            return least(hashes[0], hashes[-1]) <= interior_min

        def encode_anchor(i: Column) -> Column:
            kgram_hash = xxhash64(
                *[
                    get(sgram_hashes, i + j)
                    for j in [*range(0, max_offset, s), max_offset]
                ]
            )
            return shiftleft(kgram_hash, 32) + (i + 1)

        return transform(
            F.filter(index_range(size(sgram_hashes) - max_offset), is_closed_syncmer),
            encode_anchor,
        )

    padding = array_repeat(lit(""), k - 1)
    words = concat(
        padding, regexp_extract_all(null_to_empty(text), lit(_WORD_PATTERN), 0), padding
    )
    anchors = let(ngram_hashes(words, s), select_anchors)
    return when(null_to_empty(text).rlike(r"\S"), anchors).otherwise(array())


def anchor_hash(anchor: Column) -> Column:
    """Return the 32-bit hash of the anchor's words."""
    return shiftrightunsigned(anchor, 32)


def anchor_end(anchor: Column) -> Column:
    """Return the anchor's exclusive end offset in words, which may fall in the trailing padding."""
    return anchor.bitwiseAND(0x7FFFFFFF)


def fingerprint(anchors: Column) -> Column:
    """Encode the anchors as one string, with 16 hex digits each, for storage or comparison."""
    return array_join(
        transform(anchors, lambda anchor: lpad(F.hex(anchor), 16, "0")), ""
    )


def jaccard_similarity(anchors: Column, other_anchors: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' k-grams from that of their anchors.

    Two texts with no words have a similarity of 1.
    """

    def compute_jaccard(pair: Column) -> Column:
        intersection = array_intersect(pair[0], pair[1])
        union = array_union(pair[0], pair[1])
        return coalesce(try_divide(size(intersection), size(union)), lit(1))

    return let(
        array(*[transform(side, anchor_hash) for side in (anchors, other_anchors)]),
        compute_jaccard,
    )


def find_shared_passages(
    anchors: Column, other_anchors: Column, k: int = K_WORDS
) -> Column:
    """Find shared passages, as word offsets ``start`` and ``other_start`` and length ``words``.

    Every occurrence of a shared anchor, in either text, is covered by a passage. Matches are seeded
    from the first occurrences of equal anchors and extended as far as the texts agree. Any later
    occurrence left uncovered seeds another match against the first occurrence in the other text.
    Passages may therefore overlap, but not every pairing of repeats is listed. Each end of a
    passage may fall short of, or overshoot, the true match boundary by up to ``k`` words.
    """

    def build_passages(all_anchors: Column) -> Column:
        def to_passage(match: Column) -> Column:
            end = anchor_end(all_anchors[match.first])
            start = greatest(end - k, lit(0))
            paired_start = (
                start + anchor_end(all_anchors[match.first + match.offset]) - end
            )
            return struct(
                when(match.offset > 0, start).otherwise(paired_start).alias("start"),
                when(match.offset > 0, paired_start)
                .otherwise(start)
                .alias("other_start"),
                (anchor_end(all_anchors[match.last]) - start).alias("words"),
            )

        matches = let(
            _pair_shared_anchors(all_anchors),
            lambda seeds: _find_matches(all_anchors, seeds.firsts, seeds.repeats),
        )
        return deduplicate_sorted(transform(matches, to_passage), lambda x: x)

    # The null sentinel stops a match from extending across the boundary between the texts.
    return let(concat(anchors, array(lit(None)), other_anchors), build_passages)


def _build_match(offset: Column, first: Column, last: Column) -> Column:
    return struct(offset.alias("offset"), first.alias("first"), last.alias("last"))


def _pair_shared_anchors(all_anchors: Column) -> Column:
    """Pair each shared anchor with its first occurrence in the other text.

    Returns the seed matches as ``firsts`` and ``repeats``. Uses a sort-merge join because map
    lookups are linear scans. Each sort key packs a hash, a side bit and an index into
    ``all_anchors``; keys with the same hash and side form a group.
    """

    def build_sorted_keys(boundary: Column) -> Column:
        def encode_key(anchor: Column, i: Column) -> Column:
            side = (i >= boundary).cast("bigint")
            return shiftleft(2 * anchor_hash(anchor) + side, 31) + i

        return sort_array(array_compact(transform(all_anchors, encode_key)))

    def find_group_starts(keys: Column) -> Column:
        def get_group(i: Column) -> Column:
            return shiftrightunsigned(get(keys, i), 31)

        return F.filter(
            index_range(size(keys) + 1),
            lambda i: ~get_group(i).eqNullSafe(get_group(i - 1)),
        )

    def build_seeds(keys: Column, starts: Column) -> Column:
        def is_shared(group: Column) -> Column:
            return anchor_hash(keys[starts[group]]) == anchor_hash(
                keys[starts[group + 1]]
            )

        def to_seed(key: Column, other_group: Column) -> Column:
            index, other_index = (
                anchor_end(x).cast("int") for x in (key, keys[starts[other_group]])
            )
            return _build_match(other_index - index, index, index)

        def pair_repeats(group: Column, other_group: Column) -> Column:
            repeat_keys = F.slice(
                keys, starts[group] + 2, starts[group + 1] - starts[group] - 1
            )
            return transform(repeat_keys, lambda key: to_seed(key, other_group))

        def pair_groups(shared_groups: Column) -> Column:
            first_seeds = transform(
                shared_groups, lambda i: to_seed(keys[starts[i]], i + 1)
            )
            repeat_groups = F.filter(
                shared_groups, lambda i: starts[i + 2] - starts[i] > 2
            )
            repeat_seeds = transform(
                repeat_groups,
                lambda i: concat(pair_repeats(i, i + 1), pair_repeats(i + 1, i)),
            )
            return struct(
                first_seeds.alias("firsts"), flatten(repeat_seeds).alias("repeats")
            )

        return let(F.filter(index_range(size(starts) - 2), is_shared), pair_groups)

    return let(
        let(array_position(transform(all_anchors, isnull), True), build_sorted_keys),
        lambda keys: let(
            find_group_starts(keys), lambda starts: build_seeds(keys, starts)
        ),
    )


def _find_matches(
    all_anchors: Column, first_seeds: Column, repeat_seeds: Column
) -> Column:
    """Extend ``first_seeds`` into matches, then extend any ``repeat_seeds`` left uncovered."""

    def ends_within(seed: Column, match: Column) -> Column:
        return seed.last <= match.last

    def is_submatch(seed: Column, match: Column) -> Column:
        return (seed.offset == match.offset) & ends_within(seed, match)

    def swap_sides(match: Column) -> Column:
        return _build_match(
            -match.offset, match.first + match.offset, match.last + match.offset
        )

    def with_sort_key(match: Column) -> Column:
        return struct(
            match.first.alias("at"), (-match.last).alias("rank"), match.alias("match")
        )

    def add_repeat_matches(matches: Column) -> Column:
        seeds = concat(matches, transform(matches, swap_sides), repeat_seeds)
        sorted_seeds = sort_array(transform(seeds, with_sort_key)).match
        return concat(matches, _extend_seeds(all_anchors, sorted_seeds, ends_within))

    return let(
        _extend_seeds(all_anchors, sort_array(first_seeds), is_submatch),
        add_repeat_matches,
    )


def _extend_seeds(
    all_anchors: Column, seeds: Column, is_covered: Callable[[Column, Column], Column]
) -> Column:
    """Extend each seed in order, unless it ``is_covered`` by the most recent match.

    Matches are accumulated in batches because appending to an array copies it.
    """

    def build_state(batches: Column, batch: Column) -> Column:
        return struct(batches.alias("batches"), batch.alias("batch"))

    def merge_seed(acc: Column, seed: Column) -> Column:
        def append_matches(new_matches: Column) -> Column:
            is_full = size(acc.batch) > size(acc.batches)
            new_batch_state = build_state(
                concat(acc.batches, array(acc.batch)), new_matches
            )
            same_batch_state = build_state(acc.batches, concat(acc.batch, new_matches))
            return when(is_full, new_batch_state).otherwise(same_batch_state)

        last_match = get(acc.batch, size(acc.batch) - 1)
        next_state = let(array(_extend_match(all_anchors, seed)), append_matches)
        return when(is_covered(seed, last_match), acc).otherwise(next_state)

    empty_batch = array().cast(f"array<{_MATCH_SCHEMA}>")
    initial_state = build_state(array(empty_batch), empty_batch)
    return aggregate(
        seeds,
        initial_state,
        merge_seed,
        lambda acc: concat(flatten(acc.batches), acc.batch),
    )


def _extend_match(all_anchors: Column, match: Column) -> Column:
    """Extend a match in both directions while anchors match at the same word offset."""

    def extend(shift: Column) -> Column:
        def matches_at(i: Column) -> Column:
            shifted = try_add(get(all_anchors, i), shift)
            return coalesce(shifted == get(all_anchors, i + match.offset), lit(False))

        left_count = _count_while(lambda step: matches_at(match.first - step))
        right_count = _count_while(lambda step: matches_at(match.last + step))
        return _build_match(
            match.offset, match.first - left_count, match.last + right_count
        )

    return let(
        all_anchors[match.first + match.offset] - all_anchors[match.first], extend
    )


def _count_while(predicate: Callable[[Column], Column]) -> Column:
    """Count the consecutive integers, starting at 1, that satisfy ``predicate``.

    Spark can't exit a loop early, so the integers are tested in chunks that double in size.
    """

    def scan_chunk(count: Column, offset: Column) -> Column:
        results = transform(sequence(offset + 1, 2 * offset + 1), predicate)
        first_failure = array_position(concat(results, lit([False])), False).cast("int")
        return when(count < offset, count).otherwise(offset + first_failure - 1)

    return aggregate(lit([(1 << bit) - 1 for bit in range(31)]), lit(0), scan_chunk)
