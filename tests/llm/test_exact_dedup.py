import random
from collections import Counter

import pytest

from grantlake.llm import queries
from grantlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    find_heavy_hitter_groups,
    misra_gries,
)
from grantlake.llm.plain_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
)


def test_groups_match_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir), data_dir, EXACT_DUPLICATE_GROUPS
    )


def test_collapses_whitespace_without_trimming(spark):
    texts = ["a b", "a\t\r\n b", "a\x0bb", " a b", "a\xa0b", "A b"]
    groups_df = find_exact_duplicate_groups(documents(spark, texts))
    assert collect_sorted_rows(groups_df, "doc_id", "keep_id") == list(
        enumerate([0, 0, 0, 3, 4, 5])
    )


def test_misra_gries_meets_error_bound_and_heavy_hitters_are_exact(spark):
    rng = random.Random(0)
    values = [int(rng.paretovariate(0.5)) for _ in range(3000)]
    digests_df = make_df(spark, "doc_id bigint, digest bigint", enumerate(values))
    exact_counts = Counter(values)

    summary = dict(
        collect_sorted_rows(misra_gries(digests_df, counters=9, block_rows=100))
    )

    assert len(summary) <= 9
    assert all(
        0 <= count - summary.get(value, 0) <= 300
        for value, count in exact_counts.items()
    )
    heavy_hitters = [
        (value, values.index(value), n)
        for value, n in sorted(exact_counts.items())
        if n > 300
    ]
    assert (
        collect_sorted_rows(find_heavy_hitter_groups(digests_df, counters=9))
        == heavy_hitters
        != []
    )


@pytest.mark.parametrize("counters", [1, 5, 1000])
def test_heavy_hitter_split_does_not_affect_result(spark, counters):
    texts = ["hot" if n % 3 == 0 else f"text {n % 70}" for n in range(300)]
    docs_df = documents(spark, texts)

    groups_df = find_exact_duplicate_groups(docs_df, counters)
    deduped_df = drop_exact_duplicates(docs_df, counters)

    assert collect_sorted_rows(
        groups_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (n, texts.index(text), texts.count(text), n == texts.index(text))
        for n, text in enumerate(texts)
    ]
    assert collect_sorted_rows(deduped_df, "doc_id") == sorted(
        {(texts.index(text),) for text in texts}
    )
    assert "Python" not in get_executed_plan(deduped_df)


def test_handles_edge_cases(spark):
    docs_df = make_edge_case_documents(spark)
    assert collect_sorted_rows(
        find_exact_duplicate_groups(docs_df), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        *[(4, 4, 2, True)] * 2,
        (6, 6, 1, True),
        (7, 7, 1, True),
    ]
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (1,),
        (3,),
        (4,),
        (6,),
        (7,),
    ]
    assert find_exact_duplicate_groups(docs_df.limit(0)).isEmpty()
