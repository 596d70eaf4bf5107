import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from grantlake.llm import queries
from grantlake.llm.mixing import (
    mix_sources,
    assign_schedules_round_robin,
    schedule_inverse_cdf,
)
from tests.llm.corpus import SCHEMA, make_edge_case_documents
from tests.support import make_df, collect_sorted_rows, settings


def make_corpus(spark, **doc_counts):
    rng = random.Random(0)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_df(
        spark,
        SCHEMA,
        [(n, "w " * rng.randint(1, 19), s) for n, s in enumerate(sources)],
    )


def make_schedules(spark, **weights):
    return make_df(spark, "source string, weights array<double>", weights.items())


def compute_expected_targets(sizes, weights, budget, max_epochs):
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while unallocated := sizes.keys() - targets.keys():
        allocations = {
            name: remaining_budget
            * weights[name]
            / sum(weights[n] for n in unallocated)
            for name in unallocated
        }
        capped = {
            n: max_epochs * sizes[n]
            for n in unallocated
            if allocations[n] > max_epochs * sizes[n]
        }
        targets |= capped or allocations
        remaining_budget -= sum(capped.values())
    return targets


def test_sample_corpus_meets_source_targets(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = queries.read_corpus_table(spark, data_dir).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for doc in docs:
        sizes[doc.source] += len(doc.text.split())
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = compute_expected_targets(sizes, weights, 1.5, 2)

    allocations = queries.curriculum_shares(spark, data_dir).collect()

    assert sorted(row.doc_id for row in allocations) == sorted(
        doc.doc_id for doc in docs
    )
    for row in allocations:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.01)


def test_redistributes_excess_budget_until_no_source_exceeds_max_epochs(spark):
    docs_df = make_corpus(spark, tiny=5, small=60, large=300, unscheduled=10)
    weights = {"tiny": 5, "small": 2, "large": 2, "unscheduled": 0}
    mix = mix_sources(
        docs_df,
        make_schedules(spark, tiny=[5], small=[1, 3], large=[2]),
        1.2,
        max_epochs=2,
    )

    sources = mix.sources.collect()
    expected = compute_expected_targets(
        {row.source: row.source_size for row in sources}, weights, 1.2, 2
    )
    assert {row.source: row.target for row in sources} == pytest.approx(expected)
    word_counts = Counter()
    for row in mix.rows.collect():
        word_counts[row.source] += len(row.text.split())
    assert all(word_counts[row.source] == row.source_taken for row in sources)
    assert all(abs(row.source_taken - row.target) <= 1 for row in sources)


def test_order_follows_schedules_regardless_of_partitioning(spark):
    docs_df = make_corpus(spark, early=500, late=500)
    schedules_df = make_schedules(spark, early=[1, 0], late=[0, 1])
    ordered_rows = mix_sources(
        docs_df, schedules_df, budget=1.5, max_epochs=2
    ).placed.collect()

    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    for quarter, expected_fraction in enumerate([7 / 8, 5 / 8, 3 / 8, 1 / 8]):
        quarter_sources = [
            row.row.source for row in ordered_rows if int(row.position * 4) == quarter
        ]
        assert quarter_sources.count("early") / len(quarter_sources) == pytest.approx(
            expected_fraction, abs=0.04
        )
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        repartitioned_mix = mix_sources(
            docs_df.repartition(5), schedules_df, budget=1.5, max_epochs=2
        )
        assert repartitioned_mix.placed.collect() == ordered_rows


def test_schedule_inverse_cdf_matches_numerical_integration(spark):
    weights = [0.0, 0.0, 4.0, 4.0, 1.0]
    fractions_df = spark.range(1, 20).select((col("id") / 20).alias("share"))
    times_df = fractions_df.select(
        "share", schedule_inverse_cdf(lit(weights), fractions_df.share)
    )
    for fraction, time in collect_sorted_rows(times_df):
        grid = np.linspace(0, 1, 100_001)
        density = np.interp(grid, np.linspace(0, 1, 5), weights)
        assert density[grid <= time].sum() / density.sum() == pytest.approx(
            fraction, abs=1e-4
        )


def test_handles_edge_cases(spark):
    docs_df = make_edge_case_documents(spark)
    schedules_df = assign_schedules_round_robin(docs_df, [[1], [2]])
    assert collect_sorted_rows(schedules_df) == [
        (None, [1.0]),
        ("a", [1.0]),
        ("b", [2.0]),
    ]
    mixed_df = mix_sources(docs_df, schedules_df, budget=5, max_epochs=2).rows
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        None: 2,
        4: 4,
        6: 2,
        7: 2,
    }
    assert mix_sources(docs_df.limit(0), schedules_df).rows.isEmpty()
    with pytest.raises(Exception, match="not negative"):
        mix_sources(docs_df, make_schedules(spark, a=[1, -1]))
