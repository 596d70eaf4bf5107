from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from grantlake.llm.shingle_counts import FAN_OUT, ShuffleStage, unpack_totals
from grantlake.llm.shingle_profiles import (
    GROUP_BYTES,
    SimilarityConfig,
    build_shingle_profiles,
)
from grantlake.session import distribute_package
from tests.llm.corpus import documents, generate_text


@pytest.fixture(autouse=True)
def library_on_workers(spark):
    distribute_package(spark)


@pytest.mark.parametrize(("fan_out", "hops"), [(23, 1), (5, 2), (3, 3)])
def test_each_group_receives_global_counts_for_its_hashes(spark, fan_out, hops):
    rng = np.random.default_rng(0)
    hash_pool = rng.integers(0, 1 << 64, 2000, np.uint64)
    shared_hashes = np.array([0, (1 << 64) - 1], np.uint64)
    hashes_by_group = [
        np.append(rng.choice(hash_pool, 40 * group), shared_hashes)
        for group in range(23)
    ]
    expected_counts = Counter(np.concatenate(hashes_by_group).tolist())
    stage = ShuffleStage.first(len(hashes_by_group), fan_out)

    requests = [
        stage.ask(group, *np.unique(hashes, return_counts=True))
        for group, hashes in enumerate(hashes_by_group)
    ]
    responses = stage.answers(
        spark.createDataFrame(pa.concat_tables(requests))
    ).toArrow()

    assert stage.later_hops == hops - 1 and max(map(len, requests)) <= fan_out
    for group, hashes in enumerate(hashes_by_group):
        totals = unpack_totals(responses.filter(pc.field("asker") == group))
        assert totals.tolist() == [
            expected_counts[value] for value in sorted(set(hashes.tolist()))
        ]


@pytest.mark.parametrize("corpus_bytes", [10**11, 10**12, 10**14])
def test_request_count_and_size_stay_bounded_as_corpus_grows(corpus_bytes):
    hashes = np.sort(
        np.random.default_rng(0).integers(0, 1 << 64, GROUP_BYTES // 6, np.uint64)
    )
    num_groups = corpus_bytes // GROUP_BYTES
    stage = ShuffleStage.first(num_groups)

    requests = stage.ask(num_groups - 1, hashes, np.ones(len(hashes)))

    assert 0.99 * stage.fan <= len(requests) <= stage.fan <= FAN_OUT
    assert requests.nbytes < 12 * len(hashes)


def test_profiles_are_independent_of_shuffle_stage_count(spark):
    docs_df = documents(
        spark,
        [
            f"{generate_text(n % 15, 150)} {generate_text(100 + n, 5)}"
            for n in range(60)
        ],
    )

    def collect_profiles(**shuffle_options):
        return (
            build_shingle_profiles(docs_df, SimilarityConfig(), **shuffle_options)
            .toArrow()
            .sort_by("doc_id")
        )

    single_stage_profiles = collect_profiles()
    assert (
        len(single_stage_profiles) == 60
        and collect_profiles(group_bytes=3000, fan_out=5) == single_stage_profiles
    )
