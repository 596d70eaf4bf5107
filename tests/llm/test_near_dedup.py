import itertools
import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest

from grantlake.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from grantlake.llm.shingle_profiles import SimilarityConfig, build_shingle_profiles
from grantlake.llm.weighted_minhash import compute_minhash_signature
from grantlake.llm.words import split_words
from grantlake.session import distribute_package
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import get_executed_plan, collect_sorted_rows


def compute_shingle_weights(texts, capped=False):
    shingle_counts = []
    for words in (text.lower().split() for text in texts):
        shingle_counts.append(
            Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        )
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    min_freqs = [
        statistics.median_high(map(doc_freq.get, counts)) if capped else 1
        for counts in shingle_counts
    ]
    return [
        {
            shingle: (1 + math.log(term_freq))
            * math.sqrt(1 + math.log(len(texts) / max(doc_freq[shingle], min_freq)))
            for shingle, term_freq in counts.items()
        }
        for counts, min_freq in zip(shingle_counts, min_freqs)
    ]


def cluster_by_brute_force(texts):
    labels = list(range(len(texts)))
    weightings = [compute_shingle_weights(texts, capped) for capped in (False, True)]
    pairs = [itertools.combinations(enumerate(weights), 2) for weights in weightings]
    for (i, left), (j, right) in itertools.chain(*pairs):
        intersection = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right
        )
        if intersection >= 0.8 * (
            sum(left.values()) + sum(right.values()) - intersection
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Variants on both sides of the threshold, chains of successive edits, and unrelated texts."""
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(0, 200), rng.randint(0, 5), rng)
        for _ in range(70)
    ]
    for seed in range(1, 9):
        texts.append(generate_text(seed % 5, 200))
        for _ in range(8):
            texts.append(apply_random_edits(texts[-1], rng.randint(2, 4), rng))
    texts += [generate_text(seed, 40) for seed in range(100, 130)] + [
        "two words",
        "Two  words",
        "two",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("slice_shingles", [500_000, 3_000], ids=["whole", "sliced"])
def test_clusters_match_brute_force(spark, texts, slice_shingles):
    expected = cluster_by_brute_force(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), slice_shingles=slice_shingles
    )
    assert collect_sorted_rows(clusters_df) == [
        (n, label, n == label) for n, label in enumerate(expected)
    ]
    assert 40 < len(set(expected)) < len(texts) - 40


def make_distinct_words(prefix, count):
    return " ".join(f"{prefix}{n}" for n in range(count))


@pytest.mark.parametrize("slice_shingles", [500_000, 20_000], ids=["whole", "sliced"])
def test_finds_near_duplicates_regardless_of_cluster_size(spark, slice_shingles):
    # Synthetic texts. Four edited words give a Jaccard similarity of 0.81; five give 0.77.
    def make_variant(prefix, variant_id, num_edits):
        words = make_distinct_words(prefix, 200).split()
        for edit in range(num_edits):
            words[10 + 35 * edit + variant_id % 30] = f"edit{variant_id}"
        return " ".join(words)

    texts, expected = [], []
    for prefix, num_copies in [("few", 1), ("many", 300)]:
        original_id = len(texts)
        texts += [
            make_variant(prefix, 0, 0),
            *[make_variant(prefix, n, 4) for n in range(num_copies)],
            make_variant(prefix, 999, 5),
        ]
        expected += [original_id] * (num_copies + 1) + [len(texts) - 1]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), slice_shingles=slice_shingles
    )
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id") == list(
        enumerate(expected)
    )


def test_boilerplate_does_not_merge_or_split_clusters(spark):
    # Synthetic texts. Boilerplate is just over half of the second-to-last and just under half of the last.
    bodies = [make_distinct_words(f"own{n}x", 40) for n in range(60)]
    bodies += [make_distinct_words("story", 94), make_distinct_words("story", 98)]
    texts = [f"{make_distinct_words('stock', 100)} {body}" for body in bodies]
    clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id") == list(
        enumerate([*range(61), 60])
    )


def test_weights_use_exact_document_frequencies_across_groups(spark, texts):
    distribute_package(spark)
    profiles_df = build_shingle_profiles(
        documents(spark, texts), SimilarityConfig(), group_bytes=4000
    )
    expected = [sum(weights.values()) for weights in compute_shingle_weights(texts)]
    totals = dict(collect_sorted_rows(profiles_df, "doc_id", "total_weight"))
    assert len(totals) > 100
    assert totals == pytest.approx({doc_id: expected[doc_id] for doc_id in totals})
    assert "ReusedExchange" in get_executed_plan(profiles_df)


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_minhash_match_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(0)
    shingles = rng.integers(1 << 64, size=300, dtype=np.uint64)
    weights_a = rng.lognormal(0, 1, 300).astype(np.float32)
    weights_b = (weights_a * rng.lognormal(0, spread, 300)).astype(np.float32)
    matches = compute_minhash_signature(
        shingles, weights_a, 4000
    ) == compute_minhash_signature(shingles, weights_b, 4000)
    jaccard = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert matches.mean() == pytest.approx(jaccard, abs=0.03)


def test_word_hashes_in_long_text_match_standalone_hashes():
    text = generate_text(1, 60_000).replace("w1 ", "É1,\n")
    words = split_words(text, keep_punctuation=True)
    assert [
        text[start:end] for start, end in zip(words.starts, words.ends)
    ] == text.split()
    hash_by_word = {
        word: split_words(word.lower(), True).hashes[0] for word in set(text.split())
    }
    assert words.hashes.tolist() == [hash_by_word[word] for word in text.split()]
    assert len(set(hash_by_word.values())) == len(hash_by_word)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    expected = [(None, None), (1, 1), (2, 1), (3, 1), (4, 4), (4, 4), (6, 6), (7, 7)]
    assert (
        collect_sorted_rows(cluster_near_duplicates(docs_df), "doc_id", "class_id")
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (4,),
        (6,),
        (7,),
    ]
    assert cluster_near_duplicates(docs_df.limit(0)).isEmpty()
