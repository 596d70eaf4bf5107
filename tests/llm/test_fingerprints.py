import random

import pytest
from pyspark.sql.functions import array, col, transform

from grantlake.llm.columns import ngram_hashes
from grantlake.llm.fingerprints import (
    K_WORDS,
    anchor_end,
    fingerprint,
    jaccard_similarity,
    find_shared_passages,
    syncmers,
)
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import make_df, collect_sorted_rows


def compare_fingerprints(spark, text_a, text_b):
    pair_df = make_df(spark, "a string, b string", [(text_a, text_b)])
    anchors_df = pair_df.select(syncmers("a").alias("a"), syncmers("b").alias("b"))
    a, b = anchors_df.a, anchors_df.b
    are_equal = fingerprint(a) == fingerprint(b)
    return anchors_df.select(
        jaccard_similarity(a, b), find_shared_passages(a, b), are_equal
    ).first()


@pytest.mark.parametrize(("k", "s"), [(8, 2), (5, 3), (12, 4)])
def test_anchors_are_closed_syncmers(spark, k, s):
    words = [f"w{n}" for n in range(3000)]
    padded = [""] * (k - 1) + words + [""] * (k - 1)
    df = make_df(
        spark, "text string, padded array<string>", [(" ".join(words), padded)]
    )
    ends, smer_hashes = df.select(
        transform(syncmers("text", k, s), anchor_end), ngram_hashes(col("padded"), s)
    ).first()

    windows = [smer_hashes[i : i + k - s + 1] for i in range(len(padded) - k + 1)]
    assert ends == [
        i + 1
        for i, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]
    assert len(ends) / len(windows) == pytest.approx(2 / (k - s + 1), rel=0.1)
    assert (
        max(next_end - prev_end for prev_end, next_end in zip(ends, ends[1:])) <= k - s
    )


def test_finds_passage_offsets_regardless_of_context(spark):
    def make_words(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    text_a = " ".join(
        [
            make_words("a", 100),
            make_words("x", 200),
            make_words("b", 50),
            make_words("y", 60),
            "end",
        ]
    )
    text_b = " ".join(
        [
            make_words("c", 7),
            make_words("y", 60),
            make_words("d", 333),
            make_words("x", 200),
            "stop",
        ]
    )
    _, (x, y), _ = compare_fingerprints(spark, text_a, text_b)
    assert 100 <= x.start < x.start + x.words <= 300 and x.other_start == x.start + 300
    assert 350 <= y.start < y.start + y.words <= 410 and y.other_start == y.start - 343
    assert x.words > 200 - 2 * K_WORDS and y.words > 60 - 2 * K_WORDS


def test_repetitive_text_matches_itself_as_one_full_passage(spark):
    text_with_repeats = " ".join(
        f"{generate_text(n, 30)} {generate_text(0, 40)}" for n in range(1, 20)
    )
    for text in (
        text_with_repeats,
        f"{generate_text(1, 25)} " * 100,
        "again " * 50_000,
    ):
        (passage,) = compare_fingerprints(spark, text, text)[1]
        assert passage.start == passage.other_start == 0
        assert 0 <= passage.words - len(text.split()) < K_WORDS


def test_finds_every_occurrence_of_repeated_line_in_either_text(spark):
    line = " ".join(f"x{n}" for n in range(49))
    single = f"a {line} b"
    repeated = " ".join(f"c{n} {line}" for n in range(30))
    offsets = list(range(0, 1500, 50))
    assert (
        sorted(
            p.other_start - p.start
            for p in compare_fingerprints(spark, single, repeated)[1]
        )
        == offsets
    )
    assert [
        p.start - p.other_start
        for p in compare_fingerprints(spark, repeated, single)[1]
    ] == offsets


def test_passages_match_in_both_texts_and_cover_all_shared_anchors(spark):
    rng = random.Random(0)
    lines = [
        " ".join(f"w{size}.{n}" for n in range(size)) for size in (1, 2, 5, 9, 20, 31)
    ]
    text_pairs = [
        [" ".join(rng.choices(lines, k=rng.randrange(40))) for _ in "ab"]
        for _ in range(200)
    ]
    a, b = syncmers("a"), syncmers("b")
    pairs_df = make_df(
        spark, "a string, b string", [tuple(pair) for pair in text_pairs]
    )
    result_df = pairs_df.select(
        array("a", "b"), array(a, b), find_shared_passages(a, b)
    )
    for pair, anchors, passages in result_df.collect():
        words_a, words_b = (text.split() for text in pair)
        assert passages == sorted(set(passages))
        for start, other_start, num_words in passages:
            assert words_a[start:][:num_words] == words_b[other_start:][:num_words]
        for side in (0, 1):
            other_hashes = {anchor >> 32 for anchor in anchors[1 - side]}
            for end in (
                anchor & 0xFFFFFFFF
                for anchor in anchors[side]
                if anchor >> 32 in other_hashes
            ):
                start = max(end - K_WORDS, 0)
                assert any(
                    p[side] <= start and end <= p[side] + p.words for p in passages
                )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 3000)
    assert compare_fingerprints(spark, text, text.replace(" ", "\n "))[::2] == (
        1.0,
        True,
    )
    assert not compare_fingerprints(spark, text, f"{text}x")[2]
    edited = f"{generate_text(1, 2000)} {generate_text(2, 1000)}"
    assert compare_fingerprints(spark, text, edited)[0] == pytest.approx(0.5, abs=0.05)
    assert compare_fingerprints(spark, text, generate_text(2, 3000))[0] < 0.01


def test_handles_edge_cases(spark):
    docs_df = make_edge_case_documents(spark)
    fingerprints = dict(
        collect_sorted_rows(docs_df.select("doc_id", fingerprint(syncmers("text"))))
    )
    assert (
        fingerprints[1] == fingerprints[2] == fingerprints[3] == ""
        and len(set(fingerprints.values())) == 5
    )
    assert tuple(compare_fingerprints(spark, None, "")) == (1.0, [], True)
    assert tuple(compare_fingerprints(spark, None, "word")) == (0.0, [], False)
    assert compare_fingerprints(spark, "again " * 50_000, "again " * 50_000)[0] == 1.0
    assert documents(spark, []).select(syncmers("text")).isEmpty()
