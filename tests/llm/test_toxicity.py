"""These tests use invented words in place of real insults."""

import random

import numpy as np
import pytest

from grantlake.llm import queries
from grantlake.llm.toxic_passages import find_maximal_segments
from grantlake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["zorgo", "zorgling", "zorgish", "blarf"]


def compute_expected_segments(scores, offset=0):
    """Find the maximum-sum segment (ties: shortest, then earliest) and recurse on both sides."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    if max(scores, default=0) <= 0:
        return []
    start, end = max(
        spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1])
    )
    best = (offset + start, offset + end, sum(scores[start:end]))
    left, right = scores[:start], scores[end:]
    return [
        *compute_expected_segments(left, offset),
        best,
        *compute_expected_segments(right, offset + end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    clean = [generate_text(n, 100) + " zorgonian" * (n < 30) for n in range(200)]
    toxic = [
        f"{generate_text(n, 100)} {' '.join(rng.choices(INSULTS, k=3))}"
        for n in range(200, 240)
    ]
    toxic += [f"{generate_text(999, 100)} bystander blarf zorgo"] * 30
    labels_df = make_df(
        spark, LABELS_SCHEMA, enumerate([0] * len(clean) + [1] * len(toxic))
    )
    return fit_toxicity(documents(spark, clean + toxic), labels_df)


def test_linear_scan_finds_all_maximal_segments():
    rng = random.Random(0)
    for _ in range(500):
        scores = [float(rng.randint(-6, 4)) for _ in range(rng.randrange(25))]
        assert find_maximal_segments(np.array(scores)) == compute_expected_segments(
            scores
        )


def test_classifies_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    scored_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(
        collect_sorted_rows(scored_df.groupBy("toxic").avg("predicted"))
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_locates_all_toxic_passages_in_long_text(spark, model):
    toxic_passages = ["Blarf, “zorgo” w1 zorgish", "zorgling w2 w3 blarf blarf"]
    text = f"{generate_text(1, 30_000)} {toxic_passages[0]} {generate_text(2, 30_000)} {toxic_passages[1]}!"
    (row,) = score_toxicity(documents(spark, [text]), model).collect()
    assert [
        text[passage.start : passage.end] for passage in row.passages
    ] == toxic_passages
    assert row.score > 0.9


def test_flags_unseen_words_by_stem_but_not_benign_or_duplicated_words(spark, model):
    words = ["zorgful", "zorgonian", "bystander"]
    docs_df = documents(
        spark, [f"{generate_text(7, 50)} {word} {word} {word}" for word in words]
    )
    assert collect_sorted_rows(drop_toxic(docs_df, model), "doc_id") == [(1,), (2,)]


def test_same_passage_scores_lower_in_longer_text(spark, model):
    docs_df = documents(
        spark,
        [
            f"blarf blarf {generate_text(1, num_words)}"
            for num_words in (10, 1000, 100_000)
        ],
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(docs_df, model), "doc_id", "score"
        )
    ]
    assert scores[0] > scores[1] > scores[2]


def test_handles_edge_case_rows(spark, model):
    docs_df = make_edge_case_documents(spark)
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for score in scores
    )
    assert collect_sorted_rows(drop_toxic(docs_df, model)) == collect_sorted_rows(
        docs_df
    )
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 1), (4, 1), (4, 0), (6, None), (None, 1)]])
def test_drops_nothing_when_training_data_lacks_a_class(spark, labels):
    docs_df = make_edge_case_documents(spark)
    untrained_model = fit_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert drop_toxic(docs_df, untrained_model).count() == len(EDGE_CASE_ROWS)
