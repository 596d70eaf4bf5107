import random
import re

import pytest

from grantlake.llm.license_notices import NOTICES
from grantlake.llm.licenses import WINDOW_SIZE, plan_bands, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_executed_plan, collect_sorted_rows

ALL_NOTICES = [(name, text) for name in NOTICES for text in NOTICES[name]]


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_detects_every_notice_at_every_offset_and_distinguishes_similar_licenses(spark):
    cases = [
        (name, text, offset)
        for name, text in ALL_NOTICES
        for offset in range(WINDOW_SIZE)
    ]
    texts = [
        f"{generate_text(1, offset)}\n{text.upper()} {generate_text(2, offset)}"
        for _, text, offset in cases
    ]
    result_df = scan_licenses(documents(spark, texts))
    assert collect_sorted_rows(
        result_df, "doc_id", "licenses", "matches[0].start_word"
    ) == [(doc_id, [name], offset) for doc_id, (name, _, offset) in enumerate(cases)]
    assert "Python" not in get_executed_plan(result_df)


def test_corrupted_notice_matches_agree_with_brute_force(spark):
    # Real license text, with some words intentionally replaced.
    notices = {
        name: [max(NOTICES[name], key=len)] for name in ("MIT", "ISC", "BSD-3-Clause")
    }
    rng, texts = random.Random(0), []
    for seed in range(200):
        words = rng.choice(list(notices.values()))[0].split()
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = "damaged"
        texts.append(
            " ".join([generate_text(seed, seed), *words, generate_text(seed, 30)])
        )

    expected = [
        (doc_id, name, containment)
        for doc_id, text in enumerate(texts)
        for name, (notice,) in notices.items()
        if (
            containment := len(shingles(text) & shingles(notice))
            / len(shingles(notice))
        )
        >= 0.8
    ]
    matches_df = scan_licenses(documents(spark, texts), notices).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert (
        collect_sorted_rows(matches_df, "doc_id", "license", "containment") == expected
    )
    assert 50 < len(expected) < 150


def test_each_template_has_enough_bands(spark):
    for size, bands in collect_sorted_rows(
        plan_bands(spark, NOTICES, 0.8, 1e-5), "size(template)", "bands"
    ):
        assert (1 - max(0.8 * size, 1) / (size + WINDOW_SIZE - 1)) ** bands <= 1e-5


def test_detects_multiple_licenses_anywhere_in_long_text(spark):
    text = f"All rights reserved. {generate_text(1, 100_000)} Released under the MIT License."
    result_df = scan_licenses(
        documents(spark, [text, "Released under the weather, MIT has a license"])
    )
    assert collect_sorted_rows(result_df, "licenses") == [
        ([],),
        (["LicenseRef-All-Rights-Reserved", "MIT"],),
    ]


def test_long_text_of_repeated_notices_fits_in_memory(spark):
    result_df = scan_licenses(documents(spark, ["All rights reserved. " * 10_000]))
    assert collect_sorted_rows(result_df, "licenses") == [
        (["LicenseRef-All-Rights-Reserved"],)
    ]


def test_handles_edge_cases(spark):
    docs_df = make_edge_case_documents(spark)
    assert collect_sorted_rows(scan_licenses(docs_df), "licenses", "matches") == [
        ([], [])
    ] * len(EDGE_CASE_ROWS)
    assert scan_licenses(docs_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(docs_df, {"short": ["two words"]})
