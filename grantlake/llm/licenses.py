"""License notice detection using MinHash LSH over sliding windows of each document.

Documents and templates are tokenized into lowercase three-word shingles, so matching ignores case,
punctuation and line breaks. A MinHash signature is computed for every window, and its bands are
joined to the template bands. Each candidate is verified by exact containment: the fraction of the
template's shingles found in the surrounding passage. This all runs map-side; only matches are
shuffled.

Suppose a document contains ``k`` of a template's ``m`` shingles. In a given band, the smallest of
those ``k`` hashes is the minimum of both the template and an enclosing window unless one of
``m - k + WINDOW_SIZE - 1`` other shingles hashes lower. A band therefore collides with probability
at least ``k / (m + WINDOW_SIZE - 1)``, and each template gets enough bands to meet the requested
false negative rate. Each band has one row because a short notice covers little of its window.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log1p,
    lower,
    min_by,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from grantlake.llm.columns import index_range, null_to_empty, ngram_hashes
from grantlake.llm.license_notices import NOTICES
from grantlake.session import create_literal_df

SHINGLE_WORDS = 3
WINDOW_SIZE = 8
WINDOW_STRIDE = 4


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-5,
) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses`` and the supporting ``matches`` for each input row.

    A template is detected if a passage up to twice its length contains at least
    ``min_containment`` of its shingles, with a false negative rate of at most
    ``miss_probability``. ``matches`` holds the best passage per license, from ``start_word`` to
    ``end_word`` (exclusive). Related licenses differ by only a word or two, so a match is dropped
    if it overlaps one with higher containment.

    Null and empty texts have no matches, and long texts are scanned in full. Ties go to the
    earliest passage. Rows with the same ``doc_id``, including null, share their matches. Other
    columns are ignored, and empty input returns an empty result.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "min_containment and miss_probability must lie between 0 and 1"
        )
    templates = plan_bands(
        docs.sparkSession, notices, min_containment, miss_probability
    )
    min_template_size, num_bands = templates.agg(
        F.min(F.size("template")), F.max("bands")
    ).first()
    if not min_template_size:
        raise ValueError(f"notices are needed, each of at least {SHINGLE_WORDS} words")

    # Only the notice templates are broadcast, so the broadcast doesn't grow with the corpus.
    candidates = _compute_window_bands(docs, num_bands).join(
        broadcast(_compute_template_bands(templates)), "minhash"
    )
    match_order = expr("struct(-match.containment, match.start_word, -match.end_word)")
    matches_by_doc = (
        _verify_candidate_passages(candidates, min_containment)
        .select("doc_id", "license", _build_match().alias("match"))
        .groupBy("doc_id", "license")
        .agg(min_by("match", match_order).alias("match"))
        .groupBy(col("doc_id").alias("matched_id"))
        .agg(sort_array(collect_list("match")).alias("matches"))
    )
    return (
        docs.select("doc_id")
        .join(matches_by_doc, expr("doc_id <=> matched_id"), "left")
        .select(
            "doc_id", _keep_best_matches(coalesce("matches", array())).alias("matches")
        )
        .select("doc_id", col("matches.license").alias("licenses"), "matches")
    )


def plan_bands(
    spark: SparkSession,
    notices: Mapping[str, Sequence[str]],
    min_containment: float,
    miss_probability: float,
) -> DataFrame:
    """Return each notice's ``license``, distinct shingles (``template``) and number of ``bands``."""
    notice_rows = [
        {"license": name, "text": text} for name in notices for text in notices[name]
    ]
    size = F.size("template")
    collision_prob = greatest(size * min_containment, lit(1)) / (size + WINDOW_SIZE - 1)
    num_bands = ceil(math.log(miss_probability) / log1p(-collision_prob))
    return (
        create_literal_df(spark, notice_rows, {"license": "string", "text": "string"})
        .select("license", array_distinct(_hash_shingles("text")).alias("template"))
        .withColumn("bands", num_bands.cast("int"))
    )


def _hash_shingles(text_col: str) -> Column:
    words = regexp_extract_all(lower(null_to_empty(text_col)), lit(r"[\p{L}\p{N}]+"), 0)
    return ngram_hashes(words, SHINGLE_WORDS)


def _compute_template_bands(templates: DataFrame) -> DataFrame:
    """Compute a ``minhash`` per template and band, seeded so values only match within a band."""
    minhash = array_min(
        transform("template", lambda shingle: xxhash64("band", shingle))
    )
    banded = templates.withColumn("band", explode(index_range(col("bands"))))
    return banded.select("license", "template", minhash.alias("minhash"))


def _compute_window_bands(docs: DataFrame, num_bands: int) -> DataFrame:
    """Return one row per window and band. Whole-stage codegen avoids materializing these rows."""
    window = [get("shingles", col("start") + offset) for offset in range(WINDOW_SIZE)]
    return (
        docs.select("doc_id", _hash_shingles("text").alias("shingles"))
        .withColumn("start", explode(index_range(F.size("shingles"), WINDOW_STRIDE)))
        .withColumn("band", explode(index_range(lit(num_bands))))
        .withColumn(
            "minhash", least(*[xxhash64("band", shingle) for shingle in window])
        )
    )


def _verify_candidate_passages(
    candidates: DataFrame, min_containment: float
) -> DataFrame:
    """Return the ``passage`` around each candidate window if it meets ``min_containment``.

    ``first`` is the index of the passage's first shingle. This avoids higher-order functions and
    ends in an aggregation so that it stays within whole-stage codegen. Otherwise, every
    materialized row would carry a copy of its document's shingles.
    """
    margin = 2 * F.size("template")
    start_idx = greatest(col("start") - margin, lit(0))
    passage = F.slice(
        "shingles", start_idx + 1, col("start") + WINDOW_SIZE + margin - start_idx
    )
    containment = F.size(array_intersect("passage", "template")) / F.size("template")
    return (
        candidates.withColumns({"first": start_idx, "passage": passage})
        .select("doc_id", "license", "template", "first", "passage")
        .withColumn("containment", containment)
        .filter(col("containment") >= min_containment)
        .distinct()
    )


def _build_match() -> Column:
    """Build a struct of a passage's license, containment and matched word range."""

    def match_position(shingle: Column, index: Column) -> Column:
        return when(array_contains("template", shingle), col("first") + index)

    positions = transform("passage", match_position)
    start_word = array_min(positions)
    end_word = array_max(positions) + SHINGLE_WORDS
    return struct(
        "license",
        "containment",
        start_word.alias("start_word"),
        end_word.alias("end_word"),
    )


def _keep_best_matches(matches: Column) -> Column:
    def outranks(other: Column, match: Column) -> Column:
        overlaps = (other.start_word < match.end_word) & (
            match.start_word < other.end_word
        )
        return overlaps & (other.containment > match.containment)

    return F.filter(
        matches, lambda match: ~exists(matches, lambda other: outranks(other, match))
    )
