"""Document toxicity scoring based on maximal-scoring passages.

Each word is scored by its log-odds of appearing in toxic versus clean text, and one linear scan
finds all maximal-scoring passages. This detects a short toxic passage in a text of any length.

Clean text also has such passages, and their number grows with its length. Following Karlin and
Altschul (1990), the maximum passage score in ``n`` words has the extreme-value distribution
``1 - exp(-K n exp(-lambda x))``. Fitting its parameters to the clean examples gives each passage
a p-value. A document's evidence is the total surprisal (``-ln p``) of its significant passages,
which logistic calibration converts to a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrow_udf,
    broadcast,
    col,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from grantlake.llm.columns import let, null_to_empty
from grantlake.llm.toxic_lexicon import MIN_LOG_ODDS, WordCounts
from grantlake.llm.toxic_passages import Lexicon
from grantlake.llm.words import hash_shingles, split_words
from grantlake.session import (
    checkpoint_to_shared_dir,
    get_shared_dir,
    distribute_package,
    write_work_table,
)
from grantlake.sources.files import temporary_folder

SIGNIFICANCE_LEVEL = 0.01

# The distribution only holds for long texts. Clamp the word count to this minimum so that a
# single borderline word cannot flag a short text as toxic.
_MIN_TEXT_LENGTH = 100

_PASSAGE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "passages": pa.list_(_PASSAGE_TYPE)}
)


@dataclass(frozen=True)
class ExtremeValueParams:
    """Per-word ``rate`` and exponential ``decay`` of clean passages above ``MIN_LOG_ODDS``."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, scans: DataFrame) -> ExtremeValueParams:
        """Estimate both parameters from clean-text passages, smoothed with one pseudo-observation.

        The prior uses the theoretical ``decay`` of 1, which keeps estimates stable on tiny samples.
        """
        scores = F.filter("scan.passages.log_odds", lambda score: score >= MIN_LOG_ODDS)
        excess = aggregate(
            scores, lit(0.0), lambda acc, score: acc + score - MIN_LOG_ODDS
        )
        totals = scans.agg(
            F.sum(size(scores)), F.round(F.sum(excess), 6), F.sum("scan.n_words")
        )
        n_passages, excess, n_words = totals.fillna(0).first()
        return cls(
            rate=(n_passages + 1) / (n_words + 1000),
            decay=(n_passages + 1) / (excess + 1),
        )

    def surprise(self, log_odds: Column, n_words: Column) -> Column:
        """Return ``-ln p`` of a passage reaching ``log_odds`` in a clean text of ``n_words``."""
        n_passages = self.rate * greatest(n_words, lit(_MIN_TEXT_LENGTH))
        log_expected = log(n_passages) - self.decay * (log_odds - MIN_LOG_ODDS)
        exact = -log(-expm1(-exp(log_expected)))
        return when(log_expected < -30, -log_expected).otherwise(exact)

    def evidence(self, scan: Column) -> Column:
        """Sum the surprisal of significant passages, falling back to the maximum surprisal."""

        def combine(surprisals: Column) -> Column:
            significant = F.filter(surprisals, lambda x: exp(-x) <= SIGNIFICANCE_LEVEL)
            total = aggregate(significant, lit(0.0), lambda acc, x: acc + x)
            return greatest(total, array_max(surprisals))

        per_passage = transform(
            scan.passages, lambda p: self.surprise(p.log_odds, scan.n_words)
        )
        return let(per_passage, combine)

    def significant_passages(self, scan: Column) -> Column:
        """Return the statistically significant passages, each with its ``p_value``."""

        def with_p_value(passage: Column) -> Column:
            surprisal = self.surprise(passage.log_odds, scan.n_words)
            return passage.withField("p_value", exp(-surprisal))

        return F.filter(
            transform(scan.passages, with_p_value),
            lambda p: p.p_value <= SIGNIFICANCE_LEVEL,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated toxicity model with logit ``intercept + slope * ln(1 + evidence)``."""

    lexicon: Lexicon
    extremes: ExtremeValueParams
    intercept: float
    slope: float

    def score(self, scan: Column) -> Column:
        """Return the probability that the scanned text is toxic."""
        logit = self.intercept + self.slope * log1p(self.extremes.evidence(scan))
        return 1 / (1 + exp(-logit))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_entries: int = 500_000,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_examples`` labels are sampled by hash, and the lexicon holds at most
    ``max_entries`` words; these limits bound the two broadcasts. Exact and near duplicates count
    once, so that a heavily duplicated text cannot bias its words' scores. Calibration uses
    leave-one-out counts, so each example is scored like an unseen document.

    Null labels are ignored, and a document with conflicting labels is treated as toxic. Unless
    both classes are present, the model learns nothing and every text scores below 0.5.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    with temporary_folder(spark, get_shared_dir(spark)) as temp_dir:
        examples = _sample_distinct_examples(docs, labels, max_examples)
        examples = write_work_table(examples, f"{temp_dir}/examples")
        counts = WordCounts.of(examples, temp_dir)
        calibration = _calibrate(examples, counts, max_entries)
        return ToxicityModel(counts.lexicon(max_entries), *calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the significant ``passages`` for each row.

    Each passage has ``start`` and ``end`` in code points, ``log_odds`` and ``p_value``. Scores
    depend only on the text, which is never truncated. Null and empty texts get the lowest score,
    duplicate rows get identical scores, and empty input produces empty output.
    """
    scanned = docs.select(
        "doc_id", _scan(docs.sparkSession, model.lexicon).alias("scan")
    )
    return scanned.select(
        "doc_id",
        model.score(col("scan")).alias("score"),
        model.extremes.significant_passages(col("scan")).alias("passages"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    scan = _scan(docs.sparkSession, model.lexicon).alias("scan")
    scanned = docs.select(struct("*").alias("row"), scan)
    return scanned.where(model.score(col("scan")) < threshold).select("row.*")


def _scan(spark: SparkSession, lexicon: Lexicon) -> Column:
    distribute_package(spark)
    lexicon_bc = spark.sparkContext.broadcast(lexicon)

    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [lexicon_bc.value.scan(text) for text in texts.to_pylist()],
            _SCAN_RESULT_TYPE,
        )

    return arrow_udf(scan_texts, from_arrow_type(_SCAN_RESULT_TYPE))(
        null_to_empty("text")
    )


def _sample_distinct_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("is_toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    dedup_window = Window.partitionBy("family", "is_toxic").orderBy("doc_id", "text")
    return (
        docs.select("doc_id", null_to_empty("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("family", arrow_udf(_near_duplicate_key, "bigint")("text"))
        .withColumn("place", row_number().over(dedup_window))
        .where("place = 1")
        .select("text", "is_toxic")
    )


def _near_duplicate_key(texts: pa.Array) -> pa.Array:
    """Sum the three smallest shingle hashes into a key that near duplicates usually share."""
    word_hashes = (
        split_words(text, keep_punctuation=False).hashes for text in texts.to_pylist()
    )
    keys = [np.unique(hash_shingles(hashes, 5))[:3].sum() for hashes in word_hashes]
    return pa.array(np.array(keys, np.uint64).view(np.int64))


def _calibrate(
    examples: DataFrame, counts: WordCounts, max_entries: int
) -> tuple[ExtremeValueParams, float, float]:
    """Fit the clean examples' extreme-value parameters, then the logistic intercept and slope."""

    def scan_leave_one_out(label: str) -> DataFrame:
        scan = _scan(examples.sparkSession, counts.lexicon(max_entries, without=label))
        class_examples = examples.where(col("is_toxic") == (label == "toxic"))
        return class_examples.select("is_toxic", scan.alias("scan"))

    scans = checkpoint_to_shared_dir(
        scan_leave_one_out("toxic").unionByName(scan_leave_one_out("clean"))
    )
    params = ExtremeValueParams.fit(scans.where("NOT is_toxic"))
    log_evidence = F.round(log1p(params.evidence(col("scan"))), 2).alias("level")
    histogram = (
        scans.select(log_evidence, "is_toxic")
        .groupBy("level", "is_toxic")
        .count()
        .collect()
    )
    return params, *_fit_logistic(sorted(histogram))


def _fit_logistic(histogram: list[tuple[float, bool, int]]) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method, using Platt's smoothed targets.

    Both are clamped so that the curve is non-decreasing and zero evidence scores below 0.5.
    """
    log_evidence, is_toxic, counts = np.array(histogram, float).reshape(-1, 3).T
    n_toxic = counts @ is_toxic
    n_clean = counts @ (1 - is_toxic)
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.array([np.ones_like(log_evidence), log_evidence])
    ridge = 1e-3
    coefficients = np.zeros(2)
    for _ in range(200):
        fitted = (1 + np.tanh(coefficients @ features / 2)) / 2
        gradient = features @ (counts * (fitted - targets)) + ridge * coefficients
        hessian = (
            features * counts * fitted * (1 - fitted)
        ) @ features.T + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return min(float(coefficients[0]), -0.1), max(float(coefficients[1]), 0.0)
