"""Learn a lexicon of toxic words using log-odds ratios with informative Dirichlet priors.

Based on Monroe, Colaresi and Quinn (Fightin' Words, 2008), with two levels: a stem's prior is the
whole sample, and a word's prior is its stem. A rare or unseen form of an insult therefore inherits
the stem's score, while a common harmless word with the same stem overrides the prior.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    greatest,
    inline,
    lit,
    log,
    sqrt,
    when,
)

from grantlake.llm.toxic_passages import Lexicon, ScoreTable
from grantlake.llm.words import split_words
from grantlake.operators.joins import splittable_join
from grantlake.session import write_work_table

# Weight of the prior, in pseudo-counts.
PRIOR_STRENGTH = 5.0
MIN_Z_SCORE = 3.0
# Smaller effects, even if statistically significant, reflect the sample's language and topic mix.
MIN_LOG_ODDS = 1.5


@dataclass(frozen=True)
class WordCounts:
    """Each word's ``toxic`` and ``clean`` document frequencies, with totals per stem."""

    rows: DataFrame
    toxic: int
    clean: int

    @classmethod
    def of(cls, examples: DataFrame, work_dir: str) -> WordCounts:
        """Count words in ``examples`` (``text``, ``is_toxic``), writing tables to ``work_dir``."""
        distinct_words_udf = arrow_udf(
            _distinct_words, "array<struct<word bigint, stem bigint>>"
        )
        word_counts = (
            examples.select("is_toxic", inline(distinct_words_udf("text")))
            .groupBy("word", "stem")
            .agg(
                expr("count_if(is_toxic) AS toxic"),
                expr("count_if(NOT is_toxic) AS clean"),
            )
        )
        sum_exprs = [
            F.sum(label).alias(f"stem_{label}") for label in ("toxic", "clean")
        ]
        word_counts = write_work_table(word_counts, f"{work_dir}/words")
        counts = splittable_join(
            word_counts, word_counts.groupBy("stem").agg(*sum_exprs), ["stem"]
        )
        counts = write_work_table(counts, f"{work_dir}/words_and_stems")
        toxic_total, clean_total = counts.agg(*sum_exprs).first()
        return cls(counts, toxic_total or 0, clean_total or 0)

    def lexicon(self, max_entries: int, without: str | None = None) -> Lexicon:
        """Build a lexicon of significantly toxic stems and words, plus other words with those stems.

        All remaining words share a background score, their pooled log-odds. Set ``without`` to
        ``toxic`` or ``clean`` to get the leave-one-out lexicon for scoring a training example of
        that class. Only the ``max_entries`` most frequent words are kept.
        """
        base_rate = (self.toxic + 1) / (self.toxic + self.clean + 2)
        counts = self.rows
        if without:
            decremented = {name: col(name) - 1 for name in (without, f"stem_{without}")}
            counts = counts.withColumns(
                {name: greatest(count, lit(0)) for name, count in decremented.items()}
            )

        stem_posterior = _Posterior(
            col("stem_toxic"), col("stem_clean"), lit(base_rate), base_rate
        )
        prior = when(stem_posterior.is_significant, stem_posterior.rate).otherwise(
            base_rate
        )
        stem_score = when(stem_posterior.is_significant, stem_posterior.log_odds)
        counts = counts.withColumns({"stem_score": stem_score, "prior": prior})
        word_posterior = _Posterior(col("toxic"), col("clean"), col("prior"), base_rate)
        entries = (
            counts.filter(word_posterior.is_significant | col("stem_score").isNotNull())
            .orderBy((col("toxic") + col("clean")).desc(), "word")
            .limit(max_entries)
            .select(
                "word",
                word_posterior.log_odds.alias("score"),
                "stem",
                "stem_score",
                "toxic",
                "clean",
            )
            .toArrow()
        )
        toxic_background_rate = 1 - entries["toxic"].to_numpy().sum() / (self.toxic + 1)
        clean_background_rate = 1 - entries["clean"].to_numpy().sum() / (self.clean + 1)
        return Lexicon(
            _build_score_table(entries.select(["word", "score"])),
            _build_score_table(entries.select(["stem", "stem_score"]).drop_null()),
            background=min(
                math.log(toxic_background_rate / clean_background_rate), -1e-3
            ),
        )


class _Posterior:
    """Posterior probability that an occurrence is in a toxic document, given counts and a prior."""

    def __init__(
        self, toxic: Column, clean: Column, prior: Column, base_rate: float
    ) -> None:
        toxic = toxic + PRIOR_STRENGTH * prior
        clean = clean + PRIOR_STRENGTH * (1 - prior)
        self.rate = toxic / (toxic + clean)
        self.log_odds = log(toxic / clean) - math.log(base_rate / (1 - base_rate))
        margin = MIN_Z_SCORE * sqrt(1 / toxic + 1 / clean)
        self.is_significant = self.log_odds >= greatest(margin, lit(MIN_LOG_ODDS))


def _build_score_table(entries: pa.Table) -> ScoreTable:
    keys, first_indices = np.unique(entries[0].to_numpy(), return_index=True)
    return ScoreTable(keys, entries[1].to_numpy()[first_indices])


def _distinct_words(texts: pa.Array) -> pa.Array:
    pairs = [np.empty((2, 0), np.int64)]
    for text in texts.to_pylist():
        words = split_words(text, keep_punctuation=False)
        hashes, first_indices = np.unique(words.hashes, return_index=True)
        pairs.append(np.array([hashes, words.stems[first_indices]]).view(np.int64))
    offsets = np.cumsum([pair.shape[1] for pair in pairs], dtype=np.int32)
    entries = pa.StructArray.from_arrays(list(np.hstack(pairs)), ["word", "stem"])
    return pa.ListArray.from_arrays(offsets, entries)
