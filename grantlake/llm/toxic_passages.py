"""Word-level toxicity scoring and maximal-scoring passage detection for a single text."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from grantlake.llm.words import split_words


@dataclass(frozen=True)
class ScoreTable:
    """Hash-to-score lookup table, stored as parallel arrays sorted by ``keys``."""

    keys: np.ndarray
    scores: np.ndarray

    def look_up(self, hashes: np.ndarray, defaults: np.ndarray) -> np.ndarray:
        """Return the score for each hash, falling back to its entry in ``defaults``."""
        if not len(self.keys):
            return defaults
        signed = hashes.view(np.int64)
        indices = np.searchsorted(self.keys[:-1], signed)
        return np.where(self.keys[indices] == signed, self.scores[indices], defaults)


@dataclass(frozen=True)
class Lexicon:
    """Toxic-versus-clean log-odds per word, falling back to its stem, then ``background``."""

    words: ScoreTable
    stems: ScoreTable
    background: float

    def scan(self, text: str) -> dict:
        """Return the text's ``n_words`` and maximal ``passages``, with spans in code points."""
        words = split_words(text, keep_punctuation=False)
        scores = self.stems.look_up(
            words.stems, np.full(len(words.stems), self.background)
        )
        passages = [
            (int(words.starts[start]), int(words.ends[end - 1]), total)
            for start, end, total in find_maximal_segments(
                self.words.look_up(words.hashes, scores)
            )
        ]
        return {"n_words": len(scores), "passages": passages}


class _Segment(NamedTuple):
    start: int
    end: int
    low: float
    high: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, end, sum)`` for every maximal-scoring segment.

    Uses the linear-time algorithm of Ruzzo and Tompa (1999). ``low`` and ``high`` are the prefix
    sums at a segment's start and end, and ``lower`` indexes the nearest earlier segment with a
    smaller ``low``. The two merge if the earlier one also has a smaller ``high``. Only positive
    scores can begin or end a segment, so the loop skips all others.
    """
    prefix_sums = np.concatenate(([0.0], np.cumsum(scores)))
    segments: list[_Segment] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start = i
        low = float(prefix_sums[i])
        high = float(prefix_sums[i + 1])
        lower = len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].low >= low:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].high >= high:
                break
            previous = segments[lower]
            del segments[lower:]
            start = previous.start
            low = previous.low
            lower = previous.lower
        segments.append(_Segment(start, i + 1, low, high, lower))
    return [
        (segment.start, segment.end, segment.high - segment.low) for segment in segments
    ]
