"""NumPy tokenization and word hashing for operators that process Arrow batches."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

# Chunk size in code points. A word longer than one chunk is split into multiple words.
_STRETCH = 1 << 16

_HASH_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(_STRETCH, _HASH_BASE, np.uint64))
_INVERSE_POWERS = np.cumprod(np.full(_STRETCH, pow(_HASH_BASE, -1, 1 << 64), np.uint64))

STEM_LENGTH = 4


class HashedWords(NamedTuple):
    """Each word's hash, stem hash (first ``STEM_LENGTH`` characters) and span in code points."""

    hashes: np.ndarray
    stems: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split_words(text: str, keep_punctuation: bool) -> HashedWords:
    """Split ``text`` into lowercase words and return their hashes and spans.

    With ``keep_punctuation``, only whitespace separates words; otherwise words are runs of
    letters, marks and digits.
    """
    parts, offset = [], 0
    while not parts or offset < len(text):
        chunk = text[offset : offset + _STRETCH]
        words, consumed = _split_chunk(chunk, keep_punctuation), len(chunk)
        may_be_truncated = (
            offset + consumed < len(text)
            and len(words.ends)
            and words.ends[-1] == consumed
        )
        if may_be_truncated and words.starts[-1] > 0:
            words, consumed = HashedWords(*(field[:-1] for field in words)), int(
                words.starts[-1]
            )
        parts.append(
            words._replace(starts=words.starts + offset, ends=words.ends + offset)
        )
        offset += consumed
    return (
        parts[0] if len(parts) == 1 else HashedWords(*map(np.concatenate, zip(*parts)))
    )


def hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each run of ``shingle_size`` words. Shorter or empty input yields a single hash."""
    shingles = np.zeros(max(len(word_hashes) - shingle_size + 1, 1), np.uint64)
    for offset in range(min(shingle_size, len(word_hashes))):
        shingles = (
            shingles * np.uint64(_HASH_BASE)
            + word_hashes[offset : offset + len(shingles)]
        )
    return splitmix64(shingles)


def _split_chunk(chunk: str, keep_punctuation: bool) -> HashedWords:
    """Tokenize a chunk, computing polynomial hashes from prefix sums to avoid a per-word loop."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    letters = _build_lowercase_table(keep_punctuation).take(code_points)
    in_word = np.zeros(len(letters) + 2, bool)
    in_word[1:-1] = letters
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    prefix_sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(letters * _POWERS[: len(letters)], out=prefix_sums[1:])
    hash_ends = np.array([ends, np.minimum(ends, starts + STEM_LENGTH)])
    hashes, stems = splitmix64(
        (prefix_sums[hash_ends] - prefix_sums[starts]) * _INVERSE_POWERS[starts]
    )
    return HashedWords(hashes, stems, starts, ends)


@cache
def _build_lowercase_table(keep_punctuation: bool) -> np.ndarray:
    """Build a table mapping each code point to its lowercase form, or to 0 for word separators."""

    def normalize_char(character: str) -> int:
        is_letter = unicodedata.category(character)[0] in "LMN"
        in_word = not character.isspace() if keep_punctuation else is_letter
        return ord(character.lower()[0]) if in_word else 0

    # The higher Unicode planes have neither case nor punctuation.
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[:0x20000] = [normalize_char(chr(code_point)) for code_point in range(0x20000)]
    return table
