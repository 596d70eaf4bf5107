"""Tokenize text into token IDs packed as 4-byte little-endian integers."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

ID_BYTES = 4

# The byte-level pre-tokenizer regex, and the bytes that map to themselves in the vocabulary.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_WORD_SEPARATOR = re.compile(r" (?<=\S )(?=\S)")
_STRETCH = 1 << 13


def default_tokenizer_file() -> str:
    """Return the path to the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids_to_bytes(ids: Sequence[int] | np.ndarray) -> bytes:
    """Serialize token IDs as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TokenEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    return TokenEncoder(definition)


class TokenEncoder:
    """Encodes text to the same IDs as the ``tokenizers`` library, without adding special tokens.

    For plain byte-level BPE, ``tiktoken`` produces identical IDs from the same vocabulary in a
    third of the time. It is slow on very long words, so those fall back to ``tokenizers``.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        parsed = json.loads(definition)
        self._ranks = (
            _to_tiktoken_encoding(parsed) if _is_plain_byte_bpe(parsed) else None
        )

    def encode(self, text: str) -> bytes:
        """Encode the full text as packed token IDs."""
        return b"".join(map(self._encode, _chunk_text(text) if self._ranks else [text]))

    def _encode(self, text: str) -> bytes:
        if self._ranks and len(text) <= 2 * _STRETCH:
            return ids_to_bytes(
                self._ranks.encode_to_numpy(text, allowed_special="all")
            )
        return ids_to_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Return whether IDs follow merge order and the byte-level split is the only preprocessing."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    unsupported = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
    ]
    unsupported += [
        model.get("continuing_subword_prefix"),
        model.get("end_of_word_suffix"),
    ]
    unsupported += [
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word")
    ]
    unsupported += [" " in token["content"] for token in added_tokens]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if any(unsupported) or not is_byte_level or "merges" not in model:
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _to_tiktoken_encoding(definition: dict) -> tiktoken.Encoding:
    """Convert to ``tiktoken``. Code points from 256 map, in order, to the non-printable bytes."""
    non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    code_point_to_byte = dict(enumerate(non_printable, 256))
    added_tokens = {
        token["content"]: token["id"] for token in definition.get("added_tokens", [])
    }
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in definition["model"]["vocab"].items()
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


def _chunk_text(text: str) -> Iterator[str]:
    """Split a long text at byte-level pre-tokenizer boundaries, so token IDs are unaffected."""
    start = 0
    while boundary := _WORD_SEPARATOR.search(text, start + _STRETCH):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
