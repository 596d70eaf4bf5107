"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

Documents are hash-partitioned into groups of a fixed target size. Each group therefore follows the
corpus's length distribution regardless of sources or duplicates, and packs almost as efficiently as
the whole corpus would. Each group is tokenized and packed in one task, so the only shuffle moves
text, which is smaller than token IDs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from grantlake.llm.columns import null_to_empty
from grantlake.llm.tokenizing import (
    ID_BYTES,
    TokenEncoder,
    default_tokenizer_file,
    encoder_for,
    ids_to_bytes,
)
from grantlake.session import distribute_package

GROUP_BYTES = 4 << 20
CURRICULUM_PHASES = 100

_ROW_OVERHEAD_BYTES = 64
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])),
    }
)


@dataclass(frozen=True)
class SequenceFormat:
    """Maximum sequence length, end-of-document token ID and padding token ID."""

    capacity: int = 2048
    end_id: int = 1
    pad_id: int = 0

    def padded_length(self, num_tokens: int) -> int:
        """Return the length after padding. Powers of two suit accelerators and stay unpadded."""
        return num_tokens if num_tokens.bit_count() == 1 else self.capacity


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequences: SequenceFormat = SequenceFormat(),
    progress: Column | None = None,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, padded ``ids`` and ``pieces``.

    ``ids`` holds little-endian unsigned 32-bit integers. A document is split only if it exceeds
    the sequence length. If ``progress`` gives each row's curriculum position from 0 to 1, groups
    are formed within curriculum phases and sequence IDs increase from phase to phase.

    A null or empty text produces only the end-of-document token. Every row is packed, including
    duplicates and rows with a null ``doc_id``. Other columns are ignored, empty input produces no
    sequences, and the result is independent of row order and partitioning.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)

    text = null_to_empty("text")
    total_bytes = (
        docs.agg(F.sum(octet_length(text) + _ROW_OVERHEAD_BYTES)).first()[0] or 1
    )
    num_groups = math.ceil(total_bytes / group_bytes)
    num_phases = 1 if progress is None else min(num_groups, CURRICULUM_PHASES)
    groups_per_phase = round(num_groups / num_phases)
    group_id = pmod(xxhash64(lit(seed), "doc_id", text), lit(groups_per_phase))
    if progress is not None:
        group_id += groups_per_phase * least(
            floor(progress * num_phases), lit(num_phases - 1)
        )

    def pack(key: tuple[pa.Scalar, ...], group_docs: pa.Table) -> pa.Table:
        return _pack_group(
            key[0].as_py(), group_docs, encoder_for(tokenizer_bc.value), sequences
        )

    keyed_docs = docs.select(group_id.alias("group"), "doc_id", text.alias("text"))
    return keyed_docs.groupBy("group").applyInArrow(
        pack, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def explode_pieces(packed: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with the token ``ids`` at its ``offset``.

    ``start`` is the piece's token offset in its document, and ``doc_tokens`` is the document's
    total token count.
    """
    return packed.select("sequence_id", "ids", inline("pieces")).selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        f"length(ids) DIV {ID_BYTES} AS padded_length",
        f"substring(ids, offset * {ID_BYTES} + 1, length * {ID_BYTES}) AS ids",
    )


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign items, largest first, to the first bin that fits. Return the item indices per bin.

    The bins are the leaves of a tournament tree in which each node stores the maximum free
    capacity in its subtree, so placing an item takes one traversal down and one back up.
    """
    num_leaves = 1 << len(sizes).bit_length()
    max_free = [capacity] * (2 * num_leaves)
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        node = 1
        while node < num_leaves:
            node = 2 * node if max_free[2 * node] >= sizes[item] else 2 * node + 1
        if node - num_leaves == len(bins):
            bins.append([])
        bins[node - num_leaves].append(item)
        max_free[node] -= sizes[item]
        while node := node // 2:
            max_free[node] = max(max_free[2 * node], max_free[2 * node + 1])
    return bins


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def _pack_group(
    group_id: int, docs: pa.Table, encoder: TokenEncoder, sequences: SequenceFormat
) -> pa.Table:
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    pieces = []
    for doc_id, text in zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()):
        ids = encoder.encode(text) + ids_to_bytes([sequences.end_id])
        doc_tokens = len(ids) // ID_BYTES
        for start in range(0, doc_tokens, sequences.capacity):
            chunk = ids[start * ID_BYTES : (start + sequences.capacity) * ID_BYTES]
            pieces.append(
                _Piece(doc_id, start, len(chunk) // ID_BYTES, doc_tokens, chunk)
            )

    bins = first_fit_decreasing([piece.length for piece in pieces], sequences.capacity)
    rows = [
        {
            "sequence_id": (group_id << 32) + bin_idx,
            **_concat_pieces([pieces[i] for i in items], sequences),
        }
        for bin_idx, items in enumerate(bins)
    ]
    return pa.Table.from_pylist(rows, _SEQUENCE_SCHEMA)


def _concat_pieces(pieces: list[_Piece], sequences: SequenceFormat) -> dict:
    piece_metadata, num_tokens = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, num_tokens)
        )
        num_tokens += piece.length
    padding = ids_to_bytes([sequences.pad_id]) * (
        sequences.padded_length(num_tokens) - num_tokens
    )
    ids = b"".join([*(piece.ids for piece in pieces), padding])
    return {"n_tokens": num_tokens, "ids": ids, "pieces": piece_metadata}
