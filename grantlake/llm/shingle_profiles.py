"""Compute TF-IDF weights and MinHash bands from each document's word shingles.

Documents are hash-partitioned into fixed-size groups. Each group requests the corpus-wide document
frequencies of its shingles (see ``shingle_counts``), then computes weights and MinHash signatures.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from grantlake.llm.columns import null_to_empty
from grantlake.llm.shingle_counts import (
    FAN_OUT,
    REQUEST_SCHEMA,
    ShuffleStage,
    unpack_totals,
)
from grantlake.llm.weighted_minhash import (
    TOLERANCE,
    compute_band_keys,
    compute_minhash_signature,
)
from grantlake.llm.words import hash_shingles, split_words

GROUP_BYTES = 4 << 20

# Profile column prefixes, one for each row returned by ``SimilarityConfig.weightings``.
WEIGHTINGS = ("capped_", "")

_ROW_OVERHEAD_BYTES = 256

_WEIGHTING_FIELDS = {
    "shared_weight": pa.float64(),
    "total_weight": pa.float64(),
    "bands": pa.list_(pa.int64()),
    "weights": pa.binary(),
}
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "n_shared": pa.int64(),
        "shingles": pa.binary(),
        **{
            prefix + name: dtype
            for prefix in WEIGHTINGS
            for name, dtype in _WEIGHTING_FIELDS.items()
        },
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    With the default bands, the false negative rate for a pair at the threshold is 1 in 14,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    rows_per_band: int = 5
    idf_power: float = 0.5

    def __post_init__(self) -> None:
        counts = (self.shingle_words, self.bands, self.rows_per_band)
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                "the threshold must lie between 0 and 1, and all counts be positive"
            )

    def weigh(
        self, counts: np.ndarray, doc_freqs: np.ndarray, num_docs: int
    ) -> np.ndarray:
        """Compute TF-IDF as ``(1 + ln(counts)) * (1 + ln(num_docs / doc_freqs)) ** idf_power``."""
        idf = (1 + np.log(num_docs / doc_freqs)) ** self.idf_power
        return ((1 + np.log(counts)) * idf).astype(np.float32)

    def weightings(
        self, counts: np.ndarray, doc_freqs: np.ndarray, num_docs: int
    ) -> np.ndarray:
        """Return two rows of weights: one with IDF capped at the document's median, one uncapped.

        The more copies a text has, the less its shingles weigh relative to each copy's edits, so
        uncapped IDF splits large clusters. With the cap, an edit weighs no more than the
        surrounding text, and boilerplate still weighs less. Two similar texts that are about half
        boilerplate can get very different caps; the uncapped row matches those pairs.
        """
        median_freq = np.sort(doc_freqs)[len(doc_freqs) // 2]
        stacked_freqs = np.stack([np.maximum(doc_freqs, median_freq), doc_freqs])
        return self.weigh(counts, stacked_freqs, num_docs)


def build_shingle_profiles(
    docs: DataFrame,
    config: SimilarityConfig,
    group_bytes: int = GROUP_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Build a profile for each document with enough shared weight to be a near duplicate.

    Shingles unique to one document cannot contribute to an overlap. If they alone keep a document
    below the threshold, it is pruned without losing any matches. Each remaining document gets its
    ``bands``, a ``digest`` of its shingles and their counts, its ``total_weight``, and its shared
    ``shingles`` and ``weights`` as packed arrays. Weight-dependent columns appear once per prefix
    in ``WEIGHTINGS``.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    num_docs, total_bytes = texts.agg(
        count("*"), F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)
    ).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_groups = max(math.ceil((total_bytes or 0) / group_bytes), parallelism)
    stage = ShuffleStage.first(num_groups, fan_out)

    def build_requests(group_docs: pa.Table) -> pa.Table:
        shingle_counts = _count_shingles(group_docs, config.shingle_words)
        shingles = np.concatenate([doc_shingles for doc_shingles, _ in shingle_counts])
        return stage.ask(
            group_docs["group"][0].as_py(), *np.unique(shingles, return_counts=True)
        )

    def build_profiles(group_docs: pa.Table, responses: pa.Table) -> pa.Table:
        return _profile_group(group_docs, responses, config, num_docs)

    # Both uses of ``grouped`` share a single shuffle of the texts.
    group_id = pmod(xxhash64("doc_id"), lit(num_groups))
    grouped = texts.withColumn("group", group_id).groupBy("group")
    responses = stage.answers(
        grouped.applyInArrow(build_requests, from_arrow_schema(REQUEST_SCHEMA))
    )
    cogrouped = grouped.cogroup(responses.groupBy("asker"))
    return cogrouped.applyInArrow(build_profiles, from_arrow_schema(_PROFILE_SCHEMA))


def _count_shingles(
    group_docs: pa.Table, shingle_words: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each document's distinct shingles in ascending order, with their counts."""
    word_hashes = (
        split_words(text.as_py(), keep_punctuation=True).hashes
        for text in group_docs["text"]
    )
    return [
        np.unique(hash_shingles(hashes, shingle_words), return_counts=True)
        for hashes in word_hashes
    ]


def _profile_group(
    group_docs: pa.Table, responses: pa.Table, config: SimilarityConfig, num_docs: int
) -> pa.Table:
    shingle_counts = _count_shingles(group_docs, config.shingle_words)
    _, inverse = np.unique(
        np.concatenate([doc_shingles for doc_shingles, _ in shingle_counts]),
        return_inverse=True,
    )
    global_freqs = unpack_totals(responses)
    freqs_by_doc = np.split(
        global_freqs[inverse],
        np.cumsum([len(doc_shingles) for doc_shingles, _ in shingle_counts[:-1]]),
    )

    rows = []
    for doc_id, (shingles, counts), doc_freqs in zip(
        group_docs["doc_id"], shingle_counts, freqs_by_doc
    ):
        weights = config.weightings(counts, doc_freqs, num_docs)
        is_shared = doc_freqs > 1
        shared_weights = weights.compress(is_shared, axis=1)
        shared_total = shared_weights.sum(axis=1, dtype=float)
        total = weights.sum(axis=1, dtype=float)
        if (shared_total < total * (config.threshold - TOLERANCE)).all():
            continue
        signatures = compute_minhash_signature(
            shingles, weights, config.bands * config.rows_per_band
        )
        row = {
            "doc_id": doc_id.as_py(),
            "digest": hashlib.sha256(shingles.tobytes() + counts.tobytes()).digest()[
                :16
            ],
            "n_shared": int(is_shared.sum()),
            "shingles": shingles[is_shared].tobytes(),
        }
        for i, prefix in enumerate(WEIGHTINGS):
            row[f"{prefix}shared_weight"] = shared_total[i]
            row[f"{prefix}total_weight"] = total[i]
            row[f"{prefix}bands"] = compute_band_keys(signatures[i], config.bands)
            row[f"{prefix}weights"] = shared_weights[i].tobytes()
        rows.append(row)
    return pa.Table.from_pylist(rows, _PROFILE_SCHEMA)
