"""Weighted MinHash signatures and exact weighted Jaccard clustering of a bounded set of texts."""

from __future__ import annotations

import numpy as np

from grantlake.llm.words import splitmix64

# Floating-point sums of the same weights can differ slightly depending on summation order.
TOLERANCE = 1e-9

_SHINGLE_BATCH_SIZE = 128
_NUM_DRAWS = 6


def compute_minhash_signature(
    shingles: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return ``num_hashes`` hashes whose collision probability is the weighted Jaccard similarity.

    Uses improved consistent weighted sampling (Ioffe, 2010). Random draws are derived from the
    shingle hash, so they are consistent across texts without being stored. If ``weights`` has
    multiple rows, they share the same draws and each produces its own signature.
    """
    seeds = splitmix64(np.arange(1, _NUM_DRAWS * num_hashes // 2 + 1, dtype=np.uint64))
    shape = (*weights.shape[:-1], num_hashes)
    *row_indices, hash_indices = np.indices(shape, sparse=True)
    min_rank = np.full(shape, np.inf, np.float32)
    samples = np.zeros(shape, np.uint64)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        bits = (
            splitmix64(shingles[batch, None] ^ seeds)
            .view(np.uint32)
            .reshape(-1, _NUM_DRAWS, num_hashes)
        )
        uniform = ((bits >> 9).view(np.int32).astype(np.float32) + 0.5) * np.float32(
            2.0**-23
        )
        step = -np.log(uniform[:, 0] * uniform[:, 1])
        scale = -np.log(uniform[:, 2] * uniform[:, 3])
        offset = uniform[:, 4]
        level = np.floor(np.log(weights[..., batch, None]) / step + offset)
        rank = np.log(scale) - step * (level - offset + 1)

        argmin = rank.argmin(axis=-2)
        min_index = (*row_indices, argmin, hash_indices)
        batch_samples = shingles[batch][argmin] + level[min_index].astype(
            np.int64
        ).view(np.uint64)
        samples = np.where(rank[min_index] < min_rank, batch_samples, samples)
        min_rank = np.minimum(min_rank, rank[min_index])
    return splitmix64(samples ^ seeds[:num_hashes])


def compute_band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one signed 64-bit key per LSH band; identical bands get identical keys."""
    return signature.reshape(num_bands, -1).sum(axis=1).view(np.int64)


def cluster_similar(
    shingles: list[np.ndarray],
    weights: list[np.ndarray],
    total_weights: np.ndarray,
    band_keys: np.ndarray,
    labels: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Merge the clusters of texts that share a band key and meet the similarity ``threshold``.

    Each merged cluster takes its smallest label. ``shingles`` may omit shingles unique to one
    text, but ``total_weights`` must include their weight. Pairs that are already connected, or
    cannot meet the threshold given their weights, are skipped, so a large cluster of near
    duplicates needs about one comparison per text.
    """
    sizes = np.array([len(text_shingles) for text_shingles in shingles])
    starts = np.cumsum(sizes) - sizes
    vocabulary, columns = np.unique(np.concatenate(shingles), return_inverse=True)
    values = np.concatenate(weights).astype(np.float64)
    max_overlap = np.add.reduceat(values, starts)
    labels = labels.copy()
    dense = np.zeros(len(vocabulary))

    for i in range(len(sizes) - 1):
        remaining = slice(i + 1, None)
        min_overlap = (total_weights + total_weights[i]) * (
            threshold / (1 + threshold) - TOLERANCE
        )
        can_match = (
            np.minimum(max_overlap[remaining], max_overlap[i]) >= min_overlap[remaining]
        )
        candidates = (
            i + 1 + np.flatnonzero(can_match & (labels[remaining] != labels[i]))
        )
        candidates = candidates[(band_keys[candidates] == band_keys[i]).any(axis=1)]
        if not len(candidates):
            continue
        current = slice(starts[i], starts[i] + sizes[i])
        offsets = np.cumsum(sizes[candidates]) - sizes[candidates]
        indices = np.repeat(starts[candidates] - offsets, sizes[candidates])
        indices += np.arange(len(indices))
        dense[columns[current]] = values[current]
        overlaps = np.add.reduceat(
            np.minimum(dense[columns[indices]], values[indices]), offsets
        )
        dense[columns[current]] = 0
        matched_labels = np.append(
            labels[candidates[overlaps >= min_overlap[candidates]]], labels[i]
        )
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels
