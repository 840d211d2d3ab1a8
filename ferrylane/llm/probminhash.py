"""Weighted shingling, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash" (2019), and Moulton and Jiang, "Maximally Consistent Sampling and the
Jaccard Index of Probability Distributions" (2018). When no shingle repeats within a text, the
similarity equals the standard Jaccard index of the two sets.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ferrylane.llm.arrays import (
    GOLDEN_RATIO_64,
    combine_hashes,
    mix64,
    offsets,
    segment_ids,
    ranges,
)
from ferrylane.llm.words import split_words

_MATRIX_CELLS = 2**22
_ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles per text, sorted by hash and weighted by occurrence count."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.bounds[text], self.bounds[text + 1])
        return self.hashes[text_slice], self.weights[text_slice]


def extract_shingles(texts: pa.Array, size: int) -> Shingles:
    """Extract lowercase shingles of ``size`` words. Shorter or empty texts yield one shingle."""
    words = split_words(pc.utf8_lower(texts))
    padded_lengths = np.maximum(words.counts, size)
    starts = offsets(padded_lengths)
    padded = np.zeros(starts[-1], np.uint64)
    padded[ranges(starts[:-1], words.counts)] = words.hashes()
    hashes = padded
    for word_offset in range(1, size):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + padded[word_offset:]
    counts = padded_lengths - size + 1
    hashes = mix64(hashes[ranges(starts[:-1], counts)])
    bounds = offsets(counts)
    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()

    is_first = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
    is_first[bounds] = True
    run_starts = np.flatnonzero(is_first)
    return Shingles(
        hashes[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, bounds),
    )


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute each text's signature: the shingle with the earliest arrival time per register.

    Each shingle is a Poisson process, seeded by its hash with a rate equal to its weight, whose
    arrivals are assigned to random registers. A process stops once it passes the maximum register
    time for its text. For long texts this takes one or two arrivals, regardless of register count.
    """
    min_times = np.full(len(shingles) * num_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    text_ids = segment_ids(np.diff(shingles.bounds))
    seeds = shingles.hashes
    weights = shingles.weights
    elapsed, num_draws = np.zeros(len(seeds)), 0
    while len(seeds):
        counters = (
            np.arange(num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64) + 1
        )
        random_bits = mix64(seeds + (counters * GOLDEN_RATIO_64)[:, None])
        unscaled_times = elapsed - np.log(
            ((random_bits >> 16).view(np.int64) + 0.5) / 2**48
        ).cumsum(axis=0)
        arrival_times = unscaled_times / weights
        slots = text_ids * num_registers + (
            (random_bits & 0xFFFF) * num_registers >> 16
        ).view(np.int64)
        np.minimum.at(min_times, slots.ravel(), arrival_times.ravel())
        is_min = arrival_times == min_times[slots]
        signatures[slots[is_min]] = np.broadcast_to(seeds, is_min.shape)[is_min]

        active = np.flatnonzero(
            arrival_times[-1]
            < min_times.reshape(-1, num_registers).max(axis=1)[text_ids]
        )
        text_ids = text_ids[active]
        seeds = seeds[active]
        weights = weights[active]
        elapsed = unscaled_times[-1, active]
        num_draws += len(counters)
    return signatures.reshape(-1, num_registers)


def compute_band_keys(
    shingles: Shingles, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Compute an LSH key per text and band by hashing the band number with its registers."""
    registers = compute_signatures(shingles, num_bands * rows_per_band).reshape(
        -1, num_bands, rows_per_band
    )
    keys = np.arange(1, num_bands + 1, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = combine_hashes(keys, registers[:, :, row])
    return keys


def probability_jaccard(shingles: Shingles, x_index: int, y_index: int) -> float:
    """Compute the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over shared shingles i.

    After sorting by ``x / y``, the y term is the maximum for a prefix and the x term for a suffix.
    """
    (x_hashes, x_weights), (y_hashes, y_weights) = shingles[x_index], shingles[y_index]
    _, x_matches, y_matches = np.intersect1d(
        x_hashes, y_hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(x_weights[x_matches] / y_weights[y_matches])
    x = x_weights[x_matches[order]]
    y = y_weights[y_matches[order]]
    x_suffix_sum = x_weights.sum() - x.cumsum()
    y_prefix_sum = y_weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def merge_similar(
    shingles: Shingles, labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge the clusters of texts whose similarity meets ``threshold``, keeping the lowest label.

    If shared shingles make up fractions a and b of two texts' weights, their similarity is at most
    ``ab / (a + b - ab)``. This upper bound is computed with matrix products, and the exact
    similarity is evaluated only for pairs that could still merge two clusters.
    """
    labels = labels.copy()
    weights = _shared_weight_matrix(shingles)
    indicators = np.sign(weights)
    for start in range(0, len(shingles), _ROW_BATCH_SIZE):
        end = start + _ROW_BATCH_SIZE
        a = weights[start:end] @ indicators[:end].T
        b = indicators[start:end] @ weights[:end].T
        candidate_mask = np.tril(
            a * b > (threshold - 1e-3) * (a + b - a * b), start - 1
        )
        for text_id in start + np.flatnonzero(candidate_mask.any(axis=1)):
            candidates = np.flatnonzero(candidate_mask[text_id - start])
            while len(candidates := candidates[labels[candidates] != labels[text_id]]):
                if (
                    probability_jaccard(shingles, text_id, candidates[0])
                    >= threshold - 1e-9
                ):
                    low, high = sorted(labels[[text_id, candidates[0]]])
                    labels[labels == high] = low
                candidates = candidates[1:]
    return labels


def _shared_weight_matrix(shingles: Shingles) -> np.ndarray:
    """Build a text-by-shingle matrix of normalized weights for shingles found in multiple texts.

    Shingles may share a column to limit the matrix size, which only loosens the upper bound.
    """
    text_ids = segment_ids(np.diff(shingles.bounds))
    normalized_weights = (
        shingles.weights / np.bincount(text_ids, shingles.weights)[text_ids]
    )
    _, shingle_ids, doc_freq = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    num_columns = max(1, min((doc_freq > 1).sum(), _MATRIX_CELLS // len(shingles)))
    flat_indices = (
        text_ids * num_columns + (np.cumsum(doc_freq > 1) % num_columns)[shingle_ids]
    )
    weight_sums = np.bincount(
        flat_indices,
        normalized_weights * (doc_freq > 1)[shingle_ids],
        len(shingles) * num_columns,
    )
    return weight_sums.astype(np.float32).reshape(-1, num_columns)
