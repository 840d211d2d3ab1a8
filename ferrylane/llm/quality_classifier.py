"""A quality classifier: a linear SVM on binary n-gram features scaled by naive Bayes ratios.

The model is NBSVM from Wang and Manning, "Baselines and Bigrams" (2012). It is trained with dual
coordinate descent (Hsieh et al., 2008), and Platt scaling converts its margins to probabilities.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from ferrylane.functions import ColumnOrName
from ferrylane.llm.arrays import (
    combine_hashes,
    mix64,
    offsets,
    segment_ids,
    sigmoid,
    unique_counts,
)
from ferrylane.llm.corpus import LabelledSample, sample_labelled_texts, score_column
from ferrylane.llm.words import iter_batch_slices, split_words

_BITS = 21
_BUCKETS = 2**_BITS
_CALIBRATION_FOLDS = 3
_MAX_EPOCHS = 30
_TOLERANCE = 0.1
_CHARACTER_CLASS = np.minimum(np.arange(256, dtype=np.uint64), 0x80)
for _alike in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
    _CHARACTER_CLASS[list(_alike.encode())] = ord(_alike[0])


@dataclass(frozen=True)
class LinearSvm:
    """A linear SVM over binary features that are scaled by ``ratios``, then L2-normalized."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> float:
        """Return the signed margin of one document. Positive values predict label 1."""
        return (
            float(self.weights[features] @ _l2_normalize(self.ratios[features]))
            + self.bias
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear SVM and the Platt scaling parameters that convert its margins to probabilities."""

    separator: LinearSvm
    slope: float
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        margins = np.array(
            [self.separator.margin(features) for features in extract_features(texts)]
        )
        return sigmoid(self.slope * margins + self.intercept)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 16 * 2**20,
    cost: float = 1.0,
) -> QualityModel:
    """Train on a sample of labelled documents, capped at ``max_rows`` and ``max_bytes``.

    ``labels`` has the columns ``doc_id`` and ``label``; see `sample_labelled_texts`. ``cost`` is
    the SVM's C parameter, which weights the hinge loss against the L2 penalty. With no labels every
    text scores 0.5; with only one class, every score is biased towards that class.
    """
    return fit_sample(sample_labelled_texts(docs, labels, max_rows, max_bytes), cost)


def quality_score(model: QualityModel, text: ColumnOrName = "text") -> Column:
    """Return the probability of label 1 for a full text. Null or empty texts use only the bias."""
    return score_column(model.probabilities, text)


def extract_features(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's distinct hash buckets for unigrams and bigrams of words and word shapes.

    A shape encodes the class of a word's first and last character, and whether the word repeats the
    previous one. Shapes let the model detect low-quality text made of out-of-vocabulary words.
    """
    words = split_words(texts)
    text_ids = segment_ids(words.counts)
    hashes = words.hashes()
    same_text = text_ids[1:] == text_ids[:-1]
    first_char_class = _CHARACTER_CLASS[words.data[words.starts]]
    last_char_class = _CHARACTER_CLASS[words.data[words.starts + words.lengths - 1]]
    shapes = first_char_class << 9 | last_char_class << 1
    shapes[1:] |= same_text & (hashes[1:] == hashes[:-1])

    prefix = text_ids.astype(np.uint64) << _BITS
    keys = []
    for unigrams in (hashes, mix64(shapes)):
        keys.append(prefix | unigrams >> (64 - _BITS))
        keys.append(
            (prefix[1:] | combine_hashes(unigrams[:-1], unigrams[1:]) >> (64 - _BITS))[
                same_text
            ]
        )
    unique_keys = unique_counts(np.concatenate(keys))[0].view(np.int64)
    bounds = offsets(np.bincount(unique_keys >> _BITS, minlength=len(texts)))
    return np.split((unique_keys & (_BUCKETS - 1)).astype(np.int32), bounds[1:-1])


def fit_sample(sample: LabelledSample, cost: float) -> QualityModel:
    """Fit the SVM on the full sample and calibrate it on out-of-fold margins."""
    rows = [
        features
        for batch_slice in iter_batch_slices(sample.texts)
        for features in extract_features(sample.texts[batch_slice])
    ]
    fold_ids = np.empty(len(rows), int)
    fold_ids[np.argsort(sample.labels, kind="stable")] = (
        np.arange(len(rows)) % _CALIBRATION_FOLDS
    )
    margins = np.zeros(len(rows))
    for fold in range(_CALIBRATION_FOLDS):
        train_idx, held_out_idx = np.flatnonzero(fold_ids != fold), np.flatnonzero(
            fold_ids == fold
        )
        svm = fit_svm([rows[i] for i in train_idx], sample.labels[train_idx], cost)
        margins[held_out_idx] = [svm.margin(rows[i]) for i in held_out_idx]
    return QualityModel(
        fit_svm(rows, sample.labels, cost), *_fit_platt_scaling(margins, sample.labels)
    )


def fit_svm(rows: Sequence[np.ndarray], labels: np.ndarray, cost: float) -> LinearSvm:
    """Minimise ``0.5 * ||weights||**2 + cost * hinge_loss`` by dual coordinate descent."""
    ratios = log_count_ratios(rows, labels)
    vectors = [_l2_normalize(ratios[features]) for features in rows]
    signs = np.where(labels, 1.0, -1.0).tolist()
    weights = np.zeros(_BUCKETS, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)):
            features, vector, sign = rows[i], vectors[i], signs[i]
            gradient = sign * (float(weights[features] @ vector) + bias) - 1
            new_dual = min(
                max(duals[i] - gradient / (float(vector @ vector) + 1), 0.0), cost
            )
            if new_dual != duals[i]:
                step, duals[i] = (new_dual - duals[i]) * sign, new_dual
                weights[features] += step * vector
                bias += step
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return LinearSvm(ratios, weights, bias)


def log_count_ratios(rows: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return each bucket's smoothed log-count ratio of class 1 to class 0, or 0 if unseen."""
    counts = np.zeros((2, _BUCKETS), np.float32)
    for features, label in zip(rows, labels, strict=True):
        counts[int(label)][features] += 1
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + 1
    frequencies = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(_BUCKETS, np.float32)
    ratios[seen] = np.log(frequencies[1] / frequencies[0])
    return ratios


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / max(float(vector @ vector) ** 0.5, 1e-12)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the sigmoid's slope and intercept to smoothed labels using Newton's method.

    A weak prior at slope 1 and intercept 0 keeps the fit well defined on very small samples.
    """
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.stack([margins, np.ones_like(margins)], axis=1)
    prior, prior_weight = np.array([1.0, 0.0]), 0.01
    params = prior.copy()
    for _ in range(50):
        probs = sigmoid(inputs @ params)
        gradient = inputs.T @ (probs - targets) + prior_weight * (params - prior)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + prior_weight * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params -= step / max(1.0, np.abs(step).max())
    return max(float(params[0]), 1.0), float(params[1])
