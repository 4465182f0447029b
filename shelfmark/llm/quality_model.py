"""Logistic regression model of document quality, using surface features that apply to any space-delimited language."""

import math
import string
from collections import Counter
from typing import NamedTuple

import numpy as np

FEATURE_NAMES = (
    "log_words",
    "log_word_length",
    "short_word_share",
    "different_word_share",
    "commonest_word_share",
    "repeated_line_share",
    "log_words_per_line",
    "different_pair_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
)

# Sentence punctuation. All other ASCII punctuation characters count as symbols.
_PUNCTUATION = ".,;:'\"()-?"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _PUNCTUATION)
_CHARACTER_CLASSES = [
    list(chars.encode())
    for chars in (string.ascii_uppercase, string.digits, _PUNCTUATION, _SYMBOLS)
]

# The model is piecewise linear in each feature, with knots at these quantiles, so it can penalize both extremes.
_KNOT_QUANTILES = (0.02, 0.1, 0.5, 0.9, 0.98)
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 100


def extract_text_features(text: bytes) -> list[float] | None:
    """Compute the features in `FEATURE_NAMES` over the full UTF-8 text, or return None if it has no words."""
    tokens = text.split()
    vocab = Counter(tokens)
    if not vocab:
        return None
    counts, lengths = (
        np.fromiter(values, np.int64, len(vocab))
        for values in (vocab.values(), map(len, vocab))
    )
    num_words = int(counts.sum())
    num_word_bytes = int(counts @ lengths)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        math.log(num_words),
        math.log(num_word_bytes / num_words),
        counts[lengths <= 3].sum() / num_words,
        len(vocab) / num_words,
        (counts.max() - 1) / num_words,
        1 - len(set(lines)) / len(lines),
        math.log(num_words / len(lines)),
        (len(set(zip(tokens, tokens[1:]))) + 1) / num_words,
        *(
            byte_counts[char_class].sum() / num_word_bytes
            for char_class in _CHARACTER_CLASSES
        ),
    ]


class QualityModel(NamedTuple):
    """Quality classifier whose log odds are `intercept` plus a weighted `max(feature - knot, 0)` per feature and knot.

    The first knot is the lower bound of all features. `base_rate` is the smoothed positive rate of the training data.
    """

    intercept: float
    knots: np.ndarray
    weights: np.ndarray
    base_rate: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds of good quality from a feature matrix with one row per text."""
        return self.intercept + _hinge_features(features, self.knots) @ self.weights


def fit_model(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit a ridge logistic regression by Newton's method on a feature matrix with one row per example."""
    knots = np.vstack(
        (np.zeros(features.shape[1]), np.quantile(features, _KNOT_QUANTILES, axis=0))
    )
    hinges = _hinge_features(features, knots)
    hinge_means = hinges.mean(axis=0)
    # Scale hinges by their feature's standard deviation. Using their own would inflate those that are rarely active.
    scale = np.tile(np.maximum(features.std(axis=0), 0.02), len(knots))
    design = np.column_stack((np.ones(len(hinges)), (hinges - hinge_means) / scale))

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + _RIDGE_PENALTY / 2 * coefficients @ coefficients

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - _RIDGE_PENALTY * weights
        )
        while (
            compute_loss(weights + step) > compute_loss(weights)
            and np.abs(step).max() >= 1e-6
        ):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    slopes = weights[1:] / scale
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    return QualityModel(
        float(weights[0] - slopes @ hinge_means), knots, slopes, float(base_rate)
    )


def _hinge_features(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    return np.maximum(features[:, None, :] - knots, 0).reshape(len(features), -1)
