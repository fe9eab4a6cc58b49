"""A positive-unlabelled (PU) quality classifier trained on trusted documents and web text.

No negative examples are needed. The class prior, the fraction of high-quality text in the crawl,
is estimated by best-bin estimation (Garg et al., 2021). The classifier then minimises the
non-negative unbiased PU risk (Kiryo et al., 2017).

Features are language-independent document statistics: character category ratios, word and line
lengths, and repetition rates. The model is linear in each feature's deviation from the typical
range of the trusted documents.
"""

import unicodedata
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from abiloom.llm.texts import to_code_points, map_chars, map_texts, lengths_to_offsets
from abiloom.llm.training import minimise_with_adam, sample_ids, attach_texts

# Unicode category prefixes used to classify characters; the first match wins.
_CHAR_CATEGORIES = ("Lu", ("L", "M"), "N", "Z", "P", "S", "")
_SPACE = _CHAR_CATEGORIES.index("Z")
_PROSE_MARK = 7
_LINE_BREAK = 8
_N_KINDS = 9
_N_FEATURES = _N_KINDS + 8
# Pseudocounts added to ratio denominators so that short texts don't produce extreme values.
_PSEUDO_CHARS, _PSEUDO_WORDS = 30, 5
_QUANTILES = (0.02, 0.1, 0.5, 0.9, 0.98)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``prior`` is the estimated positive fraction of the unlabelled data."""

    quantiles: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Score how likely a text is to be high quality, from 0 to 1. Texts with no words score 0."""
        return map_texts(text, self._scores, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = _extract_features(texts)
        logits = (_quantile_deviations(features, self.quantiles) * self.weights).sum(
            axis=1
        )
        return pa.array(np.where(features[:, _N_KINDS] > 0, _sigmoid(logits), 0.0))


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Fit a model on unlabelled ``docs``, using those with a ``doc_id`` in ``trusted`` as positives.

    Up to ``max_examples`` are sampled from each set by id hash. Null ids are excluded and duplicate
    ids count once. With fewer than two trusted documents the model cannot discriminate, and every
    text with at least one word scores about 1.
    """
    trusted = docs.select("doc_id").join(trusted.select("doc_id"), "doc_id", "semi")
    samples = [
        attach_texts(docs, sample_ids(ids, max_examples)) for ids in (trusted, docs)
    ]
    return _fit_pu_classifier(*map(_collect_features, samples))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, with all columns."""
    return docs.filter(model.score("text") >= threshold)


def _collect_features(sample: DataFrame) -> np.ndarray:
    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets([_N_FEATURES] * len(texts))
        return pa.ListArray.from_arrays(offsets, _extract_features(texts).ravel())

    features = map_texts("text", extract_feature_lists, "array<double>").alias(
        "features"
    )
    sample = sample.select(xxhash64("doc_id").alias("order"), features)
    rows = sample.toArrow().sort_by("order")["features"].combine_chunks()
    return rows.flatten().to_numpy().reshape(-1, _N_FEATURES)


def _fit_pu_classifier(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    if min(len(positive), len(unlabelled)) < 2:
        quantiles = np.zeros((len(_QUANTILES), _N_FEATURES))
        return QualityModel(
            quantiles, 10 * _quantile_deviations(quantiles, quantiles)[0], 1.0
        )
    quantiles = np.quantile(positive, _QUANTILES, axis=0)
    positive = _quantile_deviations(positive, quantiles)
    unlabelled = _quantile_deviations(unlabelled, quantiles)
    prior = _estimate_prior(positive, unlabelled)
    return QualityModel(
        quantiles, _minimize_pu_risk(positive, unlabelled, prior), prior
    )


def _estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior as the ratio of unlabelled to positive fractions in the top bin.

    Uses two-fold cross-fitting. One fold trains a positive-vs-unlabelled ranker, and the other
    selects the top bin with the lowest upper confidence bound on the ratio. The folds are then
    swapped and the two estimates averaged.
    """
    ratios = []
    for train_fold, holdout_fold in ((0, 1), (1, 0)):
        weights = _fit_logistic_regression(
            positive[train_fold::2], unlabelled[train_fold::2]
        )
        scores = [
            np.sort(rows[holdout_fold::2] @ weights) for rows in (positive, unlabelled)
        ]
        positive_tail, unlabelled_tail = (
            1 - np.searchsorted(s, scores[0]) / len(s) for s in scores
        )
        error_bound = sum(np.sqrt(np.log(40) / (2 * len(s))) for s in scores)
        best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
        ratios.append(unlabelled_tail[best_bin] / positive_tail[best_bin])
    return float(np.clip(np.mean(ratios), 0.01, 1.0))


def _fit_logistic_regression(
    positive: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression that separates positive from unlabelled examples."""
    decay = _weight_decay(positive, 0.2)

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_term = _sigmoid(-(positive @ weights)) @ positive / len(positive)
        return (
            _sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
            - positive_term
            + decay * weights
        )

    return minimise_with_adam(
        gradient, np.zeros(positive.shape[1]), steps=100, rate=0.05
    )


def _minimize_pu_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Minimise the sum of the false negative and false positive risks.

    The false positive risk is the risk of accepting unlabelled examples minus the positives'
    contribution, clamped at zero. The sigmoid loss is bounded, so the fit is robust to small errors
    in the prior.
    """
    decay = _weight_decay(positive, 0.02)

    def mean_score_and_grad(
        rows: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = _sigmoid(rows @ weights)
        return scores.mean(), scores * (1 - scores) @ rows / len(rows)

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_mean, positive_grad = mean_score_and_grad(positive, weights)
        unlabelled_mean, unlabelled_grad = mean_score_and_grad(unlabelled, weights)
        grad = decay * weights - prior * positive_grad
        return (
            grad + unlabelled_grad - prior * positive_grad
            if unlabelled_mean > prior * positive_mean
            else grad
        )

    return minimise_with_adam(
        gradient, np.zeros(positive.shape[1]), steps=200, rate=0.1
    )


def _weight_decay(positive: np.ndarray, strength: float) -> np.ndarray:
    """Return per-weight L2 penalties: stronger for small samples, and zero for the intercept."""
    return np.r_[0.0, np.full(positive.shape[1] - 1, strength / np.sqrt(len(positive)))]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _quantile_deviations(features: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """Return an intercept and each feature's log-scaled distance beyond the outer quantiles."""
    lowest, low, _, high, highest = quantiles
    deviations = [
        lowest - features,
        low - features,
        features - high,
        features - highest,
    ]
    scaled = [
        np.log1p(np.maximum(deviation, 0) / (high - low + 0.01))
        for deviation in deviations
    ]
    return np.column_stack([np.ones(len(features)), *scaled])


def _extract_features(texts: pa.Array) -> np.ndarray:
    texts = texts.to_pylist()
    code_points, offsets = to_code_points(texts)
    categories = map_chars(code_points, _char_category_index, np.uint8)
    lengths = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(texts)) * _N_KINDS, lengths) + categories
    counts = np.bincount(flat_indices, minlength=len(texts) * _N_KINDS).reshape(
        -1, _N_KINDS
    )
    char_ratios = counts / (lengths[:, None] + _PSEUDO_CHARS)
    return np.column_stack([char_ratios, [_word_statistics(text) for text in texts]])


def _char_category_index(char: str) -> int:
    if char.isspace():
        return _LINE_BREAK if char == "\n" else _SPACE
    if char in ".,":
        return _PROSE_MARK
    category = unicodedata.category(char)
    return next(
        index
        for index, prefix in enumerate(_CHAR_CATEGORIES)
        if category.startswith(prefix)
    )


def _word_statistics(text: str) -> tuple[float, ...]:
    words = text.split()
    lines = [line for line in text.split("\n") if line]
    counts = Counter(words)
    n_smoothed = len(words) + _PSEUDO_WORDS
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return (
        np.log1p(len(words)),
        np.log1p(lengths.sum() / max(len(words), 1)),
        np.count_nonzero(lengths > 3) / n_smoothed,
        (len(words) - len(counts)) / n_smoothed,
        (max(counts.values(), default=1) - 1) / n_smoothed,
        (max(len(words) - 2, 0) - len(set(zip(words, words[1:], words[2:]))))
        / n_smoothed,
        (len(lines) - len(set(lines))) / (len(lines) + 1),
        np.log1p(len(words) / max(len(lines), 1)),
    )
