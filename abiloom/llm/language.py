"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and one binary classifier over hashed character n-grams predicts each
bit. Loss-weighted decoding (Escalera et al., 2010) picks the nearest codeword, weighting each bit
by its accuracy for that language. A prediction is ambiguous if the runner-up scores nearly as high.

The classifiers are regularised least squares, fitted on the shards of a sample and averaged.
"""

from dataclasses import dataclass
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    when,
    xxhash64,
)

from abiloom.llm.texts import to_code_points, map_chars, map_texts
from abiloom.llm.training import attach_texts

UNDETERMINED = "und"

_ORDERS, _FEATURE_BITS = 4, 13
_N_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_RIDGE_PENALTY = 0.1
_MAX_EXHAUSTIVE_LANGUAGES = 7
_EXCERPT_WORDS = (1, 2, 3, 5, 8, 20)
_TEXTS_PER_CHUNK = 16
# Exponent used to convert the weighted losses into scores that sum to 1.
_SHARPNESS = 6


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their ``codewords`` of 1 and -1, and one binary classifier per codeword bit."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def identify(self, text: Column | str, min_lead: float = 0.5) -> Column:
        """Classify the full text, returning a struct of ``lang``, ``score`` and ``ambiguous``.

        The score is normalised across languages and ranges from 0 to 1. A prediction is ambiguous
        if its margin over the runner-up is less than ``min_lead``. Null texts and texts without
        letters are ``und`` with score 0 and ambiguous, as are all texts if the model is empty.
        """
        return_type = "struct<lang: string, score: double, ambiguous: boolean>"
        return map_texts(text, partial(self._identify, min_lead=min_lead), return_type)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit margins to normalised language scores using exponential loss."""
        losses = sum(
            np.exp(-bit * margins) @ (self.trust * (self.codewords == bit)).T
            for bit in (1, -1)
        )
        scores = losses**-_SHARPNESS
        return scores / scores.sum(axis=1, keepdims=True)

    def _identify(self, texts: pa.Array, min_lead: float) -> pa.Array:
        features = _extract_features(texts.to_pylist())
        scores = self.decode(features @ self.weights) * features.any(
            axis=1, keepdims=True
        )
        scores = np.pad(scores, ((0, 0), (2, 0)))
        runner_up, best = np.sort(scores, axis=1)[:, -2:].T
        labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages])
        fields = [
            labels.take(scores.argmax(axis=1)),
            best.round(9),
            best - runner_up < min_lead,
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "ambiguous"])


def fit_language_model(
    docs: DataFrame, shards: int = 8, shard_size: int = 600
) -> LanguageModel:
    """Fit a model that predicts ``lang``, using up to about ``shards * shard_size`` documents.

    Every language gets the same quota, sampled by a hash of the ids. Rows with a null id or
    language are ignored, and duplicate rows count once. Small inputs use fewer shards.
    """
    labelled = docs.select("doc_id", "lang").dropna().distinct()
    doc_counts = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(doc_counts)
    quota = max(1, shard_size // max(len(doc_counts), 1))
    codewords = _build_codewords(len(languages))
    if not languages:
        return LanguageModel([], codewords, np.zeros((_N_FEATURES, 1)), codewords)
    shards = min(shards, -(-max(doc_counts.values()) // quota))
    rare_langs = [
        language for language in languages if doc_counts[language] < shards * quota
    ]
    examples = attach_texts(
        docs, _sample_into_shards(labelled, rare_langs, shards, quota)
    )
    fit_shard = partial(_fit_shard, languages=languages, codewords=codewords)
    fits = (
        examples.withColumn("text", make_valid_utf8("text"))
        .repartition(shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: fit_shard(shard), "shard long, weights binary, right binary"
        )
    )
    fits = sorted(fits.collect())
    weights = np.mean([np.frombuffer(fit.weights) for fit in fits], axis=0)
    n_correct = 1 + np.sum([np.frombuffer(fit.right) for fit in fits], axis=0).reshape(
        codewords.shape
    )
    bit_weights = n_correct / n_correct.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages, codewords, weights.reshape(_N_FEATURES, -1), bit_weights
    )


def _sample_into_shards(
    labelled: DataFrame, rare_langs: list[str], shards: int, quota: int
) -> DataFrame:
    """Sample up to ``quota`` ids per language and shard. Shards may share ``rare_langs`` ids."""
    hash_shard = array(pmod(xxhash64("doc_id"), shards))
    candidate_shards = when(
        col("lang").isin(rare_langs), lit(list(range(shards)))
    ).otherwise(hash_shard)
    window = Window.partitionBy("lang", "shard").orderBy(
        xxhash64("shard", "doc_id"), "doc_id"
    )
    # Spark applies the rank limit within each task before the shuffle.
    ranked = labelled.withColumn("shard", explode(candidate_shards)).withColumn(
        "rank", row_number().over(window)
    )
    return ranked.filter(col("rank") <= quota).drop("rank")


def _build_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages, or a Hadamard code for many.

    In both cases, any two codewords differ in more than half of their bits.
    """
    languages = np.arange(n_languages)[:, None]
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        bits = np.arange(1, 1 << max(n_languages - 1, 1)) >> languages & 1
    else:
        columns = np.arange(1, 1 << (n_languages - 1).bit_length())
        bits = np.bitwise_count(languages & columns) & 1
    return 1.0 - 2 * bits


def _fit_shard(
    shard: pa.Table, languages: list[str], codewords: np.ndarray
) -> pa.Table:
    """Fit each bit's weights and count its correct leave-one-out predictions per language."""
    shard = shard.sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    texts = shard["text"].to_pylist()
    texts += list(map(_excerpt, texts, cycle(_EXCERPT_WORDS)))
    labels = np.tile(pc.index_in(shard["lang"], pa.array(languages)).to_numpy(), 2)
    features = np.empty((len(texts), _N_FEATURES), np.float32)
    for start in range(0, len(texts), _TEXTS_PER_CHUNK):
        chunk = slice(start, start + _TEXTS_PER_CHUNK)
        features[chunk] = _extract_features(texts[chunk])
    gram_inv = np.linalg.inv(
        features @ features.T + _RIDGE_PENALTY * np.eye(len(texts))
    )
    dual_coefs = gram_inv @ codewords[labels]
    loo_margins = codewords[labels] - dual_coefs / np.diag(gram_inv)[:, None]
    n_correct = np.eye(len(languages))[labels].T @ (loo_margins * codewords[labels] > 0)
    weights = (features.T @ dual_coefs.astype(np.float32)).astype(np.float64)
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "weights": [weights.tobytes()],
            "right": [n_correct.tobytes()],
        }
    )


def _excerpt(text: str, n_words: int) -> str:
    """Return up to ``n_words`` words from the middle, as a training example for short texts."""
    words = text.split()
    return " ".join(words[len(words) // 2 :][:n_words])


def _extract_features(texts: list[str]) -> np.ndarray:
    """Return square roots of hashed n-gram relative frequencies. Non-letters act as separators."""
    code_points, offsets = to_code_points(
        [f" {text.lower()}{' ' * _ORDERS}" for text in texts]
    )
    letters = map_chars(code_points, lambda char: ord(char) * char.isalpha(), np.uint32)
    row_offsets = np.repeat(np.arange(len(texts)) * _N_FEATURES, np.diff(offsets))
    hashes, flat_indices = np.zeros_like(letters), []
    for order in range(_ORDERS):
        hashes = (hashes + np.roll(letters, order)) * _HASH_MULTIPLIER
        flat_indices.append(row_offsets + (hashes >> 32 - _FEATURE_BITS))
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _N_FEATURES
    )
    counts = counts.reshape(len(texts), _N_FEATURES)
    # Discard n-grams without letters, which all hash to 0.
    counts[:, 0] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
