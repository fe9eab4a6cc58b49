"""Shared training utilities: fold assignment, bounded sampling and gradient descent."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from abiloom.llm.texts import text_or_empty


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether CRC-32(``doc_id`` as string) % ``n_folds`` is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def sample_ids(docs: DataFrame, size: int) -> DataFrame:
    """Deterministically sample the ``size`` distinct non-null ids with the lowest hashes."""
    ids = docs.select("doc_id").dropna().distinct()
    return ids.orderBy(xxhash64("doc_id"), "doc_id").limit(size)


def attach_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Add ``text`` to a small ``sample`` with a broadcast join, so no other text is shuffled.

    Duplicate ids resolve to the lexicographically smallest text.
    """
    joined = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return joined.groupBy(sample.columns).agg(F.min(text_or_empty()).alias("text"))


def minimise_with_adam(
    gradient_func: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015), decaying the learning ``rate`` linearly to zero."""
    params = initial_params.astype(np.float64)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_func(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params = params - rate * (1 - (step - 1) / steps) * direction
    return params
