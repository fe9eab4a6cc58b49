"""Task-local word shingling: MinHash signatures, Bayesian pruning and exact Jaccard similarity."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash

from abiloom.llm.texts import lengths_to_offsets

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# b-bit MinHash (Li and König, 2010): only one byte per minimum is kept, so unequal minima can collide.
_COLLISION_PROBABILITY = 1 / 256
_VALUES_PER_ROUND = 32
_MATRIX_CELLS = 4 << 20


def signatures(texts: pa.Array, n: int, n_hashes: int) -> pa.Array:
    """Return an ``n_hashes``-byte signature per text. Byte match rates approximate similarity."""
    vocabulary, word_ids, lengths = _encode_words(texts, n)
    hashes = map(xxhash.xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_pylist())
    hashes = np.fromiter(hashes, np.uint64, len(vocabulary))[word_ids]
    min_hashes = compute_signatures(
        shingle_hashes(hashes, lengths, n), lengths - n + 1, n_hashes
    )
    return pa.array(
        [row.tobytes() for row in (min_hashes * HASH_MULTIPLIER >> 56).astype(np.uint8)]
    )


def shingle_hashes(values: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` concatenated ``values``, skipping those that cross a text boundary."""
    shingles = np.convolve(values, np.cumprod(np.full(n, HASH_MULTIPLIER)), "valid")
    cross_boundary = lengths_to_offsets(lengths)[1:-1, None] - np.arange(1, n)
    return np.delete(shingles, cross_boundary.ravel())


def compute_signatures(
    hashes: np.ndarray, counts: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return the minimum of each text's ``counts`` hashes under each of ``n_hashes`` permutations."""
    odd_hashes = (hashes >> 32).astype(np.uint32) | 1
    starts = lengths_to_offsets(counts)[:-1]
    factors = [
        np.uint32(xxhash.xxh32_intdigest(b"", seed) | 1) for seed in range(n_hashes)
    ]
    buffer = np.empty_like(odd_hashes)
    minima = [
        np.minimum.reduceat(np.multiply(odd_hashes, factor, buffer), starts)
        for factor in factors
    ]
    return np.stack(minima, 1)


def min_match_schedule(
    threshold: float, tolerance: float, n_hashes: int
) -> list[tuple[int, int]]:
    """Return (values compared so far, minimum matches required) for each pruning round.

    With fewer matches, the posterior probability that a pair's similarity reaches ``threshold`` is
    below ``tolerance``, under a uniform prior (Satuluri and Parthasarathy, 2012).
    """
    bin_edges = np.linspace(0, 1, 2001)
    p_match = (
        _COLLISION_PROBABILITY
        + (1 - _COLLISION_PROBABILITY) * (bin_edges[:-1] + bin_edges[1:]) / 2
    )
    schedule = []
    for n_compared in [
        *range(_VALUES_PER_ROUND, n_hashes, _VALUES_PER_ROUND),
        n_hashes,
    ]:
        matches = np.arange(n_compared + 1)[:, None]
        log_likelihood = matches * np.log(p_match) + (n_compared - matches) * np.log1p(
            -p_match
        )
        density = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        posterior = density[:, bin_edges[1:] >= threshold].sum(axis=1) / density.sum(
            axis=1
        )
        schedule.append((n_compared, int(np.argmax(posterior >= tolerance))))
    return schedule


def has_matching_band(
    left: np.ndarray, right: np.ndarray, rows_per_band: int
) -> np.ndarray:
    """Return a mask of the (left, right) signature pairs that match in at least one LSH band."""
    powers = np.uint64(257) ** np.arange(rows_per_band, dtype=np.uint64)
    left_keys, right_keys = (
        side.reshape(len(side), -1, rows_per_band) @ powers for side in (left, right)
    )
    return (left_keys[:, None] == right_keys).any(axis=2)


def prune_candidates(
    signature_matrix: np.ndarray, pairs: np.ndarray, looks: Iterable[tuple[int, int]]
) -> np.ndarray:
    """Compare signatures incrementally, dropping pairs below each round's minimum in ``looks``."""
    matches, start = np.zeros(len(pairs), np.int64), 0
    for end, min_matches in looks:
        chunk = signature_matrix[:, start:end]
        matches += np.count_nonzero(chunk[pairs[:, 0]] == chunk[pairs[:, 1]], axis=1)
        keep_mask = matches >= min_matches
        pairs = pairs[keep_mask]
        matches = matches[keep_mask]
        start = end
    return pairs


def jaccard_similarities(texts: pa.Array, n: int, pairs: np.ndarray) -> np.ndarray:
    """Return each pair's exact Jaccard similarity. Shingles are dictionary-encoded, not hashed."""
    vocabulary, word_ids, lengths = _encode_words(texts, n)
    starts = _shingle_starts(lengths, n)
    shingles = word_ids[starts].astype(np.int64)
    for shift in range(1, n):
        ngram_keys = pa.array(shingles * len(vocabulary) + word_ids[starts + shift])
        shingles = ngram_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    text_indices = np.repeat(np.arange(len(texts)), lengths - n + 1)
    keys = np.sort(shingles * len(texts) + text_indices)
    shingles, text_indices = np.divmod(keys[np.diff(keys, prepend=-1) > 0], len(texts))
    set_sizes = np.bincount(text_indices)
    intersections = _count_shared_shingles(shingles, text_indices, len(texts))[
        pairs[:, 0], pairs[:, 1]
    ]
    return intersections / (set_sizes[pairs].sum(axis=1) - intersections)


def _count_shared_shingles(
    shingles: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count shared shingles per text pair via incidence matrices. ``shingles`` must be sorted."""
    is_shared = np.bincount(shingles)[shingles] > 1
    text_indices = text_indices[is_shared]
    columns = np.cumsum(np.diff(shingles[is_shared], prepend=-1) > 0) - 1
    overlaps = np.zeros((n_texts, n_texts))
    chunk_width = _MATRIX_CELLS // n_texts
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((n_texts, columns[chunk][-1] - start + 1), np.float32)
        incidence[text_indices[chunk], columns[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _encode_words(texts: pa.Array, n: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode words, returning the vocabulary, word ids and word count per text.

    Texts shorter than ``n`` words are padded with empty strings to form one shingle.
    """
    tokenized = (text.lower().split() for text in texts.to_pylist())
    words = pa.array(
        [row + [""] * (n - len(row)) for row in tokenized], pa.list_(pa.string())
    )
    encoded = words.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        words.value_lengths().to_numpy(),
    )


def _shingle_starts(lengths: np.ndarray, n: int) -> np.ndarray:
    text_indices = np.repeat(np.arange(len(lengths)), lengths - n + 1)
    return np.arange(len(text_indices)) + text_indices * (n - 1)
