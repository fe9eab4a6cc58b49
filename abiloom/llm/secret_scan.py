"""Detect credentials in text with regex rules, plus a conditional random field (CRF) for the rest.

The CRF assigns each token a BIO tag (begin, inside or outside a secret) using Viterbi decoding. Its
features cover token shape, neighbouring words and document-level properties.
"""

import random
import re
import string
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
)

from abiloom.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf
from abiloom.llm.secret_examples import Span, inject_synthetic_example
from abiloom.llm.texts import to_code_points, map_chars, map_texts, lengths_to_offsets
from abiloom.llm.training import sample_ids, attach_texts

_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
# Maps each kind to (regex, capture group containing the secret, minimum length of that group).
RULES = {
    "assign": (rf"(?i){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
CRF_KIND = "crf"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_EXCERPT_CHARS = 160

# Bit flags for the word character classes; 32 flags letters that are not hex digits. Any other
# non-whitespace character is treated as punctuation (_MARK) and forms its own token.
_WORD_CLASSES = {
    "abcdef": 1,
    string.ascii_lowercase[6:]: 1 | 32,
    "ABCDEF": 2,
    string.ascii_uppercase[6:]: 2 | 32,
    string.digits: 4,
    "+/_-": 8,
}
_FOREIGN_LETTER, _MARK = 16, 64
_LENGTH_BINS = (2, 4, 8, 12, 16, 20, 28, 40)
_SWITCH_RATE_BINS = (0.1, 0.25, 0.45)
_MARK_RATIO_BINS = (0.25, 0.5)
_N_SHAPES = (_MARK + 1) * (len(_LENGTH_BINS) + 1)
_CONTEXT_OFFSETS = (-4, -3, -2, -1, 0, 1)
_NAME_CHARS = 6
_PREFIX_CHARS = 3
_MIN_OCCURRENCES = 8


@dataclass(frozen=True)
class SecretScanner:
    """A fitted CRF tagger with its vocabularies of word suffixes and secret prefixes."""

    crf: Crf
    words: np.ndarray
    prefixes: np.ndarray

    def spans(self, text: Column | str) -> Column:
        """Return each text's secret spans (``kind``, ``start``, ``end``), sorted by start and kind.

        Offsets are zero-based code points, end-exclusive. Rule spans cover the full regex match.
        Tagger spans have kind 'crf', and spans of different kinds may overlap. Null and empty texts
        yield no spans, and identical texts yield identical spans.
        """
        return map_texts(
            text, self._scan, "array<struct<kind: string, start: long, end: long>>"
        )

    def _scan(self, column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        spans = [
            [(kind, *match.span()) for kind, match in row]
            for row in _find_rule_matches(column, texts)
        ]
        tokens = _TokenArrays(texts)
        tags = self.crf.viterbi(
            tokens.features(self.words, self.prefixes)[0], tokens.firsts
        )
        is_span_end = (tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE)
        for first, last in zip(
            np.flatnonzero(tags == BEGIN), np.flatnonzero(is_span_end)
        ):
            row = tokens.rows[first]
            offset = tokens.offsets[row]
            spans[row].append(
                (CRF_KIND, tokens.starts[first] - offset, tokens.ends[last] - offset)
            )
        return pa.array([sorted(row, key=itemgetter(1)) for row in spans], _SPANS_TYPE)


def fit_secret_scanner(
    docs: DataFrame, n_examples: int = 4000, seed: int = 0
) -> SecretScanner:
    """Train on one short excerpt from each of ``n_examples`` documents, to learn the corpus's prose.

    Rule matches are labelled as secrets, and a synthetic credential or hard negative is injected
    into each excerpt. If there are too few documents, they are reused round-robin; if there are
    none, training uses only the synthetic examples.
    """
    n_start_positions = greatest(length("text") - _EXCERPT_CHARS, lit(0)) + 1
    excerpt = substring(
        "text", (pmod(F.hash("doc_id"), n_start_positions) + 1), _EXCERPT_CHARS
    )
    sample = attach_texts(docs, sample_ids(docs, n_examples)).select(
        make_valid_utf8(excerpt)
    )
    return _fit(sorted(row[0] for row in sample.collect()) or [""], n_examples, seed)


def _fit(excerpts: list[str], n_examples: int, seed: int) -> SecretScanner:
    rng = random.Random(seed)
    rule_spans = [
        [match.span(RULES[kind][1]) for kind, match in row]
        for row in _find_rule_matches(pa.array(excerpts), excerpts)
    ]
    excerpt_indices = [n % len(excerpts) for n in range(n_examples)]
    texts, spans = zip(
        *[
            inject_synthetic_example(excerpts[i], rule_spans[i], rng)
            for i in excerpt_indices
        ]
    )
    tokens = _TokenArrays(texts)
    is_secret = tokens.overlap(spans)
    tags = np.where(
        is_secret, np.where(np.diff(is_secret, prepend=False), BEGIN, INSIDE), OUTSIDE
    )
    tags[is_secret & tokens.firsts] = BEGIN
    words = _build_vocabulary(tokens.names)
    prefixes = _build_vocabulary(tokens.prefixes[tags == BEGIN])
    features, n_features = tokens.features(words, prefixes)
    return SecretScanner(
        Crf.fit(features, tokens.firsts, tags, n_features), words, prefixes
    )


def _find_rule_matches(
    column: pa.Array, texts: list[str]
) -> list[list[tuple[str, re.Match]]]:
    """Return each text's leftmost non-overlapping matches per rule, dropping those too short."""
    matches_by_row = [[] for _ in texts]
    for kind, (pattern, group, min_length) in RULES.items():
        # Prefilter with Arrow's regex engine, which rejects most texts much faster than Python's.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(column, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row], re.ASCII)
            matches_by_row[row] += [
                (kind, match) for match in matches if len(match[group]) >= min_length
            ]
    return matches_by_row


class _TokenArrays:
    """Columnar representation of the tokens in a batch of concatenated texts."""

    def __init__(self, texts: list[str]) -> None:
        code_points, self.offsets = to_code_points(texts)
        classes = map_chars(code_points, _char_class, np.uint8)
        prev_classes = np.roll(classes, 1)
        in_word = (classes > 0) & (classes < _MARK)
        continues_word = in_word & np.roll(in_word, 1)
        self.starts = np.flatnonzero((classes > 0) & ~continues_word)
        self.ends = np.flatnonzero((prev_classes > 0) & ~continues_word)
        tokens_per_text = np.diff(np.searchsorted(self.starts, self.offsets))
        self.rows = np.repeat(np.arange(len(texts)), tokens_per_text)
        self.firsts = np.diff(self.rows, prepend=-1) > 0

        lengths = self.ends - self.starts
        class_masks = np.bitwise_or.reduceat(classes, self.starts).astype(np.int64)
        # Random strings switch often between upper case, lower case and digits. Skip the first
        # transition so that an initial capital doesn't count.
        cumulative_switches = lengths_to_offsets(
            continues_word & ((classes ^ prev_classes) & 7 > 0)
        )
        switches = (
            cumulative_switches[self.ends]
            - cumulative_switches[np.minimum(self.starts + 2, self.ends)]
        )
        self._shapes = (
            np.searchsorted(_LENGTH_BINS, lengths, "right") * (_MARK + 1) + class_masks
        )
        self._switching = np.searchsorted(_SWITCH_RATE_BINS, switches / lengths)
        self._spacing = 2 * (prev_classes[self.starts] > 0) + (classes[self.ends] > 0)
        mark_ratios = np.bincount(
            self.rows, class_masks == _MARK, len(texts)
        ) / np.maximum(tokens_per_text, 1)
        has_private_key = np.array(["PRIVATE KEY" in text for text in texts])
        self._file_kinds = (
            2 * np.searchsorted(_MARK_RATIO_BINS, mark_ratios) + has_private_key
        )[self.rows]

        # Key words by suffix, so that "db_password" and "password" share a feature.
        lowercase_bytes = code_points.astype(np.uint8).tobytes().lower() + bytes(8)
        windows = np.ndarray(len(code_points), "<i8", lowercase_bytes, strides=1)
        suffix_lengths = np.minimum(lengths, _NAME_CHARS)
        self.names = windows[self.ends - suffix_lengths] & (
            (1 << 8 * suffix_lengths) - 1
        )
        self.prefixes = windows[self.starts] & ((1 << 8 * _PREFIX_CHARS) - 1)
        self.prefixes[lengths < 16] = 0

    def features(
        self, words: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return the feature ids, one row per feature template, and the total feature count."""
        word_ids = _lookup_vocab_ids(self.names, words)
        vocab_size = len(words) + 1
        templates = [
            (np.zeros_like(word_ids), 1),
            (self._shapes, _N_SHAPES),
            (
                self._shapes + _N_SHAPES * self._switching,
                _N_SHAPES * (len(_SWITCH_RATE_BINS) + 1),
            ),
            (self._shapes + _N_SHAPES * self._file_kinds, _N_SHAPES * 6),
            (word_ids + vocab_size * self._spacing, vocab_size * 4),
            (_lookup_vocab_ids(self.prefixes, prefixes), len(prefixes) + 1),
            *[(self._shifted(self._shapes, shift), _N_SHAPES) for shift in (-1, 1)],
            *[
                (self._shifted(word_ids, shift), vocab_size)
                for shift in _CONTEXT_OFFSETS
            ],
        ]
        offsets = lengths_to_offsets([size for _, size in templates])
        return (
            np.stack(
                [values + offset for (values, _), offset in zip(templates, offsets)]
            ),
            offsets[-1],
        )

    def overlap(self, spans: list[list[Span]]) -> np.ndarray:
        """Return a boolean mask of the tokens that overlap any of their text's ``spans``."""
        covered = np.zeros(self.offsets[-1], bool)
        for offset, text_spans in zip(self.offsets, spans):
            for start, end in text_spans:
                covered[offset + start : offset + end] = True
        return (
            lengths_to_offsets(covered)[self.ends]
            > lengths_to_offsets(covered)[self.starts]
        )

    def _shifted(self, values: np.ndarray, shift: int) -> np.ndarray:
        """Return the value ``shift`` tokens ahead of each token, or 0 across a text boundary."""
        indices = np.arange(shift, len(values) + shift)
        in_bounds = (
            (indices >= 0)
            & (indices < len(values))
            & (np.roll(self.rows, -shift) == self.rows)
        )
        return np.roll(values, -shift) * in_bounds


def _char_class(char: str) -> int:
    if char.isspace():
        return 0
    matching_classes = (bits for chars, bits in _WORD_CLASSES.items() if char in chars)
    return next(matching_classes, _FOREIGN_LETTER if char.isalnum() else _MARK)


def _build_vocabulary(values: np.ndarray) -> np.ndarray:
    distinct, counts = np.unique(values, return_counts=True)
    return distinct[counts >= _MIN_OCCURRENCES]


def _lookup_vocab_ids(values: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return each value's one-based vocabulary index, or 0 if it is out of vocabulary."""
    return (
        pc.index_in(values, pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
        + 1
    )
