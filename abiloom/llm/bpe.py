"""Byte-level BPE tokenization backed by sentencepiece.

A rank file is converted directly to a sentencepiece model: each byte maps to a unique character,
each token becomes a piece scored by its negative rank, and normalisation is the identity. Merging
the highest-scoring pair first is then equivalent to merging by lowest rank. No training is needed.
"""

import base64
import hashlib
import os
import struct
from codecs import charmap_decode
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import col

from abiloom.llm.texts import map_chunks, map_texts, lengths_to_offsets

# Pre-tokenization pattern used by common byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code points of letters and numbers added after Unicode 16. Other tokenizers treat them as
# symbols, and token ids must not depend on the installed Unicode tables.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_PATTERN = (
    "[" + "".join(regex.sub(r"\w+", r"\\x{\g<0>}", _NEWER_UNICODE_RANGES).split()) + "]"
)
# One character per byte value. None of them has a special meaning in sentencepiece.
_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
_VIEWS = {
    "ids": "array<int>",
    "n_tokens": "long",
    "packed": "binary",
    "decoded": "binary",
}
_MAX_CACHED_PRE_TOKENS = 300_000
_MAX_CACHED_BYTES = 16 << 20


class BytePairCodec:
    """Encodes and decodes columns using a vocabulary of tokens ordered by rank.

    The model is serialized with each task, so executors need no access to the vocabulary file.
    """

    def __init__(
        self, tokens: list[bytes], name: str = "bpe", pattern: str = SPLIT_PATTERN
    ) -> None:
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._model = _serialize_model(tokens)
        self._pattern = pattern
        self.version = (
            f"{name}@{hashlib.sha256(self._model + pattern.encode()).hexdigest()[:8]}"
        )

    @classmethod
    def from_ranks(cls, file_name: str, folder: str | None = None) -> "BytePairCodec":
        """Load a file of ``<base64 token> <rank>`` lines from ``folder`` or ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        fields = path.read_bytes().split()
        tokens = dict(
            zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2]), strict=True)
        )
        if sorted(tokens) != list(range(len(fields) // 2)):
            raise ValueError(f"the ranks in {path} don't count up from 0")
        return cls([tokens[rank] for rank in range(len(tokens))], path.stem)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as ids, without special tokens. Null or empty text yields no ids."""
        return map_texts(
            text, _LoadedTokenizer(self._model, self._pattern).encode, "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to bytes. Returns null if the array is null or has a null or unknown id."""
        ids = col(ids) if isinstance(ids, str) else ids
        return map_chunks(
            ids, _LoadedTokenizer(self._model, self._pattern).decode, "binary"
        )

    def views(self, text: Column | str, *names: str) -> Column:
        """Return a struct of the requested views of ``encode``, computed in one Python worker.

        The available views are ``ids``, ``n_tokens`` (the token count), ``packed`` (the ids as
        little-endian 32-bit integers, which training loaders memory-map) and ``decoded`` (the ids
        decoded back to bytes).
        """
        fields = ", ".join(f"{name}: {_VIEWS[name]}" for name in names)
        engine = _LoadedTokenizer(self._model, self._pattern)
        return map_texts(text, partial(engine.views, names=names), f"struct<{fields}>")


def token_counts(
    text: Column | str, codecs: Sequence[BytePairCodec]
) -> dict[str, Column]:
    """Return token count columns keyed by codec ``version``, pre-tokenizing once per pattern."""
    counts = {}
    for pattern in dict.fromkeys(codec._pattern for codec in codecs):
        pattern_codecs = [codec for codec in codecs if codec._pattern == pattern]
        engines = [_LoadedTokenizer(codec._model, pattern) for codec in pattern_codecs]
        pre_tokenizer = _PreTokenizer(pattern, partial(_count_tokens, engines))
        totals = map_texts(
            text, partial(pre_tokenizer.sums, width=len(pattern_codecs)), "array<long>"
        )
        counts |= {codec.version: totals[i] for i, codec in enumerate(pattern_codecs)}
    return counts


class _PreTokenizer:
    """Splits texts into pre-tokens and maps each to integers with ``convert``, caching results."""

    def __init__(
        self, pattern: str, convert: Callable[[list[str]], Iterable[Sequence]]
    ) -> None:
        self._pattern = regex.compile(pattern)
        self._convert = convert
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def lists(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the integers of its pre-tokens concatenated in order."""
        masked = pc.replace_substring_regex(texts, _NEWER_UNICODE_PATTERN, "\ufffd")
        pre_tokens = list(map(self._split, texts.to_pylist(), masked.to_pylist()))
        if (
            len(self._known) > _MAX_CACHED_PRE_TOKENS
            or self._known_bytes > _MAX_CACHED_BYTES
        ):
            self._known, self._known_bytes = {}, 0
        self._learn(list(set(chain.from_iterable(pre_tokens)).difference(self._known)))
        rows = [b"".join(map(self._known.__getitem__, row)) for row in pre_tokens]
        values = np.frombuffer(b"".join(rows), "<i4")
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(row) // 4 for row in rows]), values
        )

    def sums(self, texts: pa.Array, width: int) -> pa.Array:
        """Return, for each text, the element-wise sum of its pre-tokens' ``width`` integers."""
        rows = (row.values.to_numpy().reshape(-1, width) for row in self.lists(texts))
        return pa.array([row.sum(axis=0, dtype=np.int64) for row in rows])

    def _split(self, text: str, masked: str) -> list[str]:
        if masked == text:
            return self._pattern.findall(text, concurrent=False)
        return [text[slice(*match.span())] for match in self._pattern.finditer(masked)]

    def _learn(self, pre_tokens: list[str]) -> None:
        pieces = [_token_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        for pre_token, values in zip(
            pre_tokens, self._convert(pieces) if pieces else ()
        ):
            self._known[pre_token] = struct.pack(f"<{len(values)}i", *values)
        self._known_bytes += sum(map(len, pieces))


class _LoadedTokenizer:
    """Per-task tokenizer that lazily loads the serialized model."""

    def __init__(self, model: bytes, pattern: str) -> None:
        self._model, self._splitter = model, _PreTokenizer(pattern, self.merge)

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _ranks(self) -> dict[str, int]:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return {piece: rank for rank, piece in enumerate(pieces)}

    @cached_property
    def _tokens(self) -> pa.Array:
        char_to_byte = {ord(char): byte for byte, char in enumerate(_ALPHABET)}
        return pa.array(
            [piece.translate(char_to_byte).encode("latin-1") for piece in self._ranks]
        )

    def merge(self, pieces: list[str]) -> list[list[int]]:
        """Encode byte-mapped pre-tokens. Exact vocabulary matches take precedence over merges."""
        merged = self._processor.encode(pieces, num_threads=1)
        ranks = self._ranks
        return [
            [ranks[piece]] if piece in ranks else ids
            for piece, ids in zip(pieces, merged)
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._splitter.lists(texts)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        return _concat_by_list(
            id_lists, self._tokens.take(pc.if_else(in_vocab, ids, None))
        )

    def views(self, texts: pa.Array, names: tuple[str, ...]) -> pa.Array:
        ids = self.encode(texts)
        builders = {
            "ids": lambda: ids,
            "n_tokens": lambda: ids.value_lengths().cast(pa.int64()),
            "packed": lambda: _concat_by_list(
                ids, ids.flatten().view(pa.binary(4)).cast(pa.binary())
            ),
            "decoded": lambda: self.decode(ids),
        }
        return pa.StructArray.from_arrays([builders[name]() for name in names], names)


def _count_tokens(
    engines: list[_LoadedTokenizer], pieces: list[str]
) -> Iterable[tuple[int, ...]]:
    return zip(*[map(len, engine.merge(pieces)) for engine in engines])


def _concat_by_list(lists: pa.Array, parts: pa.Array) -> pa.Array:
    """Concatenate ``parts`` into one value per list. ``parts`` aligns with flattened ``lists``."""
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, parts, mask=lists.is_null()), b""
    )


def _token_to_piece(token: bytes) -> str:
    return charmap_decode(token, "strict", _ALPHABET)[0]


def _serialize_model(tokens: list[bytes]) -> bytes:
    """Serialize a sentencepiece ``ModelProto`` whose piece ids are the token ranks."""
    # Protobuf field numbers. Model: 1 pieces, 2 trainer, 3 normaliser. Piece: 1 text, 2 score,
    # 3 type (2 is the unknown piece). Trainer: 3 model type (2 is BPE). Normaliser: 1 name, 3 add a
    # leading space, 4 remove extra whitespace, 5 escape whitespace.
    pieces = [
        {1: _token_to_piece(token), 2: -float(rank)}
        for rank, token in enumerate(tokens)
    ]
    pieces.append({1: "<unk>", 3: 2})
    settings = {2: {3: 2}, 3: {1: "identity", 3: 0, 4: 0, 5: 0}}
    return b"".join(_encode_field(1, piece) for piece in pieces) + _encode_message(
        settings
    )


def _encode_message(fields: dict) -> bytes:
    return b"".join(_encode_field(number, value) for number, value in fields.items())


def _encode_field(number: int, value: int | float | str | dict) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, int):
        return _encode_varint(number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    payload = value.encode() if isinstance(value, str) else _encode_message(value)
    return _encode_varint(number << 3 | 2) + _encode_varint(len(payload)) + payload


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
