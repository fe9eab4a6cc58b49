"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, concat, lit, make_valid_utf8

# Target chunk size for a Python worker and minimum size counted per row, in bytes or list elements.
_CHUNK_SIZE = 512 << 10
_ROW_SIZE = 1 << 10
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def null_safe_join_key(value: Column | str) -> Column:
    """Build an equi-join key under which nulls match each other and no other value."""
    return coalesce(concat(lit("="), value), lit(""))


def map_chunks(
    values: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF in small chunks to bound memory use. Values are never split.

    Spark's default 64 MB batches are buffered several times before reaching a worker, so this also
    lowers the session's Arrow batch size unless it has been set explicitly.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _iter_chunks(batch))

    return arrow_udf(apply, return_type)(values)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Run ``map_chunks`` on text, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return map_chunks(make_valid_utf8(text_or_empty(text)), func, return_type)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the newline-terminated texts, and their offsets."""
    encoded = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(encoded, "<u4"), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def map_chars(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over the characters, evaluating it once per distinct code point."""
    distinct_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(distinct_points[-1] + 1, dtype)
    lookup_table[distinct_points] = [
        func(chr(code_point)) for code_point in distinct_points
    ]
    return lookup_table[code_points]


def _iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = np.maximum(length_func(values).fill_null(0).to_numpy(), _ROW_SIZE)
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // _CHUNK_SIZE, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]
