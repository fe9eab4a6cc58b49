"""Exact arithmetic on integers that overflow every Spark numeric type.

Amounts have up to 78 digits and Spark decimals only 38, so tables store them as base-10 strings. To
sum them::

    df.withColumn("amount", to_limbs("amount"))
        .groupBy("account").agg(total("amount").alias("amount"))
        .withColumn("amount", to_text("amount"))

A value is split into twelve signed *limbs* of seven digits; the most significant limb holds all
remaining digits. Limbs are added with Spark's built-in ``sum`` over longs, which supports partial
aggregation before the shuffle and window functions, and allows 900 billion rows per group without
overflow. Carries are propagated once, when a sum is converted back to a string. For that step,
every three limbs are combined into one 21-digit decimal *part*.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import desc, expr, length

from abiloom.functions.sql import let, named_struct

# Words with at most this many significant hex digits fit in a Spark decimal.
NARROW_HEX_DIGITS = 30

_LIMB_DIGITS, _PART_DIGITS, _N_PARTS = 7, 21, 4
_LIMB_FIELDS = tuple(f"limb{limb_index}" for limb_index in range(3 * _N_PARTS))
# Hex digits per chunk, chosen so that sums of chunk * part stay within Spark's 38-digit precision.
_HEX_CHUNK_DIGITS = 13


def word_to_text(word: str, signed: str) -> str:
    """Build SQL that converts 64 hex digits to a base-10 string (two's complement if ``signed``)."""
    # Fast path: all ones (an unlimited approval) is by far the most common wide value.
    all_ones_sql = f"IF({signed}, '-1', '{2**256 - 1}')"
    wide_sql = f"IF({word} = '{'f' * 64}', {all_ones_sql}, {let('hex', word, _long_multiply_to_text(signed))})"
    return f"coalesce({narrow_word_to_text(word, signed)}, {wide_sql})"


def narrow_word_to_text(word: str, signed: str) -> str:
    """Like ``word_to_text``, but evaluates to null for values wider than 120 bits."""
    padding_digits = 64 - NARROW_HEX_DIGITS
    is_negative = f"{signed} AND startswith(lower({word}), '{'f' * padding_digits}')"
    return f"""CASE
        WHEN startswith({word}, '{"0" * 48}') THEN conv(substr({word}, 49), 16, 10)
        WHEN startswith({word}, '{"0" * padding_digits}') OR {is_negative}
            THEN string({_hex_chunk(word, 34, 16)} * {2**60}BD + {_hex_chunk(word, 50, 15)}) END"""


def to_limbs(text: str) -> Column:
    """Split a column of signed base-10 strings into limbs, least significant first."""
    digits = f"replace({text}, '-', '')"
    sign = f"IF(startswith({text}, '-'), -1L, 1L)"

    def extract_limb(limb_index: int) -> str:
        offset = limb_index * _LIMB_DIGITS
        size = (
            _LIMB_DIGITS
            if limb_index < len(_LIMB_FIELDS) - 1
            else f"octet_length({digits})"
        )
        value = f"bigint(substr({digits}, -{offset} - {size}, {size}))"
        return f"{sign} * IF(octet_length({digits}) > {offset}, {value}, 0L)"

    return _make_limbs_struct(
        [extract_limb(limb_index) for limb_index in range(len(_LIMB_FIELDS))]
    )


def negate(limbs: str) -> Column:
    """Negate a column of limbs."""
    return _make_limbs_struct([f"-{limbs}.{limb}" for limb in _LIMB_FIELDS])


def difference(minuend: str, subtrahend: str) -> Column:
    """Subtract one column of limbs from another."""
    return _make_limbs_struct(
        [f"{minuend}.{limb} - {subtrahend}.{limb}" for limb in _LIMB_FIELDS]
    )


def total(limbs: str, over: str = "") -> Column:
    """Sum a column of limbs, as an aggregate or over the SQL window spec ``over``.

    The result is zero for empty or all-null input.
    """
    over_clause = f" OVER ({over})" if over else ""
    return _make_limbs_struct(
        [f"coalesce(sum({limbs}.{limb}){over_clause}, 0)" for limb in _LIMB_FIELDS]
    )


def to_text(limbs: str) -> Column:
    """Convert a column of limbs to base-10 strings without leading zeros.

    Nearly all sums fit in a decimal and are computed directly with decimal arithmetic.
    """
    fields = [f"{limbs}.{limb}" for limb in _LIMB_FIELDS]
    base = 10**_LIMB_DIGITS
    parts = [
        f"({low} + {middle} * {base}BD + {high} * {base**2}BD)"
        for low, middle, high in zip(fields[::3], fields[1::3], fields[2::3])
    ]
    return expr(f"""CASE
        WHEN ({" | ".join(fields[3:])}) = 0 THEN string({parts[0]})
        WHEN ({" | ".join(fields[5:])}) = 0 AND abs({parts[1]}) < 1e16BD
            THEN string({parts[0]} + {parts[1]} * {10**_PART_DIGITS}BD)
        ELSE {_signed_parts_to_text(parts)} END""")


def numeric_desc_sort_keys(text: str) -> list[Column]:
    """Return sort keys that put non-negative base-10 strings in descending numeric order."""
    return [length(text).desc(), desc(text)]


def _hex_chunk(word: str, start: int, size: int) -> str:
    """Build SQL that parses a slice of a word as a long. A 16-digit slice is two's complement."""
    return f"bigint(conv(substr({word}, {start}, {size}), 16, -10))"


def _long_multiply_to_text(signed: str) -> str:
    """Build SQL that converts the word bound to ``hex`` to base 10 using long multiplication.

    The word is the sum of its chunks, each weighted by a power of 16, minus 2^256 if negative. The
    weights are constants, so they are split into parts up front and each part is summed separately.
    """
    factors_by_weight = {2**256: f"IF({signed} AND hex >= '8', -1L, 0L)"}
    for end in range(64, 0, -_HEX_CHUNK_DIGITS):
        size = min(_HEX_CHUNK_DIGITS, end)
        factors_by_weight[16 ** (64 - end)] = _hex_chunk("hex", end - size + 1, size)
    parts = [
        " + ".join(
            f"factors[{i}] * {weight // 10**shift % 10**_PART_DIGITS}BD"
            for i, weight in enumerate(factors_by_weight)
            if weight >= 10**shift
        )
        for shift in range(0, _N_PARTS * _PART_DIGITS, _PART_DIGITS)
    ]
    return let(
        "factors",
        f"array({', '.join(factors_by_weight.values())})",
        _signed_parts_to_text(parts),
    )


def _signed_parts_to_text(parts: Sequence[str]) -> str:
    """Build SQL that converts parts of any magnitude and sign to a base-10 string.

    If the sum is negative, the parts are negated and the carries are propagated again.
    """
    # Spark's unary minus keeps only 34 digits of a decimal; subtraction is exact.
    negative_sql = "'-' || " + _propagate_carries("transform(parts, part -> 0 - part)")
    result_sql = f"CASE WHEN digits >= '1' THEN digits WHEN digits = '' THEN '0' ELSE {negative_sql} END"
    return let(
        "parts",
        f"array({', '.join(parts)})",
        let("digits", _propagate_carries("parts"), result_sql),
    )


def _propagate_carries(parts: str) -> str:
    """Build SQL for the digits after carry propagation. For a negative sum only the sign is valid.

    Decimal division is slow, so a bias is added to give every part exactly 38 digits regardless of
    sign: the last 21 are output digits and the first 17 are the biased carry.
    """
    bias = 5 * 10 ** (37 - _PART_DIGITS)
    carry_width = 38 - _PART_DIGITS
    carry = f"(bigint(substr(done, 1, {carry_width})) - {bias})"
    digits = f"substr(done, {carry_width + 1})"
    return f"""aggregate({parts}, '{bias}',
        (done, part) -> string(part + {carry} + {bias * 10**_PART_DIGITS}BD) || {digits},
        done -> trim(LEADING '0' FROM string({carry}) || {digits}))"""


def _make_limbs_struct(limb_exprs: Sequence[str]) -> Column:
    return expr(named_struct(dict(zip(_LIMB_FIELDS, limb_exprs))))
