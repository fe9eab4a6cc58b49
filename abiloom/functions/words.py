"""SQL builders for validating and decoding a single ABI value from its padded hex digits.

Arguments are SQL snippets, so they can be literals (for an event known at planning time) or columns
(for a layout joined onto each log). ``n_digits`` is the number of hex digits that hold the value;
the rest are padding. A number may be ``signed`` and have ``scale`` decimal places.
"""

from abiloom.functions.bigint import (
    NARROW_HEX_DIGITS,
    narrow_word_to_text,
    word_to_text,
)
from abiloom.functions.sql import let

# Value kinds, most common first.
VALUE_KINDS = ("address", "number", "bytes", "bool", "string")


def hex_to_bytes(text: str) -> str:
    """Decode a ``0x``-prefixed string to bytes; null unless it is valid, even-length hex."""
    return f"""IF(substr({text}, 1, 2) IN ('0x', '0X') AND octet_length({text}) & 1 = 0,
                  unhex(substr({text}, 3)), NULL)"""


def is_word(text: str) -> str:
    """Check that the string is ``0x`` followed by 64 hex digits. Never evaluates to null."""
    return f"(length({hex_to_bytes(text)}) <=> 32)"


def has_valid_padding(
    kind: str, word: str, n_digits: str, signed: str = "false"
) -> str:
    """Check that the value is zero-padded, or sign-extended if it is a negative number."""
    if kind == "address":
        return f"startswith({word}, '{'0' * 24}')"
    if kind == "bool":
        return f"{word} <= '{1:064x}'"
    if kind == "number":
        return f"""IF({signed} AND substr({word}, 65 - {n_digits}, 1) >= '8',
            startswith(lower({word}), repeat('f', 64 - {n_digits})),
            startswith({word}, repeat('0', 64 - {n_digits})))"""
    return f"endswith({word}, repeat('0', octet_length({word}) - {n_digits}))"


def value_text(kind: str, word: str, n_digits: str, signed: str, scale: str) -> str:
    """Decode the value to a string. Hex case is preserved, and invalid UTF-8 yields null."""
    if kind == "number":
        is_narrow = n_digits.isdigit() and int(n_digits) <= NARROW_HEX_DIGITS
        to_text = narrow_word_to_text if is_narrow else word_to_text
        return _format_fixed_point(to_text(word, signed), scale)
    return {
        "address": f"concat('0x', substr({word}, 25))",
        "bytes": f"concat('0x', substr({word}, 1, {n_digits}))",
        "bool": f"string(endswith({word}, '1'))",
        "string": f"try_validate_utf8(string(unhex(substr({word}, 1, {n_digits}))))",
    }[kind]


def _format_fixed_point(unscaled: str, scale: str) -> str:
    """Format an unscaled base-10 integer string with ``scale`` decimal places, e.g. ``-0.0120``."""
    if scale == "0":
        return unscaled
    padded = f"regexp_replace(whole, '^(-?)', concat('$1 ', repeat('0', {scale})))"
    with_decimal_point = (
        f"regexp_replace({padded}, concat(' 0*(.+)(.{{', {scale}, '}})'), '$1.$2')"
    )
    return let("whole", unscaled, f"IF({scale} = 0, whole, {with_decimal_point})")
