"""Validation, normalization and checksumming of hex addresses and words."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, lit, lower, rlike, when
from pyspark.sql.types import ArrayType, StringType

from abiloom.functions.keccak import keccak256


def is_address(text: Column | str) -> Column:
    """Return whether the string is ``0x`` followed by 40 hex digits."""
    return rlike(text, lit(r"^0x[0-9a-fA-F]{40}\z"))


def is_word(text: Column | str) -> Column:
    """Return whether the string is ``0x`` followed by 64 hex digits."""
    return rlike(text, lit(r"^0x[0-9a-fA-F]{64}\z"))


def uniform_hex(text: Column | str) -> Column:
    """Normalize to lowercase with a ``0x`` prefix. Digits are not validated and null stays null."""
    lowercase = lower(text)
    return when(lowercase.startswith("0x"), lowercase).otherwise(
        concat(lit("0x"), lowercase)
    )


def to_checksum_address(address: Column | str) -> Column:
    """Return the EIP-55 checksummed address, or null if the input is not a valid address."""
    lowercase = lower(address)
    return _checksum_udf(when(is_address(lowercase), lowercase))


@arrow_udf(ArrayType(StringType()))
def checksummed_list(addresses: pa.Array) -> pa.Array:
    """Apply the EIP-55 checksum to each element of an array of valid lowercase addresses."""
    return pa.ListArray.from_arrays(
        addresses.offsets, _apply_checksum_case(addresses.values)
    )


@arrow_udf(StringType())
def _checksum_udf(addresses: pa.Array) -> pa.Array:
    return _apply_checksum_case(addresses)


def _apply_checksum_case(addresses: pa.Array) -> pa.Array:
    """Uppercase each letter whose hash nibble is 8 or more, hashing each distinct address once."""
    encoded = addresses.dictionary_encode()
    unprefixed = [
        address[2:] for address in encoded.dictionary.cast(pa.binary()).to_pylist()
    ]
    buffer = bytearray().join(b"0x" + address for address in unprefixed)
    chars = np.frombuffer(buffer, dtype=np.uint8).reshape(-1, 42)[:, 2:]
    nibble_is_high = np.unpackbits(keccak256(unprefixed), axis=1)[:, :160:4]
    chars -= np.uint8(ord("a") - ord("A")) * (nibble_is_high & (chars >= ord("a")))
    checksummed = pa.Array.from_buffers(
        pa.binary(42), len(unprefixed), [None, pa.py_buffer(buffer)]
    )
    return checksummed.cast(pa.string()).take(encoded.indices)
