"""Pack hex strings as binary for shuffles, since the default codec can't compress random digits.

Packing is lossless and two strings are equal if and only if their packed forms are, so packed
columns can be used as join keys. A leading tag byte distinguishes lowercase ``0x`` hex, which packs
to half its size, from other strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_HEX, _TEXT = "X'00'", "X'01'"


def pack_hex(df: DataFrame, *columns: str) -> DataFrame:
    """Pack string columns as binary, preserving nulls."""
    return df.withColumns({name: expr(_pack_sql(f"`{name}`")) for name in columns})


def unpack_hex(df: DataFrame, *columns: str) -> DataFrame:
    """Restore the original strings in columns packed by ``pack_hex``."""
    return df.withColumns({name: expr(_unpack_sql(f"`{name}`")) for name in columns})


def _pack_sql(text: str) -> str:
    raw_bytes = f"unhex(string(substr(binary({text}), 3)))"
    return f"""IF(startswith({text}, '0x') AND {_to_hex_sql(raw_bytes)} = {text},
                  concat({_HEX}, {raw_bytes}), concat({_TEXT}, binary({text})))"""


def _unpack_sql(packed: str) -> str:
    payload = f"substr({packed}, 2)"
    return f"IF(substr({packed}, 1, 1) = {_HEX}, {_to_hex_sql(payload)}, string({payload}))"


def _to_hex_sql(raw_bytes: str) -> str:
    return f"concat('0x', lower(hex({raw_bytes})))"
