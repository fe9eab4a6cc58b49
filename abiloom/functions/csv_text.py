"""SQL builders for CSV: comma-delimited, double quotes escaped by doubling, empty cells as null."""

from abiloom.functions.sql import let

# In these patterns \x27 is the single quote.
_CELL_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"][^,]*+|),'
_SPECIAL_CHAR_PATTERN = r'[,"\r\n]'
_STRING_PATTERN = r'(?:\x27[^\x27]*+\x27|"[^"]*+")'
_STRING_LIST_PATTERN = (
    rf"^\s*\[\s*(?:{_STRING_PATTERN}(?:\s*,\s*{_STRING_PATTERN})*+)?\s*\]\s*\z"
)


def split_cells(line: str) -> str:
    """Split a CSV line into cells, with null for empty ones. Null if a quote is unterminated."""
    unquoted = """CASE
        WHEN cell IN ('', '""') THEN NULL
        WHEN startswith(cell, '"') THEN replace(substr(cell, 2, length(cell) - 2), '""', '"')
        ELSE cell END"""
    return let(
        "found",
        f"regexp_extract_all(concat({line}, ','), r'{_CELL_PATTERN}', 1)",
        f"IF(array_join(found, ',') = {line}, transform(found, cell -> {unquoted}), NULL)",
    )


def join_cells(cells: str) -> str:
    """Join a string array into a CSV record. Nulls become empty cells; empty strings are quoted."""
    quoted = """concat('"', replace(cell, '"', '""'), '"')"""
    escaped_cell = (
        f"IF(cell = '' OR cell RLIKE r'{_SPECIAL_CHAR_PATTERN}', {quoted}, cell)"
    )
    # Most records contain only hex and numbers, so one check per record avoids per-cell escaping.
    needs_quotes = f"array_contains({cells}, '') OR concat_ws('', {cells}) RLIKE r'{_SPECIAL_CHAR_PATTERN}'"
    return f"array_join(IF({needs_quotes}, transform({cells}, cell -> {escaped_cell}), {cells}), ',', '')"


def parse_string_list(text: str) -> str:
    """Parse a list literal such as ``['a', "b"]`` into a string array, or null if malformed."""
    quoted_strings = f"regexp_extract_all({text}, r'{_STRING_PATTERN}', 0)"
    unquoted = (
        f"transform({quoted_strings}, quoted -> substr(quoted, 2, length(quoted) - 2))"
    )
    return f"IF({text} RLIKE r'{_STRING_LIST_PATTERN}', {unquoted}, NULL)"


def parse_non_negative_long(text: str) -> str:
    """Parse a digit string below 2^63 as a long. Null otherwise, e.g. for ``-1`` or ``5.6E+06``."""
    return rf"IF({text} RLIKE r'^[0-9]+\z', try_cast({text} AS bigint), NULL)"
