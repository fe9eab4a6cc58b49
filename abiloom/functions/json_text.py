"""Strict JSON parsing. Input columns are passed by name.

Spark's ``from_json`` is lenient in ways that would hide malformed input: it accepts single quotes,
ignores trailing content after the first value, and coerces a value of any type into a string
column. These functions accept exactly one standard JSON value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from abiloom.functions.sql import let

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def json_array_size(text: str) -> Column:
    """Return the length of a JSON array, or 0 unless the input is exactly one array."""
    return expr(f"coalesce(array_size({_array(text, 'string')}), 0)")


def json_entries(text: str) -> Column:
    """Return a JSON array's elements as strings, or null unless the input is exactly one array."""
    element_sql = _quote_if_string("plain", "typed")
    return _restore_string_quotes(
        text, _array(text, "string"), _array(text, "variant"), element_sql
    )


def json_members(text: str) -> Column:
    """Return a JSON object's members as ``key`` and ``value`` strings, including duplicate keys.

    The result is null unless the input is exactly one object.
    """
    member_sql = (
        f"struct(plain.key, {_quote_if_string('plain.value', 'typed.value')} AS value)"
    )
    return _restore_string_quotes(
        text, unquoted_members(text), _parse_members(text, "variant"), member_sql
    )


def unquoted_members(text: str) -> str:
    """Build SQL like ``json_members``, but with string values unquoted."""
    return _parse_members(text, "string")


def json_fields(text: str, field_types: dict[str, str]) -> str:
    """Build SQL that extracts fields of a JSON object. Null unless the input is exactly one object.

    A string field accepts a value of any type; a variant field preserves the JSON type.
    """
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in field_types.items()
    )
    return _parse_single_value(
        text, f"struct<{fields}, _seal: string>", '{"_seal":"%s"}', "{}._seal"
    )


def _restore_string_quotes(
    text: str, strings_sql: str, variants_sql: str, merge_sql: str
) -> Column:
    """Return ``strings_sql``, zipped with ``variants_sql`` via ``merge_sql`` if it may be ambiguous.

    Parsing as a string strips a JSON string's quotes, so its content can be mistaken for JSON. That
    requires an escape or an opening bracket, so few inputs need the slower variant parsing.
    """
    may_be_ambiguous = f"""contains({text}, char(92)) OR contains({text}, '"[')"""
    requoted = f"zip_with(items, {variants_sql}, (plain, typed) -> {merge_sql})"
    return expr(
        let(
            "items",
            strings_sql,
            f"coalesce(IF({may_be_ambiguous}, {requoted}, NULL), items)",
        )
    )


def _quote_if_string(string_sql: str, variant_sql: str) -> str:
    return f"IF(schema_of_variant({variant_sql}) = 'STRING', to_json({variant_sql}), {string_sql})"


def _parse_members(text: str, value_type: str) -> str:
    parsed = _parse_single_value(
        text, f"map<string, {value_type}>", '{"%s":0}', "get(map_keys({}), 0)"
    )
    return f"map_entries({parsed})"


def _array(text: str, element_type: str) -> str:
    return _parse_single_value(
        text, f"array<{element_type}>", '["%s"]', "try_cast(get({}, 0) AS string)"
    )


def _parse_single_value(
    text: str, value_type: str, sentinel_template: str, extract_template: str
) -> str:
    """Parse one JSON value and reject trailing content, which ``from_json`` would ignore.

    The input is parsed as the first element of an array whose second element holds a sentinel, the
    input's own hash. The sentinel is only found in second position if the input was exactly one
    value. ``sentinel_template`` is a JSON value of ``value_type`` with ``%s`` for the sentinel, and
    ``extract_template`` is the SQL that extracts it again.
    """
    sentinel = f"string(xxhash64({text}))"
    prefix, suffix = sentinel_template.split("%s")
    wrapped = f"concat('[', {text}, ',{prefix}', {sentinel}, '{suffix}]')"
    pair = f"from_json({wrapped}, 'array<{value_type}>', {_STRICT_JSON_OPTIONS})"
    return let(
        "pair",
        pair,
        f"IF({extract_template.format('get(pair, 1)')} = {sentinel}, get(pair, 0), NULL)",
    )
