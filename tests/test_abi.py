"""Tests for parsing event definitions and deriving table names and schemas from them."""

import pytest

from abiloom.abi.columns import argument_columns, spark_type, table_name
from abiloom.abi.events import Event, parse_type
from abiloom.queries.events import MATCHED


def column_names(declaration):
    return [column.name for column in argument_columns(Event.of(declaration))]


def test_signature_uses_canonical_types_at_any_depth():
    event = Event.of(
        "Deep(uint indexed a, (int b, (fixed c, bytes)[2] d)[] e) anonymous"
    )
    assert event.signature == "Deep(uint256,(int256,(fixed128x18,bytes)[2])[])"
    assert (event.indexed_flags, event.n_topics, event.anonymous) == ("10", 1, True)


def test_declaration_and_json_parse_to_same_event():
    event_json = '{"name": "Paid", "inputs": [{"name": "to", "type": "address", "indexed": true}]}'
    assert Event.of(event_json) == Event.of("Paid(address indexed to)")


@pytest.mark.parametrize(
    "text", "uint7 uint264 int0 bytes0 bytes33 fixed8x81 uint8[ tuple byte".split()
)
def test_rejects_nonstandard_types(text):
    with pytest.raises(ValueError):
        parse_type(text)


@pytest.mark.parametrize(
    "text", ["Paid", "Paid((uint8 a)", "Paid(uint8 a b c)", "(uint8)"]
)
def test_rejects_malformed_declarations(text):
    with pytest.raises(ValueError):
        Event.of(text)


@pytest.mark.parametrize(
    ("abi_types", "expected"),
    [
        ("uint8 uint56 int64", "bigint"),
        ("uint64 uint120 int72 int120", "decimal(38,0)"),
        ("uint128 int128 uint256 fixed8x1 address bytes4 function", "string"),
        ("bool[2][]", "array<array<boolean>>"),
    ],
)
def test_spark_type_is_narrowest_lossless_type(abi_types, expected):
    assert {
        spark_type(parse_type(text)).simpleString() for text in abi_types.split()
    } == {expected}


def test_conflicting_column_names_are_prefixed_with_path():
    expected = (
        "buyer args_bid_amount seller args_ask_amount bps payee args_blockNumber arg3"
    )
    assert column_names(MATCHED) == expected.split()


def test_column_names_are_unique_ignoring_case():
    assert column_names("E(bool a, bool indexed A)") == ["args_A_0", "args_a_1"]
    names = column_names("E(bool a, bool A, bool args_a_0, bool Event)")
    assert len({name.lower() for name in names} - {"event"}) == 4


def test_overloaded_events_get_distinct_table_names():
    declarations = [
        "E(bool a)",
        "e(bool a)",
        "E(bool b)",
        "E(bool indexed a)",
        "E(uint8 a)",
    ]
    assert len({table_name(Event.of(text)).lower() for text in declarations}) == len(
        declarations
    )
