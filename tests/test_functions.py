"""Tests for column functions against known test vectors and pure-Python reference results."""

import hashlib
import random
from datetime import UTC, date, datetime

from pyspark.sql.functions import expr

from abiloom.functions import bigint
from abiloom.functions.hexes import to_checksum_address, uniform_hex
from abiloom.functions.json_text import json_array_size
from abiloom.functions.keccak import keccak256, topic_hashes
from abiloom.functions.times import parse_timestamp, utc_date, utc_hour, format_utc
from tests.support.checks import assert_same_rows, collect_rows

# Test vectors from EIP-55.
CHECKSUMMED_ADDRESSES = [
    "0x5aAeb6053F3E94C9b9A09f33669435E7Ef1BeAed",
    "0xfB6916095ca1df60bB79Ce92cE3Ea74c37c5d359",
    "0xdbF03B407c01E7cD3CBea99509d93f8DDDC8C6FB",
    "0xD1220A0cf47c7B9Be7A2E6BA89F429762e7b9aDb",
]


def evaluate_column(spark, column, inputs):
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    return [row[0] for row in collect_rows(df.select(column))]


def test_keccak_with_sha3_padding_matches_hashlib():
    rng = random.Random(0)
    messages = [rng.randbytes(size) for size in [*range(420), *[40] * 3000]]
    digests = [digest.tobytes() for digest in keccak256(messages, padding=0x06)]
    assert digests == [hashlib.sha3_256(message).digest() for message in messages]


def test_known_topic_hashes():
    assert topic_hashes(["", "Transfer(address,address,uint256)"]) == [
        "0xc5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470",
        "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef",
    ]


def test_checksum_address_restores_case_and_returns_null_for_invalid_input(spark):
    invalid = [
        None,
        "",
        "0x12",
        CHECKSUMMED_ADDRESSES[0][2:],
        CHECKSUMMED_ADDRESSES[0] + "\n",
        "0x" + "g" * 40,
    ]
    inputs = (
        [address.lower() for address in CHECKSUMMED_ADDRESSES]
        + CHECKSUMMED_ADDRESSES
        + invalid
    )
    assert evaluate_column(
        spark, to_checksum_address("text"), inputs
    ) == CHECKSUMMED_ADDRESSES * 2 + [None] * len(invalid)


def test_uniform_hex(spark):
    inputs = ["0xAB", "AB", "0XaB", "", None]
    assert evaluate_column(spark, uniform_hex("text"), inputs) == [
        "0xab",
        "0xab",
        "0xab",
        "0x",
        None,
    ]


def test_parse_timestamp_requires_timezone_and_valid_date(spark):
    valid = [
        "2024-02-29 23:30:00 UTC",
        "2024-02-29T23:30:00.000Z",
        "2024-03-01T01:30:00+02:00",
    ]
    invalid = [
        None,
        "",
        "now",
        "2024-02-29",
        "2024-02-29 23:30:00",
        "2023-02-29 00:00:00 UTC",
    ]
    expected = [datetime(2024, 2, 29, 23, 30, tzinfo=UTC)] * 3 + [None] * 6
    assert evaluate_column(spark, parse_timestamp("text"), valid + invalid) == expected


def test_date_hour_and_formatting_use_utc(spark):
    timestamp = parse_timestamp("text")
    inputs = ["1969-12-31 23:59:59.5 UTC", None]
    assert evaluate_column(spark, utc_date(timestamp), inputs) == [
        date(1969, 12, 31),
        None,
    ]
    assert evaluate_column(spark, utc_hour(timestamp), inputs) == [
        datetime(1969, 12, 31, 23, tzinfo=UTC),
        None,
    ]
    assert evaluate_column(spark, format_utc(timestamp, "yyyy-MM"), inputs) == [
        "1969-12",
        None,
    ]


def test_json_array_size_requires_single_valid_array(spark):
    inputs = [
        " [1, {}]\n",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1]]",
        "['a']",
        "[NaN]",
        "{}",
        "",
        None,
    ]
    assert evaluate_column(spark, json_array_size("text"), inputs) == [2] + [0] * 9


def test_word_to_text_is_exact_around_powers_of_two(spark):
    rng = random.Random(0)
    numbers = [
        2**bits + offset
        for bits in range(257)
        for offset in (-1, 0, 1, rng.getrandbits(bits))
    ]
    words = [
        (sign * number % 2**256).to_bytes(32) for number in numbers for sign in (1, -1)
    ]
    inputs = [rng.choice([str.lower, str.upper])(word.hex()) for word in words]
    for signed in (False, True):
        converted = evaluate_column(
            spark, expr(bigint.word_to_text("text", str(signed))), inputs
        )
        assert converted == [str(int.from_bytes(word, signed=signed)) for word in words]


def test_bigint_sums_are_exact(spark):
    rng = random.Random(0)
    edge_cases = [
        0,
        1,
        2**256 - 1,
        10**85,
        *(10**n + d for n in (17, 20, 37, 40, 60) for d in (-1, 0)),
    ]
    groups = [
        [
            rng.choice([1, -1]) * rng.choice([*edge_cases, rng.getrandbits(256)])
            for _ in range(n % 5 + 1)
        ]
        for n in range(2000)
    ]
    rows = [(n, str(value)) for n, values in enumerate(groups) for value in values]
    totals = (
        spark.createDataFrame(rows, "n int, value string")
        .withColumn("value", bigint.to_limbs("value"))
        .groupBy("n")
        .agg(bigint.total("value").alias("value"))
        .withColumn("value", bigint.to_text("value"))
    )
    assert_same_rows(
        collect_rows(totals), [(n, str(sum(values))) for n, values in enumerate(groups)]
    )
