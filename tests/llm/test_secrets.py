"""Tests for the secret scanner. All credentials here are fake and grant no access."""

import random
import string
from itertools import product

import numpy as np
import pytest

from abiloom.llm.crf import Crf
from abiloom.llm.secret_scan import fit_secret_scanner
from tests.llm.corpus import (
    SYLLABLES,
    frame,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def scan(spark):
    rows = [(n, prose(n, lang=list(SYLLABLES)[n % 4])) for n in range(400)]
    scanner = fit_secret_scanner(
        with_conflicting_columns(frame(spark, [*rows, *make_edge_case_rows()]))
    )

    def find_spans(texts):
        result = frame(spark, enumerate(texts)).select(scanner.spans("text")).collect()
        return [list(map(tuple, row[0])) for row in result]

    return find_spans


def test_rules_match_leftmost_and_report_code_point_offsets(scan):
    cases = {
        f'😀 TOKEN = "{"ab12" * 6}"': [("assign", 2, 35), ("hex", 11, 35)],
        "apikey':x1234 api_key: x12345": [("assign", 14, 29)],
        "secret=token:abcdefgh": [],
        "paſſword=abcdefgh toKen=abcdefgh token\t=abcdefgh": [],
        f"xAKIA{'Q' * 16} AKIA{'Q' * 15}": [("access", 1, 21)],
        f"{'a' * 23} {'A' * 30} z{'0' * 24}z": [("hex", 56, 80)],
    }
    rule_spans = [[span for span in spans if span[0] != "crf"] for spans in scan(cases)]
    assert rule_spans == list(cases.values())


def test_crf_tagger_detects_secrets_not_covered_by_rules(scan):
    rng = random.Random(5)

    def random_string(size):
        return "".join(rng.choices(string.ascii_letters + string.digits, k=size))

    texts, expected = [], []
    for n in range(240):
        prefix, secret, suffix = [
            ("", f"ghp_{random_string(36)}", ""),
            ("", f"zq_{random_string(30)}", ""),
            (
                "Bearer ",
                f"eyJ{random_string(20)}.{random_string(40)}.{random_string(30)}",
                "",
            ),
            (
                'pwd = "',
                f"{random_string(5)}#{random_string(4)}!{random_string(4)}",
                '"',
            ),
            ("mysql://root:", random_string(12), "@example.com"),
            (
                "-----BEGIN PRIVATE KEY-----\n",
                f"{random_string(64)}\n{random_string(40)}==",
                "\n-----END",
            ),
        ][n % 6]
        leading_text = f"{prose(n, 30)} {prefix}"
        texts.append(f"{leading_text}{secret}{suffix} {prose(-n, 30)}")
        expected.append([("crf", len(leading_text), len(leading_text) + len(secret))])
    assert sum(
        actual == spans for actual, spans in zip(scan(texts), expected)
    ) >= 0.9 * len(texts)


def test_clean_and_edge_case_texts_have_no_spans(scan):
    benign_text = (
        "The password is wrong. Mail jo.42@mail.example.com or call +1 (555) 555-0100."
    )
    texts = [
        benign_text,
        *(prose(n, 300, lang) for n in range(1000, 1020) for lang in SYLLABLES),
    ]
    assert not any(scan([*texts, *(row[1] for row in make_edge_case_rows())]))
    assert scan([]) == [] and scan([None, ""]) == [[], []]


def test_scanner_can_be_fitted_on_empty_corpus(spark):
    scanner = fit_secret_scanner(frame(spark, []), n_examples=200)
    assert frame(spark, [(1, "token=abcdef")]).select(scanner.spans("text")).first()[0]


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    transitions = rng.normal(size=(3, 3)) + [[0, 0, -np.inf], [0, 0, 0], [0, 0, 0]]
    crf = Crf(rng.normal(-2, 5, (2, 1200)), transitions)
    features = np.arange(1200)[None]
    sequence_starts = np.arange(1200) % 6 == 0
    paths = np.array(list(product(range(3), repeat=6)))
    padded_paths = np.pad(paths, ((0, 0), (1, 1)))
    transition_scores = transitions[padded_paths[:, :-1], padded_paths[:, 1:]].sum(
        axis=1
    )
    emissions = crf.emissions(features).reshape(-1, 6, 3)
    best_paths = paths[
        (emissions[:, np.arange(6), paths].sum(axis=2) + transition_scores).argmax(
            axis=1
        )
    ]
    assert (crf.viterbi(features, sequence_starts) == best_paths.ravel()).all()
