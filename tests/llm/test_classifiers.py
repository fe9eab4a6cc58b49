"""Tests for the quality classifier and language identification on held-out texts."""

from itertools import combinations

import numpy as np
import pytest

from abiloom.llm import language
from abiloom.llm.language import LanguageModel, fit_language_model
from abiloom.llm.quality import drop_low_quality, fit_quality_model
from tests.llm.corpus import (
    SYLLABLES,
    to_multiset,
    frame,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def make_junk_text(seed):
    # Synthetic test data: prose deliberately corrupted to resemble spam and navigation menus.
    words = prose(seed, 60 + seed % 100).split()
    all_caps = "!! ".join(words).upper()
    repeated = " ".join(words[:4] * 30)
    return [all_caps, " | ".join(words), "$$$ ".join(words), repeated][seed // 4 % 4]


def make_crawl_rows(ids):
    return [(n, prose(n, 40 + n % 200) if n % 4 else make_junk_text(n)) for n in ids]


def test_quality_model_trains_without_negative_labels(spark):
    docs = with_conflicting_columns(
        frame(spark, [*make_crawl_rows(range(1200)), *make_edge_case_rows()])
    )
    positives = docs.filter("doc_id % 4 != 0 AND doc_id % 3 = 0 AND doc_id < 1200")
    model = fit_quality_model(docs, positives)
    assert model.prior == pytest.approx(0.75, abs=0.06)

    held_out = with_conflicting_columns(
        frame(spark, make_crawl_rows(range(2000, 2400)))
    )
    filtered = drop_low_quality(held_out, model, 0.7)
    assert filtered.columns == held_out.columns
    clean_ids = {n for n in range(2000, 2400) if n % 4}
    assert len({row.doc_id for row in filtered.collect()} ^ clean_ids) <= 4

    scores = [
        row[0]
        for row in frame(spark, make_edge_case_rows())
        .select(model.score("text"))
        .collect()
    ]
    assert scores[:3] == [0, 0, 0] and scores[4] == scores[5] > 0.7
    assert all(0 <= score <= 1 for score in scores)


def test_quality_model_without_positives_keeps_all_non_blank_texts(spark):
    empty_df = frame(spark, [])
    model = fit_quality_model(empty_df, empty_df)
    assert (
        drop_low_quality(frame(spark, make_edge_case_rows()), model, 0.7).count() == 5
    )
    assert drop_low_quality(empty_df, model, 0.7).collect() == []


def texts(ids, n_words):
    return [
        (n, prose(n, n_words, lang), lang)
        for n in ids
        for lang in [list(SYLLABLES)[n % 4]]
    ]


def predict_languages(spark, model, rows):
    predictions = frame(spark, rows).select(model.identify("text").alias("found"))
    return predictions.select("found.*").collect()


def test_identifies_languages_and_flags_mixed_texts_as_ambiguous(spark):
    training_rows = [
        row for row in texts(range(800), 60) if row[2] != "es" or row[0] < 60
    ]
    docs = with_conflicting_columns(
        frame(spark, [*training_rows, *make_edge_case_rows()])
    )
    model = fit_language_model(docs, shards=3, shard_size=200)
    assert model.languages == sorted(SYLLABLES)
    refitted = fit_language_model(docs.repartition(3), shards=3, shard_size=200)
    assert np.array_equal(model.weights, refitted.weights)

    held_out = texts(range(1000, 1200), 100) + texts(range(1200, 1400), 6)
    predictions = predict_languages(spark, model, held_out)
    assert sum(pred.lang == row[2] for pred, row in zip(predictions, held_out)) >= 396
    assert not any(pred.ambiguous for pred in predictions[:200])

    mixed_rows = [
        (n, f"{prose(1, n, 'de')} {prose(1, 100 - n, 'fr')}") for n in range(0, 101, 2)
    ]
    flags = [pred.ambiguous for pred in predict_languages(spark, model, mixed_rows)]
    assert any(flags[15:35]) and not flags[0] and not flags[-1]

    edge_cases = predict_languages(
        spark, model, [(0, "12 + ½ = ?"), *make_edge_case_rows()]
    )
    assert to_multiset(edge_cases[:4]) == to_multiset([("und", 0.0, True)] * 4)
    assert [pred.lang for pred in edge_cases[4:8]] == ["en"] * 4 and edge_cases[
        8
    ].lang in SYLLABLES


@pytest.mark.parametrize(
    ("training", "answer"), [([], "und"), ([(1, "abc", "xx")], "xx")]
)
def test_language_model_handles_zero_or_one_language(spark, training, answer):
    model = fit_language_model(frame(spark, training))
    predictions = predict_languages(spark, model, [(1, "word"), (2, "")])
    assert [pred.lang for pred in predictions] == [answer, "und"]
    assert predict_languages(spark, model, []) == []


@pytest.mark.parametrize("n_languages", [4, 7, 8, 20])
def test_decoding_corrects_single_bit_errors(n_languages):
    codewords = language._build_codewords(n_languages)
    n_bits = codewords.shape[1]
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) > n_bits / 2
    model = LanguageModel([], codewords, None, np.full(codewords.shape, 1 / n_bits))
    for index, codeword in enumerate(codewords):
        assert (
            model.decode(codeword * (1 - 2 * np.eye(n_bits))).argmax(axis=1) == index
        ).all()
