from collections import Counter

import pytest

from abiloom.llm.mixing import SourceMix, cyclic_weights
from tests.llm.corpus import (
    to_multiset,
    frame,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

SOURCES = ["web"] * 12 + ["Web", "books", "books", "é", None]


def rows():
    regular_rows = [
        (n, prose(n, 5 + n % 90), "en", SOURCES[n % 17]) for n in range(1700)
    ]
    return [
        *regular_rows,
        (5000, "a\x0bb\xa0c", "en", "tiny"),
        (5001, "", "en", "void"),
        *make_edge_case_rows(),
    ]


def compute_capped_shares(sizes, weights):
    targets, total = {}, sum(sizes.values())
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        scale = (total - sum(targets.values())) / sum(uncapped.values())
        capped = {
            s: 3.0 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in uncapped.items()
            }
        targets |= capped


def test_sampled_source_sizes_approximate_capped_targets(spark):
    docs = with_conflicting_columns(frame(spark, rows()))
    weights = {"Web": 1, "books": 2, "tiny": 3, "void": 1, "web": 2, "é": 3, None: 1}
    assert dict(cyclic_weights(docs, [1, 2, 3]).collect()) == weights
    sizes = Counter()
    sampled_sizes = Counter()
    copies = Counter()
    for _, text, _, source in rows():
        sizes[source] += len((text or "").encode().split())
    targets = compute_capped_shares(sizes, weights)

    mix = SourceMix(docs, cyclic_weights(docs, [1, 2, 3]))
    decisions = mix.decisions().collect()
    assert len(decisions) == len(rows())
    for row in decisions:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(row.copies - row.rate) < 1
            and row.taken == row.copies * row.size <= 3 * row.size
        )
        sampled_sizes[row.source] += row.taken
        copies[row.doc_id] += row.copies
    for source in weights.keys() - {"books"}:
        assert sampled_sizes[source] == pytest.approx(targets[source], rel=0.02)

    mixed = mix.documents()
    assert mixed.columns == docs.columns and set(to_multiset(mixed)) <= set(
        to_multiset(docs)
    )
    assert Counter(row.doc_id for row in mixed.collect()) == copies
    shuffled = docs.repartition(5)
    assert to_multiset(
        SourceMix(shuffled, cyclic_weights(shuffled, [1, 2, 3])).decisions()
    ) == to_multiset(decisions)


def test_single_draw_rounds_up_with_probability_of_fractional_rate(spark):
    docs = frame(spark, [(n, "word", "en", "ab"[n % 2]) for n in range(8000)])
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    copies = to_multiset(
        SourceMix(docs, weights, budget=0.65, draws=1)
        .decisions()
        .select("source", "copies")
    )
    assert copies.keys() == {("a", 1), ("a", 2), ("b", 0)}
    assert copies["a", 2] / 4000 == pytest.approx(0.3, abs=0.025)


def test_budget_above_all_caps_samples_every_document_max_repeats_times(spark):
    docs = frame(spark, [(1, "a b", "en", "x"), (2, "c", "en", "y")])
    mix = SourceMix(docs, cyclic_weights(docs, [1]), budget=10, max_repeats=2)
    assert to_multiset(mix.decisions().select("doc_id", "taken")) == to_multiset(
        [(1, 4), (2, 2)]
    )


def test_empty_input_returns_empty_mix(spark):
    docs = frame(spark, [])
    mix = SourceMix(docs, cyclic_weights(docs, [1, 2]))
    assert mix.decisions().collect() == mix.documents().collect() == []
