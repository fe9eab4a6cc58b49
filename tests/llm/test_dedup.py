"""Test exact, near-duplicate and line deduplication and union-find against brute-force results."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from abiloom.common import staging
from abiloom.common.lookup import BROADCAST_LIMIT_SETTING, Lookup
from abiloom.common.tuning import settings
from abiloom.llm import char_shingles, exact_dedup, line_dedup, minhash
from abiloom.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from abiloom.llm.line_dedup import dedup_lines
from abiloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_documents,
)
from abiloom.llm.union_find import union_find
from tests.llm.corpus import (
    to_multiset,
    components,
    replace_random_words,
    frame,
    make_edge_case_rows,
    prose,
    find_similar_pairs,
    with_conflicting_columns,
)


def make_exact_dedup_rows():
    hot_text = prose("hot", 300)
    variants = [hot_text, hot_text.upper(), hot_text[:-1] + "?", hot_text[:-1] + "!"]
    cases = [(1, "Ärger"), (2, "ärger"), (3, "ÄRGER"), (4, "a b"), (5, "a  b")]
    cases += [(6, "\N{KELVIN SIGN}"), (7, "k")]
    return [
        *cases,
        *[(100 + n, variants[n % 4]) for n in range(400)],
        (499, hot_text),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_exact_dedup_keeps_one_row_per_group(spark, keep, best):
    groups, expected = defaultdict(list), []
    for doc_id, text, *_ in make_exact_dedup_rows():
        groups[(text or "").encode().lower()].append(doc_id)
    for content, ids in groups.items():
        keep_id = best((i for i in ids if i is not None), default=None)
        digest, keep_index = hashlib.sha256(content).hexdigest(), ids.index(keep_id)
        expected += [
            (i, keep_id, len(ids), n == keep_index, digest) for n, i in enumerate(ids)
        ]
    docs = with_conflicting_columns(frame(spark, make_exact_dedup_rows()))
    assert to_multiset(exact_duplicates(docs, keep)) == to_multiset(expected)

    deduped = drop_exact_duplicates(docs, keep)
    assert deduped.columns == docs.columns and not to_multiset(deduped) - to_multiset(
        docs
    )
    assert to_multiset(deduped.select("doc_id")) == to_multiset(
        row[:1] for row in expected if row[3]
    )


def test_skewed_duplicate_group_is_sorted_across_many_tasks(spark):
    docs = frame(spark, [(n, prose("hot", 400)) for n in range(1000)])
    sliced = exact_dedup._deduplicate_within_slices(docs, "smallest")
    assert max(row[1] for row in sliced.groupBy("slice").count().collect()) < 100


def make_near_dedup_rows():
    variants = [replace_random_words(prose("family", 150), n % 5, n) for n in range(60)]
    chain = [
        " ".join(prose("chain", 300).split()[8 * n : 8 * n + 100]) for n in range(12)
    ]
    boilerplate = [f"{prose('footer', 70)} {prose(n, 25)}" for n in range(25)]
    words = prose("nine", 9).split()
    boundary_cases = [
        " ".join(words),
        " ".join(words[:8]).upper(),
        " ".join(words[:6]),
        "a b",
        "A\nb",
        "a b c",
    ]
    texts = [
        *variants,
        *chain,
        *boilerplate,
        *boundary_cases,
        *map(prose, range(100, 130)),
    ]
    return [
        *enumerate(texts),
        (3, prose("same id")),
        (None, chain[0]),
        *make_edge_case_rows(),
    ]


def reference_near_dedup(rows):
    words = [(row[1] or "").lower().split() for row in rows]
    shingles = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in words]
    pairs = list(find_similar_pairs(shingles, 0.8))
    degrees = Counter(index for pair in pairs for index in pair)
    for index, group in enumerate(components(len(rows), pairs)):
        min_id = min(
            (rows[n][0] for n in group if rows[n][0] is not None), default=None
        )
        yield rows[index][0], min_id, degrees[index], len(group), min(group)


@pytest.mark.parametrize("large", [False, True])
def test_link_counts_and_clusters_match_brute_force(spark, large):
    config = SimilarityConfig(block_bytes=40_000) if large else SimilarityConfig()
    with settings(spark, {BROADCAST_LIMIT_SETTING: 500} if large else {}):
        result = similar_documents(
            with_conflicting_columns(frame(spark, make_near_dedup_rows())), config
        )
        assert to_multiset(result) == to_multiset(
            row[:4] for row in reference_near_dedup(make_near_dedup_rows())
        )


def test_near_dedup_keeps_one_unmodified_row_per_cluster(spark):
    docs = with_conflicting_columns(frame(spark, make_near_dedup_rows()))
    deduped = drop_near_duplicates(docs)
    keep_ids = {row[4]: row[1] for row in reference_near_dedup(make_near_dedup_rows())}
    assert deduped.columns == docs.columns and not to_multiset(deduped) - to_multiset(
        docs
    )
    assert Counter(row.doc_id for row in deduped.collect()) == Counter(
        keep_ids.values()
    )


def test_pruning_drops_dissimilar_pairs_early_and_keeps_pairs_at_threshold():
    words = [prose(n, 112).split() for n in range(200)]
    texts = [" ".join(row[:size]) for size in (104, 84, 34) for row in words]
    signatures = b"".join(minhash.signatures(pa.array(texts), 5, 288).to_pylist())
    values = np.frombuffer(signatures, np.uint8).reshape(600, 288)
    similar, dissimilar = (
        np.array([(n, n + offset) for n in range(200)]) for offset in (200, 400)
    )
    schedule = minhash.min_match_schedule(0.8, 1e-7, 288)
    assert (values[:200] == values[200:400]).mean() == pytest.approx(0.8, abs=0.01)
    assert len(minhash.prune_candidates(values, similar, schedule)) == 200
    assert len(minhash.prune_candidates(values, dissimilar, schedule[:2])) < 5


def make_line_dedup_rows():
    def make_line(seed, n_words):
        return prose(seed, n_words).replace("\n", " ")

    rng = random.Random(1)
    variants = [
        replace_random_words(make_line("notice", 70), rng.randrange(4), n)
        for n in range(60)
    ]
    sliding_windows = [
        make_line("drift", 200)[12 * n : 12 * n + 300] for n in range(20)
    ]
    pool = [
        *variants,
        *sliding_windows,
        *["Menu", " Menu\r", "Menus", "", "😀" * 12, "😀" * 30] * 3,
    ]
    rng.shuffle(pool)
    texts = [
        "\n".join([make_line(n, 20), *pool[n::30], make_line(-n, 8)]) for n in range(30)
    ]
    return [
        *zip(rng.sample(range(100), 30), texts),
        (None, "Menu\nOwn"),
        *make_edge_case_rows(),
    ]


def test_line_dedup_keeps_only_first_line_of_each_component(spark):
    rows = [(row[0], row[1] or "") for row in make_line_dedup_rows()]
    sorted_docs = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    lines = [
        (doc, n, line)
        for doc in sorted_docs
        for n, line in enumerate(doc[1].split("\n"))
    ]
    lines = [(doc, n, line.strip()) for doc, n, line in lines if line.strip()]
    shingles = [
        {text[i : i + 10] for i in range(max(len(text) - 9, 1))} for *_, text in lines
    ]
    groups = components(len(lines), find_similar_pairs(shingles, 0.8))
    removed = {
        entry[:2] for index, entry in enumerate(lines) if index != min(groups[index])
    }
    expected = []
    for doc in rows:
        before = doc[1].split("\n") if doc[1] else []
        after = [line for n, line in enumerate(before) if (doc, n) not in removed]
        expected.append(
            (doc[0], "\n".join(after), len(before), len(before) - len(after))
        )
    assert len(removed) > 70
    result = dedup_lines(with_conflicting_columns(frame(spark, make_line_dedup_rows())))
    assert to_multiset(result.drop("removed")) == to_multiset(expected)


def test_line_dedup_handles_many_long_and_repetitive_lines(spark):
    long_line = prose("line", 20_000).replace("\n", " ")
    texts = [
        "again\n" * 100_000,
        long_line,
        replace_random_words(long_line, 500, 0),
        "-=" * 30_000,
        "-=" * 40,
    ]
    result = dedup_lines(frame(spark, enumerate(texts))).select("doc_id", "text")
    assert to_multiset(result) == to_multiset(
        enumerate(["again\n", long_line, "", texts[3], ""])
    )


def test_lines_with_few_distinct_shingles_are_deduplicated_at_any_length(spark):
    titles = [prose(n, 12).replace("\n", " ") for n in range(10)]
    texts = [
        f"{'-' * width}{title}{'=' * width}"
        for width in (12, 50_000)
        for title in titles
    ]
    result = dedup_lines(frame(spark, enumerate(texts))).select("doc_id", "text")
    assert to_multiset(result) == to_multiset(enumerate(texts[:10] + [""] * 10))


def test_line_dedup_uses_no_python_udfs(spark, monkeypatch, capsys):
    save_table = staging.save_table

    def explain_and_save(df, path):
        df.explain()
        return save_table(df, path)

    monkeypatch.setattr(staging, "save_table", explain_and_save)
    line = prose("line", 70).replace("\n", " ")
    with settings(spark, {"spark.sql.ansi.enabled": True}):
        result = dedup_lines(frame(spark, enumerate([line, line + "!"]))).select(
            "doc_id", "text"
        )
        assert to_multiset(staging.save_step(result)) == to_multiset(
            enumerate([line, ""])
        )
        assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    plans = capsys.readouterr().out
    assert "HashAggregate" in plans and not re.search(
        "EvalPython|InArrow|InPandas", plans
    )


def compute_buckets(spark, lines):
    lines_df = spark.createDataFrame(enumerate(lines), "place long, line string")
    bucketed = char_shingles.band_buckets(lines_df, 10, 12, 4)
    return np.array([row.buckets for row in sorted(bucketed.collect())])


@pytest.mark.parametrize("n_shingles", [10, 100, 1000])
def test_lines_at_threshold_share_a_bucket_and_unrelated_lines_do_not(
    spark, n_shingles
):
    rng = random.Random(n_shingles)
    lines = [
        "".join(rng.choices("abcdefgh äß中😀", k=n_shingles + 9)) for _ in range(2000)
    ]
    full_buckets, truncated_buckets = (
        compute_buckets(spark, side)
        for side in (lines, [line[n_shingles // 5 :] for line in lines])
    )
    assert (full_buckets == truncated_buckets).any(axis=1).mean() >= 0.995
    assert len(np.unique(full_buckets)) == full_buckets.size


def test_buckets_match_32_bit_minhash_of_all_shingles(spark):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices("abcdefgh äß中😀", k=size))
        for size in [*range(1, 80), 1000]
    ]
    digests = [hashlib.sha256(str(seed).encode()).digest() for seed in range(48)]
    multipliers = np.array(
        [int.from_bytes(digest[:4]) >> 1 | 1 for digest in digests], np.uint32
    )

    def compute_signature(line):
        shingles = [
            line[i : i + 10].encode("utf-32-be") for i in range(max(len(line) - 9, 1))
        ]
        hashes = np.array([zlib.crc32(shingle) for shingle in shingles], np.uint32)
        return np.outer(hashes, multipliers).view(np.int32).min(axis=0).tolist()

    signatures = spark.createDataFrame(
        [(compute_signature(line),) for line in lines], "least array<int>"
    )
    min_hashes = [col("least")[seed] for seed in range(48)]
    bands = signatures.select(
        [xxhash64(lit(band), *min_hashes[band::12]) for band in range(12)]
    )
    assert compute_buckets(spark, lines).tolist() == [
        list(row) for row in bands.collect()
    ]


def test_pairs_only_same_bucket_lines_from_different_components(spark, monkeypatch):
    paired_nodes = []

    def lookup_spy(table, keys):
        paired_nodes.extend(row.node for row in table.collect())
        return Lookup(table, keys)

    monkeypatch.setattr(line_dedup, "Lookup", lookup_spy)
    large_diff = list(range(40))
    differences = {
        (1, 0): large_diff,
        (3, 2): [7],
        (4, 2): [8],
        (6, 5): large_diff,
        (7, 5): large_diff[2:],
    }
    comparisons = spark.createDataFrame(
        [(*pair, 1, 100, 100, difference) for pair, difference in differences.items()],
        "node long, pivot long, buckets long, size long, pivot_size long, difference array<long>",
    )
    assert to_multiset(line_dedup._find_components(comparisons, 0.8)) == to_multiset(
        [(3, 2), (4, 2), (7, 6)]
    )
    assert sorted(paired_nodes) == [6, 7]


def test_signature_fast_path_preserves_all_lines_and_buckets(spark):
    texts = [prose(n, 1 + n).replace("\n", " ") * (1 + n % 4) for n in range(200)]
    lines = spark.createDataFrame(
        enumerate([*texts, "a", "-" * 5000]), "key long, line string"
    )
    fast_path = char_shingles.band_buckets(lines, 10, 12, 4, quick=True)
    assert 0 < sum(row.buckets is None for row in fast_path.collect()) < 200
    actual = line_dedup._compute_signatures(lines, line_dedup.LineSimilarity()).drop(
        "copies"
    )
    expected = char_shingles.band_buckets(lines, 10, 12, 4)
    assert sorted(actual.collect()) == sorted(expected.collect())


def test_shingle_comparison_matches_symmetric_set_difference(spark):
    lines = [
        "a",
        "a\x00",
        "ab" * 30,
        "ba" * 6,
        "😀" * 11,
        *prose("lines", 400).split("\n"),
    ]
    lines += [line[3:] + "é" for line in lines]
    shingles = {
        line: {line[i : i + 10] for i in range(max(len(line) - 9, 1))} for line in lines
    }
    pairs = [(left, right) for left in lines for right in lines]
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    indexed_pairs = spark.createDataFrame(
        indexed_pairs, "place long, line string, pivot_line string"
    )
    result = sorted(char_shingles.compare_shingle_sets(indexed_pairs, 10).collect())
    sizes = [(row["size"], row["pivot_size"], len(row["difference"])) for row in result]
    assert sizes == [
        (len(shingles[a]), len(shingles[b]), len(shingles[a] ^ shingles[b]))
        for a, b in pairs
    ]


@pytest.mark.parametrize(
    "operator",
    [
        exact_duplicates,
        drop_exact_duplicates,
        similar_documents,
        drop_near_duplicates,
        dedup_lines,
    ],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(frame(spark, [])).collect() == []


def test_union_find_handles_chains_hubs_and_incremental_edges(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(199, n) for n in range(100, 199)],
        (200, 200),
        (201, 202),
    ]
    roots = None
    for batch in (edges[::2], edges[1::2]):
        roots = union_find(spark.createDataFrame(batch, "one long, other long"), roots)
    expected_roots = [
        (node, min(group)) for node, group in enumerate(components(203, edges))
    ]
    assert to_multiset(roots) == to_multiset(
        pair for pair in expected_roots if pair[0] != pair[1]
    )
