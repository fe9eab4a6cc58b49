import math

import numpy as np
import pyarrow as pa
import pytest

from abiloom.llm import search
from abiloom.llm.search import quantize, top_k
from tests.llm.corpus import to_multiset, with_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries.items():
        exact_scores = {
            i: sum(a * b for a, b in zip(query, vector))
            for i, vector in vectors.items()
        }
        scores = {
            i: min(max(exact_scores[i], -(2**63)), 2**63 - 1)
            for i in exact_scores
            if i != query_id
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        yield from ((query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1))


def clustered(n, spread):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-200, 200, (12, 8))
    return (
        centroids[rng.integers(12, size=n)] + rng.integers(-spread, spread, (n, 8))
    ).tolist()


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_rows": 70, "block_rows": 25, "leaf_rows": 4}]
)
def test_top_k_matches_brute_force_with_many_ties(spark, sizes):
    vectors = dict(enumerate(clustered(900, 30))) | dict.fromkeys(
        range(0, 900, 3), [150] * 8
    )
    vectors |= {10: [0] * 8, 20: [5, -3], 30: []}
    edge_cases = [
        (None, [999] * 8),
        (1000, None),
        (1010, [999, None]),
        (40, vectors[40]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([*vectors.items(), *edge_cases], SCHEMA)
    )
    queries = {i: vector for i, vector in vectors.items() if i % 10 == 0}
    result = top_k(df.filter("vec_id % 10 = 0"), df, 5, **sizes)
    assert to_multiset(result) == to_multiset(brute_force_top_k(queries, vectors, 5))


def test_top_k_handles_large_scores_and_fewer_than_k_candidates(spark):
    vectors = {1: [2**31 + 1, 1], 2: [2**31, 0], 3: [2**31, 1], 4: [-(2**62), 0]}
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    assert to_multiset(top_k(df, df, 5, leaf_rows=1)) == to_multiset(
        brute_force_top_k(vectors, vectors, 5)
    )
    assert top_k(df.limit(0), df, 5).isEmpty() and top_k(df, df.limit(0), 5).isEmpty()


def test_tree_search_prunes_most_leaves_and_more_with_kth_score_bound(monkeypatch):
    product_counts = []
    inner_products = search._inner_products
    monkeypatch.setattr(
        search,
        "_inner_products",
        lambda a, b: product_counts.append(len(a) * len(b)) or inner_products(a, b),
    )
    shard = pa.table({"vec_id": range(3000), "vector": clustered(3000, 10)})

    def count_products(kth_score):
        product_counts.clear()
        query_block = shard[:50].append_column(
            "kth_score", pa.array([kth_score] * 50, pa.int64())
        )
        search._search_shard(shard, query_block, k=5, leaf_rows=32)
        return sum(product_counts)

    assert count_products(150_000) < count_products(None) < 0.3 * 50 * 3000


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, 0.0], [math.nan], [1.0, -math.inf], [None], None, []]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    result = [row[0] for row in df.select(quantize("v", 256)).collect()]
    assert result == [[128, -1, 0], None, None, None, None, []]
