"""Test the corpus queries on the sf0.01 dataset and the pipeline on a synthetic corpus."""

import hashlib
import struct
import zlib
from collections import Counter

import duckdb
import pytest
from pyarrow import parquet

import corpus_pipeline
from abiloom.common.staging import save_step
from abiloom.llm import queries, sql
from tests.llm.corpus import (
    to_multiset,
    replace_random_words,
    frame,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_classifiers import make_junk_text
from tests.llm.test_dedup import reference_near_dedup
from tests.llm.test_tokens import tiktoken_encoding

EXPECTED_SCHEMAS = {
    queries.exact_copies: (
        "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
    ),
    queries.near_copies: "doc_id bigint, class_id bigint, n_links bigint, class_size bigint",
    queries.mixed_sources: (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    ),
    queries.token_round_trip: (
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    ),
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.secret_spans: (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        "spans string"
    ),
    queries.languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.deduplicated_lines: "doc_id bigint, text string, n_lines bigint, n_removed bigint",
    queries.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score bigint",
}


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def stored(folder, table_name, column):
    table = parquet.read_table(f"{folder}/{table_name}.parquet").to_pydict()
    return dict(zip(table["doc_id"], table[column]))


def run(query, spark, folder):
    """Run a query, assert that its schema starts with the expected columns and return the result."""
    result = query(spark, folder)
    assert ", ".join(map(" ".join, result.dtypes)).startswith(EXPECTED_SCHEMAS[query])
    return result


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, sql.EXACT_DUPLICATES),
        (queries.nearest_vectors, sql.NEAREST_VECTORS),
    ],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = conn.sql(statement)
        result = run(query, spark, folder)
        assert result.columns == expected.columns and to_multiset(
            result
        ) == to_multiset(expected.fetchall())


def test_token_digests_match_tiktoken(spark, folder):
    encoding = tiktoken_encoding(queries.VOCABULARY_FILE)
    expected = []
    for doc_id, text in stored(folder, "documents", "text").items():
        ids = encoding.encode_ordinary(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert to_multiset(run(queries.token_round_trip, spark, folder)) == to_multiset(
        expected
    )


def test_near_duplicates_match_brute_force(spark, folder):
    expected = reference_near_dedup(list(stored(folder, "documents", "text").items()))
    assert to_multiset(run(queries.near_copies, spark, folder)) == to_multiset(
        row[:4] for row in expected
    )


def test_sampled_source_sizes_approximate_targets(spark, folder):
    totals = (
        run(queries.mixed_sources, spark, folder)
        .groupBy("source", "target")
        .sum("taken")
    )
    assert all(
        sampled_size == pytest.approx(target, rel=0.06)
        for _, target, sampled_size in totals.collect()
    )


def test_line_dedup_removes_duplicates_and_keeps_most_lines(spark, folder):
    texts = stored(folder, "documents", "text").values()
    before = {line for text in texts for line in text.split("\n")}
    rows = run(queries.deduplicated_lines, spark, folder).collect()
    after = [line for row in rows for line in row.text.split("\n") if line.strip()]
    assert len(rows) == len(texts) and set(after) < before
    assert len(after) == len(set(after)) > 0.9 * len(before)


@pytest.mark.parametrize(
    ("query", "guess", "truth"),
    [
        (queries.quality_scores, "predicted", ("labels", "quality")),
        (queries.languages, "lang_pred", ("documents", "lang")),
    ],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, folder, query, guess, truth
):
    rows = run(query, spark, folder).collect()
    labels = stored(folder, *truth)
    assert sorted(row.doc_id for row in rows) == sorted(
        stored(folder, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    correct = [
        row[guess] == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_secret_counts_and_digests_match_reported_spans(spark, folder):
    rows = run(queries.secret_spans, spark, folder).collect()
    for row in rows:
        rule_spans = [
            span for span in row.spans.split(",") if not span.startswith("crf")
        ]
        rule_counts = Counter(span.partition(":")[0] for span in rule_spans)
        assert row[1:4] == (
            rule_counts["assign"],
            rule_counts["access"],
            rule_counts["hex"],
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        )
    assert 0 < sum(bool(row.spans) for row in rows) < 0.03 * len(rows)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Path to a corpus of 300 clean documents plus junk, exact and near duplicates and edge cases."""
    texts = [prose(n, 150) for n in range(300)]
    texts += (
        [make_junk_text(4 * n) for n in range(60)]
        + texts[:10]
        + [replace_random_words(t, 1, 0) for t in texts[10:20]]
    )
    rows = [
        (n, text, "en", ("web", "books", "news")[n % 3]) for n, text in enumerate(texts)
    ]
    path = str(tmp_path_factory.mktemp("planted"))
    with_conflicting_columns(
        frame(spark, [*rows, *make_edge_case_rows()])
    ).write.parquet(f"{path}/documents.parquet")
    labels = [(n, int(n < 300)) for n in range(0, 360, 2)] + [(9001, None), (None, 1)]
    spark.createDataFrame(labels, ["doc_id", "quality"]).write.parquet(
        f"{path}/labels.parquet"
    )
    return path


def test_stages_remove_only_injected_junk_and_duplicates(spark, planted):
    docs, stage_ids = queries.read_table(spark, planted, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, input_docs = save_step(stage(spark, docs, planted)), docs
        assert docs.dtypes == input_docs.dtypes
        stage_ids.append(
            sorted(row.doc_id for row in docs.filter("doc_id < 9000").collect())
        )
    assert stage_ids[0] == [*range(300), *range(360, 380)]
    assert stage_ids[1] == [*range(10, 300), *range(360, 380)]
    assert stage_ids[2] == [*range(10, 300), *range(360, 370)]
    assert set(stage_ids[3]) <= set(stage_ids[2]) and max(
        Counter(stage_ids[3]).values()
    ) in (2, 3)

    encoded = corpus_pipeline.run(spark, planted)
    assert to_multiset(encoded.select("doc_id")) == to_multiset(docs.select("doc_id"))
    assert all(
        row.round_trips and row.n_tokens == len(row.ids) > 0
        for row in encoded.collect()
    )


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    [
        (corpus_pipeline.filter_quality, [5]),
        (corpus_pipeline.dedup_exact, [6]),
        (corpus_pipeline.dedup_near, [5]),
        (corpus_pipeline.mix_sources, range(18, 22)),
        (corpus_pipeline.encode_tokens, [9]),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, planted, stage, n_rows):
    assert (
        len(
            stage(
                spark,
                with_conflicting_columns(frame(spark, make_edge_case_rows())),
                planted,
            ).collect()
        )
        in n_rows
    )
    assert stage(spark, frame(spark, []), planted).collect() == []
