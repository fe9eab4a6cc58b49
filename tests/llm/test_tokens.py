"""Test BPE encoding against tiktoken and token totals against a plain-Python count."""

import base64
import os
import random
import struct
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import expr

from abiloom.llm.bpe import SPLIT_PATTERN, BytePairCodec
from abiloom.llm.token_counts import (
    TokenTotals,
    count_tokens,
    delete_changes,
    insert_changes,
    update_changes,
)
from tests.llm.corpus import (
    SYLLABLES,
    to_multiset,
    frame,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support.checks import get_executed_plan

VOCABULARIES = ("byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken")
SINGLE_BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def tiktoken_encoding(file_name):
    lines = Path(os.environ["TOKENIZER_DIR"], file_name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_edge_case_texts():
    rng = random.Random(0)
    alphabet = "ab's'll 12  \n\r\t\x00\x1c\x85\xa0 ᠎▁éß中😀٣²é<|>."
    all_chars = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    return [
        *["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(500)],
        *[prose(1, 300, lang) for lang in SYLLABLES],
        *[
            "'s".join(all_chars[start : start + 1024])
            for start in range(0, len(all_chars), 1024)
        ],
        "<|endoftext|> <unk> <s>",
        "a" * 20_001,
        " " * 5_000 + "x",
    ]


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    codec = BytePairCodec.from_ranks(vocabulary)
    reference = tiktoken_encoding(vocabulary)
    docs_df = with_conflicting_columns(
        frame(spark, [*enumerate(make_edge_case_texts()), *make_edge_case_rows()])
    )
    encoded_df = docs_df.select(
        "text", codec.views("text", "ids", "decoded", "packed").alias("tokens")
    )
    columns = encoded_df.select("text", "tokens.*").toArrow().to_pydict().values()
    for text, ids, decoded, packed in zip(*columns):
        assert ids == reference.encode_ordinary(text or ""), ascii(text[:40])
        assert decoded == (text or "").encode() and packed == struct.pack(
            f"<{len(ids)}I", *ids
        )


def test_in_vocabulary_pre_token_is_not_split_and_invalid_ids_decode_to_null(spark):
    codec = BytePairCodec([*SINGLE_BYTE_TOKENS, b"xyz", b"aa"])
    encoded_df = frame(spark, [(1, "xyz"), (2, "xyzaaa")]).select(codec.encode("text"))
    assert [row[0] for row in encoded_df.collect()] == [[256], [*b"xyz", 257, 97]]
    ids_df = spark.createDataFrame(
        zip([[256, 255], None, [258], [None], [-1]]), "ids array<int>"
    )
    decoded_rows = ids_df.select(codec.decode("ids")).collect()
    assert [row[0] for row in decoded_rows] == [b"xyz\xff", *[None] * 4]
    assert frame(spark, []).select(codec.decode(codec.encode("text"))).collect() == []
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec(SINGLE_BYTE_TOKENS[1:])


def test_incremental_totals_match_full_recount(spark, out):
    codecs = [BytePairCodec.from_ranks(name) for name in VOCABULARIES]

    def build_counts(rows):
        return count_tokens(with_conflicting_columns(frame(spark, rows)), codecs)

    unchanged_rows = [
        *[(n, prose(n), "en", f"s{n % 3}") for n in range(20)],
        *make_edge_case_rows(),
    ]
    deleted_rows = [(30, prose(30), "fr", "gone")]
    old_rows = [(31, "draft", None, "s0")]
    new_rows = [(31, prose(31, lang="de"), "de", "s1")]
    totals = TokenTotals(spark, out)
    assert totals.read().collect() == []
    assert totals.commit(
        0, insert_changes(build_counts(unchanged_rows + deleted_rows + old_rows))
    )
    assert totals.commit(
        5,
        delete_changes(build_counts(deleted_rows)),
        update_changes(build_counts(old_rows), build_counts(new_rows)),
    )
    assert totals.commit(10, insert_changes(build_counts([])))
    assert not TokenTotals(spark, out).commit(
        5, delete_changes(build_counts(deleted_rows))
    )
    with pytest.raises(ValueError, match="batch 7"):
        totals.commit(7)

    doc_counts = Counter()
    token_counts = Counter()
    byte_counts = Counter()
    for codec, encoding in zip(codecs, map(tiktoken_encoding, VOCABULARIES)):
        for _, text, lang, source in unchanged_rows + new_rows:
            doc_counts[source, lang, codec.version] += 1
            token_counts[source, lang, codec.version] += len(
                encoding.encode_ordinary(text or "")
            )
            byte_counts[source, lang, codec.version] += len((text or "").encode())
    assert to_multiset(totals.read()) == to_multiset(
        (*key, doc_counts[key], token_counts[key], byte_counts[key])
        for key in doc_counts
    )
    grand_totals = totals.rollup().filter("all_sources AND all_langs").collect()
    assert (
        len(grand_totals) == 2
        and sum(row.n_tokens for row in grand_totals) == token_counts.total()
    )


def test_all_tokenizers_share_one_arrow_eval_python_node(spark):
    counts_df = count_tokens(
        frame(spark, [(1, "ab")]),
        [BytePairCodec(SINGLE_BYTE_TOKENS, name) for name in "ab"],
    )
    assert get_executed_plan(counts_df).count("ArrowEvalPython") == 1


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(spark, out):
    changes_df = insert_changes(
        count_tokens(
            frame(spark, [(1, "ab", "en", "web")]), [BytePairCodec(SINGLE_BYTE_TOKENS)]
        )
    )
    totals = TokenTotals(spark, out)
    totals.commit(0, changes_df)
    with pytest.raises(Exception, match="lost"):
        totals.commit(
            1, changes_df.withColumn("n_docs", expr("bigint(raise_error('lost'))"))
        )
    assert (totals.batches(), totals.read().first().n_tokens) == ([0], 2)
    assert totals.commit(1, changes_df) and totals.read().first().n_tokens == 4
