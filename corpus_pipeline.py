"""From raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input schema. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from abiloom.common.staging import save_step
from abiloom.llm import queries
from abiloom.llm.bpe import BytePairCodec
from abiloom.llm.exact_dedup import drop_exact_duplicates
from abiloom.llm.near_dedup import drop_near_duplicates
from abiloom.llm.quality import drop_low_quality
from abiloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and empty texts. Duplicate rows are kept or dropped together."""
    model = queries.train_quality_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model, queries.MIN_QUALITY)


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, queries.KEEP_POLICY)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicate texts."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Null counts as a separate source."""
    return queries.build_source_mix(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ``ids`` and flag whether it round-trips. Null text has no tokens."""
    codec = BytePairCodec.from_ranks(queries.VOCABULARY_FILE)
    tokens = codec.views("text", "ids", "n_tokens", "decoded").alias("tokens")
    round_trips = expr("tokens.decoded = binary(coalesce(text, '')) AS round_trips")
    encoded = docs.select("doc_id", "lang", "source", "text", tokens)
    return encoded.select(
        "doc_id", "lang", "source", "tokens.ids", "tokens.n_tokens", round_trips
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("ngram_jaccard_join", dedup_near),
    ("mix_sources", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.out_dir)
