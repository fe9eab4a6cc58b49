"""Run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels``
(``doc_id``, ``quality``) and ``embeddings`` (``vec_id``, ``embedding``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from abiloom.llm.bpe import BytePairCodec
from abiloom.llm.exact_dedup import exact_duplicates
from abiloom.llm.language import fit_language_model
from abiloom.llm.line_dedup import dedup_lines
from abiloom.llm.mixing import SourceMix, cyclic_weights
from abiloom.llm.near_dedup import similar_documents
from abiloom.llm.quality import QualityModel, fit_quality_model
from abiloom.llm.search import quantize, top_k
from abiloom.llm.secret_scan import RULES, fit_secret_scanner
from abiloom.llm.training import in_fold

# Ids increase over time, so keeping the largest id keeps the latest duplicate.
KEEP_POLICY = "largest"
MIN_QUALITY = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from training."""
    return in_fold(2, n_folds=4)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model on the training split, using only the positive labels."""
    train_docs = docs.select("doc_id", "text").filter(~held_out())
    return fit_quality_model(train_docs, labels.filter("quality = 1"))


def build_source_mix(docs: DataFrame) -> SourceMix:
    """Build a mix that targets the corpus size, with at most three copies of any document."""
    return SourceMix(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.0, max_repeats=3
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and whether it is kept."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), KEEP_POLICY)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 0.8 Jaccard similarity on 5-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with its source's size and target."""
    return build_source_mix(read_table(spark, data_dir, "documents")).decisions()


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokens = BytePairCodec.from_ranks(VOCABULARY_FILE).views(
        "text", "n_tokens", "packed", "decoded"
    )
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", tokens.alias("tokens")
    )
    return encoded.select(
        "doc_id",
        "tokens.n_tokens",
        sha2("tokens.packed", 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from 0 to 1 and whether it meets ``MIN_QUALITY``."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets: per-rule counts, a digest of rule matches, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def serialise_spans(spans: Column) -> Column:
        fields = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(fields, ",")

    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", fit_secret_scanner(docs).spans("text").alias("found")
    ).select(
        "doc_id",
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in RULES],
        sha2(serialise_spans(filter_spans(*RULES)), 256).alias("base_sha256"),
        serialise_spans(col("found")).alias("spans"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, with a score and an ambiguity flag."""
    docs = read_table(spark, data_dir, "documents")
    prediction = fit_language_model(docs.filter(~held_out())).identify("text")
    rows = docs.select(
        "doc_id", held_out().alias("held_out"), prediction.alias("found")
    )
    return rows.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product matches for every 50th embedding, quantised to 1/256 steps."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)
