"""Detect registry gaps from logs: missing ABIs, ABIs worth fetching and stale ABIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lower, when

from abiloom.common.lookup import Lookup
from abiloom.common.staging import save_step
from abiloom.functions.hexes import is_word
from abiloom.operators.catalogue import event_catalogue
from abiloom.operators.decoding import decode_logs, filter_by_status
from abiloom.operators.labelling import EventIndex, first_topic
from abiloom.operators.ordering import position
from abiloom.operators.registry import with_missing_abi_reason, filter_missing_abis


def missing_abis(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Return emitting contracts whose ABI is missing, with their log count and block range."""
    contracts = logs.groupBy(lower("address").alias("address")).agg(
        count("*").alias("n_logs"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )
    missing = filter_missing_abis(contracts, registry)
    return missing.select("address", "reason", "n_logs", "first_block", "last_block")


def select_abis_to_fetch(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Select the missing ABIs that would cover topic hashes not declared in the registry.

    Block explorers are rate limited, and one ABI that declares an event is enough to recover that
    event's logs from every contract. Each unknown hash is therefore assigned to one contract: its
    most frequent emitter without a usable ABI, with ties broken by lowest address. ``n_topics``
    counts a contract's assigned hashes, ``n_logs`` their logs across the whole chain, and
    ``n_own_logs`` those emitted by the contract itself.
    """
    known_topics = (
        event_catalogue(registry).filter("NOT anonymous").select("topic0").distinct()
    )
    topic_counts = (
        logs.groupBy(lower("address").alias("address"), first_topic().alias("topic0"))
        .agg(count("*").alias("logs"))
        .filter(is_word("topic0"))
    )
    unknown_topics = Lookup(known_topics, ["topic0"]).join(topic_counts, "anti")
    candidate_rank = expr("IF(reason IS NULL, NULL, struct(-logs AS rank, address))")
    topic_sources = (
        with_missing_abi_reason(unknown_topics, registry)
        .groupBy("topic0")
        .agg(F.min(candidate_rank).alias("source"), F.sum("logs").alias("logs"))
        .filter(isnotnull("source"))
    )
    return topic_sources.groupBy("source.address").agg(
        count("*").alias("n_topics"),
        F.sum("logs").alias("n_logs"),
        F.sum(-col("source.rank")).alias("n_own_logs"),
    )


def detect_stale_abis(
    logs: DataFrame, index: EventIndex, min_logs: int = 3
) -> DataFrame:
    """Find contracts with at least ``min_logs`` undecoded logs after their last decoded log.

    This suggests that the contract was upgraded while the registry still holds the old ABI.
    Duplicate logs are counted once.
    """
    status = col("status")
    # Aggregate each contract's decoded logs into one row, so logs are decoded and scanned once.
    outcomes = save_step(
        decode_logs(logs, index, views=())
        .groupBy(
            lower("address").alias("address"),
            status,
            when(status != "decoded", position()).alias("own_position"),
        )
        .agg(F.max(position()).alias("position"))
        .drop("own_position")
    )
    last_decoded = filter_by_status(outcomes, "decoded").selectExpr(
        "address", "position AS last"
    )
    trailing_undecoded = (
        Lookup(last_decoded, ["address"])
        .join(outcomes.filter(status != "decoded"), "inner")
        .filter(col("position") > col("last"))
    )
    contracts = trailing_undecoded.groupBy("address").agg(
        F.max("last.block_number").alias("last_decoded_block"),
        F.min("position.block_number").alias("first_stale_block"),
        count_if(status == "unknown").alias("n_unknown"),
        count_if(status == "failed").alias("n_failed"),
    )
    return contracts.filter(col("n_unknown") + col("n_failed") >= min_logs)
