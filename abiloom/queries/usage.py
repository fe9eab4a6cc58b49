"""Entry points for contract usage analytics and for the models trained on contract logs."""

from pyspark.sql import DataFrame, SparkSession

from abiloom.analytics import activity, categories, segments, unknown_events
from abiloom.analytics.bayes import held_out_accuracy
from abiloom.common.staging import materialize, work_dir
from abiloom.common.tuning import spread
from abiloom.operators.catalogue import event_catalogue, build_signature_directory
from abiloom.operators.labelling import EventIndex, label_events
from abiloom.plans.outputs import report
from abiloom.sources.tables import Tables


def daily_contract_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily logs, transactions and senders per contract, with a prior-week baseline.

    Returns one row per contract and UTC day with at least one log. Logs are deduplicated.
    ``prior_week_mean`` is the mean daily log count of the previous seven days, including days
    without logs.
    """
    tables = Tables(spark, data_dir)
    return activity.daily_activity(tables.logs, tables.transactions)


def sender_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for each contract's senders.

    A sender's cohort is the UTC week, starting on Monday, of its first transaction that made the
    contract emit a log. Returns one row per contract, cohort and later week with an active sender.
    """
    tables = Tables(spark, data_dir)
    return activity.sender_retention(tables.logs, tables.transactions)


def approx_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders per contract and day, with subtotals and a grand total.

    Distinct counts are not additive, so the totals are separate rows with a null contract, day or
    both. Estimates are typically within about 1%.
    """
    tables = Tables(spark, data_dir)
    return activity.active_senders(tables.logs, tables.transactions)


def transaction_event_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the event sequences that transactions emit.

    A pattern such as ``Transfer>Swapped`` represents a type of action. Consecutive occurrences of
    an event are collapsed, and logs are deduplicated. Returns one row per pattern.
    """
    tables = Tables(spark, data_dir)
    return activity.event_patterns(
        label_events(tables.logs, EventIndex.by_address(tables.registry))
    )


def address_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index of every address that occurs in a decoded argument.

    Returns one row per account and event name, so an account can be looked up without scanning
    every table. A log is counted once even if it references the account several times.
    """
    tables = Tables(spark, data_dir)
    return activity.address_mentions(
        tables.spread_logs, EventIndex.by_address(tables.registry)
    )


def classify_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each contract's category from the tagged contracts, and report held-out accuracy.

    Features come from logs only, so no ABI is required. Returns one row per emitting contract. A
    contract's own tag is never used for its prediction, so a mismatch may indicate a wrong tag.
    """
    tables = Tables(spark, data_dir)
    predictions = materialize(categories.classify_contracts(tables.logs, tables.tags))
    report(
        held_out_accuracy(predictions),
        work_dir(spark, "categories"),
        "held_out_accuracy",
    )
    return predictions.toDF(
        "address", "tagged_category", "predicted_category", "confidence"
    )


def cluster_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into eight segments by the volume and breadth of their activity.

    Returns one row per sender, with its four activity counts and its ``segment``, from 0 for
    one-off users up to 7 for bots. The clustering is deterministic.
    """
    tables = Tables(spark, data_dir)
    return segments.segment_senders(
        segments.sender_profiles(tables.transactions, tables.logs), k=8
    )


def infer_unknown_event_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the argument types of events that no ABI declares, and report held-out accuracy.

    Returns one row per undeclared topic hash and topic count, with the predicted types of its
    topics and data. The model is trained on the logs of declared events.
    """
    tables = Tables(spark, data_dir)
    signature_directory = build_signature_directory(
        event_catalogue(spread(tables.registry, "abi_key"))
    )
    slot_types = materialize(
        unknown_events.infer_slot_types(tables.spread_logs, signature_directory)
    )
    report(
        held_out_accuracy(slot_types), work_dir(spark, "layouts"), "held_out_accuracy"
    )
    return unknown_events.infer_layouts(slot_types)
