"""Classify contracts by category from their logs alone, without requiring an ABI."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, concat_ws, lower

from abiloom.analytics.bayes import classify
from abiloom.operators.labelling import first_topic


def classify_contracts(logs: DataFrame, tags: DataFrame) -> DataFrame:
    """Return a ``predicted`` category for every emitting contract, trained on tagged contracts.

    Features are the (topic hash, topic count) pairs a contract emits; the count distinguishes
    standards that share a signature. ``label`` is its own tag, held out from its prediction.
    """
    tags = tags.withColumnRenamed("category", "label")
    feature = concat_ws("/", first_topic(), array_size("topics"))
    features = logs.select(
        lower("address").alias("address"), feature.alias("feature")
    ).distinct()
    return classify(features.join(tags, "address", "left"), ["address"], classes=tags)
