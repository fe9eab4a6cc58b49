"""Naive Bayes classification over feature sets, with leave-one-out predictions.

The model is a table of counts, so leaving an example out is a subtraction: one pass gives every
labelled example an out-of-sample prediction, where k-fold cross-validation would take k passes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
)

from abiloom.common.lookup import Lookup
from abiloom.common.staging import materialize, run_with_metrics
from abiloom.common.tuning import run_concurrently

# Additive smoothing: a pseudo-count per feature, distributed according to the class priors.
_SMOOTHING = 0.5
# Evidence is summed as fixed-point integers at this scale, so results don't depend on row order.
_SCALE = 1e9


def classify(
    example_features: DataFrame, keys: Sequence[str], classes: DataFrame
) -> DataFrame:
    """Return a ``predicted`` class and its ``confidence`` for each example.

    ``example_features`` has one row per example (identified by ``keys``) and ``feature``, along
    with the example's ``label``, which is either in ``classes`` or null. If there are no classes,
    both output columns are null.

    The score of a class that shares no feature with an example is just its prior. So only classes
    with a shared feature and the two most frequent are scored, regardless of the number of classes.
    """
    example_features = materialize(example_features)
    labelled = example_features.filter(isnotnull("label"))
    examples = (
        labelled.select(*keys, "label").distinct().selectExpr("label", "1 AS size")
    )
    class_sizes = examples.union(classes.selectExpr("label", "0")).groupBy(
        col("label").alias("class")
    )
    class_sizes, metrics = run_with_metrics(
        class_sizes.agg(F.sum("size").alias("size")),
        materialize,
        population=F.sum(col("size") + 1),
    )
    if not metrics["population"]:
        null_columns = ("string(NULL) AS predicted", "double(NULL) AS confidence")
        return example_features.selectExpr(*keys, "label", *null_columns).distinct()

    counts = (
        labelled.groupBy("feature", col("label").alias("class"))
        .count()
        .join(class_sizes, "class")
    )
    class_counts = collect_list(struct("class", "size", "count")).alias("seen")
    model, top_classes = run_concurrently(
        example_features.sparkSession,
        lambda: Lookup(counts.groupBy("feature").agg(class_counts), ["feature"]),
        lambda: class_sizes.orderBy(desc("size"), "class").take(2),
    )
    fallback = array(*[struct(*map(lit, (*row, 0))) for row in top_classes])
    fallback = fallback.cast(
        "array<struct<class: string, size: bigint, count: bigint>>"
    )
    candidates = model.join(example_features).select(
        *keys, "label", inline(coalesce(concat("seen", fallback), fallback))
    )
    held_out_count = "int(class <=> label)"
    prior = f"(size + 1 - {held_out_count}) / ({metrics['population']} - int(label IS NOT NULL))"
    evidence = f"log1p(greatest(count - {held_out_count}, 0) / ({_SMOOTHING}D * prior))"
    scored = (
        candidates.withColumn("prior", expr(prior))
        .groupBy(*keys, "label", "class", "prior")
        .agg(
            expr(
                f"ln(prior) + sum(bigint({evidence} * {_SCALE}D)) / {_SCALE}D AS score"
            )
        )
        .groupBy(*keys, "label")
        .agg(
            expr(
                "sort_array(collect_list(struct(-score AS loss, class, prior))) AS ranked"
            )
        )
    )
    # Priors sum to 1, so the normalizer only needs each scored class's gain over its prior.
    gain = "exp(ranked[0].loss - one.loss) - exp(ranked[0].loss + ln(one.prior))"
    normalizer = (
        f"aggregate(ranked, exp(ranked[0].loss), (total, one) -> total + ({gain}))"
    )
    return scored.selectExpr(
        *keys,
        "label",
        "ranked[0].class AS predicted",
        f"least(1 / {normalizer}, 1D) AS confidence",
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy on the labelled examples, per label and overall."""
    is_correct = (col("predicted") == col("label")).cast("int")
    per_label = (
        predictions.filter(isnotnull("label"))
        .withColumn("hit", is_correct)
        .rollup("label")
    )
    return per_label.agg(count("*").alias("n_held_out"), avg("hit").alias("accuracy"))
