"""Group ABIs that declare the same events into families, and find similar families."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
)

from abiloom.common.lookup import Lookup
from abiloom.common.staging import materialize, save_step
from abiloom.common.tuning import spread

# Number of shared events in a join key, based on the size of the larger set. Small sets use the
# full required overlap, so every match is a true positive; larger sets would have too many subsets.
_KEY_LENGTH_SQL = """CASE WHEN larger <= 12 THEN overlap WHEN larger <= 24 THEN least(overlap, 3)
                      WHEN larger <= 64 THEN least(overlap, 2) ELSE 1 END"""
# Hash each combination of ``key_length`` events in the prefix that can hold the first shared ones.
# Subsets grow by one event per step; ``next`` is the lowest index available to the next step.
_SUBSETS_SQL = """aggregate(
    sequence(key_length - 1, 0, -1), array(named_struct('next', 0, 'digest', 0L)),
    (subsets, to_come) -> flatten(transform(subsets, subset -> transform(
        sequence(subset.next, size(events) - overlap + key_length - 1 - to_come),
        i -> named_struct('next', i + 1, 'digest', xxhash64(subset.digest, events[i])))))).digest"""


def assign_abi_families(catalogue: DataFrame) -> DataFrame:
    """Assign each ABI a ``family``: the lowest key among ABIs with equal non-anonymous events."""
    event_sets = _event_sets(catalogue).select(
        "abi_key",
        sha2(to_json("events"), 256).alias("digest"),
        size("events").alias("n_events"),
    )
    event_sets = materialize(event_sets)
    families = event_sets.groupBy("digest").agg(
        F.min("abi_key").alias("family"), count("*").alias("family_size")
    )
    members = Lookup(families, ["digest"]).join(event_sets)
    return members.select("abi_key", "family", "family_size", "n_events")


def find_similar_families(
    catalogue: DataFrame, threshold: Fraction = Fraction(3, 4)
) -> DataFrame:
    """Return all family pairs whose event sets have a Jaccard similarity of at least ``threshold``.

    Uses prefix filtering: the two set sizes determine a minimum overlap, so with events sorted
    rarest first, the first k shared events fall within a prefix of both sets. Joining on those
    k-subsets and the two sizes keeps very common events from generating candidate pairs, without
    introducing false negatives.
    """
    families = save_step(_sort_events_by_frequency(catalogue))
    numer = threshold.numerator
    denom = threshold.denominator
    sizes = f"sequence(ceil(size(events) * {numer} / {denom}), size(events) * {denom} DIV {numer})"
    join_keys = (
        spread(families, "family")
        .withColumn("partner", explode(expr(sizes)))
        .selectExpr(
            "*",
            "least(size(events), partner) AS smaller",
            "greatest(size(events), partner) AS larger",
            f"int(ceil((size(events) + partner) * {numer} / {numer + denom})) AS overlap",
        )
        .withColumn("key_length", expr(_KEY_LENGTH_SQL))
        .selectExpr(
            "family",
            "partner",
            "smaller",
            "larger",
            f"explode({_SUBSETS_SQL}) AS subset",
        )
    )
    smaller_sets = join_keys.filter("partner = larger").withColumnRenamed(
        "family", "one"
    )
    larger_sets = join_keys.filter("partner = smaller").withColumnRenamed(
        "family", "other"
    )
    candidates = (
        smaller_sets.join(
            larger_sets.hint("shuffle_merge"), ["smaller", "larger", "subset"]
        )
        .filter("smaller < larger OR one < other")
        .selectExpr("least(one, other) AS family_a", "greatest(one, other) AS family_b")
        .distinct()
    )
    intersection_size = "size(array_intersect(a, b))"
    union_size = "size(array_union(a, b))"
    return (
        candidates.join(families.toDF("family_a", "a"), "family_a")
        .join(families.toDF("family_b", "b"), "family_b")
        .filter(f"{intersection_size} * {denom} >= {union_size} * {numer}")
        .selectExpr(
            "family_a", "family_b", f"{intersection_size} / {union_size} AS similarity"
        )
    )


def _event_sets(catalogue: DataFrame) -> DataFrame:
    """Collect each ABI's distinct non-anonymous ``events``, sorted so equal sets compare equal."""
    event = concat("signature", "indexed_flags")
    by_abi = catalogue.filter(~col("anonymous")).groupBy("abi_key")
    return by_abi.agg(sort_array(collect_set(event)).alias("events"))


def _sort_events_by_frequency(catalogue: DataFrame) -> DataFrame:
    """Return each ``family`` with its ``events`` sorted by frequency across families, ascending."""
    families = (
        _event_sets(catalogue).groupBy("events").agg(F.min("abi_key").alias("family"))
    )
    family_events = materialize(families).select(
        "family", explode("events").alias("event")
    )
    with_counts = Lookup(family_events.groupBy("event").count(), ["event"]).join(
        family_events
    )
    by_frequency = sort_array(collect_list(struct("count", "event")))
    return with_counts.groupBy("family").agg(by_frequency["event"].alias("events"))
