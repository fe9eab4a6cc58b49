"""Infer the argument types of events that are not declared in any ABI.

An event's *slots* are its topics after the first and the words in the head of its data. A slot's
value patterns across all logs indicate its type: addresses fill twenty bytes, offsets point inside
the data, and so on. A classifier trained on declared events maps these patterns to types.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from abiloom.abi.layout import TOPIC_LENGTH
from abiloom.analytics.bayes import classify
from abiloom.common.lookup import Lookup
from abiloom.common.staging import materialize
from abiloom.functions import words
from abiloom.functions.abi_entries import entry_to_layout
from abiloom.operators.decoding import apply_layouts
from abiloom.operators.labelling import first_topic
from abiloom.operators.logs import deduplicate_logs
from abiloom.schema import CHAIN_ORDER

# Integer widths aren't inferred because small values are encoded the same way at any width.
SLOT_TYPES = ("address", "array", "bool", "bytes", "bytesN", "int", "string", "uint")
_EVENT_KEY = ("topic0", "n_topics")
# Frequency thresholds, as fractions of an event's logs. A property above the first is assumed to
# hold for the event, and a pattern below the second is discarded as noise.
_NEARLY_ALL, _NOT_RARE = 0.8, 0.02

_WORD_SQL = """IF(slot < 0, upper(substr(get(topics, size(topics) + slot), 3)),
                       hex(substr(payload, slot * 32 + 1, 32)))"""
_IS_OFFSET_SQL = "slot >= 0 AND small % 32 = 0 AND small > slot * 32 AND small + 32 <= length(payload)"
_OFFSET_PATTERN_SQL = """CASE
    WHEN claimed = 0 THEN 'nothing'
    WHEN small + 32 + claimed * 32 <= length(payload) AND substr(payload, small + 33, 1) = X'00'
        THEN 'words'
    WHEN is_valid_utf8(string(substr(payload, small + 33, claimed)))
        AND substr(payload, small + 33, 1) != X'00' THEN 'text'
    ELSE 'binary' END"""
_VALUE_PATTERN_SQL = """CASE
    WHEN small <= 1 THEN string(small)
    WHEN startswith(word, 'FFFFFFFF') THEN IF(word = repeat('F', 64), 'all ones', 'negative')
    WHEN NOT startswith(word, '0000') THEN IF(endswith(word, '00000000'), 'left-aligned', 'full')
    WHEN startswith(word, repeat('0', 24)) AND NOT startswith(word, repeat('0', 28))
        THEN 'twenty bytes'
    ELSE 'number' END"""


def infer_slot_types(logs: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the ``predicted`` type of each slot, for both undeclared and declared events.

    For events in the directory, ``label`` is the declared type, which their prediction never uses.
    Topics have ascending negative ``slot`` numbers, and data words are numbered from 0. The
    signature hash of an undeclared event also gets a row, whose prediction should be ignored.
    """
    directory = materialize(directory)
    declared_events = directory.filter(~col("ambiguous")).select(*_EVENT_KEY, "entry")
    features = (
        _head_features(
            _extract_word_patterns(_select_logs_for_inference(logs, directory))
        )
        .join(_declared_types(declared_events), [*_EVENT_KEY, "slot"], "left")
        .filter("label IS NOT NULL OR NOT declared")
    )
    labels = logs.sparkSession.range(1).select(
        explode(lit(list(SLOT_TYPES))).alias("label")
    )
    return classify(
        features, [*_EVENT_KEY, "declared", "n_logs", "n_readable", "slot"], labels
    )


def infer_layouts(slot_types: DataFrame) -> DataFrame:
    """Return the ordered topic and data argument types, if any, of each undeclared event.

    ``confidence`` is the minimum over the event's slots, or 0 if none of its logs is valid hex.
    Logs don't record how indexed and non-indexed arguments were interleaved, and fixed-size arrays
    and tuples appear flattened into their members.
    """
    events = slot_types.filter(~col("declared")).groupBy(
        *_EVENT_KEY, "n_logs", "n_readable"
    )
    argument = when(expr("slot > -n_topics"), struct("slot", "predicted", "confidence"))
    return events.agg(sort_array(collect_list(argument)).alias("slots")).selectExpr(
        *_EVENT_KEY,
        "n_logs",
        "filter(slots, s -> s.slot < 0).predicted AS indexed_types",
        "filter(slots, s -> s.slot >= 0).predicted AS data_types",
        "coalesce(array_min(slots.confidence), double(n_readable > 0)) AS confidence",
    )


def _select_logs_for_inference(logs: DataFrame, directory: DataFrame) -> DataFrame:
    """Return deduplicated logs that are undeclared or unambiguously match a ``declared`` event."""
    layouts = (
        directory.withColumn("layout", entry_to_layout())
        .groupBy("topic0")
        .agg(collect_list(when(~col("ambiguous"), col("layout"))).alias("layouts"))
    )
    logs = logs.select(*CHAIN_ORDER, first_topic().alias("topic0"), "topics", "data")
    # A zero-padded first topic is an argument of an anonymous event, not a signature hash.
    is_padded = col("topic0").contains("0" * 16)
    logs = deduplicate_logs(logs.filter(words.is_word("topic0")).filter(~is_padded))
    layout = expr(
        "get(layouts, int(array_position(layouts.n_topics, size(topics))) - 1)"
    )
    joined = Lookup(layouts, ["topic0"]).join(logs)
    joined = joined.withColumns({"declared": isnotnull("layouts"), "layout": layout})
    validated = apply_layouts(joined.drop("layouts"), views=(), only=col("declared"))
    return validated.filter(isnull("reason"))


def _extract_word_patterns(logs: DataFrame) -> DataFrame:
    """Explode each log into one row per word, with the word's value pattern in ``look``.

    The signature hash is the lowest slot. ``small`` is the word's value if it could be an offset
    or a length, and ``claimed`` is the value of the word at that offset. A log that isn't
    ``readable`` as hex only produces a row for its signature hash.
    """
    payload_sql = f"IF(forall(topics, t -> {words.is_word('t')}), {words.hex_to_bytes('data')}, NULL)"
    last_slot_sql = "coalesce(int(length(payload) DIV 32) - 1, -size(topics))"
    slots_sql = f"explode(sequence(-size(topics), {last_slot_sql}))"
    return (
        logs.withColumn("payload", expr(payload_sql))
        .withColumn("slot", expr(slots_sql))
        .withColumn("word", expr(_WORD_SQL))
        .withColumn("small", _parse_small_uint("word"))
        .withColumn("is_offset", expr(_IS_OFFSET_SQL))
        .withColumn("claimed", _parse_small_uint("hex(substr(payload, small + 1, 32))"))
        .selectExpr(
            "topic0",
            "size(topics) AS n_topics",
            "declared",
            "slot",
            "payload IS NOT NULL AS readable",
            "IF(is_offset, small DIV 32, NULL) AS points_to",
            f"IF(is_offset, 'offset to ' || {_OFFSET_PATTERN_SQL}, {_VALUE_PATTERN_SQL}) AS look",
        )
    )


def _parse_small_uint(word_sql: str) -> Column:
    value_sql = f"int(conv(substr({word_sql}, 59), 16, 10))"
    return expr(f"IF(startswith({word_sql}, repeat('0', 58)), {value_sql}, NULL)")


def _head_features(looks: DataFrame) -> DataFrame:
    """Build features for each slot before the dynamic tail, which starts at the lowest offset.

    A slot has one feature per frequent pattern, plus one for the combination of those patterns.
    """
    slot_key = (*_EVENT_KEY, "declared", "slot")
    pattern_counts = looks.groupBy(*slot_key, "look").agg(
        count("*").alias("n"),
        count_if("readable").alias("n_readable"),
        count("points_to").alias("offsets"),
        F.min("points_to").alias("tail"),
    )
    slot_stats = pattern_counts.groupBy(*slot_key).agg(
        F.sum("n").alias("n_words"),
        F.sum("n_readable").alias("n_readable"),
        when(F.sum("offsets") > _NEARLY_ALL * F.sum("n"), F.min("tail")).alias("tail"),
        sort_array(collect_list(struct("look", "n"))).alias("looks"),
    )
    event_window = Window.partitionBy(*_EVENT_KEY)
    frequent_sql = f"filter(looks, seen -> seen.n >= {_NOT_RARE} * n_words).look"
    combination_sql = (
        f"concat(IF(slot < 0, 'topic: ', 'data: '), array_join({frequent_sql}, ', '))"
    )
    features_sql = (
        f"explode(array_append({frequent_sql}, {combination_sql})) AS feature"
    )
    return (
        slot_stats.withColumn("n_logs", F.max("n_words").over(event_window))
        .withColumn("n_readable", F.max("n_readable").over(event_window))
        .withColumn("tail", F.min("tail").over(event_window))
        .filter(f"n_words > {_NEARLY_ALL} * n_readable")
        .filter("tail IS NULL OR slot < tail")
        .selectExpr(*slot_key, "n_logs", "n_readable", features_sql)
    )


def _declared_types(declared_events: DataFrame) -> DataFrame:
    """Return the ground-truth ``label``, one of ``SLOT_TYPES``, for each declared event slot."""
    label_sql = """CASE
        WHEN slot.kind = 'content' THEN layout.groups[slot.members][0].slot.kind
        WHEN slot.pointer THEN 'array'
        WHEN slot.kind = 'bytes' THEN 'bytesN'
        WHEN slot.kind = 'number' THEN IF(slot.signed, 'int', 'uint')
        WHEN width > 0 THEN slot.kind END AS label"""
    slot_index_sql = f"int((at - base) DIV IF(at < base, {TOPIC_LENGTH}, 64)) AS slot"
    return (
        declared_events.withColumn("layout", entry_to_layout())
        .selectExpr(*_EVENT_KEY, "layout", "inline(layout.groups[0])")
        .selectExpr(*_EVENT_KEY, label_sql, slot_index_sql)
        .filter(isnotnull("label"))
    )
