"""SQL builders for decoding a *flat* event (one word per column) that is known at planning time.

The values are the topics followed by the data words, all at constant offsets. Spark can therefore
generate code for the validation and decoding expressions, and prune unused columns.
"""

from itertools import chain, count
from typing import NamedTuple

from abiloom.abi.columns import argument_columns
from abiloom.abi.events import WORD_BYTES, Event
from abiloom.functions import words


class FlatEventSql(NamedTuple):
    """SQL expressions for decoding a log that has the event's topic hash.

    ``fits`` checks that the log is valid for the event; if so, ``texts`` are its column values.
    """

    fits: str
    texts: list[str]


def is_flat(event: Event) -> bool:
    """Return whether the event has no array, string or bytes in its data."""
    return all(column.type.width for column in argument_columns(event))


def build_flat_event_sql(event: Event) -> FlatEventSql:
    """Build the validation and decoding SQL over the ``topics`` and ``data`` columns."""
    topics = [
        f"get(topics, {n})" for n in range(0 if event.anonymous else 1, event.n_topics)
    ]
    word_exprs = chain(
        (f"substr({topic}, 3)" for topic in topics),
        (f"substr(data, {start}, 64)" for start in count(3, 64)),
    )
    abi_types = [column.type for column in argument_columns(event)]
    checks = [
        f"size(topics) = {event.n_topics}",
        f"length({words.hex_to_bytes('data')}) >= {WORD_BYTES * (len(abi_types) - len(topics))}",
        *map(words.is_word, topics),
    ]
    value_exprs = []
    for abi_type, word in zip(abi_types, word_exprs):
        decode_args = (
            abi_type.kind,
            word,
            str(2 * abi_type.width),
            str(abi_type.signed),
        )
        checks.append(words.has_valid_padding(*decode_args))
        value_expr = words.value_text(*decode_args, str(abi_type.scale))
        value_exprs.append(
            f"lower({value_expr})"
            if abi_type.kind in ("address", "bytes")
            else value_expr
        )
    return FlatEventSql(" AND ".join(checks), value_exprs)
