"""Helpers for building expressions as SQL strings.

Spark parses a large expression in a single call, whereas the Column API makes a JVM round trip for
every node, an overhead that an incremental job would incur in every batch.
"""


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``.

    SQL has no local variables. Calling ``aggregate`` on an empty array emulates one by passing the
    initial value straight to the finish function.
    """
    return f"aggregate(array(), {value}, (same, _) -> same, {name} -> {body})"


def named_struct(fields: dict[str, str]) -> str:
    """Build SQL for a struct from a mapping of field names to SQL expressions."""
    return "named_struct({})".format(
        ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
    )
