"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and ignore any
columns they don't reference. Operators that filter or duplicate rows pass all columns through
unchanged, regardless of name. Null text is always treated as an empty string.

Nothing else in the library imports this package.
"""
