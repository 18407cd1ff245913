"""Word tokenizing with the semantics of Java's ``split("\\W+")``.

Java's split keeps a leading empty string but drops trailing ones, and its
``\\W`` is ASCII-only. Extracting the runs of ASCII word characters and
prepending an empty token when the text is empty, or starts with separators
before the first run, reproduces it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII word characters: what Java's \w matches without UNICODE_CHARACTER_CLASS.
WORD_CHAR = "[A-Za-z0-9_]"
WORD_RUN = WORD_CHAR + "+"
LEADING_SEPARATORS_THEN_WORD = "^[^A-Za-z0-9_]+[A-Za-z0-9_]"


def split_words(text: Column) -> Column:
    """Array of tokens of `text`; null stays null, '!!!' gives []."""
    runs = F.regexp_extract_all(text, F.lit(WORD_RUN), 0)
    leading_empty = (text == "") | text.rlike(LEADING_SEPARATORS_THEN_WORD)
    return F.when(leading_empty, F.array_prepend(runs, F.lit(""))).otherwise(runs)


def has_tokens(text: Column) -> Column:
    """True when `split_words(text)` is non-empty; false for null."""
    return F.coalesce((text == "") | text.rlike(WORD_CHAR), F.lit(False))


def lowered(text: Column) -> Column:
    """Locale-independent lower case, applied before tokenizing.

    Lowering first matters: it can turn a non-ASCII letter into an ASCII one
    ('İ' becomes 'i' plus a combining dot, the Kelvin sign becomes 'k').
    """
    return F.lower(text)


def initial(word: Column) -> Column:
    """First character of a token."""
    return F.substring(word, 1, 1)
