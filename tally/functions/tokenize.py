"""Tokenizers with the JVM's ``String.split(regex)`` semantics, as built-in column expressions.

``String.split`` keeps leading and inner empty tokens, drops trailing ones, returns ``[""]`` for
an empty string and ``[]`` when the string consists of separators only. Spark's ``split`` keeps
trailing empty tokens, so the trailing run of separators is cut first (anchored with ``\\z``:
``$`` would also match before a final carriage return).

Everything stays a Catalyst expression, so tokenizing is whole-stage code generated and runs the
same on tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator patterns (Java regex syntax): one U+0020 space; any character outside [A-Za-z0-9_].
SPACE = " "
NONWORD = r"\W"


def split_tokens(text: Column | str, separator: str, drop_empty: bool = False) -> Column:
    """Array of tokens of ``text`` split at each match of ``separator``.

    ``drop_empty`` removes the empty tokens that leading or repeated separators produce.
    A null text gives null.
    """
    text = F.col(text) if isinstance(text, str) else text
    if separator == SPACE:
        body = F.rtrim(text)  # trims U+0020 only, without a regex
    else:
        # only a separator that follows none can begin the trailing run, so each run is tried once
        body = F.regexp_replace(text, f"(?<!{separator})(?:{separator})+\\z", "")
    tokens = (
        F.when(text == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, separator, -1))
    )
    if drop_empty:
        tokens = F.filter(tokens, lambda t: t != "")
    return tokens


def tokens_space(text: Column | str, drop_empty: bool = False) -> Column:
    """Tokens split at single spaces; tabs and carriage returns stay inside tokens."""
    return split_tokens(text, SPACE, drop_empty)


def tokens_nonword(text: Column | str, drop_empty: bool = False) -> Column:
    """Tokens split at every character other than an ASCII letter, digit or underscore."""
    return split_tokens(text, NONWORD, drop_empty)
