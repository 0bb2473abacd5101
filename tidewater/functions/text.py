"""Tokenizing text lines the way the word-count job does.

A line is lower-cased with Unicode full case mapping in the root locale
(``İ`` becomes ``i`` plus a combining dot, a word-final ``Σ`` becomes ``ς``),
trailing U+0020 spaces are removed, and the rest is split on every single
U+0020. Leading and doubled spaces give empty tokens, which are kept. An
empty line gives one empty token; a non-empty line of only U+0020 spaces
gives none. Tabs, newlines, other spaces and punctuation stay inside tokens.

Spark's ``lower``, ``rtrim`` (U+0020 only) and ``split`` implement exactly
this and stay inside generated code; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(value: Column) -> Column:
    """ARRAY<STRING> of the line's tokens; null for a null line."""
    trimmed = F.rtrim(F.lower(value))
    return (F.when((value != F.lit("")) & (trimmed == F.lit("")),
                   F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))
