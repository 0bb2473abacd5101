"""Validation of temperature readings.

A reading is valid when its text is an optional ``+`` or ``-`` followed by
one or more ASCII digits and nothing else, and its value fits a signed 32-bit
integer. Leading zeros are allowed and ``-0`` is 0; spaces, newlines,
decimal points and non-ASCII digits are not. All of it is JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored with \A and \z: Java's $ would also match before a final newline.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def integer_form(value: Column) -> Column:
    """True when the text has the integer form (range not checked); false for null."""
    return F.coalesce(value.rlike(INTEGER_TEXT), F.lit(False))


def reading_value(value: Column) -> Column:
    """The reading as INT when valid, else null.

    The form check must come first: a bare cast would accept ``" 21"``.
    """
    return F.when(integer_form(value), value.try_cast("int"))


def rejection_reason(value: Column) -> Column:
    """Why a value is not a valid reading, or null when it is one."""
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(~integer_form(value), F.lit("not_integer"))
            .when(value.try_cast("int").isNull(), F.lit("out_of_range")))
