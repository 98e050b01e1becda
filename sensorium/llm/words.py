"""Word splitting shared by the text operators.

A word is a run of characters other than the ASCII white space
``\\x20 \\x09-\\x0D``.  The column builders stay inside Spark SQL; in Python the
same words are ``text.encode().split()``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def split_words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null, empty or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+"))


def count_words(text: Column) -> Column:
    """Number of words of ``text``; 0 for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, "[ \t-\r]+"))).cast("long")
