"""Matches of a pattern inside texts, with what lies around them, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def segments(text: Column, pattern: Column | str) -> Column:
    """An array of (before, match): the text between matches and each match; the last match is null.

    Joined again, ``before`` and ``match`` give the text.  A text without a
    match is one segment.
    """
    between = F.split(text, F.lit(pattern))
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return F.zip_with(between, matches, lambda before, match: F.struct(before.alias("before"), match.alias("match")))


def joined(parts: Column, rewrite) -> Column:
    """The text of ``segments`` with every match replaced by ``rewrite(match)``."""
    return F.array_join(F.transform(parts, lambda part: F.concat(
        part["before"], F.when(part["match"].isNull(), "").otherwise(rewrite(part["match"])))), "")
