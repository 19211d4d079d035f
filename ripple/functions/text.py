"""Tokenising text columns with JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of ASCII white space: space, tab, LF, VT, FF, CR.
ASCII_SPACE_RUN = r"[ \t\n\x0B\f\r]+"
# Runs of characters other than ASCII letters, digits and underscore.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"


def tokens(line: Column, separator: str = ASCII_SPACE_RUN) -> Column:
    """Array of the pieces of ``line`` between separator runs, empty pieces dropped."""
    return F.filter(F.split(line, separator, -1), lambda t: t != "")


def space_tokens(line: Column) -> Column:
    """Tokens split on ASCII white space, kept exactly as written."""
    return tokens(line, ASCII_SPACE_RUN)


def word_tokens(line: Column, lower: bool = False) -> Column:
    """Tokens split on anything but ASCII letters, digits and underscore."""
    return tokens(F.lower(line) if lower else line, NON_WORD_RUN)


def explode_tokens(df: DataFrame, arr: Column, keep: list[str], token: str = "token",
                   pos: str = "pos") -> DataFrame:
    """One row per token with its 1-based position in the line."""
    exploded = df.select(*keep, F.posexplode(arr).alias("_pos", token))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias(pos), token)
