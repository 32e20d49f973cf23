"""Text analytics as DataFrame operations: tokens, words, line totals and substring search.

Tokens are produced with ``explode`` over built-in split/regex expressions and counted
with an aggregation, so the work stays in the JVM and combines partially before the
shuffle; no text ever passes through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run of letters, digits or underscores in any script; words are the runs made only of ASCII letters.
WORD_RUN = r"[\p{L}\p{N}_]+"
ASCII_WORD = r"^[A-Za-z]+$"


def word_counts(df: DataFrame, text_col: str, word_name: str = "word", count_name: str = "occurrences") -> DataFrame:
    """Occurrences of each ASCII word, case kept; a run touching other letters or digits is no word."""
    runs = df.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(WORD_RUN), 0)).alias(word_name))
    return runs.filter(F.col(word_name).rlike(ASCII_WORD)).groupBy(word_name).agg(F.count(F.lit(1)).alias(count_name))


def token_counts(df: DataFrame, text_col: str, sep: str = " ", token_name: str = "token") -> DataFrame:
    """Occurrences of each token of the text split on every single ``sep``; empty tokens count."""
    pattern = "\\Q" + sep + "\\E"
    tokens = df.filter(F.col(text_col).isNotNull()).select(F.explode(F.split(F.col(text_col), pattern, -1)).alias(token_name))
    return tokens.groupBy(token_name).agg(F.count(F.lit(1)).alias("occurrences"))


def top_by_count(counts: DataFrame, count_col: str, key_col: str, k: int) -> DataFrame:
    return counts.orderBy(F.desc(count_col), F.asc(key_col)).limit(k)


def line_totals(lines: DataFrame, group_col: str, line_col: str) -> DataFrame:
    """Lines, characters (line breaks excluded) and the longest line per group."""
    n = F.char_length(F.col(line_col))
    return lines.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(n).cast("bigint").alias("chars"),
        F.max(n).cast("int").alias("max_line_length"),
    )


def grep(lines: DataFrame, line_col: str, needle: str) -> DataFrame:
    """Rows whose text contains ``needle`` as a case-sensitive substring."""
    return lines.filter(F.col(line_col).contains(needle))

