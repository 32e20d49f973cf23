"""Word, token and line reports over film descriptions, product names and load files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.text import grep, line_totals, token_counts, top_by_count, word_counts
from strata.session import read_table


def film_description_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each word occurs across all film descriptions."""
    return word_counts(read_table(spark, tables_dir, "film"), "description")


def film_description_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent description words."""
    return top_by_count(film_description_word_counts(spark, tables_dir), "occurrences", "word", 20)


def film_description_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of distinct description words (case-sensitive)."""
    return film_description_word_counts(spark, tables_dir).agg(F.count(F.lit(1)).alias("words"))


def product_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of raw product names split on single spaces, empty tokens included."""
    return token_counts(read_table(spark, tables_dir, "purchases_raw"), "Product")


def load_line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, characters and the longest line per delimited load file."""
    return line_totals(read_table(spark, tables_dir, "load_lines"), "file_name", "line")


def load_lines_grep(spark: SparkSession, tables_dir: str, needle: str = "n/a") -> DataFrame:
    """Raw load-file lines that contain ``needle``, case-sensitively."""
    return grep(read_table(spark, tables_dir, "load_lines"), "line", needle).select("file_name", "line_no", "line")


_WORDS_SQL = r"""
WITH runs AS (SELECT unnest(regexp_extract_all(description, '[\pL\pN_]+')) AS word FROM film),
counts AS (SELECT word, count(*) AS occurrences FROM runs WHERE regexp_full_match(word, '[A-Za-z]+') GROUP BY word)
"""
FILM_DESCRIPTION_WORD_COUNTS_SQL = _WORDS_SQL + "SELECT word, occurrences FROM counts"
FILM_DESCRIPTION_TOP_WORDS_SQL = _WORDS_SQL + (
    "SELECT word, occurrences FROM counts ORDER BY occurrences DESC, word LIMIT 20"
)
FILM_DESCRIPTION_VOCABULARY_SQL = _WORDS_SQL + "SELECT count(*) AS words FROM counts"
PRODUCT_TOKEN_COUNTS_SQL = """
SELECT token, count(*) AS occurrences
FROM (SELECT unnest(string_split(Product, ' ')) AS token FROM purchases_raw WHERE Product IS NOT NULL)
GROUP BY token
"""
LOAD_LINE_TOTALS_SQL = """
SELECT file_name, count(*) AS lines, CAST(sum(length(line)) AS BIGINT) AS chars,
       CAST(max(length(line)) AS INTEGER) AS max_line_length
FROM load_lines GROUP BY file_name
"""
LOAD_LINES_GREP_SQL = "SELECT file_name, line_no, line FROM load_lines WHERE contains(line, 'n/a')"
