"""Lines of delimited text files, with the file they came from and a header flag.

Large files are read in splits by many tasks, so true line numbers are never computed
(they would need one task per file).  The header is the first line of the split that
starts at byte 0 of each file: lines of a split keep their order, and
``monotonically_increasing_id`` grows along them, so the smallest id among those lines is
the file's first line.  The ids depend only on the split layout, so a retried task
gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Text that stands for NULL in landed CSV files; quoted empty text is an empty value.
NULL_TEXT = "\\N"
# Reader options that keep landed text as it is and check the header of every file.
CSV_TEXT = {"nullValue": NULL_TEXT, "escape": '"', "multiLine": True, "enforceSchema": False,
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, file_name, is_header, line`` for every line of every file under ``path``."""
    raw = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    first = raw.filter(F.col("_block") == 0).groupBy("file_path").agg(F.min("_pos").alias("_first"))
    return raw.join(first, "file_path", "left").select(
        "file_path", "file_name", (F.col("_pos") == F.col("_first")).alias("is_header"), "line"
    )
