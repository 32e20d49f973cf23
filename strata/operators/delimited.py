"""Tolerant loading of delimited text: field splitting, typed conversion and per-file verdicts.

Lines arrive as rows ``(file_name, line_no, line)`` - the shape of a text read with file
provenance.  Every line is split and converted with built-in expressions; a record is bad
when its field count is wrong or a non-empty field does not convert.  Verdicts are one
aggregation per file, computed before anything is written, and only records of accepted
files are appended.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+\z"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # 'bigint', 'decimal(p,s)', 'date', 'timestamp', 'boolean' or 'string'
    fmt: str | None = None


def _guard_for(fmt: str) -> str:
    """A regex that accepts exactly the digit layout of a date/time pattern."""
    out = []
    for token in re.findall(r"y+|M+|d+|H+|m+|s+|[^yMdHms]+", fmt):
        if token[0] in "yMdHms":
            out.append(f"[0-9]{{{len(token)}}}")
        else:
            out.append(re.escape(token))
    return "^" + "".join(out) + r"\z"


def _iso_time(raw: Column, fmt: str) -> Column:
    """Text in the layout ``fmt`` rearranged as ``yyyy-MM-dd HH:mm:ss``, so that no time zone takes part."""
    part = {p: F.substring(raw, fmt.index(p) + 1, len(p)) for p in ("yyyy", "MM", "dd", "HH", "mm", "ss")}
    return F.concat(F.concat_ws("-", part["yyyy"], part["MM"], part["dd"]), F.lit(" "), F.concat_ws(":", part["HH"], part["mm"], part["ss"]))


def convert(raw: Column, f: Field) -> Column:
    """The typed value of a non-empty text field, NULL when it does not convert."""
    if f.kind == "bigint":
        return F.when(raw.rlike(_INTEGER), raw.try_cast("bigint"))
    if f.kind.startswith("decimal"):
        return raw.try_cast(f.kind)
    if f.kind == "date":
        return F.when(raw.rlike(_guard_for(f.fmt)), F.try_to_date(raw, f.fmt))
    if f.kind == "timestamp":
        return F.when(raw.rlike(_guard_for(f.fmt)), _iso_time(raw, f.fmt).try_cast("timestamp_ntz"))
    if f.kind == "boolean":
        return raw.try_cast("boolean")
    return raw


def parse_records(lines: DataFrame, sep: str, fields: Sequence[Field], file_col: str = "file_name",
                  line_col: str = "line") -> DataFrame:
    """Typed fields of each line plus ``_n`` (field count) and ``_type_error`` flags.

    ``source_line`` is the line's number in its file, NULL for lines that carry none.
    """
    parts = F.split(F.col(line_col), re.escape(sep), -1)
    raws = [F.nullif(F.get(F.col("_parts"), i), F.lit("")) for i in range(len(fields))]
    typed = [convert(r, f).alias(f.name) for r, f in zip(raws, fields)]
    type_error = F.lit(False)
    for r, f in zip(raws, fields):
        type_error = type_error | (r.isNotNull() & convert(r, f).isNull())
    number = F.col("line_no") if "line_no" in lines.columns else F.lit(None)
    staged = lines.select(F.col(file_col).alias("file_name"), number.cast("bigint").alias("source_line"), parts.alias("_parts"))
    return staged.select(
        "file_name", "source_line", *typed, F.size("_parts").alias("_n"), type_error.alias("_type_error")
    )


def padded_load_verdicts(records: DataFrame, n_fields: int) -> DataFrame:
    """Per file: padded lines, and failure if any line is too long or mistyped."""
    return records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("_n") < n_fields, 1)).alias("rows_padded"),
        F.max((F.col("_n") > n_fields) | F.col("_type_error")).alias("_failed"),
    ).select(
        "file_name",
        F.when(F.col("_failed"), F.lit(0)).otherwise(F.col("_rows")).cast("bigint").alias("rows_loaded"),
        F.col("rows_padded").cast("bigint").alias("rows_padded"),
        F.when(F.col("_failed"), F.lit("failed")).otherwise(F.lit("loaded")).alias("status"),
    )


def is_bad_record(n_fields: int) -> Column:
    return (F.col("_n") != n_fields) | F.col("_type_error")


def budget_load_verdicts(records: DataFrame, n_fields: int, max_errors: int,
                         extra: Callable[[Column], list[Column]] | None = None) -> DataFrame:
    """Per file: bad records, and failure once they reach ``max_errors``; good records load otherwise."""
    bad = is_bad_record(n_fields)
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count(F.when(bad, 1)).alias("bad_rows")]
    extra_cols = extra(~bad) if extra else []
    per_file = records.groupBy("file_name").agg(*aggs, *extra_cols)
    failed = F.col("bad_rows") >= max_errors
    names = [c for c in per_file.columns if c not in ("file_name", "_rows", "bad_rows")]
    return per_file.select(
        "file_name",
        F.col("bad_rows").cast("bigint").alias("bad_rows"),
        F.when(failed, F.lit(0)).otherwise(F.col("_rows") - F.col("bad_rows")).cast("bigint").alias("rows_loaded"),
        F.when(failed, F.lit("failed")).otherwise(F.lit("loaded")).alias("status"),
        *[F.when(~failed, F.col(c)).alias(c) for c in names],
    )
