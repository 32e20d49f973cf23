"""Discovery of tables in delimited landing files: names, columns and types, registered in the catalog.

Every field of every line is tested against a short list of types; one aggregation per table and column keeps the types
that all values fit.  Files of one table may have different headers: a column counts wherever a header names it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small
from strata.session import new_work_dir, read_table
from strata.sources.split_csv import header_names, parsed, read_headed_csv, read_records_and_headers


def _fits(value: Column, fraction: str = "") -> dict[str, Column]:
    """Whether a text fits each type, in order of preference; ``fraction`` is a pattern for parts of a second."""
    day = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return {
        "boolean": F.lower(value).isin("true", "false"),
        "bigint": value.rlike(r"^-?[0-9]+\z") & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"),
        "date": value.rlike(rf"^{day}\z") & value.try_cast("date").isNotNull(),
        "timestamp": value.rlike(rf"^{day} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}{fraction}\z") & value.try_cast("timestamp_ntz").isNotNull(),
    }


def split_lines(lines: DataFrame) -> DataFrame:
    """Rows (table_name, line_no, names, values) for the files in ``lines`` (file_name, line_no, line).

    Line 1 is the header, and a tab in it makes tabs the separator instead of ``|``.  Files that differ only in a
    final number (``name_12.txt``) form one table.
    """
    def fields(line: str) -> Column:
        return F.when(F.col("tabs"), F.split(line, "\t", -1)).otherwise(F.split(line, r"\|", -1))

    headers = lines.filter("line_no = 1").select("file_name", F.col("line").alias("header"), F.contains("line", F.lit("\t")).alias("tabs"))
    headers = broadcast_if_small(headers.select(
        "file_name", "tabs", F.regexp_replace("file_name", r"_[0-9]+\.txt\z", "").alias("table_name"),
        F.transform(fields("header"), F.lower).alias("names")))
    return lines.join(headers, "file_name").select("table_name", "line_no", "names", fields("line").alias("values"))


def discover_columns(lines: DataFrame) -> DataFrame:
    """Rows (table_name, column_name, data_type, filled) for the tables that ``split_lines`` finds.

    Missing fields count as empty and surplus ones are ignored.
    """
    # The header line stands for its columns without a value, so that a column without any is listed too.
    own = F.when(F.col("line_no") == 1, F.array().cast("array<string>")).otherwise(F.col("values"))
    found = (
        split_lines(lines).select("table_name", F.inline(F.arrays_zip("names", own.alias("values"))))
        .toDF("table_name", "column_name", "value").filter(F.col("column_name") != "")
        .withColumn("value", F.nullif("value", F.lit("")))
    )
    fits = _fits(F.col("value"))
    per_column = found.groupBy("table_name", "column_name").agg(
        F.count("value").alias("filled"), *[F.bool_and(F.when(F.col("value").isNotNull(), ok)).alias(name) for name, ok in fits.items()])
    kind = F.coalesce(*[F.when(F.col(name), F.lit(name)) for name in fits], F.lit("string"))
    return per_column.select("table_name", "column_name", kind.alias("data_type"), "filled")


def catalog_name(table: str) -> str:
    """A table's name without the characters that the catalog refuses."""
    return re.sub(r"\W", "_", table, flags=re.ASCII)


def write_tables(lines: DataFrame, columns: DataFrame, root: str) -> None:
    """Append the rows of every discovered table to its Parquet folder below ``root``, with the types found.

    Empty fields are NULL.  The lines are read once and dealt out by table; each table is then typed by itself.
    """
    spark, staged = lines.sparkSession, new_work_dir(lines.sparkSession, "landing_rows")
    split_lines(lines).where("line_no > 1").drop("line_no").withColumn("part", F.col("table_name")) \
        .hint("rebalance", "part").write.partitionBy("part").parquet(staged)
    rows = spark.read.parquet(staged)
    for table in columns.groupBy("table_name").agg(F.sort_array(F.collect_list(F.struct("column_name", "data_type"))).alias("found")).collect():
        typed = [F.nullif(F.get("values", F.array_position("names", c["column_name"]).cast("int") - 1), F.lit(""))
                 .try_cast(c["data_type"]).alias(c["column_name"]) for c in table["found"]]
        rows.where((F.col("part") == table["table_name"]) & (F.col("table_name") == table["table_name"])).select(*typed) \
            .write.mode("append").parquet(f"{root.rstrip('/')}/{catalog_name(table['table_name'])}")


def register_tables(spark: SparkSession, columns: DataFrame, database: str, root: str) -> list[str]:
    """Register each discovered table over its Parquet folder below ``root``; return the table names.

    A table that exists keeps its columns and gets those that it lacks.  Characters that the catalog refuses in a
    table name become ``_``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    tables: dict[str, dict[str, str]] = {}
    for row in columns.orderBy("table_name", "column_name").collect():
        name = catalog_name(row["table_name"])
        tables.setdefault(name, {}).setdefault(row["column_name"], row["data_type"])
    for name, found in tables.items():
        table = f"{database}.`{name}`"
        known = {c.lower() for c in spark.table(table).columns} if spark.catalog.tableExists(table) else None
        ddl = ", ".join(f"`{c.replace('`', '``')}` {kind}" for c, kind in found.items() if c not in (known or ()))
        if known is None:
            spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet LOCATION '{root.rstrip('/')}/{name}'")
        elif ddl:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({ddl})")
    return [f"{database}.{name}" for name in tables]


def landing_schema_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables, columns and types found in the delimited landing files, registered with their rows in a database of their own."""
    return crawl_landing(spark, read_table(spark, tables_dir, "load_lines"), f"landing_{uuid.uuid4().hex[:8]}")


def crawl_landing(spark: SparkSession, lines: DataFrame, database: str) -> DataFrame:
    """Discover the tables in ``lines``, write their typed rows and register them in ``database``; return the columns."""
    root = new_work_dir(spark, "landing_crawl")
    columns = discover_columns(lines).checkpoint()
    write_tables(lines, columns, root)
    register_tables(spark, columns, database, root)
    return columns


def profile_csv_files(spark: SparkSession, root: str, options: Mapping[str, Any], view_prefix: str = "") -> DataFrame:
    """Profile of every column of the headed CSV files under ``root``, whose contents become typed views for SQL.

    A file below ``root``, or a folder of files with one header, is a table named after it (without an extension).
    Rows (file_name, column_name, data_type, filled, distinct_values, least, greatest): types are those that all
    values fit, untrimmed; values that are equal in that type count once; extremes are given for numbers.
    """
    base = f"{root.rstrip('/')}/"
    entry = F.regexp_extract("file_path", re.escape(urlparse(base).path) + "([^/]+)", 1)
    records, first = [rows.withColumn("entry", entry) for rows in read_records_and_headers(spark, root, options.get("escape", "\\"))]
    headers = {r["entry"]: header_names(r["record"], options.get("escape", "\\"))
               for r in first.groupBy("entry").agg(F.min("record").alias("record")).collect()}
    width = max(map(len, headers.values()), default=1)
    names = spark.createDataFrame([(e, re.sub(r"\.\w+$", "", e), n) for e, n in headers.items()],
                                  "entry string, file_name string, names array<string>")
    fields = parsed([f"c{i}" for i in range(width)], options).alias("row")
    # Values are counted by their place in the record first, which is a shorter key than the names of file and column.
    columns_of = names.select("entry", "file_name", F.posexplode("names").alias("place", "column_name"))
    values = (
        records.where("not is_header").join(F.broadcast(names.select("entry", F.size("names").alias("width"))), "entry")
        .select("entry", "width", fields)
        .select("entry", "width", F.posexplode(F.array(*[F.col(f"row.c{i}") for i in range(width)])).alias("place", "value"))
        .where("place < width").groupBy("entry", "place", F.nullif("value", F.lit("")).alias("value")).agg(F.count("*").alias("rows"))
        .join(F.broadcast(columns_of), ["entry", "place"]).select("file_name", "column_name", "value", "rows").checkpoint()
    )
    listed = names.select("file_name", F.explode("names").alias("column_name"))
    fits = _fits(F.col("value"), r"(\.[0-9]+)?")
    known = values.where("value is not null").groupBy("file_name", "column_name").agg(
        F.sum("rows").alias("filled"), *[F.bool_and(ok).alias(name) for name, ok in fits.items()])
    kind = F.coalesce(*[F.when(F.col(name), F.lit(name)) for name in fits], F.lit("string"))
    types = listed.join(known, ["file_name", "column_name"], "left").select(
        "file_name", "column_name", kind.alias("data_type"), F.coalesce("filled", F.lit(0)).alias("filled")).checkpoint()

    number = F.when(F.col("data_type").isin("bigint", "double"), F.col("value").try_cast("double") + 0.0)
    same = F.coalesce(*[F.when(F.col("data_type") == name, F.col("value").try_cast(as_type).cast("string")) for name, as_type in
                        (("boolean", "boolean"), ("bigint", "bigint"), ("date", "date"), ("timestamp", "timestamp_ntz"))],
                      F.when(F.col("data_type") == "double", number.cast("string")), "value")
    counted = (
        values.where("value is not null").join(F.broadcast(types), ["file_name", "column_name"])
        .groupBy("file_name", "column_name", same.alias("same")).agg(F.min(number).alias("least"), F.max(number).alias("greatest"))
        .groupBy("file_name", "column_name").agg(F.count("*").alias("distinct_values"), F.min("least").alias("least"), F.max("greatest").alias("greatest"))
    )
    found = {(r["file_name"], r["column_name"]): r["data_type"] for r in types.collect()}
    for entry_name, columns in headers.items():
        name = re.sub(r"\.\w+$", "", entry_name)
        kinds = [(c, found[name, c].replace("timestamp", "timestamp_ntz")) for c in columns]
        rows = read_headed_csv(spark, f"{base}{entry_name}", options)
        rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).try_cast(k).alias(c) for c, k in kinds]) \
            .createOrReplaceTempView(f"{view_prefix}{re.sub(r'[^0-9A-Za-z_]', '_', name)}")
    return types.join(counted, ["file_name", "column_name"], "left").select(
        "file_name", "column_name", "data_type", "filled", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), "least", "greatest")


LANDING_SCHEMA_CRAWL_SQL = r"""
WITH files AS (
  SELECT file_name, CASE WHEN contains(line, chr(9)) THEN chr(9) ELSE '|' END AS sep, line AS header,
    regexp_replace(file_name, '_[0-9]+\.txt$', '') AS table_name FROM load_lines WHERE line_no = 1),
named AS (
  SELECT table_name, file_name, sep, lower(unnest(string_split(header, sep))) AS column_name,
    generate_subscripts(string_split(header, sep), 1) AS place FROM files),
found AS (
  SELECT table_name, column_name, NULLIF(string_split(line, sep)[place], '') AS v
  FROM named n LEFT JOIN load_lines l ON l.file_name = n.file_name AND line_no > 1 WHERE column_name <> '')
SELECT table_name, column_name, CASE
    WHEN count(v) = 0 THEN 'string'
    WHEN bool_and(lower(v) IN ('true', 'false')) FILTER (v IS NOT NULL) THEN 'boolean'
    WHEN bool_and(regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) FILTER (v IS NOT NULL) THEN 'bigint'
    WHEN bool_and(regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')) FILTER (v IS NOT NULL) THEN 'double'
    WHEN bool_and(regexp_full_match(v, '\d{4}-\d\d-\d\d') AND TRY_CAST(v AS DATE) IS NOT NULL) FILTER (v IS NOT NULL) THEN 'date'
    WHEN bool_and(regexp_full_match(v, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL) FILTER (v IS NOT NULL) THEN 'timestamp'
    ELSE 'string' END AS data_type, count(v) AS filled
FROM found GROUP BY table_name, column_name
"""
