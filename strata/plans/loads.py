"""Bulk loads of delimited event-ticketing files with padding or an error budget.

Each file is one load.  Lines come as ``(file_name, line_no, line)`` rows with line 1 the
header, or as read from files by ``strata.sources.text_files.read_lines`` with a header flag.  Verdicts per file are computed and materialised first, then the good records of
accepted files are appended to their table.  The three loads differ only in their
separator, field list and tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.delimited import (
    Field,
    budget_load_verdicts,
    is_bad_record,
    padded_load_verdicts,
    parse_records,
)
from strata.session import new_work_dir, read_table

# File-name prefix of each padded load and the table its rows go to.
PADDED_TABLES = {
    "venue_pipe": "venue",
    "category_pipe": "category",
    "date_pipe": "date",
    "allevents_pipe": "event",
    "allusers_pipe": "users",
}
# Whole-number columns of the padded tables besides those whose name ends in 'id'.
PADDED_BIGINT_NAMES = {"venueseats", "week", "qtr", "year"}

LISTING_FIELDS = [
    Field("listid", "bigint"), Field("sellerid", "bigint"), Field("eventid", "bigint"), Field("dateid", "bigint"),
    Field("numtickets", "bigint"), Field("priceperticket", "decimal(8,2)"), Field("totalprice", "decimal(8,2)"),
    Field("listtime", "timestamp", "yyyy-MM-dd HH:mm:ss"),
]
TICKET_SALE_FIELDS = [
    Field("salesid", "bigint"), Field("listid", "bigint"), Field("sellerid", "bigint"), Field("buyerid", "bigint"),
    Field("eventid", "bigint"), Field("dateid", "bigint"), Field("qtysold", "bigint"),
    Field("pricepaid", "decimal(8,2)"), Field("commission", "decimal(8,2)"),
    Field("saletime", "timestamp", "MM/dd/yyyy HH:mm:ss"),
]


def padded_field(name: str) -> Field:
    """Type of a padded-load column, decided by its header name."""
    n = name.strip().lower()
    if n.endswith("id") or n in PADDED_BIGINT_NAMES:
        return Field(n, "bigint")
    if n == "caldate":
        return Field(n, "date", "yyyy-MM-dd")
    if n == "starttime":
        return Field(n, "timestamp", "yyyy-MM-dd HH:mm:ss")
    if n == "holiday":
        return Field(n, "boolean")
    return Field(n, "string")


def _files_with_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.filter(F.col("file_name").startswith(prefix))


def _is_header(lines: DataFrame):
    """Header lines: flagged by ``is_header`` (files read with ``read_lines``) or line number 1."""
    return F.col("is_header") if "is_header" in lines.columns else F.col("line_no") == 1


def _body(lines: DataFrame) -> DataFrame:
    return lines.filter(~_is_header(lines))


def _append_accepted(records: DataFrame, verdicts: DataFrame, fields, table_path: str, good=None) -> None:
    accepted = verdicts.filter(F.col("status") == "loaded").select("file_name")
    rows = records.join(accepted, "file_name", "left_semi")
    if good is not None:
        rows = rows.filter(good)
    source = [F.col("file_name").alias("source_file"), "source_line"]
    rows.select(*[f.name for f in fields], *source).write.mode("append").parquet(table_path)


def _one_row_per_file(files: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Verdicts of all files: one that holds nothing but its header is loaded with no rows."""
    counts = {c: 0 for c in ("rows_loaded", "rows_padded", "bad_rows") if c in verdicts.columns}
    return files.join(verdicts, "file_name", "left").fillna({**counts, "status": "loaded"})


def load_padded(spark: SparkSession, lines: DataFrame, tables_root: str, sep: str = "|") -> DataFrame:
    """Load every padded file kind; short records are padded, a long or mistyped one fails its file.

    Only the distinct headers of each kind reach the driver, to name the columns; files are matched to their
    header by a join.  Verdicts of all kinds are materialised once, before any table is appended to.
    """
    kind = F.lit(None).cast("string")
    for prefix in reversed(list(PADDED_TABLES)):
        kind = F.when(F.col("file_name").startswith(prefix), F.lit(prefix)).otherwise(kind)
    files = (
        lines.filter(_is_header(lines)).select("file_name", kind.alias("kind"), F.col("line").alias("header"))
        .filter(F.col("kind").isNotNull()).checkpoint()
    )
    parsed, reports = [], []
    for prefix, header in sorted(tuple(r) for r in files.select("kind", "header").distinct().collect()):
        fields = [padded_field(name) for name in header.split(sep)]
        own = files.filter((F.col("kind") == prefix) & (F.col("header") == header)).select("file_name")
        records = parse_records(_body(_files_with_prefix(lines, prefix)).join(own, "file_name", "left_semi"), sep, fields)
        parsed.append((records, fields, PADDED_TABLES[prefix]))
        reports.append(padded_load_verdicts(records, len(fields)))
    if not reports:
        return spark.createDataFrame([], "file_name string, rows_loaded bigint, rows_padded bigint, status string")
    verdicts = reports[0]
    for r in reports[1:]:
        verdicts = verdicts.unionByName(r)
    verdicts = _one_row_per_file(files.select("file_name"), verdicts).checkpoint()
    for records, fields, table in parsed:
        _append_accepted(records, verdicts, fields, f"{tables_root}/{table}")
    return verdicts


def load_with_budget(lines: DataFrame, prefix: str, sep: str, fields, max_errors: int, table_path: str,
                     extra=None) -> DataFrame:
    """Load files of one kind, skipping bad records unless a file reaches ``max_errors`` of them."""
    own = _files_with_prefix(lines, prefix)
    records = parse_records(_body(own), sep, fields)
    files = own.filter(_is_header(own)).select("file_name").distinct()
    verdicts = _one_row_per_file(files, budget_load_verdicts(records, len(fields), max_errors, extra)).checkpoint()
    _append_accepted(records, verdicts, fields, table_path, good=~is_bad_record(len(fields)))
    return verdicts


# Columns of the padded tables, for a warehouse that has no file of some kind yet.
PADDED_HEADERS = {
    "venue": "venueid|venuename|venuecity|venuestate|venueseats",
    "category": "catid|catgroup|catname|catdesc",
    "date": "dateid|caldate|day|week|month|qtr|year|holiday",
    "event": "eventid|venueid|catid|dateid|eventname|starttime",
    "users": "userid|username|firstname|lastname|city|state|email|phone",
}

# Sales are summed per event and day before they meet the events, categories and days.  Of rows that repeat an id the
# first one by file and line counts.
CATEGORY_QUARTERS = """
WITH sums AS (
  SELECT eventid, dateid, count(*) AS sales, sum(qtysold) AS tickets, sum(pricepaid) AS revenue, sum(commission) AS commission
  FROM {sales} GROUP BY eventid, dateid),
events AS (
  SELECT eventid, min_by(catid, struct(source_file, source_line)) AS catid FROM {event} WHERE eventid IS NOT NULL GROUP BY eventid),
categories AS (
  SELECT catid, min_by(struct(catgroup, catname), struct(source_file, source_line)) AS c FROM {category} WHERE catid IS NOT NULL GROUP BY catid),
days AS (
  SELECT dateid, min_by(struct(year, qtr), struct(source_file, source_line)) AS d FROM {date} WHERE dateid IS NOT NULL GROUP BY dateid)
SELECT c.catgroup, c.catname, d.year, d.qtr, sum(sales) AS sales, sum(tickets) AS tickets,
  CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(commission) AS DECIMAL(18,2)) AS commission
FROM sums LEFT JOIN events USING (eventid) LEFT JOIN categories USING (catid) LEFT JOIN days USING (dateid)
GROUP BY c.catgroup, c.catname, d.year, d.qtr
"""


def load_warehouse(spark: SparkSession, lines: DataFrame, root: str) -> dict[str, DataFrame]:
    """Load all seven kinds of ticket file below ``root`` and return the typed tables by name.

    Each table keeps the file and line of its rows in ``source_file`` and ``source_line``.
    """
    declared = {table: [padded_field(n) for n in header.split("|")] for table, header in PADDED_HEADERS.items()}
    for table, fields in declared.items():
        kinds = {"timestamp": "timestamp_ntz"}
        ddl = ", ".join(f"{f.name} {kinds.get(f.kind, f.kind)}" for f in fields)
        spark.createDataFrame([], f"{ddl}, source_file string, source_line bigint").write.mode("append").parquet(f"{root}/{table}")
    load_padded(spark, lines, root)
    load_with_budget(lines, "listings_pipe", "|", LISTING_FIELDS, 5, f"{root}/listing")
    load_with_budget(lines, "sales_tab", "\t", TICKET_SALE_FIELDS, 100, f"{root}/sales")
    return {table: spark.read.option("mergeSchema", True).parquet(f"{root}/{table}") for table in (*declared, "listing", "sales")}


def query_warehouse(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Run SQL text over the warehouse; ``{sales}``, ``{event}`` and so on name its tables."""
    return spark.sql(sql, **{name: df for name, df in tables.items() if f"{{{name}}}" in sql})


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_lines")


def load_pad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the venue, category, date, event and user files, padding short records."""
    return load_padded(spark, _lines(spark, tables_dir), new_work_dir(spark, "load_pad_files"))


def load_listings_max_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the listing files with an error budget of five bad records per file."""
    out = new_work_dir(spark, "load_listings")
    return load_with_budget(_lines(spark, tables_dir), "listings_pipe", "|", LISTING_FIELDS, 5, f"{out}/listing")


def load_ticket_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the tab-separated ticket sale files with an error budget of one hundred."""
    out = new_work_dir(spark, "load_ticket_sales")

    def total(good):
        return [F.sum(F.when(good, F.col("pricepaid"))).cast("decimal(18,2)").alias("pricepaid_total")]

    return load_with_budget(_lines(spark, tables_dir), "sales_tab", "\t", TICKET_SALE_FIELDS, 100,
                            f"{out}/sales", extra=total)


def ticket_warehouse_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket sales by event category and quarter, from a warehouse loaded with all ticket files."""
    tables = load_warehouse(spark, _lines(spark, tables_dir), new_work_dir(spark, "ticket_warehouse"))
    return query_warehouse(spark, tables, CATEGORY_QUARTERS)


def _duck_fmt(fmt: str) -> str:
    return fmt.replace("yyyy", "%Y").replace("MM", "%m").replace("dd", "%d").replace("HH", "%H").replace("mm", "%M").replace("ss", "%S")


def _budget_sql(prefix: str, sep: str, fields, max_errors: int, total: str | None = None) -> str:
    sep_sql = "chr(9)" if sep == "\t" else f"'{sep}'"
    checks = []
    for i, f in enumerate(fields, start=1):
        v = f"NULLIF(p[{i}], '')"
        if f.kind == "bigint":
            ok = f"regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS BIGINT) IS NOT NULL"
        elif f.kind.startswith("decimal"):
            ok = f"TRY_CAST({v} AS {f.kind.upper()}) IS NOT NULL"
        elif f.kind == "timestamp":
            ok = f"TRY_STRPTIME({v}, '{_duck_fmt(f.fmt)}') IS NOT NULL AND length({v}) = {len(f.fmt)}"
        else:
            ok = "TRUE"
        checks.append(f"({v} IS NOT NULL AND NOT coalesce({ok}, FALSE))")
    bad = f"(len(p) <> {len(fields)} OR " + " OR ".join(checks) + ")"
    total_sel = ""
    if total:
        idx = [f.name for f in fields].index(total) + 1
        total_sel = (
            f", CASE WHEN sum(CAST(bad AS INTEGER)) >= {max_errors} THEN NULL ELSE "
            f"CAST(sum(CASE WHEN NOT bad THEN TRY_CAST(NULLIF(p[{idx}], '') AS DECIMAL(8,2)) END) AS DECIMAL(18,2)) END AS {total}_total"
        )
    return f"""
WITH r AS (SELECT file_name, string_split(line, {sep_sql}) AS p FROM load_lines
           WHERE starts_with(file_name, '{prefix}') AND line_no > 1),
b AS (SELECT file_name, p, {bad} AS bad FROM r)
SELECT file_name, CAST(sum(CAST(bad AS INTEGER)) AS BIGINT) AS bad_rows,
  CAST(CASE WHEN sum(CAST(bad AS INTEGER)) >= {max_errors} THEN 0 ELSE count(*) - sum(CAST(bad AS INTEGER)) END AS BIGINT) AS rows_loaded,
  CASE WHEN sum(CAST(bad AS INTEGER)) >= {max_errors} THEN 'failed' ELSE 'loaded' END AS status{total_sel}
FROM b GROUP BY file_name
"""


LOAD_LISTINGS_MAX_ERRORS_SQL = _budget_sql("listings_pipe", "|", LISTING_FIELDS, 5)
LOAD_TICKET_SALES_SQL = _budget_sql("sales_tab", "\t", TICKET_SALE_FIELDS, 100, total="pricepaid")
