"""Lake maintenance jobs: silver and gold layers on disk, catalog registration, day replacement.

Layers are written as Parquet under a lake root.  Gold is never overwritten in place: each
merge writes a new snapshot folder and then repoints the catalog table at it, so readers
always see a complete snapshot and a stopped run leaves the previous one readable.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import retail_model as m
from strata.plans.retail_sql import GOLD_CTE, PROFILES_SILVER_CTE, SALES_SILVER_CTE
from strata.session import new_work_dir, read_table
from strata.sinks.files import replace_day, replace_parquet
from strata.sources.split_csv import read_headed_csv
from strata.sources.text_files import CSV_TEXT

log = logging.getLogger("strata")

SALES_SILVER_DDL = "client_id INT, product_name STRING, price DECIMAL(10,2), purchase_date DATE"


# --------------------------------------------------------------------------- layer jobs


def land_bronze(spark: SparkSession, landing_root: str, bronze_path: str, columns: list[str]) -> DataFrame:
    """Read every headed CSV file under ``landing_root`` at any depth as text; replace bronze.

    ``recursiveFileLookup`` reads nested dated folders and turns partition discovery off, so
    the folder name never becomes a column.  Without a schema every column is a string;
    names are looked up case-insensitively and written under their source spelling.  Records
    may span lines, quoted empty text stays empty, and a missing value or ``NULL_TEXT`` is
    NULL.  A file whose header orders its columns differently fails the job instead of
    landing values under the wrong name.  Large files are read by many tasks.
    """
    write_bronze(spark, landing_root, bronze_path, columns)
    return spark.read.parquet(bronze_path)


def write_bronze(spark: SparkSession, landing_root: str, bronze_path: str, columns: list[str]) -> int:
    """Replace bronze as ``land_bronze`` does; return the number of landed records, counted as they pass."""
    return replace_parquet(m.bronze(read_headed_csv(spark, landing_root, CSV_TEXT), columns), bronze_path, "bronze")


def build_sales_silver(spark: SparkSession, bronze_path: str, silver_path: str) -> DataFrame:
    """Clean bronze sales into silver partitioned by purchase date, replacing all partitions."""
    silver = m.clean_sales(spark.read.parquet(bronze_path))
    replace_parquet(silver, silver_path, "sales silver", partition_by=["purchase_date"])
    return read_sales_silver(spark, silver_path)


def read_sales_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return spark.read.schema(SALES_SILVER_DDL).parquet(silver_path).select(*m.SALES_SILVER_COLUMNS)


def build_customers_silver(spark: SparkSession, bronze_path: str, silver_path: str) -> DataFrame:
    """Clean bronze customer dumps into one current row per id; replace the unpartitioned silver."""
    replace_parquet(m.clean_customers(spark.read.parquet(bronze_path)), silver_path, "customers silver")
    return spark.read.parquet(silver_path)


def build_profiles_silver(spark: SparkSession, json_path: str, silver_path: str,
                          sampling_ratio: float = 1.0) -> DataFrame:
    """Read JSON Lines profiles with inferred fields, clean them, and replace the silver dataset.

    Field inference costs a pass over the input; on very large inputs ``sampling_ratio``
    lets it read only a share of the lines.  Cleaning maps each raw row to one silver row,
    so the count observed while writing is both the raw and the silver row count.
    """
    raw = spark.read.option("samplingRatio", sampling_ratio).json(json_path)
    absent = {c: F.lit(None).cast("string") for c in m.PROFILE_RAW_COLUMNS if c not in raw.columns}
    raw = raw.withColumns(absent) if absent else raw  # a field that is NULL everywhere is not inferred
    rows = replace_parquet(m.clean_profiles(raw), silver_path, "profiles silver")
    log.info("profiles raw rows: %d, silver rows: %d", rows, rows)
    return spark.read.parquet(silver_path)


# --------------------------------------------------------------------------- gold


def check_source(source: DataFrame) -> None:
    """Fail before writing if a key is NULL or repeated, or an e-mail is NULL."""
    per_key = source.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("email").isNull(), 1)).alias("null_email")
    )
    row = per_key.agg(
        F.sum(F.when(F.col("client_id").isNull(), F.col("n")).otherwise(0)).alias("null_key"),
        F.count(F.when(F.col("client_id").isNotNull() & (F.col("n") > 1), 1)).alias("repeated_keys"),
        F.sum("null_email").alias("null_email"),
    ).first()
    problems = {k: row[k] or 0 for k in ("null_key", "repeated_keys", "null_email")}
    if any(problems.values()):
        raise ValueError(f"gold source violates its key constraints: {problems}")


def current_gold(spark: SparkSession, table: str) -> DataFrame:
    if spark.catalog.tableExists(table):
        return spark.table(table)
    return m.empty_gold(spark)


def merge_into_gold(spark: SparkSession, source: DataFrame, gold_root: str, table: str, now: datetime) -> str:
    """Upsert ``source`` into the gold table as a new snapshot; return the snapshot path.

    The source is checkpointed once, checked (non-NULL unique keys, non-NULL e-mails) and
    merged with the current snapshot; the result is written to a fresh folder and only then
    is the catalog table pointed at it.
    """
    staged = source.checkpoint()
    check_source(staged)
    merged = m.merge_gold(current_gold(spark, table), staged, now)
    snapshot = f"{gold_root.rstrip('/')}/snapshot-{now.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    replace_parquet(merged, snapshot, "gold")
    point_table(spark, table, snapshot)
    return snapshot


def point_table(spark: SparkSession, table: str, snapshot: str) -> None:
    """Let the catalog table read the Parquet folder ``snapshot``, creating the table if it is new."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{snapshot}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=snapshot, source="parquet")


def run_gold_merge(spark: SparkSession, customers_silver_path: str, profiles_silver_path: str,
                   gold_root: str, table: str, now: datetime) -> str:
    """The daily enrichment step on disk: silver customers and profiles upserted into gold.

    Returns the new snapshot folder; ``table`` points at it once the write has finished.
    """
    source = m.enrichment_source(spark.read.parquet(customers_silver_path), spark.read.parquet(profiles_silver_path))
    return merge_into_gold(spark, source, gold_root, table, now)


def _enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.enrichment_source(
        m.clean_customers(read_table(spark, tables_dir, "customer_dumps")),
        m.clean_profiles(read_table(spark, tables_dir, "user_profiles")),
    )


def _run_clock(now: datetime | None) -> datetime:
    return now or datetime.now(timezone.utc)


def _gold_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def gold_profiles_merge(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Enrich current customers with profiles and upsert them into an empty gold table."""
    root = new_work_dir(spark, "gold")
    snapshot = merge_into_gold(spark, _enrichment(spark, tables_dir), root, _gold_table_name("gold_profiles"), _run_clock(now))
    return spark.read.parquet(snapshot)


def gold_merge_rerun(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Merge the same inputs twice (at t1, then t2 > t1); only ``updated_at`` changes."""
    root = new_work_dir(spark, "gold_rerun")
    table = _gold_table_name("gold_rerun")
    t1 = _run_clock(now)
    source = _enrichment(spark, tables_dir)
    merge_into_gold(spark, source, root, table, t1)
    snapshot = merge_into_gold(spark, source, root, table, t1 + timedelta(hours=1))
    return spark.read.parquet(snapshot)


# Column limits of the declared gold layout, from its DDL.
def _length_limits() -> dict[str, int]:
    out = {}
    for name, sql_type, _ in m.GOLD_DDL:
        if sql_type.startswith("VARCHAR("):
            out[name] = int(sql_type[len("VARCHAR("):-1])
    return out


def constraint_violations(gold: DataFrame) -> DataFrame:
    """Violations per declared constraint: NOT NULL keys, unique client_id, text lengths (characters)."""
    limits = _length_limits()
    per_key = gold.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("email").isNull(), 1)).alias("email_null"),
        *[F.count(F.when(F.char_length(c) > n, 1)).alias(f"{c}_long") for c, n in limits.items()],
    )
    sums = per_key.agg(
        F.sum(F.when(F.col("client_id").isNull(), F.col("n")).otherwise(0)).alias("client_id_not_null"),
        F.sum("email_null").alias("email_not_null"),
        F.sum(F.when(F.col("client_id").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)).alias("client_id_unique"),
        *[F.sum(f"{c}_long").alias(f"{c}_length") for c in limits],
    )
    names = ["client_id_not_null", "email_not_null", "client_id_unique", *[f"{c}_length" for c in limits]]
    rows = [F.struct(F.lit(n).alias("constraint_name"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("violations")) for n in names]
    return sums.select(F.inline(F.array(*rows)))


def create_gold_table(spark: SparkSession, table: str, location: str, buckets: int) -> None:
    """Drop and recreate the gold table with its declared columns, lengths and key layout."""
    cols = ", ".join(f"{name} {sql_type}{' NOT NULL' if not_null else ''}" for name, sql_type, not_null in m.GOLD_DDL)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({cols}) USING parquet "
        f"CLUSTERED BY (client_id) SORTED BY (client_id) INTO {buckets} BUCKETS LOCATION '{location}'"
    )


def gold_constraint_check(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Build gold from an empty start, recreate its declared table, and count violations per constraint."""
    root = new_work_dir(spark, "gold_constraints")
    table = _gold_table_name("gold_declared")
    merged = m.merge_gold(m.empty_gold(spark), _enrichment(spark, tables_dir), _run_clock(now)).checkpoint()
    report = constraint_violations(merged).checkpoint()
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    create_gold_table(spark, table, f"{root}/{table}", buckets)
    if report.agg(F.sum("violations")).first()[0] == 0:
        merged.select(*m.GOLD_COLUMNS).write.insertInto(table)
    return report


# --------------------------------------------------------------------------- silver on disk


def _silver_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.clean_sales(read_table(spark, tables_dir, "purchases_raw"))


def rows_per_day(df: DataFrame) -> DataFrame:
    return df.groupBy("purchase_date").agg(F.count(F.lit(1)).alias("rows"))


def sales_day_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write daily silver sales, then replace 2022-09-05 with client 7's rows and 2022-09-06 with none."""
    root = f"{new_work_dir(spark, 'sales_day_replace')}/sales_silver"
    replace_parquet(_silver_from_raw(spark, tables_dir), root, "sales silver", partition_by=["purchase_date"])
    written = read_sales_silver(spark, root)
    # The day's new rows are read (pruned to that day) and materialised before its folder is replaced.
    day5 = written.filter((F.col("purchase_date") == F.lit("2022-09-05").cast("date")) & (F.col("client_id") == 7))
    replace_day(day5.checkpoint(), root, "purchase_date", "2022-09-05")
    replace_day(written.limit(0), root, "purchase_date", "2022-09-06")
    return rows_per_day(read_sales_silver(spark, root))


def rebuild_sales_days(spark: SparkSession, raw: DataFrame, silver_root: str, new_folders: list[str]) -> list[str]:
    """Bring silver up to date after new landing folders arrived, rewriting only the days they touch.

    The purchase days of the new folders' rows (late rows included) are rebuilt from every
    raw row of those days and replaced with dynamic partition overwrite; all other days stay
    as they are.  Rows are chosen by their purchase day alone, whenever they landed.  Returns
    the rebuilt days.
    """
    fresh = m.clean_sales(raw.filter(F.col("file_date").isin(new_folders)))
    days = sorted(r[0] for r in fresh.select("purchase_date").distinct().collect())
    if not days:
        return []
    rebuilt = m.clean_sales(raw).filter(F.col("purchase_date").isin(days))
    (rebuilt.hint("rebalance", "purchase_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("purchase_date").parquet(silver_root))
    return [d.isoformat() for d in days]


def sales_silver_incremental(spark: SparkSession, tables_dir: str, new_folder_count: int = 3) -> DataFrame:
    """Silver built from all but the newest landing folders, then brought up to date day by day.

    The result equals a full rebuild of silver, while the update rewrites only the purchase
    days that the newest folders touch.
    """
    raw = read_table(spark, tables_dir, "purchases_raw")
    root = f"{new_work_dir(spark, 'sales_silver_incremental')}/sales_silver"
    folders = sorted(r[0] for r in raw.select("file_date").distinct().collect())
    new = folders[-new_folder_count:] if new_folder_count else []
    older = raw.filter(~F.col("file_date").isin(new)) if new else raw
    replace_parquet(m.clean_sales(older), root, "sales silver", partition_by=["purchase_date"])
    rebuild_sales_days(spark, raw, root, new)
    return read_sales_silver(spark, root)


SALES_SILVER_INCREMENTAL_SQL = f"WITH {SALES_SILVER_CTE} SELECT client_id, purchase_date, product_name, price FROM sales_silver"


def lake_catalog_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the silver sales folders as an external table, recover partitions, count rows per day."""
    root = f"{new_work_dir(spark, 'lake_catalog')}/sales_silver"
    replace_parquet(_silver_from_raw(spark, tables_dir), root, "sales silver", partition_by=["purchase_date"])
    table = _gold_table_name("sales_silver")
    register_partitioned_table(spark, table, root, SALES_SILVER_DDL, "purchase_date")
    return rows_per_day(spark.table(table))


def register_partitioned_table(spark: SparkSession, table: str, location: str, ddl: str, partition_col: str) -> None:
    """Register a partitioned folder as an external table and discover its partition folders.

    Files whose names start with ``_`` or ``.`` (staging and commit markers) are ignored by
    the reader.  Without recovering partitions the catalog lists none and the table reads empty.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet PARTITIONED BY ({partition_col}) LOCATION '{location}'")
    spark.catalog.recoverPartitions(table)


def profiles_schema_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write profiles in two batches, the later one adding ``phone_number``; read with merged schemas."""
    root = f"{new_work_dir(spark, 'profiles_schema_merge')}/profiles"
    profiles = m.clean_profiles(read_table(spark, tables_dir, "user_profiles"))
    early = F.col("birth_date").isNull() | (F.col("birth_date") < F.lit("1980-01-01").cast("date"))
    profiles.filter(early).drop("phone_number").write.mode("overwrite").parquet(root)
    profiles.filter(~early).write.mode("append").parquet(root)
    return read_merged(spark, root).select(*m.PROFILE_SILVER_COLUMNS)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset whose later files add columns; older rows read NULL in them."""
    return spark.read.option("mergeSchema", True).parquet(path)


# --------------------------------------------------------------------------- DuckDB statements of the results


LAKE_CATALOG_PARTITIONS_SQL = f"""
WITH {SALES_SILVER_CTE}
SELECT purchase_date, count(*) AS rows FROM sales_silver GROUP BY purchase_date
"""
SALES_DAY_REPLACE_SQL = f"""
WITH {SALES_SILVER_CTE}
SELECT purchase_date, count(*) AS rows FROM sales_silver
WHERE purchase_date <> DATE '2022-09-06' AND (purchase_date <> DATE '2022-09-05' OR client_id = 7)
GROUP BY purchase_date
"""
PROFILES_SCHEMA_MERGE_SQL = f"""
WITH {PROFILES_SILVER_CTE}
SELECT email, first_name, last_name, state, birth_date,
  CASE WHEN birth_date IS NULL OR birth_date < DATE '1980-01-01' THEN NULL ELSE phone_number END AS phone_number
FROM profiles_silver
"""
GOLD_CONSTRAINT_CHECK_SQL = f"""
WITH {GOLD_CTE}
SELECT * FROM (VALUES
  ('client_id_not_null', (SELECT count(*) FROM gold WHERE client_id IS NULL)),
  ('email_not_null', (SELECT count(*) FROM gold WHERE email IS NULL)),
  ('client_id_unique', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM gold WHERE client_id IS NOT NULL GROUP BY client_id HAVING count(*) > 1))),
  ('first_name_length', (SELECT count(*) FROM gold WHERE length(first_name) > 100)),
  ('last_name_length', (SELECT count(*) FROM gold WHERE length(last_name) > 100)),
  ('email_length', (SELECT count(*) FROM gold WHERE length(email) > 255)),
  ('state_length', (SELECT count(*) FROM gold WHERE length(state) > 50)),
  ('phone_number_length', (SELECT count(*) FROM gold WHERE length(phone_number) > 50))
) AS t(constraint_name, violations)
"""
