"""Change history of the gold profiles: every version of a customer, with the dumps that opened and closed it.

The history is a table beside gold.  A merge compares the open versions with the current customers; changed ones are
closed and opened anew, and closed versions pass through untouched.  Each merge writes a new snapshot folder and then
points the table at it, so readers always see a complete history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import retail_model as m
from strata.plans.lake import check_source, point_table
from strata.plans.retail_sql import PROFILES_SILVER_CTE, customers_typed_sql
from strata.session import new_work_dir, read_table
from strata.sinks.files import replace_parquet

VERSION_COLUMNS = ["client_id", *m.GOLD_VALUE_COLUMNS, "valid_from", "valid_to", "is_current"]


def merge_versions(history: DataFrame | None, source: DataFrame, day: str) -> DataFrame:
    """The history after the merge of ``day``; customers missing from ``source`` keep their open version."""
    def version(values: str, valid_from, valid_to):
        return F.struct(
            "client_id", *[F.col(f"{values}.{c}").alias(c) for c in m.GOLD_VALUE_COLUMNS],
            valid_from.cast("string").alias("valid_from"), valid_to.cast("string").alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )

    fresh = source.select("client_id", F.struct(*m.GOLD_VALUE_COLUMNS).alias("new"))
    opened = version("new", F.lit(day), F.lit(None))
    if history is None:
        return fresh.select(opened.alias("v")).select("v.*")
    current = history.filter("is_current").select("client_id", F.struct(*m.GOLD_VALUE_COLUMNS).alias("old"), "valid_from")
    both = current.join(fresh, "client_id", "full")
    kept = version("old", F.col("valid_from"), F.lit(None))
    closed = version("old", F.col("valid_from"), F.lit(day))
    versions = (
        F.when(F.col("old").isNull(), F.array(opened))
        .when(F.col("new").isNull() | F.col("old").eqNullSafe(F.col("new")), F.array(kept))
        .otherwise(F.array(closed, opened))
    )
    return history.filter("not is_current").select(*VERSION_COLUMNS).unionByName(both.select(F.inline(versions)))


def merge_history(spark: SparkSession, source: DataFrame, root: str, table: str, day: str) -> None:
    """Merge the customers of one day into the history table; repeating the last merge changes nothing."""
    staged = source.checkpoint()
    check_source(staged)
    history = spark.table(table) if spark.catalog.tableExists(table) else None
    snapshot = f"{root.rstrip('/')}/history-{uuid.uuid4().hex}"
    replace_parquet(merge_versions(history, staged, day), snapshot, f"gold history {day}")
    point_table(spark, table, snapshot)


def gold_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every customer's gold profile, from one merge per customer dump."""
    dumps = read_table(spark, tables_dir, "customer_dumps")
    profiles = m.clean_profiles(read_table(spark, tables_dir, "user_profiles"))
    root, table = new_work_dir(spark, "gold_history"), f"gold_history_{uuid.uuid4().hex[:8]}"
    customers = None
    for day in sorted(r[0] for r in dumps.select("dump_date").distinct().collect()):
        customers = m.update_customers(customers, dumps.filter(F.col("dump_date") == day), "dump_date").checkpoint()
        merge_history(spark, m.enrichment_source(customers.drop("dump_date"), profiles), root, table, day)
    return spark.table(table)


GOLD_HISTORY_SQL = f"""
WITH {customers_typed_sql("dump_date")},
{PROFILES_SILVER_CTE},
merges AS (SELECT DISTINCT dump_date AS day FROM customer_dumps),
customers AS (
  SELECT day, t.* FROM merges JOIN customers_typed t ON t.dump_date <= day
  WHERE client_id IS NOT NULL AND email IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY day, client_id ORDER BY registration_date DESC NULLS LAST, dump_date DESC,
    email DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, state DESC NULLS LAST) = 1),
merged AS (
  SELECT day, client_id, coalesce(c.first_name, p.first_name) AS first_name, coalesce(c.last_name, p.last_name) AS last_name,
    c.email, registration_date, coalesce(c.state, p.state) AS state, p.birth_date, p.phone_number
  FROM customers c LEFT JOIN (SELECT DISTINCT * FROM profiles_silver WHERE email IS NOT NULL) p ON lower(c.email) = lower(p.email)),
changes AS (
  SELECT * FROM merged WINDOW w AS (PARTITION BY client_id ORDER BY day)
  QUALIFY lag(day) OVER w IS NULL OR lag(row(first_name, last_name, email, registration_date, state, birth_date, phone_number)) OVER w
    IS DISTINCT FROM row(first_name, last_name, email, registration_date, state, birth_date, phone_number))
SELECT client_id, first_name, last_name, email, registration_date, state, birth_date, phone_number, day AS valid_from,
  lead(day) OVER v AS valid_to, lead(day) OVER v IS NULL AS is_current
FROM changes WINDOW v AS (PARTITION BY client_id ORDER BY day)
"""
