"""Gold profiles kept up to date by small merges: a customer dump changes only the customers that are new or differ in it.

Gold lies in ranges of client ids, and a merge rewrites only the ranges it reaches.  New customers have the newest ids,
so most ranges keep their files from day to day.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.buckets import Merge, merge_into_buckets, read_buckets
from strata.plans import retail_model as m
from strata.plans.lake import check_source
from strata.plans.retail_sql import GOLD_CTE, PROFILES_SILVER_CTE, customers_typed_sql
from strata.session import new_work_dir, read_table

log = logging.getLogger("strata")


def merge_dump(spark: SparkSession, root: str, customers: DataFrame | None, dump: DataFrame, profiles: DataFrame,
               now: datetime, ids_per_range: int = 100_000) -> tuple[DataFrame, Merge]:
    """Merge one customer dump into gold at ``root``; return the current customers after it, and what was written.

    ``customers`` are the current customers before the dump, as the previous call returned them.  Only customers that
    are new or differ from those are merged, so ``updated_at`` is the time of a customer's last change.  A changed
    profile reaches gold with the next change of its customer.
    """
    after = m.update_customers(customers, dump).checkpoint()
    changed = after if customers is None else after.subtract(customers.select(after.columns))
    source = m.enrichment_source(changed, profiles).checkpoint()
    check_source(source)
    done = merge_into_buckets(spark, root, source, m.empty_gold(spark).schema.toDDL(), "client_id", m.GOLD_VALUE_COLUMNS, now,
                              lambda key: F.floor(key / ids_per_range).cast("int"))
    log.info("gold: version %d, %d id ranges written, %d kept", done.version, done.written, done.kept)
    return after, done


def gold_daily_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold values of every customer after merging the changes of each customer dump in turn."""
    dumps = read_table(spark, tables_dir, "customer_dumps")
    profiles = m.clean_profiles(read_table(spark, tables_dir, "user_profiles"))
    root, customers = new_work_dir(spark, "gold_daily_upserts"), None
    for day in sorted(r[0] for r in dumps.select("dump_date").distinct().collect()):
        customers, _ = merge_dump(spark, root, customers, dumps.filter(F.col("dump_date") == day), profiles, datetime.now(timezone.utc))
    return read_buckets(spark, root, m.empty_gold(spark).schema.toDDL()).select("client_id", *m.GOLD_VALUE_COLUMNS)


GOLD_DAILY_UPSERTS_SQL = f"WITH {GOLD_CTE} SELECT * FROM gold"


def match_conflicts(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every profile of the customers whose e-mail, letter case aside, belongs to several different profiles.

    Such customers stop the gold merge.  ``differs_in`` names the profile columns that are not the same in all matches.
    Profiles are compared per e-mail before they meet the customers; repeated profiles count once.
    """
    columns = ["email", "first_name", "last_name", "state", "birth_date", "phone_number"]
    distinct = profiles.where("email IS NOT NULL").select(*columns).distinct().withColumn("address", F.lower("email"))
    # A struct around the value lets NULL take part in the smallest and largest value.
    differs = [F.when(F.min(F.struct(c)) != F.max(F.struct(c)), F.lit(c)) for c in columns]
    shared = distinct.groupBy("address").agg(F.count("*").alias("matches"), F.concat_ws(",", *differs).alias("differs_in")).where("matches > 1")
    found = distinct.join(shared, "address").withColumnRenamed("email", "profile_email")
    people = customers.select("client_id", F.col("email").alias("customer_email"), F.lower("email").alias("address"))
    return people.join(found, "address").select("client_id", "customer_email", "profile_email", *columns[1:], "differs_in")


def gold_match_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customers who match several different profiles, with each of these profiles."""
    customers = m.clean_customers(read_table(spark, tables_dir, "customer_dumps"), "dump_date")
    return match_conflicts(customers, m.clean_profiles(read_table(spark, tables_dir, "user_profiles")))


GOLD_MATCH_CONFLICTS_SQL = f"""
WITH {customers_typed_sql("dump_date")},
{PROFILES_SILVER_CTE},
customers AS (
  SELECT * FROM customers_typed WHERE client_id IS NOT NULL AND email IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY registration_date DESC NULLS LAST, dump_date DESC,
    email DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, state DESC NULLS LAST) = 1),
profiles AS (SELECT DISTINCT email, first_name, last_name, state, birth_date, phone_number FROM profiles_silver WHERE email IS NOT NULL),
shared AS (
  SELECT lower(email) AS address, concat_ws(',',
    {", ".join(f"CASE WHEN count(DISTINCT {c}) + CAST(count({c}) < count(*) AS INT) > 1 THEN '{c}' END"
               for c in ("email", "first_name", "last_name", "state", "birth_date", "phone_number"))}) AS differs_in
  FROM profiles GROUP BY 1 HAVING count(*) > 1)
SELECT client_id, c.email AS customer_email, p.email AS profile_email, p.first_name, p.last_name, p.state, p.birth_date, p.phone_number, differs_in
FROM customers c JOIN shared ON lower(c.email) = address JOIN profiles p ON lower(p.email) = address
"""
