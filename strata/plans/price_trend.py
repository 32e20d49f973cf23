"""Quartiles of sale prices over rolling weeks, from one stored summary of prices for each purchase day.

A summary is a quantile sketch of fixed size.  Sketches of several days merge into one for all of them, so any range of
days is answered without reading sales again, and late sales change the summary of their own day only.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.buckets import Merge, merge_into_buckets, read_buckets
from strata.plans import retail_model as m
from strata.plans.retail_sql import SALES_SILVER_CTE
from strata.session import new_work_dir, read_table

SUMMARIES = "purchase_date date, sketch binary, created_at timestamp, updated_at timestamp"
# Rank error of about 0.13% of the prices in 99 of 100 answers; a sketch takes up to about 100 KB.
SKETCH_SIZE = 4096


def _day_number(day: date) -> int:
    return (day - date(1970, 1, 1)).days


def summarize(sales: DataFrame) -> DataFrame:
    """One row (purchase_date, sketch) per day of ``sales``; the sketch holds prices in cents and leaves out NULL."""
    cents = (F.col("price") * 100).cast("bigint")
    return sales.groupBy("purchase_date").agg(F.kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("sketch"))


def add_sales(spark: SparkSession, root: str, sales: DataFrame, now: datetime) -> Merge:
    """Add newly landed silver sales to the summaries under ``root``; only the days they belong to are written."""
    new = summarize(sales).checkpoint()
    days = [_day_number(r[0]) for r in new.select("purchase_date").collect()]
    stored = read_buckets(spark, root, SUMMARIES, only=days).select("purchase_date", "sketch")
    merged = stored.union(new).groupBy("purchase_date").agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    return merge_into_buckets(spark, root, merged, SUMMARIES, "purchase_date", ["sketch"], now, F.unix_date)


def read_summaries(spark: SparkSession, root: str, first: date = date.min, last: date = date.max) -> DataFrame:
    """The stored summaries from ``first`` to ``last``; those of other days are not opened."""
    return read_buckets(spark, root, SUMMARIES, only=range(_day_number(first), _day_number(last) + 1)).select("purchase_date", "sketch")


def price_quantiles(summaries: DataFrame, shares: Sequence[float], *by: str) -> DataFrame:
    """Number of prices and the price at each of ``shares``, for all summaries or each group of them; NULL without prices."""
    merged = summaries.groupBy(*by).agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    counted = merged.withColumn("prices", F.kll_sketch_get_n_bigint("sketch"))

    def at(share: float):
        cents = F.when(F.col("prices") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)))
        return F.struct(F.lit(share).alias("p"), "prices", (cents.cast("decimal(20,0)") / 100).cast("decimal(10,2)").alias("q"))

    return counted.select(*by, F.inline(F.array(*map(at, shares))))


def rolling_quantiles(summaries: DataFrame, shares: Sequence[float] = (0.25, 0.5, 0.75), days: int = 7) -> DataFrame:
    """Price quantiles of every day with sales together with the calendar days before it, ``days`` in all."""
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    reached = summaries.select("purchase_date", "sketch", later.alias("later")).select(
        F.date_add("purchase_date", F.col("later")).alias("purchase_date"), "sketch")
    known = reached.join(summaries.select("purchase_date"), "purchase_date", "left_semi")
    return price_quantiles(known, shares, "purchase_date")


def sales_price_trend(spark: SparkSession, tables_dir: str, late_folders: int = 3) -> DataFrame:
    """Quartiles of the last seven days' prices for every purchase day.

    The newest landing folders are added after all others, as late sales are, so the answer comes from merged summaries.
    """
    raw, root = read_table(spark, tables_dir, "purchases_raw"), new_work_dir(spark, "price_summaries")
    newest = [r[0] for r in raw.select("file_date").distinct().orderBy(F.desc("file_date")).limit(late_folders).collect()]
    late = F.col("file_date").isin(newest)
    for part in (raw.where(~late), raw.where(late)):
        add_sales(spark, root, m.clean_sales(part), datetime.now(timezone.utc))
    return rolling_quantiles(read_summaries(spark, root))


# All prices of each window with the exact quantile, for comparison with the summaries' answers.
EXACT_PRICE_TREND_SQL = f"""
WITH {SALES_SILVER_CTE},
days AS (SELECT DISTINCT purchase_date AS day FROM sales_silver),
shares AS (SELECT unnest([0.25, 0.5, 0.75]) AS p),
prices AS (
  SELECT day, list_sort(list(price) FILTER (price IS NOT NULL)) AS sorted
  FROM days JOIN sales_silver ON purchase_date BETWEEN day - 6 AND day GROUP BY day)
SELECT day AS purchase_date, CAST(p AS DOUBLE) AS p, coalesce(len(sorted), 0) AS prices, sorted FROM prices, shares
"""
