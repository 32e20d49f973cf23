"""Film-rental analytics: categories, actors, revenue and stock gaps.

Rentals are aggregated per inventory copy and then per film before they meet the
many-to-many bridges (film to actor, film to category), so each join carries one row per
film rather than one row per rental and the bridge fan-out multiplies counts instead of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.cleaning import concat_with_space
from strata.session import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def films_per_category(film_category: DataFrame) -> DataFrame:
    return film_category.groupBy("category_name").agg(F.countDistinct("film_id").alias("film_count"))


def rentals_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))
    return (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("rentals").alias("rentals"))
    )


def top_actors_by_rentals(rental, inventory, film_actor, actor, k: int = 10) -> DataFrame:
    """Actors ranked by rentals of their films; each (actor, film) pair counts once."""
    pairs = film_actor.select("actor_id", "film_id").distinct()
    per_actor = (
        rentals_per_film(rental, inventory).join(pairs, "film_id")
        .groupBy("actor_id").agg(F.sum("rentals").alias("rental_count"))
    )
    known = per_actor.join(actor.select("actor_id"), "actor_id", "left_semi")
    top = known.orderBy(F.desc("rental_count"), F.asc("actor_id")).limit(k)
    return top.join(actor.select("actor_id", "first_name", "last_name"), "actor_id").select(
        "actor_id", "first_name", "last_name", "rental_count"
    )


def top_category_by_revenue(rental, inventory, film_category, k: int = 1) -> DataFrame:
    """Categories ranked by paid rental revenue; a film in two categories counts in both."""
    per_copy = rental.filter(F.col("amount").isNotNull()).groupBy("inventory_id").agg(F.sum("amount").alias("revenue"))
    per_film = (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id").agg(F.sum("revenue").alias("revenue"))
    )
    categories = film_category.select("film_id", "category_name").distinct()
    per_category = per_film.join(categories, "film_id").groupBy("category_name").agg(
        F.sum("revenue").cast("decimal(15,2)").alias("revenue")
    )
    return per_category.orderBy(F.desc("revenue"), F.asc("category_name")).limit(k)


def top_actors_in_category(film_category, film_actor, actor, category: str = "Children", k: int = 3) -> DataFrame:
    films = film_category.filter(F.col("category_name") == category).select("film_id").distinct()
    pairs = film_actor.select("actor_id", "film_id").distinct()
    per_actor = films.join(pairs, "film_id").groupBy("actor_id").agg(F.count(F.lit(1)).alias("film_count"))
    known = per_actor.join(actor.select("actor_id"), "actor_id", "left_semi")
    top = known.orderBy(F.desc("film_count"), F.asc("actor_id")).limit(k)
    return top.join(actor.select("actor_id", "first_name", "last_name"), "actor_id").select(
        "actor_id", "first_name", "last_name", "film_count"
    )


def _stocked_ids(inventory: DataFrame) -> DataFrame:
    """Distinct stocked film ids: a film with many copies is one row on the join side."""
    return inventory.select("film_id").distinct()


def unstocked_films(film: DataFrame, inventory: DataFrame) -> DataFrame:
    return film.join(_stocked_ids(inventory), "film_id", "left_anti").select("film_id", "title")


def unstocked_titles_by_difference(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct titles minus titles of stocked films (a shared title is removed)."""
    stocked = film.join(_stocked_ids(inventory), "film_id", "left_semi").select("title")
    return film.select("title").subtract(stocked)


def peak_loans(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per film its stocked copies, the most loans open at one moment, and the first such moment.

    A loan is open from its start to just before its return; one that is not returned stays open, one returned no
    later than it began never was.  Starts count +1 and ends -1, summed per film and moment.  The running count adds
    the balance of earlier days to a running sum within the day, so no task holds all loans of a popular film.
    """
    real = F.col("return_date").isNull() | (F.col("return_date") > F.col("rental_date"))
    edges = F.array(
        F.struct(F.col("rental_date").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("return_date").alias("moment"), F.lit(-1).alias("change")),
    )
    changes = (
        rental.filter(real).join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .select("film_id", F.inline(edges)).filter(F.col("moment").isNotNull())
        .groupBy("film_id", "moment").agg(F.sum("change").alias("change"))
        .withColumn("day", F.to_date("moment"))
    )
    earlier = Window.partitionBy("film_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = changes.groupBy("film_id", "day").agg(F.sum("change").alias("change")).select(
        "film_id", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before")
    )
    so_far = Window.partitionBy("film_id", "day").orderBy("moment")
    loans = changes.withColumn("within", F.sum("change").over(so_far)).join(before, ["film_id", "day"])
    levels = loans.groupBy("film_id", (F.col("before") + F.col("within")).alias("peak_loans")).agg(
        F.min("moment").alias("first_peak")
    )
    peaks = levels.groupBy("film_id").agg(F.max(F.struct("peak_loans", "first_peak")).alias("peak"))
    copies = inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    return film.select("film_id", "title").join(copies, "film_id", "left").join(peaks, "film_id", "left").select(
        "film_id", "title", F.coalesce("copies", F.lit(0)).alias("copies"),
        F.coalesce("peak.peak_loans", F.lit(0)).alias("peak_loans"), F.col("peak.first_peak").alias("first_peak"),
    )


# --------------------------------------------------------------------------- registered queries


def rental_films_per_category(spark, tables_dir):
    return films_per_category(_t(spark, tables_dir, "film_category")).orderBy(F.desc("film_count"))


def _tables(spark, tables_dir, *names):
    return [_t(spark, tables_dir, n) for n in names]


def rental_top_actors(spark, tables_dir):
    return top_actors_by_rentals(*_tables(spark, tables_dir, "rental", "inventory", "film_actor", "actor"))


def rental_top_category(spark, tables_dir):
    return top_category_by_revenue(*_tables(spark, tables_dir, "rental", "inventory", "film_category"))


def rental_unstocked_films(spark, tables_dir):
    return unstocked_films(_t(spark, tables_dir, "film"), _t(spark, tables_dir, "inventory"))


def rental_unstocked_titles_except(spark, tables_dir):
    return unstocked_titles_by_difference(_t(spark, tables_dir, "film"), _t(spark, tables_dir, "inventory"))


def rental_top_actors_in_category(spark, tables_dir):
    return top_actors_in_category(*_tables(spark, tables_dir, "film_category", "film_actor", "actor"))


def rental_actor_full_names(spark, tables_dir):
    actor = _t(spark, tables_dir, "actor")
    return actor.select("actor_id", concat_with_space("first_name", "last_name").alias("full_name"))


def film_peak_loans(spark, tables_dir):
    """Stocked copies of every film against the most loans it ever had open at once."""
    return peak_loans(*_tables(spark, tables_dir, "film", "inventory", "rental"))


RENTAL_FILMS_PER_CATEGORY_SQL = """
SELECT category_name, count(DISTINCT film_id) AS film_count FROM film_category GROUP BY category_name
"""
RENTAL_TOP_ACTORS_SQL = """
SELECT a.actor_id, a.first_name, a.last_name, count(DISTINCT r.rental_id) AS rental_count
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film_actor fa ON fa.film_id = i.film_id JOIN actor a ON a.actor_id = fa.actor_id
GROUP BY a.actor_id, a.first_name, a.last_name ORDER BY rental_count DESC, a.actor_id LIMIT 10
"""
RENTAL_TOP_CATEGORY_SQL = """
SELECT fc.category_name, CAST(sum(r.amount) AS DECIMAL(15,2)) AS revenue
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN (SELECT DISTINCT film_id, category_name FROM film_category) fc ON fc.film_id = i.film_id
WHERE r.amount IS NOT NULL GROUP BY fc.category_name ORDER BY revenue DESC, fc.category_name LIMIT 1
"""
RENTAL_UNSTOCKED_FILMS_SQL = """
SELECT film_id, title FROM film f WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""
RENTAL_UNSTOCKED_TITLES_EXCEPT_SQL = """
SELECT title FROM film EXCEPT SELECT f.title FROM film f JOIN inventory i ON f.film_id = i.film_id
"""
RENTAL_TOP_ACTORS_IN_CATEGORY_SQL = """
SELECT a.actor_id, a.first_name, a.last_name, count(DISTINCT fa.film_id) AS film_count
FROM film_category fc JOIN film_actor fa ON fa.film_id = fc.film_id JOIN actor a ON a.actor_id = fa.actor_id
WHERE fc.category_name = 'Children'
GROUP BY a.actor_id, a.first_name, a.last_name ORDER BY film_count DESC, a.actor_id LIMIT 3
"""
RENTAL_ACTOR_FULL_NAMES_SQL = """
SELECT actor_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name FROM actor
"""
FILM_PEAK_LOANS_SQL = """
WITH loans AS (
  SELECT i.film_id, r.rental_date AS opened, r.return_date AS closed FROM rental r JOIN inventory i USING (inventory_id)
  WHERE r.return_date IS NULL OR r.return_date > r.rental_date),
open_loans AS (
  SELECT a.film_id, a.opened, count(*) AS n FROM (SELECT DISTINCT film_id, opened FROM loans) a
  JOIN loans b ON a.film_id = b.film_id AND b.opened <= a.opened AND (b.closed IS NULL OR b.closed > a.opened) GROUP BY ALL),
peaks AS (SELECT film_id, max(n) AS n FROM open_loans GROUP BY film_id),
firsts AS (SELECT o.film_id, o.n, min(opened) AS first_peak FROM open_loans o JOIN peaks USING (film_id, n) GROUP BY ALL)
SELECT f.film_id, f.title, (SELECT count(*) FROM inventory i WHERE i.film_id = f.film_id) AS copies,
  coalesce(p.n, 0) AS peak_loans, p.first_peak FROM film f LEFT JOIN firsts p ON f.film_id = p.film_id
"""


def apply_steps(df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """The table after all ``steps``, each of which turns a whole table into another."""
    for step in steps:
        df = df.transform(step)
    return df


def customer_retention(rentals: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """How many customers of each starting month rent again in later months, and what they pay.

    The caller's ``steps`` prepare the rentals and leave ``customer_id``, ``month`` (a first day) and ``amount``.  A
    customer starts in the earliest month; months in which nobody of a start month rented have no row.
    """
    monthly = apply_steps(rentals, steps).groupBy("customer_id", "month").agg(F.sum("amount").alias("amount"))
    starts = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = starts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    later = (F.months_between("month", "cohort_month")).cast("int").alias("months_later")
    return (
        monthly.join(starts, "customer_id").groupBy("cohort_month", later)
        .agg(F.count("*").alias("active_customers"), F.sum("amount").cast("decimal(15,2)").alias("revenue"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "months_later", "cohort_size", "active_customers",
                (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue")
    )


def paid(rentals: DataFrame) -> DataFrame:
    return rentals.where("amount IS NOT NULL")


def with_month(rentals: DataFrame) -> DataFrame:
    return rentals.withColumn("month", F.trunc("rental_date", "month"))


def rental_customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention by starting month of the customers with paid rentals."""
    return customer_retention(read_table(spark, tables_dir, "rental"), [paid, with_month])


RENTAL_CUSTOMER_RETENTION_SQL = """
WITH paid AS (SELECT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month, amount FROM rental WHERE amount IS NOT NULL),
started AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM paid),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM started GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_later, any_value(cohort_size) AS cohort_size,
  count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / any_value(cohort_size) AS retention, sum(amount) AS revenue
FROM started JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""
