"""Retail analytics over the cleaned lake: the flagship state report and its companions.

Every query reads the raw tables, applies the shared cleaning rules of
``strata.plans.retail_model`` and answers one business question.  Sales are
pre-aggregated per customer before they meet the customer dimension, so a customer that
holds a large share of all sales is collapsed by map-side partial aggregation and never
skews the join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.cleaning import parse_date_loose
from strata.operators.joins import broadcast_if_small
from strata.operators.keyed import duplicate_rows, expand_copies
from strata.plans import retail_model as m
from strata.plans.retail_sql import GOLD_CTE, SALES_SILVER_CTE
from strata.session import read_table


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.clean_sales(read_table(spark, tables_dir, "purchases_raw"))


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.current_gold_attributes(
        read_table(spark, tables_dir, "customer_dumps"), read_table(spark, tables_dir, "user_profiles")
    )


# --------------------------------------------------------------------------- flagship


def tv_state_report(
    sales: DataFrame,
    gold: DataFrame,
    start: date = date(2022, 9, 1),
    end: date = date(2022, 9, 10),
    product_fragment: str = "tv",
    min_age: int = 20,
    max_age: int = 30,
    k: int = 1,
) -> DataFrame:
    """States ranked by purchases of a product kind by customers of an age band in a date range.

    Age is calendar years crossed between birth and purchase.  Sales are filtered (the date
    range prunes partitions of a partitioned silver table), then collapsed per customer
    and purchase year before the join with the customer dimension.
    """
    per_client = (
        sales.filter(F.col("purchase_date").between(F.lit(start), F.lit(end)))
        .filter(F.lower("product_name").contains(product_fragment.lower()))
        .groupBy("client_id", F.year("purchase_date").alias("purchase_year"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue"))
    )
    customers = gold.filter(F.col("state").isNotNull() & F.col("birth_date").isNotNull()).select(
        "client_id", "state", F.year("birth_date").alias("birth_year")
    )
    joined = per_client.join(customers, "client_id").filter(
        (F.col("purchase_year") - F.col("birth_year")).between(min_age, max_age)
    )
    per_state = joined.groupBy("state").agg(
        F.sum("n").alias("tv_purchases"),
        F.countDistinct("client_id").alias("unique_customers"),
        F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
    )
    return per_state.orderBy(F.desc("tv_purchases"), F.asc("state")).limit(k)


def top_tv_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state with the most TV purchases by customers aged 20-30 during 1-10 September 2022."""
    return tv_state_report(_sales(spark, tables_dir), _gold(spark, tables_dir))


TOP_TV_STATE_SQL = f"""
WITH {SALES_SILVER_CTE}, {GOLD_CTE}
SELECT g.state, count(*) AS tv_purchases, count(DISTINCT s.client_id) AS unique_customers,
       CAST(sum(s.price) AS DECIMAL(20,2)) AS total_revenue
FROM sales_silver s JOIN gold g ON s.client_id = g.client_id
WHERE s.purchase_date BETWEEN DATE '2022-09-01' AND DATE '2022-09-10'
  AND lower(s.product_name) LIKE '%tv%'
  AND g.state IS NOT NULL AND g.birth_date IS NOT NULL
  AND year(s.purchase_date) - year(g.birth_date) BETWEEN 20 AND 30
GROUP BY g.state ORDER BY tv_purchases DESC, g.state LIMIT 1
"""


# --------------------------------------------------------------------------- sales by state


def _sales_per_client_product(sales: DataFrame) -> DataFrame:
    return sales.groupBy("client_id", "product_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue")
    )


def state_product_rollup(sales: DataFrame, gold: DataFrame) -> DataFrame:
    """Purchases and revenue per (state, product), per state, and in total; ``level`` 0, 1, 2."""
    joined = _sales_per_client_product(sales).join(gold.select("client_id", "state"), "client_id")
    pairs = joined.groupBy("state", "product_name").agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
    return (
        pairs.rollup("state", "product_name")
        .agg(
            (F.grouping("state") + F.grouping("product_name")).cast("int").alias("level"),
            F.sum("n").alias("purchases"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        )
        .select("state", "product_name", "level", "purchases", "revenue")
    )


def sales_state_product_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by customer state and product with state subtotals and a grand total."""
    return state_product_rollup(_sales(spark, tables_dir), _gold(spark, tables_dir))


SALES_STATE_PRODUCT_ROLLUP_SQL = f"""
WITH {SALES_SILVER_CTE}, {GOLD_CTE}
SELECT g.state, s.product_name, CAST(grouping(g.state) + grouping(s.product_name) AS INTEGER) AS level,
       count(*) AS purchases, CAST(sum(s.price) AS DECIMAL(20,2)) AS revenue
FROM sales_silver s JOIN gold g ON s.client_id = g.client_id
GROUP BY ROLLUP (g.state, s.product_name)
"""


def most_bought_per_state(sales: DataFrame, gold: DataFrame) -> DataFrame:
    """Per known state, every product bought as often as the state's most bought one."""
    joined = _sales_per_client_product(sales).join(
        gold.filter(F.col("state").isNotNull()).select("client_id", "state"), "client_id"
    )
    counts = joined.groupBy("state", "product_name").agg(F.sum("n").alias("purchases"))
    # One row per (state, product) remains, and the rank filter lets Spark keep only each
    # state's best products in every map task before the shuffle.
    by_state = Window.partitionBy("state").orderBy(F.desc("purchases"))
    return counts.withColumn("_rank", F.rank().over(by_state)).filter(F.col("_rank") == 1).select(
        "state", "product_name", "purchases"
    )


def top_products_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most often bought product (all ties) of each customer state."""
    return most_bought_per_state(_sales(spark, tables_dir), _gold(spark, tables_dir))


TOP_PRODUCTS_PER_STATE_SQL = f"""
WITH {SALES_SILVER_CTE}, {GOLD_CTE},
counts AS (
  SELECT g.state, s.product_name, count(*) AS purchases
  FROM sales_silver s JOIN gold g ON s.client_id = g.client_id
  WHERE g.state IS NOT NULL GROUP BY g.state, s.product_name)
SELECT state, product_name, purchases FROM counts c
WHERE purchases = (SELECT max(purchases) FROM counts d WHERE d.state = c.state)
"""


# --------------------------------------------------------------------------- sales by customer


def top_spenders(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest total spend; all-NULL spend ranks last."""
    per_client = sales.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price").cast("decimal(20,2)").alias("spend")
    )
    return per_client.orderBy(F.desc_nulls_last("spend"), F.asc("client_id")).limit(k)


def top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the largest silver spend."""
    return top_spenders(_sales(spark, tables_dir))


TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH {SALES_SILVER_CTE}
SELECT client_id, count(*) AS purchases, CAST(sum(price) AS DECIMAL(20,2)) AS spend
FROM sales_silver GROUP BY client_id ORDER BY spend DESC NULLS LAST, client_id LIMIT 10
"""


# --------------------------------------------------------------------------- price quantiles

PRICE_PROBABILITIES = [0.25, 0.5, 0.75, 0.9, 0.99]


def value_quantiles(df: DataFrame, column: str, probabilities: list[float], accuracy: int = 10000) -> DataFrame:
    """Observed values at the given probabilities, one row per probability.

    ``percentile_approx`` merges per-partition sketches, so memory stays bounded at any
    scale; ``1/accuracy`` is its relative rank error.  Without values the estimates are NULL.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    est = df.agg(F.percentile_approx(column, probs, accuracy).alias("q"))
    pairs = [F.struct(F.lit(float(p)).alias("p"), F.get("q", F.lit(i)).alias("q")) for i, p in enumerate(probabilities)]
    return est.select(F.inline(F.array(*pairs)))


def sales_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and high percentiles of silver sale prices, to 1/10000 rank error."""
    q = value_quantiles(_sales(spark, tables_dir), "price", PRICE_PROBABILITIES)
    return q.select(F.col("p").cast("double").alias("p"), F.col("q").cast("decimal(10,2)").alias("q"))


# --------------------------------------------------------------------------- raw landing audits


def sales_file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sale rows per landing folder."""
    raw = read_table(spark, tables_dir, "purchases_raw")
    return raw.groupBy("file_date").agg(F.count(F.lit(1)).alias("rows"))


SALES_FILE_ROW_COUNTS_SQL = "SELECT file_date, count(*) AS rows FROM purchases_raw GROUP BY file_date"


def sales_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sale rows that occur more than once, with their number of copies."""
    raw = read_table(spark, tables_dir, "purchases_raw")
    return duplicate_rows(raw, ["file_date", *m.SALES_RAW_COLUMNS])


SALES_DUPLICATE_LINES_SQL = """
SELECT file_date, CustomerId, PurchaseDate, Product, Price, count(*) AS copies
FROM purchases_raw GROUP BY ALL HAVING count(*) >= 2
"""


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per parsed purchase day: all rows, rows landed in a later folder, and the largest delay."""
    parsed = raw.select(
        parse_date_loose("PurchaseDate").alias("purchase_date"),
        F.try_to_date("file_date", "yyyy-MM-dd").alias("file_day"),
    ).filter(F.col("purchase_date").isNotNull())
    late = F.col("file_day") > F.col("purchase_date")
    return parsed.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.coalesce(F.max(F.when(late, F.datediff("file_day", "purchase_date"))), F.lit(0)).cast("int").alias("max_delay_days"),
    )


def late_arrivals_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per purchase day, how many sale rows landed in a later day's folder."""
    return late_arrivals(read_table(spark, tables_dir, "purchases_raw"))


LATE_ARRIVALS_PER_DAY_SQL = f"""
WITH {SALES_SILVER_CTE}
SELECT purchase_date, count(*) AS rows,
  count(*) FILTER (WHERE CAST(file_date AS DATE) > purchase_date) AS late_rows,
  CAST(coalesce(max(CASE WHEN CAST(file_date AS DATE) > purchase_date
                         THEN CAST(file_date AS DATE) - purchase_date END), 0) AS INTEGER) AS max_delay_days
FROM sales_parsed WHERE purchase_date IS NOT NULL GROUP BY purchase_date
"""


def sales_rejects_of(raw: DataFrame) -> DataFrame:
    """Raw sale rows the silver rules drop, each with the first rule it fails."""
    parsed = m.parse_sales(raw).withColumn("reason", m.sales_reject_reason())
    raw_cols = [F.col(f"raw.{c}").alias(c) for c in ["file_date", *m.SALES_RAW_COLUMNS]]
    return parsed.filter(F.col("reason").isNotNull()).select(*raw_cols, "reason")


def sales_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sale rows dropped by the silver cleaning, with the reason."""
    return sales_rejects_of(read_table(spark, tables_dir, "purchases_raw"))


SALES_REJECTS_SQL = f"""
WITH {SALES_SILVER_CTE}
SELECT file_date, CustomerId, PurchaseDate, Product, Price,
  CASE WHEN client_id IS NULL THEN 'client_id' WHEN purchase_date IS NULL THEN 'purchase_date'
       ELSE 'product_name' END AS reason
FROM sales_parsed WHERE client_id IS NULL OR purchase_date IS NULL OR product_name IS NULL
"""


# --------------------------------------------------------------------------- customer dumps


def dump_changes(dumps: DataFrame, date_col: str, columns: list[str]) -> DataFrame:
    """Rows each dump holds beyond the dump before it, as a multiset difference.

    Each dump's row counts enter once positively for their own dump and once negatively
    for the next dump; a single aggregation then yields ``max(k - j, 0)`` copies per row,
    so the difference costs one shuffle and no join of the large sides.  The ordered list
    of dump dates has one row per dump, so its unpartitioned window stays tiny.
    """
    counts = dumps.groupBy(date_col, *columns).agg(F.count(F.lit(1)).alias("_k"))
    order = Window.orderBy(date_col)
    neighbours = dumps.select(date_col).distinct().select(
        F.col(date_col).alias("_d"),
        F.lag(date_col).over(order).alias("_prev"),
        F.lead(date_col).over(order).alias("_next"),
    )
    # One row per dump: broadcast after a row-count check, so a dump holding most rows is
    # never shuffled into one join partition.
    neighbours = broadcast_if_small(neighbours)
    placed = counts.join(neighbours, counts[date_col] == neighbours["_d"])
    own = placed.filter(F.col("_prev").isNotNull()).select(date_col, *columns, "_k")
    carried = placed.filter(F.col("_next").isNotNull()).select(
        F.col("_next").alias(date_col), *columns, (-F.col("_k")).alias("_k")
    )
    diff = own.unionByName(carried).groupBy(date_col, *columns).agg(F.sum("_k").alias("_n"))
    return expand_copies(diff.filter(F.col("_n") > 0), "_n").select(date_col, *columns)


def customer_dump_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each customer dump after the first, the raw rows beyond the previous dump's."""
    return dump_changes(read_table(spark, tables_dir, "customer_dumps"), "dump_date", m.CUSTOMER_RAW_COLUMNS)


CUSTOMER_DUMP_CHANGES_SQL = """
WITH d AS (SELECT dump_date, lag(dump_date) OVER (ORDER BY dump_date) AS prev FROM (SELECT DISTINCT dump_date FROM customer_dumps)),
later AS (
  SELECT c.dump_date, Id, FirstName, LastName, Email, RegistrationDate, State FROM customer_dumps c
  JOIN d ON c.dump_date = d.dump_date WHERE d.prev IS NOT NULL
  EXCEPT ALL
  SELECT d.dump_date, Id, FirstName, LastName, Email, RegistrationDate, State FROM customer_dumps c
  JOIN d ON c.dump_date = d.prev)
SELECT * FROM later
"""


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.clean_customers(read_table(spark, tables_dir, "customer_dumps"))


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.clean_profiles(read_table(spark, tables_dir, "user_profiles"))


def customers_without_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers that no profile matches by lower-cased e-mail."""
    customers = _customers(spark, tables_dir)
    # Deduplicated first, so an e-mail shared by many profiles is one row on the anti-join side.
    profile_keys = (
        _profiles(spark, tables_dir).filter(F.col("email").isNotNull()).select(F.lower("email").alias("_k")).distinct()
    )
    return (
        customers.join(profile_keys, F.lower(customers["email"]) == profile_keys["_k"], "left_anti")
        .select("client_id", "email")
    )


def customer_profile_common_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lower-cased e-mails found among both current customers and profiles."""
    c = _customers(spark, tables_dir).select(F.lower("email").alias("email")).filter(F.col("email").isNotNull())
    p = _profiles(spark, tables_dir).select(F.lower("email").alias("email")).filter(F.col("email").isNotNull())
    return c.intersect(p)


CUSTOMERS_WITHOUT_PROFILE_SQL = f"""
WITH {GOLD_CTE}
SELECT client_id, email FROM customers_silver c
WHERE NOT EXISTS (SELECT 1 FROM profiles_silver p WHERE p.email IS NOT NULL AND lower(p.email) = lower(c.email))
"""

CUSTOMER_PROFILE_COMMON_EMAILS_SQL = f"""
WITH {GOLD_CTE}
SELECT lower(email) AS email FROM customers_silver WHERE email IS NOT NULL
INTERSECT
SELECT lower(email) AS email FROM profiles_silver WHERE email IS NOT NULL
"""


# --------------------------------------------------------------------------- revenue by cleaned product name

PRODUCT_STEPS = ["lower(product_name)", "split_part(product_name, ' - ', 1)"]
PRODUCT_NAMES = {"smart tv 55in": "tv", "oled tv": "tv", "": "unknown"}


def revenue_share(sales: DataFrame, steps: Sequence[str], names: Mapping[str, str]) -> DataFrame:
    """Purchases, revenue and percentage of all revenue per product, after the caller's cleaning.

    ``steps`` are SQL expressions over ``product_name``, each applied to the result of the one before; ``names``
    then maps whole values, and others stay.
    """
    cleaned = sales
    for step in steps:
        cleaned = cleaned.withColumn("product_name", F.expr(step))
    if names:
        cleaned = cleaned.replace(dict(names), subset=["product_name"])
    products = cleaned.groupBy(F.col("product_name").alias("product")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price").cast("decimal(20,2)").alias("revenue"))
    return sales.sparkSession.sql(
        """SELECT product, purchases, revenue,
             CAST(round(100 * revenue / nullif((SELECT sum(revenue) FROM {products}), 0), 2) AS DECIMAL(20,2)) AS revenue_share
           FROM {products}""", products=products)


def product_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of revenue per product, with package and size variants under one name."""
    return revenue_share(_sales(spark, tables_dir), PRODUCT_STEPS, PRODUCT_NAMES)


PRODUCT_REVENUE_SHARE_SQL = f"""
WITH {SALES_SILVER_CTE},
cut AS (SELECT split_part(lower(product_name), ' - ', 1) AS name, price FROM sales_silver),
named AS (SELECT CASE WHEN name IN ('smart tv 55in', 'oled tv') THEN 'tv' WHEN name = '' THEN 'unknown' ELSE name END AS product, price FROM cut),
sums AS (SELECT product, count(*) AS purchases, CAST(sum(price) AS DECIMAL(20,2)) AS revenue FROM named GROUP BY product)
SELECT *, CAST(round(100 * revenue::DOUBLE / nullif((SELECT sum(revenue) FROM sums), 0)::DOUBLE, 2) AS DECIMAL(20,2)) AS revenue_share FROM sums
"""


# --------------------------------------------------------------------------- products bought together


def bought_together(sales: DataFrame, baskets_per_pair: int = 1000) -> DataFrame:
    """Pairs of products that share at least one in ``baskets_per_pair`` baskets, with support and lift.

    A basket holds the distinct lower-cased products of a customer on a day.  Products too rare to be in such a pair
    leave the baskets first, which bounds a basket by the number of frequent products; equal baskets are then counted
    once with their number, so a few popular combinations do not multiply the pairs.
    """
    items = (
        sales.filter(F.col("product_name") != "")
        .select("client_id", "purchase_date", F.lower("product_name").alias("product")).distinct().checkpoint()
    )
    total = items.select("client_id", "purchase_date").distinct().count()
    common = items.groupBy("product").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") * baskets_per_pair >= total)
    common = broadcast_if_small(common)
    baskets = (
        items.join(common.select("product"), "product")
        .groupBy("client_id", "purchase_date").agg(F.sort_array(F.collect_list("product")).alias("products"))
        .filter(F.size("products") > 1)
        .groupBy("products").agg(F.count(F.lit(1)).alias("n"))
    )
    firsts = baskets.select("n", "products", F.posexplode("products").alias("place", "product_a"))
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = (
        firsts.select("n", "product_a", F.explode(later).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.sum("n").alias("baskets"))
        .filter(F.col("baskets") * baskets_per_pair >= total)
    )
    a, b = (common.select(F.col("product").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    share = F.col("baskets").cast("double")
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "baskets", (share / total).alias("support"),
        (share * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that customers often buy on the same day, and how much more often than by chance."""
    return bought_together(_sales(spark, tables_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {SALES_SILVER_CTE},
items AS (SELECT DISTINCT client_id, purchase_date, lower(product_name) AS product FROM sales_silver WHERE product_name <> ''),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT client_id, purchase_date FROM items)),
counts AS (SELECT product, count(*) AS n FROM items GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets
  FROM items a JOIN items b USING (client_id, purchase_date) WHERE a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, baskets, baskets::DOUBLE / total.n AS support,
  baskets::DOUBLE * total.n / (ca.n::DOUBLE * cb.n) AS lift
FROM pairs CROSS JOIN total JOIN counts ca ON ca.product = product_a JOIN counts cb ON cb.product = product_b
WHERE baskets * 1000 >= total.n
"""
