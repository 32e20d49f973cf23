"""The whole retail lake in one run: landing folders to bronze, silver, gold and the flagship answer.

The landing folder holds ``sales`` and ``customers`` (headed CSV files in dated folders) and ``user_profiles``
(JSON Lines).  The lake folder gets ``bronze``, ``silver`` and ``gold`` datasets, each replaced by the run.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from strata.plans import lake, retail
from strata.plans import retail_model as m
from strata.plans.retail_sql import GOLD_CTE, SALES_SILVER_CTE
from strata.session import shared_root
from strata.sinks.files import replace_parquet


def run_lake(spark: SparkSession, landing: str, lake_root: str, now: datetime | None = None) -> DataFrame:
    """Build every dataset of the lake and report the rows of each as (layer, entity, rows).

    Gold starts empty and is checked for NULL and repeated keys before it is written; a customer that matches two
    different profiles fails the run.
    """
    shared_root(spark)
    landing, lake_root = landing.rstrip("/"), lake_root.rstrip("/")

    def path(layer: str, entity: str) -> str:
        return f"{lake_root}/{layer}/{entity}"

    rows = []
    for entity, columns, build in (("sales", m.SALES_RAW_COLUMNS, lake.build_sales_silver),
                                   ("customers", m.CUSTOMER_RAW_COLUMNS, lake.build_customers_silver)):
        rows += [("raw", entity, lake.write_bronze(spark, f"{landing}/{entity}", path("bronze", entity), columns)),
                 ("bronze", entity, spark.read.parquet(path("bronze", entity)).count()),
                 ("silver", entity, build(spark, path("bronze", entity), path("silver", entity)).count())]
    profiles = lake.build_profiles_silver(spark, f"{landing}/user_profiles", path("silver", "user_profiles"))
    rows += [("raw", "user_profiles", spark.read.text(f"{landing}/user_profiles").count()),
             ("silver", "user_profiles", profiles.count())]
    source = m.enrichment_source(spark.read.parquet(path("silver", "customers")), profiles).checkpoint()
    lake.check_source(source)
    gold = m.merge_gold(m.empty_gold(spark), source, now or datetime.now(timezone.utc))
    rows.append(("gold", "user_profiles", replace_parquet(gold, path("gold", "user_profiles"), "gold")))
    return spark.createDataFrame(rows, "layer string, entity string, rows bigint")


def top_tv_state(spark: SparkSession, lake_root: str) -> DataFrame:
    """The flagship answer from the written silver sales, read for its dates only, and the written gold."""
    root = lake_root.rstrip("/")
    return retail.tv_state_report(lake.read_sales_silver(spark, f"{root}/silver/sales"), spark.read.parquet(f"{root}/gold/user_profiles"))


RETAIL_LAKE_RUN_SQL = f"""
WITH {SALES_SILVER_CTE}, {GOLD_CTE}
SELECT 'raw' AS layer, 'sales' AS entity, count(*) AS rows FROM purchases_raw
UNION ALL SELECT 'bronze', 'sales', count(*) FROM purchases_raw
UNION ALL SELECT 'silver', 'sales', count(*) FROM sales_silver
UNION ALL SELECT 'raw', 'customers', count(*) FROM customer_dumps
UNION ALL SELECT 'bronze', 'customers', count(*) FROM customer_dumps
UNION ALL SELECT 'silver', 'customers', count(*) FROM customers_silver
UNION ALL SELECT 'raw', 'user_profiles', count(*) FROM user_profiles
UNION ALL SELECT 'silver', 'user_profiles', count(*) FROM profiles_silver
UNION ALL SELECT 'gold', 'user_profiles', count(*) FROM gold
"""
