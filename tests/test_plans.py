"""Physical plans: pruning and pushdown reach the scan, and no Python runs in the relational jobs."""

import contextlib
import io

from pyspark.sql import functions as F

from strata.plans import lake, nutrients, rental, retail, text_reports
from strata.session import read_table


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_prefix_filter_and_columns_reach_the_scan(spark, sf0001):
    lines = read_table(spark, sf0001, "load_lines")
    plan = plan_of(lines.filter(F.col("file_name").startswith("listings_pipe")).select("line"))
    assert "StringStartsWith(file_name,listings_pipe)" in plan
    plan = plan_of(rental.rental_unstocked_films(spark, sf0001))
    assert "ReadSchema: struct<film_id:bigint>" in plan


def test_relational_jobs_run_without_python(spark, sf0001):
    frames = [
        retail.top_tv_state(spark, sf0001),
        retail.sales_state_product_rollup(spark, sf0001),
        retail.customer_dump_changes(spark, sf0001),
        nutrients.nutrient_facts(spark, sf0001),
        rental.rental_top_actors(spark, sf0001),
        text_reports.film_description_word_counts(spark, sf0001),
    ]
    for df in frames:
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_nutrient_ranges_use_no_window(spark, sf0001):
    plan = plan_of(nutrients.nutrient_facts(spark, sf0001))
    assert "Window" not in plan


def test_checked_broadcast(spark):
    from strata.operators.joins import broadcast_if_small

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan_of(big.join(broadcast_if_small(small, 1000), "k"))
        assert "BroadcastHashJoin" not in plan_of(big.join(broadcast_if_small(small, 50), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_per_group_ranks_are_limited_before_the_shuffle(spark, sf0001):
    from strata.plans import measurements

    petals = measurements.ranked_distinct_values(read_table(spark, sf0001, "measurements"), "species", "petal_length", 3)
    for df in (petals, retail.top_products_per_state(spark, sf0001)):
        plan = plan_of(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan
