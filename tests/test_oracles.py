"""Every library query equals its DuckDB statement over the same tables, at sf0.01 and on odd rows."""

import importlib

import pytest

from oracle import assert_matches

CASES = [
    ("strata.plans.retail", [
        "top_tv_state", "sales_state_product_rollup", "top_products_per_state", "top_customers_by_spend",
        "sales_file_row_counts", "sales_duplicate_lines", "late_arrivals_per_day", "sales_rejects",
        "product_revenue_share", "products_bought_together", "customer_dump_changes", "customers_without_profile", "customer_profile_common_emails",
    ]),
    ("strata.plans.nutrients", [
        "nutrient_facts", "nutrient_average", "nutrient_median", "nutrient_unique_foods",
        "nutrient_category_totals", "nutrient_items_per_year",
        "food_catalog_export",
    ]),
    ("strata.plans.rental", [
        "rental_films_per_category", "rental_top_actors", "rental_top_category", "rental_unstocked_films",
        "rental_unstocked_titles_except", "rental_top_actors_in_category", "rental_actor_full_names",
        "film_peak_loans", "rental_customer_retention",
    ]),
    ("strata.plans.recommendations", ["film_recommendations"]),
    ("strata.plans.text_reports", [
        "film_description_word_counts", "film_description_top_words", "film_description_vocabulary",
        "product_token_counts", "load_line_totals", "load_lines_grep",
    ]),
    ("strata.plans.measurements", [
        "measurement_describe", "measurement_corr_cov", "measurement_sample_fraction",
        "measurement_sample_stratified", "measurement_split_weighted", "measurement_train_test_split",
        "feature_mart", "measurement_species_profile", "measurement_top_petal_lengths",
    ]),
    ("strata.plans.loads", ["load_listings_max_errors", "load_ticket_sales"]),
    ("strata.plans.lake", ["gold_constraint_check", "sales_day_replace", "lake_catalog_partitions", "profiles_schema_merge",
                           "sales_silver_incremental"]),
    ("strata.plans.history", ["gold_history"]),
    ("strata.plans.gold_updates", ["gold_match_conflicts"]),
    ("strata.plans.crawl", ["landing_schema_crawl"]),
]
PARAMS = [(mod, name) for mod, names in CASES for name in names]
# Queries built on the gold table: the odd tables hold e-mails shared by different profiles,
# which the gold enrichment must refuse.
NEEDS_GOLD = {"top_tv_state", "sales_state_product_rollup", "top_products_per_state", "gold_constraint_check",
              "gold_history"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", PARAMS)
def test_query_matches_duckdb(spark, data_root, scale, module, name):
    tables = f"{data_root}/{scale}"
    mod = importlib.import_module(module)
    sql = getattr(mod, name.upper() + "_SQL")
    if scale == "odd" and name in NEEDS_GOLD:
        with pytest.raises(Exception, match="several profiles"):
            getattr(mod, name)(spark, tables).collect()
        return
    assert_matches(getattr(mod, name)(spark, tables), tables, sql)
