"""Write jobs and approximate queries: laws, round trips and idempotence."""

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from oracle import duckdb_rows
from strata.plans import lake, loads, measurements, nutrients, retail
from strata.plans import retail_model as m
from strata.session import new_work_dir, read_table

T1 = dt.datetime(2022, 10, 1, 8, 0, 0)


def _rank_ok(sorted_values, estimate, target_rank, slack):
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == estimate]
    return bool(ranks) and any(abs(r - target_rank) <= slack for r in ranks)


def test_gold_merge_from_empty_and_rerun(spark, sf001):
    gold = lake.gold_profiles_merge(spark, sf001, now=T1)
    customers = m.clean_customers(read_table(spark, sf001, "customer_dumps"))
    assert gold.count() == customers.count()
    assert gold.filter((F.col("created_at") != F.lit(T1)) | (F.col("updated_at") != F.lit(T1))).count() == 0
    rerun = lake.gold_merge_rerun(spark, sf001, now=T1)
    t2 = T1 + dt.timedelta(hours=1)
    assert rerun.filter((F.col("created_at") != F.lit(T1)) | (F.col("updated_at") != F.lit(t2))).count() == 0
    values = [c for c in m.GOLD_COLUMNS if c not in ("created_at", "updated_at")]
    assert rerun.select(*values).exceptAll(gold.select(*values)).count() == 0
    assert gold.select(*values).exceptAll(rerun.select(*values)).count() == 0


def test_gold_check_rejects_repeated_keys(spark):
    # Made-up customers and e-mail addresses for the test.
    source = spark.createDataFrame(
        [(1, "a@x"), (1, "b@x")], "client_id int, email string"
    )
    with pytest.raises(ValueError, match="repeated_keys"):
        lake.check_source(source)


def test_day_replace_is_repeatable(spark, sf001):
    first = {r.purchase_date: r.rows for r in lake.sales_day_replace(spark, sf001).collect()}
    second = {r.purchase_date: r.rows for r in lake.sales_day_replace(spark, sf001).collect()}
    assert first == second and dt.date(2022, 9, 6) not in first


def test_price_quantiles_within_rank_error(spark, sf001):
    est = {r.p: r.q for r in retail.sales_price_quantiles(spark, sf001).collect()}
    prices = sorted(r[0] for r in retail._sales(spark, sf001).filter(F.col("price").isNotNull()).select("price").collect())
    n = len(prices)
    for p, q in est.items():
        assert _rank_ok(prices, q, math.ceil(p * n), 0.01 * n), p


def test_summary_quartiles_within_rank_error(spark, sf001):
    rows = {r.column: r for r in measurements.measurement_summary(spark, sf001).collect()}
    table = read_table(spark, sf001, "measurements")
    for c in measurements.MEASURES:
        values = sorted(r[0] for r in table.filter(F.col(c).isNotNull()).select(c).collect())
        n = len(values)
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            assert _rank_ok(values, getattr(rows[c], name), math.ceil(p * n), 0.01 * n)
        assert rows[c]["count"] == n and rows[c].min == values[0] and rows[c].max == values[-1]


def test_nutrient_median_is_an_observed_middle_value(spark, sf001):
    medians = nutrients.nutrient_median(spark, sf001).collect()
    facts = nutrients.nutrient_facts(spark, sf001).filter(F.col("nutrientValue").isNotNull())
    groups = {}
    for r in facts.select("nutrientName", "nutrientUnit", "nutrientValue").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for r in medians:
        values = sorted(groups.get((r.nutrientName, r.nutrientUnit), []))
        if not values:
            assert r.medianNutrientValue is None
            continue
        n = len(values)
        assert _rank_ok(values, r.medianNutrientValue, math.ceil(n / 2), n / 10000)


def test_nutrient_reports_job_counts_rows(spark, sf001):
    counts = {r.report: r.rows for r in nutrients.nutrient_reports_job(spark, sf001).collect()}
    expected = {
        "avg_nutrient_content": nutrients.nutrient_average,
        "median_nutrient_value": nutrients.nutrient_median,
        "unique_food_items_by_nutrient": nutrients.nutrient_unique_foods,
        "total_nutrient_value_per_category": nutrients.nutrient_category_totals,
        "food_items_per_year": nutrients.nutrient_items_per_year,
    }
    assert counts == {k: f(spark, sf001).count() for k, f in expected.items()}


def test_padded_loads_account_for_every_line(spark, sf001):
    report = loads.load_pad_files(spark, sf001).collect()
    _, lines = duckdb_rows(sf001, "SELECT file_name, count(*) FROM load_lines GROUP BY file_name")
    lines = dict(lines)
    assert {r.file_name for r in report} == {f for f in lines if f.split("_0")[0] in loads.PADDED_TABLES}
    for r in report:
        if r.status == "loaded":
            assert r.rows_loaded == lines[r.file_name] - 1


def test_sales_stream_restart_adds_nothing(spark, sf0001):
    from strata.plans.lake import read_sales_silver
    from strata.streaming.sales_stream import run_sales_silver_stream

    work = new_work_dir(spark, "stream_test")
    raw = read_table(spark, sf0001, "purchases_raw")
    raw.write.option("header", True).option("nullValue", "\\N").option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).partitionBy("file_date").csv(f"{work}/landing")
    run_sales_silver_stream(spark, f"{work}/landing", f"{work}/silver", f"{work}/checkpoint")
    first = read_sales_silver(spark, f"{work}/silver").count()
    run_sales_silver_stream(spark, f"{work}/landing", f"{work}/silver", f"{work}/checkpoint")
    assert read_sales_silver(spark, f"{work}/silver").count() == first == m.clean_sales(raw).count()


def test_loaded_rows_are_typed(spark, sf001):
    out = new_work_dir(spark, "listing_test")
    report = loads.load_with_budget(read_table(spark, sf001, "load_lines"), "sales_tab", "\t",
                                    loads.TICKET_SALE_FIELDS, 100, f"{out}/sales").collect()
    loaded = spark.read.parquet(f"{out}/sales")
    assert loaded.count() == sum(r.rows_loaded for r in report)
    types = dict(loaded.dtypes)
    assert types["salesid"] == "bigint" and types["pricepaid"] == "decimal(8,2)" and types["saletime"] == "timestamp_ntz"


def test_loads_from_text_files_equal_loads_from_lines(spark, sf0001, tmp_path):
    from strata.sources.text_files import read_lines

    table = read_table(spark, sf0001, "load_lines")
    files = {}
    for r in table.orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.line)
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    from_files = read_lines(spark, str(tmp_path))
    assert from_files.filter("is_header").count() == len(files)
    out = new_work_dir(spark, "text_files_test")
    a = loads.load_with_budget(from_files, "sales_tab", "\t", loads.TICKET_SALE_FIELDS, 100, f"{out}/a").collect()
    b = loads.load_with_budget(table, "sales_tab", "\t", loads.TICKET_SALE_FIELDS, 100, f"{out}/b").collect()
    assert sorted(tuple(r) for r in a) == sorted(tuple(r) for r in b)
    pa = sorted(tuple(r) for r in loads.load_padded(spark, from_files, f"{out}/pa").collect())
    pb = sorted(tuple(r) for r in loads.load_padded(spark, table, f"{out}/pb").collect())
    assert pa == pb


def test_header_flag_survives_split_files(spark, tmp_path):
    from strata.sources.text_files import read_lines

    lines = ["id|name"] + [f"{i}|name{i}" for i in range(20000)]
    (tmp_path / "big_pipe_000.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (tmp_path / "small_pipe_000.txt").write_text("a|b\n1|x\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_lines(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 2
        headers = {r.file_name: r.line for r in df.filter("is_header").collect()}
        assert headers == {"big_pipe_000.txt": "id|name", "small_pipe_000.txt": "a|b"}
        assert df.count() == len(lines) + 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_nutrient_facts_from_json_documents(spark, sf0001, tmp_path):
    docs = nutrients.read_documents(spark, f"{sf0001}/food_docs.parquet")
    lines_dir = new_work_dir(spark, "docs_json_test")
    docs.write.json(lines_dir)
    from_lines = nutrients.facts(nutrients.read_documents(spark, lines_dir, fmt="json", multi_line=False))
    from_parquet = nutrients.facts(docs)
    assert from_lines.exceptAll(from_parquet).count() == 0 and from_parquet.exceptAll(from_lines).count() == 0
    # A made-up multi-line document for the test.
    doc = {"foods": [{"fdcId": 1, "description": "x", "dataType": "t", "foodCategory": "c", "publishedDate": "2020-01-02",
                      "foodNutrients": [{"nutrientName": "N", "value": 20.0, "unitName": "G"}]}]}
    (tmp_path / "one.json").write_text(json.dumps(doc, indent=2), encoding="utf-8")
    rows = nutrients.facts(nutrients.read_documents(spark, str(tmp_path), fmt="json")).collect()
    assert len(rows) == 1 and rows[0].nutrientLevel == "Medium" and rows[0].publicationYear == 2020


def test_sales_stream_stopped_mid_way_then_restarted(spark, sf0001):
    import time

    from strata.plans.lake import read_sales_silver
    from strata.streaming.sales_stream import run_sales_silver_stream, start_sales_silver_stream

    work = new_work_dir(spark, "stream_stop_test")
    raw = read_table(spark, sf0001, "purchases_raw")
    raw.write.option("header", True).option("nullValue", "\\N").option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).partitionBy("file_date").csv(f"{work}/landing")
    query = start_sales_silver_stream(spark, f"{work}/landing", f"{work}/silver", f"{work}/checkpoint",
                                      max_files_per_trigger=2, processing_time="1 second")
    deadline = time.time() + 120
    while time.time() < deadline and len(query.recentProgress) < 2:
        time.sleep(0.5)
    query.stop()
    partial = read_sales_silver(spark, f"{work}/silver").count()
    run_sales_silver_stream(spark, f"{work}/landing", f"{work}/silver", f"{work}/checkpoint")
    final = read_sales_silver(spark, f"{work}/silver")
    expected = m.clean_sales(raw)
    assert 0 < partial < expected.count()
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0


def _brute_force_padded(rows):
    """Padded-load verdicts computed in plain Python from (file_name, line_no, line) rows."""
    import re
    from datetime import datetime

    def ok(name, value):
        n = name.lower()
        if n.endswith("id") or n in loads.PADDED_BIGINT_NAMES:
            return re.fullmatch(r"[+-]?[0-9]+", value) is not None and -2**63 <= int(value) < 2**63
        if n == "caldate":
            try:
                return re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value) and datetime.strptime(value, "%Y-%m-%d")
            except ValueError:
                return False
        if n == "starttime":
            try:
                return re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", value) and \
                    datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return False
        if n == "holiday":
            return value.strip().lower() in {"t", "true", "y", "yes", "1", "f", "false", "n", "no", "0"}
        return True

    files = {}
    for f, no, line in rows:
        if any(f.startswith(p) for p in loads.PADDED_TABLES):
            files.setdefault(f, {})[no] = line
    out = {}
    for f, lines in files.items():
        header = lines[1].split("|")
        body = [lines[k].split("|") for k in sorted(lines) if k > 1]
        failed = any(len(p) > len(header) or any(v != "" and not ok(h, v) for h, v in zip(header, p)) for p in body)
        padded = sum(1 for p in body if len(p) < len(header))
        out[f] = (0 if failed else len(body), padded, "failed" if failed else "loaded")
    return out


def test_padded_loads_match_brute_force(spark, sf001, odd):
    for tables in (sf001, odd):
        rows = [tuple(r) for r in read_table(spark, tables, "load_lines").select("file_name", "line_no", "line").collect()]
        got = {r.file_name: (r.rows_loaded, r.rows_padded, r.status) for r in loads.load_pad_files(spark, tables).collect()}
        assert got == _brute_force_padded(rows)


def test_topic_decoding_restarts_without_loss_or_repeats(spark, sf0001):
    from strata.streaming.topic import read_record_files, run_decoder

    work = new_work_dir(spark, "topic_test")
    lines = read_table(spark, sf0001, "load_lines")
    records = lines.select("file_name", F.encode("file_name", "UTF-8").alias("key"), F.encode("line", "UTF-8").alias("value"))
    # Two deliveries (files named before and after 'l') into one topic folder, decoded after each.
    early = F.col("file_name") < "l"
    records.filter(early).drop("file_name").repartition(3).write.mode("append").parquet(f"{work}/topic")
    run_decoder(read_record_files(spark, f"{work}/topic", max_files_per_trigger=1), f"{work}/out", f"{work}/cp")
    records.filter(~early).drop("file_name").repartition(3).write.mode("append").parquet(f"{work}/topic")
    run_decoder(read_record_files(spark, f"{work}/topic", max_files_per_trigger=1), f"{work}/out", f"{work}/cp")
    run_decoder(read_record_files(spark, f"{work}/topic"), f"{work}/out", f"{work}/cp")
    got = spark.read.parquet(f"{work}/out")
    want = lines.select(F.col("file_name").alias("key"), F.col("line").alias("value"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_run_logs_append_and_replace_their_own_run(spark):
    from strata.plans.training import append_run

    log = f"{new_work_dir(spark, 'log_test')}/metrics"
    # Made-up metric rows for the test.
    rows = spark.createDataFrame([("full_model", 0.9)], "model_type string, test_accuracy double")
    append_run(rows, log, "first")
    append_run(rows, log, "second")
    append_run(rows, log, "second")
    got = spark.read.parquet(log)
    assert got.count() == 2 and got.select("run_id").distinct().count() == 2


def test_lake_run_keeps_odd_text_and_answers_from_its_tables(spark, tmp_path, monkeypatch):
    from strata.plans import lake_run

    read, reads = type(spark.read).csv, []
    monkeypatch.setattr(type(spark.read), "csv", lambda *args, **options: reads.append(1) or read(*args, **options))

    # Made-up landing files: empty and missing values, quotes, a line break inside a record.
    (tmp_path / "in" / "sales" / "file_date=2022-09-01").mkdir(parents=True)
    (tmp_path / "in" / "customers" / "dump_date=2022-08-01").mkdir(parents=True)
    (tmp_path / "in" / "user_profiles").mkdir()
    (tmp_path / "in" / "sales" / "file_date=2022-09-01" / "a.csv").write_text(
        'CustomerId,PurchaseDate,Product,Price\n1,2022-9-1,TV,$10\n1,2022-9-2,"",5\n1,2022-9-2,"big ""tv""\nset",\\N\n1,2022-9-3,\\N,1\n')
    (tmp_path / "in" / "customers" / "dump_date=2022-08-01" / "a.csv").write_text(
        "Id,FirstName,LastName,Email,RegistrationDate,State\n1,A,B,a@example.org,2022-8-1,\\N\n")
    (tmp_path / "in" / "user_profiles" / "a.json").write_text('{"email": "A@example.org", "state": "Idaho", "birth_date": "1997-01-01"}\n')
    for _ in range(2):
        rows = {(r.layer, r.entity): r.rows for r in lake_run.run_lake(spark, f"{tmp_path}/in", f"{tmp_path}/lake").collect()}
        assert rows == {("raw", "sales"): 4, ("bronze", "sales"): 4, ("silver", "sales"): 3, ("raw", "customers"): 1,
                        ("bronze", "customers"): 1, ("silver", "customers"): 1, ("raw", "user_profiles"): 1,
                        ("silver", "user_profiles"): 1, ("gold", "user_profiles"): 1}
    assert len(reads) == 4  # sales and customers, once in each run
    products = {r.Product for r in spark.read.parquet(f"{tmp_path}/lake/bronze/sales").collect()}
    assert products == {"TV", "", 'big "tv"\nset', None}
    assert tuple(lake_run.top_tv_state(spark, f"{tmp_path}/lake").first())[:3] == ("Idaho", 2, 1)


def test_files_in_another_column_order_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("CustomerId,PurchaseDate,Product,Price\n1,2022-9-1,TV,1\n")
    (tmp_path / "b.csv").write_text("Product,CustomerId,PurchaseDate,Price\nTV,1,2022-9-1,1\n")
    with pytest.raises(Exception, match="header"):
        lake.land_bronze(spark, str(tmp_path), f"{new_work_dir(spark, 'order_test')}/bronze", m.SALES_RAW_COLUMNS)


def test_file_with_only_a_header_gets_a_row(spark):
    lines = [("listings_pipe_9.txt", 1, "listid|sellerid"), ("venue_pipe_9.txt", 1, "venueid|venuename")]  # made up
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    work = new_work_dir(spark, "header_test")
    budget = loads.load_with_budget(df, "listings_pipe", "|", loads.LISTING_FIELDS, 5, f"{work}/l").collect()
    assert [(r.file_name, r.bad_rows, r.rows_loaded, r.status) for r in budget] == [("listings_pipe_9.txt", 0, 0, "loaded")]
    assert [tuple(r) for r in loads.load_padded(spark, df, f"{work}/p").collect()] == [("venue_pipe_9.txt", 0, 0, "loaded")]


def test_ranks_and_estimates_on_sparse_tables(spark):
    empty = spark.createDataFrame([], "price double")
    assert [(r.p, r.q) for r in retail.value_quantiles(empty, "price", [0.5, 0.9]).collect()] == [(0.5, None), (0.9, None)]


def test_percentiles_between_equal_values_are_exact(spark):
    from strata.operators.quantiles import exact_percentiles

    for count in (7, 103, 104):
        df = spark.createDataFrame([(1.7,)] * count, "x double")
        assert exact_percentiles(df, ["x"], [0.2, 0.25, 0.6, 0.8])["x"] == [1.7] * 4


def test_many_labels_and_labels_that_differ_in_case(spark):
    from strata.plans import measurements as meas

    rows = [(i, 1.0 * i, 1.0, 1.0, 1.0, f"s{i:04d}") for i in range(1001)]  # made up
    ddl = "sample_id long, sepal_length double, sepal_width double, petal_length double, petal_width double, species string"
    mart = meas.build_mart(spark.createDataFrame(rows, ddl), flags=False)
    assert mart.agg(F.max("species_label_encoded")).first()[0] == 1000
    few = meas.build_mart(spark.createDataFrame([(*r[:5], s) for r, s in zip(rows, ("Rosa", "rosa", None))], ddl))
    assert [c for c in few.columns if c.startswith("is_")] == ["is_species__Rosa", "is_species__rosa_2"]
    assert few.count() == 3


def test_times_do_not_depend_on_the_session_time_zone(spark):
    from strata.operators.delimited import Field, convert

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("03/09/2008 02:30:00",), ("13/09/2008 02:30:00",)], "t string")
        got = [r[0] for r in df.select(convert(F.col("t"), Field("t", "timestamp", "MM/dd/yyyy HH:mm:ss"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2008, 3, 9, 2, 30), None]


def test_actors_missing_from_the_actor_table_take_no_place(spark):
    from strata.plans import rental

    # Made-up catalog: actor 1 has the most rentals but no name.
    make = spark.createDataFrame
    rentals, stock = make([(i, 1) for i in range(3)], "rental_id int, inventory_id int"), make([(1, 1)], "inventory_id int, film_id int")
    cast, actors = make([(1, 1), (2, 1)], "actor_id int, film_id int"), make([(2, "A", "B")], "actor_id int, first_name string, last_name string")
    assert [r.actor_id for r in rental.top_actors_by_rentals(rentals, stock, cast, actors, k=1).collect()] == [2]


def test_stamps_keep_the_time_zone_of_now(spark, sf0001):
    now = dt.datetime(2022, 10, 1, 8, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    stamp = lake.gold_profiles_merge(spark, sf0001, now=now).select(F.unix_timestamp(F.max("updated_at"))).first()[0]
    assert stamp == now.timestamp()


def test_text_that_ends_in_a_line_break_is_no_value(spark):
    from strata.functions import cleaning

    df = spark.createDataFrame([("12\n", "2022-09-01\n")], "n string, d string")
    assert tuple(df.select(cleaning.parse_int("n"), cleaning.parse_money("n"), cleaning.parse_date_loose("d"),
                           cleaning.parse_date_strict("d")).first()) == (None, None, None, None)
