"""Edge rows of the cleaning rules, on small rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions.cleaning import (
    blank_to_null,
    concat_with_space,
    parse_date_loose,
    parse_date_strict,
    parse_int,
    parse_money,
    split_full_name,
    years_crossed,
)
from strata.plans import retail_model as m


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_money(spark):
    got = one_col(spark, ["$12", "12$", "1.005", "1,200", "5USD", "123456789", " $7.5 ", None, "free"], parse_money)
    assert got == [Decimal("12.00"), Decimal("12.00"), Decimal("1.01"), None, None, None, Decimal("7.50"), None, None]


def test_lenient_int(spark):
    got = one_col(spark, [" 7 ", "12.7", "123.0", "x", "n/a", None, "99999999999", "-3", "\t5"], parse_int)
    assert got == [7, 12, 123, None, None, None, None, -3, None]


def test_dates(spark):
    loose = one_col(spark, ["2022-9-1", "2022-09-01", "2022/09/01", "2022-Aug-30", "2022-2-30", " 2022-9-3 ", None], parse_date_loose)
    assert loose == [dt.date(2022, 9, 1), dt.date(2022, 9, 1), None, None, None, dt.date(2022, 9, 3), None]
    strict = one_col(spark, ["2022-9-1", "2001-03-04", "2001-3-4", "2001-02-30"], parse_date_strict)
    assert strict == [None, dt.date(2001, 3, 4), None, None]


def test_blank_to_null_keeps_tabs(spark):
    assert one_col(spark, ["  ", " Ann ", "\t", ""], blank_to_null) == [None, "Ann", "\t", None]


def test_split_full_name(spark):
    df = spark.createDataFrame([("Ann Marie Lee",), ("Ann",), ("Ann Lee ",), (None,)], "n string")
    first, last = split_full_name("n")
    got = [tuple(r) for r in df.select(first, last).collect()]
    assert got == [("Ann Marie", "Lee"), ("Ann", None), ("Ann Lee", ""), (None, None)]


def test_concat_with_space(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(concat_with_space("a", "b")).collect()] == ["A B", "A ", " "]


def test_age_counts_calendar_years(spark):
    df = spark.createDataFrame([(dt.date(2002, 12, 31), dt.date(2022, 9, 1))], "b date, p date")
    assert df.select(years_crossed("b", "p")).first()[0] == 20


def test_sales_rules_drop_and_keep(spark):
    # Made-up raw sale rows for the test.
    rows = [
        (" 7 ", "2022-9-1", " TV ", "$10"),
        ("x", "2022-9-1", "TV", "$10"),
        ("8", "2022/09/01", "TV", "$10"),
        ("9", "2022-9-2", None, "$10"),
        ("10", "2022-9-2", "   ", "free"),
    ]
    raw = spark.createDataFrame(rows, "CustomerId string, PurchaseDate string, Product string, Price string")
    got = [tuple(r) for r in m.clean_sales(raw).orderBy("client_id").collect()]
    assert got == [(7, dt.date(2022, 9, 1), "TV", Decimal("10.00")), (10, dt.date(2022, 9, 2), "", None)]


def test_customers_latest_registration_nulls_last(spark):
    # Made-up customer dump rows for the test.
    rows = [
        ("1", "A", "B", "a@x", "2022-8-1", "S1"),
        ("1", "A", "B", "a@x", "2022-8-3", "S2"),
        ("1", "A", "B", "a@x", None, "S3"),
        ("2", " ", "B", "b@x", "2022-8-32", " "),
        ("3", "C", "D", None, "2022-8-1", "S"),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in m.CUSTOMER_RAW_COLUMNS))
    got = {r.client_id: r for r in m.clean_customers(raw).collect()}
    assert set(got) == {1, 2}
    assert got[1].state == "S2" and got[1].registration_date == dt.date(2022, 8, 3)
    assert got[2].first_name is None and got[2].state is None and got[2].registration_date is None


def test_bronze_binds_headers_case_insensitively(spark):
    raw = spark.createDataFrame([(" 7 ", "2022-9-1", "TV", "$1")], "customerid string, PURCHASEDATE string, product string, Price string")
    out = m.bronze(raw, m.SALES_RAW_COLUMNS)
    assert out.columns == m.SALES_RAW_COLUMNS and out.first()["CustomerId"] == " 7 "
