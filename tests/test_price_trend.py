"""Price quantiles from stored daily summaries, against all prices."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime, timezone
from decimal import Decimal
from math import ceil

import pytest

from oracle import duckdb_rows
from strata.plans import price_trend

NOW = datetime(2024, 1, 1, tzinfo=timezone.utc)
SALES = "purchase_date date, price decimal(10,2)"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quartiles_keep_the_rank_error(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    found = {(r.purchase_date, r.p): r for r in price_trend.sales_price_trend(spark, tables).collect()}
    exact = duckdb_rows(tables, price_trend.EXACT_PRICE_TREND_SQL)[1]
    assert len(found) == len(exact) > 0
    for day, p, n, prices in exact:
        row = found[day, p]
        assert row.prices == n
        if not n:
            assert row.q is None
            continue
        first, last, wanted = bisect_left(prices, row.q) + 1, bisect_right(prices, row.q), ceil(p * n)
        assert first <= last  # one of the prices
        assert first - 0.01 * n <= wanted <= last + 0.01 * n


def test_late_sales_change_their_own_day_only(spark, tmp_path):
    root = str(tmp_path / "summaries")

    def add(*rows):
        return price_trend.add_sales(spark, root, spark.createDataFrame([(date(2024, 1, d), p and Decimal(p)) for d, p in rows], SALES), NOW)

    def trend():
        rows = price_trend.rolling_quantiles(price_trend.read_summaries(spark, root), [0.5]).collect()
        return {r.purchase_date.day: (r.prices, r.q and str(r.q)) for r in rows}

    add((1, "1.10"), (1, "99999999.99"), (1, "3.00"), (5, "-2.50"), (20, None))
    assert trend() == {1: (3, "3.00"), 5: (4, "1.10"), 20: (0, None)}
    done = add((1, "1.05"), (1, "1.06"))
    assert (done.written, done.kept) == (1, 2)
    assert trend() == {1: (5, "1.10"), 5: (6, "1.06"), 20: (0, None)}
    assert add().written == 0
    part = price_trend.read_summaries(spark, root, date(2024, 1, 2), date(2024, 1, 9))
    assert [tuple(r) for r in price_trend.price_quantiles(part, [0.25]).collect()] == [(0.25, 1, Decimal("-2.50"))]
