"""The food catalogue keeps awkward text; live totals do not depend on how files arrive."""

from decimal import Decimal

from strata.plans.nutrients import DOCUMENT_SCHEMA, export_catalog, latest_foods
from strata.streaming.sales_stream import read_daily_revenue, run_daily_revenue_stream


def test_catalog_keeps_every_text(spark, tmp_path):
    texts = ["", None, " ", "a\\", "\\", '"', '\\"', "a,b", "x\ny", "x\r\ny", " out ", "é日😀", "\\N", "null", '""']  # made up
    foods = [(i, t, t, t, "2020-02-30", None) for i, t in enumerate(texts)]
    catalog = export_catalog(latest_foods(spark.createDataFrame([(1, foods)], DOCUMENT_SCHEMA)), f"{tmp_path}/foods")
    got = {r.fdcId: (r.description, r.foodCategory, r.published_date, r.nutrients) for r in catalog.collect()}
    assert got == {i: (t, t, None, 0) for i, t in enumerate(texts)}


def test_latest_version_and_ties(spark):
    docs = [
        (1, [(7, "old", "d", "c", "2020-01-01", []), (7, "first", "d", "c", "2021-01-01", [("n", 1.0, "g")])]),
        (2, [(7, "undated", "d", "c", "2022/01/01", None), (7, "a", "d", "c", "2021-01-01", []), (7, "b", "d", "c", "2021-01-01", [])]),
        (3, [(None, "no id", "d", "c", "2023-01-01", [])]),
        (4, []),
    ]
    row, = latest_foods(spark.createDataFrame(docs, DOCUMENT_SCHEMA)).collect()
    assert (row.fdcId, row.description, row.nutrients, row.versions) == (7, "b", 0, 5)


def test_live_totals_survive_restarts_and_late_rows(spark, tmp_path):
    header = "CustomerId,PurchaseDate,Product,Price\n"
    landing = tmp_path / "landing"
    landing.mkdir()

    def totals():
        run_daily_revenue_stream(spark, str(landing), f"{tmp_path}/totals", f"{tmp_path}/checkpoint", max_files_per_trigger=1)
        return {str(r.purchase_date): (r.purchases, r.revenue) for r in read_daily_revenue(spark, f"{tmp_path}/totals").collect()}

    (landing / "a.csv").write_text(header + "1,2022-09-01,tv,$10.00\n2,2022-09-02,tv,free\nx,2022-09-02,tv,5\n")
    assert totals() == {"2022-09-01": (1, Decimal("10.00")), "2022-09-02": (1, None)}
    assert totals() == {"2022-09-01": (1, Decimal("10.00")), "2022-09-02": (1, None)}
    (landing / "b.csv").write_text(header + "1,2022-09-03,tv,1\n")
    (landing / "c.csv").write_text(header + "3,2022-9-1,radio,2.50\n")  # late
    assert totals() == {"2022-09-01": (2, Decimal("12.50")), "2022-09-02": (1, None), "2022-09-03": (1, Decimal("1.00"))}
