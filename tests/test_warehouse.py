"""The ticket warehouse: repeated ids, sales without partners, failed files, and totals that add up."""

from decimal import Decimal

from strata.plans.loads import CATEGORY_QUARTERS, load_ticket_sales, load_warehouse, query_warehouse, ticket_warehouse_sales
from strata.session import new_work_dir

# Made-up ticket files.  The second event file fails because of its text id; event 1 and category 5 repeat.
FILES = {
    "allevents_pipe_1.txt": ["eventid|venueid|catid|dateid|eventname|starttime", "1|1|5|1|A|2008-01-01 10:00:00", "1|1|6|1|B|", "2|1||1"],
    "allevents_pipe_0.txt": ["eventid|venueid|catid|dateid|eventname|starttime", "x|1|6|1|A|2008-01-01 10:00:00", "3|1|5|1|C|"],
    "category_pipe_1.txt": ["catid|catgroup|catname|catdesc", "5|Shows|Plays|first", "5|Shows|Other|second", "6|Concerts|Pop"],
    "date_pipe_1.txt": ["dateid|caldate|day|week|month|qtr|year|holiday", "1|2008-01-01|TU|1|JAN|1|2008|true"],
    "sales_tab_1.txt": ["salesid\tlistid\tsellerid\tbuyerid\teventid\tdateid\tqtysold\tpricepaid\tcommission\tsaletime"]
    + [f"{i}\t1\t1\t1\t{event}\t{day}\t{n}\t{price}\t0.10\t02/25/2008 10:01:00"
       for i, (event, day, n, price) in enumerate([(1, 1, 2, "5.00"), (1, 1, "", "1.00"), (2, 1, 1, ""), (3, 1, 1, "2.00"), ("", 9, 1, "3.00")])],
}


def test_sales_find_the_first_row_of_each_id(spark):
    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    tables = load_warehouse(spark, lines, new_work_dir(spark, "warehouse_test"))
    assert sorted(tables) == ["category", "date", "event", "listing", "sales", "users", "venue"]
    got = {tuple(r) for r in query_warehouse(spark, tables, CATEGORY_QUARTERS).collect()}
    assert got == {
        ("Shows", "Plays", 2008, 1, 2, 2, Decimal("6.00"), Decimal("0.20")),
        (None, None, 2008, 1, 2, 2, Decimal("2.00"), Decimal("0.20")),
        (None, None, None, None, 1, 1, Decimal("3.00"), Decimal("0.10")),
    }
    assert query_warehouse(spark, tables, "SELECT count(*) AS n FROM {listing}").first().n == 0


def test_sales_add_up_to_the_loaded_rows(spark, sf001):
    report = ticket_warehouse_sales(spark, sf001).collect()
    assert sum(r.sales for r in report) == sum(r.rows_loaded for r in load_ticket_sales(spark, sf001).collect()) > 0
    assert len({(r.catgroup, r.catname, r.year, r.qtr) for r in report}) == len(report)
