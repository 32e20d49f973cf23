"""Discovered schemas: type preference, headers that differ between files, and catalog tables that gain columns."""

from strata.plans import crawl
from strata.plans.crawl import discover_columns, register_tables

# Made-up files of one table; the second one has a further column.
FIRST = ["ID|flag|day|when|size||empty", "1|true|2024-02-29|2024-01-01 23:59:59|1.5|x|", "-2|FALSE|2024-01-01|2024-01-01 00:00:00|2"]
SECOND = ["flag|late|id", "false|9223372036854775808|3|surplus"]


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_types_and_columns_of_all_files(spark, tmp_path):
    one = discover_columns(_lines(spark, {"t_1.txt": FIRST}))
    both = discover_columns(_lines(spark, {"t_1.txt": FIRST, "t_22.txt": SECOND, "other.txt": ["a b\tc|d", "n/a\t2024-02-30"]}))
    assert {(r.table_name, r.column_name): (r.data_type, r.filled) for r in both.collect()} == {
        ("t", "id"): ("bigint", 3), ("t", "flag"): ("boolean", 3), ("t", "day"): ("date", 2), ("t", "when"): ("timestamp", 2),
        ("t", "size"): ("double", 2), ("t", "empty"): ("string", 0), ("t", "late"): ("double", 1),
        ("other.txt", "a b"): ("string", 1), ("other.txt", "c|d"): ("string", 1),
    }
    assert register_tables(spark, one, "crawl_test", str(tmp_path)) == ["crawl_test.t"]
    assert "late" not in spark.table("crawl_test.t").columns
    register_tables(spark, both, "crawl_test", str(tmp_path))
    assert dict(spark.table("crawl_test.t").dtypes)["late"] == "double" and len(spark.table("crawl_test.t").columns) == 7


def test_profile_of_csv_files_and_their_views(spark, tmp_path):
    (tmp_path / "trips.csv").write_text('id,Fare,"when, local",note\n1,1.50,2024-01-02 03:04:05.5,"two\nlines"\n2,1.5,,""\n3,-2,2024-01-02 03:04:05,\n')
    (tmp_path / "days").mkdir()
    (tmp_path / "days" / "a.csv").write_text("day,ok\n2024-02-29,true\n")
    (tmp_path / "days" / "b.csv").write_text("day,ok\n2024-03-01,FALSE\n2024-03-01, \n")
    got = {(r.file_name, r.column_name): tuple(r)[2:] for r in crawl.profile_csv_files(spark, str(tmp_path), {}, "seen_").collect()}
    assert got == {
        ("trips", "id"): ("bigint", 3, 3, 1.0, 3.0), ("trips", "Fare"): ("double", 3, 2, -2.0, 1.5),
        ("trips", "when, local"): ("timestamp", 2, 2, None, None), ("trips", "note"): ("string", 1, 1, None, None),
        ("days", "day"): ("date", 3, 2, None, None), ("days", "ok"): ("string", 3, 3, None, None)}
    assert spark.sql("SELECT sum(Fare), max(note) FROM seen_trips WHERE `when, local` IS NOT NULL").first()[:] == (-0.5, "two\nlines")
    assert spark.sql("SELECT count(*) FROM seen_days WHERE day = DATE '2024-03-01'").first()[0] == 2


def test_crawled_tables_hold_the_typed_lines(spark, sf0001):
    found = crawl.crawl_landing(spark, _lines(spark, {"t_1.txt": FIRST, "t_22.txt": SECOND, "o-k.txt": ["a", "x"]}), "crawled_rows")
    assert found.count() == 8
    rows = spark.sql("SELECT id, flag, year(day), size, late FROM crawled_rows.t ORDER BY id").collect()
    assert [tuple(r) for r in rows] == [(-2, False, 2024, 2.0, None), (1, True, 2024, 1.5, None), (3, False, None, None, 9223372036854775808.0)]
    assert spark.sql("SELECT a FROM crawled_rows.`o_k_txt`").first()[0] == "x"
    lines = spark.read.parquet(f"{sf0001}/load_lines.parquet")
    crawl.crawl_landing(spark, lines, "crawled_files")
    total = sum(spark.table(f"crawled_files.{t.name}").count() for t in spark.catalog.listTables("crawled_files") if not t.isTemporary)
    assert total == lines.where("line_no > 1").count() > 100
