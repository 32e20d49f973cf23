"""CSV files read in splits, against Spark's reader that gives each whole file to one task."""

import random

import pytest

from strata.session import new_work_dir
from strata.sources.split_csv import read_csv_records, read_headed_csv, read_records_and_headers
from strata.sources.text_files import CSV_TEXT

ESCAPES = [CSV_TEXT, {**CSV_TEXT, "escape": "\\"}]


@pytest.fixture
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    spark.conf.set(names[0], "300")
    spark.conf.set(names[1], "1")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


@pytest.mark.parametrize("options", ESCAPES, ids=["doubled", "backslash"])
def test_equals_reading_whole_files(spark, small_splits, options):
    rng = random.Random(1)
    parts = ["plain", "a,b", '"', '""', "\n", "\n\n", "\r\n", "\\", '\\"', " ", "é漢", "x" * 40, ";"]
    rows = [(str(i), None if rng.random() < 0.1 else "".join(rng.choices(parts, k=rng.randint(0, 5))), rng.choice(["", None, "end"]))
            for i in range(400)]
    rows.append(("long", "line\n" * 400, "over many splits"))
    path = new_work_dir(spark, "split_csv_test")
    df = spark.createDataFrame(rows, "id string, `some text` string, last string")
    df.coalesce(2).write.options(**options, header=True).csv(path)
    whole = spark.read.options(**options, header=True).csv(path)
    got = read_headed_csv(spark, path, options, whole_bytes=0)
    assert got.columns == whole.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, whole.collect()))
    assert read_csv_records(spark, path, options["escape"]).rdd.getNumPartitions() > 20


def test_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('A,"b ""x"""\r\n1,2\r\n\r\n3\r\n')
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "b.csv").write_text('a,"B ""x"""\n5,"open\n')
    got = read_headed_csv(spark, str(tmp_path), CSV_TEXT, whole_bytes=0)
    assert [c.lower() for c in got.columns] == ["a", 'b "x"']
    assert sorted(map(tuple, got.collect()))[:1] == [("1", "2")] and got.count() == 3
    (tmp_path / "c.csv").write_text("b,a\n5,6\n")
    with pytest.raises(ValueError, match="different columns"):
        read_headed_csv(spark, str(tmp_path), CSV_TEXT, whole_bytes=0)


def test_headers_are_found_without_the_rest_of_the_file(spark, small_splits, tmp_path):
    (tmp_path / "plain.csv").write_text("a,b\n" + "1,2\n" * 500)
    (tmp_path / "long.csv").write_text('a,"' + "over many splits\n" * 100 + '"\n' + '1,"2\n3"\n' * 500)
    records, headers = read_records_and_headers(spark, str(tmp_path), '"')
    assert sorted(headers.collect()) == sorted(records.where("is_header").collect())
    assert sorted(len(r.record) for r in headers.collect()) == [3, 1704] and records.count() == 1002
