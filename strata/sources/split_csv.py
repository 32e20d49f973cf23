"""Headed CSV files with line breaks inside quotes, each read by many tasks.

A task that starts in the middle of a file cannot see whether it starts inside a quoted value.  A first pass over the
lines counts the quotes of every split; added up along a file they tell which splits start inside one.  The second
pass then cuts every split into whole records.  A record that reaches over the end of a split leaves a piece on either
side, and those few pieces are put together by file and order.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIECES = "file_path string, block long, opens boolean, is_header boolean, record string"


def _odd_quotes(line: str, escape: str):
    """Whether a line changes from outside to inside a quoted value or back.  A doubled quote changes nothing."""
    text = F.col(line) if escape == '"' else F.regexp_replace(line, r"\\.", "")
    odd = (F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))) % 2 == 1
    return F.when(F.contains(line, F.lit('"')), odd).otherwise(False)


def _lines(spark: SparkSession, path: str, escape: str) -> DataFrame:
    if escape not in ('"', "\\"):
        raise ValueError("quotes are escaped by a quote or a backslash")
    return (
        spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
        .select("value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
                F.col("_metadata.file_block_length").alias("length"))
        .withColumn("odd", _odd_quotes("value", escape))
    )


class _Split:
    """Cuts the lines of one split into records."""

    def __init__(self, file_path: str, block: int, inside: bool):
        self.file_path, self.block, self.inside = file_path, block, inside
        self.continues, self.first = inside, block == 0
        self.held: list[str] = []

    def row(self, opens: bool, record: str) -> tuple:
        header, self.first = self.first, False
        return self.file_path, self.block, opens, header, record

    def add(self, line: str, odd: bool) -> tuple[bool, tuple] | None:
        """The record that ends with this line, if any, and whether it is whole."""
        self.held.append(line)
        self.inside ^= odd
        if self.inside:
            return None
        whole, self.continues = not self.continues, False
        record, self.held = "\n".join(self.held), []
        return whole, self.row(False, record)

    def rest(self) -> list[tuple[bool, tuple]]:
        return [(False, self.row(not self.continues, "\n".join(self.held)))] if self.held else []


def _cut(batches: Iterator, inside: Mapping[str, set[int]], split_bytes: int, whole: bool) -> Iterator:
    """Whole records of the splits, or the pieces of records that reach over a split's end.

    Lines outside quotes are records as they are, so batches without a line break inside quotes pass unchanged.
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    names = [field.split()[0] for field in PIECES.split(", ")]

    def rows(found: list[tuple[bool, tuple]]) -> Iterator:
        kept = [row for kind, row in found if kind == whole]
        if kept:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*kept), types)], names)

    split = None
    for batch in batches:
        lines, paths, blocks, lengths, odd = (batch.column(c) for c in ("value", "file_path", "block", "length", "odd"))
        types = [paths.type, pa.int64(), pa.bool_(), pa.bool_(), lines.type]
        odd = odd.to_numpy(zero_copy_only=False)
        changes = pc.or_(pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(blocks[1:], blocks[:-1])).to_numpy(zero_copy_only=False)
        bounds = [0, *(np.flatnonzero(changes) + 1).tolist(), len(lines)] if len(lines) else []
        for start, end in zip(bounds, bounds[1:]):
            file_path, block = paths[start].as_py(), blocks[start].as_py()
            if split is None or block != split.block or file_path != split.file_path:
                if lengths[start].as_py() > split_bytes or block % split_bytes:
                    raise ValueError("files were split differently in the second pass; set spark.sql.files.minPartitionNum")
                yield from rows(split.rest() if split else [])
                split = _Split(file_path, block, block in inside.get(file_path, ()))
            if split.inside or odd[start:end].any():
                yield from rows([r for r in map(split.add, lines[start:end].to_pylist(), odd[start:end].tolist()) if r])
                continue
            header = np.zeros(end - start, bool)
            header[0], split.first = split.first, False
            if whole:
                yield pa.RecordBatch.from_arrays(
                    [paths[start:end], blocks[start:end], pa.array(np.zeros(end - start, bool)), pa.array(header), lines[start:end]], names)
    if split:
        yield from rows(split.rest())


def read_records_and_headers(spark: SparkSession, path: str, escape: str) -> tuple[DataFrame, DataFrame]:
    """All records of the CSV files under ``path``, and the header records alone, which need only the start of each file."""
    lines = _lines(spark, path, escape)
    splits = lines.groupBy("file_path", "block", "length").agg((F.count_if("odd") % 2).alias("odd"))
    before = F.sum("odd").over(Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("inside", F.coalesce(before, F.lit(0)) % 2 == 1).checkpoint()
    split_bytes = splits.agg(F.max("length")).first()[0] or 1
    inside: dict[str, set[int]] = defaultdict(set)
    for row in splits.where("inside").select("file_path", "block").toLocalIterator():
        inside[row["file_path"]].add(row["block"])
    sent = spark.sparkContext.broadcast(dict(inside))

    found = [rows.mapInArrow(lambda b: _cut(b, sent.value, split_bytes, True), PIECES).select("file_path", "is_header", "record")
             for rows in (lines, lines.where("block = 0"))]
    # The last split of a file may end inside a quote that never closes; its piece is a record, too.
    open_files = splits.groupBy("file_path").agg(F.max("inside").alias("inside"), (F.sum("odd") % 2 == 1).alias("open")).where("inside or open")
    if open_files.take(1):
        pieces = lines.join(F.broadcast(open_files.select("file_path")), "file_path", "left_semi").select(lines.columns) \
            .mapInArrow(lambda b: _cut(b, sent.value, split_bytes, False), PIECES)
        number = F.sum(F.col("opens").cast("int")).over(Window.partitionBy("file_path").orderBy("block", "opens"))
        joined = pieces.withColumn("number", number).groupBy("file_path", "number").agg(
            F.max("is_header").alias("is_header"), F.sort_array(F.collect_list(F.struct("block", "opens", "record"))).alias("parts"))
        found = [rows.union(joined.select("file_path", "is_header", F.array_join("parts.record", "\n"))) for rows in found]
    records, first = [rows.withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record != ''") for rows in found]
    return records, first.where("is_header")


def read_csv_records(spark: SparkSession, path: str, escape: str = '"') -> DataFrame:
    """Rows (file_path, is_header, record): the text of every record of the CSV files under ``path``, at any depth.

    Blank lines are no records.  What reaches the driver is one number for each split that starts inside quotes.
    """
    return read_records_and_headers(spark, path, escape)[0]


def header_names(header: str, escape: str = '"') -> list[str]:
    """Column names of a header record."""
    return next(csv.reader([header], doublequote=escape == '"', escapechar=None if escape == '"' else escape))


def read_headed_csv(spark: SparkSession, path: str, options: Mapping[str, Any], whole_bytes: int = 128 << 20) -> DataFrame:
    """All columns of the headed CSV files under ``path`` as text, named by the header; ``options`` are CSV reader options.

    Files are read in splits if one is larger than ``whole_bytes``; smaller files keep enough tasks busy as they are.
    Every file must have the same columns in the same order, upper and lower case aside; otherwise the job fails
    instead of putting values under the wrong name.  Records with fewer fields are filled with NULL.
    """
    sizes = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("length")
    if not sizes.where(F.col("length") > whole_bytes).take(1):
        whole = {"header": True, "recursiveFileLookup": True, "multiLine": True, "enforceSchema": False}
        return spark.read.options(**{**options, **whole}).csv(path)
    escape = options.get("escape", "\\")
    records, first = read_records_and_headers(spark, path, escape)
    headers = [r["record"] for r in first.groupBy("record").count().orderBy("record").limit(1000).collect()]
    names = header_names(headers[0], escape)
    for header in headers[1:]:
        if [n.lower() for n in header_names(header, escape)] != [n.lower() for n in names]:
            raise ValueError(f"files under {path} have different columns: {headers[0]!r} and {header!r}")
    return records.where("not is_header").select(parsed(names, options).alias("row")).select("row.*")


def parsed(names: Sequence[str], options: Mapping[str, Any]) -> Column:
    """The fields of the column ``record`` as a struct of texts."""
    schema = ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
    return F.from_csv("record", F.lit(schema), dict(options))
