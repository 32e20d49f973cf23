"""One large JSON document, an object with a single list such as {"foods": [...]}, read by many tasks.

A task that starts in the middle of a file cannot see whether it starts inside a text, or how deep in the document.  A
first pass notes for every split how its quotes and brackets change both; added up along a file they tell how each split
starts.  The second pass cuts the splits after every object of the list.  Objects that reach over the end of a split
leave pieces, which are put together by file and order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHANGES = "file_path string, block long, odd int, outside int, inside int"
RECORDS = "file_path string, block long, number long, begins boolean, ends boolean, text string"
LIST_DEPTH = 2
ESCAPED = re.compile(r"\\.", re.DOTALL)


def _unquoted(text: str) -> tuple[str, str, int]:
    """The text outside quotes if it starts outside, the same if it starts inside, and whether it changes from one to the other."""
    parts = (ESCAPED.sub("", text) if "\\" in text else text).split('"')
    return "".join(parts[::2]), "".join(parts[1::2]), (len(parts) - 1) % 2


def _depth(text: str) -> int:
    return text.count("{") + text.count("[") - text.count("}") - text.count("]")


def _changes(batches: Iterator) -> Iterator:
    """Change of quoting and depth by each batch's part of a split, starting outside quotes or inside."""
    import pandas as pd

    for batch in batches:
        rows = []
        for (file_path, block), part in batch.groupby(["file_path", "block"], sort=False):
            outside, inside, odd = _unquoted("}".join(part["value"]) + "}")
            rows.append((file_path, block, odd, _depth(outside), _depth(inside)))
        yield pd.DataFrame(rows, columns=["file_path", "block", "odd", "outside", "inside"])


def _joined(changes: list[tuple[int, int, int]]) -> tuple[int, int, int]:
    """Changes one after the other, as one."""
    odd, outside, inside = 0, 0, 0
    for next_odd, next_outside, next_inside in changes:
        outside += next_inside if odd else next_outside
        inside += next_outside if odd else next_inside
        odd ^= next_odd
    return odd, outside, inside


def _whole_splits(batches: Iterator) -> Iterator:
    """One row for each split from the rows of its batches, which follow one another."""
    import pandas as pd

    key, held = None, []
    for batch in _changes(batches):
        rows = []
        for file_path, block, *change in batch.itertuples(index=False, name=None):
            if (file_path, block) != key:
                if key:
                    rows.append((*key, *_joined(held)))
                key, held = (file_path, block), []
            held.append(tuple(change))
        yield pd.DataFrame(rows, columns=batch.columns)
    if key:
        yield pd.DataFrame([(*key, *_joined(held))], columns=["file_path", "block", "odd", "outside", "inside"])


def _cut(batches: Iterator, starts: Mapping[tuple[str, int], tuple[int, int]]) -> Iterator:
    """Text up to the end of each object of the list; the first and last text of a split may be a piece."""
    import pandas as pd

    columns = [field.split()[0] for field in RECORDS.split(", ")]
    key, held, number, inside, depth = None, [], 0, 0, 0

    def rest() -> list[tuple]:
        return [(*key, number, number > 0, False, "".join(held))] if key else []

    for batch in batches:
        rows = []
        for value, *place in batch.itertuples(index=False, name=None):
            if tuple(place) != key:
                rows += rest()
                key, held, number = tuple(place), [], 0
                if key not in starts:
                    raise ValueError("the file was split differently in the second pass; set spark.sql.files.minPartitionNum")
                inside, depth = starts[key]
            text = value + "}"
            held.append(text)
            *unquoted, odd = _unquoted(text)
            depth += _depth(unquoted[inside])
            inside ^= odd
            if depth == LIST_DEPTH and not inside:
                rows.append((*key, number, number > 0, True, "".join(held)))
                held, number = [], number + 1
        yield pd.DataFrame(rows, columns=columns)
    yield pd.DataFrame(rest(), columns=columns)


def read_json_list(spark: SparkSession, path: str, field: str, element: str) -> DataFrame:
    """Rows (file_path, position, element) of the list ``field`` in the JSON documents at ``path``, one document a file.

    ``element`` is the type of an element, such as ``struct<id: bigint>``.  Positions count from 1 within a document, elements that are null included.  A document with other fields beside
    ``field``, or with elements that are neither objects nor null, fails.  The driver sees two numbers for each split.
    """
    # Every object ends with "}", so the pieces between them are short whatever the line breaks.
    pieces = spark.read.option("lineSep", "}").text(path).select(
        "value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"))
    starts, states = {}, {}
    for row in pieces.mapInPandas(_whole_splits, CHANGES).orderBy("file_path", "block").toLocalIterator():
        inside, depth = states.get(row["file_path"], (0, 0))
        starts[row["file_path"], row["block"]] = inside, depth
        states[row["file_path"]] = inside ^ row["odd"], depth + (row["inside"] if inside else row["outside"])
    sent = spark.sparkContext.broadcast(starts)
    cut = pieces.mapInPandas(lambda batches: _cut(batches, sent.value), RECORDS).checkpoint()

    whole = F.col("begins") & F.col("ends")
    earlier = Window.partitionBy("file_path").orderBy("block", "number").rowsBetween(Window.unboundedPreceding, -1)
    parts = cut.where(~whole).withColumn("record", F.coalesce(F.sum(F.col("ends").cast("int")).over(earlier), F.lit(0)))
    glued = parts.groupBy("file_path", "record").agg(
        F.sort_array(F.collect_list(F.struct("block", "number", "text"))).alias("parts"), F.max("ends").alias("ends"))
    glued = glued.select("file_path", F.col("parts")[0]["block"].alias("block"), F.col("parts")[0]["number"].alias("number"),
                         (F.col("record") == 0).alias("first"), (~F.col("ends")).alias("last"), F.array_join("parts.text", "").alias("text"))
    records = cut.where(whole).select("file_path", "block", "number", F.lit(False).alias("first"), F.lit(False).alias("last"), "text")
    return _elements(records.union(glued), field, element)


def _elements(records: DataFrame, field: str, element: str) -> DataFrame:
    """Elements of the records, each of which holds an object and the nulls before it, or the document's end."""
    opening, closing = rf'^\s*\{{\s*"{re.escape(field)}"\s*:\s*\[', r"\]\s*\}[\s}]*$"
    begins_well = F.when(F.col("first"), F.col("text").rlike(opening)).otherwise(F.col("text").rlike(r"^\s*[,\]]"))
    strange = ~begins_well | (F.col("last") & ~F.col("text").rlike(closing))
    text = F.when(F.col("first"), F.regexp_replace("text", opening, "")).otherwise(F.regexp_replace("text", r"^\s*,", ""))
    text = F.when(strange, F.raise_error(F.lit(f"the document is not an object with the single list {field}"))).otherwise(text)
    text = F.when(F.col("last"), F.regexp_replace(text, closing, "")).otherwise(text)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{element}>", {"mode": "FAILFAST"})
    # Only nulls can stand before the object, so their number is known without parsing it.
    nulls = F.regexp_count(F.substring_index(text, "{", 1), F.lit("null"))
    sized = records.select("file_path", "block", "number", listed.alias("listed"), (nulls + F.when(F.col("last"), 0).otherwise(1)).alias("size"))
    in_block = Window.partitionBy("file_path", "block").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    blocks = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = sized.groupBy("file_path", "block").agg(F.sum("size").alias("size")).select(
        "file_path", "block", F.coalesce(F.sum("size").over(blocks), F.lit(0)).alias("before"))
    placed = sized.withColumn("within", F.coalesce(F.sum("size").over(in_block), F.lit(0))).join(before, ["file_path", "block"])
    return placed.select("file_path", "before", "within", F.posexplode("listed").alias("place", "element")).select(
        "file_path", (F.col("before") + F.col("within") + F.col("place") + 1).alias("position"), "element")
