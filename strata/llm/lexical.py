"""Ranked lexical search over an index of documents grouped by length.

A term's share of a score depends only on how often a document holds the term and on the document's length
normaliser.  Documents with equal normalisers form a stratum, cut into blocks.  A block keeps its postings by
term, most occurrences first, so a share is computed once for each number of occurrences, and the first posting
of every term bounds what any document of the block can score.  Blocks are visited from the highest bound
downwards and skipped when the bound is below a query's k-th best score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import new_work_dir

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; ASCII letters are lower-cased.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
SLICE = 1 << 22
CELLS = 1 << 22  # numbers in the largest table that a task fills
INDEX = ("normaliser long, keys array<long>, terms array<int>, tfs array<int>, docs array<int>")


def split_terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists that bound the memory of very long texts."""
    text = text.translate(LETTERS)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SLICE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _distinct_terms(texts: pa.Array) -> pa.Array:
    return pa.array([sorted({t for part in split_terms(text.as_py() or b"") for t in part}) for text in texts],
                    pa.list_(pa.binary()))


def _count_terms(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Length of every text in terms, and how often it holds each of the numbered ones."""
    for batch in batches:
        lengths, terms, tfs = [], [], []
        for text in batch["text"]:
            length, found = 0, Counter()
            for part in split_terms(text.as_py() or b""):
                length += len(part)
                found.update(map(numbers.get, part))
            found.pop(None, None)
            lengths.append(length)
            terms.append(list(found))
            tfs.append(list(found.values()))
        yield pa.record_batch([batch["key"], pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                               pa.array(tfs, pa.list_(pa.int32()))], ["key", "length", "terms", "tfs"])


def _build_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Index blocks of up to ``size`` documents, which arrive sorted by normaliser."""
    for batch in batches:
        normalisers = batch["normaliser"].to_numpy()
        cuts = np.flatnonzero(np.append(True, normalisers[1:] != normalisers[:-1]))
        for start, end in zip(cuts, np.append(cuts[1:], len(normalisers))):
            for at in range(start, end, size):
                part = batch.slice(at, min(size, end - at))
                terms, tfs = (part[c].flatten().to_numpy() for c in ("terms", "tfs"))
                docs = np.repeat(np.arange(len(part), dtype=np.int32), part["terms"].value_lengths().to_numpy())
                order = np.lexsort((docs, -tfs, terms))
                row = [[normalisers[at]], [part["key"].to_numpy()], [terms[order]], [tfs[order]], [docs[order]]]
                yield pa.record_batch([pa.array(row[0], pa.int64()), pa.array(row[1], pa.list_(pa.int64())),
                                       *(pa.array(v, pa.list_(pa.int32())) for v in row[2:])],
                                      ["normaliser", "keys", "terms", "tfs", "docs"])


@dataclass
class Queries:
    """Weighted terms of a block of queries; those of query ``i`` stand between ``starts[i]`` and ``starts[i + 1]``."""

    names: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    floors: np.ndarray  # scores that a result has to reach

    @property
    def number(self) -> type:
        """Doubles hold the sums exactly below 2**53; larger ones are summed as integers."""
        return np.float64 if np.add.reduceat(self.weights, self.starts[:-1]).max() < 2**53 / 1e6 else np.int64


def shares(tfs: np.ndarray, normaliser: int, saturation: int) -> np.ndarray:
    """Share of a term's weight, in millionths, for each number of occurrences."""
    return 1_000_000_000 * tfs // (1000 * tfs + 10 * saturation * normaliser)


class Block:
    """One row of the index."""

    def __init__(self, row: dict, saturation: int):
        self.keys, self.docs = row["keys"], row["docs"]
        values, place = np.unique(row["tfs"], return_inverse=True)
        self.shares = shares(values.astype(np.int64), row["normaliser"], saturation)[place]
        self.first = np.flatnonzero(np.append(True, row["terms"][1:] != row["terms"][:-1]))
        self.terms = row["terms"][self.first]
        self.term = np.repeat(np.arange(len(self.first)), np.diff(np.append(self.first, len(self.docs))))

    def bounds(self, queries: Queries, best: np.ndarray) -> np.ndarray:
        """Highest score that any document of the block can have for each query; ``best`` is zero scratch space."""
        best[self.terms] = self.shares[self.first]
        top = np.add.reduceat(queries.weights * best[queries.terms], queries.starts[:-1])
        best[self.terms] = 0
        return top

    def scores(self, queries: Queries, asked: np.ndarray, local: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Keys of some documents and their scores for the queries ``asked``; ``local`` is scratch space of -1."""
        local[self.terms] = np.arange(len(self.terms))
        weights = np.zeros((len(asked), len(self.terms)), queries.number)
        for row, query in enumerate(asked):
            own = slice(queries.starts[query], queries.starts[query + 1])
            place = local[queries.terms[own]]
            weights[row, place[place >= 0]] = queries.weights[own][place >= 0]
        local[self.terms] = -1
        step = max(1, CELLS // max(len(self.terms), len(asked)))
        for start in range(0, len(self.keys), step):
            inside = (self.docs >= start) & (self.docs < start + step)
            table = np.zeros((len(self.terms), min(step, len(self.keys) - start)), queries.number)
            table[self.term[inside], self.docs[inside] - start] = self.shares[inside]
            yield self.keys[start:start + step], (weights @ table).astype(np.int64)


def _blocks(batch: pa.RecordBatch, saturation: int) -> list[Block]:
    columns = {name: batch[name] for name in batch.schema.names}
    return [Block({name: column[i].as_py() if name == "normaliser" else column[i].values.to_numpy()
                   for name, column in columns.items()}, saturation) for i in range(len(batch))]


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, saturation: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a task for each query, without those below the floor."""
    count, size = len(queries.names), int(queries.terms.max()) + 1
    best, local = np.zeros(size, np.int64), np.full(size, -1)
    scores = np.zeros((count, k), np.int64)
    keys = np.full((count, k), np.iinfo(np.int64).max)
    for batch in batches:
        blocks = _blocks(batch, saturation)
        tops = np.array([block.bounds(queries, best) for block in blocks])
        for i in np.argsort(-tops.max(axis=1), kind="stable"):
            asked = np.flatnonzero(tops[i] >= np.maximum(np.maximum(scores[:, -1], queries.floors), 1))
            if not len(asked):
                continue
            for own_keys, found in blocks[i].scores(queries, asked, local):
                good = found >= np.maximum(np.maximum(scores[asked, -1], queries.floors[asked]), 1)[:, None]
                for row in np.flatnonzero(good.any(axis=1)):
                    query, hits = asked[row], good[row]
                    all_scores = np.concatenate([scores[query], found[row][hits]])
                    all_keys = np.concatenate([keys[query], own_keys[hits]])
                    order = np.lexsort((all_keys, -all_scores))[:k]
                    scores[query], keys[query] = all_scores[order], all_keys[order]
    hit = scores > 0
    yield pa.record_batch([pa.array(np.repeat(queries.names, hit.sum(axis=1)), pa.int64()), pa.array(keys[hit]),
                           pa.array(scores[hit])], ["query_id", "key", "score"])


def _promising(batches: Iterator[pa.RecordBatch], queries: Queries, saturation: int, k: int) -> Iterator[pa.RecordBatch]:
    """For each query, the bound and first key of the best block of a task that holds ``k`` documents."""
    best = np.zeros(int(queries.terms.max()) + 1, np.int64)
    tops, names = np.zeros(len(queries.names), np.int64), np.zeros(len(queries.names), np.int64)
    for batch in batches:
        for block in _blocks(batch, saturation):
            if len(block.keys) >= k:
                top = block.bounds(queries, best)
                names = np.where(top > tops, block.keys[0], names)
                tops = np.maximum(top, tops)
    hit = tops > 0
    yield pa.record_batch([pa.array(np.flatnonzero(hit)), pa.array(tops[hit]), pa.array(names[hit])],
                          ["query", "bound", "name"])


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, asked: DataFrame, k: int, length_percent: int, saturation: int,
                  block_docs: int) -> DataFrame:
    """Results of the queries ``asked`` (query_id, terms), which are few enough to be held by every task."""
    spark = docs.sparkSession
    rows = sorted(asked.collect(), key=lambda r: r["query_id"])
    numbers: dict[bytes, int] = {}
    terms = [[numbers.setdefault(bytes(t), len(numbers)) for t in r["terms"]] for r in rows]
    sent = spark.sparkContext.broadcast(numbers)
    work = new_work_dir(spark, "lexical_search")

    docs.mapInArrow(lambda b: _count_terms(b, sent.value), "key long, length long, terms array<int>, tfs array<int>") \
        .write.parquet(f"{work}/terms")
    counted = spark.read.parquet(f"{work}/terms")
    total = counted.where("length > 0").agg(F.count("*").alias("docs"), F.sum("length").alias("terms")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    if not holding:
        return spark.createDataFrame([], "query_id long, key long, score long")
    weights = np.zeros(len(numbers), np.int64)
    for term, df in holding.items():
        weights[term] = np.floor(1000 * np.log((2 * total["docs"] + 2) / (2 * df + 1)))
    starts = np.concatenate(([0], np.cumsum([len(t) for t in terms])))
    flat = np.concatenate(terms)
    queries = Queries(np.array([r["query_id"] for r in rows]), starts, flat, weights[flat], np.zeros(len(rows), np.int64))

    # Half of all documents may be equally long: the key's hash lets the range partitioner split their stratum.
    normaliser = F.lit(100 - length_percent) + F.expr(f"({length_percent} * length * {total['docs']}L) div {total['terms']}L")
    known = counted.where(F.col("key").isNotNull() & (F.size("terms") > 0)).withColumn("normaliser", normaliser)
    spread = F.xxhash64("key")
    known.repartitionByRange("normaliser", spread).sortWithinPartitions("normaliser", spread) \
        .select("normaliser", "key", "terms", "tfs").mapInArrow(lambda b: _build_blocks(b, block_docs), INDEX).write.parquet(f"{work}/index")
    index = spark.read.schema(INDEX).parquet(f"{work}/index")

    first = spark.sparkContext.broadcast(queries)
    promising = index.mapInArrow(lambda b: _promising(b, first.value, saturation, k), "query long, bound long, name long")
    names = {r["name"] for r in promising.groupBy("query").agg(F.max_by("name", "bound").alias("name")).collect()}
    if names:
        chosen = spark.createDataFrame([(n,) for n in sorted(names)], "name long")
        seeds = index.join(F.broadcast(chosen), F.element_at("keys", 1) == F.col("name"), "left_semi")
        seen = _top(seeds.mapInArrow(lambda b: _search(b, first.value, saturation, k), "query_id long, key long, score long"), k)
        floors = dict(seen.where(F.col("rank") == k).select("query_id", "score").collect())
        queries.floors = np.array([floors.get(int(n), 0) for n in queries.names])
    last = spark.sparkContext.broadcast(queries)
    return index.mapInArrow(lambda b: _search(b, last.value, saturation, k), "query_id long, key long, score long")


def ranked_search(docs: DataFrame, key: Column, text: Column, queries: DataFrame, query_key: Column, query_text: Column,
                  k: int = 50, length_percent: int = 50, saturation: int = 2, block_terms: int = 200_000,
                  block_docs: int = 1024) -> DataFrame:
    """Rows (query_id, rank, key, score): the ``k`` best documents of each query, best first, ties to the smaller key.

    A score sums, over the distinct terms of a query, the term's weight (from the share of documents that hold it)
    times its share for the document, which grows with its occurrences, more slowly the longer the document;
    ``length_percent`` says how much length matters and ``saturation`` how soon more occurrences stop counting.
    All arithmetic but the weight's logarithm is in integers.

    NULL and blank texts hold no terms: such documents are never found and do not count, such queries have no
    results.  Documents with a NULL key count but are never found.  Rows that repeat a query's key are one query
    with the terms of all; repeated documents are ranked one by one.  Queries are searched in blocks of about
    ``block_terms`` terms, so what a task holds of them does not grow with their number; ``block_docs`` is the
    largest number of documents in a block of the index.
    """
    rows = docs.select(key.cast("long").alias("key"), text.cast("binary").alias("text"))
    split = F.arrow_udf(_distinct_terms, "array<binary>")
    terms = queries.select(query_key.cast("long").alias("query_id"), F.explode(split(query_text.cast("binary"))).alias("term"))
    asked = terms.where("query_id is not null").groupBy("query_id").agg(F.sort_array(F.collect_set("term")).alias("terms")).checkpoint()
    size = asked.agg(F.sum(F.size("terms"))).first()[0] or 0
    parts = -(-size // block_terms)
    found = docs.sparkSession.createDataFrame([], "query_id long, key long, score long")
    for part in range(parts):
        own = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(parts)) == part)
        if parts == 1 or own.take(1):
            found = found.union(_search_block(rows, own, k, length_percent, saturation, block_docs))
    return _top(found, k).select("query_id", "rank", "key", "score")
