"""Fast predictions of fitted tree classifiers for rows whose features are partly exchanged for another row's.

Only trees that test an exchanged feature can change their vote, so a row is scored once as it is and then again by those
trees alone.  Whole batches of rows walk down a tree together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

COUNTS = "number int, rows bigint, right bigint"


@dataclass(frozen=True)
class Tree:
    """Nodes of a decision tree as arrays; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    votes: np.ndarray
    depth: int

    def votes_of(self, values: np.ndarray) -> np.ndarray:
        """The share of each class in the leaf that each row of ``values`` reaches."""
        flat, starts = values.ravel(), np.arange(len(values)) * values.shape[1]
        at = np.zeros(len(values), np.intp)
        for _ in range(self.depth):
            left = flat.take(starts + self.feature.take(at)) <= self.threshold.take(at)
            at = self.children.take(2 * at + ~left)
        return self.votes.take(at, axis=0)


def _tree(nodes: Sequence) -> Tree:
    nodes = sorted(nodes, key=lambda node: node["id"])
    levels, children = [0] * len(nodes), []
    for i, node in enumerate(nodes):
        inner = node["leftChild"] >= 0
        if inner and node["split"]["numCategories"] != -1:
            raise ValueError("trees that test categories are not supported")
        children += [node["leftChild"], node["rightChild"]] if inner else [i, i]
        for child in children[-2:] if inner else ():
            levels[child] = levels[i] + 1
    counts = np.array([node["impurityStats"] for node in nodes])
    totals = counts.sum(axis=1, keepdims=True)
    return Tree(
        np.array([max(node["split"]["featureIndex"], 0) for node in nodes]),
        np.array([(node["split"]["leftCategoriesOrThreshold"] or [np.inf])[0] for node in nodes]),
        np.array(children), np.divide(counts, totals, out=np.zeros_like(counts), where=totals != 0), max(levels))


def store_and_read_trees(spark: SparkSession, model, path: str) -> list[Tree]:
    """The trees of a fitted tree or forest classifier, read from the files that Spark stores for it at the new ``path``."""
    model.write().save(path)
    stored = spark.read.parquet(f"{path}/data")
    node = F.col("nodeData") if "nodeData" in stored.columns else F.struct(*stored.columns)
    number = F.col("treeID") if "treeID" in stored.columns else F.lit(0)
    trees: dict[int, list] = {}
    for row in stored.select(number.alias("tree"), node.alias("node")).collect():
        trees.setdefault(row["tree"], []).append(row["node"])
    return [_tree(trees[number]) for number in sorted(trees)]


def count_right(batches: Iterable[pa.RecordBatch], trees: Sequence[Tree], groups: Sequence[Sequence[int]]) -> Iterator[pa.RecordBatch]:
    """Rows and right predictions (``COUNTS``) per group of features, for batches of (label, own, other).

    For each group, its features have the values in ``other``, and all others those in ``own``.
    """
    tested = [set(tree.feature[tree.children[::2] != np.arange(len(tree.feature))].tolist()) for tree in trees]
    rows, right = 0, np.zeros(len(groups), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        label = batch.column("label").to_numpy()
        own, other = (batch.column(name).flatten().to_numpy().reshape(len(label), -1) for name in ("own", "other"))
        votes = [tree.votes_of(own) for tree in trees]
        rows += len(label)
        for number, group in enumerate(groups):
            mixed = own.copy()
            mixed[:, group] = other[:, group]
            total = np.zeros_like(votes[0])
            for tree, features, unchanged in zip(trees, tested, votes):
                total += unchanged if features.isdisjoint(group) else tree.votes_of(mixed)
            right[number] += np.count_nonzero(total.argmax(axis=1) == label)
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(groups)), pa.int32()), pa.array([rows] * len(groups), pa.int64()), pa.array(right)], ["number", "rows", "right"])
