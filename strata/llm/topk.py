"""Exact largest inner products by a dual-tree search over cover trees.

Queries and data are put under the same centres.  Every tree node has a centre and a covering radius, which
bound the inner product of any query below one node with any vector below another.  A pair of nodes is pruned
when that bound is below the worst k-th score found so far for the queries of the node.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.vectors import best_results, matrix, search_blocks, usable_vectors, without_spare_copies

LEAF = 256
BRANCHES = 8


@dataclass
class Node:
    """A set of rows within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list["Node"] = field(default_factory=list)


def cover(points: np.ndarray, centres: int, radius: float = 0.0) -> np.ndarray:
    """Indexes of points that cover the others: each next one is the farthest, until ``radius`` is reached."""
    chosen = [0]
    apart = ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < centres and apart.max() > radius**2:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return np.array(chosen)


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def build(points: np.ndarray, rows: np.ndarray, centre: np.ndarray | None = None) -> Node:
    """Cover tree over ``points[rows]``: children cover their parent at half its radius, or with ``BRANCHES`` nodes."""
    own = points[rows]
    centre = own[0] if centre is None else centre
    radius = float(np.sqrt(((own - centre) ** 2).sum(axis=1).max()))
    node = Node(centre, radius, rows)
    if len(rows) > LEAF and radius > 0:
        centres = own[cover(own, BRANCHES, radius / 2)]
        near = nearest_centre(own, centres)
        if len(np.unique(near)) > 1:
            node.children = [build(points, rows[near == c], centres[c]) for c in np.unique(near)]
    return node


def bound(a_centre: np.ndarray, a_radius: float, b_centre: np.ndarray, b_radius: float) -> float:
    """Upper bound of the inner product between two balls, with room for rounding."""
    size_a, size_b = np.linalg.norm(a_centre), np.linalg.norm(b_centre)
    top = a_centre @ b_centre + a_radius * size_b + b_radius * size_a + a_radius * b_radius
    return float(top + 1e-9 * (size_a + a_radius) * (size_b + b_radius))


def _search(k: int, rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """Best ``k`` rows of each query in one block, by descending both trees together."""
    if not len(rows) or not len(queries):
        return pd.DataFrame({"query": [], "id": [], "score": []})
    points, ids = matrix(rows), rows["id"].to_numpy()
    asked, names, floor = matrix(queries), queries["id"].to_numpy(), queries["floor"].to_numpy()
    best = np.full((len(asked), k), -np.inf)
    best_ids = np.full((len(asked), k), np.iinfo(np.int64).max)
    stack = [(build(asked, np.arange(len(asked))), build(points, np.arange(len(points))))]
    while stack:
        group, node = stack.pop()
        worst = np.maximum(best[group.rows, -1], floor[group.rows]).min()
        if bound(group.centre, group.radius, node.centre, node.radius) < worst:
            continue
        if node.children and (len(node.rows) >= len(group.rows) or not group.children):
            pairs = [(group, child) for child in node.children]
        elif group.children:
            pairs = [(child, node) for child in group.children]
        else:
            score = asked[group.rows] @ points[node.rows].T
            score[names[group.rows][:, None] == ids[node.rows]] = -np.inf
            for row, own in zip(group.rows, score):
                good = np.flatnonzero((own >= max(best[row, -1], floor[row])) & np.isfinite(own))
                if len(good):
                    scores = np.concatenate([best[row], own[good]])
                    found = np.concatenate([best_ids[row], ids[node.rows[good]]])
                    order = np.lexsort((found, -scores))[:k]
                    best[row], best_ids[row] = scores[order], found[order]
            continue
        stack += sorted(pairs, key=lambda p: p[0].centre @ p[1].centre)  # the most promising pair comes next
    hit = np.isfinite(best)
    return pd.DataFrame({"query": np.repeat(names, hit.sum(axis=1)), "id": best_ids[hit], "score": best[hit]})


def largest_inner_products(df: DataFrame, key: Column, vector: Column, is_query: Column, k: int = 5,
                           cells: int = 16, sample: int = 2048) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``k`` other rows with the largest inner product with each query.

    ``is_query`` is a condition on the column ``id``.  The top level of the tree has ``cells`` centres, chosen
    from ``sample`` rows, whose scores also give each query a first lower limit; the result is exact whatever the
    sample.  Integer components give exact scores up to 2**53.  Ties go to the smaller id; rows that
    ``usable_vectors`` leaves out take no part.
    """
    rows = usable_vectors(df, key, vector)
    queries = rows.where(is_query)
    taken = rows.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas().drop_duplicates("id")
    if not len(taken):
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"),
                           F.lit(0.0).alias("score")).limit(0)
    known, known_ids = matrix(taken), taken["id"].to_numpy()
    centres = known[cover(known, cells)]

    @F.pandas_udf("cell int, away double")
    def place(vectors: pd.Series) -> pd.DataFrame:
        points = np.stack(vectors.to_numpy())
        near = nearest_centre(points, centres)
        return pd.DataFrame({"cell": near, "away": np.sqrt(((points - centres[near]) ** 2).sum(axis=1))})

    @F.pandas_udf("double")
    def first_floor(names: pd.Series, vectors: pd.Series) -> pd.Series:
        score = np.stack(vectors.to_numpy()) @ known.T
        score[names.to_numpy()[:, None] == known_ids] = -np.inf
        if score.shape[1] < k:
            return pd.Series(np.full(len(names), -np.inf))
        return pd.Series(np.partition(score, -k, axis=1)[:, -k])

    data = without_spare_copies(rows, k + 1).withColumn("at", place("vector")).select("id", "vector", "at.*")
    asked = queries.withColumn("floor", first_floor("id", "vector")).withColumn("at", place("vector")) \
        .select("id", "vector", "floor", "at.*")
    reach = {r["cell"]: r["away"] for r in data.groupBy("cell").agg(F.max("away").alias("away")).collect()}
    open_cells = F.array().cast("array<long>")
    for group in asked.groupBy("cell").agg(F.max("away").alias("away"), F.min("floor").alias("floor")).collect():
        own = [c for c, away in sorted(reach.items())
               if bound(centres[group["cell"]], group["away"], centres[c], away) >= group["floor"]]
        open_cells = F.when(F.col("cell") == group["cell"], F.array(*[F.lit(c).cast("long") for c in own])).otherwise(open_cells)
    visits = asked.select(F.explode(open_cells).alias("cell"), "id", F.struct("vector", "floor").alias("vector"))
    found = search_blocks(data.select(F.col("cell").cast("long").alias("cell"), "id", "vector"), visits,
                          lambda r, q: _search(k, r, _open(q)))
    return best_results(found, k, largest=True)


def _open(queries: pd.DataFrame) -> pd.DataFrame:
    parts = queries["vector"]
    return queries.assign(floor=[p["floor"] for p in parts], vector=[p["vector"] for p in parts])
