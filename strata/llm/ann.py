"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table projects each vector on a few Gaussian directions and cuts every projection into cells of equal width.
The difference of two vectors at distance r is, on each direction, normal with deviation r, so the chance that a
neighbour lies in a perturbed cell follows from where the query stands in its own cell.  A query visits cells in
the order of that chance until they hold a neighbour with the wanted probability; the candidates of all tables
are merged and ranked by their exact distance.  That chance holds up to the distance the tables were drawn for;
queries whose neighbours lie farther away are compared with all rows.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from math import erf

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.vectors import best_results, matrix, search_blocks, usable_vectors, without_spare_copies

STEPS = 2  # cells to either side that a perturbation may reach
SPREAD = 1 << 12  # cells told apart on each direction


@dataclass(frozen=True)
class HashTables:
    """Directions (tables x dimensions x projections) and offsets of all tables, the cell width and the reach."""

    directions: np.ndarray
    offsets: np.ndarray
    width: float
    distance: float
    chance: float

    def places(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return vectors @ self.directions[table] / self.width + self.offsets[table]

    def cells(self, places: np.ndarray, table: int) -> np.ndarray:
        near = np.floor(places).astype(np.int64) % SPREAD
        return (near @ (SPREAD ** np.arange(places.shape[-1]))) * len(self.offsets) + table

    def visits(self, vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """Cells that each vector visits, likeliest first."""
        places = self.places(vectors, table)
        start = np.floor(places)
        steps = np.arange(-STEPS, STEPS + 2)
        edges = (start[..., None] + steps - places[..., None]) * self.width / self.distance
        below = 0.5 * (1 + np.vectorize(erf)(edges / np.sqrt(2)))
        single = np.diff(below, axis=-1)
        chances = np.ones((len(vectors), 1))
        for p in range(places.shape[1]):
            chances = (chances[:, :, None] * single[:, p, None, :]).reshape(len(vectors), -1)
        moves = np.array(list(itertools.product(range(-STEPS, STEPS + 1), repeat=places.shape[1])))
        order = np.argsort(-chances, axis=1, kind="stable")
        reached = np.cumsum(np.take_along_axis(chances, order, axis=1), axis=1)
        wanted = np.minimum((reached < self.chance).sum(axis=1) + 1, len(moves))
        return [self.cells(s + moves[o[:n]], table) for s, o, n in zip(start, order, wanted)]


def fit_tables(rows: DataFrame, k: int, tables: int = 2, projections: int = 4, recall: float = 0.97,
               sample: int = 2048, seed: int = 3) -> HashTables | None:
    """Draw the tables, with cells as wide as the distance at which neighbours lie; None without vectors.

    That distance comes from ``sample`` distinct vectors, as copies would draw it to zero.  The visited cells hold at
    least the share ``recall`` of the neighbours within it if the tables fail independently.
    """
    distinct = rows.groupBy("vector").agg(F.min("id").alias("id"))
    taken = distinct.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    if not len(taken):
        return None
    points = matrix(taken)
    square = (points**2).sum(axis=1)
    apart = np.sqrt(np.maximum(square[:, None] + square - 2 * points @ points.T, 0))
    np.fill_diagonal(apart, np.inf)
    near = np.sort(apart, axis=1)[:, min(k, len(points) - 1) - 1] if len(points) > 1 else np.zeros(1)
    distance = float(np.median(near)) or float(apart[np.isfinite(apart)].max(initial=0.0)) or 1.0
    rng = np.random.default_rng(seed)
    return HashTables(rng.normal(size=(tables, points.shape[1], projections)), rng.random((tables, projections)),
                      1.25 * distance, distance, 1 - (1 - recall) ** (1 / tables))


def _nearest(k: int, rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """The ``k`` nearest rows of each query in one block, by distances computed from component differences."""
    out = []
    if len(rows) and len(queries):
        points, ids, asked = matrix(rows), rows["id"].to_numpy(), matrix(queries)
        rough = (points**2).sum(axis=1) - 2 * asked @ points.T
        rough[queries["id"].to_numpy()[:, None] == ids] = np.inf
        slack = 1e-9 * (1 + (points**2).sum(axis=1).max() + (asked**2).sum(axis=1).max())
        last = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        for query, vector, row, edge in zip(queries["id"], asked, rough, last):
            near = np.flatnonzero((row <= edge + slack) & np.isfinite(row))
            exact = np.sqrt(((points[near] - vector) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], exact))[:k]
            out.append(pd.DataFrame({"query": query, "id": ids[near][best], "score": exact[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query": [], "id": [], "score": []})


def nearest_neighbours(df: DataFrame, key: Column, vector: Column, is_query: Column, k: int = 10,
                       recall: float = 0.97) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): about the ``k`` nearest other rows of each query, nearest first.

    ``is_query`` is a condition on the column ``id``.  Every usable row is indexed; zero vectors and those that
    ``usable_vectors`` leaves out take no part.  Ties go to the smaller id; repeated ids count once.  Queries that
    found fewer than ``k`` rows, or the last of them beyond the reach of the tables, are searched again in all rows.
    """
    rows = usable_vectors(df, key, vector, allow_zero=False)
    tables = fit_tables(rows, k, recall=recall)
    if tables is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"),
                           F.lit(0.0).alias("score")).limit(0)
    count = range(len(tables.offsets))

    @F.pandas_udf("array<long>")
    def own_cells(vectors: pd.Series) -> pd.Series:
        points = np.stack(vectors.to_numpy())
        return pd.Series(list(np.stack([tables.cells(tables.places(points, t), t) for t in count], axis=1)))

    @F.pandas_udf("array<long>")
    def visited_cells(vectors: pd.Series) -> pd.Series:
        points = np.stack(vectors.to_numpy())
        return pd.Series([np.concatenate(c) for c in zip(*(tables.visits(points, t) for t in count))])

    def search(indexed: DataFrame, visits: DataFrame, few_cells: bool = False) -> DataFrame:
        found = search_blocks(indexed, visits, lambda r, q: _nearest(k, r, q), few_cells=few_cells)
        return best_results(found, k, largest=False)

    data, queries = without_spare_copies(rows, k + 1), rows.where(is_query)
    found = search(data.select(F.explode(own_cells("vector")).alias("cell"), "id", "vector"),
                   queries.select(F.explode(visited_cells("vector")).alias("cell"), "id", "vector")).checkpoint()
    settled = (
        found.groupBy("query_id").agg(F.count("*").alias("rows"), F.max("score").alias("last"))
        .where((F.col("rows") == k) & (F.col("last") <= tables.distance)).select("query_id")
    )
    missed = queries.join(settled, queries["id"] == settled["query_id"], "left_anti")
    everywhere = F.lit(0).cast("long").alias("cell")
    again = search(data.select(everywhere, "id", "vector"), missed.select(everywhere, "id", "vector"), few_cells=True)
    return found.join(settled, "query_id", "left_semi").union(again)
