"""Films that rental customers may like, from what customers with similar choices rented.

Who knows which film is a large sparse matrix.  Its product with itself counts shared customers, and its product with the
resulting similarities scores films.  Both products touch only the pairs that occur.  The similarities are cut into tiles
of bounded size, and a customer's films go only to the tiles that hold films similar to them.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import read_table

TILE = 2048
CELLS = 1 << 20


def _part(column: str, parts):
    return F.pmod(F.xxhash64(column), parts).cast("int")


def known_films(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each customer with every film of which they rented a copy, once."""
    per_copy = rental.select("customer_id", "inventory_id").distinct()
    return per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id").select("customer_id", "film_id").distinct().dropna()


def _shared(known: DataFrame, tile: int) -> DataFrame:
    """(film_id, other_id, customers) for films of which the first has the lower id, with the number who know both.

    The films of a customer who knows more than ``tile`` are dealt into parts, which are paired by different tasks.
    """
    parts = F.ceil(F.count("*").over(Window.partitionBy("customer_id")) / tile)
    dealt = known.withColumn("parts", parts).withColumn("part", _part("film_id", F.col("parts")))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)))
    dealt = dealt.select("customer_id", "film_id", "part", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
    other = dealt.withColumnsRenamed({"film_id": "other_id", "part": "other_part"})
    pairs = dealt.join(other, ["customer_id", "low", "high"]).where(
        (F.col("film_id") < F.col("other_id")) & ((F.col("low") == F.col("high")) | (F.col("part") != F.col("other_part"))))
    return pairs.groupBy("film_id", "other_id").agg(F.count("*").alias("customers"))


def film_similarities(known: DataFrame, tile: int = TILE) -> DataFrame:
    """(film_id, other_id, similarity) in both directions for films that at least two customers both know.

    Similarity is the number of those customers by the root of the product of both films' customers.
    """
    shared = _shared(known, tile).where("customers > 1")
    known_by = known.groupBy("film_id").agg(F.count("*").alias("known_by"))
    other = known_by.select(F.col("film_id").alias("other_id"), F.col("known_by").alias("other_by"))
    scored = shared.join(known_by, "film_id").join(other, "other_id").select(
        "film_id", "other_id", (F.col("customers") / F.sqrt(F.col("known_by") * F.col("other_by"))).alias("similarity"))
    both = F.array(F.struct("film_id", "other_id"), F.struct(F.col("other_id").alias("film_id"), F.col("film_id").alias("other_id")))
    return scored.select(F.inline(both), "similarity")


def _tiles(similar: DataFrame, cells: int) -> DataFrame:
    """(film_id, tile): tiles of about ``cells`` similarities.

    Films whose best connected neighbour is the same share a tile if it can hold them, so customers need few tiles.
    """
    tiles = max(1, ceil(similar.count() / cells))
    links = similar.groupBy("film_id").agg(F.count("*").alias("links"))
    other = links.select(F.col("film_id").alias("other_id"), F.col("links").alias("other_links"))
    leaders = similar.join(other, "other_id").groupBy("film_id").agg(
        F.count("*").alias("links"), F.max(F.struct("other_links", "other_id")).alias("best"))
    own = F.struct(F.col("links").alias("other_links"), F.col("film_id").alias("other_id"))
    leaders = leaders.select("film_id", "links", F.greatest("best", own)["other_id"].alias("leader"))
    spread = leaders.groupBy("leader").agg(F.ceil(F.sum("links") / cells).alias("spread"))
    return leaders.join(spread, "leader").select(
        "film_id", F.pmod(_part("leader", F.lit(tiles)) + _part("film_id", F.col("spread")), F.lit(tiles)).alias("tile"))


def _best(k: int, cells: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def best(known: pd.DataFrame, similar: pd.DataFrame) -> pd.DataFrame:
        """The tile's ``k`` best films for each of its customers."""
        if known.empty or similar.empty:
            return pd.DataFrame({"customer_id": [], "film_id": [], "score": []})
        known, similar = known.sort_values(["customer_id", "film_id"]), similar.sort_values(["other_id", "film_id"])
        films, column = np.unique(similar["film_id"], return_inverse=True)
        similarity, others = similar["similarity"].to_numpy(), similar["other_id"].to_numpy()
        first = np.searchsorted(others, known["film_id"])
        links = np.searchsorted(others, known["film_id"], side="right") - first
        place = pd.Index(films).get_indexer(known["film_id"])
        customers, begin, customer = np.unique(known["customer_id"], return_index=True, return_inverse=True)
        # Customers are scored in turns of about ``cells`` additions and scores.
        turn = np.cumsum(np.add.reduceat(links, begin) + len(films)) // cells
        starts = np.flatnonzero(np.append(True, turn[1:] != turn[:-1]))
        found = []
        for low, high in zip(starts, np.append(starts[1:], len(customers))):
            rows = slice(begin[low], begin[high] if high < len(customers) else len(known))
            line, n = (customer[rows] - low) * len(films), links[rows]
            link = np.arange(n.sum()) + np.repeat(first[rows] - np.cumsum(n) + n, n)
            scores = np.bincount(np.repeat(line, n) + column[link], similarity[link], (high - low) * len(films))
            scores[(line + place[rows])[place[rows] >= 0]] = 0
            cell = np.flatnonzero(scores)
            score, row = scores[cell].round(6), cell // len(films)
            order = np.lexsort((cell, -score, row))  # films ascend within a row
            rank = np.arange(len(order)) - np.searchsorted(row, row)  # rows keep their places when sorted
            top = order[(rank < k) & (score[order] > 0)]
            found.append(pd.DataFrame({"customer_id": customers[low + row[top]], "film_id": films[cell[top] % len(films)], "score": score[top]}))
        return pd.concat(found)

    return best


def recommend(known: DataFrame, k: int = 5, tile: int = TILE, cells: int = CELLS) -> DataFrame:
    """For every customer the ``k`` films they don't know with the highest scores above 0: (customer_id, rank, film_id, score).

    A film's score is the sum of its similarities to the films that the customer knows, to six decimals; equal scores are
    ranked by film id.  ``cells`` bounds the similarities and the customers' films that a task holds.
    """
    known = known.checkpoint()
    similar = film_similarities(known, tile).checkpoint()
    tiles = _tiles(similar, cells).checkpoint()
    columns = similar.join(tiles, "film_id")
    # A known film is needed where it has similar films, and in its own tile, which must not recommend it.
    needed = columns.select(F.col("other_id").alias("film_id"), "tile").union(tiles.select("film_id", "tile")).distinct()
    rows = known.join(needed, "film_id")
    blocks = F.broadcast(rows.groupBy("tile").agg(F.ceil(F.count("*") / cells).cast("int").alias("blocks")).checkpoint())
    rows = rows.join(blocks, "tile").select(
        "customer_id", "film_id", F.col("tile").alias("tile"), _part("customer_id", F.col("blocks")).alias("block"))
    columns = columns.join(blocks, "tile").select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")).drop("blocks")
    best = rows.groupBy("tile", "block").cogroup(columns.groupBy("tile", "block")).applyInPandas(
        _best(k, cells), "customer_id long, film_id long, score double")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "film_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("customer_id", "rank", "film_id", "score")


def film_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five films for every rental customer that they haven't rented yet."""
    known = known_films(read_table(spark, tables_dir, "rental"), read_table(spark, tables_dir, "inventory"))
    titles = read_table(spark, tables_dir, "film").select("film_id", "title")
    return recommend(known).join(titles, "film_id", "left").select("customer_id", "rank", "film_id", "title", "score")


FILM_RECOMMENDATIONS_SQL = """
WITH known AS (
  SELECT DISTINCT customer_id, film_id FROM rental JOIN inventory USING (inventory_id) WHERE customer_id IS NOT NULL AND film_id IS NOT NULL),
sizes AS (SELECT film_id, count(*) AS n FROM known GROUP BY film_id),
shared AS (
  SELECT a.film_id, b.film_id AS other_id, count(*) AS n FROM known a JOIN known b USING (customer_id)
  WHERE a.film_id <> b.film_id GROUP BY ALL HAVING count(*) > 1),
alike AS (
  SELECT s.film_id, s.other_id, s.n / sqrt(a.n * b.n) AS similarity
  FROM shared s JOIN sizes a ON a.film_id = s.film_id JOIN sizes b ON b.film_id = s.other_id),
scores AS (
  SELECT customer_id, s.film_id, round(sum(similarity), 6) AS score FROM known k JOIN alike s ON k.film_id = s.other_id
  WHERE NOT EXISTS (FROM known o WHERE o.customer_id = k.customer_id AND o.film_id = s.film_id) GROUP BY ALL)
SELECT customer_id, CAST(row_number() OVER best AS INT) AS rank, film_id, title, score FROM scores LEFT JOIN film USING (film_id)
WHERE score > 0 WINDOW best AS (PARTITION BY customer_id ORDER BY score DESC, film_id) QUALIFY rank <= 5
"""
