"""Film recommendations do not depend on how the work is cut into tiles."""

from math import sqrt

from strata.plans.recommendations import _tiles, film_similarities, known_films, recommend


def test_tiles_do_not_change_the_scores(spark):
    pairs = [(c, f) for c in range(40) for f in range(30) if (c * 7 + f * f) % 5 < 2 or c == 0 and f < 25]
    known = spark.createDataFrame(pairs, "customer_id long, film_id long")
    films = {f: {c for c, g in pairs if g == f} for f in range(30)}

    def similarity(f, g):
        both = len(films[f] & films[g])
        return both / sqrt(len(films[f]) * len(films[g])) if both > 1 else 0

    wanted = set()
    for customer in range(40):
        mine = [f for f in films if customer in films[f]]
        scores = sorted((-round(sum(similarity(f, g) for g in mine), 6), f) for f in films if f not in mine)
        wanted |= {(customer, rank, f, -score) for rank, (score, f) in enumerate(scores[:3], 1) if score < 0}
    for tile, cells in ((7, 100), (2048, 1 << 20)):
        assert set(map(tuple, recommend(known, 3, tile, cells).collect())) == wanted


def test_unknown_copies_and_empty_tables(spark):
    rental = spark.createDataFrame([(1, 10), (1, 10), (1, 99), (None, 10), (2, None)], "customer_id long, inventory_id long")
    inventory = spark.createDataFrame([(10, 5), (11, None)], "inventory_id long, film_id long")
    known = known_films(rental, inventory)
    assert [tuple(r) for r in known.collect()] == [(1, 5)]
    assert recommend(known).count() == recommend(known.limit(0)).count() == 0


def test_customers_go_only_to_tiles_with_films_like_theirs(spark):
    """Circles of customers and films without links between them: more circles need more tiles, but no more of them a customer."""
    for circles in (4, 16):
        known = spark.range(circles * 20).selectExpr("id AS customer_id", "explode(sequence(0, 5)) AS i").selectExpr(
            "customer_id", "floor(customer_id / 20) * 10 + (customer_id + i) % 10 AS film_id").checkpoint()
        similar = film_similarities(known).checkpoint()
        tiles = _tiles(similar, 90)
        assert similar.count() == circles * 90 and tiles.select("tile").distinct().count() > circles / 3
        needed = similar.join(tiles, "film_id").select("other_id", "tile").distinct()
        assert needed.count() == circles * 10
