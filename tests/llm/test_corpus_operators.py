"""Operators that compare rows with each other, against brute force on made-up rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from strata.llm import ann, repeats, simhash, suffixes, topk
from strata.llm.components import connected_components


def slow_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_connected_components(spark):
    rng = random.Random(2)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(200)] + [(n, n + 1) for n in range(400, 460)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a != b and a is not None]
    assert got == smallest_reachable({n for p in real for n in p}, real)


@pytest.mark.parametrize("list_rows", [4096, 3])
def test_fingerprint_links_connect_all_near_prints(spark, list_rows):
    rng = random.Random(6)
    prints = set()
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(12):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
            prints.add(base)
    signed = sorted(p - 2**64 if p >> 63 else p for p in prints)
    near = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(df, 3, list_rows).collect()]
    assert smallest_reachable(signed, links) == smallest_reachable(signed, near)
    assert len(near) > 50


def test_near_duplicate_components(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    base = rng.choices(words, k=400)
    texts = [" ".join(base), " ".join([*base[:-1], "End"]), "Some other TEXT\x0bhere", "some other text here", None, "", " \n", "é"]
    texts += [" ".join(rng.choices(words, k=60)) for _ in range(20)]
    rows = [(50 - i, t, 0) for i, t in enumerate(texts)] + [(50, texts[0], 0), (None, texts[2], 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component long")
    got = simhash.near_duplicates(df, F.col("doc_id"), F.col("text")).collect()
    prints = {t: slow_fingerprint(t or "") for _, t, _ in rows}
    keys = {}
    for k, t, _ in rows:
        keys.setdefault(prints[t], []).append(k)
    names = sorted(keys)
    joined = smallest_reachable(names, [(a, b) for a in names for b in names if a < b and (a ^ b).bit_count() <= 3])
    want = {}
    for p in names:
        want.setdefault(joined[p], []).extend(k for k in keys[p] if k is not None)
    assert sorted((str(r.key), r.fingerprint % 2**64, r.component) for r in got) == sorted(
        (str(k), prints[t], min(want[joined[prints[t]]])) for k, t, _ in rows)


def test_deep_shallow_sort():
    rng = random.Random(3)
    for _ in range(100):
        base = bytes(rng.choices(b"abc", k=60))
        strings = [bytes(rng.choices(b"ab\0", k=rng.choice([0, 3, 30, 60]))) for _ in range(15)]
        strings += [base[:rng.randint(20, 60)] + bytes(rng.choices(b"ab", k=rng.randint(0, 5))) for _ in range(15)]
        groups = np.array([rng.randint(0, 2) for _ in strings])
        order, prefix = suffixes.deep_shallow_sort(groups, strings)
        assert sorted(order) == list(range(len(strings)))
        for i, shared in enumerate(prefix):
            if i == 0 or groups[order[i]] != groups[order[i - 1]]:
                assert shared == -1
            else:
                assert shared == len(os.path.commonprefix([strings[order[i - 1]], strings[order[i]]]))


def brute_repeats(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for b in raw:
        for i in range(len(b) - length + 1):
            seen[b[i:i + length]] = seen.get(b[i:i + length], 0) + 1
    out = []
    for b in raw:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.view(np.int8), [0])))).tolist()
        out.append((len(b), list(zip(edges[::2], edges[1::2])), hashlib.sha256(kept).hexdigest(), kept))
    return out


@pytest.mark.parametrize("group_rows", [100_000, 3])
def test_repeats_equal_brute_force(spark, group_rows):
    rng = random.Random(5)
    base = "".join(rng.choices("abcdefgh é", k=300))
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(0, 6)):
            kind, at = rng.random(), rng.randint(0, 250)
            parts.append(base[at:at + rng.randint(10, 120)] if kind < 0.5 else "xy" * rng.randint(5, 80) if kind < 0.6
                         else "z" * rng.randint(5, 90) if kind < 0.7 else "".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 60))))
        texts.append("".join(parts))
    texts += [texts[3], texts[3], "", None, "short"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, one int").repartition(3)
    found = repeats.remove_repeats(df, F.col("doc_id"), F.col("text"), 40, with_bytes=True, group_rows=group_rows).collect()
    got = {r.key: (r.n_bytes, [tuple(s) for s in r.spans], r.kept_sha256, bytes(r.kept)) for r in found}
    assert got == dict(enumerate(brute_repeats(texts, 40)))


def test_repeats_shuffle_the_texts_once_for_both_joins(spark):
    df = spark.range(50).select("id", F.concat(F.lit("a passage that each of the texts holds once " * 3), F.col("id")).alias("text"))
    found = repeats.remove_repeats(df, F.col("id"), F.col("text"), 40)
    assert len(found.collect()) == 50
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_texts_longer_than_a_block_are_read_in_slices(monkeypatch):
    rng = random.Random(8)
    text = "".join(rng.choices("abcdef", k=5000)).encode()
    whole = repeats._text_anchors(text, 60, 15)
    monkeypatch.setattr(repeats, "BLOCK", 500)
    places, grams, _ = repeats._text_anchors(text, 60, 15)
    assert places.tolist() == whole[0].tolist() and grams.tolist() == whole[1].tolist()


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(900, 12)).round(3)
    points[100:400] = points[100]  # one very common vector
    rows = [(i, [float(x) for x in p], 0.5) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 12), (2003, [float("nan")] * 12), (2004, [None] * 12), (2005, [1.0] * 3), (None, [1.0] * 12)]
    return points, spark.createDataFrame(rows + [(*o, 0.5) for o in odd], "vec_id long, embedding array<double>, score double")


def test_neighbours_reach_the_wanted_recall(vectors):
    points, df = vectors
    found = {}
    for r in ann.nearest_neighbours(df, F.col("vec_id"), F.col("embedding"), F.col("id") % 10 == 0, k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    for q in range(0, 900, 10):
        apart = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        apart[q] = np.inf
        best = np.lexsort((np.arange(900), apart))[:10].tolist()
        own = [found[q][r] for r in sorted(found[q])]
        assert own == sorted(own, key=lambda x: (x[1], x[0])) and all(s == pytest.approx(apart[v]) for v, s in own)
        hits += len(set(best) & {v for v, _ in own})
    assert hits / 900 >= 0.9
    assert found[100][1] == (101, 0.0) and found[200][1] == (100, 0.0)


@pytest.mark.parametrize("jitter", [0.0, 1e-6])
def test_many_copies_do_not_hide_the_neighbours_of_other_vectors(spark, jitter):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(800, 12))
    points[:480] = np.repeat(points[:16], 30, axis=0) + jitter * rng.normal(size=(480, 12))
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {}
    for r in ann.nearest_neighbours(df, F.col("vec_id"), F.col("embedding"), F.col("id") % 8 == 0, k=10).collect():
        found.setdefault(r.query_id, []).append(r.score)
    hits = 0
    for q in range(480, 800, 8):
        apart = np.sort(np.sqrt(((points - points[q]) ** 2).sum(axis=1)))[1:11]
        assert len(found[q]) == 10
        hits += sum(s <= apart[-1] + 1e-9 for s in found[q])
    assert hits >= 0.9 * 400


def test_all_vectors_alike(spark):
    df = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<double>")
    found = ann.nearest_neighbours(df, F.col("vec_id"), F.col("embedding"), F.col("id") == 2, k=3).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in found) == [(1, 0, 0.0), (2, 1, 0.0), (3, 3, 0.0)]


def test_largest_products_are_exact(vectors):
    points, df = vectors
    whole = np.vstack([np.floor(points * 256), np.zeros((1, 12))])
    ids = np.array([*range(900), 2002])
    steps = F.transform("embedding", lambda x: F.floor(F.when(~F.isnan(x), x) * 256).cast("double"))
    found = {}
    for r in topk.largest_inner_products(df, F.col("vec_id"), steps, F.col("id") % 7 == 0, k=5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == {int(i) for i in ids if i % 7 == 0}
    for q in found:
        score = whole @ whole[ids == q][0]
        score[ids == q] = -np.inf
        best = np.lexsort((ids, -score))[:5]
        assert [found[q][r + 1] for r in range(5)] == [(ids[b], score[b]) for b in best]


@pytest.mark.parametrize("search", [ann.nearest_neighbours, topk.largest_inner_products])
def test_repeated_rows_take_no_places(spark, search):
    points = np.random.default_rng(7).normal(size=(60, 4)).round(2)
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    once, twice = (sorted(search(d, F.col("vec_id"), F.col("embedding"), F.col("id") % 9 == 0, k=5).collect()) for d in (df, df.union(df)))
    assert len(once) == 35 and twice == once


def test_searches_over_few_or_no_vectors(vectors):
    _, df = vectors
    for search in (ann.nearest_neighbours, topk.largest_inner_products):
        for rows, count in ((df.limit(0), 0), (df.where("vec_id = 1"), 0), (df.where("vec_id in (1, 2, 3)"), 6)):
            assert search(rows, F.col("vec_id"), F.col("embedding"), F.col("id") > 0).count() == count
