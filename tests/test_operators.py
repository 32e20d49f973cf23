"""Operators against brute-force versions, exact round trips and laws, on small rows built here."""

import datetime as dt
import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.delimited import Field, budget_load_verdicts, padded_load_verdicts, parse_records
from strata.operators.keyed import latest_per_key
from strata.operators.merge import upsert
from strata.operators.sampling import key_uniform, split_index
from strata.operators.stats import pairwise_corr_cov
from strata.operators.text import token_counts, word_counts
from strata.plans import retail_model as m
from strata.plans.retail import dump_changes


def test_latest_per_key_breaks_ties_deterministically(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2022, 1, 1), "a"), (1, dt.date(2022, 1, 1), "b"), (1, None, "z"), (2, None, "q")],
        "k int, d date, v string",
    )
    got = sorted(tuple(r) for r in latest_per_key(df, "k", "d", ["v"]).collect())
    assert got == [(1, dt.date(2022, 1, 1), "b"), (2, None, "q")]


def test_upsert_semantics(spark):
    t1, t2 = dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1)
    target = spark.createDataFrame(
        [(1, "old", t1, t1), (2, "keep", t1, t1)], "k int, v string, created_at timestamp, updated_at timestamp"
    )
    source = spark.createDataFrame([(1, None), (3, "new")], "k int, v string")
    got = {r.k: r for r in upsert(target, source, "k", ["v"], t2).collect()}
    assert got[1].v is None and got[1].created_at == t1 and got[1].updated_at == t2
    assert got[2].v == "keep" and got[2].updated_at == t1
    assert got[3].v == "new" and got[3].created_at == t2 and got[3].updated_at == t2


def test_enrichment_fails_on_two_profiles(spark):
    # Made-up customers and profiles for the test.
    customers = spark.createDataFrame(
        [(1, None, None, "A@x", None, None)],
        "client_id int, first_name string, last_name string, email string, registration_date date, state string",
    )
    profiles = spark.createDataFrame(
        [("a@x", "P", "Q", "S", None, "1"), ("A@X", "P", "Q", "S", None, "2"), ("a@x", "P", "Q", "S", None, "1")],
        "email string, first_name string, last_name string, state string, birth_date date, phone_number string",
    )
    with pytest.raises(Exception, match="several profiles"):
        m.enrichment_source(customers, profiles).collect()
    one = m.enrichment_source(customers, profiles.filter(F.col("phone_number") == "1")).collect()
    assert len(one) == 1 and one[0].first_name == "P" and one[0].phone_number == "1"


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["d1", "d2", "d3"]), st.sampled_from(["a", "b", None]), st.sampled_from(["x", None])),
    max_size=25,
)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy)
def test_dump_changes_is_multiset_difference(spark, rows):
    df = spark.createDataFrame(rows, "d string, a string, b string")
    got = Counter(tuple(r) for r in dump_changes(df, "d", ["a", "b"]).collect())
    dates = sorted({r[0] for r in rows})
    want = Counter()
    for prev, cur in zip(dates, dates[1:]):
        c = Counter(r[1:] for r in rows if r[0] == cur)
        p = Counter(r[1:] for r in rows if r[0] == prev)
        for key, n in (c - p).items():
            want[(cur, *key)] += n
    assert got == want


def test_keyed_uniform_matches_python(spark):
    import hashlib

    ids = list(range(50)) + [10**12]
    df = spark.createDataFrame([(i,) for i in ids], "sample_id bigint")
    got = {r[0]: r[1] for r in df.select("sample_id", key_uniform("sample_id", 42)).collect()}
    for i in ids:
        assert got[i] == int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) / 2**32


def test_split_parts_cover_input(spark):
    df = spark.range(2000).withColumnRenamed("id", "sample_id")
    parts = df.select(split_index("sample_id", [0.3, 0.4, 0.3], 7).alias("p")).groupBy("p").count().collect()
    counts = {r.p: r["count"] for r in parts}
    assert set(counts) == {0, 1, 2} and sum(counts.values()) == 2000
    assert 500 < counts[1] < 1100


def test_corr_with_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (None, 5.0)], "a double, b double")
    row = pairwise_corr_cov(df, ["a", "b"]).first()
    assert row.corr is None and row.cov == 0.0


def test_word_boundaries(spark):
    # Made-up text for the test.
    df = spark.createDataFrame([("éab Ab ab ab_c x1 y, the The",), (None,)], "t string")
    got = {r.word: r.occurrences for r in word_counts(df, "t").collect()}
    assert got == {"Ab": 1, "ab": 1, "y": 1, "the": 1, "The": 1}


def test_tokens_keep_empty(spark):
    df = spark.createDataFrame([(" TV  ",), (None,)], "p string")
    got = {r.token: r.occurrences for r in token_counts(df, "p").collect()}
    assert got == {"": 3, "TV": 1}


def test_padded_and_budget_loads(spark):
    # Made-up delimited lines for the test.
    lines = spark.createDataFrame(
        [("f1", "1|a|2008-01-01"), ("f1", "2|b"), ("f2", "3|c|2008-01-01|extra"), ("f3", "x|d|2008-01-01")],
        "file_name string, line string",
    )
    fields = [Field("id", "bigint"), Field("name", "string"), Field("day", "date", "yyyy-MM-dd")]
    rec = parse_records(lines, "|", fields)
    padded = {r.file_name: tuple(r)[1:] for r in padded_load_verdicts(rec, 3).collect()}
    assert padded == {"f1": (2, 1, "loaded"), "f2": (0, 0, "failed"), "f3": (0, 0, "failed")}
    budget = {r.file_name: tuple(r)[1:] for r in budget_load_verdicts(rec, 3, 1).collect()}
    assert budget == {"f1": (1, 0, "failed"), "f2": (1, 0, "failed"), "f3": (1, 0, "failed")}
    budget2 = {r.file_name: tuple(r)[1:] for r in budget_load_verdicts(rec, 3, 2).collect()}
    assert budget2["f1"] == (1, 1, "loaded")


def _percentile(values, p):
    v = sorted(values)
    pos = (len(v) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] if lo == hi else (hi - pos) * v[lo] + (pos - lo) * v[hi]


@settings(max_examples=12, deadline=None)
@given(
    a=st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e3, 1e3, allow_nan=False)), max_size=40),
    hot=st.integers(0, 30),
    values_per_task=st.sampled_from([3, 10, 200_000]),
)
def test_exact_percentiles_match_brute_force(spark, a, hot, values_per_task):
    from strata.operators.quantiles import exact_percentiles

    rows = [(x, 7.0) for x in a] + [(2.5, None)] * hot
    df = spark.createDataFrame(rows, "x double, y double")
    probs = [0.0, 0.2, 0.25, 0.5, 0.8, 1.0]
    got = exact_percentiles(df, ["x", "y"], probs, values_per_task=values_per_task, accuracy=100)
    for name, idx in (("x", 0), ("y", 1)):
        values = [r[idx] for r in rows if r[idx] is not None]
        for p, g in zip(probs, got[name]):
            if not values:
                assert g is None
            else:
                assert math.isclose(g, _percentile(values, p), rel_tol=1e-9, abs_tol=1e-9), (name, p)


def test_nutrient_facts_edge_rows(spark):
    from strata.plans import nutrients

    # Made-up food documents for the test.
    docs = spark.createDataFrame(
        [
            (1, [(10, "a", "t", None, "2020-01-02", [("N", 10.0, "G"), ("N", 50.0, "G"), ("N", None, "G")]),
                 (11, "b", "t", "C", "2020/01/02", []),
                 (12, "c", "t", "C", None, None)]),
            (2, [(10, "a", "t", None, "2021-02-03", [("K", 5.0, "MG"), ("K", 5.0, "MG"), ("Z", None, "X"), ("N", 51.0, "KJ")])]),
        ],
        nutrients.DOCUMENT_SCHEMA,
    )
    rows = nutrients.facts(docs).collect()
    assert len(rows) == 7
    by = {}
    for r in rows:
        by.setdefault((r.nutrientName, r.nutrientValue), []).append(r)
    n10 = by[("N", 10.0)][0]
    assert n10.nutrientLevel == "Low" and n10.publicationYear == 2020 and n10.normalizedNutrientValue == 0.0
    assert by[("N", 50.0)][0].nutrientLevel == "Medium"
    assert by[("N", 51.0)][0].nutrientLevel == "High" and by[("N", 51.0)][0].normalizedNutrientValue == 1.0
    assert by[("N", None)][0].nutrientLevel == "Low" and by[("N", None)][0].normalizedNutrientValue is None
    assert all(r.normalizedNutrientValue == 0.0 for r in by[("K", 5.0)])
    assert by[("Z", None)][0].normalizedNutrientValue == 0.0
    years = nutrients.items_per_year(nutrients.facts(docs))
    assert {r.publicationYear: r.foodItemCount for r in years.collect()} == {2020: 3, 2021: 4}


def test_latest_per_key_with_a_hot_key(spark):
    rows = [(7, dt.date(2022, 1, 1 + i % 28), f"v{i}") for i in range(3000)] + [(8, None, "x")]
    df = spark.createDataFrame(rows, "k int, d date, v string").repartition(8)
    got = {r.k: (r.d, r.v) for r in latest_per_key(df, "k", "d", ["v"]).collect()}
    best = max((r for r in rows if r[0] == 7), key=lambda r: (r[1], r[2]))
    assert got == {7: (best[1], best[2]), 8: (None, "x")}


@settings(max_examples=10, deadline=None)
@given(
    target=st.dictionaries(st.integers(0, 8), st.one_of(st.none(), st.sampled_from(["a", "b"])), max_size=6),
    source=st.dictionaries(st.integers(0, 8), st.one_of(st.none(), st.sampled_from(["a", "c"])), max_size=6),
)
def test_upsert_matches_dictionary_semantics(spark, target, source):
    t1, t2 = dt.datetime(2022, 1, 1), dt.datetime(2022, 3, 1)
    tdf = spark.createDataFrame([(k, v, t1, t1) for k, v in target.items()],
                                "k int, v string, created_at timestamp, updated_at timestamp")
    sdf = spark.createDataFrame([(k, v) for k, v in source.items()], "k int, v string")
    got = {r.k: (r.v, r.created_at, r.updated_at) for r in upsert(tdf, sdf, "k", ["v"], t2).collect()}
    want = {k: (v, t1, t1) for k, v in target.items()}
    for k, v in source.items():
        want[k] = (v, t1 if k in target else t2, t2)
    assert got == want


def test_exact_percentiles_with_infinities_and_many_ranges(spark):
    from strata.operators.quantiles import exact_percentiles

    values = [float(i) for i in range(200)] + [float("inf"), float("-inf"), float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.1, 0.5, 0.99, 1.0]
    got = exact_percentiles(df, ["x"], probs, values_per_task=7, accuracy=1000)["x"]
    s = sorted(values)
    for p, g in zip(probs, got):
        pos = (len(s) - 1) * p
        lo, hi = math.floor(pos), math.ceil(pos)
        want = s[lo] if lo == hi else (hi - pos) * s[lo] + (pos - lo) * s[hi]
        assert g == want or math.isclose(g, want), (p, g, want)


def test_expand_copies_splits_large_groups(spark):
    from strata.operators.keyed import expand_copies

    df = spark.createDataFrame([("hot", 25_000), ("one", 1), ("none", 0), ("neg", -3), ("edge", 10)],
                               "k string, n long")
    got = {r.k: r["count"] for r in expand_copies(df, "n", block=10).groupBy("k").count().collect()}
    assert got == {"hot": 25_000, "one": 1, "edge": 10}
    assert expand_copies(df, "n", block=10).columns == ["k", "n"]


def test_duplicates_of_larger_tables_are_counted_by_more_tasks(spark):
    from strata.operators.keyed import duplicate_rows

    rows = spark.range(3000).selectExpr("if(id % 3 = 0, NULL, id) AS a", "id % 1500 AS b")
    found = duplicate_rows(rows, ["a", "b"], rows_per_task=100)
    assert found.rdd.getNumPartitions() == 30
    assert sorted((r.a, r.b, r.copies) for r in found.collect()) == [(None, b, 2) for b in range(0, 1500, 3)]
