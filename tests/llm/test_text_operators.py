"""Operators on single texts, against plain versions and on held-out rows.  All texts here are made up."""

import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from strata.llm import bpe, html_text, language, mixing, pii, quality
from strata.llm.queries import rank_file

ODD = [(1, None), (2, ""), (3, "  \n\t "), (4, "12 34 !!"), (5, "word"), (5, "word"), (None, "no key here")]


@pytest.fixture(scope="module")
def odd_texts(spark):
    rows = [(k, t, 1.0, "x", "y") for k, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, key string, ids string")


def test_language_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.fit_language_model(docs.where("not held"), F.col("text"), F.col("lang"))
    rows = docs.where("held").select("lang", language.identify_language(model, F.col("text")).alias("p")).collect()
    assert np.mean([r.lang == r.p.language for r in rows]) > 0.98
    assert np.mean([r.p.accepted for r in rows]) > 0.98


def test_language_of_odd_texts(spark, odd_texts):
    model = language.train([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 5)
    found = [tuple(r.p) for r in odd_texts.select(language.identify_language(model, F.col("text")).alias("p")).collect()]
    assert found[:4] == [("und", 0.0, False)] * 4
    assert all(f[0] in ("en", "de") and 0 <= f[1] <= 1 for f in found[4:])
    unknown = language.fit_language_model(odd_texts.limit(0), F.col("text"), F.col("key"))
    assert {tuple(r.p) for r in odd_texts.select(language.identify_language(unknown, F.col("text")).alias("p")).collect()} == {("und", 0.0, False)}


def test_language_prediction_does_not_depend_on_neighbours():
    model = language.train([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 5)
    texts = ["the dog", "", "die katze ist da", "x" * 5000, "the"]
    together = language.predict(model, texts)[1]
    alone = [language.predict(model, [t])[1][0] for t in texts]
    assert np.allclose(together, alone, atol=1e-9)


def test_quality_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    rows = [(r.doc_id, r.text, r.quality) for r in docs.collect()]
    held = [zlib.crc32(str(k).encode()) % 5 == 0 for k, _, _ in rows]
    model = quality.train([(t, q) for (_, t, q), h in zip(rows, held) if not h])
    scores = quality.quality_scores(model, [t for (_, t, _), h in zip(rows, held) if h])
    labels = np.array([q for (_, _, q), h in zip(rows, held) if h])
    assert np.mean((scores >= 0.3) == (labels == 1)) > 0.95


def test_quality_of_odd_texts_and_one_sided_labels(spark, odd_texts):
    model = quality.train([("A good line of text.", 1), ("BAD!! BAD!! BAD!!", 0)] * 4)
    scores = [r[0] for r in odd_texts.select(quality.score_quality(model, F.col("text"))).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert scores[0] == pytest.approx(scores[1])
    flat = quality.train([("only good", 1)])
    assert quality.quality_scores(flat, ["a", ""]) == pytest.approx([0.3, 0.3])


def plain_reference(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.sub("[ -]", "", m[0])][::-1]
        if 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_plain_personal_data_equals_the_patterns():
    rng = random.Random(4)
    texts = ["".join(rng.choices("a1@.@+ -2(3).9%0123456789", k=rng.randint(0, 50))) for _ in range(20_000)]
    texts += ["5500 0000 0000 0004", "9" * 5000, "a." * 3000 + "@b.c", "@" * 50]
    assert all(pii.plain_spans(t) == plain_reference(t) for t in texts)


def test_disguised_personal_data(spark):
    # made up for this test
    texts = ["my mail is peter.pan [at] neverland.example.com ok", "ring (555) 555-0199 today", None, "",
             'key A8E5949719B6B82BC439E9329B"!! AND!! SO!! ON!! 12', "on 2021-05-06 at 10:30 we met. 17 came.", "see é a@b.org, or +1 (301) 555-0346"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = df.select("text", pii.personal_data(F.col("text")).alias("s"), pii.redact(F.col("text")).alias("r")).collect()
    spans = [[(s.kind, r.text[s.start:s.end], s.added) for s in r.s] for r in rows]
    assert spans == [[("email", "peter.pan [at] neverland.example.com", True)], [("phone", "(555) 555-0199", True)], [], [], [], [],
                     [("email", "a@b.org", False), ("phone", "+1 (301) 555-0346", False)]]
    assert [r.r for r in rows][2:] == [None, "", texts[4], texts[5], "see é <email>, or <phone>"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.Ranks(rank_file())


def test_tokens_equal_the_library_and_decode_to_the_text(spark, ranks, odd_texts):
    encoding = bpe.codec(ranks).encoding
    rng = random.Random(9)
    words = ["the", "x" * 700, "don't", "  ", "\n\n", "été", "42", "...", " \t", "🙂", "<|endoftext|>", "'ll", "中文"]
    long = [" ".join(rng.choices(words, k=900)) for _ in range(3)] + ["".join(rng.choices(words, k=500)), "y" * 3000]
    rows = ODD + [(100 + i, t) for i, t in enumerate(long + long[:1])] + [(100, long[0])]
    df = spark.createDataFrame([(k, t, "extra") for k, t in rows], "doc_id long, text string, ids string")
    found = bpe.encode_documents(df, F.col("doc_id"), F.col("text"), ranks, long_chars=1000, overlap=8)
    got = found.select("key", "ids", bpe.decode_ids(spark, F.col("ids"), ranks).alias("raw")).collect()
    want = sorted((str(k), encoding.encode_ordinary(t or ""), (t or "").encode()) for k, t in rows)
    assert sorted((str(r.key), r.ids, bytes(r.raw)) for r in got) == want


def test_chunks_meet_at_pre_token_boundaries(ranks):
    codec = bpe.codec(ranks)
    text = "a few words, don't  \n\n split   them 123 456! " * 40 + "z" * 500 + " end"
    starts = {m.start() for m in regex.finditer(ranks.pattern, text)} | {len(text)}
    for chunk, overlap in ((20, 1), (64, 8), (300, 50)):
        pieces = codec.pieces(text, chunk, overlap)
        assert len(pieces) > 3 and {b for _, b in pieces} <= starts
        assert codec.encode(text, chunk, overlap).tolist() == codec.encoding.encode_ordinary(text)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/a>Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<div id="post-%d" class="story s%d"><h2>Title &amp; more</h2><p>First <b>bold</b>&nbsp;text<br>goes on<p>Second &lt;one&gt;.
<!-- <p>hidden</p> --><form><input>Send</form><ul><li>item</ul></div><div class="comments"><p>I liked this very much, and I write a
lot about it, much more than there is in the article itself, because I can.</p></div><footer>Imprint</footer></body></html>"""


def test_main_text_of_a_page_with_everything_around_it(spark):
    story = "Title & more\n\nFirst bold text goes on\n\nSecond <one>.\n\nitem"
    rows = [(i, f"http://News.example.org/{i}", PAGE % (i, i)) for i in range(4)]
    rows += [(10, "http://news.example.org/x", None), (11, None, "<p>alone"), (12, "nonsense", ""),
             (13, "http://news.example.org/short", "<html><body><div class='story s7'><p>tiny</p></div><div class=box><p>" + "wide " * 50 + "</p></div>"),
             (0, "http://News.example.org/0", PAGE % (0, 0))]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    for limit in (1 << 24, 0):
        found = html_text.extract_main_text(df, F.col("page_id"), F.col("url"), F.col("html"), broadcast_bytes=limit).collect()
        texts = {r.key: r.text for r in found}
        assert len(found) == len(rows)
        assert texts == {0: story, 1: story, 2: story, 3: story, 10: "", 11: "alone", 12: "", 13: "tiny"}


LONG = "Running text of the article goes on and on. " * 8


@pytest.mark.parametrize("page, want", [
    (f'<div class="layout has-sidebar"><article><h1>T</h1><p>{LONG}</article><div class="sidebar"><p>Other</div></div>', ["T", LONG]),
    (f'<div class="page sidebar-right"><article><h1>T</h1><p>{LONG}</article><nav><a href=/>Home</a></nav></div>', ["T", LONG]),
    (f'<form id="all"><div class="text"><h1>T</h1><p>{LONG}</div><div class="share">Share</div></form>', ["T", LONG]),
    (f'<article><h2 id="related-work">Related</h2><p>{LONG}<section id="discussion"><p>We discuss</section><p class="notice-period">Ten days'
     f'<div class="related-posts"><p>Other</div></article>', ["Related", LONG, "We discuss", "Ten days"]),
    (f'<article><p>{LONG}</article><div id="comments"><article class="comment-body"><p>{LONG * 3}</article></div>', [LONG]),
    ('<div class="cookie-notice">We use cookies</div><footer>Imprint</footer>', []),
])
def test_names_do_not_hide_the_article(page, want):
    html = f"<html><body>{page}</body></html>"
    assert html_text.main_text(html, html_text.best_container(html_text.read_blocks(html))[0]) == "\n\n".join(w.strip() for w in want)


@pytest.mark.parametrize("page, want", [
    (f'<article><h1>T</h1><p>Intro<div class="content"><p>{LONG}</div></article>', ["T", "Intro", LONG]),
    (f'<div class="post"><h1>T</h1><p>Intro<div class="content"><p>{LONG}</div></div><div class="box"><p>Other</div>', ["T", "Intro", LONG]),
    (f'<article><p>Before<ul><li>{LONG}<li>{LONG}</ul><p>After</article>', ["Before", LONG, LONG, "After"]),
    (f'<div class="post"><p>Before<table><tr><td><p>{LONG}</table><p>After</div>', ["Before", LONG, "After"]),
])
def test_the_whole_article_is_kept(page, want):
    html = f"<html><body>{page}</body></html>"
    assert html_text.main_text(html, html_text.best_container(html_text.read_blocks(html))[0]) == "\n\n".join(w.strip() for w in want)


def test_mixing_reaches_the_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    targets = {"en": 0.4, "de": 0.3, "fr": 0.2, "es": 0.1}
    rows = mixing.mixing_rates(docs, F.col("doc_id"), F.col("text"), F.col("lang"), targets).collect()
    use = np.array([r.rate * r.tokens for r in rows]) @ np.array([r.chances for r in rows])
    assert len(rows) == docs.count() and min(r.rate for r in rows) >= 0
    assert use / use.sum() == pytest.approx([targets[d] for d in rows[0].domains], abs=0.01)
    assert use.sum() == pytest.approx(sum(r.tokens for r in rows), rel=0.01)


def test_mixing_of_odd_rows(odd_texts):
    rows = mixing.mixing_rates(odd_texts, F.col("doc_id"), F.col("text"), F.lit(None).cast("string")).collect()
    assert sorted(map(str, (r.key for r in rows))) == sorted(str(k) for k, _ in ODD) and {r.rate for r in rows} == {1.0}


@pytest.mark.parametrize("page", [
    "<div>a" * 20000, "<div>a" * 20000 + "</div>" * 20000, "<div class=ad>a" * 20000, "<form>" * 20000 + "a<p>b", "<b " * 350000,
    "<b " * 300000 + "' >x", "<p '>'" * 20000 + "'", "<!--" * 250000, "<script>" * 100000])
def test_malformed_pages_take_linear_time(page):
    """Made-up pages of nested or unclosed markup; quadratic work would take minutes."""
    start = time.process_time()
    html_text.main_text(page, None)
    assert time.process_time() - start < 10


def test_markup_in_quotes_and_unclosed_tags():
    page = "<body><div><p title='a > b'>One two</p><p data-x=\"it's\">three <i>four</i></p>five < six <!-- > --> seven</div></body>"
    assert html_text.main_text(page, None) == "One two\n\nthree four\n\nfive < six seven"
    deep = "<article>" + "<div>" * 2000 + "<p>deep</p>" + "</div>" * 2000 + "<p>after</p></article>"
    assert html_text.main_text(deep, None) == "deep\n\nafter"


def test_every_labelled_text_shapes_the_quality_model(spark):
    """Texts made up for the test: one bad text among many good ones moves the model, and groups agree with all pairs."""
    texts = [(i, f"A plain sentence, number {i}, with some words." if i % 3 else f"BUY {i} !!! NOW {i} !!!", int(i % 3 > 0)) for i in range(900)]
    rows = spark.createDataFrame(texts, "id long, text string, label int")

    def fit(df):
        return quality.fit_quality_model(df, F.col("id"), quality.text_statistics(F.col("text")), F.col("label"), group=100)

    model, whole = fit(rows), quality.train([(t, q) for _, t, q in texts])
    assert np.allclose(model.mean, whole.mean) and np.allclose(model.scale, whole.scale)
    assert np.corrcoef(model.weights, whole.weights)[0, 1] > 0.99
    scored = rows.select("label", quality.score_quality(model, F.col("text")).alias("a"),
                         quality.score_statistics(model, quality.text_statistics(F.col("text"))).alias("b")).collect()
    assert all(abs(r.a - r.b) < 1e-6 and (r.a >= 0.3 - 1e-9) == (r.label == 1) for r in scored)
    assert not np.allclose(fit(rows.where("id != 0")).mean, model.mean, rtol=1e-9, atol=0)
