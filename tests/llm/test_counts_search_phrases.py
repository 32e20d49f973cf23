"""Token counts, lexical search and phrase mining, against plain Python on made-up rows and on small tables."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import tokenizers
from pyspark.sql import functions as F

from strata.llm import collocations, lexical, queries, token_cache
from strata.session import read_table


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_counts(path, texts):
    own = tokenizers.Tokenizer.from_file(path)
    return {t: len(own.encode(t or "", add_special_tokens=False)) for t in set(texts)}


def test_token_counts_equal_the_library(spark, tokenizer_file, tmp_path, monkeypatch):
    long = "word  and\n\nmore 12 don't " * 300 + "x" * 500
    texts = ["Hello there", "Hello there", None, "", " ", "é ñ 漢字 \U0001f600", "a<|endoftext|>b", long, "hello there"]
    rows = [(i % 7, t, b"z") for i, t in enumerate(texts)] + [(None, "no key", b"z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest binary")
    own = token_cache.Tokenizer(tokenizer_file)
    want = library_counts(tokenizer_file, [t for _, t, _ in rows])
    expected = sorted((str(k), len((t or "").encode()), want[t]) for k, t, _ in rows)
    cache = str(tmp_path / "cache")

    def counted(docs):
        found = token_cache.count_tokens(docs, F.col("doc_id"), F.col("text"), own, cache)
        return sorted((str(r["key"]), r["n_bytes"], r["n_tokens"]) for r in found.collect())

    assert counted(docs) == expected
    stored = token_cache.stored_counts(spark, f"{cache}/{own.version}")
    assert stored.count() == len({t or "" for _, t, _ in rows})
    written = spark.read.parquet(f"{cache}/{own.version}").count()
    assert counted(docs) == expected  # from the cache alone
    assert spark.read.parquet(f"{cache}/{own.version}").count() == written
    monkeypatch.setattr(token_cache, "FEW", 0)
    more = docs.union(spark.createDataFrame([(99, "one new text", b"")], docs.schema))
    assert len(counted(more)) == len(expected) + 1
    assert spark.read.parquet(f"{cache}/{own.version}").count() == written + 1
    assert counted(docs.limit(0)) == []


def test_slices_count_like_the_whole_text(tokenizer_file):
    own = tokenizers.Tokenizer.from_file(tokenizer_file)
    rng = random.Random(4)
    for _ in range(60):
        text = "".join(rng.choices(["a", "B's", " ", "  ", "\n", "7", "é", ",", "<|endoftext|>", " "], k=80))
        parts = list(token_cache.slices(text, 9))
        assert "".join(parts) == text
        assert sum(len(own.encode(p, add_special_tokens=False)) for p in parts) == len(own.encode(text, add_special_tokens=False))


def test_other_tokenizers_count_too(spark, tmp_path):
    import sentencepiece

    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([("Some Text here",), ("some text here",), ("  two  spaces ",)], "text string")
    piece = os.path.join(folder, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=piece)
    got = token_cache.count_tokens(docs, F.col("text"), F.col("text"), token_cache.Tokenizer(piece), str(tmp_path)).collect()
    assert {r["key"]: r["n_tokens"] for r in got} == {r.text: len(model.encode(r.text)) for r in docs.collect()}
    word = os.path.join(folder, "word_bpe_49k.json")
    own = token_cache.Tokenizer(word)
    got = token_cache.count_tokens(docs, F.col("text"), F.col("text"), own, str(tmp_path), normalise=F.lower).collect()
    assert {r["key"]: r["n_tokens"] for r in got} == library_counts(word, [r.text for r in docs.collect()])
    assert token_cache.stored_counts(spark, f"{tmp_path}/{own.version}").count() == 2  # letter case does not matter to it


def slow_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_search(docs, items, k):
    counts = [(key, Counter(slow_terms(text))) for key, text in docs]
    counts = [(key, c, sum(c.values())) for key, c in counts if c]
    total, words = len(counts), sum(n for _, _, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(slow_terms(text))
    out = []
    for item, terms in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) for t in terms}
        scored = []
        for key, c, n in counts:
            m = 100 - 50 + (50 * n * total) // words
            score = sum(w * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m)) for t, w in weight.items())
            if score > 0 and key is not None:
                scored.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_terms, block_docs", [(200_000, 1024), (20, 3)])
def test_search_equals_scoring_every_document(spark, block_terms, block_docs):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["Été", "漢字", "B", "b", "7"]
    texts = [" -".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=rng.choice([3, 3, 9, 60])))
             for _ in range(300)]
    docs = [(i, t, 1) for i, t in enumerate(texts)] + [(900 + i, texts[5], 1) for i in range(30)]
    docs += [(1000, None, 1), (1001, "", 1), (1002, "., !", 1), (None, texts[5], 1)]
    items = [(i, " ".join(rng.choices(words, k=6)), 0) for i in range(12)] + [(3, "w1 w2", 0), (50, None, 0), (51, "unheard of", 0), (None, "w1", 0)]
    got = lexical.ranked_search(
        spark.createDataFrame(docs, "doc_id long, text string, score long"), F.col("doc_id"), F.col("text"),
        spark.createDataFrame(items, "item long, text string, key long"), F.col("item"), F.col("text"), k=8, block_terms=block_terms, block_docs=block_docs)
    want = slow_search([d[:2] for d in docs], [i[:2] for i in items if i[0] is not None], 8)
    assert sorted(map(tuple, got.collect())) == want
    assert len(want) > 80


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "id long, text string")
    for found, asked in ((docs.limit(0), docs), (docs, docs.limit(0)), (docs, docs.select("id", F.lit("other").alias("text")))):
        assert lexical.ranked_search(found, F.col("id"), F.col("text"), asked, F.col("id"), F.col("text")).collect() == []


def slow_collocations(rows, max_words=3, min_count=10, covered=50, top=2000):
    found, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, max_words + 1):
                found[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covering = defaultdict(int)
        for p, a in often.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covering[p[i:i + size]] = max(covering[p[i:i + size]], a)
        ranked = []
        for p, a in often.items():
            if 100 * covering[p] >= covered * a:
                continue
            score, cut = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("max_words, min_count, top", [(3, 10, 2000), (4, 3, 25)])
def test_collocations_equal_plain_counting(spark, max_words, min_count, top):
    rng = random.Random(8)
    words = [f"W{i}" for i in range(14)] + ["New York City", "New York", "é\x00 x", "ça va"]
    marks = [" "] * 12 + ["\t ", ". ", ",", "\n", "\r\n", " ! "]
    texts = ["".join(w + rng.choice(marks) for w in rng.choices(words, k=rng.choice([2, 8, 90]))) for _ in range(600)]
    rows = [(rng.choice(["en", "fr", None]), t, 0) for t in texts] + [("en", None, 0), ("de", "", 0), ("en", "go go go go " * 9, 0)] * 2
    docs = spark.createDataFrame(rows, "lang string, text string, words long")
    got = collocations.collocations(docs, F.col("lang"), F.col("text"), max_words, min_count, top=top)
    want = slow_collocations([r[:2] for r in rows], max_words, min_count, top=top)
    assert sorted(map(tuple, got.collect())) == want
    assert len(want) > 60


def test_phrases_when_words_share_an_id_at_first(spark):
    docs = spark.createDataFrame([("en", "a b c d e " * 10)], "lang string, text string")
    found, sizes, names = collocations.frequent_phrases(docs, F.col("lang"), F.col("text"), 2, 10, id_bits=4)
    words = {r.id: r.word.decode() for r in names.collect()}
    assert sorted(words.values()) == list("abcde")
    counts = {" ".join(words[i] for i in r.words): r.number for r in found.collect()}
    assert counts == {"a": 10, "b": 10, "c": 10, "d": 10, "e": 10, "a b": 10, "b c": 10, "c d": 10, "d e": 10}
    assert sizes.first().n == 50


def test_long_texts_are_split_alike_in_parts(monkeypatch):
    text = ("Some words. of é漢 " * 30 + "x" * 90 + " tail,end").encode()
    terms = [t for part in lexical.split_terms(text) for t in part]
    words = collocations._occurrences(text, collocations.WordIds(0))
    monkeypatch.setattr(lexical, "SLICE", 25)
    monkeypatch.setattr(collocations, "SLICE", 25)
    assert [t for part in lexical.split_terms(text) for t in part] == terms == [t.encode() for t in slow_terms(text.decode())]
    assert collocations._occurrences(text, collocations.WordIds(0)).tolist() == words.tolist()


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_registered_jobs_over_whole_tables(spark, tables, request, tokenizer_file):
    folder = request.getfixturevalue(tables)
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text").collect()
    want = library_counts(tokenizer_file, [d.text for d in docs])
    got = sorted(map(tuple, queries.document_token_counts(spark, folder).collect()))
    assert got == sorted((d.doc_id, len((d.text or "").encode()), want[d.text], want[d.text] > 512) for d in docs)
    items = read_table(spark, folder, "benchmark").select("item_id", "text").collect()
    got = sorted(map(tuple, queries.benchmark_search(spark, folder).collect()))
    assert got == slow_search([(d.doc_id, d.text) for d in docs], [tuple(i) for i in items if i.item_id is not None], 50)
    got = sorted(map(tuple, queries.document_collocations(spark, folder).collect()))
    assert got == slow_collocations([(d.lang, d.text) for d in docs])
