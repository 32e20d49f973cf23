"""The corpus pipeline on made-up documents, odd rows included."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import bpe
from strata.llm.queries import rank_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string"


def made_up_documents():
    english, german = "the cat sat on the mat and looked at the {} dog", "der hund lag auf der matte und sah die {} katze an"
    rows = [(i, (english if i % 3 else german).format(f"w{i} v{i * i} u{i + 7}"), "en" if i % 3 else "de", "s", 1, "k") for i in range(60)]
    rows += [(100, rows[1][1], "en", "s", 1, "k"), (101, None, "en", None, None, None), (102, "", None, "s", 0, "k"), (103, "12 34", "en", "s", 5, "k"),
             (104, "please write the dog a mail to tim@mail.example.org now", "en", "s", 1, "k"), (1, rows[1][1], "en", "s", 1, "k")]
    return rows


def test_stages_take_effect(spark, tmp_path):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        stage(spark, docs, None).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = docs
        assert name == "encoding" or docs.columns == columns
    ids = {n: [r.doc_id for r in d.select("doc_id").collect()] for n, d in seen.items()}
    assert sorted(ids["language identification"]) == sorted([*range(60), 1, 100, 104])
    assert 100 not in ids["near-duplicate removal"] and len(set(ids["near-duplicate removal"])) == len(ids["near-duplicate removal"])
    clean = seen["personal data"].where("doc_id = 104").first()
    assert clean.text == "please write the dog a mail to <email> now" and clean.n_chars == len(clean.text)
    assert set(ids["mixing"]) == set(ids["personal data"])
    assert sorted(ids["encoding"]) == sorted(ids["mixing"])
    ranks = bpe.Ranks(rank_file())
    texts = {r[0]: r[1] for r in seen["mixing"].select("doc_id", "text").collect()}
    for r in seen["encoding"].select("doc_id", bpe.decode_ids(spark, F.col("ids"), ranks).alias("raw")).collect():
        assert bytes(r.raw).decode() == texts[r.doc_id]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_mixing_repeats_the_rarer_language_beside_few_long_texts(spark):
    german, english = "der hund lag auf der matte und sah die katze", "the cat sat on the mat and looked away"
    rows = [(i, f"{english} w{i}", "en", "s", 1, "k") for i in range(960)]
    rows += [(i, " ".join([german] * (1 if i < 980 else 912) + [f"w{i}"]), "de", "s", 1, "k") for i in range(960, 1000)]
    mixed = corpus_pipeline.mixed_to_targets(spark, spark.createDataFrame(rows, SCHEMA), None)
    tokens = {r.lang: r.n for r in mixed.groupBy("lang").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert mixed.select("doc_id").distinct().count() == 1000
    assert tokens["de"] / sum(tokens.values()) == pytest.approx(0.887, abs=0.015)


def test_encoding_fails_on_ids_of_another_text(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_documents()[:3], SCHEMA)
    encode = bpe.encode_documents
    monkeypatch.setattr(bpe, "encode_documents", lambda *a: encode(*a).withColumn("ids", F.slice("ids", 2, 1000)))
    with pytest.raises(Exception, match="do not decode to the text of document"):
        corpus_pipeline.encoded(spark, docs, None).collect()
