"""Jobs that apply the operators of this subpackage to whole tables.

Each takes a session and the folder with the tables, and derives compact columns (counts, digests, ranks) from
the operator's full results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (ann, bpe, collocations, html_text, language, lexical, mixing, pii, quality, repeats, simhash, token_cache,
                        topk)
from strata.session import new_work_dir, read_table, shared_root

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_FILE = "byte_bpe_50k.json"


def remainder(key: str, parts: int) -> Column:
    """Reproducible part of a row, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % parts


def rank_file() -> str:
    """The multilingual rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    shared_root(spark)  # operators checkpoint, so the session needs its shared folder
    return read_table(spark, tables_dir, name)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the plain spans, and all spans as kind:start:end."""
    found = _table(spark, tables_dir, "documents").select("doc_id", pii.personal_data(F.col("text")).alias("spans"))
    plain = F.filter("spans", lambda s: ~s["added"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents never serves training."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", remainder("doc_id", 4) == 2)
    model = language.fit_language_model(docs.where("not held_out"), F.col("text"), F.col("lang"))
    found = docs.select("doc_id", "held_out", language.identify_language(model, F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), "p.score", "p.accepted")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for one in a hundred embeddings, among all others."""
    vectors = _table(spark, tables_dir, "embeddings")
    return ann.nearest_neighbours(vectors, F.col("vec_id"), F.col("embedding"), F.col("id") % 100 == 0, k=10)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, tables_dir, "pages")
    found = html_text.extract_main_text(pages, F.col("page_id"), F.col("url"), F.col("html"))
    return found.select(F.col("key").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that the languages reach smoothed shares of all tokens."""
    docs = _table(spark, tables_dir, "documents")
    found = mixing.mixing_rates(docs, F.col("doc_id"), F.col("text"), F.col("lang"))
    return found.withColumnRenamed("key", "doc_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    docs = _table(spark, tables_dir, "documents")
    found = simhash.near_duplicates(docs, F.col("doc_id"), F.col("text"), shingle=3, max_bits=3)
    return found.select(F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; the labels of a fifth of the documents never serve training."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), F.coalesce(F.col("text") != "", F.lit(False)).alias("filled"),
        quality.text_statistics(F.col("text")).alias("statistics")).checkpoint()
    labels = _table(spark, tables_dir, "labels").where(remainder("doc_id", 5) != 0).select("doc_id", "quality")
    model = quality.fit_quality_model(docs.where("filled").join(labels, "doc_id"), F.col("doc_id"), F.col("statistics"), F.col("quality"))
    found = docs.select("doc_id", "held_out", quality.score_statistics(model, F.col("statistics")).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= model.cut_score).cast("int"))


def embedding_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of one in fifty embeddings with all others, in steps of 1/256."""
    vectors = _table(spark, tables_dir, "embeddings")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    steps = F.when(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), steps)
    found = topk.largest_inner_products(vectors, F.col("vec_id"), steps, F.col("id") % 50 == 0, k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when all strings of 400 bytes that occur more than once are removed."""
    docs = _table(spark, tables_dir, "documents")
    found = repeats.remove_repeats(docs, F.col("doc_id"), F.col("text"), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(F.col("key").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    ranks = bpe.Ranks(rank_file())
    docs = _table(spark, tables_dir, "documents")
    found = bpe.encode_documents(docs, F.col("doc_id"), F.col("text"), ranks)
    return found.select(
        F.col("key").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_ids(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens.

    ``cache`` names a lasting folder of counts, so that later runs encode new texts only; without it the run fills a
    cache of its own and encodes every distinct text.
    """
    docs = _table(spark, tables_dir, "documents")
    tokenizer = token_cache.Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], COUNTING_FILE))
    found = token_cache.count_tokens(docs, F.col("doc_id"), F.col("text"), tokenizer, cache or new_work_dir(spark, "token_counts"))
    return found.select(F.col("key").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    docs, items = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    found = lexical.ranked_search(docs, F.col("doc_id"), F.col("text"), items, F.col("item_id"), F.col("text"), k=50)
    return found.withColumnsRenamed({"query_id": "item_id", "key": "doc_id"})


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The firmest phrases of two and three words in each language."""
    return collocations.collocations(_table(spark, tables_dir, "documents"), F.col("lang"), F.col("text"))
