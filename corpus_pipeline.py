"""From raw documents to token ids: the corpus pipeline, stage by stage.

Every stage takes all rows that its predecessor kept and is written as Parquet before the next one reads it, so
a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, language, mixing, pii, simhash
from strata.llm.queries import rank_file
from strata.session import new_work_dir, read_table, shared_root


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: NULL, empty and letterless texts and unsure predictions.

    If no document names its language, nothing can be learned and all documents stay.
    """
    shared_root(spark)
    model = language.fit_language_model(docs, F.col("text"), F.col("lang"))
    return docs.where(language.identify_language(model, F.col("text"))["accepted"]) if model.labels else docs


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that repeat an id one stays; rows without an id cannot be compared with later results and all stay.
    """
    shared_root(spark)
    known = docs.where("doc_id is not null")
    groups = simhash.near_duplicates(known, F.col("doc_id"), F.col("text"), shingle=3, max_bits=3)
    first = groups.where("key = component").groupBy("key").agg(F.count("*").alias("rows")).checkpoint()
    kept = known.join(first.select(F.col("key").alias("doc_id")), "doc_id", "left_semi").select(docs.columns)
    if first.where("rows > 1").take(1):
        kept = kept.dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id is null"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind; ``n_chars`` follows the new text."""
    cleaned = docs.withColumn("text", pii.redact(F.col("text")))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that the languages' tokens reach smoothed shares.

    Rates are scaled so that the language with the lowest rate of its tokens keeps a rate of one: no document is
    lost, and the others are repeated.  The fraction of a rate decides by a hash of the document whether one more copy is made.
    """
    shared_root(spark)
    name = F.xxhash64("doc_id", "text")
    rates = mixing.mixing_rates(docs, name, F.col("text"), F.col("lang"))
    rates = rates.groupBy("key").agg(F.first("rate").alias("rate"), F.sum("tokens").alias("tokens"),
                                     F.first("chances").alias("chances")).checkpoint()
    some = rates.select(F.size("chances")).first()
    share = [F.col("tokens") * F.col("chances")[i] for i in range(some[0] if some else 0)]
    by_language = rates.agg(F.count("*"), *[F.try_divide(F.sum(s * F.col("rate")), F.sum(s)) for s in share]).first()[1:]
    least = min((r for r in by_language if r), default=1.0)
    copies = F.greatest(F.lit(1), F.floor(F.col("rate") / least + F.pmod("key", F.lit(9973)) / 9973).cast("int"))
    repeated = rates.select("key", copies.alias("copies")).where("copies > 1")
    joined = docs.select(F.struct(*docs.columns).alias("row"), name.alias("key")).join(repeated, "key", "left")
    every = F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1)))).alias("copy")
    return joined.select("row", every).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; the job fails if they do not decode to the text they came from."""
    ranks = bpe.Ranks(rank_file())
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest")
    found = bpe.encode_documents(docs, F.struct("doc_id", digest), F.col("text"), ranks)
    same = F.sha2(bpe.decode_ids(spark, F.col("ids"), ranks), 256) == F.col("key.digest")
    wrong = F.raise_error(F.concat(F.lit("token ids do not decode to the text of document "),
                                   F.coalesce(F.col("key.doc_id").cast("string"), F.lit("NULL"))))
    return found.select("key.doc_id", F.size("ids").alias("n_tokens"), F.when(same, F.col("ids")).otherwise(wrong).alias("ids"))


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_distinct),
    ("personal data", without_personal_data),
    ("mixing", mixed_to_targets),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir`` and return the encoded corpus."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
