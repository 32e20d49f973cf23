"""Token counts of texts, kept in a cache of digests so that every text is encoded once.

A stored count belongs to the digest of a normalised text and to a tokenizer version, which is the digest of its
file and library.  A run joins its texts to the stored counts by digest, encodes one copy of each text that is
missing and appends those counts.  Each stored row is true by itself: a run that stops halfway or two runs at
once leave nothing wrong behind, only repeated rows, which count once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from importlib import metadata

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE = 1 << 20  # characters encoded at once where a tokenizer allows cutting
FEW = 100_000  # digests of 32 bytes that may be broadcast
STORED = "digest binary, n_tokens long"
SEAM = re.compile(r"(?<=\S)(?=\s)")


class Tokenizer:
    """A tokenizer file: ``.json`` for the library tokenizers, ``.model`` for sentencepiece.

    The content is read once and sent to the tasks; its size is that of one vocabulary.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.content = file.read()
        self.library = "sentencepiece" if path.endswith(".model") else "tokenizers"
        name = f"{self.library} {metadata.version(self.library)}\n".encode()
        self.version = hashlib.sha256(name + self.content).hexdigest()


def may_cut(content: bytes) -> bool:
    """Whether a tokenizers file encodes both sides of a boundary before white space as it does the whole text.

    True for byte-level splitting without a normaliser, as no pre-token holds white space after another character.
    """
    spec = json.loads(content)
    split, added = spec.get("pre_tokenizer") or {}, spec.get("added_tokens") or []
    return (spec.get("normalizer") is None and spec.get("post_processor") is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added))


def slices(text: str, size: int = SLICE) -> Iterator[str]:
    """Consecutive parts of a text, of ``size`` characters or more, each but the first starting with white space."""
    start = 0
    while len(text) - start > size:
        seam = SEAM.search(text, start + size)
        if not seam:
            break
        yield text[start:seam.start()]
        start = seam.start()
    yield text[start:]


@lru_cache(maxsize=2)
def _counter(version: str, library: str, content: bytes) -> Callable[[str], int]:
    if library == "sentencepiece":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda text: len(model.encode(text, num_threads=1))
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    import tokenizers

    model, cut = tokenizers.Tokenizer.from_buffer(content), may_cut(content)
    model.no_truncation()
    model.no_padding()
    return lambda text: sum(len(model.encode_batch_fast([part], add_special_tokens=False)[0])
                            for part in (slices(text) if cut else [text]))


def _token_counter(spark: SparkSession, tokenizer: Tokenizer):
    sent = spark.sparkContext.broadcast((tokenizer.version, tokenizer.library, tokenizer.content))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        number = _counter(*sent.value)
        return pa.array([number(t.as_py()) for t in texts], pa.int64())

    return count


def stored_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows (digest, n_tokens) stored at ``path``, once each; none if nothing was stored yet."""
    try:
        found = spark.read.schema(STORED).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], STORED)
    return found.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, key: Column, text: Column, tokenizer: Tokenizer, cache: str,
                 normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Rows (key, n_bytes, n_tokens), one for each row of ``docs``: UTF-8 bytes and tokens of its text.

    No special tokens are added; strings of special tokens inside a text count as the tokenizer's library takes
    them.  NULL texts count as empty ones.  ``cache`` is a folder that all machines share; missing counts are
    appended to it.  ``normalise`` may map texts that have equal counts to one form, such as lower case for a
    tokenizer that ignores case; the form is what is encoded.
    """
    spark, path = docs.sparkSession, f"{cache.rstrip('/')}/{tokenizer.version}"
    whole = F.coalesce(text, F.lit(""))
    content = normalise(whole)
    digest = F.unhex(F.sha2(content, 256)).alias("digest")
    rows = docs.select(key.alias("key"), F.octet_length(whole).cast("long").alias("n_bytes"), digest).checkpoint()
    copies = rows.groupBy("digest").agg(F.count("*").alias("copies"))

    missing = copies.join(stored_counts(spark, path), "digest", "left_anti").select("digest").checkpoint()
    number = missing.count()
    if number:
        texts = docs.select(digest, content.alias("content"))
        if number <= FEW:
            texts = texts.join(F.broadcast(missing), "digest", "left_semi")
        texts = texts.groupBy("digest").agg(F.first("content").alias("content"))
        if number > FEW:
            texts = texts.join(missing, "digest", "left_semi")
        encoded = texts.select("digest", _token_counter(spark, tokenizer)("content").alias("n_tokens"))
        encoded.write.mode("append").parquet(path)

    # A text held by over a thousandth of all rows is looked up by broadcast: there are fewer than a thousand.
    counts = stored_counts(spark, path)
    often = copies.where(F.col("copies") > rows.count() / 1000).select("digest")
    often = F.broadcast(counts.join(F.broadcast(often), "digest").checkpoint())
    rare = rows.join(often, "digest", "left_anti").join(counts, "digest")
    return rows.join(often, "digest").union(rare).select("key", "n_bytes", "n_tokens")
