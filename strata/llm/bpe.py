"""Byte-level BPE encoding and decoding with overlapping chunks.

A text is cut into chunks that overlap, and each overlap is pre-tokenised twice: as the end of one chunk
and as the start of the next.  A chunk that starts inside a pre-token sees wrong boundaries at first; where
the two views agree again they are stitched, and the pieces between the seams are encoded independently, in
parallel for long texts.  Decoding concatenates the bytes of the tokens.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Ranks:
    """A rank file (base64 token and rank on each line) with the pattern that splits texts into pre-tokens.

    No pre-token may hold white space after another character, as in the default pattern.  The content is
    read once and sent to the tasks; its size is that of one vocabulary.
    """

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as file:
            self.content = file.read()
        self.pattern = pattern
        self.digest = hashlib.sha256(self.content + pattern.encode()).hexdigest()

    def __hash__(self) -> int:
        return hash(self.digest)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Ranks) and other.digest == self.digest


class Codec:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: Ranks):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.content.splitlines())}
        self.split = regex.compile(ranks.pattern).finditer
        self.encoding = tiktoken.Encoding("ranks", pat_str=ranks.pattern, mergeable_ranks=table, special_tokens={})
        self.tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.tokens[rank] = token

    def seam(self, text: str, cut: int, overlap: int) -> int:
        """First place from ``cut`` on where the chunks before and after it agree on a pre-token boundary.

        Only a boundary in front of white space that follows another character is taken: no pre-token crosses
        it and no look-ahead reaches past it, so the pieces on both sides encode as they do in the whole text.
        The overlap doubles until such a place is found or the text ends.
        """
        while cut < len(text):
            end = min(len(text), cut + overlap)
            before = {m.start() for m in self.split(text, max(0, cut - overlap), end)}
            for match in self.split(text, cut, end):
                at = match.start()
                if at > cut and at in before and text[at].isspace() and not text[at - 1].isspace():
                    return at
            if end == len(text):
                break
            overlap *= 2
        return len(text)

    def pieces(self, text: str, chunk: int, overlap: int) -> list[tuple[int, int]]:
        """The stitched chunks of a text: ranges that can be encoded independently of each other."""
        seams = [0]
        while len(text) - seams[-1] > chunk + overlap:
            seams.append(self.seam(text, seams[-1] + chunk, overlap))
        return list(zip(seams, [*seams[1:], len(text)])) if seams[-1] < len(text) else list(zip(seams, seams[1:]))

    def encode(self, text: str, chunk: int = 4096, overlap: int = 64) -> np.ndarray:
        parts = [self.encoding.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in self.pieces(text, chunk, overlap)]
        return np.concatenate(parts).astype(np.int32) if parts else np.zeros(0, np.int32)

    def decode(self, ids: Sequence[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(ranks: Ranks) -> Codec:
    """The codec of a rank file, built once in each worker."""
    return Codec(ranks)


def _encoder(spark: SparkSession, ranks: Ranks):
    sent = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        rows = [codec(sent.value).encode(t.as_py() or "") for t in texts]
        offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows], dtype=np.int64))).astype(np.int32)
        values = np.concatenate(rows) if rows else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()))

    return encode


def _cutter(spark: SparkSession, ranks: Ranks, size: int, overlap: int):
    sent = spark.sparkContext.broadcast(ranks)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("text", pa.string())]))

    @F.arrow_udf("array<struct<start:long,text:string>>")
    def cut(texts: pa.Array) -> pa.Array:
        whole = (t.as_py() for t in texts)
        return pa.array([[{"start": a, "text": t[a:b]} for a, b in codec(sent.value).pieces(t, size, overlap)]
                         for t in whole], kind)

    return cut


def encode_documents(docs: DataFrame, key: Column, text: Column, ranks: Ranks,
                     long_chars: int = 1 << 16, overlap: int = 256) -> DataFrame:
    """Rows (key, ids): the token ids of every text, one row for each row of ``docs``.

    Texts of more than ``long_chars`` characters are dealt out: their stitched chunks are encoded by different
    tasks and their ids put together again.  NULL and empty texts have no ids; the strings of special tokens
    are ordinary text.
    """
    encode, cut = _encoder(docs.sparkSession, ranks), _cutter(docs.sparkSession, ranks, long_chars, overlap)
    rows = docs.select(key.alias("key"), text.alias("text"))
    is_long = F.coalesce(F.length("text"), F.lit(0)) > long_chars
    short = rows.where(~is_long).select("key", encode("text").alias("ids"))
    long = (
        rows.where(is_long)
        .groupBy("key", "text").agg(F.count("*").alias("copies"))
        .select("key", "copies", F.xxhash64("text").alias("name"), cut("text").alias("pieces"))
        .select("key", "copies", "name", F.explode("pieces").alias("piece")).select("key", "copies", "name", "piece.*")
        .repartition("key", "name", "start")
        .select("key", "copies", "name", "start", encode("text").alias("ids"))
        .groupBy("key", "name", "copies").agg(F.sort_array(F.collect_list(F.struct("start", "ids"))).alias("pieces"))
        .select("key", F.flatten("pieces.ids").alias("ids"), F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select("key", "ids")
    )
    return short.union(long)


def decode_ids(spark: SparkSession, ids: Column, ranks: Ranks) -> Column:
    """The bytes that a column of token ids stands for; NULL gives no bytes, an unknown id fails the job."""
    sent = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        own = codec(sent.value)
        values, sizes = rows.flatten().to_numpy(zero_copy_only=False), rows.value_lengths().fill_null(0).to_numpy()
        return pa.array([own.decode(values[e - n:e].tolist()) for e, n in zip(np.cumsum(sizes), sizes)], pa.binary())

    return decode(ids)
