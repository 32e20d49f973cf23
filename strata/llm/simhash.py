"""SimHash near-duplicates: fingerprints linked through an inverted index of their bytes by position.

Two 64-bit fingerprints that differ in at most ``b`` bits differ in at most ``b`` of their eight bytes, so
at least ``8 - b`` positional bytes agree.  Postings list the fingerprints by byte values at a few
positions, chosen so that every such pair meets in one posting list; within a list the shared positional
bytes of each pair are tallied, pairs below the guaranteed count are dropped and the rest is verified on
the bits.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components

BYTES = 8
SEED = 42


def fingerprint_text(text: str, shingle: int) -> int:
    """Majority vote over the bits of the XXH64 hashes of all word shingles, as a signed 64-bit number."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        joined = [b" ".join(words)]
    else:
        joined = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    digest, seeds = xxhash.xxh64_intdigest, itertools.repeat(SEED)
    hashes = np.fromiter(map(digest, joined, seeds), dtype=">u8")
    votes = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def simhash(text: Column, shingle: int) -> Column:
    """Fingerprint column of a text column.

    ASCII letters are lower-cased and words split on ASCII white space; repeated shingles count each time.
    A text of fewer words is one shingle; NULL, empty and blank texts have fingerprint zero.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle) for t in texts.fillna("")], dtype="int64")

    return fingerprint(text)


def posting_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Byte positions whose values key a posting list; two linked fingerprints agree on at least one entry.

    The positions fall into equal halves.  Of ``8 - max_bits`` shared bytes at least half, rounded up, lie
    in one half, so all subsets of that size within a half suffice.
    """
    if not 0 <= max_bits < BYTES - 1:
        raise ValueError("the byte index serves distances of 0 to 6 bits")
    size = -(-(BYTES - max_bits) // 2)
    return [s for half in (range(4), range(4, BYTES)) for s in itertools.combinations(half, size)]


def _stars(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within one posting list, as (smallest member, member) of each group that its links connect."""
    count = len(prints)
    group = np.arange(count)
    split = prints.view(np.uint8).reshape(count, BYTES)
    for first in range(count - 1):
        shared = (split[first + 1:] == split[first]).sum(axis=1)
        near = first + 1 + np.flatnonzero(shared >= BYTES - max_bits)
        near = near[np.bitwise_count(prints[near] ^ prints[first]) <= max_bits]
        joined = np.unique(group[near])
        if len(joined) > 1 or len(joined) == 1 and joined[0] != group[first]:
            ends = np.append(joined, group[first])
            group[np.isin(group, ends)] = ends.min()
    signed = prints.view(np.int64)
    order = np.lexsort((signed, group))
    start = np.append(True, group[order][1:] != group[order][:-1])
    head = signed[order][start][np.cumsum(start) - 1]
    return head[~start], signed[order][~start]


def _link_lists(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links of posting lists that arrive sorted by list; a list may reach across batches."""
    rest = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if not len(rest):
                continue
        if rest is None or not len(rest):
            break
        keys = rest[["slot", "bytes", "part"]].to_numpy()
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        ends = np.append(starts[1:], len(keys))
        if batch is not None:  # the last list may go on
            starts, ends = starts[:-1], ends[:-1]
        prints = rest["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64)
        found = [_stars(np.ascontiguousarray(prints[s:e]), max_bits) for s, e in zip(starts, ends) if e - s > 1]
        if found:
            yield pd.DataFrame({"a": np.concatenate([f[0] for f in found]), "b": np.concatenate([f[1] for f in found])})
        if batch is None:
            break
        rest = rest.iloc[ends[-1] if len(ends) else 0:]


def fingerprint_links(prints: DataFrame, max_bits: int, list_rows: int = 4096) -> DataFrame:
    """Links (a, b) that connect exactly the distinct ``fingerprint`` values within ``max_bits`` bits.

    Groups are emitted as stars, so a group of n near copies gives n - 1 links and not all its pairs.  A
    posting list of more than ``list_rows`` fingerprints is dealt into parts of about that size, and each
    pair of parts is compared in a task of its own.
    """
    raw = F.col("fingerprint")
    byte = [F.shiftrightunsigned(raw, 8 * p).bitwiseAND(F.lit(255)) for p in range(BYTES)]
    postings = []
    for slot, positions in enumerate(posting_positions(max_bits)):
        value = F.lit(0).cast("long")
        for p in positions:
            value = value * 256 + byte[p]
        postings.append(F.struct(F.lit(slot).alias("slot"), value.alias("bytes")))
    keyed = prints.select(raw, F.explode(F.array(*postings)).alias("posting")).select("posting.*", "fingerprint")
    large = keyed.groupBy("slot", "bytes").count().where(F.col("count") > list_rows).checkpoint()
    dealt = keyed.withColumn("part", F.lit(0).cast("long"))
    if large.take(1):
        parts = F.ceil(F.coalesce("count", F.lit(1)) / list_rows).cast("long")
        own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
        dealt = (
            keyed.join(large, ["slot", "bytes"], "left")
            .withColumn("parts", parts).withColumn("own", own).withColumn("other", other)
            .withColumn("part", F.least("own", "other") * F.col("parts") + F.greatest("own", "other"))
            .select("slot", "bytes", "fingerprint", "part")
        )
    return (
        dealt.repartition("slot", "bytes", "part").sortWithinPartitions("slot", "bytes", "part")
        .mapInPandas(lambda batches: _link_lists(batches, max_bits), "a long, b long")
    )


def near_duplicates(docs: DataFrame, key: Column, text: Column, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Rows (key, fingerprint, component): every row of ``docs`` with the smallest key reachable over links.

    Fingerprints link when at most ``max_bits`` bits differ.  Rows with a NULL key take part and count only
    when no key in their component is known (component NULL); repeated rows stay.
    """
    marked = docs.select(key.alias("key"), simhash(text, shingle).alias("fingerprint")).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("key").alias("smallest"))
    links = fingerprint_links(classes.select("fingerprint"), max_bits)
    joined = connected_components(links)
    named = (
        classes.join(joined.select(F.col("node").alias("fingerprint"), "component"), "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    smallest = named.groupBy("component").agg(F.min("smallest").alias("first"))
    classes = named.join(smallest, "component").select("fingerprint", "first")
    return marked.join(classes, "fingerprint").select("key", "fingerprint", F.col("first").alias("component"))
