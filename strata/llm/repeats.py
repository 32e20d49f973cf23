"""Exact removal of long strings that occur more than once, by sorting the suffixes that can matter.

A string of ``length`` bytes repeats if it starts at two places, in one text or in two.  Sorting every suffix
of a corpus is not needed to find them all: each window of ``length`` bytes names one of its shorter grams as
its anchor by a rule that looks at the window's bytes alone, so equal windows have equal anchors at equal
places.  Only anchors whose gram occurs again are kept.  For them the bytes to the right (a suffix) and to the
left (read backwards) are sorted; neighbours in both orders show which windows around the anchor repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.suffixes import deep_shallow_sort

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACE_BITS = 24
BLOCK = 1 << 21  # bytes handled at once; longer texts are read in overlapping slices
SPANS = "array<struct<start:long,end:long>>"


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    return np.concatenate(([np.uint64(1)], np.cumprod(np.full(count - 1, base, dtype=np.uint64), dtype=np.uint64)))


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of the ``size`` bytes from each place on, from one running polynomial sum."""
    room = 1 << int(len(data) + 1).bit_length()
    up, down = _powers(BASE, room), _powers(pow(BASE, -1, 2**64), room)
    total = np.concatenate(([np.uint64(0)], np.cumsum(BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64)))
    found = (total[size:] - total[:-size]) * down[: len(data) - size + 1]
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(32))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, from running minima forwards and backwards in blocks."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1: width - 1 + count])


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def anchors(data: np.ndarray, length: int, size: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Anchor places of one text with their gram hashes, and ranges that repeat at a short distance in it.

    In periodic text almost every place would be an anchor.  There a window equals the one a period earlier,
    so both repeat and only the windows of the first period choose anchors.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), []
    hashes = gram_hashes(data, size)
    mask = np.uint64((1 << PLACE_BITS) - 1)
    ranked = (hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64)
    chosen = (_window_minima(ranked, length - size + 1) & mask).astype(np.int64)
    places = chosen[np.append(True, chosen[1:] != chosen[:-1])]
    gaps = np.diff(places)
    periods = np.unique(gaps[(hashes[places[1:]] == hashes[places[:-1]]) & (gaps <= length)])
    covered, needed = [], np.ones(len(chosen), bool)
    for period in periods:
        for start, end in zip(*_runs(data[period:] == data[:-period])):
            if end - start >= length:
                covered.append((int(start), int(end + period)))
                needed[start + period: end + period - length + 1] = False
    if covered:
        places = np.unique(chosen[needed])
    return places, hashes[places], covered


def _text_anchors(text: bytes, length: int, size: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    if len(text) <= BLOCK:
        return anchors(np.frombuffer(text, np.uint8), length, size)
    places, grams, covered = [], [], []
    for start in range(0, len(text) - length + 1, BLOCK - length + 1):
        p, g, c = anchors(np.frombuffer(text[start:start + BLOCK], np.uint8), length, size)
        places.append(p + start)
        grams.append(g)
        covered += [(a + start, b + start) for a, b in c]
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(grams)[first], covered


def repeated_offsets(groups: np.ndarray, left: list[bytes], right: list[bytes], length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest distance from a repeated window's start to its anchor, for each anchor; -1 if none.

    ``right`` holds the bytes from the anchor on and ``left`` those before it, backwards.  The window that starts
    x bytes before an anchor repeats if another anchor of its group shares x bytes to the left and ``length - x``
    to the right.  In sorted order, strings that share a prefix of some length stand together, cut off where
    neighbours share less.
    """
    count = len(groups)
    low, high = np.full(count, -1, dtype=np.int64), np.full(count, -1, dtype=np.int64)
    by_right, shared_right = deep_shallow_sort(groups, right)
    by_left, shared_left = deep_shallow_sort(groups, left)

    def longest(order: np.ndarray, shared: np.ndarray) -> np.ndarray:
        best = np.empty(count, dtype=np.int64)
        best[order] = np.maximum(shared, np.append(shared[1:], -1))
        return best

    reach_left, reach_right = longest(by_left, shared_left), longest(by_right, shared_right)
    hopeful = reach_left + reach_right >= length
    members = np.bincount(np.unique(groups, return_inverse=True)[1])[np.unique(groups, return_inverse=True)[1]]
    two = hopeful & (members == 2)
    low[two], high[two] = np.maximum(0, length - reach_right[two]), np.minimum(length - size, reach_left[two])
    many = np.flatnonzero(hopeful & (members > 2))
    if len(many):
        first, last = max(0, length - int(reach_right[many].max())), min(length - size, int(reach_left[many].max()))
        class_left, class_right = np.empty(count, dtype=np.int64), np.empty(count, dtype=np.int64)
        for x in range(first, last + 1):
            class_left[by_left] = np.cumsum(shared_left < x)
            class_right[by_right] = np.cumsum(shared_right < length - x)
            pair = class_left[many] * (count + 1) + class_right[many]
            order = np.argsort(pair, kind="stable")
            same = np.append(False, pair[order][1:] == pair[order][:-1])
            again = many[order[same | np.append(same[1:], False)]]
            low[again] = np.where(low[again] < 0, x, low[again])
            high[again] = x
    return low, high


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _find_anchors(batches: Iterator[pd.DataFrame], length: int, size: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for one, two, text in zip(batch["one"], batch["two"], batch["bytes"]):
            places, grams, covered = _text_anchors(text, length, size)
            grams = grams.view(np.int64)
            if covered:  # rows without a gram carry what is known to repeat
                spans = merge_spans(covered)
                places = np.concatenate([places, [s for s, _ in spans]])
                ends = np.concatenate([np.zeros(len(grams), np.int64), [e for _, e in spans]])
                grams = np.concatenate([grams, np.zeros(len(spans), np.int64)])
            else:
                ends = np.zeros(len(grams), np.int64)
            rows.append((np.full(len(places), one), np.full(len(places), two), places, ends, grams))
        if rows:
            yield pd.DataFrame({n: np.concatenate(c).astype(np.int64) for n, c in zip(("one", "two", "place", "end", "gram"), zip(*rows))})


def _contexts(batches: Iterator[pd.DataFrame], length: int, size: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for one, two, text, found in zip(batch["one"], batch["two"], batch["bytes"], batch["found"]):
            for item in found:
                place = item["place"]
                rows.append((one, two, place, item["gram"], item["times"],
                             text[max(0, place - length + size):place][::-1], text[place:place + length]))
                if len(rows) == 20_000:
                    yield pd.DataFrame(rows, columns=["one", "two", "place", "gram", "times", "left", "right"])
                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=["one", "two", "place", "gram", "times", "left", "right"])


def _sorted_spans(batches: Iterator[pd.DataFrame], length: int, size: int) -> Iterator[pd.DataFrame]:
    """Repeated spans around anchors that arrive ordered by gram; a gram's anchors may reach across batches."""
    rest: list[pd.DataFrame] = []

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = repeated_offsets(rows["gram"].to_numpy(), rows["left"].tolist(), rows["right"].tolist(), length, size)
        hit = high >= 0
        place = rows["place"].to_numpy()[hit]
        return pd.DataFrame({"one": rows["one"].to_numpy()[hit], "two": rows["two"].to_numpy()[hit],
                             "start": place - high[hit], "end": place - low[hit] + length})

    for batch in batches:
        if not len(batch):
            continue
        grams = batch["gram"].to_numpy()
        last = int(np.searchsorted(grams, grams[-1]))
        if last:
            yield spans(pd.concat([*rest, batch.iloc[:last]], ignore_index=True))
            rest = []
        rest.append(batch.iloc[last:])
    if rest:
        yield spans(pd.concat(rest, ignore_index=True))


def _window_names(batches: Iterator[pd.DataFrame], length: int, size: int) -> Iterator[pd.DataFrame]:
    """A row for each window around each anchor, named by a 128-bit hash of its bytes."""
    for batch in batches:
        rows = []
        for one, two, place, left, right in zip(*(batch[c] for c in ("one", "two", "place", "left", "right"))):
            text, at = left[::-1] + right, len(left)
            for x in range(max(0, length - len(right)), min(len(left), length - size) + 1):
                rows.append((hashlib.blake2b(text[at - x:at - x + length], digest_size=16).digest(), one, two, place - x))
        yield pd.DataFrame(rows, columns=["window", "one", "two", "start"])


def _keep(batches: Iterator[pd.DataFrame], length: int, with_bytes: bool) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for one, two, text, copies, found in zip(*(batch[c] for c in ("one", "two", "bytes", "copies", "found"))):
            if copies > 1 and len(text) >= length:
                spans = [(0, len(text))]
            else:
                spans = merge_spans([(s["start"], s["end"]) for s in found]) if found is not None else []
            edges = [0, *(e for s in spans for e in s), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if spans else text
            rows.append((one, two, len(text), [{"start": a, "end": b} for a, b in spans],
                         hashlib.sha256(kept).hexdigest(), kept if with_bytes else None))
        yield pd.DataFrame(rows, columns=["one", "two", "n_bytes", "spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, key: Column, text: Column, length: int = 400, with_bytes: bool = False,
                   group_rows: int = 100_000) -> DataFrame:
    """Rows (key, n_bytes, spans, kept_sha256, kept): what of each text's UTF-8 bytes repeats, and what stays.

    ``spans`` are the maximal runs of bytes covered by strings of ``length`` bytes that start at another place as
    well, in the same text or another; all copies go.  ``kept`` holds the other bytes if ``with_bytes`` is set
    (they may break a character at a cut).  NULL counts as empty, and every row of ``docs`` gives one row:
    repeated rows are copies of each other.

    Equal texts are handled once.  Anchors of a gram that occurs more than ``group_rows`` times are not sorted in
    one task; their windows are counted by hash instead, spread over the cluster.
    """
    size = length // 4
    text = F.coalesce(text.cast("string"), F.lit(""))
    named = docs.select(key.alias("key"), F.xxhash64(text).alias("one"), F.xxhash64(F.lit(1), text).alias("two"), text.alias("text"))
    texts = named.groupBy("one", "two").agg(F.first("text").cast("binary").alias("bytes"), F.count("*").alias("copies"))
    shape = "one long, two long, place long, end long, gram long"
    marks = texts.select("one", "two", "bytes").mapInPandas(lambda b: _find_anchors(b, length, size), shape).checkpoint()
    grams = marks.where("end = 0")
    counts = grams.groupBy("gram").agg(F.count("*").alias("times")).where("times > 1")
    wanted = grams.join(counts, "gram").groupBy("one", "two").agg(F.collect_list(F.struct("place", "gram", "times")).alias("found"))
    shape = "one long, two long, place long, gram long, times long, left binary, right binary"
    # ``copies`` stays, so that the texts are shuffled as they are for the last step and Spark reuses that shuffle.
    contexts = texts.join(wanted, ["one", "two"]).select("one", "two", "bytes", "copies", "found").mapInPandas(
        lambda b: _contexts(b, length, size), shape)
    shape = "one long, two long, start long, end long"
    spans = marks.where("end > 0").select("one", "two", F.col("place").alias("start"), "end")
    spans = spans.union(
        contexts.where(F.col("times") <= group_rows).repartition("gram").sortWithinPartitions("gram")
        .mapInPandas(lambda b: _sorted_spans(b, length, size), shape))
    if counts.where(F.col("times") > group_rows).take(1):
        windows = contexts.where(F.col("times") > group_rows).mapInPandas(
            lambda b: _window_names(b, length, size), "window binary, one long, two long, start long").distinct().checkpoint()
        again = windows.groupBy("window").count().where("count > 1").select("window")
        spans = spans.union(windows.join(again, "window").select("one", "two", "start", F.col("start") + length))
    found = spans.groupBy("one", "two").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    shape = f"one long, two long, n_bytes long, spans {SPANS}, kept_sha256 string, kept binary"
    kept = texts.join(found, ["one", "two"], "left").mapInPandas(lambda b: _keep(b, length, with_bytes), shape)
    return named.select("key", "one", "two").join(kept, ["one", "two"]).select("key", "n_bytes", "spans", "kept_sha256", "kept")
