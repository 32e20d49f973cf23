"""Phrases whose words keep company, mined level by level over a stored relation of occurrences.

The relation lists which words occur where: one row for each document, its words in order, with a gap at the end of
every piece of a sentence.  Each level takes the occurrences of frequent phrases (a semi-join), joins every one with
the phrase that starts at the next place of the same piece (a merge of sorted lists) and counts the longer phrases by
group.  Occurrences of longer phrases are derived from the stored words when they are counted; writing and reading
them took more time and disk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import new_work_dir

# Bytes as the words see them: ASCII letters in lower case, tabs as spaces, and line ends for all marks that end a piece.
MARKS = b".,;:!?\n\x0b\x0c\r"
LETTERS = bytes(0x0A if b in MARKS else 0x20 if b == 0x09 else b for b in range(256)).lower()
PIECE_END = b"\xff"  # no byte of UTF-8
SLICE = 1 << 22
BITS = 26  # the filter of frequent phrases has 2**26 bits, 8 MB, whatever their number
PORTION = 1 << 21  # bytes of text or of word ids that a task handles at once


class WordIds(dict):
    """Ids of words of up to 63 bits, with the words met since the last call of ``news``."""

    def __init__(self, seed: int, bits: int = 63):
        super().__init__({PIECE_END: 0})
        self.seed, self.spare, self.new = seed, 64 - bits, []

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word, self.seed) >> self.spare or 1
        self.new.append((found, word))
        return found

    def news(self) -> list[dict]:
        new, self.new = self.new, []
        if len(self) > 1 << 17:
            self.clear()
            self[PIECE_END] = 0
        return [{"id": i, "word": w} for i, w in new]


def _occurrences(text: bytes, ids: WordIds) -> np.ndarray:
    """Ids of all words of a text in order, and 0 after every piece."""
    text, start, parts = text.translate(LETTERS), 0, []
    while start < len(text):
        end = text.find(b" ", start + SLICE)
        end = len(text) if end < 0 else end
        words = text[start:end].replace(b"\n", b" " + PIECE_END + b" ").split()
        parts.append(np.fromiter(map(ids.__getitem__, words), np.int64, len(words)))
        start = end
    return np.append(np.concatenate(parts), 0) if parts else np.zeros(0, np.int64)


def _portions(batches: Iterator[pa.RecordBatch], column: str, width: int) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, each of about ``PORTION`` bytes in ``column`` (or one longer row)."""
    for batch in batches:
        sizes = pc.coalesce(pc.binary_length(batch[column]) if width == 1 else pc.list_value_length(batch[column]), 0)
        portion = np.cumsum(sizes.to_numpy(), dtype=np.int64) * width // PORTION
        starts = np.flatnonzero(np.append(True, portion[1:] != portion[:-1])[:len(portion)])
        for start, end in zip(starts, np.append(starts[1:], len(portion))):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()  # the next batch needs the room


def _write_relation(batches: Iterator[pa.RecordBatch], seed: int, bits: int) -> Iterator[pa.RecordBatch]:
    ids = WordIds(seed, bits)
    for batch in _portions(batches, "text", 1):
        rows = [_occurrences(text.as_py() or b"", ids) for text in batch["text"]]
        news = [[] for _ in rows]
        if rows:
            news[0] = ids.news()
        yield pa.record_batch(
            [batch["lang"], pa.array(rows, pa.list_(pa.int64())), pa.array(news, pa.list_(pa.struct([("id", pa.int64()), ("word", pa.binary())])))],
            ["lang", "words", "news"])


def _slots(langs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Bit of every phrase in the filter; ``words`` has a row for each phrase."""
    mixed = langs.astype(np.uint64)
    for column in words.T:
        mixed = (mixed ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return (mixed >> np.uint64(7)) & np.uint64((1 << BITS) - 1)


def _lang_codes(langs: pa.DictionaryArray) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(lang) for lang in langs.dictionary.to_pylist()], np.uint64)


def _filter_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        words = batch["words"].flatten().to_numpy().reshape(len(batch), -1)
        langs = batch["lang"].dictionary_encode()
        slots = np.unique(_slots(_lang_codes(langs)[langs.indices.to_numpy()], words))
        place, first = np.unique(slots >> np.uint64(6), return_index=True)
        bits = np.bitwise_or.reduceat(np.uint64(1) << (slots & np.uint64(63)), first) if len(slots) else slots
        yield pa.record_batch([pa.array(place.astype(np.int64)), pa.array(bits.view(np.int64))], ["place", "bits"])


def _passes(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """Bit filter that lets all ``phrases`` (lang, words) of one length pass, and few others.

    Its size is fixed.  What passes by chance only adds rows that the next count drops.
    """
    parts = phrases.select("lang", "words").mapInArrow(_filter_words, "place long, bits long")
    table = parts.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << (BITS - 6), np.uint64)
    out[table["place"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return out


def _frequent_places(words: np.ndarray, langs: np.ndarray, size: int, frequent: np.ndarray | None) -> np.ndarray:
    """Sorted places where a phrase of ``size`` words starts that passes the filter."""
    whole = words[: len(words) - size + 1] != 0
    for shift in range(1, size):
        whole &= words[shift: len(whole) + shift] != 0
    places = np.flatnonzero(whole)
    if frequent is None:
        return places
    slots = _slots(langs[places], np.column_stack([words[places + i] for i in range(size)]))
    return places[_passes(frequent, slots)]


def _count(batches: Iterator[pa.RecordBatch], size: int, frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Phrases of ``size`` words with their occurrences in a part of the relation.

    Beyond single words, a phrase joins two that are one word shorter, both pass the filter and start side by side.
    """
    for batch in _portions(batches, "words", 8):
        langs = batch["lang"].dictionary_encode()
        words = batch["words"].flatten().to_numpy()
        row_lang = np.repeat(langs.indices.to_numpy(), batch["words"].value_lengths().to_numpy()).astype(np.int64)
        if frequent is None:
            places = _frequent_places(words, row_lang, size, None)
        else:
            places = _frequent_places(words, _lang_codes(langs)[row_lang], size - 1, frequent)
            places = places[:-1][places[1:] == places[:-1] + 1]
        group = row_lang[places]
        ids, own = np.unique(words, return_inverse=True)
        for shift in range(size):
            group = group * len(ids) + own[places + shift]
            if shift:  # small numbers again, so that products stay exact
                group = np.unique(group, return_inverse=True)[1]
        _, first, number = np.unique(group, return_index=True, return_counts=True)
        found = np.column_stack([words[places[first] + i] for i in range(size)])
        ends = np.arange(0, size * len(first) + 1, size, dtype=np.int32)
        yield pa.record_batch([langs.dictionary.take(pa.array(row_lang[places[first]])),
                               pa.ListArray.from_arrays(ends, pa.array(found.ravel())), pa.array(number)],
                              ["lang", "words", "number"])


def count_phrases(relation: DataFrame, size: int, frequent: np.ndarray | None = None) -> DataFrame:
    """Rows (lang, words, number) of the phrases of ``size`` words in a relation (lang, words).

    ``frequent`` is the filter of frequent phrases one word shorter; without it all phrases count.
    """
    sent = relation.sparkSession.sparkContext.broadcast(frequent)
    counted = relation.mapInArrow(lambda b: _count(b, size, sent.value), "lang string, words array<long>, number long")
    return counted.groupBy("lang", "words").agg(F.sum("number").alias("number"))


def word_names(news: DataFrame, frequent: DataFrame) -> DataFrame:
    """Distinct rows (id, word) of all ids among the ``frequent`` words, and of few others."""
    passing = news.sparkSession.sparkContext.broadcast(phrase_filter(frequent.select(F.lit("").alias("lang"), "words")))

    def known(ids: pa.Array) -> pa.Array:
        code = np.full(len(ids), xxhash.xxh64_intdigest(""), np.uint64)
        return pa.array(_passes(passing.value, _slots(code, ids.to_numpy()[:, None])))

    return news.where(F.arrow_udf(known, "boolean")("id")).distinct()


def frequent_phrases(docs: DataFrame, lang: Column, text: Column, max_words: int, min_count: int,
                     seed: int = 0, id_bits: int = 63) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Phrases of up to ``max_words`` words that occur ``min_count`` times in a language, its size, and the words by id.

    The three tables are (lang, words, number), (lang, n) and (id, word).
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "collocations")
    rows = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), text.cast("binary").alias("text"))
    rows.mapInArrow(lambda b: _write_relation(b, seed, id_bits), "lang string, words array<long>, news array<struct<id:long,word:binary>>") \
        .write.parquet(f"{work}/words")
    written = spark.read.parquet(f"{work}/words")
    relation = written.select("lang", "words")
    counts = count_phrases(relation, 1).checkpoint()
    sizes = counts.groupBy("lang").agg(F.sum("number").alias("n"))
    levels = [counts.where(F.col("number") >= min_count)]
    names = word_names(written.select(F.inline("news")), levels[0]).checkpoint()
    if names.groupBy("id").count().where("count > 1").take(1):  # two words with one id: choose other ids
        return frequent_phrases(docs, lang, text, max_words, min_count, seed + 1, id_bits)
    for size in range(2, max_words + 1):
        levels.append(count_phrases(relation, size, phrase_filter(levels[-1])).where(F.col("number") >= min_count).checkpoint())
    found = levels[0]
    for level in levels[1:]:
        found = found.union(level)
    return found, sizes, names


def _weakest_cut(phrases: DataFrame) -> DataFrame:
    """Candidates with the counts of both parts (l, r) and the score of the cut that holds them together least."""
    parts = phrases.select("lang", F.col("words").alias("part"), F.col("number").alias("count"))
    cuts = phrases.where(F.size("words") > 1).select(
        "lang", "words", F.col("number").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.expr("slice(words, 1, cut)")).withColumn("right", F.expr("slice(words, cut + 1, size(words))"))
    for side, name in (("left", "l"), ("right", "r")):
        own = parts.withColumnsRenamed({"part": side, "count": name})
        cuts = cuts.join(own, ["lang", side])
    wide = "cast({} as decimal(16, 0))"
    score = F.expr(f"(cast(1000000 as decimal(7, 0)) * ({wide.format('a')} * {wide.format('a')})) div ({wide.format('l')} * {wide.format('r')})")
    return cuts.groupBy("lang", "words").agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r")).alias("best")) \
        .select("lang", "words", "best.*")


def collocations(docs: DataFrame, lang: Column, text: Column, max_words: int = 3, min_count: int = 10,
                 covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """Rows (lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language by how firmly they hold together.

    Texts are lower-cased (A-Z) and fall into pieces at ``. , ; : ! ?`` and line ends, pieces into words at spaces and
    tabs.  A phrase is a run of 2 to ``max_words`` words in one piece that occurs ``a`` times, at least ``min_count``.
    Cut in two, its parts occur ``l`` and ``r`` times; the score is a * a / (l * r) in millionths, rounded down, at the
    cut where it is lowest (the first such cut).  A phrase goes if a longer one that contains it has
    ``covered_percent`` of its occurrences.  ``n`` is the number of words in the language.  Equal scores are ordered
    by ``a``, descending, then by phrase in byte order.

    A NULL language is ``und``; NULL and empty texts hold no words; repeated rows count each time.
    """
    phrases, sizes, names = frequent_phrases(docs, lang, text, max_words, min_count)
    scored = _weakest_cut(phrases)

    # Every run of words inside a longer phrase, with the most frequent phrase around it.
    lengths = F.explode(F.expr("sequence(2, size(words) - 1)"))
    inner = (
        phrases.where(F.size("words") > 2).select("lang", "words", "number", lengths.alias("length"))
        .select("lang", "number", F.explode(F.expr(
            "transform(sequence(1, size(words) - length + 1), i -> slice(words, i, length))")).alias("words"))
        .groupBy("lang", "words").agg(F.max("number").alias("around"))
    )
    kept = scored.join(inner, ["lang", "words"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("a")))

    # Words are only needed to order ties, so ranks with ties choose the phrases that get their words back.
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    near = kept.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= top).drop("place").checkpoint()
    spelt = (
        near.select("lang", "words", F.posexplode("words").alias("at", "id")).join(names, "id")
        .groupBy("lang", "words").agg(F.sort_array(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))).alias("parts"))
        .select("lang", "words", F.array_join("parts.word", " ").alias("phrase"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (
        near.join(spelt, ["lang", "words"]).withColumn("rank", rank).where(F.col("rank") <= top)
        .join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
