"""Collocations: phrases whose words occur together more often than apart, per language.

Frequent phrases are found level by level. A phrase can only be frequent if the
phrases in it are, and if all phrases that share its hash bucket are frequent
together. What passes both is a candidate, so none is missed. Tasks count the
candidates in some megabytes of text at a time, and Spark adds up the counts.

The single words of the frequent phrases go into double-array tries over their
bytes, each of a bounded size and sent to all tasks. There numpy moves the states
of all word positions of many texts on by one byte at a time and counts the words
that they reach. More passes over the texts, one per trie, are only needed if the
frequent phrases have more different words than one trie holds; how many rare
phrases pass for candidates does not matter.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.frames import stored

# Hash buckets of phrases (a power of two; one bit each is sent to all tasks), phrases in a
# trie, and bytes of text that a task handles at a time.
BUCKET_BITS = 27
TRIE_PHRASES = 1 << 20
SLICE_BYTES = 2 << 20

BLANK, END = 32, 10
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9] = BLANK
_PLAIN[list(b".,;:!?\n\v\f\r")] = END
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


@dataclass
class Words:
    """Texts as one run of bytes in which each word is followed by a blank, or by ``END`` if its piece ends there."""

    text: np.ndarray
    at: np.ndarray  # where each word starts, and the end of the text
    joined: np.ndarray  # whether the next word belongs to the same piece
    lang: np.ndarray  # number of its language
    langs: list[str]

    def phrases(self, size: int) -> np.ndarray:
        """The numbers of the words with which a phrase of ``size`` words starts."""
        fits = np.ones(max(0, len(self.lang) - size + 1), bool)
        for i in range(size - 1):
            fits &= self.joined[i:i + len(fits)]
        return np.flatnonzero(fits)


def words_of(data: np.ndarray, ends: np.ndarray, langs: list[str]) -> Words:
    """The words of texts that lie one after another in ``data``, up to ``ends``; each must close with a line break."""
    plain = _PLAIN[data]
    gap = (plain == BLANK) | (plain == END)
    edges = np.flatnonzero(np.diff(gap, prepend=True))
    first, last = edges[::2], edges[1::2]
    piece = np.cumsum(plain == END)[first]
    joined = np.append(piece[1:] == piece[:-1], False)[:len(first)]
    at = np.concatenate([[0], np.cumsum(last - first + 1)])
    keep = ~gap
    keep[last] = True
    text = plain[keep]
    text[at[1:] - 1] = np.where(joined, BLANK, END)
    names, numbers = np.unique(np.array(langs, object), return_inverse=True)
    return Words(text, at, joined, numbers[np.searchsorted(ends, first, "right")], list(names))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of the texts in (lang, text) batches, some megabytes at a time."""
    for batch in batches:
        langs, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())
        if not langs:
            continue
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)
        i = 0
        while i < len(langs):
            j = max(i + 1, int(np.searchsorted(ends, ends[i] + SLICE_BYTES, "right")) - 1)
            yield words_of(data[ends[i]:ends[j]], ends[i + 1:j + 1] - ends[i], langs[i:j])
            i = j


class Buckets:
    """Hash buckets of phrases: equal phrases of a language share one."""

    def __init__(self, words: Words, bits: int):
        n = len(words.text)
        ups, downs = (np.cumprod(np.full(n + 1, f, np.uint64)) for f in (_FACTOR, _INVERSE))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((words.text.astype(np.uint64) + np.uint64(1)) * ups[:n])])
        at = words.at
        self.words = (sums[at[1:] - 1] - sums[at[:-1]]) * downs[at[:-1]]
        self.langs = np.array([zlib.crc32(lang.encode()) for lang in words.langs], np.uint64)[words.lang]
        self.bits = bits

    def hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        """The 64-bit hash of the phrase of ``size`` words at each of ``starts``."""
        mixed = self.langs[starts]
        for i in range(size):
            mixed = (mixed ^ self.words[starts + i]) * np.uint64(_FACTOR)
            mixed ^= mixed >> np.uint64(32)
        return mixed * np.uint64(_FACTOR)

    def of(self, starts: np.ndarray, size: int) -> np.ndarray:
        """The buckets of these phrases: the first bits of their hashes."""
        return (self.hashes(starts, size) >> np.uint64(64 - self.bits)).astype(np.int64)


def _possible(words: Words, buckets: Buckets, size: int, frequent: dict[int, np.ndarray]) -> np.ndarray:
    """Where phrases of ``size`` words start whose shorter phrases, and if known own bucket, may be frequent."""
    starts = words.phrases(size)
    for part in range(2, size + 1):
        if part in frequent:
            for i in range(size - part + 1):
                bucket = buckets.of(starts + i, part)
                starts = starts[(frequent[part][bucket >> 3] >> (bucket & 7).astype(np.uint8)) & 1 == 1]
    return starts


def _in_parts(parts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """A row (part, data) for each part: its values, up to the next end, as bytes."""
    offsets = np.append(0, ends * values.itemsize).astype(np.int32)
    data = pa.BinaryArray.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
    return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), data], ["part", "data"])


def _summed(
    parts: DataFrame, count: Callable[[np.ndarray, int], np.ndarray], close: Callable[[int, np.ndarray], pa.RecordBatch], schema: str,
) -> DataFrame:
    """What ``close`` makes of each part and the sum of what ``count`` makes of the bytes of some of its rows (part, data)."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, 0
        for batch in batches:
            numbers, data = batch.column(0).to_numpy(), batch.column(1).cast(pa.large_binary())
            firsts = np.flatnonzero(np.diff(numbers, prepend=-1))
            for i, j in zip(firsts, np.append(firsts[1:], len(numbers))):
                if numbers[i] != part:
                    if part is not None:
                        yield close(part, total)
                    part, total = int(numbers[i]), 0
                # The rows of a part follow one another, and so do their bytes.
                ends = np.frombuffer(data.buffers()[1], np.int64)[data.offset:]
                total = total + count(np.frombuffer(data.buffers()[2], np.uint8)[ends[i]:ends[j]], int(j - i))
        if part is not None:
            yield close(part, total)

    return parts.repartition("part").sortWithinPartitions("part").mapInArrow(add, schema)


def _frequent_buckets(texts: DataFrame, size: int, least: int, frequent: dict[int, np.ndarray], bits: int) -> np.ndarray:
    """A bit per bucket: whether its phrases of ``size`` words occur ``least`` times or more together."""
    sent = texts.sparkSession.sparkContext.broadcast(frequent)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _read(batches):
            buckets = Buckets(words, bits)
            found = np.sort(buckets.of(_possible(words, buckets, size, sent.value), size))
            parts, firsts = np.unique(found >> 16, return_index=True)
            yield _in_parts(parts, np.append(firsts[1:], len(found))[:len(parts)], found.astype(np.uint16))

    rows = _summed(
        texts.mapInArrow(find, "part int, data binary"),
        lambda data, _: np.bincount(data.view(np.uint16), minlength=1 << 16),
        lambda part, total: pa.RecordBatch.from_pylist([{"part": part, "data": np.packbits(total >= least, bitorder="little").tobytes()}]),
        "part long, data binary",
    ).toArrow()
    out = np.zeros((max(1, 1 << bits >> 16), 1 << 13), np.uint8)
    for part, data in zip(rows["part"].to_pylist(), rows["data"]):
        out[part] = np.frombuffer(data.as_buffer(), np.uint8)
    sent.destroy()
    return out.ravel()


def _candidates(texts: DataFrame, max_words: int, frequent: dict[int, np.ndarray], bits: int) -> DataFrame:
    """How often the phrases of two words or more that may be frequent occur: lang, phrase, n."""
    sent = texts.sparkSession.sparkContext.broadcast(frequent)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _read(batches):
            buckets = Buckets(words, bits)
            for size in range(2, max_words + 1):
                starts = _possible(words, buckets, size, sent.value)
                # Within some megabytes of text, equal 64-bit hashes mean equal phrases.
                _, firsts, times = np.unique(buckets.hashes(starts, size), return_index=True, return_counts=True)
                starts = starts[firsts]
                first, last = words.at[starts], words.at[starts + size] - 1
                ends = np.cumsum(last - first)
                text = words.text[np.arange(ends[-1] if len(ends) else 0) + np.repeat(last - ends, last - first)]
                phrases = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(text))
                langs = pa.array(words.langs, pa.string()).take(pa.array(words.lang[starts]))
                # In order, neighbours begin alike and compress well.
                found = pa.table({"lang": langs, "phrase": phrases, "n": pa.array(times, pa.int64())}).sort_by([("lang", "ascending"), ("phrase", "ascending")])
                yield from found.combine_chunks().to_batches()

    return texts.mapInArrow(find, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


class Trie:
    """A double-array trie over sorted, distinct byte strings.

    From node ``s``, the byte with symbol ``c`` leads to node ``base[s] + c`` if
    ``check`` of that is ``s``. ``key`` is the number of the string that ends in
    a node, or -1. The children of a node lie in a range of places that no other
    node uses; frequent bytes have neighbouring symbols, which keeps it narrow.
    """

    def __init__(self, keys: pa.LargeBinaryArray):
        n = len(keys)
        ends = np.frombuffer(keys.buffers()[1], np.int64)[keys.offset:keys.offset + n + 1]
        data = np.frombuffer(keys.buffers()[2] or b"", np.uint8)
        sizes, node, free = np.diff(ends), np.zeros(n, np.int32), 256
        self.symbols = np.argsort(np.argsort(-np.bincount(data, minlength=256))).astype(np.uint8)
        rows, depth, steps = np.arange(n), 0, []
        while len(rows := rows[sizes[rows] > depth]):
            parent, symbol = node[rows], self.symbols[data[ends[rows] + depth]].astype(np.int32)
            new = np.append(True, (parent[1:] != parent[:-1]) | (symbol[1:] != symbol[:-1]))
            parents, symbols = parent[new], symbol[new]
            first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
            least = np.minimum.reduceat(symbols, first)
            widths = np.maximum.reduceat(symbols, first) - least + 1
            bases = (free + np.cumsum(widths) - widths - least).astype(np.int32)
            places = np.repeat(bases, np.diff(np.append(first, len(parents)))) + symbols
            steps.append((parents[first], bases, places, parents))
            node[rows] = places[np.cumsum(new) - 1]
            free, depth = free + int(widths.sum()), depth + 1
        self.base, self.check, self.key = (np.full(free + 256, fill, np.int32) for fill in (0, -1, -1))
        for parents, bases, places, of in steps:
            self.base[parents], self.check[places] = bases, of
        self.key[node] = np.arange(n)

    def find(self, prefix: bytes) -> int:
        """The node that ``prefix`` leads to, or -1."""
        node = 0
        for byte in prefix:
            place = int(self.base[node]) + int(self.symbols[byte])
            if self.check[place] != node:
                return -1
            node = place
        return node

    def reached(self, words: Words) -> np.ndarray:
        """The numbers of the phrases found, once for each place; keys are a language, ``END`` and a phrase."""
        roots = np.array([self.find(lang.encode() + bytes([END])) for lang in words.langs], np.int32)
        node, at = roots[words.lang], words.at[:-1]
        node, at = node[node >= 0], at[node >= 0]
        found = [self.key[node]]  # the empty phrase stands before every word
        while len(node):
            byte = words.text[at]
            ended = byte == END
            found.append(self.key[node[ended | (byte == BLANK)]])
            place = self.base[node] + self.symbols[byte]
            on = (self.check[place] == node) & ~ended
            node, at = place[on], at[on] + 1
        found = np.concatenate(found)
        return found[found >= 0]


def _counted(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often each of the phrases (lang, phrase) occurs: lang, phrase, n. They must fit into one trie."""
    table = phrases.toArrow()
    keys = pc.binary_join_element_wise(*(table[c].cast(pa.large_binary()) for c in ("lang", "phrase")), pa.scalar(bytes([END]), pa.large_binary()))
    order = pc.sort_indices(keys)
    sent = texts.sparkSession.sparkContext.broadcast((Trie(keys.take(order).combine_chunks()), table.take(order).combine_chunks()))
    size, part_size = len(keys), 1 << 16
    ends = np.append(np.arange(part_size, size, part_size), size)
    del table, keys, order

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, total = sent.value[0], np.zeros(size, np.int64)
        for words in _read(batches):
            total += np.bincount(trie.reached(words), minlength=size)
        # In each part the lowest bytes of all counts come first, then the next: nearly all others are zero and compress well.
        planes = [np.ascontiguousarray(counts.view(np.uint8).reshape(-1, 8).T).ravel() for counts in np.split(total, ends[:-1])]
        yield _in_parts(np.arange(len(ends)), ends * 8, np.concatenate(planes))

    def named(part: int, total: np.ndarray) -> pa.RecordBatch:
        names = sent.value[1].slice(part * part_size, len(total))
        return names.append_column("n", pa.array(total)).combine_chunks().to_batches()[0]

    counts = stored(_summed(
        texts.mapInArrow(count, "part int, data binary"),
        lambda data, n: np.ascontiguousarray(data.reshape(n, 8, -1).transpose(0, 2, 1)).view(np.int64).reshape(n, -1).sum(0),
        named, "lang string, phrase string, n long",
    ), "phrase-counts")
    sent.destroy()
    return counts


def _parts(phrase: Column) -> Column:
    """Both parts of a phrase for each place where it can be cut, as (k, first, rest)."""
    words = F.split(phrase, " ")
    cut = lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(words, F.lit(1), k), " ").alias("first"),
        F.array_join(F.slice(words, k + 1, F.size(words) - k), " ").alias("rest"),
    )
    return F.transform(F.sequence(F.lit(1), F.size(words) - 1), cut)


def _inner(phrase: Column) -> Column:
    """The phrases of two words or more inside a longer one."""
    words = F.split(phrase, " ")
    sizes = F.filter(F.sequence(F.lit(1), F.size(words) - 1), lambda size: size > 1)
    of_size = lambda size: F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda start: F.array_join(F.slice(words, start, size), " ")
    )
    return F.array_distinct(F.flatten(F.transform(sizes, of_size)))


def _score() -> Column:
    """A million times ``a`` squared over ``l`` times ``r``, rounded down; in decimals, as products may pass 64 bits."""
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    million = F.lit(1000000).cast("decimal(7,0)")
    return F.call_function("div", million * (a * a), l * r)


def phrase_counts(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", max_words: int = 3, least: int = 10,
    bucket_bits: int = BUCKET_BITS, trie_phrases: int = TRIE_PHRASES,
) -> DataFrame:
    """How often phrases occur in each language: lang, phrase, n.

    Holds every phrase of 2 to ``max_words`` words that occurs ``least`` times or
    more, their parts down to single words, and an empty phrase with the number
    of all words.
    """
    text = F.concat(F.coalesce(F.col(text_col), F.lit("")), F.lit("\n"))
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), text.alias("text"))
    frequent: dict[int, np.ndarray] = {}
    for size in range(2, max_words + 1):
        frequent[size] = _frequent_buckets(texts, size, least, frequent, bucket_bits)
    # The parts of a frequent phrase are as frequent, so only single words are left to count.
    found = stored(_candidates(texts, max_words, frequent, bucket_bits).where(F.col("n") >= least), "phrases")
    words = found.select("lang", F.explode(F.split("phrase", " ")).alias("phrase"))
    words = stored(words.unionByName(found.select("lang", F.lit("").alias("phrase"))).distinct(), "phrase-words")
    # A hash deals them out evenly, so that no trie gets many more than it should.
    tries = -(-words.count() // trie_phrases)
    trie = F.pmod(F.xxhash64("lang", "phrase"), F.lit(max(1, tries)))
    return reduce(DataFrame.unionByName, [_counted(texts, words.where(trie == i)) for i in range(tries)], found)


def collocations(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", max_words: int = 3, least: int = 10,
    covered: int = 50, top: int = 2000, **sizes: int,
) -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    Letters A to Z count as lower case. ``[.,;:!?]`` and line ends part a text
    into pieces, blanks and tabs part these into words, and a phrase lies within
    a piece. It must occur ``least`` times (``a``, overlaps included). Of all
    ways to cut it in two, the one with the lowest ``score`` counts, at ties the
    earliest: a million times ``a`` squared over the product of how often its
    parts occur (``l`` and ``r``), rounded down. Left out is a phrase inside a
    longer one that occurs at least ``covered`` percent as often. ``n`` counts
    all words of the language. Ranks go by score and ``a``, highest first, then
    by phrase in byte order.

    Null texts count as empty and null languages as ``und``; repeated rows count
    each time; no documents give no rows. ``sizes`` are those of
    ``phrase_counts``.
    """
    counts = phrase_counts(docs, lang_col, text_col, max_words, least, **sizes)
    candidates = counts.where((F.col("n") >= least) & F.col("phrase").contains(" "))
    inner = candidates.select("lang", F.explode(_inner(F.col("phrase"))).alias("phrase"), F.lit(0).alias("a"), F.col("n").alias("longer"))
    kept = (
        candidates.select("lang", "phrase", F.col("n").alias("a"), F.lit(0).alias("longer")).unionByName(inner)
        .groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.max("longer").alias("longer"))
        .where((F.col("longer") == 0) | (100 * F.col("longer") < covered * F.col("a")))
    )
    times = lambda column, name: counts.select("lang", F.col("phrase").alias(column), F.col("n").alias(name))
    cuts = (
        kept.select("lang", "phrase", "a", F.explode(_parts(F.col("phrase"))).alias("cut")).select("lang", "phrase", "a", "cut.*")
        .join(times("first", "l"), ["lang", "first"]).join(times("rest", "r"), ["lang", "rest"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(_score().alias("score"), "k", "l", "r")).alias("cut"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = cuts.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
