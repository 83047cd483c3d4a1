"""URL allow and block lists as Bloom filter cascades: exact answers without a join.

A Bloom filter finds every key put into it and, now and then, another. A
cascade knows all keys that will ever be asked: its first filter holds the
listed keys, the next one the other keys that the first lets through, the next
the listed keys that the second lets through, and so on until none is left. The
first level that misses a key then decides exactly whether it is listed.

A URL's keys are its host and all parent domains, each with the starts of its
path that are as long as some rule's path.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """What holds for URLs of ``host`` or below it whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class Bloom:
    """A set of 64-bit keys as bits; about one in ``1 / rate`` other keys seems to be in it."""

    def __init__(self, keys: np.ndarray, rate: float, level: int):
        self.level = level
        self.probes = max(1, round(-math.log2(rate)))
        self.size = 64 * max(1, math.ceil(len(keys) * self.probes / math.log(2) / 64))
        self.bits = np.zeros(self.size, bool)
        self.bits[self._places(keys)] = True

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """The key's bits, from a mix of its own bits that differs between levels."""
        mixed = keys.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (self.level + 1) % 2**64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        low, high = mixed & np.uint64(0xFFFFFFFF), (mixed >> np.uint64(32)) | np.uint64(1)
        return (low[:, None] + high[:, None] * np.arange(self.probes, dtype=np.uint64)) % np.uint64(self.size)

    def has(self, keys: np.ndarray) -> np.ndarray:
        return self.bits[self._places(keys)].all(axis=1)


class Cascade:
    """Exact membership for every key of the universe it was built over."""

    def __init__(self, levels: Sequence[Bloom] = ()):
        self.levels = list(levels)

    def has(self, keys: np.ndarray) -> np.ndarray:
        listed = np.zeros(len(keys), bool)
        open_keys = np.arange(len(keys))
        for depth, bloom in enumerate(self.levels):
            listed[open_keys] = depth % 2 == 1
            open_keys = open_keys[bloom.has(keys[open_keys])]
        listed[open_keys] = len(self.levels) % 2 == 1
        return listed


def _is_in(cascade: Cascade, key: Column) -> Column:
    def looked_up(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in keys:
            yield pd.Series(cascade.has(batch.to_numpy(np.int64)))

    return F.pandas_udf(looked_up, "boolean")(key)


def build_cascade(listed: np.ndarray, universe: DataFrame) -> Cascade:
    """A cascade for the ``listed`` 64-bit keys over ``universe`` (one column ``key``, repeats allowed).

    Only the keys that the first filter lets through by mistake come to the
    driver. Its rate keeps them about as many as the listed keys, however large
    the universe is.
    """
    listed = np.unique(np.asarray(listed, np.int64))
    if not len(listed):
        return Cascade()
    rate = min(0.5, len(listed) / max(1, universe.count()))
    levels = [Bloom(listed, rate, 0)]
    passed = universe.where(_is_in(Cascade(levels), F.col("key"))).distinct()
    other = np.setdiff1d(np.array([r.key for r in passed.toLocalIterator()], np.int64), listed)
    inside, outside = listed, other
    while len(outside):
        levels.append(Bloom(outside, 0.5, len(levels)))
        inside, outside = outside, inside[levels[-1].has(inside)]
    return Cascade(levels)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _candidates(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """All (host, path) pairs a rule for this URL can have, the longest first."""
    labels = F.split(host, r"\.")
    deepest = max(r.host.count(".") for r in rules)  # more labels than any rule has can't match
    lengths = F.array(*[F.lit(n) for n in sorted({len(r.path) for r in rules}, reverse=True)])
    starts = F.filter(lengths, lambda n: n <= F.char_length(path))
    pairs = F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(labels) - deepest), F.size(labels)),
        lambda i: F.transform(
            starts,
            lambda n: F.struct(
                F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("host"), F.substring(path, F.lit(1), n).alias("path")
            ),
        ),
    )
    size = lambda p: F.char_length(p["host"]) + F.char_length(p["path"])
    return F.array_sort(F.flatten(pairs), lambda a, b: F.when(size(a) > size(b), -1).when(size(a) < size(b), 1).otherwise(0))


def _key(pair: Column) -> Column:
    return F.xxhash64(pair["host"], F.lit("\n"), pair["path"])


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict.

    The rule with the longest host and path wins; ``rule`` is null and the
    verdict ``allow`` where none fits. A rule may be given once only. A URL
    that is null or has no ``://`` has an empty host and path, and no rule.
    Host and path are taken as they are: ports and user names are part of the
    host, escapes stay.
    """
    by_place = {(r.host, r.path): r.verdict for r in rules}
    if len(by_place) < len(rules) or not set(by_place.values()) <= {"allow", "block"}:
        raise ValueError("each rule must have one verdict, allow or block")
    url = F.col(url_col)
    parts = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    if not rules:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    parts = parts.withColumn("pairs", _candidates(F.col("host"), F.col("path"), rules))
    universe = parts.select(F.explode("pairs").alias("pair")).select(_key(F.col("pair")).alias("key"))
    listed = pages.sparkSession.createDataFrame(rules, "verdict string, host string, path string")
    keys = listed.select("verdict", _key(F.struct("host", "path")).alias("key")).toPandas()
    cascades = {v: build_cascade(keys["key"][keys["verdict"] == v].to_numpy(), universe) for v in ("allow", "block")}

    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = batch.map(len).to_numpy(np.int64)
            keys = np.concatenate([np.empty(0, np.int64), *batch])
            block = cascades["block"].has(keys)
            listed = np.flatnonzero(block | cascades["allow"].has(keys))
            rows, first = np.unique(np.repeat(np.arange(len(batch)), counts)[listed], return_index=True)
            longest = listed[first]
            place, verdict = np.zeros(len(batch), np.int32), np.full(len(batch), "allow", object)
            place[rows] = longest - (np.cumsum(counts) - counts)[rows] + 1
            verdict[rows] = np.where(block[longest], "block", "allow")
            yield pd.DataFrame({"place": place, "verdict": verdict})

    judge = F.pandas_udf(judged, "place int, verdict string")
    rule = F.get("pairs", F.col("found.place") - 1)
    return parts.withColumn("found", judge(F.transform("pairs", _key))).select(
        "page_id", "host", "path", F.concat(rule["host"], rule["path"]).alias("rule"), F.col("found.verdict").alias("verdict")
    )
