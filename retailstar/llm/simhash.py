"""Near-duplicate documents by SimHash, found with half-radius balls.

Two 64-bit fingerprints that differ in at most ``2 * r`` bits have a value
within ``r`` bits of both. So every fingerprint emits all values within ``r``
bits of it (its ball), and fingerprints that meet on a value are near copies.

A ball has 2,081 values for ``r = 2``. They are not all sent over the network:
a fingerprint goes to each group of values that share their leading bits, where
its part of the ball is unfolded, in slices of bounded size. Groups that many
fingerprints reach, as those of one page's copies do, are split by further bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.frames import stored, unused
from retailstar.operators.components import components

SEED = 42
BITS = 64
# Shingles hashed at a time, so that a very long text needs little memory.
BLOCK = 1 << 16
# Distinct fingerprints per group of leading bits, and values unfolded at a time.
GROUP = 2048
SLICE = 1 << 22
# A group with more values than this is split by so many further bits at a time.
CROWDED = 2 * SLICE
STEP = 8
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a UTF-8 text; 0 if it has no word."""
    words = text.translate(_LOWER).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle, len(words)) - 1:]
    count, ones = len(last), np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, count, BLOCK):
        cuts = zip(starts[at:at + BLOCK].tolist(), last[at:at + BLOCK].tolist())
        hashes = np.array([digest(joined[i:j], SEED) for i, j in cuts], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def _bits(text_col: str, shingle: int) -> Column:
    """The fingerprint of each text in a column."""

    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return F.pandas_udf(hashed, "long")(F.col(text_col).cast("binary"))


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """One row (doc_id, fingerprint) per row of ``docs``."""
    return docs.select(F.col(id_col).alias("doc_id"), _bits(text_col, shingle).alias("fingerprint"))


@lru_cache(maxsize=None)
def _masks(bits: int, radius: int) -> np.ndarray:
    """All ``bits``-bit values with at most ``radius`` ones."""
    ones = [sum(1 << b for b in c) for n in range(radius + 1) for c in combinations(range(bits), n)]
    return np.array(ones, np.uint64)


def _meetings(low: np.ndarray, slack: np.ndarray, owner: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Pairs of owners whose balls share a value: each owner with the first one on that value.

    ``low`` holds the ``bits`` bits still open and ``slack`` how many of them may change.
    """
    sizes = np.array([len(_masks(bits, s)) for s in range(int(slack.max(initial=0)) + 1)])
    if len(low) < 2:
        return
    if sizes[slack].sum() > SLICE and bits > 1:
        bit = np.uint64(bits - 1)
        for side in (0, 1):
            other = (low >> bit) & np.uint64(1) != side
            stay = ~other | (slack > 0)
            rest = low[stay] & np.uint64((1 << (bits - 1)) - 1)
            yield from _meetings(rest, slack[stay] - other[stay], owner[stay], bits - 1)
        return
    parts = [(np.flatnonzero(slack == s), _masks(bits, s)) for s in range(len(sizes))]
    values = np.concatenate([(low[i][:, None] ^ m).ravel() for i, m in parts])
    owners = np.concatenate([np.repeat(owner[i], len(m)) for i, m in parts])
    order = np.argsort(values)
    values, owners = values[order], owners[order]
    new = np.concatenate(([True], values[1:] != values[:-1]))
    first = owners[np.flatnonzero(new)][np.cumsum(new) - 1]
    meet = first != owners
    yield np.unique(np.stack([first[meet], owners[meet]], axis=1), axis=0)


def _merged(label: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """``label``, each node's smallest connected node, once ``pairs`` connect nodes too."""
    while len(pairs):
        ends = np.sort(label[pairs], axis=1)
        apart = ends[:, 0] != ends[:, 1]
        pairs, ends = pairs[apart], ends[apart]
        np.minimum.at(label, ends[:, 1], ends[:, 0])
        while (label[label] != label).any():
            label = label[label]
    return label


def _links_of_group(key_bits: int, max_bits: int):
    """A function from one group of ball values to links that connect all that meet there."""

    def links(group: pd.DataFrame) -> pd.DataFrame:
        prints = group["fingerprint"].to_numpy(np.int64)
        slack = group["slack"].to_numpy(np.int64)
        low = prints.view(np.uint64) & np.uint64((1 << (BITS - key_bits)) - 1)
        label = np.arange(len(prints))
        for pairs in _meetings(low, slack, np.arange(len(prints)), BITS - key_bits):
            apart = np.bitwise_count(prints[pairs[:, 0]].view(np.uint64) ^ prints[pairs[:, 1]].view(np.uint64))
            label = _merged(label, pairs[apart <= max_bits])
        linked = np.flatnonzero(label != np.arange(len(prints)))
        return pd.DataFrame({"a": prints[linked], "b": prints[label[linked]]})

    return links


def _groups(distinct: DataFrame, key_bits: int, radius: int) -> Iterator[tuple[DataFrame, int]]:
    """Rows (fingerprint, slack, key) to group by key, and how many leading bits their keys have.

    The first keys have ``key_bits`` bits. Crowded ones are split until none is
    left; a key of all bits is a single value, which few fingerprints can reach.
    """
    rows = distinct.select("fingerprint", F.col("fingerprint").alias("value"), F.lit(radius).alias("slack"))
    fixed = more = key_bits
    while True:
        rest = BITS - fixed
        masks = _masks(more, radius)
        flips = zip((masks << np.uint64(rest)).view(np.int64).tolist(), np.bitwise_count(masks).tolist())
        near = F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(n).alias("ones")) for m, n in flips])
        rows = (
            rows.select("fingerprint", "value", "slack", F.explode(near).alias("near")).where("near.ones <= slack")
            .select(
                "fingerprint",
                F.col("value").bitwiseXOR(F.col("near.mask")).alias("value"),
                (F.col("slack") - F.col("near.ones")).alias("slack"),
            )
            .withColumn("key", F.shiftrightunsigned("value", rest))
        )
        sizes = F.array(*[F.lit(len(_masks(rest, s))).cast("long") for s in range(radius + 1)])
        crowded = stored(
            rows.groupBy("key").agg(F.sum(F.get(sizes, F.col("slack"))).alias("values"))
            .where(F.col("values") > CROWDED).select("key"),
            "crowded",
        )
        if not rest or crowded.isEmpty():
            yield rows.select("fingerprint", "slack", "key"), fixed
            return
        crowded = F.broadcast(crowded)  # one key per thousands of fingerprints at most
        yield rows.join(crowded, "key", "left_anti").select("fingerprint", "slack", "key"), fixed
        rows = rows.join(crowded, "key", "left_semi")
        more = min(STEP, rest)
        fixed += more


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints within ``max_bits`` bits of each other.

    They connect what all such pairs connect, with at most one link per
    fingerprint and group, however many pairs there are.
    """
    if max_bits % 2 or not 0 <= max_bits < 8:
        raise ValueError("max_bits must be 0, 2, 4 or 6: a ball has half that radius")
    distinct = stored(prints.select("fingerprint").distinct(), "fingerprints")
    key_bits = min(24, max(4, (distinct.count() // GROUP).bit_length()))
    links = [
        rows.groupBy("key").applyInPandas(_links_of_group(bits, max_bits), "a long, b long")
        for rows, bits in _groups(distinct, key_bits, max_bits // 2)
    ]
    return reduce(DataFrame.unionByName, links)


def _rooted(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> DataFrame:
    """One row (doc_id, fingerprint, root) per row of ``docs``; those that links connect share a root."""
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "documents")
    roots = components(near_links(prints, max_bits)).select(F.col("node").alias("fingerprint"), "root")
    return prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (hex), component_id.

    A fingerprint bit is 1 if it is set in over half of the text's hashed word
    shingles. Documents link at ``max_bits`` or fewer differing bits, and
    ``component_id`` is the smallest id that links reach. Texts without a word,
    null ones included, have fingerprint zero and link like any other. Repeated
    rows stay repeated; an empty table gives an empty result.
    """
    rooted = _rooted(docs, id_col, text_col, shingle, max_bits)
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(smallest, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """``docs`` with one row of each group of near copies, all columns unchanged.

    The smallest id stays (a null id comes last), then the smallest fingerprint.
    Ids may be null or repeated: a row is told by its id and fingerprint together.
    """
    bits = unused(docs, "fingerprint")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "fingerprint"))
    kept = (
        _rooted(docs, id_col, text_col, shingle, max_bits).groupBy("root").agg(best.alias("best"))
        .select(F.col("best.doc_id").alias("kept_id"), F.col("best.fingerprint").alias("kept_bits"))
    )
    tagged = docs.withColumn(bits, _bits(text_col, shingle))
    # Null-safe on both: a plain comparison adds a null check, for which Spark would compute the fingerprints again.
    same = tagged[id_col].eqNullSafe(kept["kept_id"]) & tagged[bits].eqNullSafe(kept["kept_bits"])
    return tagged.join(kept, same, "left_semi").dropDuplicates([id_col, bits]).drop(bits)
