"""Near-duplicate lines across documents, found through their deletion neighbourhoods.

Two lines are copies if at most one word was added, left out or replaced. Such
lines become equal when that word is deleted from the line or lines that have
it. So every line emits all its variants with one word deleted, and itself with
a gap at each place, as hashed keys. Lines with the same key and place differ
there only, which makes each key a group of copies: its earliest line stays,
without looking at pairs.

Most lines have no near copy. One edit leaves the first or the second half of
a line as it was, so only lines that share a half with another emit variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.frames import stored, unused

BLANKS = r"[\x20\x09-\x0D]+"


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, BLANKS), "")


def _half_keys(words: Column, least_words: int) -> Column:
    """Keys of both halves, cut as for a copy of the same length and for one that is a word shorter."""
    size = F.size(words)
    keys = []
    for length in (size, size - 1):
        half = F.floor(length / 2).cast("int")
        keys.append(F.xxhash64(F.lit("start"), length, F.slice(words, F.lit(1), half)))
        keys.append(F.xxhash64(F.lit("end"), length, F.slice(words, size - (length - half) + 1, length - half)))
    return F.when(size >= least_words, F.array(*keys)).otherwise(F.array().cast("array<bigint>"))


def _variants(lines: DataFrame) -> DataFrame:
    """From (line, words) to (line, place, deleted, key), in time and space linear in the words.

    A key joins the words before the place, numbered from the start, with
    those after it, numbered from the end.
    """
    size = F.size("words")
    ordered = Window.partitionBy("line").orderBy("place")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    exploded = lines.select("line", size.alias("size"), F.posexplode("words").alias("place", "word")).select(
        "line", "size", "place",
        F.xxhash64(F.lit("start"), "place", "word").alias("from_start"),
        F.xxhash64(F.lit("end"), F.col("size") - F.col("place"), "word").alias("from_end"),
    )
    # Running values only: a window that ends at the last row is computed anew for each row.
    head = F.bit_xor("from_start").over(so_far).bitwiseXOR(F.col("from_start"))
    tail = F.bit_xor("from_end").over(so_far).bitwiseXOR(F.bit_xor("from_end").over(Window.partitionBy("line")))
    runs = exploded.select("*", head.alias("head"), tail.alias("tail"))
    variant = lambda place, deleted, key: F.struct(
        place.alias("place"), F.lit(deleted).alias("deleted"), F.xxhash64(F.col("size") - deleted, place, key).alias("key")
    )
    place, head, tail = F.col("place"), F.col("head"), F.col("tail")
    emitted = F.array(variant(place, 1, head.bitwiseXOR(tail)), variant(place, 0, head.bitwiseXOR(tail).bitwiseXOR(F.col("from_end"))))
    last = F.array(variant(place + 1, 0, head.bitwiseXOR(F.col("from_start"))))
    all_variants = F.when(place == F.col("size") - 1, F.concat(emitted, last)).otherwise(emitted)
    return runs.select("line", F.explode(all_variants).alias("variant")).select("line", "variant.*")


def _without(words: Column, place: Column, deleted: Column) -> Column:
    """The words but for the ``deleted`` ones (0 or 1) at ``place``."""
    rest = place + deleted
    return F.concat(F.slice(words, F.lit(1), place), F.slice(words, rest + 1, F.greatest(F.size(words) - rest, F.lit(0))))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 8) -> DataFrame:
    """One row per document that has a text: doc_id, text_hash, lines, dropped.

    ``dropped`` lists, from 0 and in order, the lines that copy an earlier one:
    a line of a document with a smaller id (null comes first), or one further
    up. Blanks between words do not count, and lines without a word are never
    dropped. Lines of ``least_words`` words or more (2 at least) may differ in
    one word, shorter ones in none. ``text_hash`` tells documents without an id
    or with the same id apart, and gives their order. Rows that repeat both id
    and text are one document, whose lines each count once.
    """
    hashed = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.split(text_col, "\n").alias("lines")
    )  # in a step of its own: beside the lines, the hash would be computed for each of them
    text_lines = hashed.select("doc_id", "text_hash", F.posexplode("lines").alias("number", "text")).withColumn("words", _words(F.col("text")))
    # Two 64-bit hashes of its words stand for a content. One is enough to see that halves belong to different lines.
    content = F.struct(F.xxhash64("words").alias("a"), F.xxhash64(F.lit("line"), "words").alias("b")).alias("content")
    lines = stored(
        text_lines.select("doc_id", "text_hash", "number", (F.size("words") > 0).alias("has_words"), content, _half_keys(F.col("words"), least_words).alias("halves")),
        "lines",
    )
    # From here on a line's first place, document and number, identifies it.
    place = F.struct("doc_id", "text_hash", "number")
    firsts = lines.where("has_words").groupBy("content").agg(F.min(place).alias("line"))

    halves = lines.select(F.col("content.a").alias("a"), F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low <> high")
    candidates = halves.join(shared, "half", "left_semi").select("a").distinct()
    texts = stored(
        text_lines.where(F.size("words") >= least_words).select(F.xxhash64("words").alias("a"), "text")
        .join(candidates, "a", "left_semi")
        .select(_words(F.col("text")).alias("words")).select(content, "words")
        .dropDuplicates(["content"]).join(firsts, "content").select("line", "words"),
        "candidates",
    )
    nearest = (
        _variants(texts)
        .withColumn("earliest", F.min(F.struct("line", "deleted")).over(Window.partitionBy("key")))
        .where(F.col("earliest.line") < F.col("line"))
        .groupBy("line").agg(F.min(F.struct("earliest", "place", "deleted")).alias("copy"))
        .select("line", "copy.*")
    )
    earlier = texts.select(F.col("line").alias("earlier"), F.col("words").alias("earlier_words"))
    copies = (
        nearest.join(texts, "line").join(earlier, F.col("earliest.line") == F.col("earlier"))
        .where(
            _without(F.col("words"), F.col("place"), F.col("deleted"))
            == _without(F.col("earlier_words"), F.col("place"), F.col("earliest.deleted"))
        )
        .select("line", F.lit(True).alias("copied"))
    )
    fate = firsts.join(copies, "line", "left")
    drop = F.col("copied").isNotNull() | (F.col("line") < place)
    return (
        lines.select("doc_id", "text_hash", "number", "content").join(fate, "content", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            (F.max("number") + 1).cast("long").alias("lines"),
            F.array_sort(F.collect_set(F.when(drop, F.col("number")))).alias("dropped"),
        )
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 8) -> DataFrame:
    """``docs`` with repeated lines taken out of their texts, all other columns unchanged."""
    found, text, dropped = (unused(docs, name) for name in ("found_id", "found_text", "dropped"))
    repeated = repeated_lines(docs, id_col, text_col, least_words).where(F.size("dropped") > 0).select(
        F.col("doc_id").alias(found), F.col("text_hash").alias(text), F.col("dropped").alias(dropped)
    )
    kept = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains(dropped, i))
    joined = docs.join(repeated, docs[id_col].eqNullSafe(repeated[found]) & (F.xxhash64(text_col) == F.col(text)), "left")
    return joined.withColumn(text_col, F.when(F.size(dropped) > 0, F.array_join(kept, "\n")).otherwise(F.col(text_col))).drop(found, text, dropped)
