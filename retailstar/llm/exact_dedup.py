"""Exact deduplication that no group of copies can overload.

Texts are equal when they match after their ASCII blanks are removed. Every
merge groups by that whole content, not only by its digest:

1. each task merges the copies it reads (the aggregation's map side);
2. a content with more than ``1 / FREQUENT_SHARE`` of all rows is merged in
   ``salts`` groups, any other in one;
3. the winners of those salted groups are merged into one winner.

Step 2 moves the texts once. Step 3 moves those of frequent contents only: any
other has a single group by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.frames import stored, unused

# At most this many contents can each have over 1/FREQUENT_SHARE of the rows.
FREQUENT_SHARE = 1000
BLANKS = " \t\n\u000b\f\r"


def content_of(text: Column) -> Column:
    """The text without its ASCII blanks; null counts as empty."""
    content = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        content = F.replace(content, F.lit(blank), F.lit(""))
    return content


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 64) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the most code points stays, then the smallest
    id (a null id comes last). Null and empty texts are one group. Rows that
    repeat both id and text each count in ``group_size`` and share ``kept``.
    An empty table gives an empty result; other columns are ignored. Two
    different contents with one SHA-256 stop the job with an error.
    """
    doc_id, text = F.col(id_col).alias("doc_id"), F.col(text_col)
    digests = stored(docs.select(doc_id, F.sha2(content_of(text), 256).alias("digest")), "digests")
    total = digests.agg(F.count("*").alias("total"))
    frequent = F.broadcast(  # fewer than FREQUENT_SHARE rows by its own condition
        digests.groupBy("digest").agg(F.count("*").alias("n"))
        .join(F.broadcast(total), F.col("n") * FREQUENT_SHARE > F.col("total"))
        .select("digest", F.lit(True).alias("frequent"))
    )
    best = F.min(F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    groups = (
        docs.select(doc_id, F.coalesce(F.char_length(text), F.lit(0)).alias("chars"), content_of(text).alias("content"))
        .withColumn("digest", F.sha2("content", 256))
        .join(frequent, "digest", "left")
        .withColumn("salt", F.when(F.col("frequent"), F.pmod(F.xxhash64("doc_id"), F.lit(salts))))
        .groupBy("digest", "content", "salt")
        .agg(best.alias("best"), F.count("*").alias("size"))
    )
    winners = (
        groups.select("digest", F.when(F.col("salt").isNotNull(), F.col("content")).alias("content"), "salt", "best", "size")
        .groupBy("digest", "content")
        .agg(F.min("best").alias("best"), F.sum("size").alias("size"), F.sum(F.isnull("salt").cast("int")).alias("unsalted"))
        .groupBy("digest")
        .agg(
            F.min("best").alias("best"),
            F.sum("size").alias("group_size"),
            F.greatest(F.count("*"), F.max("unsalted")).alias("contents"),
        )
        .select(
            "digest",
            F.col("best.doc_id").alias("keep_id"),
            F.when(F.col("contents") == 1, F.col("group_size"))
            .otherwise(F.raise_error(F.lit("different texts share a SHA-256")).cast("bigint")).alias("group_size"),
        )
    )
    return digests.join(winners, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    digest = unused(docs, "content_digest")
    kept = copy_groups(docs, id_col, text_col).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_digest")
    )
    tagged = docs.withColumn(digest, F.sha2(content_of(F.col(text_col)), 256))
    same = tagged[id_col].eqNullSafe(kept["kept_id"]) & (tagged[digest] == kept["kept_digest"])
    return tagged.join(kept, same, "left_semi").dropDuplicates([id_col, digest]).drop(digest)
