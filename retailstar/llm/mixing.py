"""Mixing sources to target weights by weighted sampling without replacement.

Each source has a budget of words. A budget of several times the source is met
with that many complete passes over it; what is left is filled with documents
in the order of their exponential keys, ``-ln(u) / weight`` with ``u`` uniform:
taking them from the smallest key on draws documents with chances in proportion
to their quality weights. ``u`` is a hash of the document's id and text and a seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.frames import WORD, stored
from retailstar.operators.ordered import global_running

SEED = 7
# A document's quality weight is at least this, so that every document can be drawn.
LEAST_WEIGHT = 0.05


def words_in(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def clean_share(text: Column) -> Column:
    """Quality weight of a text: the share of its characters that are letters or blanks."""
    other = F.char_length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.coalesce(1 - other / F.nullif(F.char_length(text), F.lit(0)), F.lit(0.0))


def source_targets(sizes: DataFrame, cycle: int = 3, most_passes: int = 3) -> DataFrame:
    """Add ``weight``, ``before`` and ``target`` to one row (source, source_size) per source.

    Sources in code point order, null last, weigh 1, 2, ..., ``cycle``,
    repeating. They share the total size by weight, but none gets more than
    ``most_passes`` times its size: what is over goes to the others by weight.
    ``before`` is the size of all sources earlier in the order.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    all_rows = by_name.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weighed = sizes.select(
        "source",
        "source_size",
        ((F.row_number().over(by_name) - 1) % cycle + 1).alias("weight"),
        (F.sum("source_size").over(by_name.rowsBetween(Window.unboundedPreceding, 0)) - F.col("source_size")).alias("before"),
        F.sum("source_size").over(all_rows).alias("total"),
        (F.col("source_size") * most_passes).alias("cap"),
    )
    # Sources reach their caps in the order of cap per weight. With the first of
    # them capped, the rest share what is left; the largest such share holds.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.col("total") - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    return (
        weighed.withColumn("per_weight", left / open_weight)
        .withColumn("per_weight", F.max("per_weight").over(everything))
        .withColumn("target", F.least(F.col("cap").cast("double"), F.col("per_weight") * F.col("weight")))
        .select("source", "source_size", "weight", "before", "target")
    )


def _mixed(docs: DataFrame, id_col: str, text_col: str, source_col: str, weight_col: str | None, seed: int) -> DataFrame:
    """The rows of ``mix_sources``, with the hash of each text."""
    text = F.col(text_col)
    weight = F.col(weight_col).cast("double") if weight_col else clean_share(text)
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.xxhash64(text).alias("text_hash"),
            F.col(source_col).alias("source"),
            words_in(text).alias("size"),
            F.greatest(F.nanvl(weight, F.lit(0.0)), F.lit(LEAST_WEIGHT)).alias("quality"),
        ),
        "sizes",
    )
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = rows.withColumn("key", -F.log(uniform) / F.col("quality"))
    order = [F.col("source").asc_nulls_last(), F.col("key"), F.col("doc_id"), F.col("text_hash")]
    ranked = global_running(keyed, order, {"until": ("sum", F.col("size"))})
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = targets.withColumnRenamed("source", "target_source")
    complete = F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)))
    rest = F.col("target") - complete * F.col("source_size")
    middle = F.col("until") - F.col("before") - F.col("size") / 2
    return (
        ranked.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .withColumn("passes", F.coalesce(complete + (middle <= rest).cast("long"), F.lit(0)))
        .select(
            "doc_id", "source", "size", "source_size", "target", "passes",
            (F.col("size") * F.col("passes")).alias("taken"), "text_hash",
        )
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weight_col: str | None = None, seed: int = SEED,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size, source_size, target, passes, taken.

    ``size`` is the number of words, ``passes`` how often the mix takes the
    document and ``taken`` the words that makes. The document on a budget's edge
    is taken if at least half of it fits. ``weight_col`` holds quality weights,
    such as the scores of a classifier; without it, texts weigh by their share
    of letters and blanks. Null weights count as the least one.

    Null texts have size 0; a null source is a source of its own. Rows that
    repeat an id are each in the mix, and documents without an id are told apart
    by their texts. An empty table gives an empty result.
    """
    return _mixed(docs, id_col, text_col, source_col, weight_col, seed).drop("text_hash")


def take_mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weight_col: str | None = None
) -> DataFrame:
    """The documents that the mix takes, with a column ``passes``: how often to train on each.

    It replaces any column of that name. Null and empty texts are never taken.
    Rows that repeat id, text and source all get the passes of the one taken
    most often. An empty table gives an empty result.
    """
    passes = (
        _mixed(docs, id_col, text_col, source_col, weight_col, SEED).where("taken > 0")
        .groupBy(F.col("doc_id").alias("mixed_id"), F.col("text_hash").alias("mixed_text"), F.col("source").alias("mixed_source"))
        .agg(F.max("passes").alias("passes"))
    )
    same = (
        docs[id_col].eqNullSafe(passes["mixed_id"])
        & F.xxhash64(docs[text_col]).eqNullSafe(passes["mixed_text"])
        & docs[source_col].eqNullSafe(passes["mixed_source"])
    )
    joined = docs.join(passes, same)
    return joined.select(*[docs[c] for c in docs.columns if c.lower() != "passes"], passes["passes"])
