"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.session import scratch_path

# A word is a run of characters other than the ASCII blanks (space, tab to carriage return).
WORD = r"[^\x20\x09-\x0D]+"


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a variant of it that no column of ``df`` has (names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder once and read it back from there.

    Later steps then read files that outlive any executor instead of computing the rows again.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sample_per_value(df: DataFrame, value_col: str, key_col: str, most: int) -> DataFrame:
    """About ``most`` to ``2 * most`` rows of each value (all of them if it has fewer), chosen by key.

    Meant for labels: the values are counted and the counts, one per value, come to the driver.
    """
    share = F.lit(0.0)
    for value, count in df.where(F.col(value_col).isNotNull()).groupBy(value_col).count().collect():
        share = F.when(F.col(value_col) == value, min(1.0, 1.5 * most / count)).otherwise(share)
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key_col), F.lit(1 << 30)) < share * (1 << 30))


def excerpt(text: Column, key: Column, chars: int) -> Column:
    """``chars`` characters of a text, from a place that a hash of ``key`` chooses; the whole text if it has no more."""
    start = F.pmod(F.xxhash64(F.lit("excerpt"), key), F.greatest(F.length(text) - chars + 1, F.lit(1)))
    return F.substring(text, start.cast("int") + 1, F.lit(chars))
