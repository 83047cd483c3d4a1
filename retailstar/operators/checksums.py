"""Order-independent checksums of tables, to compare two builds exactly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def table_checksum(df: DataFrame) -> DataFrame:
    """One row: row_count and checksum, the sum of a 64-bit hash of every row.

    The sum does not depend on row order or partitioning, and repeated rows
    count once per copy. Integer columns are widened to BIGINT first, so a
    table whose integer widths were narrowed (by CSV type inference) gives the
    same checksum as the original.
    """
    cols = [
        F.col(f"`{f.name}`").cast("bigint") if isinstance(f.dataType, _INTEGRAL) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    row_hash = F.xxhash64(*cols).cast("decimal(38,0)")
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(row_hash), F.lit(0).cast("decimal(38,0)")).cast("string").alias("checksum"),
    )


def checksums(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and checksum per named table."""
    parts = [table_checksum(df).select(F.lit(name).alias("table_name"), "*") for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
