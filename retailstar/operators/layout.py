"""Lays out a table so that looking up a value of any of several columns reads few of its files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_file_numbers(df: DataFrame, columns: Mapping[str, Column], cuts: int, name: str = "file_no") -> DataFrame:
    """``df`` with the number of the file for each row: about ``cuts`` to the power of the columns, of similar size.

    ``columns`` gives each column's value as a number. The rows are cut into
    ``cuts`` ranges of the first column, each of these into ranges of the second
    by its own values, and so on. A value then lies in one of ``cuts`` ranges
    wherever its column is cut. NULLs are dealt out evenly, as file statistics
    leave them out. ``df`` is read once per column, so give a stored table.
    """
    out = df.withColumn(name, F.lit(0))
    for column, number in columns.items():
        shares = F.array(*[F.lit(i / cuts) for i in range(1, cuts)])
        # One row per range so far.
        bounds = out.groupBy(F.col(name).alias("__range")).agg(F.percentile_approx(number, shares, F.lit(10_000)).alias("__bounds"))
        below = F.size(F.filter("__bounds", lambda bound: bound < number))
        part = F.when(F.col(column).isNull(), F.pmod(F.xxhash64(*df.columns), F.lit(cuts))).otherwise(below)
        out = (
            out.join(F.broadcast(bounds), F.col(name) == F.col("__range"))
            .withColumn(name, (F.col(name) * cuts + part).cast("int")).drop("__range", "__bounds")
        )
    return out
