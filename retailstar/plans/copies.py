"""Mends landed copies of source tables, reading only the parts again that differ."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators.changes import differing_ranges, first_of_range
from retailstar.session import scratch_path
from retailstar.sources.csv import read_csv, write_csv
from retailstar.sources.lake import LANDING, Lake
from retailstar.sources.parquet import stored_layer

# Source and copy are compared in ranges of this many keys in the end.
FINEST = 20
_KEYS = {"sale_item": "id_sale"}


def _within(df: DataFrame, key: str, keys: int, ranges: DataFrame, how: str = "left_semi") -> DataFrame:
    found = ranges.select(F.col("key_range").alias("__range"))
    return df.join(found, first_of_range(key, keys).eqNullSafe(F.col("__range")), how)


def copy_differences(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """The ranges of keys whose rows differ: key_range (its first key), old_rows (of the copy), new_rows (of the source).

    Checksums of wide ranges, a hundredth of the keys, show where to look. Only
    there are narrow ranges compared, of ``FINEST`` keys.
    """
    keys = source.agg(F.approx_count_distinct(key, 0.02)).first()[0]
    wide = keys // 100 // FINEST * FINEST
    if wide > FINEST:
        ranges = stored_layer(differing_ranges(copy, source, first_of_range(key, wide)), scratch_path(source.sparkSession, "wide-ranges"))
        source, copy = (_within(df, key, wide, ranges) for df in (source, copy))
    return differing_ranges(copy, source, first_of_range(key, FINEST))


def _landed(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The landed copy of a table, empty if it was never landed."""
    try:
        return read_csv(spark, path, schema=like.schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return like.limit(0)


def repair_landing(source: Mapping[str, DataFrame], lake: Lake, keys: Mapping[str, str] = _KEYS) -> DataFrame:
    """Make each landed table equal to its source, and return the ranges of keys that were read again.

    One row per range: table_name, first_key, last_key, source_rows and
    copy_rows, the rows of each before the repair. ``keys`` names the key of
    tables where it isn't ``id``. All other rows are taken from the copy itself.
    After a stop, run it again.
    """
    found = []
    for name, table in source.items():
        spark, key, path = table.sparkSession, keys.get(name, "id"), lake.table(LANDING, name)
        copy = _landed(spark, path, table)
        ranges = stored_layer(copy_differences(table, copy, key), scratch_path(spark, "ranges"))
        if not ranges.isEmpty():
            mended = _within(copy, key, FINEST, ranges, "left_anti").unionByName(_within(table, key, FINEST, ranges))
            write_csv(stored_layer(mended, scratch_path(spark, f"mended-{name}")), path)
        found.append(ranges.select(
            F.lit(name).alias("table_name"), F.col("key_range").alias("first_key"), (F.col("key_range") + FINEST - 1).alias("last_key"),
            F.col("new_rows").alias("source_rows"), F.col("old_rows").alias("copy_rows"),
        ))
    return reduce(DataFrame.unionByName, found)
