"""What changed between two copies of a table, and what that changes in tables joined from it.

Changes are signed: a row has the number of its copies that were added, or a
negative number of those removed. Repeated rows count, NULL equals NULL, and
order does not matter.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.operators.quality import REFERENCES
from retailstar.session import scratch_path
from retailstar.sources.parquet import stored_layer
from retailstar.sources.tables import CODE_SETS, Tables

CHANGE = "__change"
# Keys of one range are compared by a common checksum first.
RANGE_KEYS = 1 << 12


def first_of_range(key: str, keys: int) -> Column:
    """The first key of the range of ``keys`` numbers that a row's key lies in."""
    return F.col(key) - F.pmod(F.col(key), F.lit(keys))


def rows_and_checksum(df: DataFrame) -> list[Column]:
    """Aggregates over ``df``: its rows, and a checksum that does not depend on their order (NULL without rows)."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    row = F.xxhash64(*columns, *[c.isNull() for c in columns])  # the hash itself passes over NULLs
    return [F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(38,0)")).alias("checksum")]


def range_checksums(df: DataFrame, key_range: Column) -> DataFrame:
    """Rows and an order-independent checksum of each range of keys: key_range, rows, checksum."""
    return df.groupBy(key_range.alias("key_range")).agg(*rows_and_checksum(df))


def differing_ranges(old: DataFrame, new: DataFrame, key_range: Column) -> DataFrame:
    """The ranges of keys whose rows differ between two copies: key_range, old_rows, new_rows."""
    one, other = range_checksums(old, key_range), range_checksums(new, key_range)
    both = one.select("key_range", F.col("rows").alias("old_rows"), "checksum", F.lit(0).alias("new_rows")).unionByName(
        other.select("key_range", F.lit(0).alias("old_rows"), (-F.col("checksum")).alias("checksum"), F.col("rows").alias("new_rows"))
    )
    return (
        both.groupBy("key_range")
        .agg(F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows"), F.sum("checksum").alias("checksum"))
        .where("checksum <> 0 OR old_rows <> new_rows").drop("checksum")
    )


def net_changes(signed: DataFrame) -> DataFrame:
    """One row per distinct row whose signed changes don't cancel out."""
    columns = [c for c in signed.columns if c != CHANGE]
    return signed.groupBy(*columns).agg(F.sum(CHANGE).alias(CHANGE)).where(F.col(CHANGE) != 0)


def row_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The signed changes from ``old`` to ``new``, which have the same columns.

    Both are read once to compare checksums of key ranges. Only rows of ranges
    that differ are then shuffled and compared.
    """
    key_range = first_of_range(key, RANGE_KEYS)
    ranges = differing_ranges(old, new, key_range).select(F.col("key_range").alias("__range"))
    ranges = stored_layer(ranges, scratch_path(new.sparkSession, "ranges"))  # few ranges are then joined without a shuffle
    signed = old.withColumn(CHANGE, F.lit(-1)).unionByName(new.withColumn(CHANGE, F.lit(1)))
    return net_changes(signed.join(ranges, key_range.eqNullSafe(F.col("__range")), "left_semi"))


def repeated(changes: DataFrame, sign: int) -> DataFrame:
    """The rows that were added (``sign`` 1) or removed (-1), each as often as it was."""
    times = F.col(CHANGE) * sign
    return changes.where(times > 0).withColumn(CHANGE, F.explode(F.sequence(F.lit(1), times))).drop(CHANGE)


def _source(tables: Tables, name: str) -> DataFrame:
    """A table, or one code list of ref_code with all its columns."""
    return tables["ref_code"].where(F.col("code_set") == name) if name in CODE_SETS else tables[name]


def joined_changes(
    build: Callable[[Tables], DataFrame], sources: Sequence[str], old: Tables, new: Tables, changes: Mapping[str, DataFrame],
) -> DataFrame | None:
    """The signed changes of ``build``, an inner join that uses each of its ``sources`` once; None if none of them changed.

    The changes of one source are joined with the new rows of the sources before
    it and the old rows of those after it, so each combination of changes
    counts once. Code lists are sources of their own.
    """
    terms = []
    for i, changed in enumerate(sources):
        if changed not in changes:
            continue
        for sign in (1, -1):
            frames = {name: _source(new if j < i else old, name) for j, name in enumerate(sources)}
            frames[changed] = repeated(changes[changed], sign)
            for child, column, parent in REFERENCES:
                if parent == changed and child in frames:  # rows that name no changed one would only be dropped later
                    ids = changes[changed].select(F.col("id").alias("__changed"))
                    frames[child] = frames[child].join(ids, F.col(column) == F.col("__changed"), "left_semi")
            lists = [frames.pop(name) for name in sources if name in CODE_SETS]
            if lists:
                frames["ref_code"] = reduce(DataFrame.unionByName, lists)
            terms.append(build(Tables(new.spark, frames=frames)).withColumn(CHANGE, F.lit(sign)))
    return net_changes(reduce(DataFrame.unionByName, terms)) if terms else None
