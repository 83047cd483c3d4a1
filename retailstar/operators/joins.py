"""Join shapes used by the star schema.

All joins are inner equi-joins from a foreign key to a parent ``id``: a NULL or
unmatched key drops the row, and a repeated parent id repeats it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame,
    parent: DataFrame,
    foreign_key: str,
    columns: Mapping[str, str],
    key: str = "id",
) -> DataFrame:
    """Many-to-one: add parent columns (renamed by ``columns``) to each row.

    The parent's columns are renamed before the join, so names such as ``id``
    and ``name`` that occur on both sides never clash.
    """
    fk = f"__fk_{foreign_key}"
    right = parent.select(F.col(key).alias(fk), *[F.col(c).alias(a) for c, a in columns.items()])
    return df.join(right, df[foreign_key] == right[fk], "inner").drop(fk)


def join_lines(header: DataFrame, lines: DataFrame, key: str, foreign_key: str) -> DataFrame:
    """One-to-many: repeat a header row on each of its lines."""
    return lines.join(header, lines[foreign_key] == header[key], "inner")


def flatten(df: DataFrame, hops: Sequence[tuple[DataFrame, str, Mapping[str, str]]]) -> DataFrame:
    """Follow a chain of lookups, each given as (parent, foreign key, columns)."""
    for parent, foreign_key, columns in hops:
        df = lookup(df, parent, foreign_key, columns)
    return df
