"""Finds which columns of a database without declared keys refer to which tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def discover_references(tables: Mapping[str, DataFrame], least_share: float = 0.9) -> DataFrame:
    """One row per BIGINT column and table that it refers to.

    A column refers to a table if at least ``least_share`` of its rows, NULLs
    aside, hold one of the table's ids. Columns named ``id`` count too, but not
    for their own table. Columns: child_table, child_column, parent_table,
    child_rows (not NULL), dangling_rows (without such an id), parent_ids
    (distinct) and used_ids (those of them that occur).

    Every table is read once. Its values are counted per column before they
    meet those of other tables, so a frequent value is one row per column.
    """
    def values(name: str, df: DataFrame) -> DataFrame:
        columns = [c for c, kind in df.dtypes if kind == "bigint"]
        pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("value")) for c in columns])
        return df.select(F.lit(name).alias("table"), F.explode(pairs).alias("pair")).select("table", "pair.*")

    with_numbers = {name: df for name, df in tables.items() if "bigint" in dict(df.dtypes).values()}
    found = reduce(DataFrame.unionByName, [values(name, df) for name, df in with_numbers.items()]).where("value IS NOT NULL")
    counts = found.groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    # At most one entry per column of the database.
    met = counts.groupBy("value").agg(F.collect_list(F.struct("table", "column", "n")).alias("columns"))
    parents = F.filter("columns", lambda c: c["column"] == "id")
    pairs = met.select(F.explode("columns").alias("child"), F.concat(parents["table"], F.array(F.lit(None).cast("string"))).alias("parents"))
    # The NULL parent counts all values of a column.
    used = pairs.select("child.*", F.explode("parents").alias("parent")).groupBy("table", "column", "parent").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("ids")
    )
    of_all = used.where("parent IS NULL")
    totals = of_all.select(F.col("table").alias("child_table"), F.col("column").alias("child_column"), F.col("rows").alias("child_rows"))
    parent_ids = of_all.where("column = 'id'").select(F.col("table").alias("parent_table"), F.col("ids").alias("parent_ids"))
    matched = used.select(
        F.col("table").alias("child_table"), F.col("column").alias("child_column"), F.col("parent").alias("parent_table"), "rows", F.col("ids").alias("used_ids")
    ).where("NOT (child_column = 'id' AND child_table = parent_table)")
    return (
        matched.join(totals, ["child_table", "child_column"]).join(parent_ids, "parent_table")
        .where(F.col("rows") >= least_share * F.col("child_rows"))
        .select(
            "child_table", "child_column", "parent_table", "child_rows",
            (F.col("child_rows") - F.col("rows")).alias("dangling_rows"), "parent_ids", "used_ids",
        )
    )
