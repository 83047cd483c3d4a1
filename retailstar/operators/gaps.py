"""Finds days on which a store's sales didn't arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.calendar import utc_date


def missing_store_days(sale: DataFrame, days: DataFrame | None = None, weeks: int = 4, least: float = 2.2) -> DataFrame:
    """Store days without a sale on which the store was probably open: branch_key, sale_date, expected_sales.

    What to expect is what the store sold on the same weekday in the ``weeks``
    before and after, so weekly closing days expect nothing. At fewer than
    ``least`` sales a day without any is no surprise. A day of the year on which
    no store ever sold is a holiday, if there are two years to tell. Copies of a
    sale count once; sales without a store are left out. ``days`` gives the first
    and last date to look at (``first``, ``last``), by default those of ``sale``.
    """
    sold = sale.where(F.col("id_branch").isNotNull()).dropDuplicates(["id"]).select(F.col("id_branch").alias("branch_key"), utc_date("sold_at").alias("sale_date"))
    per_day = sold.groupBy("branch_key", "sale_date").agg(F.count(F.lit(1)).alias("sales"))
    span = days if days is not None else sold.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    # One row for each store and day.
    grid = per_day.select("branch_key").distinct().join(F.broadcast(span)).select("branch_key", F.explode(F.sequence("first", "last")).alias("sale_date"))
    filled = grid.join(per_day, ["branch_key", "sale_date"], "left").fillna(0, ["sales"])
    year_day = F.date_format("sale_date", "MM-dd")
    holidays = filled.groupBy(year_day.alias("__day")).agg(
        F.max("sales").alias("__most"), F.count_distinct(F.year("sale_date")).alias("__years")
    ).where("__most = 0 AND __years > 1")
    near = Window.partitionBy("branch_key", F.dayofweek("sale_date")).orderBy("sale_date").rowsBetween(-weeks, weeks)
    # The day itself adds nothing to the sum, as only days without sales are returned.
    expected = F.sum("sales").over(near) / (F.count("sales").over(near) - 1)
    return (
        filled.withColumn("expected_sales", F.when(F.count("sales").over(near) > 1, expected))
        .where((F.col("sales") == 0) & (F.col("expected_sales") >= least))
        .join(holidays, year_day == F.col("__day"), "left_anti")
        .select("branch_key", "sale_date", "expected_sales")
    )
