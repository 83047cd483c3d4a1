"""Incremental maintenance of star tables: appends, merges, snapshot diffs and history.

Stored tables here are committed tables (``retailstar.sources.committed``):
rows are written to a fresh folder first and become visible only when the
commit log records it, so a stop at any point can be repaired by a rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from retailstar.operators.star import dim_product, fact_sale
from retailstar.sources import committed
from retailstar.sources.tables import Tables

FACT_SCHEMA = (
    "sale_key bigint, customer_key bigint, branch_key bigint, employee_key bigint, "
    "product_key bigint, quantity int, cost_price double, sale_price double, "
    "amount_cost_price double, amount_sale_price double"
)
DIM_PRODUCT_SCHEMA = "product_key bigint, product_name string, product_group_name string, supplier_name string"
HISTORY_SCHEMA = (
    "id bigint, cost_price double, sale_price double, valid_from date, valid_to date, is_current boolean"
)


def append_new_sales(spark: SparkSession, path: str, tables: Tables) -> int:
    """Append the fact rows of sales newer than the last loaded sale id; return rows added.

    The highest loaded ``sale_key`` is kept in the fact table's commit log.
    Only sales above it are read (the filter reaches the sale scan), their
    fact rows go to a new folder, and the commit records the new mark. A run
    with no new sale appends nothing. Sale ids are given in arrival order, so
    the mark is safe; lines added later to an already loaded sale are not
    picked up (reload the fact for such corrections).
    """
    mark = committed.high_water(spark, path)
    sale = tables["sale"]
    if mark is not None:
        sale = sale.where(F.col("id") > F.lit(mark))
    rows = fact_sale(tables.with_frames(sale=sale))
    obs = Observation()
    data_dir = committed.new_data_dir(path)
    rows.observe(obs, F.count(F.lit(1)).alias("n"), F.max("sale_key").alias("top")).write.parquet(data_dir)
    stats = obs.get
    if not stats["n"]:
        return 0
    committed.commit(spark, path, data_dir, replaces=False, high_water=int(stats["top"]))
    return int(stats["n"])


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The incrementally loaded fact table."""
    return committed.read_committed(spark, path, FACT_SCHEMA)


def _rewrite(spark: SparkSession, path: str, df: DataFrame) -> None:
    """Store ``df`` as the table's whole new content (written, then committed)."""
    data_dir = committed.new_data_dir(path)
    df.write.parquet(data_dir)
    committed.commit(spark, path, data_dir, replaces=True)


def store_dim_product(spark: SparkSession, path: str, tables: Tables) -> None:
    """Build the product dimension and store it as a committed table."""
    _rewrite(spark, path, dim_product(tables))


def read_dim_product(spark: SparkSession, path: str) -> DataFrame:
    return committed.read_committed(spark, path, DIM_PRODUCT_SCHEMA)


def upsert_dim_product(spark: SparkSession, path: str, tables: Tables, batch: DataFrame) -> None:
    """Merge changed and new product rows into the stored product dimension.

    Every product_key of the batch loses its stored rows and gets the rows the
    batch row yields (none if it no longer joins a group and supplier); other
    keys keep theirs. The stored rows and the batch meet in one shuffle join
    on product_key. Rerunning the same batch gives the same table.
    """
    stored = read_dim_product(spark, path)
    keys = batch.select(F.col("id").alias("product_key")).distinct()
    kept = stored.join(keys, "product_key", "left_anti")
    fresh = dim_product(tables.with_frames(product=batch))
    _rewrite(spark, path, kept.unionByName(fresh))


def snapshot_diff(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Ids whose rows differ between two snapshots: 'insert', 'delete' or 'update'.

    Columns compare with NULL equal to NULL; text compares exactly.
    """
    values = [c for c in old.columns if c != key]
    o = old.select(F.col(key).alias("__k"), F.lit(True).alias("__in_old"), *[F.col(c).alias(f"o_{c}") for c in values])
    n = new.select(F.col(key).alias("__k2"), F.lit(True).alias("__in_new"), *[F.col(c).alias(f"n_{c}") for c in values])
    j = o.join(n, o["__k"] == n["__k2"], "full_outer")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    change = (
        F.when(F.col("__in_old").isNull(), "insert")
        .when(F.col("__in_new").isNull(), "delete")
        .when(~same, "update")
    )
    return j.select(F.coalesce("__k", "__k2").alias(key), change.alias("change")).where(F.col("change").isNotNull())


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The price history: closed periods plus the open (current) ones."""
    closed = committed.read_committed(spark, f"{path.rstrip('/')}/closed", HISTORY_SCHEMA)
    current = committed.read_committed(spark, f"{path.rstrip('/')}/current", HISTORY_SCHEMA)
    return closed.unionByName(current)


def apply_price_snapshot(
    spark: SparkSession, path: str, snapshot: DataFrame, snapshot_date, columns: Sequence[str] = ("cost_price", "sale_price")
) -> None:
    """Apply one daily product snapshot to the stored price history (type-2).

    Open periods whose prices changed, or whose product is gone, close on the
    snapshot date; changed and new products open a period there. The history
    has two parts: closed periods, which never change again and are only
    appended to, and open periods, one per live product, which are replaced.
    A run therefore costs the size of the catalogue, not of the history.
    Each commit records the snapshot day: a rerun of an applied day changes
    nothing, and a rerun after a stop between the two commits only commits
    the open part.
    """
    root = path.rstrip("/")
    closed_path, current_path = f"{root}/closed", f"{root}/current"
    day_number = _day_number(snapshot_date)
    if day_number in {c.high_water for c in committed.commits(spark, current_path)}:
        return
    closing_done = day_number in {c.high_water for c in committed.commits(spark, closed_path)}
    current = committed.read_committed(spark, current_path, HISTORY_SCHEMA)
    day = F.lit(snapshot_date).cast("date")
    open_rows = current.select(
        F.col("id").alias("__hid"), *[F.col(c).alias(f"h_{c}") for c in columns], "valid_from"
    )
    snap = snapshot.select(F.col("id").alias("__sid"), *[F.col(c).alias(f"s_{c}") for c in columns])
    j = open_rows.join(snap, open_rows["__hid"] == snap["__sid"], "full_outer")
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"h_{c}").eqNullSafe(F.col(f"s_{c}"))
    in_hist, in_snap = F.col("__hid").isNotNull(), F.col("__sid").isNotNull()
    keep_open = j.where(in_hist & in_snap & same).select(
        F.col("__hid").alias("id"), *[F.col(f"h_{c}").alias(c) for c in columns],
        "valid_from", F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
    )
    close = j.where(in_hist & ~(in_snap & same)).select(
        F.col("__hid").alias("id"), *[F.col(f"h_{c}").alias(c) for c in columns],
        "valid_from", day.alias("valid_to"), F.lit(False).alias("is_current"),
    )
    open_new = j.where(in_snap & ~(in_hist & same)).select(
        F.col("__sid").alias("id"), *[F.col(f"s_{c}").alias(c) for c in columns],
        day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
    )
    # Write both parts before committing either, so that the closing rows and
    # the new open rows come from the same read of the open part.
    closed_dir = None
    if not closing_done:
        closed_dir = committed.new_data_dir(closed_path)
        close.write.parquet(closed_dir)
    current_dir = committed.new_data_dir(current_path)
    keep_open.unionByName(open_new).write.parquet(current_dir)
    if closed_dir is not None:
        committed.commit(spark, closed_path, closed_dir, replaces=False, high_water=day_number)
    committed.commit(spark, current_path, current_dir, replaces=True, high_water=day_number)


def _day_number(day) -> int:
    """Days since 1970-01-01 of a date, kept with each commit of the history."""
    import datetime as dt

    value = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return (value - dt.date(1970, 1, 1)).days


def fact_by_date(tables: Tables) -> DataFrame:
    """Fact rows with ``sale_date``, the UTC date of their sale."""
    from retailstar.functions.calendar import utc_date

    fact = fact_sale(tables, extra_sale_columns=("sold_at",))
    return fact.withColumn("sale_date", utc_date("sold_at")).drop("sold_at")


def replace_dates(batch: DataFrame, path: str) -> None:
    """Store ``batch`` in the date-partitioned table at ``path``, replacing only its dates.

    Dates absent from the batch keep their files. Spark stages the new files
    and swaps the touched date folders when the write commits.
    """
    from retailstar.sources.parquet import write_layer

    write_layer(batch, path, partition_by=["sale_date"], replace_partitions=True)
