"""Continuous versions of the fact table and two of its reports.

Sale lines arrive as a stream of files, while sales and products are tables
that grow beside it. Each micro-batch opens those tables anew. A line whose
sale or product is not there yet waits, and is tried again with every later
batch, so the order of arrival does not change the result.

Results are committed tables: a batch is visible whole or not at all, and one
that is replayed after a failure is not counted again. Read them with
``read_facts``, ``read_hourly_revenue`` and ``read_customer_spend``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailstar.functions.calendar import utc_hour_start
from retailstar.operators.incremental import FACT_SCHEMA
from retailstar.operators.star import fact_sale_with_orphans
from retailstar.session import scratch_path
from retailstar.sources.committed import commit, high_water, live_dirs, new_data_dir, read_committed, write_committed
from retailstar.sources.parquet import write_layer
from retailstar.sources.tables import Tables

SALE_ITEM_SCHEMA = "id_sale bigint, id_product bigint, quantity int"
HOURLY_SCHEMA = "branch_key bigint, hour_start timestamp, lines bigint, revenue double"
SPEND_SCHEMA = "customer_key bigint, sales bigint, lines bigint, revenue double"
SEEN_SCHEMA = "customer_key bigint, sale_key bigint"
ARRIVED = "waits=false"  # where a batch's fact rows are stored, apart from the lines that wait

# Default trigger: process everything that has arrived, then stop (a scheduled
# catch-up run). Pass e.g. {"processingTime": "1 minute"} to keep running.
CATCH_UP = {"availableNow": True}


def read_lines(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Sale lines arriving as Parquet files in ``folder``, as a stream."""
    reader = spark.readStream.schema(SALE_ITEM_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _arrived(
    batch: DataFrame, batch_id: int, tables: Tables, waiting: str,
    folder: str | None = None, sale_columns: Sequence[str] = ("sold_at",),
) -> DataFrame:
    """Fact rows, with ``sale_columns``, of the new and waiting lines that have their sale and product by now.

    They are stored in ``folder``, in its part ``ARRIVED``, which is missing if there are none.
    """
    spark = batch.sparkSession
    folder = folder or scratch_path(spark, "facts")
    lines = batch.unionByName(read_committed(spark, waiting, SALE_ITEM_SCHEMA, before=batch_id))
    now = tables.reopened().with_frames(sale_item=lines.where("id_sale IS NOT NULL AND id_product IS NOT NULL"))
    joined = fact_sale_with_orphans(now, "waits", sale_columns)
    write_layer(joined, folder, partition_by=["waits"], gathered=True)
    stored = spark.read.schema(joined.schema).parquet(folder)
    still = stored.where("waits").selectExpr("sale_key AS id_sale", "product_key AS id_product", "quantity")
    write_committed(still, waiting, replaces=True, high_water=batch_id)
    return stored.where("NOT waits").drop("waits")


def _start(
    lines: DataFrame, tables: Tables, target: str, checkpoint: str, trigger: dict | None,
    store: Callable[[Callable[..., DataFrame], int], None],
) -> StreamingQuery:
    """Start a query that calls ``store`` once for each batch, with a function that gives its fact rows."""

    def take(batch: DataFrame, batch_id: int) -> None:
        done = high_water(batch.sparkSession, target)
        if done is None or done < batch_id:
            store(partial(_arrived, batch, batch_id, tables, f"{target}/waiting"), batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    return writer.trigger(**(trigger or CATCH_UP)).start()


def start_fact_sale(
    lines: DataFrame, tables: Tables, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Add fact rows to the table ``target`` as micro-batches complete."""

    def store(arrived: Callable[..., DataFrame], batch_id: int) -> None:
        folder = new_data_dir(target)
        facts = arrived(folder=folder, sale_columns=())
        if facts.isEmpty():
            write_committed(facts, target, replaces=False, high_water=batch_id)
        else:
            commit(facts.sparkSession, target, f"{folder}/{ARRIVED}", replaces=False, high_water=batch_id)

    return _start(lines, tables, target, checkpoint, trigger, store)


def read_facts(spark: SparkSession, target: str) -> DataFrame:
    """The fact rows stored so far."""
    return read_committed(spark, target, FACT_SCHEMA)


def start_hourly_revenue(
    lines: DataFrame, tables: Tables, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep lines and revenue per store and UTC hour in ``target``, however late a line arrives."""

    def store(arrived: Callable[..., DataFrame], batch_id: int) -> None:
        facts = arrived()
        new = facts.where(F.col("branch_key").isNotNull()).select(
            "branch_key", utc_hour_start("sold_at").alias("hour_start"), F.lit(1).alias("lines"),
            F.col("amount_sale_price").alias("revenue"),
        )
        totals = read_hourly_revenue(facts.sparkSession, target).unionByName(new).groupBy("branch_key", "hour_start").agg(
            F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
        )
        write_committed(totals, target, replaces=True, high_water=batch_id)

    return _start(lines, tables, target, checkpoint, trigger, store)


def read_hourly_revenue(spark: SparkSession, target: str) -> DataFrame:
    """Lines and revenue per store and hour so far."""
    return read_committed(spark, target, HOURLY_SCHEMA)


def start_customer_spend(
    lines: DataFrame, tables: Tables, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep sales, lines and revenue per customer in ``target``.

    The sales counted so far are kept beside it, so that one whose lines arrive
    in several batches counts once.
    """

    def store(arrived: Callable[..., DataFrame], batch_id: int) -> None:
        facts = arrived(sale_columns=()).where(F.col("customer_key").isNotNull())
        spark, counted = facts.sparkSession, f"{target}/counted"
        seen = read_committed(spark, counted, SEEN_SCHEMA, before=batch_id)
        sales = facts.select("customer_key", "sale_key").distinct().join(seen, ["customer_key", "sale_key"], "left_anti")
        write_committed(sales, counted, replaces=False, high_water=batch_id)
        sales = spark.read.schema(SEEN_SCHEMA).parquet(live_dirs(spark, counted)[-1])  # as just written
        none = F.lit(0).cast("bigint")
        new_lines = facts.select("customer_key", none.alias("sales"), F.lit(1).alias("lines"), F.col("amount_sale_price").alias("revenue"))
        new_sales = sales.select("customer_key", F.lit(1).alias("sales"), none.alias("lines"), F.lit(None).cast("double").alias("revenue"))
        totals = (
            read_customer_spend(spark, target).unionByName(new_lines).unionByName(new_sales)
            .groupBy("customer_key")
            .agg(F.sum("sales").alias("sales"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
        )
        write_committed(totals, target, replaces=True, high_water=batch_id)

    return _start(lines, tables, target, checkpoint, trigger, store)


def read_customer_spend(spark: SparkSession, target: str) -> DataFrame:
    """Sales, lines and revenue per customer so far."""
    return read_committed(spark, target, SPEND_SCHEMA)
