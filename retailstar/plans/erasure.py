"""Erases customers from every layer of a lake, leaving all sales as they were.

Their own rows are removed, and sales keep no more than that there was a
customer once: a NULL. A table without any of the customers is only read.

A new copy of a table is first written beside the lake's layers, then logged,
then put in place of the old one, and then emptied. After a stop the next run
puts a logged copy in place again, so no table is ever lost, and no copy with an
erased customer remains.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.session import scratch_path
from retailstar.sources.csv import header_columns, read_csv, write_csv
from retailstar.sources.lake import CONSOLIDATION, LANDING, NORMALIZATION, Lake
from retailstar.sources.parquet import stored_layer, write_layer


@dataclass(frozen=True)
class Place:
    """A table that names customers, and whether it is about them: then their rows go."""

    layer: str
    table: str
    column: str
    own: bool


PLACES = tuple(
    place for layer in (LANDING, NORMALIZATION)
    for place in (Place(layer, "shopper", "id", True), Place(layer, "sale", "id_customer", False))
) + (Place(CONSOLIDATION, "dim_customer", "customer_key", True), Place(CONSOLIDATION, "fact_sale", "customer_key", False))

_LOG = "step long, layer string, table_name string, rows_before long, rows_erased long, in_place boolean"


def _log(spark: SparkSession, lake: Lake) -> list:
    try:
        rows = spark.read.schema(_LOG).parquet(f"{lake.layer('erasure')}/_steps").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    return sorted(rows, key=lambda row: row.step)


def _log_step(spark: SparkSession, lake: Lake, place: Place, before: int, erased: int, in_place: bool) -> None:
    row = (len(_log(spark, lake)), place.layer, place.table, before, erased, in_place)
    spark.createDataFrame([row], _LOG).coalesce(1).write.mode("append").parquet(f"{lake.layer('erasure')}/_steps")


def _read(spark: SparkSession, lake: Lake, place: Place) -> DataFrame:
    """The stored table; landed text stays text, so that it is written back as it was."""
    path = lake.table(place.layer, place.table)
    if place.layer != LANDING:
        return spark.read.parquet(path)
    return read_csv(spark, path, schema=T.StructType([T.StructField(c, T.StringType()) for c in header_columns(spark, path)]))


def _marked(df: DataFrame, place: Place, customers: DataFrame) -> DataFrame:
    """``df`` with ``__erase``: whether a row names one of the customers."""
    customer = F.col(place.column).try_cast("bigint")
    # Rows without a customer match nothing; a hash of the row spreads them over all tasks.
    key = F.coalesce(customer, F.xxhash64(*df.columns))
    marks = customers.select(F.col("id").alias("__id"), F.lit(True).alias("__erase"))
    found = df.join(marks, (key == F.col("__id")) & (customer.isNotNull() == F.col("__erase")), "left").drop("__id")
    return found.withColumn("__erase", F.coalesce("__erase", F.lit(False)))


def _put_in_place(spark: SparkSession, lake: Lake, place: Place, copy: str) -> None:
    write: Callable[[DataFrame, str], None] = write_csv if place.layer == LANDING else write_layer
    write(spark.read.parquet(copy), lake.table(place.layer, place.table))


def _empty(spark: SparkSession, copy: str) -> None:
    """Leave no row in a copy that was put in place."""
    spark.createDataFrame([], spark.read.parquet(copy).schema).write.mode("overwrite").parquet(copy)


def _erase(spark: SparkSession, lake: Lake, place: Place, customers: DataFrame) -> tuple[int, int]:
    """Erase the customers from one table; the numbers of rows before and of rows erased."""
    copy = f"{lake.layer('erasure')}/{place.layer}-{place.table}"
    steps = [row for row in _log(spark, lake) if (row.layer, row.table_name) == (place.layer, place.table)]
    before = erased = 0
    if steps:
        if not steps[-1].in_place:
            before, erased = steps[-1].rows_before, steps[-1].rows_erased
            _put_in_place(spark, lake, place, copy)
            _log_step(spark, lake, place, before, erased, True)
        _empty(spark, copy)
    stored = _read(spark, lake, place)
    marked = _marked(stored, place, customers)
    if marked.where("__erase").isEmpty():  # the search ends at the first customer
        return before or stored.count(), erased
    counts, keep = Observation(), ~F.col("__erase")
    marked = marked.observe(counts, F.count(F.lit(1)).alias("total"), F.count_if("__erase").alias("found"))
    rows = marked.where(keep) if place.own else marked.withColumn(place.column, F.when(keep, F.col(place.column)))
    write_layer(rows.select(*stored.columns), copy)
    total, found = counts.get["total"], counts.get["found"]
    _log_step(spark, lake, place, total, found, False)
    _put_in_place(spark, lake, place, copy)
    _log_step(spark, lake, place, total, found, True)
    _empty(spark, copy)
    return before or total, erased + found


def erase_customers(spark: SparkSession, lake: Lake, customers: DataFrame) -> DataFrame:
    """Erase the customers with an ``id`` in ``customers`` from the landing, normalization and consolidation layers.

    One row per table: layer, table_name, rows_before, rows_after and
    rows_erased, the rows removed or left without a customer. Asking again for
    the same customers erases nothing.
    """
    customers = customers.select(F.col("id").cast("bigint").alias("id")).where("id IS NOT NULL").distinct()
    # Stored, their size is known: Spark then sends these few ids to the tables instead of shuffling all sales.
    customers = stored_layer(customers, scratch_path(spark, "erased-ids"))
    rows = []
    for place in PLACES:
        before, erased = _erase(spark, lake, place, customers)
        rows.append((place.layer, place.table, before, before - erased if place.own else before, erased))
    return spark.createDataFrame(rows, "layer string, table_name string, rows_before long, rows_after long, rows_erased long")
