"""Keeps the stored sales fact right while stores correct, void and restore sales.

Changes of sales arrive as a stream of files, each with a number: of all changes
of a sale the one with the highest number holds, in whatever order and however
often they come. The fact and the holding change of every sale are stored in
parts, by ranges of the sale id. A batch writes only the parts that its changes
touch, to a new folder.

Which folder holds which part is a committed table with a row for each part. A
batch shows when that table is replaced, so readers see all of it or nothing,
and a batch that is repeated after a stop is not applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailstar.functions.amounts import line_amount
from retailstar.operators.incremental import FACT_SCHEMA
from retailstar.operators.star import fact_sale
from retailstar.sources.committed import high_water, new_data_dir, read_committed, write_committed
from retailstar.sources.parquet import stored_layer, write_layer
from retailstar.sources.tables import Tables
from retailstar.streaming.sales import CATCH_UP

CHANGE_SCHEMA = "id bigint, change bigint, is_void boolean, id_customer bigint, id_branch bigint, id_employee bigint"
PART = "part"
# Sale ids in one part.
PART_SALES = 1 << 20
_STORED = {"sales": CHANGE_SCHEMA, "fact": FACT_SCHEMA}
_PARTS_SCHEMA = "table_name string, part bigint, folder string"


def read_changes(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Changes of sales arriving as Parquet files in ``folder``, as a stream."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _holding(changes: DataFrame) -> DataFrame:
    """The change with the highest number of each sale; of several with one number, the greatest in column order."""
    rest = [c for c in changes.columns if c != "id"]
    return changes.groupBy("id").agg(F.max(F.struct(*rest)).alias("last")).select("id", "last.*")


def _read_parts(spark: SparkSession, name: str, parts: list) -> DataFrame:
    """The rows of one stored table in the given rows of the table of parts."""
    folders = [f"{row.folder}/{PART}={row.part}" for row in parts if row.table_name == name]
    if not folders:
        return spark.createDataFrame([], _STORED[name])
    return spark.read.schema(_STORED[name]).parquet(*folders)


def _write_parts(df: DataFrame, name: str, target: str) -> list[tuple[str, int, str]]:
    """Write rows to a new folder; the rows that it adds to the table of parts.

    Amounts are left out of the shuffle that gathers the parts, of which they
    would be half, and worked out again after it.
    """
    folder = f"{new_data_dir(target)}-{name}"
    split = df.withColumn(PART, F.floor(F.col(df.columns[0]) / PART_SALES))
    amounts = {c: line_amount("quantity", c.removeprefix("amount_")).alias(c) for c in df.columns if c.startswith("amount_")}
    gathered = split.drop(*amounts).hint("rebalance", PART)
    write_layer(gathered.select(*[amounts.get(c, c) for c in split.columns]), folder, partition_by=[PART], gathered=True)
    written = df.sparkSession.read.schema(split.schema).parquet(folder).select(PART).distinct().collect()
    return [(name, row[PART], folder) for row in written]


def _apply(batch: DataFrame, batch_id: int, tables: Tables, target: str) -> None:
    """Bring the stored fact up to date with a batch of changes."""
    spark = batch.sparkSession
    parts = read_committed(spark, target, _PARTS_SCHEMA).collect()  # two for each million sales
    changes = batch.where("id IS NOT NULL")
    numbers = changes.select(F.floor(F.col("id") / PART_SALES).alias(PART)).distinct().collect()
    touched = {row[PART] for row in numbers}
    before = [row for row in parts if row.part in touched]

    known = _read_parts(spark, "sales", before)
    numbered = known.select("id", F.col("change").alias("known"))
    # Compared as they are dealt out by id to find those that hold, so that they are shuffled once.
    newer = stored_layer(
        _holding(changes).join(numbered, "id", "left").where("known IS NULL OR change > known").drop("known"),
        f"{new_data_dir(target)}-newer",
    )
    lowest, highest = newer.agg(F.min("id"), F.max("id")).first()
    if lowest is None:
        write_committed(spark.createDataFrame(parts, _PARTS_SCHEMA), target, replaces=True, high_water=batch_id)
        return
    now = tables.reopened()
    lines = now["sale_item"].where(F.col("id_sale").between(lowest, highest))
    added = fact_sale(now.with_frames(sale=newer.where("NOT coalesce(is_void, false)"), sale_item=lines))
    sales = known.join(newer, "id", "left_anti").unionByName(newer)
    fact = _read_parts(spark, "fact", before)
    fact = fact.join(newer.select(F.col("id").alias("sale_key")), "sale_key", "left_anti").unionByName(added)

    rows = [tuple(row) for row in parts if row.part not in touched]
    rows += _write_parts(sales.select(*newer.columns), "sales", target)
    rows += _write_parts(fact, "fact", target)
    write_committed(spark.createDataFrame(rows, _PARTS_SCHEMA).coalesce(1), target, replaces=True, high_water=batch_id)


def start_corrected_fact(
    changes: DataFrame, tables: Tables, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the fact of all sales that aren't void in ``target``, each as its holding change gives it.

    Sale lines and products are read from ``tables``, as they are when a sale
    changes. Changes without a sale id are passed over.
    """

    def take(batch: DataFrame, batch_id: int) -> None:
        done = high_water(batch.sparkSession, target)
        if done is None or done < batch_id:
            _apply(batch, batch_id, tables, target)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    return writer.trigger(**(trigger or CATCH_UP)).start()


def read_corrected_fact(spark: SparkSession, target: str) -> DataFrame:
    """The fact as the batches so far left it."""
    return _read_parts(spark, "fact", read_committed(spark, target, _PARTS_SCHEMA).collect())
