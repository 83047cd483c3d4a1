"""Parquet layer tables: whole-table overwrite, sorted writes, date partitions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Stored tables are written once and read over a network: fewer bytes are worth the CPU time.
COMPRESSION = "zstd"
# A task that writes rows already gathered by partition keeps up to this many files open.
OPEN_FILES = 16


def _path_part(path: str) -> str:
    parsed = urlparse(path)
    return (parsed.path if parsed.scheme else path).rstrip("/")


def _input_roots(df: DataFrame) -> Iterator[str]:
    """The paths that the plan of ``df`` reads, as given to the reader: no file is listed."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        if leaf.getClass().getSimpleName() == "LogicalRelation":
            relation = leaf.relation()
            if relation.getClass().getSimpleName() == "HadoopFsRelation":
                roots = relation.location().rootPaths()
                yield from (_path_part(roots.apply(i).toString()) + "/" for i in range(roots.size()))


def reads_from(df: DataFrame, path: str) -> bool:
    """Whether the plan of ``df`` reads ``path``, a folder in it or one around it."""
    target = _path_part(path) + "/"
    return any(root.startswith(target) or target.startswith(root) for root in _input_roots(df))


@contextmanager
def _open_files(spark: SparkSession, files: int) -> Iterator[None]:
    """Let each task write up to ``files`` partitions at once; Spark otherwise sorts all its rows by partition first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, files)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_layer(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str | Column] = (),
    partition_by: Sequence[str] = (),
    replace_partitions: bool = False,
    gathered: bool = False,
) -> None:
    """Replace the table at ``path`` with ``df`` as Parquet.

    - The write is refused, before anything is removed, when ``df`` reads from
      ``path`` itself: Spark would delete the input before reading it.
    - ``sort_by`` sorts globally (a range shuffle), so files in name order hold
      ascending keys, which also tightens each file's min/max statistics.
    - ``partition_by`` writes one folder per value; with ``replace_partitions``
      only the partitions present in ``df`` are replaced. With ``gathered`` the
      rows of a value are in few tasks already and are written from there, as
      they come: a task does not hold its rows to sort them.
    """
    if reads_from(df, path):
        raise ValueError(f"refusing to overwrite {path}: the data to write is read from it")
    if sort_by:
        df = df.orderBy(*sort_by)
    elif partition_by and not gathered:
        # Group each partition value's rows into few files; adaptive execution
        # splits a value too large for one task and merges small ones.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with _open_files(df.sparkSession, OPEN_FILES) if gathered else nullcontext():
        writer.parquet(path)


def stored_layer(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back."""
    write_layer(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_buckets(df: DataFrame, path: str, table: str, key: str, buckets: int) -> DataFrame:
    """Replace the table at ``path`` with ``df``, dealt into ``buckets`` by ``key`` and sorted in each, and read it back.

    Spark joins tables with equally many buckets of the join key without moving
    their rows. It keeps what it knows of the buckets in its catalog, under the
    name ``table``.
    """
    df.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet layer table."""
    return spark.read.parquet(path)


def read_in_file_order(spark: SparkSession, path: str, position: str = "position") -> DataFrame:
    """Read a table with each row's 1-based place in file-name order, then row order.

    Each file's row count gives the offset of the files after it; the offsets
    are a running sum over the files (computed in parallel, as a large table
    has many files), and a row's position is its file's offset plus its index
    in the file.
    """
    from retailstar.operators.ordered import global_running

    df = spark.read.parquet(path).select(
        "*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row")
    )
    counts = df.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"))
    offsets = global_running(
        counts, [F.col("__file").asc()], {"__before": ("sum", F.col("__n"))}, inclusive=False
    ).select("__file", F.coalesce(F.col("__before"), F.lit(0)).alias("__offset"))
    out = df.join(offsets, "__file")
    return out.withColumn(position, F.col("__offset") + F.col("__row") + F.lit(1)).drop(
        "__file", "__row", "__offset"
    )
