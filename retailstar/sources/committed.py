"""Tables whose content is the set of committed data folders.

A job first writes its rows to a new, uniquely named folder and only then
appends one row to the table's commit log (a small Parquet table). Readers see
only committed folders, so a job stopped between the two steps leaves nothing
visible, and its rerun writes a fresh folder instead of adding rows twice.
Nothing is ever deleted; a rewrite of the table is a new folder committed with
``replaces=True``, and readers then start from it. One job at a time may
commit to a table: two at once could take the same version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retailstar.sources.parquet import COMPRESSION

_LOG = "_commits"
_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("data_dir", T.StringType(), False),
        T.StructField("replaces", T.BooleanType(), False),
        T.StructField("high_water", T.LongType(), True),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)


def _log_path(path: str) -> str:
    return f"{path.rstrip('/')}/{_LOG}"


def commits(spark: SparkSession, path: str) -> list:
    """The commit log of the table at ``path``, oldest first (one row per commit); empty for a new table."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(_log_path(path))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(log.collect(), key=lambda r: r.version)


def new_data_dir(path: str) -> str:
    """A fresh folder for the next batch of rows."""
    return f"{path.rstrip('/')}/data/{uuid.uuid4().hex}"


def commit(spark: SparkSession, path: str, data_dir: str, replaces: bool, high_water: int | None = None) -> None:
    """Make ``data_dir`` part of the table (or its whole new content with ``replaces``)."""
    log = commits(spark, path)
    version = (log[-1].version + 1) if log else 0
    row = (version, data_dir, replaces, high_water, dt.datetime.now(dt.timezone.utc))
    spark.createDataFrame([row], _LOG_SCHEMA).write.mode("append").parquet(_log_path(path))


def live_dirs(spark: SparkSession, path: str, before: int | None = None) -> list[str]:
    """Data folders that make up the table now: since the last replacing commit.

    With ``before``, as it was when all high-water marks were below that.
    """
    dirs: list[str] = []
    for c in commits(spark, path):
        if before is not None and c.high_water is not None and c.high_water >= before:
            continue
        dirs = [c.data_dir] if c.replaces else dirs + [c.data_dir]
    return dirs


def high_water(spark: SparkSession, path: str) -> int | None:
    """The highest high-water mark recorded in the commit log."""
    marks = [c.high_water for c in commits(spark, path) if c.high_water is not None]
    return max(marks) if marks else None


def read_committed(
    spark: SparkSession, path: str, schema: T.StructType | str, before: int | None = None
) -> DataFrame:
    """The table's committed rows (empty, with ``schema``, before the first commit)."""
    dirs = live_dirs(spark, path, before)
    if not dirs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*dirs)


def write_committed(df: DataFrame, path: str, replaces: bool, high_water: int | None = None) -> None:
    """Write ``df`` to a fresh folder and commit it."""
    folder = new_data_dir(path)
    df.write.parquet(folder, compression=COMPRESSION)
    commit(df.sparkSession, path, folder, replaces, high_water)
