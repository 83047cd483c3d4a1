"""Finding the tables in a landing folder."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.functions.paths import table_name_from_path


def discover(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """List landed CSV files under ``root``: table_name, path, length.

    A table is a ``<name>.csv`` file or a ``<name>.csv/`` folder of part files,
    possibly in sub-folders (``sub/b.csv`` is table ``sub/b``). Only ``*.csv``
    files count; other files are ignored. The listing is a Spark scan of file
    metadata; file contents are never read. ``recursive=False`` keeps only
    tables directly under the root.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(root)
        .select("path", "length")
    )
    prefix = urlparse(root).path.rstrip("/") + "/" if urlparse(root).scheme else root.rstrip("/") + "/"
    relative = F.expr(
        f"substring(path, instr(path, '{prefix.replace(chr(39), chr(39) * 2)}') + {len(prefix)})"
    )
    out = listing.select(table_name_from_path(relative).alias("table_name"), "path", "length").where(
        F.col("table_name").isNotNull()
    )
    if not recursive:
        out = out.where(~F.col("table_name").contains("/"))
    return out


def landed_tables(spark: SparkSession, root: str, recursive: bool = True) -> list[str]:
    """The distinct table names found under ``root`` (one small list on the driver)."""
    names = discover(spark, root, recursive).select("table_name").distinct().collect()
    return sorted(r.table_name for r in names)


def with_table_names(paths: DataFrame, column: str = "path") -> DataFrame:
    """Each relative path with the table name it lands (NULL when none)."""
    return paths.select(F.col(column).alias("path"), table_name_from_path(F.col(column)).alias("table_name"))


def landing_column_gaps(spark: SparkSession, root: str, required, dialect=None) -> DataFrame:
    """Landed tables lacking required columns: table_name and the missing names, sorted.

    Only file headers are read. Names match exactly, case and spaces
    included; a wrong delimiter shows up as one long column name, so every
    required column is missing.
    """
    from retailstar.operators.normalize import missing_columns
    from retailstar.sources.csv import LANDING, header_columns

    dialect = dialect or LANDING
    names = landed_tables(spark, root)
    headers = {n: header_columns(spark, f"{root.rstrip('/')}/{n}.csv", dialect) for n in names}
    gaps = missing_columns(headers, {t: c for t, c in required.items() if t in headers})
    return spark.createDataFrame(sorted(gaps.items()), "table_name string, missing_columns array<string>")
