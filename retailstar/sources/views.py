"""SQL over layer tables bound to names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession


def register(tables: Mapping[str, DataFrame], names: Iterable[str], prefix: str = "") -> None:
    """Bind each table to the SQL name ``prefix + name``; binding again replaces it."""
    for name in names:
        tables[name].createOrReplaceTempView(f"{prefix}{name}")


def query(spark: SparkSession, text: str) -> DataFrame:
    """Run SQL text over the bound tables and return the lazy result, unlimited."""
    return spark.sql(text)
